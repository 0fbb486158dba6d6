"""The whole index build and its variants.

``index_build`` runs the four stages over corpus lines and a stop list:

1. document lengths  -> ``doc<TAB>length`` text, one line per corpus line
2. term frequencies  -> ``term@doc<TAB>tf`` text, in key order
3. postings          -> ``term<TAB> doc/tf ...`` text
4. index             -> ``term<TAB>doc/tf ... [ idf ] `` text

Stage 1 reads the corpus once for the lengths, N and the quarantine of
malformed lines.  Stage 2 reads it a second time and writes its
(term, doc_id, tf) rows once as a Parquet table in the
work folder; the text folder and stages 3 and 4 read that table.  A resumed
run whose stage 2 finished earlier parses the published text folder
instead.  Stages 3 and 4 and the returned index come from one per-term
aggregation, sorted by term and checkpointed, so they need one shuffle and
one sort between them.  Each stage publishes its folder
atomically, so with ``resume=True`` a restarted build skips the folders that
exist and redoes only what is missing; the outputs are byte-identical to an
uninterrupted run because every stage is a deterministic function of its
inputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termforge.operators.index import idf_column, index_from_term_frequencies, term_frequency
from termforge.operators.layout import cluster_by_term, index_line, postings_line
from termforge.operators.text import document_length, kept_terms
from termforge.plans.jobs import (
    corpus_term_frequencies,
    line_lengths,
    lines_in,
    parsed_once,
    write_lengths,
    write_term_frequencies,
)
from termforge.session import checkpoint_root, delete_own_path, fresh_work_dir, path_exists
from termforge.sinks.files import is_complete, set_aside, write_table, write_text_lines
from termforge.sources.corpus import parse_corpus
from termforge.sources.stopwords import StopList
from termforge.sources.stored import parse_term_frequencies
from termforge.sources.text_files import read_lines


@dataclass
class IndexBuild:
    """The result of a build: N, the index rows and the folders written."""

    n_docs: int
    index: DataFrame
    paths: dict
    n_malformed: int | None = None


STAGES = ("document_lengths", "term_frequencies", "postings", "index")


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def term_postings(tf_rows: DataFrame) -> DataFrame:
    """One row per term with its sorted postings and df, range-sorted by term and checkpointed.

    The checkpoint keeps the sorted partitions, so the postings folder, the
    index folder and the returned index are all written from one
    aggregation and one sort, with no further shuffle.
    """
    # Ranged by term, the rows are grouped where they are and only sorted afterwards.
    per_term = tf_rows.select("term", "doc_id", "tf").repartitionByRange("term").groupBy("term").agg(
        F.sort_array(F.collect_list(F.struct("doc_id", "tf"))).alias("postings"),
        F.count(F.lit(1)).alias("df"),
    )
    checkpoint_root(tf_rows.sparkSession)
    return per_term.sortWithinPartitions("term").checkpoint(eager=True)


def index_build(
    lines: DataFrame,
    stopwords: StopList,
    tf_path: str,
    postings_path: str,
    index_path: str,
    lengths_path: str,
    quarantine_path: str | None = None,
    resume: bool = False,
    stop_after: str | None = None,
) -> IndexBuild:
    """Run the staged build over corpus ``lines`` (a DataFrame with a ``line`` column).

    Without ``resume`` the build fails if any output folder exists.  With it,
    folders with a completion marker are taken as completed stages; one
    without, left by a copy that was cut short, is set aside and built anew.  ``stop_after`` ends the
    run after the named stage, leaving a build that ``resume`` can finish;
    a resumed build needs nothing but the published folders.
    """
    spark = lines.sparkSession
    paths = {"term_frequencies": tf_path, "document_lengths": lengths_path, "postings": postings_path, "index": index_path}
    if not resume:
        taken = [p for p in paths.values() if path_exists(spark, p)]
        if taken:
            raise FileExistsError(f"output folders exist: {taken}")

    if resume:
        for path in [*paths.values(), *([quarantine_path] if quarantine_path else [])]:
            set_aside(spark, path)

    def done(stage: str) -> bool:
        return resume and is_complete(spark, paths[stage])

    n_malformed = None
    quarantined = quarantine_path is None or path_exists(spark, quarantine_path)
    if not (done("document_lengths") and quarantined):
        # One scan of the corpus gives the lengths, N and the quarantine.
        with parsed_once(lines, line_lengths(lines, stopwords), "doc_id") as parsed:
            if not quarantined:
                write_table(parsed.bad, quarantine_path)
            if not done("document_lengths"):
                write_lengths(parsed.good, lengths_path)
    if quarantine_path is not None:
        n_malformed = int(spark.read.parquet(quarantine_path).count())
    # One length line per well-formed corpus line: N without another corpus scan.
    n_docs = lines_in(spark, lengths_path)
    if stop_after == "document_lengths":
        return IndexBuild(n_docs=n_docs, index=None, paths=paths, n_malformed=n_malformed)

    tf_rows = work_copy = None
    if not done("term_frequencies"):
        # The tf rows are written once as a table in the work folder; the
        # text folder and the later stages read that table instead of
        # re-parsing the text.
        tf = corpus_term_frequencies(parse_corpus(lines), stopwords)
        work_copy = write_table(tf, fresh_work_dir(spark, "tf-rows"))
        tf_rows = spark.read.parquet(work_copy)
        write_term_frequencies(tf_rows, tf_path)
    if stop_after == "term_frequencies":
        if work_copy:
            delete_own_path(spark, work_copy)
        return IndexBuild(n_docs=n_docs, index=None, paths=paths, n_malformed=n_malformed)

    if tf_rows is None:
        tf_rows = parse_term_frequencies(_read_text(spark, tf_path))
    per_term = term_postings(tf_rows)
    if work_copy:
        delete_own_path(spark, work_copy)
    if not done("postings"):
        write_text_lines(per_term.select(postings_line(F.col("term"), F.col("postings")).alias("line")), postings_path)
    if stop_after != "postings" and not done("index"):
        lines_out = per_term.select(index_line(F.col("term"), F.col("postings"), idf_column(n_docs)).alias("line"))
        write_text_lines(lines_out, index_path)
    index = per_term.withColumn("idf", idf_column(n_docs))
    return IndexBuild(n_docs=n_docs, index=index, paths=paths, n_malformed=n_malformed)


def index_build_files(
    spark: SparkSession,
    corpus_path: str,
    stopword_path: str,
    tf_path: str,
    postings_path: str,
    index_path: str,
    lengths_path: str,
    quarantine_path: str | None = None,
    resume: bool = False,
) -> IndexBuild:
    """The build as one entry point over text files: corpus and stop files in, four folders out."""
    stop = StopList.from_lines(read_lines(spark, stopword_path))
    return index_build(read_lines(spark, corpus_path), stop, tf_path, postings_path, index_path, lengths_path,
                       quarantine_path=quarantine_path, resume=resume)


# ---- from a documents table -----------------------------------------------------

@dataclass
class TableIndex:
    """The result of a build from a table: N and the three stored tables, read back."""

    n_docs: int
    index: DataFrame
    term_frequencies: DataFrame
    document_lengths: DataFrame


def index_build_from_table(
    documents: DataFrame,
    stopwords: StopList,
    tf_path: str,
    index_path: str,
    lengths_path: str,
    num_files: int | None = None,
) -> TableIndex:
    """Build from a (doc_id, text) table and store Parquet tables.

    Term frequencies are written clustered by term (each term in one file,
    sorted within the file); the index table holds df and idf; document
    lengths cover every document, 0 when it has no terms.  N counts every
    row, NULL and empty texts included.
    """
    import uuid

    spark = documents.sparkSession
    n_docs = int(documents.count())
    tf = term_frequency(kept_terms(documents, stopwords))
    # Registered as a bucketed table, the clustered tf rows are grouped by
    # term for the index without another shuffle.
    table = f"termforge_tf_{uuid.uuid4().hex}"
    cluster_by_term(tf, tf_path, num_files, table=table)
    try:
        write_table(index_from_term_frequencies(spark.table(table), n_docs), index_path)
    finally:
        spark.sql(f"DROP TABLE {table}")  # external: its files stay
    write_table(document_length(documents, stopwords), lengths_path)
    return TableIndex(
        n_docs=n_docs,
        index=spark.read.parquet(index_path),
        term_frequencies=spark.read.parquet(tf_path),
        document_lengths=spark.read.parquet(lengths_path),
    )


# ---- from stored term frequencies ---------------------------------------------------

def index_from_stored_tf(tf_lines: DataFrame, n_docs: int, postings_path: str, index_path: str,
                         quarantine_path: str | None = None) -> IndexBuild:
    """Stages postings and index over stored term-frequency lines, given N.

    Every stored row is one posting (repeats kept), and df counts postings,
    so idf is negative when df exceeds the given N.
    """
    spark = tf_lines.sparkSession
    if n_docs <= 0:
        raise ValueError("N must be positive")
    for p in (postings_path, index_path):
        if path_exists(spark, p):
            raise FileExistsError(p)
    n_malformed = None
    if quarantine_path is not None:
        from termforge.sources.stored import stored_tf_quarantine
        write_table(stored_tf_quarantine(tf_lines), quarantine_path)
        n_malformed = int(spark.read.parquet(quarantine_path).count())
    per_term = term_postings(parse_term_frequencies(tf_lines))
    write_text_lines(per_term.select(postings_line(F.col("term"), F.col("postings")).alias("line")), postings_path)
    write_text_lines(per_term.select(index_line(F.col("term"), F.col("postings"), idf_column(n_docs)).alias("line")), index_path)
    index = per_term.withColumn("idf", idf_column(n_docs))
    return IndexBuild(n_docs=n_docs, index=index, paths={"postings": postings_path, "index": index_path},
                      n_malformed=n_malformed)


class CorpusIndex:
    """The outputs of an index over a typed corpus (doc_id, text), built lazily.

    ``n_docs`` counts every corpus row (empty texts and repeated ids
    included); ``term_frequencies`` merges rows sharing an id;
    ``document_lengths`` keeps one row per corpus row.  ``write`` persists
    the term frequencies once and derives the other outputs from them.
    """

    def __init__(self, corpus: DataFrame, stopwords: StopList):
        self.corpus = corpus
        self.stopwords = stopwords
        self._n_docs = None

    @property
    def n_docs(self) -> int:
        if self._n_docs is None:
            self._n_docs = int(self.corpus.count())
        return self._n_docs

    @property
    def term_frequencies(self) -> DataFrame:
        return term_frequency(kept_terms(self.corpus, self.stopwords))

    @property
    def postings(self) -> DataFrame:
        from termforge.operators.index import posting_lists

        return posting_lists(self.term_frequencies)

    @property
    def index(self) -> DataFrame:
        return index_from_term_frequencies(self.term_frequencies, self.n_docs)

    @property
    def document_lengths(self) -> DataFrame:
        return document_length(self.corpus, self.stopwords)

    def store(self, path: str) -> str:
        """Keep the index with its N in ``path``, to be reopened with ``open_index``."""
        from termforge.plans.stored_index import store_index

        return store_index(self.term_frequencies, self.n_docs, path)

    def write(self, path: str, format: str = "parquet", num_files: int | None = None) -> dict:
        """Write the four outputs under ``path``: Parquet tables or text layouts."""
        from termforge.operators.layout import write_text

        if format not in ("parquet", "text"):
            raise ValueError("format must be 'parquet' or 'text'")
        spark = self.corpus.sparkSession
        base = path.rstrip("/")
        out = {name: f"{base}/{name}" for name in ("term_frequencies", "postings", "index", "document_lengths")}
        n = self.n_docs
        if format == "parquet":
            import uuid

            table = f"termforge_tf_{uuid.uuid4().hex}"
            cluster_by_term(self.term_frequencies, out["term_frequencies"], num_files, table=table)
            try:
                per_term = term_postings(spark.table(table))
            finally:
                spark.sql(f"DROP TABLE {table}")  # external: its files stay
            write_table(per_term.select("term", "postings"), out["postings"])
            write_table(per_term.withColumn("idf", idf_column(n)), out["index"])
            write_table(self.document_lengths, out["document_lengths"])
        else:
            write_text(self.term_frequencies, out["term_frequencies"], "term_frequencies")
            tf = parse_term_frequencies(_read_text(spark, out["term_frequencies"]))
            per_term = term_postings(tf)
            write_text_lines(per_term.select(postings_line(F.col("term"), F.col("postings")).alias("line")), out["postings"])
            write_text_lines(per_term.select(index_line(F.col("term"), F.col("postings"), idf_column(n)).alias("line")), out["index"])
            write_text(self.document_lengths, out["document_lengths"], "document_lengths")
        return out


def build_index(corpus: DataFrame, stopwords: StopList) -> CorpusIndex:
    """The index of a typed corpus: N, term frequencies, postings, index and lengths."""
    return CorpusIndex(corpus, stopwords)
