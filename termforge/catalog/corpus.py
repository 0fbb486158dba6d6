"""Jobs over raw corpus lines (``corpus_lines``) and the stop file (``stop_lines``).

A corpus line is ``<id><separator><text>``; malformed lines are left out
(and quarantined where the job writes folders).  N is the number of
well-formed lines; lines sharing a doc_id merge in term frequencies but
stay separate in document lengths.  Stop entries are the distinct lines of
the stop file, matched exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termforge.catalog.tables import corpus_lines, stop_list, table
from termforge.operators.index import idf_column
from termforge.operators.search import top_terms_by_df
from termforge.operators import stats
from termforge.operators.sketches import (
    approx_distinct_terms,
    approx_document_frequency,
    approx_top_terms,
    length_quantiles,
)
from termforge.plans.build import index_build
from termforge.plans.incremental import AlreadyAppended, AppendableIndex
from termforge.plans.integrity import integrity_checks
from termforge.plans.jobs import corpus_term_frequencies, document_length_job, idf_job, postings_job, term_frequency_job
from termforge.session import fresh_work_dir
from termforge.sinks.files import stored
from termforge.sources.corpus import corpus_quarantine, flag_corpus, parse_corpus
from termforge.sources.stopwords import stopwords_from_lines
from termforge.sources.stored import parse_document_lengths
from termforge.sources.text_files import read_lines

# Shared DuckDB prefix: stop entries, parsed lines, tokens, kept tokens, tf, N, index.
_SQL_PREFIX = r"""
WITH stop AS (SELECT DISTINCT line AS term FROM stop_lines),
cl AS (SELECT file_name, byte_offset, line, regexp_extract(line, '^[ ,]*([^ ,]*)', 1) AS id_field FROM corpus_lines),
parsed AS (
  SELECT file_name, byte_offset, TRY_CAST(id_field AS BIGINT) AS doc_id,
         regexp_extract(line, '(?s)^[ ,]*[^ ,]*[ ,]*(.*)$', 1) AS text
  FROM cl WHERE regexp_full_match(id_field, '[+-]?[0-9]+') AND TRY_CAST(id_field AS BIGINT) IS NOT NULL),
malformed AS (
  SELECT file_name, byte_offset, line FROM cl
  WHERE NOT (regexp_full_match(id_field, '[+-]?[0-9]+') AND TRY_CAST(id_field AS BIGINT) IS NOT NULL)),
lines_tok AS (SELECT file_name, byte_offset, doc_id, regexp_extract_all(text, '[^ ,";/''\r\n-]+') AS toks FROM parsed),
tok AS (SELECT file_name, byte_offset, doc_id, unnest(toks) AS term FROM lines_tok),
kept AS (SELECT * FROM tok WHERE term NOT IN (SELECT term FROM stop)),
freq AS (SELECT term, doc_id, count(*) AS tf FROM kept GROUP BY term, doc_id),
n AS (SELECT count(*) AS n_docs FROM parsed),
ix AS (SELECT term, list({'doc_id': doc_id, 'tf': tf} ORDER BY doc_id) AS postings, count(*) AS df,
              ln((SELECT n_docs FROM n)::DOUBLE / count(*)) AS idf FROM freq GROUP BY term),
lens AS (SELECT p.file_name, p.byte_offset, p.doc_id, count(k.term) AS doc_len
         FROM parsed p LEFT JOIN kept k USING (file_name, byte_offset) GROUP BY ALL)
"""


def _lines(spark, tables_dir):
    return corpus_lines(spark, tables_dir)


def _parsed(spark, tables_dir):
    return parse_corpus(_lines(spark, tables_dir))


def read_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse corpus lines into (file_name, byte_offset, doc_id, text), writing the
    parsed table and the quarantine of malformed lines; returns the parsed table."""
    from termforge.sinks.files import write_table

    lines = _lines(spark, tables_dir)
    work = fresh_work_dir(spark, "corpus")
    write_table(parse_corpus(lines).select("file_name", "byte_offset", "doc_id", "text"), f"{work}/corpus")
    write_table(corpus_quarantine(lines).select("file_name", "byte_offset", "line"), f"{work}/quarantine")
    return spark.read.parquet(f"{work}/corpus")


READ_CORPUS_SQL = _SQL_PREFIX + "SELECT file_name, byte_offset, doc_id, text FROM parsed"


def corpus_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus lines that cannot be parsed into an id and text, written to their own table."""
    from termforge.sinks.files import write_table

    path = write_table(corpus_quarantine(_lines(spark, tables_dir)).select("file_name", "byte_offset", "line"),
                       fresh_work_dir(spark, "corpus-quarantine"))
    return spark.read.parquet(path)


CORPUS_QUARANTINE_SQL = _SQL_PREFIX + "SELECT file_name, byte_offset, line FROM malformed"


def read_stop_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct stop entries of the stop file, taken whole."""
    return stopwords_from_lines(table(spark, tables_dir, "stop_lines"))


READ_STOPWORDS_SQL = "SELECT DISTINCT line AS term FROM stop_lines"


def _build(spark, tables_dir, resume=False, stop_after=None, work=None):
    work = work or fresh_work_dir(spark, "index-build")
    return index_build(
        _lines(spark, tables_dir), stop_list(spark, tables_dir),
        f"{work}/term_frequencies", f"{work}/postings", f"{work}/index", f"{work}/document_lengths",
        quarantine_path=f"{work}/quarantine", resume=resume, stop_after=stop_after,
    )


def build_corpus_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four-stage build over corpus and stop files; returns the index rows."""
    return _build(spark, tables_dir).index


INDEX_BUILD_SQL = _SQL_PREFIX + "SELECT term, postings, df, idf FROM ix"


def resume_corpus_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A build stopped after its first two stages, then resumed to the end.

    The resumed run finds the published term-frequency and length folders,
    keeps them, and writes only the postings and index folders; the result
    equals an uninterrupted build.
    """
    work = fresh_work_dir(spark, "index-build")
    _build(spark, tables_dir, resume=True, stop_after="term_frequencies", work=work)
    return _build(spark, tables_dir, resume=True, work=work).index


def corpus_term_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage one: write ``term@doc<TAB>tf`` lines in key order; returns the written lines."""
    work = fresh_work_dir(spark, "tf-job")
    term_frequency_job(_lines(spark, tables_dir), stop_list(spark, tables_dir), f"{work}/out", f"{work}/quarantine")
    return spark.read.text(f"{work}/out", lineSep="\n").withColumnRenamed("value", "line")


TERM_FREQUENCY_JOB_SQL = _SQL_PREFIX + "SELECT term || '@' || doc_id || chr(9) || tf AS line FROM freq"


def corpus_document_length_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage four: write one ``doc<TAB>length`` line per corpus line; returns the written lines."""
    work = fresh_work_dir(spark, "length-job")
    document_length_job(_lines(spark, tables_dir), stop_list(spark, tables_dir), f"{work}/out")
    return spark.read.text(f"{work}/out", lineSep="\n").withColumnRenamed("value", "line")


DOCUMENT_LENGTH_JOB_SQL = _SQL_PREFIX + "SELECT doc_id || chr(9) || doc_len AS line FROM lens"


def run_index_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four stages as separate jobs that hand over text folders; one row per stage with its line counts."""
    lines, stop = _lines(spark, tables_dir), stop_list(spark, tables_dir)
    work = fresh_work_dir(spark, "index-stages")
    tf = term_frequency_job(lines, stop, f"{work}/term_frequencies")
    reports = {
        "term_frequencies": tf,
        "postings": postings_job(read_lines(spark, f"{work}/term_frequencies"), f"{work}/postings"),
        "index": idf_job(read_lines(spark, f"{work}/postings"), tf.n_docs, f"{work}/index"),
        "document_lengths": document_length_job(lines, stop, f"{work}/document_lengths"),
    }
    rows = [(stage, r.n_read, r.n_malformed, r.n_written, tf.n_docs) for stage, r in reports.items()]
    return spark.createDataFrame(
        rows, "stage string, lines_read bigint, malformed bigint, lines_written bigint, n_docs bigint")


INDEX_STAGES_SQL = _SQL_PREFIX + """,
c AS (SELECT (SELECT count(*) FROM corpus_lines) AS lines, (SELECT count(*) FROM malformed) AS bad,
             (SELECT count(*) FROM freq) AS tf, (SELECT count(*) FROM ix) AS terms, (SELECT n_docs FROM n) AS n_docs)
SELECT 'term_frequencies' AS stage, lines AS lines_read, bad AS malformed, tf AS lines_written, n_docs FROM c
UNION ALL SELECT 'postings', tf, 0, terms, n_docs FROM c
UNION ALL SELECT 'index', terms, 0, terms, n_docs FROM c
UNION ALL SELECT 'document_lengths', lines, bad, n_docs, n_docs FROM c
"""


def corpus_index_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the index, then check that its outputs agree; fails if a check fails."""
    built = _build(spark, tables_dir)
    return integrity_checks(spark, built, parse_corpus(_lines(spark, tables_dir)))


INDEX_INTEGRITY_CHECK_SQL = """
SELECT * FROM (VALUES ('sum_tf_equals_sum_doc_len', true), ('df_equals_postings', true), ('df_within_n', true),
  ('idf_not_negative', true), ('postings_ids_known', true), ('lengths_cover_lines', true)) t(check_name, ok)
"""


def corpus_stopword_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences removed by each stop entry; 0 for entries that never match."""
    stop_terms = stopwords_from_lines(table(spark, tables_dir, "stop_lines"))
    return stats.stopword_hits(_parsed(spark, tables_dir), stop_terms, stop_list(spark, tables_dir))


STOPWORD_HITS_SQL = _SQL_PREFIX + """
SELECT s.term, count(t.term) AS n_hits FROM stop s LEFT JOIN tok t ON t.term = s.term GROUP BY s.term
"""

DEFAULT_CANDIDATE_SHARE = 0.5


def corpus_stopword_candidates(spark: SparkSession, tables_dir: str, share: float = DEFAULT_CANDIDATE_SHARE) -> DataFrame:
    """Terms found in at least ``share`` of the documents, as stop-word candidates."""
    if not 0 < share <= 1:
        raise ValueError("share must be in (0, 1]")
    parsed = _parsed(spark, tables_dir)
    n = int(parsed.count())
    tf = corpus_term_frequencies(parsed, stop_list(spark, tables_dir))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    ratio = F.col("df").cast("double") / F.lit(float(n))
    return df.select("term", "df", ratio.alias("ratio")).where(F.col("ratio") >= F.lit(share))


STOPWORD_CANDIDATES_SQL = _SQL_PREFIX + """
SELECT term, df, df::DOUBLE / (SELECT n_docs FROM n) AS ratio FROM ix WHERE df::DOUBLE / (SELECT n_docs FROM n) >= 0.5
"""


def corpus_collection_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(term, cf, df, n_lines) over the whole raw corpus."""
    return stats.collection_frequency(_parsed(spark, tables_dir), stop_list(spark, tables_dir))


COLLECTION_FREQUENCY_SQL = _SQL_PREFIX + """
SELECT term, count(*) AS cf, count(DISTINCT doc_id) AS df, count(DISTINCT (file_name, byte_offset)) AS n_lines
FROM kept GROUP BY term
"""


def corpus_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: lines, malformed lines, documents, ids, tokens, kept tokens, terms, longest document."""
    lines = _lines(spark, tables_dir)
    flagged = flag_corpus(lines)
    return stats.corpus_statistics(flagged, stop_list(spark, tables_dir))


CORPUS_STATISTICS_SQL = _SQL_PREFIX + """
SELECT (SELECT count(*) FROM corpus_lines) AS n_lines, (SELECT count(*) FROM malformed) AS n_malformed,
       (SELECT n_docs FROM n) AS n_docs, (SELECT count(DISTINCT doc_id) FROM parsed) AS n_distinct_ids,
       (SELECT count(*) FROM tok) AS n_tokens, (SELECT count(*) FROM kept) AS n_kept_tokens,
       (SELECT count(DISTINCT term) FROM kept) AS n_terms, (SELECT coalesce(max(doc_len), 0) FROM lens) AS max_doc_len
"""


def corpus_repeated_doc_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids heading two or more well-formed lines, with their line and distinct-text counts."""
    return stats.repeated_doc_ids(_parsed(spark, tables_dir))


REPEATED_DOC_IDS_SQL = _SQL_PREFIX + """
SELECT doc_id, count(*) AS n_lines, count(DISTINCT text) AS n_distinct_texts FROM parsed GROUP BY doc_id HAVING count(*) >= 2
"""


def corpus_document_length_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, n_lines, doc_len) with the lengths of an id's lines summed."""
    return stats.document_length_per_id(_parsed(spark, tables_dir), stop_list(spark, tables_dir))


DOCUMENT_LENGTH_PER_ID_SQL = _SQL_PREFIX + """
SELECT doc_id, count(*) AS n_lines, sum(doc_len) AS doc_len FROM lens GROUP BY doc_id
"""


def corpus_tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(term, doc_id, tf, idf, weight = tf * idf) over the corpus index."""
    parsed = _parsed(spark, tables_dir)
    n = int(parsed.count())
    # Both df and the weights need the tf rows, so they are written once.
    tf = stored(corpus_term_frequencies(parsed, stop_list(spark, tables_dir)), "term-frequencies")
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")).withColumn("idf", idf_column(n))
    return tf.join(df.select("term", "idf"), "term").select(
        "term", "doc_id", "tf", "idf", (F.col("tf") * F.col("idf")).alias("weight")
    )


TFIDF_WEIGHTS_SQL = _SQL_PREFIX + """
SELECT f.term, f.doc_id, f.tf, ix.idf, f.tf * ix.idf AS weight FROM freq f JOIN ix USING (term)
"""


def corpus_top_terms_by_df(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 terms found in the most documents, ranked."""
    tf = corpus_term_frequencies(_parsed(spark, tables_dir), stop_list(spark, tables_dir))
    return top_terms_by_df(tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")), 100)


TOP_TERMS_BY_DF_SQL = _SQL_PREFIX + """
SELECT (row_number() OVER (ORDER BY df DESC, encode(term)))::INTEGER AS rank, term, df FROM ix
ORDER BY df DESC, encode(term) LIMIT 100
"""


def append_corpus_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the corpus, append every batch delivered later, one after another, and return the merged index.

    A batch is the files of one folder. Appending one a second time is rejected.
    """
    stop = stop_list(spark, tables_dir)
    store = AppendableIndex(spark, fresh_work_dir(spark, "appendable-index"))
    store.append(_lines(spark, tables_dir), stop)
    delivered = table(spark, tables_dir, "corpus_batches").withColumn("folder", F.regexp_replace("file_name", "/[^/]*$", ""))
    # One run of the loop for each delivery, as they would come over time.
    folders = [r["folder"] for r in delivered.select("folder").distinct().orderBy("folder").collect()]
    for folder in folders:
        store.append(delivered.where(F.col("folder") == folder).drop("folder"), stop)
    if folders:
        try:
            store.append(delivered.where(F.col("folder") == folders[-1]).drop("folder"), stop)
            raise AssertionError("a repeated batch was accepted")
        except AlreadyAppended:
            pass
    return store.index()


INDEX_APPEND_BATCH_SQL = INDEX_BUILD_SQL.replace(
    "FROM corpus_lines", "FROM (FROM corpus_lines UNION ALL BY NAME FROM corpus_batches)")


def read_document_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the document-length job and import its stored output as (doc_id, doc_len)."""
    return parse_document_lengths(corpus_document_length_job(spark, tables_dir))


READ_DOCUMENT_LENGTHS_SQL = _SQL_PREFIX + "SELECT doc_id, doc_len FROM lens"


def corpus_approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated vocabulary size (within a few percent) from one HyperLogLog sketch."""
    return approx_distinct_terms(_parsed(spark, tables_dir), stop_list(spark, tables_dir))


def corpus_approx_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated document frequency of every term, from one mergeable sketch per term."""
    return approx_document_frequency(_parsed(spark, tables_dir), stop_list(spark, tables_dir))


def corpus_approx_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent terms, found in one pass with bounded error."""
    return approx_top_terms(_parsed(spark, tables_dir), stop_list(spark, tables_dir), k=100)


def corpus_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of per-line document length."""
    return length_quantiles(_parsed(spark, tables_dir), stop_list(spark, tables_dir))
