"""The four stages of the index build and the threshold job, as file jobs.

Each stage reads its input lines, leaves malformed lines out (optionally
writing them to a quarantine table), publishes one text folder atomically
and reports what it read, rejected and wrote; it fails if its output folder
already exists.  Input lines are parsed once, into a work table that the
output, the quarantine and the counts are taken from.  Only the first stage
reads the corpus again for its counts, since a copy of all texts would cost
more than a second look at their ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termforge.operators.filters import THRESHOLD, filter_above
from termforge.operators.index import idf_column, posting_lists, term_frequency
from termforge.operators.layout import (
    index_line,
    keyed_line,
    length_line,
    packed_key,
    postings_line,
    tf_line,
)
from termforge.operators.text import kept_terms, kept_token_count
from termforge.session import path_exists
from termforge.sinks.files import work_table, write_table, write_text_lines
from termforge.sources.corpus import corpus_quarantine, flag_corpus, parse_corpus
from termforge.sources.keyed_values import flag_keyed_values
from termforge.sources.stopwords import StopList
from termforge.sources.stored import flag_postings, flag_term_frequencies


@dataclass
class JobReport:
    """What a job reports besides its output folder: N where it is known, and lines
    read (malformed ones included), left out as malformed, and written."""

    n_read: int
    n_malformed: int
    n_written: int
    n_docs: int | None = None


class ParsedLines:
    """Input lines after parsing: the well-formed rows, and the malformed lines as they were."""

    def __init__(self, rows: DataFrame, columns: list[str]):
        self.good = rows.where("_ok").drop("_ok", "line")
        self.bad = rows.where("NOT _ok").select(*columns)
        counts = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("_ok")).alias("bad")).first()
        self.n_read, self.n_malformed = counts["n"], counts["bad"]

    def report(self, output: str, n_docs: int | None = None) -> JobReport:
        """The job's report once ``output`` is written."""
        written = lines_in(self.good.sparkSession, output)
        return JobReport(self.n_read, self.n_malformed, written, n_docs)


@contextmanager
def parsed_once(lines: DataFrame, flagged: DataFrame, marker: str) -> Iterator[ParsedLines]:
    """``flagged`` lines, whose ``marker`` is NULL when malformed, parsed once into a work table.

    The table keeps the line itself only where it is malformed.
    """
    ok = F.col(marker).isNotNull()
    rows = flagged.withColumn("line", F.when(~ok, F.col("line"))).withColumn("_ok", ok)
    with work_table(rows, "parsed-lines") as table:
        yield ParsedLines(table, lines.columns)


def lines_in(spark, folder: str) -> int:
    """The number of lines in a text folder."""
    return int(spark.read.text(folder, lineSep="\n").count())


def _must_be_new(spark, output: str) -> None:
    """Fail before any work when the output folder exists."""
    if path_exists(spark, output):
        raise FileExistsError(f"output folder exists: {output}")


def _tie_columns(df: DataFrame) -> list:
    """Columns that make equal sort keys distinct, so a repeated key splits
    across range partitions instead of loading one task.

    Tables of lines carry a line position; text files read with
    ``read_lines`` carry only the file, so the line itself breaks ties.
    """
    ties = [F.col(c) for c in ("file_name", "byte_offset", "line_no") if c in df.columns]
    if len(ties) < 2 and "line" in df.columns:
        ties.append(F.col("line"))
    return ties


# ---- stage one ---------------------------------------------------------------

def corpus_term_frequencies(parsed: DataFrame, stopwords: StopList) -> DataFrame:
    """(term, doc_id, tf) over parsed corpus lines; lines sharing an id merge."""
    return term_frequency(kept_terms(parsed, stopwords))


def write_term_frequencies(tf: DataFrame, output: str) -> None:
    """Write ``term@doc<TAB>tf`` lines in key order.

    Lines and keys are made after the rows were ranged by key, so neither is shuffled.
    """
    key = packed_key(F.col("term"), F.col("doc_id"))
    ranged = tf.select("term", "doc_id", "tf").repartitionByRange(key)
    ordered = ranged.withColumn("_key", key).sortWithinPartitions("_key")
    write_text_lines(ordered.select(tf_line(F.col("term"), F.col("doc_id"), F.col("tf")).alias("line")), output)


def term_frequency_job(lines: DataFrame, stopwords: StopList, output: str, quarantine: str | None = None) -> JobReport:
    """Count each term per document and write ``term@doc<TAB>tf`` lines in key order."""
    write_term_frequencies(corpus_term_frequencies(parse_corpus(lines), stopwords), output)
    spark = lines.sparkSession
    if quarantine is not None:
        write_table(corpus_quarantine(lines), quarantine)
        n_malformed = int(spark.read.parquet(quarantine).count())
    else:
        n_malformed = int(corpus_quarantine(lines).count())
    # Counting all lines reads no text column.
    n_read = int(lines.count())
    return JobReport(n_read, n_malformed, lines_in(spark, output), n_docs=n_read - n_malformed)


# ---- stage two ---------------------------------------------------------------

def postings_text(tf_rows: DataFrame) -> DataFrame:
    """One posting line per term from (term, doc_id, tf) rows, every row one posting."""
    post = posting_lists(tf_rows)
    return post.select(postings_line(F.col("term"), F.col("postings")).alias("line"), F.col("term").alias("_key"))


def postings_job(tf_lines: DataFrame, output: str, quarantine: str | None = None) -> JobReport:
    """Turn stored term-frequency lines into posting lines ordered by term bytes."""
    _must_be_new(tf_lines.sparkSession, output)
    with parsed_once(tf_lines, flag_term_frequencies(tf_lines), "term") as parsed:
        write_text_lines(postings_text(parsed.good), output, [F.col("_key")])
        if quarantine is not None:
            write_table(parsed.bad, quarantine)
        return parsed.report(output)


# ---- stage three -------------------------------------------------------------

def index_text(postings: DataFrame, n_docs: int) -> DataFrame:
    """Index lines from parsed posting lines; each line is handled alone."""
    df = F.size("postings").cast("bigint")
    return postings.select(
        "*",
        index_line(F.col("term"), F.col("postings"), idf_column(n_docs, df)).alias("line"),
        F.col("term").alias("_key"),
    )


def idf_job(posting_lines: DataFrame, n_docs: int, output: str, quarantine: str | None = None) -> JobReport:
    """Add df and idf = ln(N / df) to stored posting lines; write them in term order."""
    if n_docs <= 0:
        raise ValueError("N must be positive")
    _must_be_new(posting_lines.sparkSession, output)
    with parsed_once(posting_lines, flag_postings(posting_lines), "postings") as parsed:
        lines = index_text(parsed.good, n_docs)
        write_text_lines(lines, output, [F.col("_key"), *_tie_columns(lines)])
        if quarantine is not None:
            write_table(parsed.bad, quarantine)
        return parsed.report(output, n_docs)


# ---- stage four --------------------------------------------------------------

def line_lengths(lines: DataFrame, stopwords: StopList) -> DataFrame:
    """Every corpus line with ``doc_id`` (NULL when malformed) and ``doc_len``, without its text."""
    return flag_corpus(lines).withColumn("doc_len", kept_token_count(F.col("text"), stopwords)).drop("text")


def write_lengths(lengths: DataFrame, output: str) -> None:
    """Write ``doc<TAB>length`` lines in key order, one per corpus line."""
    text = lengths.select("*", length_line(F.col("doc_id"), F.col("doc_len")).alias("line"),
                          F.col("doc_id").cast("string").alias("_key"))
    write_text_lines(text, output, [F.col("_key"), *_tie_columns(text)])


def document_length_job(lines: DataFrame, stopwords: StopList, output: str, quarantine: str | None = None) -> JobReport:
    """Count each corpus line's non-stop tokens and write ``doc<TAB>length`` lines."""
    _must_be_new(lines.sparkSession, output)
    with parsed_once(lines, line_lengths(lines, stopwords), "doc_id") as parsed:
        write_lengths(parsed.good, output)
        if quarantine is not None:
            write_table(parsed.bad, quarantine)
        return parsed.report(output, n_docs=parsed.n_read - parsed.n_malformed)


# ---- threshold job -----------------------------------------------------------

def threshold_job(lines: DataFrame, output: str, threshold: int = THRESHOLD, quarantine: str | None = None) -> JobReport:
    """Keep values above ``threshold`` from keyed value lines; write ``key<TAB>value`` lines."""
    _must_be_new(lines.sparkSession, output)
    with parsed_once(lines, flag_keyed_values(lines), "value") as parsed:
        kept = filter_above(parsed.good, threshold)
        text = kept.select("*", keyed_line(F.col("key"), F.col("value")).alias("line"), F.col("key").alias("_key"))
        write_text_lines(text, output, [F.col("_key"), *_tie_columns(text)])
        if quarantine is not None:
            write_table(parsed.bad, quarantine)
        return parsed.report(output)


def threshold_job_files(spark, input_path: str, output_path: str, threshold: int = THRESHOLD,
                        quarantine_path: str | None = None) -> JobReport:
    """The threshold job as one entry point over text files: keyed value files in, one text folder out."""
    from termforge.sources.text_files import read_lines

    return threshold_job(read_lines(spark, input_path), output_path, threshold, quarantine_path)
