"""Jobs over stored index files of earlier runs: ``tf_lines`` (term@doc<TAB>tf)
and ``posting_lines`` (term<TAB> doc/tf ...)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termforge.catalog.tables import table
from termforge.operators.segments import merge_posting_segments, merge_tf_segments, segment_statistics
from termforge.plans.build import index_from_stored_tf
from termforge.plans.jobs import idf_job, index_text, postings_job
from termforge.session import fresh_work_dir, spread
from termforge.sinks.files import write_table
from termforge.sources.stored import (
    flag_postings,
    parse_postings,
    parse_term_frequencies,
    stored_postings_quarantine,
    stored_tf_quarantine,
)

_TF_SQL_PREFIX = r"""
WITH m AS (SELECT file_name, line_no, line,
                  regexp_extract(line, '(?s)^(.+)@(-?[0-9]+)\t([0-9]+)$', ['term', 'd', 't']) AS g FROM tf_lines),
tfp AS (SELECT file_name, line_no, line, g.term AS term, TRY_CAST(g.d AS BIGINT) AS doc_id, TRY_CAST(g.t AS BIGINT) AS tf FROM m),
good AS (SELECT file_name, line_no, term, doc_id, tf FROM tfp WHERE term <> '' AND doc_id IS NOT NULL AND tf IS NOT NULL),
bad AS (SELECT file_name, line_no, line FROM tfp WHERE NOT (term <> '' AND doc_id IS NOT NULL AND tf IS NOT NULL)),
n AS (SELECT count(DISTINCT doc_id) AS n_docs FROM good)
"""

_POSTINGS_SQL_PREFIX = r"""
WITH s AS (SELECT file_name, line_no, line, contains(line, chr(9)) AS has_tab,
                  regexp_extract(line, '(?s)^(.*)\t([^\t]*)$', 1) AS term,
                  regexp_extract(line, '(?s)^(.*)\t([^\t]*)$', 2) AS rest FROM posting_lines),
p AS (SELECT *, list_transform(regexp_extract_all(rest, '-?[0-9]+/[0-9]+'),
                 lambda x: {'doc_id': TRY_CAST(split_part(x, '/', 1) AS BIGINT), 'tf': TRY_CAST(split_part(x, '/', 2) AS BIGINT)}) AS ps
      FROM s),
v AS (SELECT *, has_tab AND term <> '' AND regexp_full_match(rest, ' *-?[0-9]+/[0-9]+( +-?[0-9]+/[0-9]+)* *')
                AND list_bool_and(list_transform(ps, lambda q: q.doc_id IS NOT NULL AND q.tf IS NOT NULL)) AS ok FROM p),
good AS (SELECT file_name, line_no, term, list_sort(ps) AS postings FROM v WHERE ok),
bad AS (SELECT file_name, line_no, line FROM v WHERE NOT coalesce(ok, false))
"""


def _tf_lines(spark, tables_dir):
    return spread(table(spark, tables_dir, "tf_lines"), "file_name", "line_no")


def _posting_lines(spark, tables_dir):
    return spread(table(spark, tables_dir, "posting_lines"), "file_name", "line_no")


def import_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored term-frequency lines as a typed table, written with their quarantine."""
    lines = _tf_lines(spark, tables_dir)
    work = fresh_work_dir(spark, "stored-tf")
    write_table(parse_term_frequencies(lines), f"{work}/table")
    write_table(stored_tf_quarantine(lines), f"{work}/quarantine")
    return spark.read.parquet(f"{work}/table").select("file_name", "line_no", "term", "doc_id", "tf")


READ_TERM_FREQUENCIES_SQL = _TF_SQL_PREFIX + "SELECT file_name, line_no, term, doc_id, tf FROM good"


def quarantine_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored term-frequency lines that do not follow the layout, in their own table."""
    path = write_table(stored_tf_quarantine(_tf_lines(spark, tables_dir)), fresh_work_dir(spark, "tf-quarantine"))
    return spark.read.parquet(path).select("file_name", "line_no", "line")


STORED_TF_QUARANTINE_SQL = _TF_SQL_PREFIX + "SELECT file_name, line_no, line FROM bad"


def import_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posting lines as a typed table, written with their quarantine."""
    lines = _posting_lines(spark, tables_dir)
    work = fresh_work_dir(spark, "stored-postings")
    write_table(parse_postings(lines), f"{work}/table")
    write_table(stored_postings_quarantine(lines), f"{work}/quarantine")
    return spark.read.parquet(f"{work}/table").select("file_name", "line_no", "term", "postings")


READ_POSTINGS_SQL = _POSTINGS_SQL_PREFIX + "SELECT file_name, line_no, term, postings FROM good"


def quarantine_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posting lines that do not parse, in their own table."""
    path = write_table(stored_postings_quarantine(_posting_lines(spark, tables_dir)), fresh_work_dir(spark, "postings-quarantine"))
    return spark.read.parquet(path).select("file_name", "line_no", "line")


STORED_POSTINGS_QUARANTINE_SQL = _POSTINGS_SQL_PREFIX + "SELECT file_name, line_no, line FROM bad"


def stored_postings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage two over stored term-frequency files: one posting line per term."""
    work = fresh_work_dir(spark, "postings-job")
    postings_job(_tf_lines(spark, tables_dir), f"{work}/out", f"{work}/quarantine")
    return spark.read.text(f"{work}/out", lineSep="\n").withColumnRenamed("value", "line")


POSTINGS_JOB_SQL = _TF_SQL_PREFIX + r"""
SELECT term || chr(9) || ' ' || string_agg(doc_id || '/' || tf || ' ', '' ORDER BY doc_id, tf) || ' ' AS line
FROM good GROUP BY term
"""


def distinct_doc_ids(rows: DataFrame) -> int:
    """The number of distinct doc ids among ``rows`` (the corpus size of a stored run)."""
    return int(rows.select("doc_id").distinct().count())


def stored_idf_job(spark: SparkSession, tables_dir: str, n_docs: int | None = None) -> DataFrame:
    """Stage three over stored posting files: df and idf added to each line.

    N defaults to the number of distinct doc ids across all segments, whose
    documents are disjoint.
    """
    lines = _posting_lines(spark, tables_dir)
    if n_docs is None:
        n_docs = distinct_doc_ids(parse_postings(lines).select(F.explode("postings.doc_id").alias("doc_id")))
    work = fresh_work_dir(spark, "idf-job")
    idf_job(lines, n_docs, f"{work}/out", f"{work}/quarantine")
    # The written folder holds the same lines in term order; this returns
    # them with the key of the input line each came from.
    return index_text(parse_postings(lines), n_docs).select("file_name", "line_no", "line")


def stored_tf_to_index(spark: SparkSession, tables_dir: str, n_docs: int | None = None) -> DataFrame:
    """Stages two and three over stored term-frequency files, given N.

    N defaults to the number of distinct doc ids in the stored rows.
    """
    lines = _tf_lines(spark, tables_dir)
    if n_docs is None:
        n_docs = distinct_doc_ids(parse_term_frequencies(lines))
    work = fresh_work_dir(spark, "stored-tf-index")
    built = index_from_stored_tf(lines, n_docs, f"{work}/postings", f"{work}/index", f"{work}/quarantine")
    return built.index


INDEX_FROM_STORED_TF_SQL = _TF_SQL_PREFIX + """
SELECT term, list({'doc_id': doc_id, 'tf': tf} ORDER BY doc_id, tf) AS postings, count(*) AS df,
       ln((SELECT n_docs FROM n)::DOUBLE / count(*)) AS idf FROM good GROUP BY term
"""


def merge_stored_tf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored term-frequency runs merged into one table; tf summed per (term, doc_id)."""
    return merge_tf_segments(parse_term_frequencies(_tf_lines(spark, tables_dir)))


MERGE_TF_SEGMENTS_SQL = _TF_SQL_PREFIX + "SELECT term, doc_id, sum(tf) AS tf, count(*) AS n_lines FROM good GROUP BY term, doc_id"


def merge_stored_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting lists of all segments merged into one list per term."""
    return merge_posting_segments(parse_postings(_posting_lines(spark, tables_dir)))


MERGE_POSTING_SEGMENTS_SQL = _POSTINGS_SQL_PREFIX + """,
e AS (SELECT term, unnest(postings) AS q FROM good),
sums AS (SELECT term, q.doc_id AS doc_id, sum(q.tf) AS tf FROM e GROUP BY term, q.doc_id),
nl AS (SELECT term, count(*) AS n_lines FROM good GROUP BY term)
SELECT s.term, list({'doc_id': s.doc_id, 'tf': s.tf} ORDER BY s.doc_id) AS postings, count(*) AS df, any_value(nl.n_lines) AS n_lines
FROM sums s JOIN nl USING (term) GROUP BY s.term
"""


def stored_segment_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored posting segment: lines, malformed lines, terms, postings, documents and longest line."""
    return segment_statistics(flag_postings(_posting_lines(spark, tables_dir)))


SEGMENT_STATISTICS_SQL = _POSTINGS_SQL_PREFIX + r""",
seg AS (SELECT regexp_replace(file_name, '/[^/]*$', '') AS segment, * FROM v),
per AS (SELECT segment, count(*) AS n_lines, count(*) FILTER (WHERE NOT coalesce(ok, false)) AS n_malformed,
               coalesce(sum(len(ps)) FILTER (WHERE ok), 0) AS n_postings,
               coalesce(max(len(ps)) FILTER (WHERE ok), 0) AS max_line_postings FROM seg GROUP BY segment),
t AS (SELECT segment, count(DISTINCT term) AS n_terms FROM seg WHERE ok GROUP BY segment),
d AS (SELECT segment, count(DISTINCT q.doc_id) AS n_documents FROM (SELECT segment, unnest(ps) AS q FROM seg WHERE ok) GROUP BY segment)
SELECT per.segment, n_lines, n_malformed, coalesce(n_terms, 0) AS n_terms, n_postings, coalesce(n_documents, 0) AS n_documents, max_line_postings
FROM per LEFT JOIN t USING (segment) LEFT JOIN d USING (segment)
"""
