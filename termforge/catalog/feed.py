"""Jobs over the document change feed (``doc_feed``) and the stop file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termforge.catalog.tables import stop_list, table, table_stream
from termforge.operators.index import idf_column
from termforge.operators.text import kept_terms
from termforge.plans.feed_changes import posting_changes
from termforge.plans.feed_store import FeedIndex, WindowedTermCounts
from termforge.session import fresh_work_dir
from termforge.sources.feed import current_documents
from termforge.streaming.feed import stream_feed_index, stream_windowed_term_counts
from termforge.streaming.runner import run_to_end

# Shared DuckDB prefix: stop entries and the live documents of the feed.
_SQL_PREFIX = r"""
WITH stop AS (SELECT DISTINCT line AS term FROM stop_lines),
latest AS (SELECT doc_id, max(revision) AS revision FROM doc_feed GROUP BY doc_id),
cur AS (SELECT DISTINCT f.doc_id, f.revision, f.op, coalesce(f.text, '') AS text FROM doc_feed f JOIN latest USING (doc_id, revision)
        WHERE f.op <> 'delete'),
tok AS (SELECT doc_id, unnest(regexp_extract_all(text, '[^ ,";/''\r\n-]+')) AS term FROM cur),
kept AS (SELECT * FROM tok WHERE term NOT IN (SELECT term FROM stop)),
freq AS (SELECT term, doc_id, count(*) AS tf FROM kept GROUP BY term, doc_id),
n AS (SELECT count(*) AS n_docs FROM cur)
"""


def _feed(spark, tables_dir):
    return table(spark, tables_dir, "doc_feed")


def arrival_quarters(feed: DataFrame) -> list[tuple[Column, Column]]:
    """Start and end of every quarter from the feed's first arrival to its last.

    They are plain values of the column's own type, so a filter by them
    reaches the scan, which skips row groups of other quarters.
    """
    arrived = feed.schema["received_at"].dataType
    first = F.date_trunc("quarter", F.min("received_at"))
    starts = feed.agg(F.sequence(first, F.max("received_at").cast("timestamp"), F.expr("interval 3 months")).alias("s"))
    rows = starts.select(F.explode("s").alias("s")).select(
        F.col("s").cast("string"), (F.col("s") + F.expr("interval 3 months")).cast("string").alias("e"))
    return [(F.lit(r.s).cast(arrived), F.lit(r.e).cast(arrived)) for r in rows.collect()]


def upsert_feed_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a term-frequency table in step with the feed, one run per arrival quarter.

    Each run upserts the documents changed in its quarter; the store is then
    snapshotted, and a final run over the whole feed changes nothing.
    Returns the table's (term, doc_id, tf).
    """
    feed = _feed(spark, tables_dir)
    stop = stop_list(spark, tables_dir)
    store = FeedIndex(spark, fresh_work_dir(spark, "feed-index"))
    for start, end in arrival_quarters(feed):
        store.apply(feed.where((F.col("received_at") >= start) & (F.col("received_at") < end)), stop)
    # Snapshot the store, then rerun the whole feed: it must change nothing.
    store.compact()
    store.apply(feed, stop)
    return store.term_frequencies()


INDEX_UPSERT_SQL = _SQL_PREFIX + "SELECT term, doc_id, tf FROM freq"

DEFAULT_AS_OF = "2026-04-01 00:00:00"


def feed_index_as_of(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """(term, df, idf) of the documents live at ``as_of``, replaying rows received by then."""
    docs = current_documents(_feed(spark, tables_dir), as_of=as_of)
    n = int(docs.count())
    tf = kept_terms(docs, stop_list(spark, tables_dir)).groupBy("term", "doc_id").agg(F.count(F.lit(1)).alias("tf"))
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")).withColumn("idf", idf_column(n))


INDEX_AS_OF_SQL = r"""
WITH stop AS (SELECT DISTINCT line AS term FROM stop_lines),
f AS (SELECT * FROM doc_feed WHERE received_at <= TIMESTAMP '2026-04-01 00:00:00'),
latest AS (SELECT doc_id, max(revision) AS revision FROM f GROUP BY doc_id),
cur AS (SELECT DISTINCT f.doc_id, f.revision, coalesce(f.text, '') AS text FROM f JOIN latest USING (doc_id, revision) WHERE f.op <> 'delete'),
tok AS (SELECT doc_id, unnest(regexp_extract_all(text, '[^ ,";/''\r\n-]+')) AS term FROM cur),
kept AS (SELECT * FROM tok WHERE term NOT IN (SELECT term FROM stop)),
dfs AS (SELECT term, count(DISTINCT doc_id) AS df FROM kept GROUP BY term)
SELECT term, df, ln((SELECT count(*) FROM cur)::DOUBLE / df) AS idf FROM dfs
"""


def feed_index_changes(spark: SparkSession, tables_dir: str, since: str = DEFAULT_AS_OF) -> DataFrame:
    """(term, doc_id, old_tf, new_tf) of every posting that changed after ``since``, to update a copy of the index."""
    return posting_changes(_feed(spark, tables_dir), since, stop_list(spark, tables_dir))


INDEX_CHANGES_SQL = _SQL_PREFIX + r""",
f0 AS (SELECT * FROM doc_feed WHERE received_at <= TIMESTAMP '2026-04-01 00:00:00'),
latest0 AS (SELECT doc_id, max(revision) AS revision FROM f0 GROUP BY doc_id),
cur0 AS (SELECT DISTINCT f0.doc_id, f0.revision, coalesce(f0.text, '') AS text FROM f0 JOIN latest0 USING (doc_id, revision)
         WHERE f0.op <> 'delete'),
tok0 AS (SELECT doc_id, unnest(regexp_extract_all(text, '[^ ,";/''\r\n-]+')) AS term FROM cur0),
freq0 AS (SELECT term, doc_id, count(*) AS tf FROM tok0 WHERE term NOT IN (SELECT term FROM stop) GROUP BY term, doc_id)
SELECT term, doc_id, coalesce(freq0.tf, 0) AS old_tf, coalesce(freq.tf, 0) AS new_tf
FROM freq0 FULL JOIN freq USING (term, doc_id) WHERE coalesce(freq0.tf, 0) <> coalesce(freq.tf, 0)
"""


def _run_feed_stream(spark, tables_dir, store_cls, starter):
    work = fresh_work_dir(spark, "feed-stream")
    store = store_cls(spark, f"{work}/store")
    stream = table_stream(spark, tables_dir, "doc_feed")
    run_to_end(starter(stream, store, stop_list(spark, tables_dir), f"{work}/checkpoint"))
    return store


def streaming_feed_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the feed as a stream and maintain df and idf of the live documents."""
    return _run_feed_stream(spark, tables_dir, FeedIndex, stream_feed_index).index()


STREAMING_INDEX_SQL = _SQL_PREFIX + "SELECT term, count(*) AS df, ln((SELECT n_docs FROM n)::DOUBLE / count(*)) AS idf FROM freq GROUP BY term"


def streaming_feed_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the feed as a stream and keep every live document's revision and length."""
    return _run_feed_stream(spark, tables_dir, FeedIndex, stream_feed_index).current_documents()


STREAMING_DOCUMENT_LENGTH_SQL = _SQL_PREFIX + """
SELECT c.doc_id, c.revision, count(k.term) AS doc_len FROM cur c LEFT JOIN kept k USING (doc_id) GROUP BY c.doc_id, c.revision
"""


def streaming_hourly_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the feed as a stream and count term occurrences per hour of change time."""
    return _run_feed_stream(spark, tables_dir, WindowedTermCounts, stream_windowed_term_counts).counts()


STREAMING_WINDOWED_TERM_COUNTS_SQL = r"""
WITH stop AS (SELECT DISTINCT line AS term FROM stop_lines),
rev AS (SELECT DISTINCT doc_id, revision, updated_at, text FROM doc_feed WHERE op = 'upsert' AND text IS NOT NULL),
tok AS (SELECT date_trunc('hour', updated_at) AS window_start, doc_id, unnest(regexp_extract_all(text, '[^ ,";/''\r\n-]+')) AS term FROM rev),
kept AS (SELECT * FROM tok WHERE term NOT IN (SELECT term FROM stop))
SELECT window_start, term, count(*) AS n, count(DISTINCT doc_id) AS n_docs FROM kept GROUP BY window_start, term
"""
