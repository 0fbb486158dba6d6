"""Streaming jobs that read corpus and keyed value lines as arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termforge.catalog.corpus import INDEX_BUILD_SQL, READ_CORPUS_SQL
from termforge.catalog.tables import stop_list, table_stream
from termforge.catalog.values import READ_KEYED_VALUES_SQL
from termforge.session import fresh_work_dir
from termforge.streaming.files import (
    CORPUS,
    VALUES,
    BatchTable,
    current_index,
    stream_corpus_ingest,
    stream_index_from_files,
    stream_threshold,
)
from termforge.streaming.runner import run_to_end


def streaming_ingest_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest corpus lines as a stream into a typed corpus table, quarantining malformed lines."""
    work = fresh_work_dir(spark, "corpus-stream")
    store = BatchTable(spark, f"{work}/store")
    run_to_end(stream_corpus_ingest(table_stream(spark, tables_dir, "corpus_lines"), store, f"{work}/checkpoint"))
    return store.table("corpus", CORPUS)


def streaming_values_above_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the threshold job continuously over keyed value lines; each kept value once."""
    work = fresh_work_dir(spark, "threshold-stream")
    store = BatchTable(spark, f"{work}/store")
    run_to_end(stream_threshold(table_stream(spark, tables_dir, "value_lines"), store, f"{work}/checkpoint"))
    return store.table("above", VALUES)


def streaming_index_from_corpus_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the index current while corpus lines arrive as a stream."""
    work = fresh_work_dir(spark, "index-stream")
    store = BatchTable(spark, f"{work}/store")
    stop = stop_list(spark, tables_dir)
    run_to_end(stream_index_from_files(table_stream(spark, tables_dir, "corpus_lines"), store, stop, f"{work}/checkpoint"))
    return current_index(store)


# The streamed results equal their batch counterparts once every line has arrived.

STREAMING_CORPUS_INGEST_SQL = READ_CORPUS_SQL
STREAMING_THRESHOLD_SQL = READ_KEYED_VALUES_SQL + " WHERE value > 30"
STREAMING_INDEX_FROM_FILES_SQL = INDEX_BUILD_SQL
