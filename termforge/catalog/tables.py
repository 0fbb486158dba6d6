"""Loading the input tables of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termforge.functions.text import STANDARD_STOP_WORDS
from termforge.session import is_folder, spread
from termforge.sources.stopwords import StopList
from termforge.streaming.runner import stream_parquet


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the table folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` as a stream of its files; it is one file or a folder of them."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if is_folder(spark, path):
        return stream_parquet(spark, path)
    return stream_parquet(spark, tables_dir, f"{name}.parquet")


def documents(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    """(doc_id, text, extra...) of the documents table, spread over the cluster."""
    return spread(table(spark, tables_dir, "documents").select("doc_id", "text", *extra), "doc_id")


def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus lines table (file_name, byte_offset, line), spread over the cluster."""
    return spread(table(spark, tables_dir, "corpus_lines"), "file_name", "byte_offset")


def stop_list(spark: SparkSession, tables_dir: str) -> StopList:
    """The stop entries of the stop file table (one entry per line)."""
    return StopList.from_lines(table(spark, tables_dir, "stop_lines"))


STANDARD_STOPS = StopList.of(STANDARD_STOP_WORDS)

# The standard stop entries as a DuckDB table expression, for the SQL statements.
STANDARD_STOPS_SQL = "(SELECT unnest(['the','of','and','to','in','is','de','la','der','die']) AS term)"
