"""Streaming jobs over tables that are folders of several files."""

import datetime as dt

import pytest

from termforge.catalog import feed, files

HOUR = dt.datetime(2026, 1, 1, 5)

# Made-up rows; every table is written as two files.
TABLES = {
    "corpus_lines": ("file_name string, byte_offset long, line string", [("a.txt", 0, "1,cat dog"), ("b.txt", 0, "2 cat")]),
    "value_lines": ("file_name string, line_no long, line string", [("v.txt", 0, "7 50"), ("v.txt", 1, "8 20")]),
    "stop_lines": ("line string, line_no long", [("the", 0), ("of", 1)]),
    "search_queries": ("query_id long, query string, asked_at timestamp", [(8, "bird", HOUR), (9, "dog", HOUR)]),
    "doc_feed": (
        "doc_id long, revision long, op string, text string, lang string, source string, updated_at timestamp, received_at timestamp",
        [(1, 1, "upsert", "cat dog", "en", "api", HOUR, HOUR), (2, 1, "upsert", "cat", "en", "api", HOUR, HOUR)]),
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("job, columns, expected", [
    (files.streaming_ingest_corpus, ["doc_id", "text"], [(1, "cat dog"), (2, "cat")]),
    (feed.streaming_feed_lengths, ["doc_id", "revision", "doc_len"], [(1, 1, 2), (2, 1, 1)]),
    (files.streaming_index_from_corpus_files, ["term", "df"], [("cat", 2), ("dog", 1)]),
    (feed.streaming_feed_index, ["term", "df"], [("cat", 2), ("dog", 1)]),
    (feed.streaming_hourly_term_counts, ["window_start", "term", "n"], [(HOUR, "cat", 2), (HOUR, "dog", 1)]),
    (files.streaming_values_above_threshold, ["key", "value"], [("7", 50)]),
])
def test_every_file_of_a_table_is_streamed(spark, folders, job, columns, expected):
    assert sorted(tuple(r) for r in job(spark, folders).select(*columns).collect()) == expected
