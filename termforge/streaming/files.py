"""Streaming jobs over arriving corpus and keyed value files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termforge.operators.index import index_from_term_frequencies
from termforge.plans.feed_store import _BatchFolders
from termforge.operators.filters import THRESHOLD, filter_above
from termforge.plans.jobs import corpus_term_frequencies
from termforge.sources.corpus import corpus_quarantine, parse_corpus
from termforge.sources.keyed_values import keyed_values_quarantine, parse_keyed_values
from termforge.sources.stopwords import StopList
from termforge.streaming.runner import start_batches


class BatchTable(_BatchFolders):
    """An append-only table made of one folder per micro-batch.

    Parts listed in ``SUMMED`` are merged by summing a count per key when a
    snapshot is written; every other part is carried over row for row.
    """

    SUMMED = {
        "term_frequencies": (["term", "doc_id"], "tf"),
        "lines": ([], "n_lines"),
    }

    def table(self, part: str, schema: str) -> DataFrame:
        return self.read(part, schema)

    def merged_parts(self, upto: int) -> dict[str, DataFrame]:
        parts = {}
        for part in self.part_names():
            df = self.read(part, self.part_schema(part), upto)
            if part in self.SUMMED:
                keys, value = self.SUMMED[part]
                df = df.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))
            parts[part] = df
        return parts


CORPUS = "file_name string, byte_offset bigint, doc_id bigint, text string"
CORPUS_QUARANTINE = "file_name string, byte_offset bigint, line string"


def stream_corpus_ingest(lines_stream: DataFrame, store: BatchTable, checkpoint: str, **trigger) -> StreamingQuery:
    """Parse arriving corpus lines into ``corpus``; malformed lines go to ``quarantine``."""

    def handle(batch: DataFrame, delivery: str) -> None:
        batch = batch.persist()
        try:
            store.publish(delivery, {
                "corpus": parse_corpus(batch).select("file_name", "byte_offset", "doc_id", "text"),
                "quarantine": corpus_quarantine(batch).select("file_name", "byte_offset", "line"),
            })
        finally:
            batch.unpersist()

    return start_batches(lines_stream, handle, checkpoint, store=store, **trigger)


VALUES = "file_name string, line_no bigint, key string, value bigint"
VALUES_QUARANTINE = "file_name string, line_no bigint, line string"


def stream_threshold(lines_stream: DataFrame, store: BatchTable, checkpoint: str, threshold: int = THRESHOLD, **trigger) -> StreamingQuery:
    """Emit every arriving keyed value above ``threshold`` once, into ``above``."""

    def handle(batch: DataFrame, delivery: str) -> None:
        batch = batch.persist()
        try:
            store.publish(delivery, {
                "above": filter_above(parse_keyed_values(batch), threshold).select("file_name", "line_no", "key", "value"),
                "quarantine": keyed_values_quarantine(batch).select("file_name", "line_no", "line"),
            })
        finally:
            batch.unpersist()

    return start_batches(lines_stream, handle, checkpoint, store=store, **trigger)


BATCH_TF = "term string, doc_id bigint, tf bigint"
BATCH_LINES = "n_lines bigint"


def stream_index_from_files(lines_stream: DataFrame, store: BatchTable, stopwords: StopList, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep an index current as corpus files arrive.

    Each micro-batch stores its (term, doc_id, tf) rows and its count of
    well-formed lines; the index merges them on read, so lines of one id
    arriving in different files merge into one posting and N and every idf
    reflect all lines received.
    """

    def handle(batch: DataFrame, delivery: str) -> None:
        batch = batch.persist()
        try:
            parsed = parse_corpus(batch)
            store.publish(delivery, {
                "term_frequencies": corpus_term_frequencies(parsed, stopwords),
                "lines": parsed.agg(F.count(F.lit(1)).alias("n_lines")),
                "quarantine": corpus_quarantine(batch).select("file_name", "byte_offset", "line"),
            })
        finally:
            batch.unpersist()

    return start_batches(lines_stream, handle, checkpoint, store=store, **trigger)


def current_index(store: BatchTable) -> DataFrame:
    """(term, postings, df, idf) over every batch applied to ``store``."""
    n = store.table("lines", BATCH_LINES).agg(F.coalesce(F.sum("n_lines"), F.lit(0))).first()[0]
    tf = store.table("term_frequencies", BATCH_TF).groupBy("term", "doc_id").agg(F.sum("tf").alias("tf"))
    return index_from_term_frequencies(tf, int(n))
