"""Streaming jobs over a document change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from termforge.plans.feed_store import FeedIndex, WindowedTermCounts
from termforge.sources.stopwords import StopList
from termforge.streaming.runner import start_batches


def stream_feed_index(feed_stream: DataFrame, store: FeedIndex, stopwords: StopList, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep ``store`` (live documents' tf, lengths, df and idf) current as feed rows arrive.

    Each micro-batch is applied as one idempotent batch folder: per document
    only its newest revision counts, deletes and replacements retract the
    old revision's terms at read time, and late older revisions are ignored.
    """
    return start_batches(feed_stream, lambda df, delivery: store.apply(df, stopwords, batch_id=delivery), checkpoint,
                         store=store, **trigger)


def stream_windowed_term_counts(
    feed_stream: DataFrame, store: WindowedTermCounts, stopwords: StopList, checkpoint: str, **trigger
) -> StreamingQuery:
    """Count term occurrences per event-time window of ``updated_at``.

    A revision is counted once however often or late it arrives: its
    (doc_id, revision) key is recorded with its counts, and later copies are
    anti-joined away.  No watermark drops late rows, since every revision
    must count.
    """
    return start_batches(feed_stream, lambda df, delivery: store.apply(df, stopwords, batch_id=delivery), checkpoint,
                         store=store, **trigger)
