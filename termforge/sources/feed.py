"""Document change feeds: (doc_id, revision, op, text, ...) rows.

A higher revision of a document is newer; rows sharing (doc_id, revision)
are copies.  The current state of a document is its highest revision, and
the document is absent when that revision is a delete.  Arrival order does
not matter, so late or redelivered rows never undo a newer change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_revisions(feed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per doc_id with its highest revision, op and the ``extra`` columns.

    ``max_by`` is aggregated partially on the map side, so a document
    revised millions of times still sends one row per task to the shuffle.
    """
    extra = extra or []
    cols = ["op", "text"] + [c for c in extra if c not in ("op", "text")]
    latest = feed.groupBy("doc_id").agg(
        F.max("revision").alias("revision"),
        F.max_by(F.struct(*cols), "revision").alias("_latest"),
    )
    return latest.select("doc_id", "revision", *[F.col(f"_latest.{c}").alias(c) for c in cols])


def current_documents(feed: DataFrame, as_of=None, extra: list[str] | None = None) -> DataFrame:
    """The live documents of a feed: latest revision, deletes removed.

    ``as_of`` (a timestamp or its text) keeps only rows received by then.
    Columns: doc_id, revision, op, text (NULL as empty) and ``extra``.
    """
    if as_of is not None:
        # Compare in the column's own type (with or without time zone).
        feed = feed.where(F.col("received_at") <= F.lit(as_of).cast(feed.schema["received_at"].dataType))
    latest = latest_revisions(feed, extra)
    return latest.where(F.col("op") != F.lit("delete")).withColumn("text", F.coalesce("text", F.lit("")))
