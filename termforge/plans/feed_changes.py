"""What changed in an index since a past moment, from the document change feed alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termforge.functions.text import token_array
from termforge.sources.stopwords import StopList


def _terms(state: str, old: int, new: int, stopwords: StopList) -> Column:
    """The kept tokens of one state of a document, each counting for that state."""
    live = F.col(f"{state}.op") != F.lit("delete")
    tokens = F.when(live, stopwords.kept_tokens(token_array(F.col(f"{state}.text"))))
    counted = F.transform(tokens, lambda t: F.struct(t.alias("term"), F.lit(old).alias("old"), F.lit(new).alias("new")))
    return F.coalesce(counted, F.array().cast("array<struct<term:string,old:int,new:int>>"))


def posting_changes(feed: DataFrame, since: str, stopwords: StopList) -> DataFrame:
    """(term, doc_id, old_tf, new_tf) where a posting's tf differs between ``since`` and now.

    A posting that one of the states lacks has tf 0 there. One aggregation
    finds both states of each document, and only documents with a newer
    revision are tokenised.
    """
    then = F.col("received_at") <= F.lit(since).cast(feed.schema["received_at"].dataType)
    state = F.struct("revision", "op", "text")
    both = feed.groupBy("doc_id").agg(
        F.max_by(state, F.when(then, F.col("revision"))).alias("before"),
        F.max_by(state, F.col("revision")).alias("after"),
    )
    revised = both.where(~F.col("before.revision").eqNullSafe(F.col("after.revision")))
    terms = F.concat(_terms("before", 1, 0, stopwords), _terms("after", 0, 1, stopwords))
    return (
        revised.select("doc_id", F.explode(terms).alias("t"))
        .groupBy("t.term", "doc_id")
        .agg(F.sum("t.old").alias("old_tf"), F.sum("t.new").alias("new_tf"))
        .where(F.col("old_tf") != F.col("new_tf"))
    )
