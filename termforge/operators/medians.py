"""Exact medians of groups of any size.

A group is never sorted as a whole. Its values are counted by their highest
16 bits; the counts show which range holds the middle one, and only that range
is looked at again by the next 16 bits. After four passes the value is fixed.
A key with a third of all rows costs the same few counts per task as any
other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termforge.sinks.files import stored

_BITS = 16
_PASSES = 64 // _BITS


def exact_median(values: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """(key, n_values, median) of every distinct key of ``values``.

    The median is the middle value, or the mean of the two middle ones,
    computed without overflow and then rounded to a double. Null values are
    left out; null is a key of its own. ``value`` is a 64-bit integer.
    """
    # With the sign bit flipped, the order of the bits is the order of the values.
    bits = F.col(value).cast("bigint").bitwiseXOR(F.lit(-(2 ** 63)))
    counts = stored(
        values.where(F.col(value).isNotNull()).groupBy(F.col(key).alias("key"), bits.alias("bits")).agg(F.count(F.lit(1)).alias("n")),
        "value-counts")
    sizes = stored(counts.groupBy("key").agg(F.sum("n").alias("n_values")), "group-sizes")
    # The ranks of the two middle values, equal for an odd number; rank counts values before it.
    sought = sizes.select("key", F.lit(0).cast("bigint").alias("high"), F.explode(F.array(
        F.struct(F.lit("lower").alias("side"), F.expr("(n_values - 1) div 2").alias("rank")),
        F.struct(F.lit("upper").alias("side"), F.expr("n_values div 2").alias("rank")))).alias("one")).select("key", "high", "one.*")
    for done in range(_PASSES):
        sought = stored(_narrow(counts, sought, done), "median-ranges")
    found = sought.groupBy("key").agg(F.sum(
        F.col("high").bitwiseXOR(F.lit(-(2 ** 63))).cast("decimal(20,0)")).alias("total"))
    # Twice the median fits a decimal; as text it is rounded to a double once.
    median = (F.col("total").cast("decimal(21,0)") / F.lit(2).cast("decimal(1,0)")).cast("decimal(22,1)")
    return sizes.join(found, F.equal_null(sizes["key"], found["key"])).select(
        sizes["key"], "n_values", median.cast("string").cast("double").alias("median"))


def _narrow(counts: DataFrame, sought: DataFrame, done: int) -> DataFrame:
    """``sought`` (key, high, side, rank) with the next bits of each value, and its rank among those that share them."""
    rest = 64 - _BITS * (done + 1)
    shared = F.shiftrightunsigned("bits", rest + _BITS) if done else F.lit(0).cast("bigint")
    parts = counts.groupBy("key", shared.alias("high"), F.shiftrightunsigned("bits", rest).alias("next")).agg(F.sum("n").alias("n"))
    ranges = parts.select(F.col("key").alias("own"), F.col("high").alias("own_high"), "next", "n")
    joined = sought.join(ranges, F.equal_null("key", "own") & (F.col("high") == F.col("own_high")))
    # The highest bit makes a range's number negative; unsigned order is that of the value itself.
    order = Window.partitionBy("key", "side").orderBy(F.col("next").bitwiseXOR(F.lit(-(2 ** 63))) if rest == 0 else F.col("next"))
    before = F.sum("n").over(order) - F.col("n")
    return joined.withColumn("before", before).where("before <= rank and rank < before + n").select(
        "key", F.col("next").alias("high"), "side", (F.col("rank") - F.col("before")).alias("rank"))
