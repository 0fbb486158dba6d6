"""Near-duplicate documents by SimHash fingerprints.

Every text gets a 64-bit fingerprint; similar texts differ in few bits. Texts
at three differing bits or fewer are linked, and links join into components.

To find all such pairs without comparing everything, a fingerprint is cut
into two halves. Of three differing bits one half holds at most one, so the
two fingerprints share a variant of that half with one bit deleted. Each
fingerprint is indexed under its 64 variants, fingerprints that share one are
joined, and the differing bits are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termforge.llm.components import connected_components
from termforge.llm.work import row_key, saved, slices

MAX_DISTANCE = 3
#: Variants shared by more fingerprints than this are split by the other half.
DENSE = 64


def simhash(text: str | None, shingle: int = 3) -> int:
    """The unsigned 64-bit fingerprint of a text.

    Words are runs of anything but ASCII white space, A-Z in lower case.
    Shingles of ``shingle`` words, repeats included, are hashed with XXH64
    (seed 42); a bit is set when over half the hashes set it. A shorter text
    is one shingle; one without words, or null, gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        parts = [b" ".join(words)]
    else:
        parts = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.array([xxhash.xxh64_intdigest(p, 42) for p in parts], dtype=">u8")
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, bits): the fingerprint of every row, as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = np.array([simhash(t, shingle) for t in part.column("text").to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, bits bigint")


def _variants(value: Column, width: int, offset: int) -> Column:
    """``value`` (``width`` bits) with each bit deleted in turn, numbered from ``offset``."""
    return F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: (
        F.call_function("shiftleft", (i + offset).cast("bigint"), F.lit(width)).bitwiseOR(
            value.bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(1).cast("bigint"), i))))))


def shared_variants(distinct: DataFrame) -> DataFrame:
    """(key, bits, n): the variants of every fingerprint ``bits`` that n > 1 fingerprints share.

    Both sides are shuffled: Spark's estimate of a size leaves out that every
    fingerprint becomes 64 rows, so it would take them for a small table and
    gather them all to broadcast it.
    """
    high = F.shiftrightunsigned("bits", 32)
    low = F.col("bits").bitwiseAND(F.lit(0xFFFFFFFF))
    # Few bytes become 64 rows each, so they are dealt out before, not merged into one task.
    spread = distinct.repartition(int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")), "bits")
    keys = spread.select("bits", F.explode(F.concat(
        _variants(high, 32, 0), _variants(low, 32, 32))).alias("key"))
    sizes = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return keys.hint("merge").join(sizes, "key")


def similar_pairs(distinct: DataFrame) -> DataFrame:
    """All pairs (a, b), a < b, of the distinct fingerprints ``bits`` that differ
    in ``MAX_DISTANCE`` bits or fewer.

    A variant that many fingerprints share is split again: their other halves
    also differ in three bits at most, so one of its quarters differs in one
    bit at most, and the pair meets under a variant of that quarter. This
    loses no pair and keeps every group small.
    """
    high = F.shiftrightunsigned("bits", 32)
    low = F.col("bits").bitwiseAND(F.lit(0xFFFFFFFF))
    shared = saved(shared_variants(distinct), "shared-variants")

    other = F.when(F.shiftright("key", 32) < 32, low).otherwise(high)
    quarters = F.concat(
        _variants(F.shiftright(other, 16), 16, 0), _variants(other.bitwiseAND(F.lit(0xFFFF)), 16, 16))
    rows = shared.where(F.col("n") <= DENSE).select("key", F.lit(-1).cast("bigint").alias("sub"), "bits").union(
        shared.where(F.col("n") > DENSE).select("key", F.explode(quarters).alias("sub"), "bits"))
    a, b = rows.withColumnRenamed("bits", "a"), rows.withColumnRenamed("bits", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE
    return a.hint("merge").join(b, ["key", "sub"]).where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    fingerprint has 16 hex digits; component_id is the smallest doc_id that
    can be reached over links, the row's own included. Rows without an id get
    their component's id; it is null where no row has one. Equal texts share
    a fingerprint, so copies are counted once before any comparison.
    """
    rows = saved(fingerprints(docs, shingle), "fingerprints")
    distinct = rows.groupBy("bits").agg(F.min("doc_id").alias("first"))
    linked = connected_components(similar_pairs(distinct)).withColumnRenamed("node", "bits")
    grouped = distinct.join(linked, "bits", "left").withColumn("root", F.coalesce("component", "bits"))
    ids = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.select("bits", "root").join(ids, "root").select("bits", "component_id")
    return rows.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def deduplicate(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with one row of each component, that of the smallest doc_id.

    Rows are told apart by id and text, so ids may be missing or repeated; a
    row without an id stays only where no other row of its component has one.
    """
    found = near_duplicates(docs.select(row_key().alias("doc_id"), "text"), shingle)
    extra = found.where("doc_id != component_id").select(F.col("doc_id").alias("_key"), F.lit(True).alias("_extra"))
    # The keys get the very type of the found ones: Spark would cast them for the join, and shuffle every text again.
    single = docs.withColumn("_key", row_key().cast(found.schema["doc_id"].dataType)).dropDuplicates(["_key"])
    # An anti join would be moved below the removal of copies, and every text shuffled twice.
    return single.join(extra, "_key", "left").where("_extra IS NULL").select(*docs.columns)
