"""Benchmark decontamination: find benchmark passages inside documents.

Documents and benchmark items are compared by winnowed fingerprints: of the
hashes of all k-word runs, the smallest in every sliding window is kept. Two
texts that share a span of ``k + window - 1`` words keep the same fingerprint
somewhere in it, so no shared span of that length can be missed. Fingerprints
are joined, and every hit is extended word by word in both directions; it
counts when the equal words reach the span's length.

A fixed-size bitmap of the benchmark's fingerprints goes to all tasks first,
so that document fingerprints the benchmark cannot have are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termforge.llm.work import row_key, saved, slices

#: Words of a passage that counts as contamination.
SPAN = 10
#: Longest run of words that is hashed as one fingerprint.
RUN = 5
#: The bitmap has 2 ** BITMAP_BITS bits (4 MB), whatever the benchmark's size.
BITMAP_BITS = 25

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_HITS = "array<struct<span:int, print:bigint, at:int, before:array<bigint>, rest:array<bigint>>>"


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of a text's words: runs of ASCII letters and digits, in lower
    case, and of all non-ASCII characters. Null has none."""
    words = _WORD.findall((text or "").encode().lower())
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def winnow(words: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of a text and the word positions where they start.

    Every run of ``span`` words holds one at least, chosen by its words alone.
    """
    run = min(RUN, span)
    n, window = len(words) - run + 1, span - run + 1
    if n < window:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    prints = np.full(n, run, np.uint64)
    for i in range(run):
        prints = (prints ^ words[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        prints ^= prints >> np.uint64(29)
    windows = n - window + 1
    least = prints[:windows].copy()
    for i in range(1, window):
        np.minimum(least, prints[i:i + windows], out=least)
    # A run is kept when it is the smallest of a window that holds it; of all
    # the minima over those windows, only the highest can equal it.
    highest = np.zeros(n, np.uint64)
    for i in range(window):
        np.maximum(highest[i:i + windows], least, out=highest[i:i + windows])
    at = np.flatnonzero(prints == highest)
    return prints[at], at


def _hits(words: np.ndarray, spans: list[int], bitmap: np.ndarray | None) -> list[dict]:
    """Fingerprints that ``bitmap`` has (None: all), each with the words around it."""
    found = []
    for span in spans:
        prints, at = winnow(words, span)
        if bitmap is not None:
            slot = prints >> np.uint64(64 - BITMAP_BITS)
            had = (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
            prints, at = prints[had], at[had]
        signed = words.view(np.int64)
        for p, i in zip(prints.view(np.int64).tolist(), at.tolist()):
            found.append({"span": span, "print": p, "at": i,
                          "before": signed[max(0, i - span):i][::-1].tolist(),
                          "rest": signed[i:i + 2 * span].tolist()})
    return found


def _scan(texts: DataFrame, id_column: str, spans: list[int] | None, bitmap=None) -> DataFrame:
    """(id, row, n_words, hits) for every row. Without ``spans``, each text is
    one benchmark item and its span is ``SPAN`` or its own shorter length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if bitmap is None else bitmap.value
        for part in slices(batches, "text"):
            counts, hits = [], []
            for text in part.column("text").to_pylist():
                words = word_hashes(text)
                counts.append(len(words))
                hits.append(_hits(words, [min(SPAN, len(words))] if spans is None else spans, bits) if len(words) else [])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(counts, pa.int64()), pa.array(hits, _ARROW_HITS)], ["id", "n_words", "hits"])

    kind = texts.schema[id_column].dataType.simpleString()
    found = texts.select(id_column, "text").mapInArrow(run, f"id {kind}, n_words bigint, hits {_HITS}")
    return saved(found.withColumn("row", F.monotonically_increasing_id()), "fingerprints")


_ARROW_HITS = pa.list_(pa.struct([
    ("span", pa.int32()), ("print", pa.int64()), ("at", pa.int32()),
    ("before", pa.list_(pa.int64())), ("rest", pa.list_(pa.int64()))]))


def _bitmap(prints: DataFrame) -> np.ndarray:
    """Bits of the fingerprints' leading bits; at most 2 ** (BITMAP_BITS - 6) rows are collected."""
    slot = F.shiftrightunsigned("print", 64 - BITMAP_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), slot.bitwiseAND(F.lit(63)).cast("int"))
    words = prints.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    bitmap[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return bitmap.view(np.uint64)


def _equal_words(a: str, b: str) -> Column:
    """How many leading elements of two arrays are equal."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    first = F.array_position(same, F.lit(False))
    return F.when(first > 0, first - 1).otherwise(F.size(same)).cast("int")


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What each document (doc_id, text) holds of the benchmark (item_id, text).

    Any ``SPAN`` consecutive words of an item count when a document has them
    in the same order; an item of fewer words counts as a whole. Returns, one
    row for each document row: doc_id, n_words, n_hit (words inside such
    passages), n_items, items (ids as sorted strings) and contaminated. Null
    texts have no words and items without words match nothing. An item
    without an id marks words as hit but is not listed.
    """
    items = _scan(benchmark, "item_id", None).select("id", F.explode("hits").alias("hit")).select(
        F.col("id").cast("string").alias("item"), "hit.span", "hit.print",
        F.col("hit.before").alias("item_before"), F.col("hit.rest").alias("item_rest"))
    spans = sorted(r["span"] for r in items.select("span").distinct().collect())
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(items))
    rows = _scan(docs, "doc_id", spans, bitmap)

    prints = rows.select("row", F.explode("hits").alias("hit")).select("row", "hit.*")
    back = _equal_words("before", "item_before")
    ahead = _equal_words("rest", "item_rest")
    passages = prints.join(items, ["span", "print"]).select(
        "row", "item", "span", (F.col("at") - back).alias("start"), (F.col("at") + ahead).alias("end")).where(
        "end - start >= span")

    merged = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))),
        F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(0).alias("end")),
        lambda seen, x: F.struct(
            (seen["words"] + F.greatest(x["end"] - F.greatest(x["start"], seen["end"]), F.lit(0))).alias("words"),
            F.greatest(seen["end"], x["end"]).alias("end")),
        lambda seen: seen["words"])
    found = passages.groupBy("row").agg(
        merged.alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))
    none = F.array().cast("array<string>")
    return rows.select("row", F.col("id").alias("doc_id"), "n_words").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.size(F.coalesce("items", none)).cast("bigint").alias("n_items"),
        F.coalesce("items", none).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage.

    Rows are told apart by id and text, so ids may be missing or repeated.
    """
    found = find_contamination(docs.select(row_key().alias("doc_id"), "text"), benchmark)
    hit = found.where("contaminated").select(F.col("doc_id").alias("_key")).distinct()
    return docs.withColumn("_key", row_key()).join(hit, "_key", "left_anti").select(*docs.columns)
