"""Which filter removes what, and what it would remove without the others.

Filters that run one after another hide each other: what the first removes,
the later ones never see. The audit counts every order of the filters. A
document's failures make a mask, and documents of a mask behave alike, so the
counts of 32 masks say all about five filters. The sets of active filters are
walked in Gray-code order: each step turns one filter on or off, updates how
many active filters each mask fails, and adds or takes off the documents of
the masks that come back or go. A step of an order is then the difference of
two of the 32 results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termforge.llm.work import saved

#: The filters in the order of their bits: too short, too repetitive, too many
#: capitals, symbols, copy of an earlier document.
FILTERS = "ABCDE"
_COPY = 1 << FILTERS.index("E")
#: Parts whose orders are written out at once.
_PARTS = 256


@dataclass(frozen=True)
class FilterLimits:
    """A text fails A under ``min_words`` words, B with less than ``min_distinct``
    percent distinct words, C with over ``max_capitals`` percent capitals A-Z,
    and D with any of ``symbols`` (the inside of a character class)."""

    min_words: int = 50
    min_distinct: int = 65
    max_capitals: int = 5
    symbols: str = "#$%&*|"


def find_failures(docs: DataFrame, part: str = "source", limits: FilterLimits = FilterLimits()) -> DataFrame:
    """(doc_id, part, fails, digest) for every row of ``docs`` (doc_id, text, ``part``).

    fails has a bit for each of the filters A to D that the whole text fails;
    whether it is a copy shows only beside the others, by the digest. A null
    text counts as empty, a null part as the empty string.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.select(
        "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text.alias("text"),
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"))
    n = F.size("words").cast("long")
    failed = [
        n < limits.min_words,
        100 * F.size(F.array_distinct("words")).cast("long") < limits.min_distinct * n,
        100 * F.regexp_count("text", F.lit("[A-Z]")).cast("long") > limits.max_capitals * F.length("text").cast("long"),
        F.col("text").rlike(f"[{limits.symbols}]"),
    ]
    bits = sum((F.when(f, F.lit(1 << i)).otherwise(0) for i, f in enumerate(failed)), F.lit(0))
    return words.select("doc_id", "part", bits.alias("fails"), F.unhex(F.sha2("text", 256)).alias("digest"))


def audit_filters(failures: DataFrame, marks: DataFrame) -> DataFrame:
    """Counts of every part, order of the filters and step.

    ``failures`` comes from ``find_failures``; ``marks`` (doc_id and 0/1
    columns) says which documents one would hate to lose or like to. Returns
    part, filter_order, step, and of the step's filter: kept (documents left
    after it), removed, redundant (failing, but removed earlier),
    unique_fails (failing it alone), ``<mark>_lost`` for each mark (marked
    documents removed) and shapley (removed, summed over all orders).

    Of equal texts all but the row of the smallest doc_id fail E, over all
    parts; rows without a doc_id come last, and of repeated rows one is
    spared. A doc_id that is marked twice has the highest of its marks; null
    is no mark. An empty table gives no rows.
    """
    names = [c for c in marks.columns if c != "doc_id"]
    known = marks.where("doc_id is not null").groupBy("doc_id").agg(
        *(F.coalesce(F.max(F.when(F.col(c) == 1, 1)), F.lit(0)).alias(f"mark{i}") for i, c in enumerate(names)))
    counts = ["rows", *(f"mark{i}" for i in range(len(names)))]
    rows = saved(failures.join(known, "doc_id", "left").select(
        "doc_id", "part", "fails", "digest", F.lit(1).alias("rows"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in counts[1:])), "filter-failures")

    # All rows as copies, then the first of every text moved to where it fails no E.
    first = rows.groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "part", "fails", *counts)).alias("row"))
    first = first.select("row.*")
    moved = [rows.select("part", (F.col("fails") + _COPY).alias("mask"), *counts),
             first.select("part", F.col("fails").alias("mask"), *counts),
             first.select("part", (F.col("fails") + _COPY).alias("mask"), *(-F.col(c) for c in counts)).toDF("part", "mask", *counts)]
    cells = moved[0].unionByName(moved[1]).unionByName(moved[2]).groupBy("part", "mask").agg(
        *(F.sum(c).alias(c) for c in counts))
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", F.array(*counts).alias("counts"))).alias("cells"))
    columns = ["kept", "removed", "redundant", "unique_fails", *(f"{c}_lost" for c in names), "shapley"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _PARTS):
                some = batch.slice(at, _PARTS).to_pylist()
                table = np.zeros((len(some), 1 << len(FILTERS), len(counts)), np.int64)
                for i, row in enumerate(some):
                    for cell in row["cells"]:
                        table[i, cell["mask"]] = cell["counts"]
                orders, found = count_orders(table)
                steps = len(FILTERS)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat([r["part"] for r in some], len(orders) * steps), pa.string()),
                    pa.array(np.tile(np.repeat(orders, steps), len(some)), pa.string()),
                    pa.array(np.tile(np.arange(1, steps + 1, dtype=np.int32), len(some) * len(orders))),
                    *(pa.array(np.ascontiguousarray(found[..., c]).reshape(-1)) for c in range(found.shape[-1]))],
                    ["part", "filter_order", "step", *columns])

    return parts.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"`{c}` bigint" for c in columns))


def survivors(cells: np.ndarray) -> np.ndarray:
    """What is left under every set of active filters.

    ``cells`` counts the documents of each part (first axis) by the mask of
    the filters they fail (second); so does the result by the mask of the
    active filters.
    """
    masks = np.arange(cells.shape[1])
    failing = np.zeros(len(masks), np.int64)  # active filters that each mask fails
    left = cells.sum(axis=1)
    states = np.empty_like(cells)
    states[:, 0] = left
    active = 0
    for step in range(1, len(masks)):
        toggled = step & -step  # the one bit in which neighbouring Gray codes differ
        active ^= toggled
        touched = masks[masks & toggled > 0]
        if active & toggled:
            left = left - cells[:, touched[failing[touched] == 0]].sum(axis=1)
            failing[touched] += 1
        else:
            failing[touched] -= 1
            left = left + cells[:, touched[failing[touched] == 0]].sum(axis=1)
        states[:, active] = left
    return states


def count_orders(cells: np.ndarray) -> tuple[list[str], np.ndarray]:
    """All orders of the filters, and (part, order, step, number) with the numbers
    of ``audit_filters`` in its order."""
    states = survivors(cells)
    orders = list(permutations(range(len(FILTERS))))
    bit = 1 << np.array(orders)
    after = np.cumsum(bit, axis=1)
    left, lost = states[:, after], states[:, after - bit] - states[:, after]
    masks = np.arange(cells.shape[1])
    failing = np.stack([cells[:, masks & 1 << f > 0, 0].sum(axis=1) for f in range(len(FILTERS))], axis=1)
    removed = lost[..., 0]
    shapley = np.stack([removed[:, np.array(orders) == f].sum(axis=1) for f in range(len(FILTERS))], axis=1)
    found = [left[..., 0], removed, failing[:, orders] - removed, cells[:, bit, 0],
             *(lost[..., c] for c in range(1, cells.shape[2])), shapley[:, orders]]
    return ["".join(FILTERS[f] for f in order) for order in orders], np.stack(found, axis=-1)
