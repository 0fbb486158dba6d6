"""Helpers shared by the operators: work tables, Arrow slices, labelled samples."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termforge.session import fresh_work_dir

#: Text handled at once by a Python worker; a longer text makes a slice of its own.
SLICE_BYTES = 4 << 20


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a table in the shared work folder and read back.

    Later jobs read the table instead of repeating the work, on any executor.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """A key of a row by its doc_id and a digest of its text.

    It is the same whenever the row is read, never null, and orders rows by
    id, those without one last. Rows that share it are copies.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("nameless"), F.col("doc_id").alias("id"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))


def slices(batches: Iterable[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``size`` bytes of the column ``text``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int, usable: Column) -> DataFrame:
    """At most ``per_class`` labelled texts of either class: (doc_id, text, label, weight).

    ``label`` names the 0/1 column of ``labels`` (doc_id, ...); rows where it is
    null, or for which ``usable`` is not true, are left out. The choice goes by
    a hash of the id, so it is the same in every run and unrelated to order.
    weight says how many usable labels each text stands for. The chosen ids
    number ``2 * per_class`` at most, which bounds their broadcast.
    """
    known = labels.where(usable & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).select(
        "doc_id", F.col(label).cast("int").alias("label"))
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = None
    for value, total in sorted(totals.items()):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        part = part.withColumn("weight", F.lit(total / min(total, per_class)))
        chosen = part if chosen is None else chosen.unionByName(part)
    if chosen is None:
        chosen = known.withColumn("weight", F.lit(1.0))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")


class Logistic:
    """Logistic regression on standardised columns and their products of two.

    ``fit`` takes rows of measures, 0/1 labels and row weights; ``score`` gives
    the probability of label 1. With one class only, the score is that class.
    """

    def fit(self, x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> Logistic:
        self.mean, self.spread = x.mean(axis=0), x.std(axis=0) + 1e-9
        self.only = float(y[0]) if len(set(y.tolist())) == 1 else None
        a = self._terms(x)
        self.factors = np.zeros(a.shape[1])
        weights = weights / weights.mean()
        for _ in range(30 if self.only is None else 0):
            p = self._probability(a)
            slope = a.T @ (weights * (y - p)) - self.factors
            bend = (a * (weights * p * (1 - p))[:, None]).T @ a + np.eye(a.shape[1])
            step = np.linalg.solve(bend, slope)
            self.factors += step * min(1.0, 5.0 / (np.abs(step).max() + 1e-9))
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        if self.only is not None:
            return np.full(len(x), self.only)
        return self._probability(self._terms(x))

    def _terms(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.spread, -6, 6)
        n = z.shape[1]
        return np.column_stack([np.ones(len(z)), z, *(z[:, i] * z[:, j] for i in range(n) for j in range(i, n))])

    def _probability(self, a: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(a @ self.factors, -40, 40)))
