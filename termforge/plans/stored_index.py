"""An index kept on disk with its corpus size, for use without its corpus.

The folder holds three tables: ``term_frequencies`` (term, doc_id, tf),
``terms`` (term, df) and ``corpus`` (n_docs). ``corpus`` is written last and
marks the index as complete: a folder without it does not open.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termforge.operators.index import document_frequency, idf_column
from termforge.operators.search import ranked_search, term_lookup
from termforge.session import path_exists
from termforge.sources.stopwords import StopList


@dataclass(frozen=True)
class StoredIndex:
    """A reopened index: N, (term, doc_id, tf) and (term, df)."""

    n_docs: int
    term_frequencies: DataFrame
    terms: DataFrame

    def lookup(self, terms: list[str]) -> DataFrame:
        """Postings, df and idf of the given terms."""
        return term_lookup(self.term_frequencies, self.n_docs, terms)

    def search(self, query: str, stopwords: StopList, k: int = 10) -> DataFrame:
        """The ``k`` documents of highest summed tf * idf for a query text."""
        return ranked_search(self.term_frequencies, self.n_docs, query, stopwords, k)

    def weigh(self, tf: DataFrame) -> DataFrame:
        """(doc_id, term, tf, df, weight) of other documents' tf rows, by this index's N and df.

        A term that the index lacks has df 0 and no weight.
        """
        weight = F.when(F.col("df") > 0, F.col("tf") * idf_column(self.n_docs))
        return (
            tf.join(self.terms, "term", "left")
            .withColumn("df", F.coalesce("df", F.lit(0).cast("bigint")))
            .select("doc_id", "term", "tf", "df", weight.alias("weight"))
        )


def store_index(tf: DataFrame, n_docs: int, path: str) -> str:
    """Write an index from its (term, doc_id, tf) rows and corpus size; fails if ``path`` exists."""
    spark = tf.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(path)
    tf.select("term", "doc_id", "tf").write.parquet(f"{path}/term_frequencies")
    stored = spark.read.parquet(f"{path}/term_frequencies")
    document_frequency(stored).write.parquet(f"{path}/terms")
    spark.range(1).select(F.lit(n_docs).cast("bigint").alias("n_docs")).write.parquet(f"{path}/corpus")
    return path


def open_index(spark: SparkSession, path: str) -> StoredIndex:
    """Open an index written by ``store_index``; fails if its writing did not finish."""
    if not path_exists(spark, f"{path}/corpus/_SUCCESS"):
        raise FileNotFoundError(f"no complete index in {path}")
    return StoredIndex(
        n_docs=spark.read.parquet(f"{path}/corpus").first()["n_docs"],
        term_frequencies=spark.read.parquet(f"{path}/term_frequencies"),
        terms=spark.read.parquet(f"{path}/terms"),
    )
