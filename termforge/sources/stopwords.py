"""Stop entries and how they are applied.

A stop file holds one entry per line, taken whole: no trimming, no case
folding, so ``on `` differs from ``on`` and an empty line is an entry of its
own.  Repeats collapse.  An entry holding a delimiter can never equal a
token but stays in the set.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termforge.sources.text_files import read_lines


def stopwords_from_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct ``line`` value, as column ``term``."""
    return lines.select(F.col("line").alias("term")).where(F.col("term").isNotNull()).distinct()


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Stop entries from the text files under ``path``."""
    return stopwords_from_lines(read_lines(spark, path))


@dataclass(frozen=True)
class StopList:
    """A set of stop entries, held as literals whatever their number.

    Spark evaluates them as a hash lookup inside generated code, with no join
    and no shuffle. A stop list is written by people and does not grow with
    the corpus, so it fits every task.
    """

    entries: tuple[str, ...] = ()

    @staticmethod
    def of(words) -> "StopList":
        """A stop list of the given entries, repeats collapsed."""
        return StopList(entries=tuple(sorted(set(words))))

    @staticmethod
    def from_table(stop_terms: DataFrame) -> "StopList":
        """Build from a DataFrame with a ``term`` column; NULL is no entry."""
        distinct = stop_terms.select("term").where(F.col("term").isNotNull()).distinct()
        return StopList.of(r.term for r in distinct.collect())

    @staticmethod
    def from_lines(lines: DataFrame) -> "StopList":
        """Build from a stop file read as lines (one entry per line, taken whole)."""
        return StopList.from_table(stopwords_from_lines(lines))

    def is_kept(self, term: Column) -> Column:
        """True where ``term`` is not a stop entry."""
        if not self.entries:
            return F.lit(True)
        return ~term.isin(list(self.entries))

    def is_stop(self, term: Column) -> Column:
        if not self.entries:
            return F.lit(False)
        return term.isin(list(self.entries))

    def kept_tokens(self, tokens: Column) -> Column:
        """The array ``tokens`` without stop entries, order and repeats kept."""
        if not self.entries:
            return tokens
        return F.filter(tokens, self.is_kept)

    def remove_from(self, occurrences: DataFrame, term_col: str = "term") -> DataFrame:
        """Drop rows of ``occurrences`` whose ``term_col`` is a stop entry."""
        return occurrences.where(self.is_kept(F.col(term_col)))
