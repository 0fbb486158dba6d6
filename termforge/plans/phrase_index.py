"""An index with word positions that answers exact phrases.

The folder holds tables of the well-formed corpus lines, stop words included:

* ``lines`` (file_name, byte_offset, doc_id, tokens), one row per line
* ``positions`` (term, next, file_name, byte_offset, doc_id, position), one row
  per token with the token after it; each file covers some of the lines and is
  sorted by term and next
* ``words`` (term, found), how often each term occurs
* ``quarantine``, the malformed lines, written last: it marks the index as complete

A phrase is looked up by its rarest word and that word's neighbour. Phrases of
one or two words are answered by that alone. Longer ones are then compared with
the tokens of the few lines where the pair stands. So the work for a phrase
follows its rarest pair, and all positions stay where they were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termforge.functions.text import token_array
from termforge.session import path_exists
from termforge.sinks.files import stored
from termforge.sources.corpus import corpus_quarantine, parse_corpus

LINE = ["file_name", "byte_offset"]


class PhraseIndex:
    """A stored phrase index."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        """Opens the index in ``path``; fails if its writing did not finish."""
        if not path_exists(spark, f"{path}/quarantine/_SUCCESS"):
            raise FileNotFoundError(f"no complete index in {path}")
        self.lines = spark.read.parquet(f"{path}/lines")
        self.positions = spark.read.parquet(f"{path}/positions")
        self.words = spark.read.parquet(f"{path}/words")
        self.quarantine = spark.read.parquet(f"{path}/quarantine")

    @classmethod
    def store(cls, lines: DataFrame, path: str) -> PhraseIndex:
        """Indexes corpus ``lines`` (file_name, byte_offset, line); fails if ``path`` exists."""
        spark = lines.sparkSession
        if path_exists(spark, path):
            raise FileExistsError(path)
        tokens = parse_corpus(lines).select(*LINE, "doc_id", token_array("text").alias("tokens"))
        tokens.write.parquet(f"{path}/lines")
        rows = tokens.select(*LINE, "doc_id", "tokens", F.posexplode("tokens").alias("position", "term"))
        pairs = rows.select("term", F.get("tokens", F.col("position") + 1).alias("next"), *LINE, "doc_id", "position")
        pairs.sortWithinPartitions("term", "next").write.parquet(f"{path}/positions")
        words = spark.read.parquet(f"{path}/positions").groupBy("term").agg(F.count(F.lit(1)).alias("found"))
        words.write.parquet(f"{path}/words")
        corpus_quarantine(lines).select(*LINE, "line").write.parquet(f"{path}/quarantine")
        return cls(spark, path)

    def search(self, searches: DataFrame, k: int = 10) -> DataFrame:
        """(query_id, rank, doc_id, n): the ``k`` documents in which each search's
        text (query_id, query) occurs most often as a phrase.

        Tokens must follow each other exactly, whatever delimiters lie
        between them; occurrences may overlap and stay within one line. Ties
        go to the smaller doc_id. A search without tokens or without a match
        gives no row.
        """
        phrases = searches.select("query_id", token_array("query").alias("tokens")).where(F.size("tokens") > 0)
        distinct = stored(phrases.groupBy("tokens").agg(F.min("query_id").alias("phrase")), "phrases")
        counted = self.occurrences(distinct).groupBy("phrase", "doc_id").agg(F.count(F.lit(1)).alias("n"))
        order = Window.partitionBy("phrase").orderBy(F.desc("n"), "doc_id")
        best = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        return (phrases.join(distinct, "tokens").select("query_id", "phrase").join(best, "phrase")
                .select("query_id", "rank", "doc_id", "n"))

    def occurrences(self, phrases: DataFrame) -> DataFrame:
        """(phrase, file_name, byte_offset, doc_id, start) of every place where one
        of the ``phrases`` (phrase, tokens) stands; start counts tokens from 0."""
        columns = ["phrase", *LINE, "doc_id", "start"]
        single = stored(phrases.where(F.size("tokens") == 1).select("phrase", F.get("tokens", F.lit(0)).alias("term")), "phrase-words")
        alone = self.positions.join(single, "term").withColumnRenamed("position", "start").select(*columns)

        candidates = self.candidates(phrases.where(F.size("tokens") > 1))
        pairs = candidates.where(F.size("wanted") == 2).select(*columns)
        whole = F.slice("tokens", F.col("start") + 1, F.size("wanted")) == F.col("wanted")
        longer = candidates.where(F.size("wanted") > 2).join(self.lines.drop("doc_id"), LINE).where(whole).select(*columns)
        return alone.unionByName(pairs).unionByName(longer)

    def candidates(self, phrases: DataFrame) -> DataFrame:
        """(phrase, wanted, file_name, byte_offset, doc_id, start) of every place where the rarest
        word of one of the ``phrases`` stands beside its neighbour; wanted is the phrase's tokens.

        Phrases have two words or more.
        """
        words = phrases.select("phrase", F.posexplode("tokens").alias("offset", "term"))
        rarest = words.join(self.words, "term").groupBy("phrase").agg(
            F.min(F.struct("found", "offset"))["offset"].alias("rarest"), F.count(F.lit(1)).alias("known"))
        # A phrase with a word that the index lacks occurs nowhere.
        known = phrases.join(rarest, "phrase").where(F.col("known") == F.size("tokens")).withColumn(
            "offset", F.least("rarest", F.size("tokens") - 2))
        anchors = stored(known.select("phrase", F.col("tokens").alias("wanted"), "offset", F.get("tokens", F.col("offset")).alias("term"),
                                      F.get("tokens", F.col("offset") + 1).alias("next")), "phrase-anchors")
        # Digests of the pairs are a small table, by which most positions are left out before any is shuffled.
        digest = F.xxhash64("term", "next").alias("digest")
        digests = stored(anchors.select(digest).distinct(), "phrase-digests")
        found = self.positions.where("next IS NOT NULL").select("*", digest).join(digests, "digest", "left_semi")
        start = F.col("position") - F.col("offset")
        return found.join(anchors, ["term", "next"]).where(start >= 0).select(
            "phrase", "wanted", *LINE, "doc_id", start.alias("start"))
