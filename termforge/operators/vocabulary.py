"""Finding terms of an index that are spelt like, or contain, a searched word.

Both searches run over the vocabulary (term, df), never over the documents,
and both look words up by equality: close spellings by what is left of their
beginnings when one or two characters are deleted, contained words by the
rarest of their short character runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termforge.sinks.files import stored

#: Characters at the beginning of a term whose deletion variants are compared.
PREFIX = 9
#: Length of the character runs by which contained words are looked up.
GRAM = 3


def deletion_variants(term: Column, prefix: int = PREFIX) -> Column:
    """The first ``prefix`` characters of a term with none, one or two of them deleted.

    Terms within two edits of each other always share a variant: what an edit
    adds, drops or changes, and what it pushes over the end of the prefix,
    takes no more than two deletions on either side.
    """
    def without_one(text: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))

    begin = F.substr(term, F.lit(1), F.lit(prefix))
    once = F.array_distinct(without_one(begin))
    return F.array_distinct(F.concat(F.array(begin), once, F.flatten(F.transform(once, without_one))))


def closest_terms(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``words`` (term, ...) with suggestion and distance: the term of the
    ``vocabulary`` (term, df) at the smallest edit distance, if that is at most 2.

    Ties go to the higher df, then to the first in byte order; without a
    close term both columns are null. ``words`` must hold each term once.
    """
    known = vocabulary.select(F.col("term").alias("suggestion"), "df", F.explode(deletion_variants(F.col("term"))).alias("variant"))
    asked = words.select("term", F.explode(deletion_variants(F.col("term"))).alias("variant"))
    near = F.abs(F.length("term") - F.length("suggestion")) <= 2
    distance = F.levenshtein("term", "suggestion", 2)
    pairs = asked.join(known, "variant").where(near).select("term", "suggestion", "df", distance.alias("distance")).where("distance >= 0")
    best = pairs.groupBy("term").agg(F.min(F.struct("distance", (-F.col("df")).alias("rarity"), "suggestion")).alias("best"))
    return words.join(best, "term", "left").select(*words.columns, "best.suggestion", "best.distance")


def character_runs(term: Column, length: int | Column) -> Column:
    """The distinct runs of ``length`` characters in a term; none if it is shorter."""
    last = F.length(term) - length + 1
    runs = F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.substr(term, i, F.lit(length)))
    return F.when(last >= 1, F.array_distinct(runs)).otherwise(F.array().cast("array<string>"))


def containing_terms(words: DataFrame, vocabulary: DataFrame, k: int = 10) -> DataFrame:
    """(search_term, rank, term, df, n_matches): the ``k`` terms of highest df that
    contain each of the distinct ``words`` (term), and how many do.

    Ties go to the first in byte order. A word of three or more characters is
    looked up by its rarest run of three and then compared as a whole; a
    shorter one is itself a run.
    """
    runs = vocabulary.select("term", "df", F.explode(F.concat(
        *(character_runs(F.col("term"), n) for n in range(1, GRAM + 1)))).alias("run"))
    asked = words.select(F.col("term").alias("search_term"), F.explode(
        F.when(F.length("term") < GRAM, F.array("term")).otherwise(character_runs(F.col("term"), GRAM))).alias("run"))
    wanted = stored(runs.join(asked.select("run").distinct(), "run", "left_semi"), "character-runs")
    counts = wanted.groupBy("run").agg(F.count(F.lit(1)).alias("found"))
    rarest = asked.join(counts, "run", "left").groupBy("search_term").agg(
        F.min(F.struct(F.coalesce("found", F.lit(0)).alias("found"), "run")).alias("rarest"))
    matches = (stored(rarest.select("search_term", "rarest.run"), "rarest-runs").join(wanted, "run")
               .where(F.contains("term", "search_term")).select("search_term", "term", "df"))
    order = Window.partitionBy("search_term").orderBy(F.desc("df"), "term")
    best = matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    totals = matches.groupBy("search_term").agg(F.count(F.lit(1)).alias("n_matches"))
    return best.join(totals, "search_term").select("search_term", "rank", "term", "df", "n_matches")
