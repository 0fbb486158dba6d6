"""URL filter: rules for hosts and paths first, a learned verdict for the rest.

The learned part is a set of gradient-boosted trees over lexical features of
the URL: lengths, depth, digit and hyphen shares, entropy, parameters, and how
often its suffix is blocked among labelled URLs. Features are expressions, and
the trees are trained and applied by Spark's machine-learning library.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termforge.llm.work import saved

#: Labelled URLs that are used at most.
MAX_LABELLED = 20_000
FEATURES = ["url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_share",
            "hyphen_share", "entropy", "parameters", "suffix_blocked"]

# Words in host names of the categories that public block lists cover.
BLOCKED_WORDS = ["ads", "adult", "bets", "casino", "pills", "poker", "porn", "spam", "track", "xxx"]


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return self.host + self.path


def with_address(urls: DataFrame) -> DataFrame:
    """``urls`` with host (A-Z in lower case) and path of the column url.

    The host follows the first ``://`` and ends before ``/``, ``?`` or ``#``;
    the path ends before ``?`` or ``#``. Both are empty for other urls and null.
    """
    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))

    return urls.withColumns({
        "host": F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), "path": part(2)})


def matching_rule(rules: list[Rule]) -> Column:
    """The number of the longest rule that fits host and path, or null."""
    found = F.lit(None).cast("int")
    for i in sorted(range(len(rules)), key=lambda i: len(str(rules[i]))):
        rule = rules[i]
        fits = ((F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))) & F.startswith(
            "path", F.lit(rule.path))
        found = F.when(fits, F.lit(i)).otherwise(found)
    return found


def named_words(words: list[str] = BLOCKED_WORDS) -> Column:
    """1 where a part of the host is one of ``words``, else 0: a label for URLs that have none."""
    return F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, words))).cast("int")


def _suffix() -> Column:
    return F.substring_index("host", ".", -2)


def _with_features(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    letters = F.array_distinct(F.split(url, ""))
    shares = F.transform(letters, lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length)
    entropy = F.aggregate(shares, F.lit(0.0), lambda a, p: a - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    known = urls.withColumn("_suffix", _suffix()).join(suffixes, "_suffix", "left")
    return known.withColumns({
        "url_length": F.length(url), "host_length": F.length("host"), "path_length": F.length("path"),
        "host_depth": F.size(F.split("host", r"\.")), "path_depth": F.size(F.split("path", "/")),
        "digit_share": F.regexp_count(url, F.lit("[0-9]")) / length,
        "hyphen_share": F.regexp_count(F.col("host"), F.lit("-")) / F.greatest(F.length("host"), F.lit(1)),
        "entropy": entropy, "parameters": F.regexp_count(url, F.lit("[?&][^=&#]*=")),
        "suffix_blocked": F.coalesce("_blocked", F.lit(0.5))}).drop("_suffix", "_blocked")


@dataclass
class UrlModel:
    """Trees and the share of blocked URLs of each suffix, at most one row for each labelled URL."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame


def train_url_model(labelled: DataFrame, most: int = MAX_LABELLED) -> UrlModel:
    """Trees fitted on at most ``most`` labelled URLs (url, host, path, label).

    Label 1 means block. Distinct URLs are taken in the order of a hash, half
    of them of either label. With one label only there are no trees, and the
    model allows everything.
    """
    distinct = labelled.where("url is not null and label in (0, 1)").select("url", "host", "path", "label").distinct()
    halves = [distinct.where(F.col("label") == y).orderBy(F.xxhash64("url"), "url").limit(most // 2) for y in (0, 1)]
    sample = saved(halves[0].union(halves[1]), "labelled-urls")
    suffixes = saved(sample.groupBy(_suffix().alias("_suffix")).agg(
        ((F.sum("label") + 1) / (F.count(F.lit(1)) + 2)).alias("_blocked")), "url-suffixes")
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(counts) < 2:
        return UrlModel(None, suffixes)
    weight = F.when(F.col("label") == 1, 0.5 / counts[1]).otherwise(0.5 / counts[0]) * sum(counts.values())
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(_with_features(sample, suffixes)).select(
        "features", F.col("label").cast("double"), weight.alias("weight")).coalesce(4).persist()
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=7, weightCol="weight", minWeightFractionPerNode=0.001).fit(rows)
    rows.unpersist()
    return UrlModel(trees, suffixes)


def judge_urls(urls: DataFrame, rules: list[Rule], model: UrlModel) -> DataFrame:
    """``urls`` (url, ...) with host, path, rule, block_score and verdict, one row each.

    rule is the longest that fits, null if none does; its verdict holds. Other
    URLs are blocked from a score of 0.5. A null url has an empty host, fits
    no rule and is scored like an empty one. Columns of these names are replaced.
    """
    own = [c for c in urls.columns if c not in ("host", "path", "rule", "block_score", "verdict")]
    df = with_address(urls.select(*own)).withColumn("_rule", matching_rule(rules))
    if model.trees is None:
        df = df.withColumn("block_score", F.lit(0.0))
    else:
        plain = df.select("*", F.struct(*own).alias("_own")).select("_own", "url", "host", "path", "_rule")
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(_with_features(plain, model.suffixes))
        df = model.trees.transform(vectors).select(
            *(F.col("_own")[c].alias(c) for c in own), "host", "path", "_rule",
            vector_to_array("probability")[1].alias("block_score"))
    names, verdicts = ([f(r) for r in rules] for f in (str, lambda r: r.verdict))
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")

    def of_rule(values: list[str]) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.col("_rule")) if values else F.lit(None).cast("string")

    return df.select(*own, "host", "path", of_rule(names).alias("rule"), "block_score",
                     F.coalesce(of_rule(verdicts), learned).alias("verdict"))
