"""Quality rules for documents: counts of symbols and repeats, and the
divergence of a text from its language.

Two histograms describe a text: how its characters fall into classes, and
how its words fall on the common words of each language. Ordinary prose of a
language stays close to that language's average histogram; tables, symbol
noise, shouting and word lists do not. Closeness is the Jensen-Shannon
distance (base 2, so between 0 and 1).

Everything is an expression over one row, apart from the averages, which one
aggregation finds; no row leaves its partition.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The commonest words of each language, as written inside a sentence.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "ist", "auf"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "se", "del", "las", "un", "por"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
}

_SYMBOLS = r"[#*$%&|<>]"
# Character classes: letters and all non-ASCII, capitals, digits, marks, symbols.
_N_CLASSES = 5


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules.

    A text fails the base rules with fewer than ``min_words`` words, or when
    over ``max_repeat_percent`` of its words lie in windows of ``window``
    words that occur twice or more. Texts of at least ``min_class_words``
    (``min_common_words``) words are also held against the character classes
    (common words) of their nearest language. ``slack`` allows short texts
    more distance, because their histograms are noisy: the limit is
    ``max_distance + slack / sqrt(words)``.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    window: int = 5
    min_class_words: int = 10
    max_class_distance: float = 0.12
    class_slack: float = 0.80
    min_common_words: int = 50
    max_common_distance: float = 0.30
    common_slack: float = 0.0
    min_letter_share: float = 0.85
    common_words: dict[str, list[str]] = field(default_factory=lambda: COMMON_WORDS)


@dataclass(frozen=True)
class LanguageReference:
    """Average shares of the character classes and of the common words."""

    lang: str
    classes: list[float]
    words: list[float]


def _vocabulary(rules: QualityRules) -> list[str]:
    return sorted({w for words in rules.common_words.values() for w in words})


def _histograms(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """``docs`` with _words (array), _n, _chars, _symbols, _classes and _common
    (shares that add up to 1; all zero for a text without words)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    spaced = text
    for gap in "\t\n\v\f\r":
        spaced = F.replace(spaced, F.lit(gap), F.lit(" "))
    df = docs.withColumn("_words", F.array_remove(F.split(spaced, " "), ""))
    df = df.withColumns({
        "_n": F.size("_words").cast("long"),
        "_chars": F.length(F.array_join("_words", "")).cast("long"),
        "_symbols": F.regexp_count(text, F.lit(_SYMBOLS)).cast("long"),
        "_upper": F.regexp_count(text, F.lit("[A-Z]")),
        "_digits": F.regexp_count(text, F.lit("[0-9]")),
        "_marks": F.regexp_count(text, F.lit(r"[!\"'()+,\-./:;=?@\[\\\]^_`{}~]")),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
    })
    vocabulary = _vocabulary(rules)
    hashes = [r[0] for r in docs.sparkSession.createDataFrame([(w,) for w in vocabulary], "w string")
              .select(F.xxhash64("w")).collect()]
    df = df.withColumn("_hits", F.filter("_hashes", lambda h: h.isin(hashes)))
    chars, words = F.greatest("_chars", F.lit(1)), F.greatest("_n", F.lit(1))
    letters = F.col("_chars") - F.col("_symbols") - F.col("_upper") - F.col("_digits") - F.col("_marks")
    hits = F.size("_hits")
    return df.withColumns({
        "_classes": F.array(*[c / chars for c in (
            letters, F.col("_upper"), F.col("_digits"), F.col("_marks"), F.col("_symbols"))]),
        "_common": F.concat(  # one small lambda; a term for each word would make a method too long to compile
            F.transform(F.array(*map(F.lit, hashes)), lambda h: (hits - F.size(F.array_remove("_hits", h))) / words),
            F.array((F.col("_n") - hits) / words)),
    }).drop("_upper", "_digits", "_marks", "_hits")


def learn_references(measured: DataFrame, rules: QualityRules = QualityRules()) -> list[LanguageReference]:
    """Average histograms of each language of ``rules.common_words``, over all
    measured documents (see ``measure_quality``; column lang) of at least
    ``min_common_words`` words and ``min_letter_share`` small letters, which
    keeps noise out of the averages.

    The result has one entry per language at most; a language without such
    documents has none.
    """
    usable = measured.where(
        F.col("lang").isin(list(rules.common_words))
        & (F.col("n_words") >= rules.min_common_words)
        & (F.col("class_shares")[0] >= rules.min_letter_share))
    shares = usable.select("lang", F.posexplode(F.concat("class_shares", "common_shares")).alias("bin", "share"))
    means: dict[str, dict[int, float]] = {}
    for lang, at, mean in shares.groupBy("lang", "bin").agg(F.avg("share")).collect():
        means.setdefault(lang, {})[at] = mean
    averages = {lang: [bins[i] for i in sorted(bins)] for lang, bins in sorted(means.items())}
    return [LanguageReference(lang, mean[:_N_CLASSES], mean[_N_CLASSES:]) for lang, mean in averages.items()]


def jensen_shannon_distance(shares: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (base 2) of an array of shares from a reference."""
    def part(p: Column, q: Column) -> Column:
        middle = (p + q) / 2
        own = F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0)
        other = F.when(q > 0, q * F.log2(q / middle)).otherwise(0.0)
        return (own + other) / 2

    terms = F.zip_with(shares, F.array(*map(F.lit, reference)), part)
    total = F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)
    return F.sqrt(F.least(F.greatest(total, F.lit(0.0)), F.lit(1.0)))


def _repeated_words(df: DataFrame, size: int) -> DataFrame:
    """Adds _repeated: words inside windows of ``size`` words found twice or more.

    Window hashes are built from word hashes. Only texts with an equal pair
    go on: their hashes are sorted together with the positions, so equal
    windows are neighbours, and the positions give the words they cover.
    """
    def ahead(column: str, by: int) -> Column:
        return F.slice(column, F.lit(by + 1), F.greatest(F.size(column) - by, F.lit(0)))

    df = df.withColumn("_windows", F.col("_hashes"))
    for by in range(1, size):
        df = df.withColumn("_windows", F.zip_with(
            "_windows", ahead("_hashes", by), lambda a, b: F.xxhash64(a, b)))
    df = df.withColumn("_windows", F.slice(
        "_windows", F.lit(1), F.greatest(F.size("_hashes") - (size - 1), F.lit(0))))
    none = F.array().cast("array<struct<hash: bigint, at: int>>")
    df = df.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))).otherwise(none))
    df = df.withColumn("_starts", F.sort_array(F.transform(F.filter("_sorted", lambda x, i: (
        x["hash"].eqNullSafe(F.get("_sorted", i - 1)["hash"])
        | x["hash"].eqNullSafe(F.get("_sorted", i + 1)["hash"]))), lambda x: x["at"])))
    covered = F.zip_with("_starts", ahead("_starts", 1),
                         lambda a, b: F.least(F.lit(size), F.coalesce(b - a, F.lit(size))))
    return df.withColumn("_repeated", F.aggregate(covered, F.lit(0).cast("bigint"), lambda a, x: a + x)).drop(
        "_windows", "_sorted", "_starts")


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_shares", "common_shares"]
VERDICT = ["class_distance", "common_distance", "base_failed", "kept"]


def measure_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """``docs`` with its measures, one row for each input row.

    Adds n_words, word_chars (code points in words), n_symbols (characters of
    ``#*$%&|<>``), n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words and the two histograms class_shares and common_shares;
    columns of these names are replaced. A null text counts as empty. Only
    the column ``text`` is read.
    """
    own = [c for c in docs.columns if c not in MEASURES]
    df = _repeated_words(_histograms(docs.select(*own), rules), rules.window)
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return df.withColumn("_lines", lines).select(
        *own, F.col("_n").alias("n_words"), F.col("_chars").alias("word_chars"),
        F.col("_symbols").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.col("_repeated").alias("n_repeat_words"),
        F.col("_classes").alias("class_shares"), F.col("_common").alias("common_shares"))


def judge_quality(
    measured: DataFrame, references: list[LanguageReference], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Measured documents with the verdict, one row for each input row.

    Adds class_distance and common_distance (to the nearest reference; null
    without references), base_failed (too few words or too many repeated
    ones) and kept; columns of these names are replaced. Common words say
    nothing about a text in a language (column lang) without a reference, so it
    is not held against them; one whose lang is null is.
    """
    def nearest(column: str, part: str) -> Column:
        found = [jensen_shannon_distance(F.col(column), getattr(r, part)) for r in references]
        return F.least(*found) if len(found) > 1 else found[0] if found else F.lit(None).cast("double")

    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))

    def strays(distance: str, least: int, limit: float, slack: float) -> Column:
        far = F.col(distance) > limit + slack / F.sqrt(F.greatest("n_words", F.lit(1)))
        return F.coalesce((F.col("n_words") >= least) & far, F.lit(False))

    comparable = F.col("lang").isNull() | F.col("lang").isin([r.lang for r in references])
    df = measured.drop(*VERDICT).withColumns({
        "class_distance": nearest("class_shares", "classes"),
        "common_distance": nearest("common_shares", "words")})
    return df.withColumn("base_failed", failed).withColumn("kept", ~(
        failed
        | strays("class_distance", rules.min_class_words, rules.max_class_distance, rules.class_slack)
        | comparable & strays("common_distance", rules.min_common_words, rules.max_common_distance, rules.common_slack)))
