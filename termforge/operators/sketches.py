"""One-pass estimates over a corpus: vocabulary size, document frequency,
heavy-hitter terms and length quantiles.

Each is a mergeable sketch aggregated inside the JVM: tasks build partial
sketches and only sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termforge.functions.text import token_array
from termforge.operators.text import kept_terms
from termforge.sources.stopwords import StopList

# Relative standard deviation of the vocabulary sketch; the promised bound
# (5% relative) is five standard deviations away.
VOCABULARY_RSD = 0.01


def approx_distinct_terms(parsed: DataFrame, stopwords: StopList) -> DataFrame:
    """One row ``n_terms_estimate`` from a single HyperLogLog++ sketch.

    Each task builds a sketch of its terms and only the sketches cross the
    network, so the cost is one scan however large the vocabulary.
    """
    terms = kept_terms(parsed, stopwords, keep=[])
    return terms.agg(F.approx_count_distinct("term", VOCABULARY_RSD).cast("double").alias("n_terms_estimate"))


# log2 of the HLL register count for per-term document sketches: relative
# standard error 1.04 / 2^7 = 0.8%, so the promised 5% is six standard errors.
DOCUMENT_SKETCH_LG_K = 14


def approx_document_frequency(parsed: DataFrame, stopwords: StopList) -> DataFrame:
    """(term, df_estimate) for every term of the index, from one sketch per term.

    Each task folds the doc_ids of a term's occurrences into a DataSketches
    HLL sketch; only sketches cross the network and are unioned per term.
    Sketches of small sets stay exact coupon lists (a few bytes per
    document), and large sets use at most 2^14 registers, so memory per
    term is bounded and no (term, doc_id) pair is ever shuffled.  Repeated
    lines of one id count once, as the sketch counts distinct ids.
    """
    terms = kept_terms(parsed, stopwords)
    sketch = F.hll_sketch_agg("doc_id", DOCUMENT_SKETCH_LG_K)
    return terms.groupBy("term").agg(F.hll_sketch_estimate(sketch).cast("double").alias("df_estimate"))


# Items tracked by the frequent-items sketch.  DataSketches bounds every
# estimate by 3.5 * T / (map size), with a map of at least this many slots
# rounded to a power of two: under 0.0005 * T, inside the promised 0.001 * T.
HEAVY_HITTER_ITEMS = 10_000


def approx_top_terms(parsed: DataFrame, stopwords: StopList, k: int = 100, items: int = HEAVY_HITTER_ITEMS) -> DataFrame:
    """The ``k`` most frequent terms with ``cf_estimate``, in one pass.

    ``approx_top_k`` folds each task's terms into a DataSketches
    frequent-items sketch of bounded size; sketches merge on the way to one
    final sketch, so only ``items`` counters per task cross the network and
    no term is ever grouped.
    """
    terms = kept_terms(parsed, stopwords, keep=[])
    top = terms.agg(F.call_function("approx_top_k", F.col("term"), F.lit(k), F.lit(items)).alias("top"))
    return top.select(F.explode("top").alias("x")).select(
        F.col("x.item").alias("term"), F.col("x.count").cast("double").alias("cf_estimate")
    )


# Rank accuracy of the quantile sketch: error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def length_quantiles(parsed: DataFrame, stopwords: StopList, quantiles=QUANTILES) -> DataFrame:
    """(q, doc_len) for each quantile of per-line length, from a mergeable sketch."""
    lengths = parsed.select(F.size(stopwords.kept_tokens(token_array(F.col("text")))).alias("doc_len"))
    values = lengths.agg(
        F.percentile_approx("doc_len", list(quantiles), QUANTILE_ACCURACY).alias("v")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return values.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("doc_len"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.doc_len").cast("bigint").alias("doc_len")
    )
