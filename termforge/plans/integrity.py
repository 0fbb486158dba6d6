"""Consistency checks of a finished index build, run before publishing it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termforge.operators.index import idf_column
from termforge.sources.stored import parse_index_lines, parse_postings, parse_term_frequencies


class IntegrityError(AssertionError):
    """An index build's outputs disagree with each other."""


def _text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def integrity_checks(spark: SparkSession, built, parsed: DataFrame, fail: bool = True) -> DataFrame:
    """Six named checks over the written folders of ``built``; raises if one fails.

    Each check is one aggregation over the written outputs (or the parsed
    corpus), so the checks read what consumers will read.
    """
    paths = built.paths
    n = built.n_docs
    tf = parse_term_frequencies(_text(spark, paths["term_frequencies"]))
    lengths = _text(spark, paths["document_lengths"]).select(
        F.substring_index("line", "\t", 1).cast("bigint").alias("doc_id"),
        F.substring_index("line", "\t", -1).cast("bigint").alias("doc_len"),
    )
    postings = parse_postings(_text(spark, paths["postings"]))
    posts = postings.select("term", F.size("postings").alias("n_postings"))
    # An index line holds a term's postings and idf; its df is their number,
    # and its idf must be the one that this df gives.
    index = parse_index_lines(_text(spark, paths["index"])).select("term", F.size("postings").alias("df"), "idf")
    posted_ids = postings.select(F.explode("postings.doc_id").alias("doc_id")).distinct()

    sum_tf = tf.agg(F.coalesce(F.sum("tf"), F.lit(0))).first()[0]
    sum_len = lengths.agg(F.coalesce(F.sum("doc_len"), F.lit(0))).first()[0]
    idx = index.join(posts, "term", "full_outer")
    agg = idx.agg(
        F.sum(F.when(F.col("df").isNull() | F.col("n_postings").isNull() | (F.col("df") != F.col("n_postings"))
                     | (F.abs(F.col("idf") - idf_column(n)) > 1e-9), 1).otherwise(0)).alias("bad_df"),
        F.sum(F.when((F.col("df") < 1) | (F.col("df") > F.lit(n)), 1).otherwise(0)).alias("bad_range"),
        F.sum(F.when(F.col("idf") < 0, 1).otherwise(0)).alias("bad_idf"),
    ).first()
    unknown = posted_ids.join(parsed.select("doc_id").distinct(), "doc_id", "left_anti").limit(1).count()
    n_lengths = lengths.count()
    results = [
        ("sum_tf_equals_sum_doc_len", bool(sum_tf == sum_len)),
        ("df_equals_postings", not (agg["bad_df"] or 0)),
        ("df_within_n", not (agg["bad_range"] or 0)),
        ("idf_not_negative", not (agg["bad_idf"] or 0)),
        ("postings_ids_known", unknown == 0),
        ("lengths_cover_lines", int(n_lengths) == int(n)),
    ]
    failed = [name for name, ok in results if not ok]
    if fail and failed:
        raise IntegrityError(f"index checks failed: {failed}")
    return spark.createDataFrame(results, "check_name string, ok boolean")
