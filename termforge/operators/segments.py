"""Merging stored index segments of several runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_tf_segments(tf_rows: DataFrame) -> DataFrame:
    """(term, doc_id, tf, n_lines): tf summed over the rows of each (term, doc_id)."""
    return tf_rows.groupBy("term", "doc_id").agg(
        F.sum("tf").alias("tf"), F.count(F.lit(1)).alias("n_lines")
    )


def merge_posting_segments(postings: DataFrame) -> DataFrame:
    """(term, postings, df, n_lines): one posting per distinct doc_id of a term,
    its tf summed over the term's lines, sorted by doc_id.

    Postings are exploded and summed per (term, doc_id) first, so a term on
    thousands of segment lines is merged by many tasks before its final
    list is gathered.  Each line's first posting carries a line marker, so
    the lines per term are counted in the same pass, with no second scan
    and no join.
    """
    exploded = postings.select("term", F.posexplode("postings").alias("_pos", "p"))
    summed = exploded.groupBy("term", F.col("p.doc_id").alias("doc_id")).agg(
        F.sum("p.tf").alias("tf"), F.sum((F.col("_pos") == 0).cast("bigint")).alias("_lines")
    )
    return summed.groupBy("term").agg(
        F.sort_array(F.collect_list(F.struct("doc_id", "tf"))).alias("postings"),
        F.count(F.lit(1)).alias("df"),
        F.sum("_lines").alias("n_lines"),
    )


def segment_statistics(flagged: DataFrame) -> DataFrame:
    """Per segment folder: lines, malformed lines, terms, postings, documents, longest line.

    ``flagged`` holds every stored posting line with ``file_name``, ``term``
    and ``postings`` (NULL when the line is malformed).  A segment is the
    folder of its files.  Distinct terms and documents are counted by
    grouping on (segment, value) first, so a large segment spreads over
    many tasks.
    """
    seg = F.regexp_replace("file_name", "/[^/]*$", "")
    lines = flagged.select(seg.alias("segment"), "term", "postings")
    ok = F.col("postings").isNotNull()
    per_segment = lines.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum((~ok).cast("bigint")).alias("n_malformed"),
        F.coalesce(F.sum(F.when(ok, F.size("postings"))), F.lit(0)).cast("bigint").alias("n_postings"),
        F.coalesce(F.max(F.when(ok, F.size("postings"))), F.lit(0)).cast("bigint").alias("max_line_postings"),
    )
    good = lines.where(ok)
    terms = good.select("segment", "term").distinct().groupBy("segment").agg(F.count(F.lit(1)).alias("n_terms"))
    docs = (
        good.select("segment", F.explode("postings.doc_id").alias("doc_id")).distinct()
        .groupBy("segment").agg(F.count(F.lit(1)).alias("n_documents"))
    )
    return (
        per_segment.join(terms, "segment", "left").join(docs, "segment", "left")
        .select(
            "segment", "n_lines", "n_malformed",
            F.coalesce("n_terms", F.lit(0)).cast("bigint").alias("n_terms"),
            "n_postings",
            F.coalesce("n_documents", F.lit(0)).cast("bigint").alias("n_documents"),
            "max_line_postings",
        )
    )
