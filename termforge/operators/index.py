"""Term frequency, posting lists, document frequency and IDF.

The scalable form of an index is the pair (term, doc_id, tf) and
(term, df, idf): both are plain aggregations with map-side partial
aggregation, so a hot term or a hot document sends one partial row per task
to the shuffle.  Posting lists gather a term's documents into one array
row; they are built only where an output needs that layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def corpus_size(corpus: DataFrame) -> DataFrame:
    """One row ``n_docs``: the number of corpus rows, repeats and empty texts included."""
    return corpus.agg(F.count(F.lit(1)).alias("n_docs"))


def count_documents(corpus: DataFrame) -> int:
    """N as a Python int (an action), for use as a literal in later plans."""
    return int(corpus.count())


def term_frequency(occurrences: DataFrame) -> DataFrame:
    """One row per distinct (term, doc_id) with ``tf``, the number of occurrences."""
    return occurrences.groupBy("term", "doc_id").agg(F.count(F.lit(1)).alias("tf"))


def posting_lists(tf: DataFrame) -> DataFrame:
    """One row per term: ``postings``, its (doc_id, tf) structs sorted by doc_id then tf."""
    return tf.groupBy("term").agg(
        F.sort_array(F.collect_list(F.struct("doc_id", "tf"))).alias("postings")
    )


def document_frequency(tf: DataFrame) -> DataFrame:
    """One row per term: ``df``, the number of its (term, doc_id) rows."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def idf_column(n_docs: Column | int, df: Column | str = "df") -> Column:
    """ln(N / df) with a floating division and no smoothing.

    Where df is almost N, the quotient is rounded to so few digits beyond 1
    that the logarithm of the difference is taken instead.
    """
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    d = F.col(df) if isinstance(df, str) else df
    n, d = n.cast("double"), d.cast("double")
    return F.when(100 * F.abs(n - d) < d, F.log1p((n - d) / d)).otherwise(F.log(n / d))


def inverse_document_frequency(df_table: DataFrame, n_docs: int) -> DataFrame:
    """``df_table`` plus ``idf`` = ln(N / df)."""
    return df_table.withColumn("idf", idf_column(n_docs))


def index_from_term_frequencies(tf: DataFrame, n_docs: int) -> DataFrame:
    """One row per term: postings (ascending doc_id), df and idf, from one aggregation."""
    return tf.groupBy("term").agg(
        F.sort_array(F.collect_list(F.struct("doc_id", "tf"))).alias("postings"),
        F.count(F.lit(1)).alias("df"),
    ).withColumn("idf", idf_column(n_docs))


def tfidf_weights(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """(term, doc_id, tf, idf, weight = tf * idf); joins the tf rows with their term's idf."""
    return tf.join(idf.select("term", "idf"), "term").select(
        "term", "doc_id", "tf", "idf", (F.col("tf").cast("double") * F.col("idf")).alias("weight")
    )
