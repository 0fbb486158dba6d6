"""Text layouts of the stored index files, key order and term clustering.

Layouts (TAB is a tab, spaces are significant):

* term frequencies: ``term@doc<TAB>tf``
* postings: ``term<TAB> doc/tf doc/tf `` plus one more space
* index: ``term<TAB>doc/tf doc/tf  [ idf ] ``
* document lengths: ``doc<TAB>length``
* keyed values: ``key<TAB>value``

Every folder is ordered by the UTF-8 bytes of its key, which is how Spark
compares strings, so ``cat.@10`` precedes ``cat@1`` and ``10`` precedes ``2``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from termforge.functions.numbers import decimal_text, double_text
from termforge.session import checkpoint_root


def packed_key(term: Column, doc_id: Column) -> Column:
    """``term@doc`` with the doc id in plain decimal."""
    return F.concat(term, F.lit("@"), decimal_text(doc_id))


def tf_line(term: Column, doc_id: Column, tf: Column) -> Column:
    """``term@doc<TAB>tf``."""
    return F.concat(packed_key(term, doc_id), F.lit("\t"), decimal_text(tf))


def _posting_words(postings: Column) -> Column:
    """Each posting as ``doc/tf`` followed by one space, concatenated."""
    return F.array_join(
        F.transform(postings, lambda p: F.concat(decimal_text(p["doc_id"]), F.lit("/"), decimal_text(p["tf"]), F.lit(" "))),
        "",
    )


def postings_line(term: Column, postings: Column) -> Column:
    """``term<TAB> doc/tf doc/tf `` plus one more space."""
    return F.concat(term, F.lit("\t "), _posting_words(postings), F.lit(" "))


def index_line(term: Column, postings: Column, idf: Column) -> Column:
    """``term<TAB>doc/tf doc/tf  [ idf ] ``."""
    return F.concat(term, F.lit("\t"), _posting_words(postings), F.lit(" [ "), double_text(idf), F.lit(" ] "))


def length_line(doc_id: Column, doc_len: Column) -> Column:
    """``doc<TAB>length``."""
    return F.concat(decimal_text(doc_id), F.lit("\t"), decimal_text(doc_len))


def keyed_line(key: Column, value: Column) -> Column:
    """``key<TAB>value``."""
    return F.concat(key, F.lit("\t"), decimal_text(value))


def sort_by_key(df: DataFrame, key: Column | str) -> DataFrame:
    """Rows of ``df`` ordered by ``key`` bytes, with a 1-based ``ordinal``.

    A global ``row_number`` would pull every row into one task.  Instead the
    range-sorted rows are checkpointed with an id that encodes (partition,
    position); running totals of the rows per partition give each partition's
    offset, which a broadcast join adds back. That table has one row of two
    numbers per partition, however many rows there are.  The
    result keeps the sorted partition order, so it comes out in ordinal order.
    """
    spark = df.sparkSession
    k = F.col(key) if isinstance(key, str) else key
    sorted_rows = df.withColumn("_sort_key", k).orderBy("_sort_key").withColumn("_mid", F.monotonically_increasing_id())
    checkpoint_root(spark)
    sorted_rows = sorted_rows.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    counts = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offset_df = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    ranked = sorted_rows.withColumn("_part", part).join(F.broadcast(offset_df), "_part").withColumn(
        "ordinal", F.col("_offset") + within + F.lit(1)
    )
    return ranked.drop("_part", "_offset", "_mid", "_sort_key").sortWithinPartitions("ordinal")


def cluster_by_term(tf: DataFrame, path: str, num_files: int | None = None, table: str | None = None) -> str:
    """Write term frequencies as Parquet with every term's rows in exactly one file.

    The rows are hash-partitioned on ``term`` and written bucketed on
    ``term`` with the same number of buckets, so each task writes exactly
    one bucket file and a term lives in one file; within a file rows are
    ordered by term bytes, then doc_id, which lets readers skip row groups.
    When ``table`` is given, the folder is registered under that name as a
    bucketed table, and aggregations or joins by term over it need no
    shuffle.
    """
    from termforge.sinks.files import publish

    spark = tf.sparkSession
    n = num_files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staging_table = f"termforge_staging_{uuid.uuid4().hex}"

    def write(frame: DataFrame, folder: str) -> None:
        (
            frame.repartition(n, "term")
            .write.option("maxRecordsPerFile", 0)
            .option("path", folder)
            .bucketBy(n, "term")
            .sortBy("term", "doc_id")
            .format("parquet")
            .saveAsTable(staging_table)
        )
        # The staging table is external: dropping it keeps the files.
        spark.sql(f"DROP TABLE {staging_table}")

    publish(tf, path, write)
    if table is not None:
        register_clustered_table(spark, table, path, tf.schema, n)
    return path


def register_clustered_table(spark, table: str, path: str, schema, num_buckets: int) -> None:
    """Register a folder written by ``cluster_by_term`` as a bucketed table."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE {table} ({columns}) USING parquet "
        f"CLUSTERED BY (term) SORTED BY (term, doc_id) INTO {num_buckets} BUCKETS "
        f"LOCATION '{path}'"
    )


# Each layout: the columns it needs, its line, and its sort key.
LAYOUTS = {
    "term_frequencies": (
        ("term", "doc_id", "tf"),
        lambda: tf_line(F.col("term"), F.col("doc_id"), F.col("tf")),
        lambda: packed_key(F.col("term"), F.col("doc_id")),
    ),
    "postings": (
        ("term", "postings"),
        lambda: postings_line(F.col("term"), F.col("postings")),
        lambda: F.col("term"),
    ),
    "index": (
        ("term", "postings", "idf"),
        lambda: index_line(F.col("term"), F.col("postings"), F.col("idf")),
        lambda: F.col("term"),
    ),
    "document_lengths": (
        ("doc_id", "doc_len"),
        lambda: length_line(F.col("doc_id"), F.col("doc_len")),
        lambda: decimal_text(F.col("doc_id")),
    ),
    "keyed_values": (
        ("key", "value"),
        lambda: keyed_line(F.col("key"), F.col("value")),
        lambda: F.col("key"),
    ),
}


def layout_lines(df: DataFrame, layout: str) -> DataFrame:
    """``df`` as lines of ``layout`` with their sort key (``line``, ``_key``)."""
    if layout not in LAYOUTS:
        raise ValueError(f"unknown layout {layout!r}; one of {sorted(LAYOUTS)}")
    needed, line, key = LAYOUTS[layout]
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise ValueError(f"layout {layout!r} needs columns {missing}")
    return df.select("*", line().alias("line"), key().alias("_key"))


def write_text(df: DataFrame, path: str, layout: str) -> str:
    """Write ``df`` as key-ordered text lines of ``layout``; fails if ``path`` exists.

    Rows with equal keys (a document id on several lines, a key with many
    values) are ordered by every other column as well, so a repeated key
    spreads over several sorted partitions.
    """
    from termforge.sinks.files import write_text_lines

    lines = layout_lines(df, layout)
    ties = [F.col(c) for c in df.columns if c not in ("line", "_key") and not isinstance(df.schema[c].dataType, ArrayType)]
    return write_text_lines(lines, path, [F.col("_key"), *ties])
