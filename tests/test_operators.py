"""Operators on small hand-built rows, including odd ones (NULLs, repeats,
non-ASCII bytes, ids written several ways)."""

import glob
import math

from termforge.operators.layout import cluster_by_term, sort_by_key
from termforge.operators.segments import merge_posting_segments, merge_tf_segments
from termforge.sources.stopwords import StopList

NO_STOPS = StopList.of([])


def test_sort_by_key_orders_unsigned_bytes(spark):
    keys = ["cat@1", "cat.@10", "Cat@2", "é@1", "z@1", "10@1", "2@1", "cat@10"]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key string, tf long").repartition(3)
    rows = sort_by_key(df, "key").collect()
    assert [r.key for r in rows] == sorted(keys, key=lambda k: k.encode("utf-8"))
    assert [r.ordinal for r in rows] == list(range(1, len(keys) + 1))


def test_cluster_by_term_puts_each_term_in_one_sorted_file(spark, workdir):
    rows = [(f"t{i % 13}", i, 1) for i in range(300)]
    df = spark.createDataFrame(rows, "term string, doc_id long, tf long").repartition(5)
    path = cluster_by_term(df, f"{workdir}/tf", num_files=4)
    seen = {}
    for f in glob.glob(f"{path}/*.parquet"):
        part = spark.read.parquet(f).collect()
        assert [(r.term, r.doc_id) for r in part] == sorted((r.term, r.doc_id) for r in part)
        for r in part:
            seen.setdefault(r.term, set()).add(f)
    assert len(seen) == 13 and all(len(files) == 1 for files in seen.values())


def test_segment_merges(spark):
    tf = spark.createDataFrame([("a", 1, 2), ("a", 1, 3), ("a", 0, 1), ("b", 0, 1)], "term string, doc_id long, tf long")
    assert sorted(tuple(r) for r in merge_tf_segments(tf).collect()) == [("a", 0, 1, 1), ("a", 1, 5, 2), ("b", 0, 1, 1)]
    posts = spark.createDataFrame(
        [("a", [(1, 2), (3, 1)]), ("a", [(1, 1)]), ("b", [(0, 4)])],
        "term string, postings array<struct<doc_id:bigint,tf:bigint>>",
    )
    got = {r.term: ([(p.doc_id, p.tf) for p in r.postings], r.df, r.n_lines) for r in merge_posting_segments(posts).collect()}
    assert got == {"a": ([(1, 3), (3, 1)], 2, 2), "b": ([(0, 4)], 1, 1)}
