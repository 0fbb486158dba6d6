"""Batches that several writers add to one store."""

from termforge.plans.incremental import AppendableIndex
from termforge.session import create_file
from termforge.sources.stopwords import StopList
from tests.conftest import lines_df


def test_writers_with_the_same_view_lose_no_batch(spark, workdir, monkeypatch):
    first, second = AppendableIndex(spark, f"{workdir}/store"), AppendableIndex(spark, f"{workdir}/store")
    # Both looked before either had written.
    for store in (first, second):
        monkeypatch.setattr(store, "next_id", lambda: 0)
    for name, store in (("a", first), ("b", second)):
        rows = spark.createDataFrame([(name,)], "term string").selectExpr("term", "1L AS doc_id", "1L AS tf")
        assert store.publish(f"{name}.0", {"term_frequencies": rows})
    assert {r["term"] for r in second.term_frequencies().collect()} == {"a", "b"}


def test_snapshot_waits_for_a_slower_writer(spark, workdir):
    store = AppendableIndex(spark, f"{workdir}/store")
    store.append(lines_df(spark, ["1,cat"]).replace("f.txt", "a.txt"), StopList.of([]))
    create_file(spark, f"{workdir}/store/claims/{1:012d}")
    store.append(lines_df(spark, ["2,dog"]).replace("f.txt", "b.txt"), StopList.of([]))
    assert store.compact() == 0
    assert store.index().count() == 2
