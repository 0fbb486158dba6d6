"""Search logs, saved searches, stored indexes and index changes on small hand-written rows."""

import math
import re

import pytest
from termforge.plans.build import build_index
from termforge.plans.feed_changes import posting_changes
from termforge.plans.stored_index import open_index
from termforge.sources.stopwords import StopList

STOPS = StopList.of(["the"])


def feed(spark, *rows):
    """Feed rows of (doc_id, revision, op, text, month); a change is received when it is made."""
    months = [(*r[:4], f"2026-{r[4]:02d}-01 00:00:00") for r in rows]
    df = spark.createDataFrame(months, "doc_id long, revision long, op string, text string, t string")
    return df.selectExpr("doc_id", "revision", "op", "text", "timestamp(t) AS updated_at", "timestamp(t) AS received_at")


def test_changes_turn_the_old_index_into_the_new_one(spark):
    rows = feed(
        spark,
        (1, 1, "upsert", "cat cat the", 1), (1, 2, "upsert", "cat dog", 5),  # revised
        (2, 1, "upsert", "cow", 1), (2, 2, "delete", None, 5),               # deleted
        (3, 1, "upsert", "new", 5),                                          # arrived
        (4, 1, "upsert", "gone", 5), (4, 2, "delete", None, 6),              # arrived and deleted
        (5, 2, "upsert", "same", 1), (5, 1, "upsert", "late", 5),            # an older revision came late
    )
    got = sorted(tuple(r) for r in posting_changes(rows, "2026-04-01 00:00:00", STOPS).collect())
    assert got == [("cat", 1, 2, 1), ("cow", 2, 1, 0), ("dog", 1, 0, 1), ("new", 3, 0, 1)]


def test_stored_index_reopens_without_its_corpus(spark, workdir):
    corpus = spark.createDataFrame([(1, "cat dog"), (2, "cat"), (3, None)], "doc_id long, text string")
    path = build_index(corpus, STOPS).store(f"{workdir}/index")
    index = open_index(spark, path)
    assert index.n_docs == 3
    assert [(r.doc_id, r.rank) for r in index.search("dog", STOPS).collect()] == [(1, 1)]
    assert index.lookup(["cat"]).first().df == 2
    new = spark.createDataFrame([("cat", 1, 2), ("cow", 1, 1)], "term string, doc_id long, tf long")
    weights = {r.term: (r.df, r.weight) for r in index.weigh(new).collect()}
    assert weights["cow"] == (0, None)
    assert weights["cat"][0] == 2 and math.isclose(weights["cat"][1], 2 * math.log(3 / 2))
    with pytest.raises(FileExistsError):
        build_index(corpus, STOPS).store(path)
    with pytest.raises(FileNotFoundError):
        open_index(spark, f"{workdir}/nothing")
