"""Text layouts: exact bytes, key order and write-then-read round trips."""

import glob
import os

import pytest

from termforge.operators.layout import write_text
from termforge.plans.build import build_index
from termforge.sources.stopwords import StopList
from termforge.sources.stored import read_postings, read_term_frequencies


def folder_lines(path):
    out = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as f:
            out.extend(f.read().split("\n")[:-1])
    return out


def test_term_frequency_layout_round_trip(spark, workdir):
    rows = [("cat.", 10, 1), ("cat", 1, 1), ("cat", 10, 1), ("a@b.invalid", 7, 2), ("x\ty", -3, 4), ("Ärger", 2, 5000)]
    df = spark.createDataFrame(rows, "term string, doc_id long, tf long")
    write_text(df, f"{workdir}/tf", "term_frequencies")
    lines = folder_lines(f"{workdir}/tf")
    assert [l.split("\t")[0].encode() for l in lines] == sorted(l.split("\t")[0].encode() for l in lines)
    assert lines[:2] == ["a@b.invalid@7\t2", "cat.@10\t1"]
    back = read_term_frequencies(spark, f"{workdir}/tf").select("term", "doc_id", "tf")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_postings_and_index_layouts_round_trip(spark, workdir):
    docs = spark.createDataFrame([(1, "the cat sat"), (2, "The dog;cat/dog"), (10, "cat."), (3, None)], "doc_id long, text string")
    built = build_index(docs, StopList.of(["the"]))
    assert built.n_docs == 4
    out = built.write(f"{workdir}/text", format="text")
    assert "cat\t 1/1 2/1  " in folder_lines(out["postings"])
    assert "dog\t2/2  [ 1.3862943611198906 ] " in folder_lines(out["index"])
    assert sorted(folder_lines(out["document_lengths"])) == sorted(["1\t2", "10\t1", "2\t4", "3\t0"])
    back = {r.term: [(p.doc_id, p.tf) for p in r.postings] for r in read_postings(spark, out["postings"]).collect()}
    expected = {r.term: [(p.doc_id, p.tf) for p in r.postings] for r in built.postings.collect()}
    assert back == expected
    tables = built.write(f"{workdir}/tables", format="parquet")
    index = {r.term: (r.df, r.idf) for r in spark.read.parquet(tables["index"]).collect()}
    assert index == {r.term: (r.df, r.idf) for r in built.index.collect()}


def test_unknown_layout_is_rejected(spark, workdir):
    with pytest.raises(ValueError):
        write_text(spark.createDataFrame([(1,)], "x long"), f"{workdir}/x", "nope")
