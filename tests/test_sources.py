"""Parsers of stored files and keyed values, and their quarantines."""
from termforge.sources.stored import (
    parse_postings,
    parse_term_frequencies,
    stored_postings_quarantine,
    stored_tf_quarantine,
)
from termforge.sources.corpus import read_corpus
from tests.conftest import lines_df


def test_term_frequency_lines(spark):
    good = {
        "word@655121\t3": ("word", 655121, 3),
        "a@b.invalid@7\t1": ("a@b.invalid", 7, 1),
        "x\ty@-3\t0": ("x\ty", -3, 0),
        "Ärger@0\t5000": ("Ärger", 0, 5000),
    }
    # Malformed lines made up for the test.
    bad = ["", "word@1 3", "word@1\tx", "term@\t1", "word@1\t3\r", "@5\t1", "w@99999999999999999999\t1", "w@1\t2\t3"]
    lines = lines_df(spark, list(good) + bad, key="line_no")
    got = {(r.term, r.doc_id, r.tf) for r in parse_term_frequencies(lines).collect()}
    assert got == set(good.values())
    assert sorted(r.line for r in stored_tf_quarantine(lines).collect()) == sorted(bad)


def test_posting_lines(spark):
    good = {
        "cat\t  1/1 10/1    2/1    ": ("cat", [(1, 1), (2, 1), (10, 1)]),
        "a\tb\t 5/2 5/1 -3/7": ("a\tb", [(-3, 7), (5, 1), (5, 2)]),
        "Ωμέγα\t 1/1  ": ("Ωμέγα", [(1, 1)]),
    }
    # Malformed lines made up for the test.
    bad = ["bare", "term\t", "term\t   ", "t\t 17/x", "t\t 23", "\t 1/1", "t\t 1/1x", "t\t 1/99999999999999999999"]
    lines = lines_df(spark, list(good) + bad, key="line_no")
    got = {r.term: [(p.doc_id, p.tf) for p in r.postings] for r in parse_postings(lines).collect()}
    assert got == {t: p for t, p in good.values()}
    assert sorted(r.line for r in stored_postings_quarantine(lines).collect()) == sorted(bad)


def test_read_corpus_from_text_files_fails_or_drops(spark, workdir):
    import pytest

    path = f"{workdir}/corpus.txt"
    with open(path, "w", encoding="utf-8") as f:
        f.write("1,a b\nx,bad\n2 c\n")  # a made-up corpus with one malformed line
    assert sorted((r.doc_id, r.text) for r in read_corpus(spark, path, on_malformed="drop").collect()) == [(1, "a b"), (2, "c")]
    with pytest.raises(Exception):
        read_corpus(spark, path, on_malformed="fail").collect()
