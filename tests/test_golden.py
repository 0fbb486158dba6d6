"""Golden cases: a small corpus with known term frequencies, postings, IDF and lengths."""

import math

from pyspark.sql import functions as F

from termforge.operators.index import index_from_term_frequencies, posting_lists, term_frequency
from termforge.operators.layout import index_line, length_line, postings_line, tf_line
from termforge.operators.text import document_length, kept_terms, tokenize
from termforge.plans.build import index_build
from termforge.sources.corpus import corpus_quarantine, parse_corpus
from termforge.sources.stopwords import StopList
from tests.conftest import lines_df

CORPUS = [
    "1,the cat sat on the mat",
    '2,The dog;cat/dog',
    '10 well-known "cat" isn\'t cat.',
    "3,the on",
    "4",
]
STOPS = StopList.of(["the", "on", "t"])


def test_tokens_keep_case_and_punctuation(spark):
    docs = spark.createDataFrame([(1, "Cat cat cat. isn't well-known a@b.com x\ty")], "doc_id long, text string")
    terms = [r.term for r in tokenize(docs).collect()]
    assert terms == ["Cat", "cat", "cat.", "isn", "t", "well", "known", "a@b.com", "x\ty"]


def test_null_empty_and_delimiter_only_texts_give_no_tokens(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " ,;/-'\"\r\n")], "doc_id long, text string")
    assert tokenize(docs).count() == 0
    lengths = {r.doc_id: r.doc_len for r in document_length(docs, STOPS).collect()}
    assert lengths == {1: 0, 2: 0, 3: 0}


def test_term_frequencies_of_golden_corpus(spark):
    parsed = parse_corpus(lines_df(spark, CORPUS))
    tf = term_frequency(kept_terms(parsed, STOPS))
    lines = sorted(r.line for r in tf.select(tf_line(F.col("term"), F.col("doc_id"), F.col("tf")).alias("line")).collect())
    assert [l.encode() for l in sorted(lines, key=str.encode)] == [
        b"The@2\t1", b"cat.@10\t1", b"cat@1\t1", b"cat@10\t1", b"cat@2\t1", b"dog@2\t2",
        b"isn@10\t1", b"known@10\t1", b"mat@1\t1", b"sat@1\t1", b"well@10\t1",
    ]


def test_index_of_golden_corpus(spark):
    parsed = parse_corpus(lines_df(spark, CORPUS))
    n = parsed.count()
    assert n == 5
    index = index_from_term_frequencies(term_frequency(kept_terms(parsed, STOPS)), n)
    rows = {r.term: r for r in index.collect()}
    assert [(p.doc_id, p.tf) for p in rows["cat"].postings] == [(1, 1), (2, 1), (10, 1)]
    assert rows["cat"].df == 3
    assert math.isclose(rows["cat"].idf, math.log(5 / 3))
    assert rows["The"].idf == math.log(5.0)
    text = index.select(index_line(F.col("term"), F.col("postings"), F.col("idf")).alias("l")).where("term = 'cat'").first().l
    assert text == "cat\t1/1 2/1 10/1  [ 0.5108256237659907 ] "
    post = posting_lists(term_frequency(kept_terms(parsed, STOPS)))
    text = post.select(postings_line(F.col("term"), F.col("postings")).alias("l")).where("term = 'cat'").first().l
    assert text == "cat\t 1/1 2/1 10/1  "


def test_document_lengths_of_golden_corpus(spark):
    parsed = parse_corpus(lines_df(spark, CORPUS))
    lengths = document_length(parsed, STOPS)
    lines = sorted(r.l for r in lengths.select(length_line(F.col("doc_id"), F.col("doc_len")).alias("l")).collect())
    assert lines == sorted(["10\t5", "1\t3", "2\t4", "3\t0", "4\t0"])
    no_stops = {r.doc_id: r.doc_len for r in document_length(parsed, StopList.of([])).collect()}
    assert no_stops == {1: 6, 10: 6, 2: 4, 3: 2, 4: 0}


def test_stop_entries_match_whole_and_case_sensitively(spark):
    stop_lines = lines_df(spark, ["the", "the", "on ", "isn't", ""], key="line_no")
    stops = StopList.from_lines(stop_lines)
    assert sorted(stops.entries) == ["", "isn't", "on ", "the"]
    docs = spark.createDataFrame([(1, "The the on isn't")], "doc_id long, text string")
    assert [r.term for r in kept_terms(docs, stops).collect()] == ["The", "on", "isn", "t"]


def test_corpus_edge_cases(spark):
    cases = {
        "7,a@b.com": [("a@b.com", 7, 1)],
        "7,bob @bob": [("@bob", 7, 1), ("bob", 7, 1)],
        "7,@": [("@", 7, 1)],
        "007,a": [("a", 7, 1)],
        ", -5,,a": [("a", -5, 1)],
        "2147483648,a": [("a", 2147483648, 1)],
        "+7 a": [("a", 7, 1)],
    }
    for line, expected in cases.items():
        parsed = parse_corpus(lines_df(spark, [line]))
        got = sorted(tuple(r) for r in term_frequency(kept_terms(parsed, StopList.of([]))).select("term", "doc_id", "tf").collect())
        assert got == sorted(expected), line


def test_malformed_corpus_lines_are_quarantined(spark):
    # Malformed lines made up for the test.
    bad = ["", "   ", ", ,", "x,a", "doc123,a", "1\ta", "12345678901234567890,a", "9223372036854775808 a"]
    good = ["1,a", "9223372036854775807 b", "-9223372036854775808,c", "7"]
    lines = lines_df(spark, bad + good)
    assert sorted(r.line for r in corpus_quarantine(lines).collect()) == sorted(bad)
    parsed = {r.doc_id: r.text for r in parse_corpus(lines).collect()}
    assert parsed == {1: "a", 9223372036854775807: "b", -9223372036854775808: "c", 7: ""}


def test_lines_sharing_an_id_merge_in_tf_but_not_in_lengths(spark, workdir):
    lines = lines_df(spark, ["1,a", "1,a b"])
    built = index_build(lines, StopList.of([]), f"{workdir}/tf", f"{workdir}/post", f"{workdir}/idx", f"{workdir}/len")
    assert built.n_docs == 2
    rows = {r.term: r for r in built.index.collect()}
    assert rows["a"].df == 1 and [(p.doc_id, p.tf) for p in rows["a"].postings] == [(1, 2)]
    assert sorted(r.value for r in spark.read.text(f"{workdir}/len").collect()) == ["1\t1", "1\t2"]


def test_term_in_every_document_has_idf_zero(spark):
    parsed = parse_corpus(lines_df(spark, ["1,a", "2,a"]))
    index = index_from_term_frequencies(term_frequency(kept_terms(parsed, StopList.of([]))), 2)
    assert index.first().idf == 0.0


def test_custom_delimiters(spark):
    docs = spark.createDataFrame([(1, "a.b c-d\\e]f")], "doc_id long, text string")
    assert [r.term for r in tokenize(docs, delimiters=".\\]").collect()] == ["a", "b c-d", "e", "f"]
    assert [r.term for r in tokenize(docs).collect()] == ["a.b", "c", "d\\e]f"]
