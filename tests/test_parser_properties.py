"""The line parsers agree with plain-Python statements of their rules on
generated lines built from an adversarial alphabet."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from termforge.sources.corpus import corpus_quarantine, parse_corpus
from termforge.sources.stored import parse_postings, parse_term_frequencies
from tests.conftest import lines_df

INT64 = (-(2**63), 2**63 - 1)
# Pieces of made-up lines, many of them deliberately malformed.
PIECES = ["0", "7", "007", "9223372036854775807", "9223372036854775808", "-", "+", " ", ",", "\t",
          "@", "/", "a", "é", "x", "\r", "12", "-5"]
LINES = st.lists(st.lists(st.sampled_from(PIECES), max_size=8).map("".join), min_size=1, max_size=30)
SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))


def fits(text):
    return INT64[0] <= int(text) <= INT64[1]


def corpus_rule(line):
    m = re.match(r"^[ ,]*([^ ,]*)[ ,]*(.*)$", line, re.S)
    id_field, text = m.group(1), m.group(2)
    if re.fullmatch(r"[+-]?[0-9]+", id_field) and fits(id_field):
        return int(id_field), text
    return None


def keyed_rule(line):
    fields = [f for f in line.split(" ") if f]
    if len(fields) >= 2 and re.fullmatch(r"[+-]?[0-9]+", fields[-1]) and fits(fields[-1]):
        return fields[0], int(fields[-1])
    return None


def tf_rule(line):
    m = re.fullmatch(r"(.+)@(-?[0-9]+)\t([0-9]+)", line, re.S)
    if m and fits(m.group(2)) and fits(m.group(3)):
        return m.group(1), int(m.group(2)), int(m.group(3))
    return None


def postings_rule(line):
    if "\t" not in line:
        return None
    term, rest = line.rsplit("\t", 1)
    parts = [p for p in rest.split(" ") if p]
    if not term or not parts or not all(re.fullmatch(r"-?[0-9]+/[0-9]+", p) for p in parts):
        return None
    pairs = [tuple(int(x) for x in p.split("/")) for p in parts]
    if not all(fits(str(d)) and fits(str(t)) for d, t in pairs):
        return None
    return term, sorted(pairs)


@SETTINGS
@given(lines=LINES)
def test_corpus_parser(spark, lines):
    df = lines_df(spark, lines)
    got = {r.byte_offset: (r.doc_id, r.text) for r in parse_corpus(df).collect()}
    bad = {r.byte_offset for r in corpus_quarantine(df).collect()}
    for i, line in enumerate(lines):
        expected = corpus_rule(line)
        assert (got.get(i) if expected else None) == expected, line
        assert (i in bad) == (expected is None), line


TF_PIECES = ["a", "@", "@7", "@-3", "\t", "1", "0", "x", " ", "\r", "99999999999999999999", "é"]
TF_LINES = st.lists(st.lists(st.sampled_from(TF_PIECES), max_size=7).map("".join), min_size=1, max_size=30)
POSTING_PIECES = ["t", "\t", " ", "1/2", "-3/0", "17/x", "23", "/", "9223372036854775808/1", "é", "  "]
POSTING_LINES = st.lists(st.lists(st.sampled_from(POSTING_PIECES), max_size=8).map("".join), min_size=1, max_size=30)


@SETTINGS
@given(lines=TF_LINES)
def test_term_frequency_parser(spark, lines):
    df = lines_df(spark, lines, key="line_no")
    got = {r.line_no: (r.term, r.doc_id, r.tf) for r in parse_term_frequencies(df).collect()}
    for i, line in enumerate(lines):
        assert got.get(i) == tf_rule(line), line


@SETTINGS
@given(lines=POSTING_LINES)
def test_posting_parser(spark, lines):
    df = lines_df(spark, lines, key="line_no")
    got = {r.line_no: (r.term, [(p.doc_id, p.tf) for p in r.postings]) for r in parse_postings(df).collect()}
    for i, line in enumerate(lines):
        assert got.get(i) == postings_rule(line), line
