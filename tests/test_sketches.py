"""One-pass estimates stay within their stated bounds of the exact values."""

import math

import pytest

from termforge.catalog.tables import corpus_lines, stop_list
from termforge.operators.sketches import (
    approx_distinct_terms,
    length_quantiles,
)
from termforge.operators.text import document_length, kept_terms
from termforge.sources.corpus import parse_corpus


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    tables = f"{data_root}/sf0.01"
    return parse_corpus(corpus_lines(spark, tables)).cache(), stop_list(spark, tables)


def test_vocabulary_estimate_within_five_percent(corpus):
    parsed, stops = corpus
    exact = kept_terms(parsed, stops).select("term").distinct().count()
    estimate = approx_distinct_terms(parsed, stops).first()[0]
    assert abs(estimate - exact) <= 0.05 * exact


def test_length_quantiles_rank_error(corpus):
    parsed, stops = corpus
    lengths = sorted(r.doc_len for r in document_length(parsed, stops).collect())
    n = len(lengths)
    for row in length_quantiles(parsed, stops).collect():
        target = math.ceil(row.q * n)
        positions = [i + 1 for i, v in enumerate(lengths) if v == row.doc_len]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n
