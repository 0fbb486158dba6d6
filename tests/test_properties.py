"""Properties over generated corpora: the outputs agree with each other and
with a plain Python tokenizer, whatever the partitioning."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termforge.operators.index import document_frequency, index_from_term_frequencies, term_frequency
from termforge.operators.text import document_length, kept_terms, tokenize
from termforge.sources.stopwords import StopList

ALPHABET = st.sampled_from(list("abAB.@\t ,\";/-'\r\nÄ") + ["the", "of", "é"])
TEXTS = st.one_of(st.none(), st.lists(ALPHABET, max_size=30).map("".join))
CORPORA = st.lists(TEXTS, min_size=1, max_size=25)
STOPS = StopList.of(["the", "of", "a"])


def python_tokens(text):
    return [t for t in re.split("[ ,\";/'\r\n-]+", text or "") if t]


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(corpus=CORPORA, partitions=st.integers(min_value=1, max_value=5))
def test_index_invariants(spark, corpus, partitions):
    docs = spark.createDataFrame(list(enumerate(corpus)), "doc_id long, text string").repartition(partitions)
    n = len(corpus)
    tokens = sorted((r.doc_id, r.term) for r in tokenize(docs).collect())
    assert tokens == sorted((i, t) for i, text in enumerate(corpus) for t in python_tokens(text))

    tf = term_frequency(kept_terms(docs, STOPS))
    lengths = document_length(docs, STOPS)
    sum_tf = tf.agg(F.coalesce(F.sum("tf"), F.lit(0))).first()[0]
    sum_len = lengths.agg(F.coalesce(F.sum("doc_len"), F.lit(0))).first()[0]
    assert sum_tf == sum_len
    assert lengths.count() == n

    index = index_from_term_frequencies(tf, n).collect()
    dfs = {r.term: r.df for r in document_frequency(tf).collect()}
    for row in index:
        assert row.df == len(row.postings) == dfs[row.term]
        assert 1 <= row.df <= n
        assert row.idf >= 0 and math.isclose(row.idf, math.log(n / row.df))
        ids = [p.doc_id for p in row.postings]
        assert ids == sorted(ids)
