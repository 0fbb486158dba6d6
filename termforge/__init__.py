"""termforge: a Spark-native text indexing engine.

It turns corpora of text lines (or a documents table) into term frequencies,
posting lists, document frequencies, inverse document frequencies and
document lengths, parses and validates stored index files, filters keyed
numeric records, and keeps indexes current over change feeds and arriving
files with Structured Streaming.

Every operator is a DataFrame-in, DataFrame-out function built from Spark's
own expressions, so Catalyst plans it and the work scales with the cluster.
"""

from termforge.functions.text import STANDARD_STOP_WORDS, token_array
from termforge.operators.text import tokenize, remove_stopwords, document_length
from termforge.operators.index import (
    corpus_size,
    term_frequency,
    posting_lists,
    document_frequency,
    inverse_document_frequency,
    index_from_term_frequencies,
)
from termforge.operators.layout import cluster_by_term, sort_by_key, write_text
from termforge.plans.build import build_index, index_build, index_build_files
from termforge.plans.jobs import threshold_job, threshold_job_files
from termforge.plans.stored_index import open_index, store_index
from termforge.sources.corpus import read_corpus
from termforge.sources.stopwords import StopList, read_stopwords
from termforge.sources.stored import read_postings, read_term_frequencies

__all__ = [
    "STANDARD_STOP_WORDS",
    "StopList",
    "build_index",
    "cluster_by_term",
    "corpus_size",
    "index_build",
    "index_build_files",
    "open_index",
    "read_corpus",
    "read_postings",
    "read_term_frequencies",
    "sort_by_key",
    "store_index",
    "threshold_job",
    "threshold_job_files",
    "write_text",
    "document_frequency",
    "document_length",
    "index_from_term_frequencies",
    "inverse_document_frequency",
    "posting_lists",
    "read_stopwords",
    "remove_stopwords",
    "term_frequency",
    "token_array",
    "tokenize",
]
