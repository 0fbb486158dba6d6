"""Jobs over the ``documents`` table (doc_id, text, lang, ...).

These index a table rather than files: N is the number of rows (NULL and
empty texts included), tokens are split on the fixed delimiter set (CR and
LF included) and the stop entries are the ten standard words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termforge.catalog.tables import STANDARD_STOPS, documents, table
from termforge.operators.index import (
    document_frequency,
    idf_column,
    index_from_term_frequencies,
    posting_lists,
    term_frequency,
)
from termforge.operators.layout import cluster_by_term, packed_key, sort_by_key
from termforge.operators.search import (
    docs_with_all_terms,
    ranked_search,
    term_lookup,
    top_terms_per_document,
)
from termforge.operators.text import document_length, kept_terms, tokenize
from termforge.plans.build import index_build_from_table
from termforge.session import fresh_work_dir

# Shared DuckDB prefix: the standard stop entries, tokens, kept tokens, tf, N.
_SQL_PREFIX = """
WITH stop(term) AS (SELECT unnest(['the','of','and','to','in','is','de','la','der','die'])),
tok AS (SELECT doc_id, unnest(regexp_extract_all(coalesce(text, ''), '[^ ,";/''\\r\\n-]+')) AS term FROM documents),
kept AS (SELECT * FROM tok WHERE term NOT IN (SELECT term FROM stop)),
freq AS (SELECT term, doc_id, count(*) AS tf FROM kept GROUP BY term, doc_id),
n AS (SELECT count(*) AS n_docs FROM documents),
dfs AS (SELECT term, count(*) AS df FROM freq GROUP BY term),
ix AS (SELECT term, df, ln(n_docs::DOUBLE / df) AS idf FROM dfs, n)
"""


def _tf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return term_frequency(kept_terms(documents(spark, tables_dir), STANDARD_STOPS))


def _n_docs(spark: SparkSession, tables_dir: str) -> int:
    return int(table(spark, tables_dir, "documents").count())


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence of every document: (doc_id, term)."""
    return tokenize(documents(spark, tables_dir))


TOKENIZE_SQL = _SQL_PREFIX + "SELECT doc_id, term FROM tok"


def remove_standard_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences of every document without the standard stop entries."""
    return kept_terms(documents(spark, tables_dir), STANDARD_STOPS)


REMOVE_STOPWORDS_SQL = _SQL_PREFIX + "SELECT doc_id, term FROM kept"


def documents_corpus_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """N: the number of rows of the documents table."""
    return table(spark, tables_dir, "documents").agg(F.count(F.lit(1)).alias("n_docs"))


CORPUS_SIZE_SQL = _SQL_PREFIX + "SELECT n_docs FROM n"


def documents_term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(term, doc_id, tf) over the documents table."""
    return _tf(spark, tables_dir)


TERM_FREQUENCY_SQL = _SQL_PREFIX + "SELECT term, doc_id, tf FROM freq"


def documents_posting_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(term, postings) with postings sorted by doc_id."""
    return posting_lists(_tf(spark, tables_dir))


POSTING_LISTS_SQL = _SQL_PREFIX + (
    "SELECT term, list({'doc_id': doc_id, 'tf': tf} ORDER BY doc_id) AS postings FROM freq GROUP BY term"
)


def documents_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(term, df) over the documents table."""
    return document_frequency(_tf(spark, tables_dir))


DOCUMENT_FREQUENCY_SQL = _SQL_PREFIX + "SELECT term, df FROM dfs"


def documents_document_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, doc_len) for every document, 0 when it has no terms."""
    return document_length(documents(spark, tables_dir), STANDARD_STOPS)


DOCUMENT_LENGTH_SQL = _SQL_PREFIX + (
    "SELECT d.doc_id, count(k.term) AS doc_len FROM documents d LEFT JOIN kept k USING (doc_id) GROUP BY d.doc_id"
)


def documents_inverse_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(term, df, idf = ln(N / df)) over the documents table."""
    n = _n_docs(spark, tables_dir)
    return document_frequency(_tf(spark, tables_dir)).withColumn("idf", idf_column(n))


INVERSE_DOCUMENT_FREQUENCY_SQL = _SQL_PREFIX + "SELECT term, df, idf FROM ix"


def documents_sort_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(key = term@doc, tf, ordinal) in ascending byte order of key."""
    tf = _tf(spark, tables_dir).select(packed_key(F.col("term"), F.col("doc_id")).alias("key"), "tf")
    return sort_by_key(tf, "key").select("key", "tf", "ordinal")


SORT_BY_KEY_SQL = _SQL_PREFIX + (
    "SELECT term || '@' || doc_id AS key, tf, "
    "row_number() OVER (ORDER BY encode(term || '@' || doc_id)) AS ordinal FROM freq"
)


def documents_cluster_by_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write tf clustered by term, read it back: (term, n_rows, n_files)."""
    path = cluster_by_term(_tf(spark, tables_dir), fresh_work_dir(spark, "clustered-tf"))
    stored = spark.read.parquet(path).select("term", F.col("_metadata.file_path").alias("file"))
    return stored.groupBy("term").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("file").alias("n_files")
    )


CLUSTER_BY_TERM_SQL = _SQL_PREFIX + "SELECT term, df AS n_rows, 1::BIGINT AS n_files FROM dfs"


def documents_tfidf_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's ten terms of highest tf * idf, as keywords."""
    n = _n_docs(spark, tables_dir)
    return top_terms_per_document(_tf(spark, tables_dir), n, k=10)


TOP_TERMS_PER_DOCUMENT_SQL = _SQL_PREFIX + """,
w AS (SELECT f.doc_id, f.term, f.tf * ix.idf AS weight FROM freq f JOIN ix USING (term)),
r AS (SELECT doc_id, term, weight, row_number() OVER (PARTITION BY doc_id ORDER BY
      CASE WHEN weight = 0 THEN 0 ELSE round(weight * pow(10, 10 - floor(log10(abs(weight)))))
           / pow(10, 10 - floor(log10(abs(weight)))) END DESC, encode(term)) AS rank FROM w)
SELECT doc_id, rank::INTEGER AS rank, term, weight FROM r WHERE rank <= 10
"""

# Lookup strings: present terms, a case variant, a stop entry, the empty string.
DEFAULT_LOOKUP_TERMS = ("The", "was", "tion", "Cat", "the", "", "well-known", "the.")


def documents_term_lookup(spark: SparkSession, tables_dir: str, terms=DEFAULT_LOOKUP_TERMS) -> DataFrame:
    """Postings, df and idf of the given strings that are terms of the documents index."""
    n = _n_docs(spark, tables_dir)
    return term_lookup(_tf(spark, tables_dir), n, list(terms))


TERM_LOOKUP_SQL = _SQL_PREFIX + """
SELECT f.term, list({'doc_id': f.doc_id, 'tf': f.tf} ORDER BY f.doc_id) AS postings, count(*) AS df,
       ln((SELECT n_docs FROM n)::DOUBLE / count(*)) AS idf
FROM freq f WHERE f.term IN ('The', 'was', 'tion', 'Cat', 'the', '', 'well-known', 'the.') GROUP BY f.term
"""

DEFAULT_CONJUNCTION = ("that", "was", "The")


def documents_with_all_terms(spark: SparkSession, tables_dir: str, terms=DEFAULT_CONJUNCTION) -> DataFrame:
    """Documents containing every given term, with the smallest tf among them."""
    return docs_with_all_terms(_tf(spark, tables_dir), list(terms))


DOCS_WITH_ALL_TERMS_SQL = _SQL_PREFIX + """
SELECT doc_id, min(tf) AS min_tf FROM freq WHERE term IN ('that', 'was', 'The')
GROUP BY doc_id HAVING count(DISTINCT term) = 3
"""

DEFAULT_SEARCH = "The tion was that thre Stouxrio"


def documents_ranked_search(spark: SparkSession, tables_dir: str, query: str = DEFAULT_SEARCH, k: int = 10) -> DataFrame:
    """Top ``k`` documents for a free-text query by summed tf * idf."""
    n = _n_docs(spark, tables_dir)
    return ranked_search(_tf(spark, tables_dir), n, query, STANDARD_STOPS, k)


TFIDF_RANKED_SEARCH_SQL = _SQL_PREFIX + """,
q AS (SELECT DISTINCT unnest(regexp_extract_all('The tion was that thre Stouxrio', '[^ ,";/''\\r\\n-]+')) AS term),
s AS (SELECT f.doc_id, sum(f.tf * ix.idf) AS score FROM freq f JOIN ix USING (term) WHERE f.term IN (SELECT term FROM q) GROUP BY f.doc_id)
SELECT (row_number() OVER (ORDER BY round(score * pow(10, 10 - floor(log10(abs(score)))))
           / pow(10, 10 - floor(log10(abs(score)))) DESC, doc_id))::INTEGER AS rank,
       doc_id, score FROM s ORDER BY rank LIMIT 10
"""


def documents_index_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(lang, term, df, idf) with each language's own N; NULL lang is a group."""
    from termforge.operators.stats import index_by_group

    docs = documents(spark, tables_dir, "lang")
    return index_by_group(docs, "lang", STANDARD_STOPS)


INDEX_BY_LANGUAGE_SQL = _SQL_PREFIX + """,
lt AS (SELECT DISTINCT d.lang, k.doc_id, k.term FROM kept k JOIN documents d USING (doc_id)),
ng AS (SELECT lang, count(*) AS n_g FROM documents GROUP BY lang)
SELECT lt.lang, lt.term, count(*) AS df, ln(ng.n_g::DOUBLE / count(*)) AS idf
FROM lt JOIN ng ON lt.lang IS NOT DISTINCT FROM ng.lang GROUP BY lt.lang, lt.term, ng.n_g
"""


def documents_index_to_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the index from the documents table into term-clustered Parquet tables."""
    work = fresh_work_dir(spark, "table-index")
    built = index_build_from_table(
        documents(spark, tables_dir), STANDARD_STOPS, f"{work}/term_frequencies", f"{work}/index", f"{work}/document_lengths"
    )
    return built.index.select("term", "postings", "df", "idf")


INDEX_BUILD_FROM_TABLE_SQL = _SQL_PREFIX + """
SELECT f.term, list({'doc_id': f.doc_id, 'tf': f.tf} ORDER BY f.doc_id) AS postings, count(*) AS df,
       ln((SELECT n_docs FROM n)::DOUBLE / count(*)) AS idf
FROM freq f GROUP BY f.term
"""


def documents_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each term of the documents: which documents hold it, how often, and how rare it is.

    One aggregation over (term, doc_id, tf) rows gives postings and df; idf
    uses N, the number of documents (read from Parquet metadata).
    """
    return index_from_term_frequencies(_tf(spark, tables_dir), _n_docs(spark, tables_dir))


DOCUMENTS_INDEX_SQL = INDEX_BUILD_FROM_TABLE_SQL


def documents_layout_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents index in all five text layouts, read each back, and count mismatches.

    Term frequencies, postings, the index and document lengths come from the
    documents table; keyed values are the events above the threshold 30.
    """
    from termforge.operators.filters import filter_above
    from termforge.plans.round_trip import layout_round_trip
    from termforge.sinks.files import write_table
    from termforge.sources.keyed_values import keyed_values_from_events

    n = _n_docs(spark, tables_dir)
    # Tokenise once: the index is aggregated from the stored tf rows.
    tf = spark.read.parquet(write_table(_tf(spark, tables_dir), fresh_work_dir(spark, "layout-tf")))
    index = index_from_term_frequencies(tf, n)
    frames = {
        "term_frequencies": tf,
        "postings": index.select("term", "postings"),
        "index": index,
        "document_lengths": documents_document_length(spark, tables_dir),
        "keyed_values": filter_above(keyed_values_from_events(table(spark, tables_dir, "events"))),
    }
    return layout_round_trip(frames, fresh_work_dir(spark, "layouts"))


LAYOUT_ROUND_TRIP_SQL = _SQL_PREFIX + """,
kv AS (SELECT user_id FROM events
       WHERE user_id IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) AND isfinite(value)
         AND value >= -9223372036854775808.0 AND value < 9223372036854775808.0 AND floor(value) > 30)
SELECT 'term_frequencies' AS layout, count(*) AS n_written, count(*) AS n_read, 0::BIGINT AS n_mismatched FROM freq
UNION ALL SELECT 'postings', count(*), count(*), 0 FROM dfs
UNION ALL SELECT 'index', count(*), count(*), 0 FROM dfs
UNION ALL SELECT 'document_lengths', count(*), count(*), 0 FROM documents
UNION ALL SELECT 'keyed_values', count(*), count(*), 0 FROM kv
"""
