"""The operators applied to a folder of tables.

Each function takes the session and the folder and returns the operator's
result for a whole table: documents (doc_id, text, lang, ...), benchmark
(item_id, text), labels (doc_id, quality, toxic), pages (page_id, url, html)
or embeddings (vec_id, embedding, label). Tokenizer files are read from the folder named by the environment
variable TOKENIZER_DIR.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termforge.catalog.tables import table
from termforge.llm.bpe_lexicon import build_lexicon, encode_documents
from termforge.llm.decontamination import find_contamination
from termforge.llm.filter_audit import audit_filters, find_failures
from termforge.llm.html_text import extract_main_text
from termforge.llm.near_duplicates import near_duplicates
from termforge.llm.quality_classifier import score_quality, train_quality
from termforge.llm.quality_rules import judge_quality, learn_references, measure_quality
from termforge.llm.segment_bpe import encode_segments
from termforge.llm.token_files import read_token_files, write_token_files
from termforge.llm.toxicity import score_toxicity, train_toxicity
from termforge.llm.url_filter import Rule, judge_urls, named_words, train_url_model, with_address
from termforge.llm.vector_codes import encode_vectors
from termforge.llm.work import saved
from termforge.session import fresh_work_dir

URL_RULES = [
    Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block"),
]

#: From this score on a document counts as label 1.
THRESHOLD = 0.7


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    measured = saved(measure_quality(docs).drop("text"), "quality-measures")
    return judge_quality(measured, learn_references(measured)).drop("lang", "class_shares", "common_shares")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items found."""
    found = find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.withColumn("items_sha256", F.sha2(F.array_join("items", ","), 256)).drop("items")


def _share(doc_id: str, parts: int, part: int):
    """Whether a document belongs to one of ``parts`` parts by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % parts == part


def _predicted(scores: DataFrame, held_out) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
                         *[c for c in scores.columns if c not in ("doc_id", "score")])


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compression score of every document; a quarter of the labels is held out."""
    docs, held_out = table(spark, tables_dir, "documents"), _share("doc_id", 4, 2)
    model = train_quality(docs, table(spark, tables_dir, "labels"), ~held_out)
    return _predicted(score_quality(docs, model), held_out)


def document_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document with its nearest labelled examples; a
    third of the labels is held out."""
    docs, held_out = table(spark, tables_dir, "documents"), _share("doc_id", 3, 1)
    model = train_toxicity(docs, table(spark, tables_dir, "labels"), ~held_out)
    return _predicted(score_toxicity(docs, model), held_out)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = extract_main_text(table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL of every page is allowed, by rule or by learned verdict.

    The trees learn from the pages' own URLs, labelled by words in their hosts.
    """
    urls = table(spark, tables_dir, "pages").select("page_id", "url")
    labelled = with_address(urls).withColumn("label", named_words())
    return judge_urls(urls, URL_RULES, train_url_model(labelled)).drop("url")


def _ids_digest():
    """The number of ids and the digest of their decimal digits."""
    return [F.size("ids").cast("long").alias("n_tokens"),
            F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256")]


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    docs, file = table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json")
    encoded = encode_documents(docs, file, build_lexicon(docs, file))
    return encoded.select("doc_id", *_ids_digest(), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document in newly written token files."""
    path = fresh_work_dir(spark, "token-files")
    write_token_files(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 2, path)
    return read_token_files(spark, path)


def document_segment_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids in the multilingual vocabulary and of the bytes decoded from them."""
    encoded = encode_segments(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", *_ids_digest(), F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every vector, the error of its label, and a digest of the codebooks."""
    coded, books = encode_vectors(table(spark, tables_dir, "embeddings"))
    coded = saved(coded, "vector-codes")
    labels = saved(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    joined = coded.join(labels.withColumnRenamed("label", "other"), F.col("label").eqNullSafe(F.col("other")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each source in every order, and what good and toxic documents go with it."""
    marks = table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("good"), "toxic")
    return audit_filters(find_failures(table(spark, tables_dir, "documents")), marks)
