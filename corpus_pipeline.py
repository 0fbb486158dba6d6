"""A training corpus from raw documents, in five stages.

Low-quality and toxic documents go, one of each group of near duplicates
stays, documents with benchmark passages go, and the rest becomes token ids.
Every stage works on all that the one before it kept, and is written to the
shared work folder in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termforge.catalog.tables import table
from termforge.llm import toxicity
from termforge.llm.bpe_lexicon import build_lexicon, encode_documents
from termforge.llm.decontamination import drop_contaminated
from termforge.llm.near_duplicates import deduplicate
from termforge.llm.quality_rules import judge_quality, learn_references, measure_quality
from termforge.llm.queries import THRESHOLD, tokenizer_file
from termforge.llm.work import saved


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    whole = docs.select("text", "lang", F.struct(*docs.columns).alias("document"))
    measured = saved(measure_quality(whole), "measured-documents")
    return judge_quality(measured, learn_references(measured)).where("kept").select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold."""
    everything = table(spark, sf_dir, "documents")
    model = toxicity.train_toxicity(everything, table(spark, sf_dir, "labels"), F.lit(True))
    return toxicity.drop_toxic(docs, model, THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return deduplicate(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids): the token ids of every document that is left."""
    file = tokenizer_file("byte_bpe_50k.json")
    return encode_documents(docs, file, build_lexicon(docs, file)).select("doc_id", "ids")


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the last one's result."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
