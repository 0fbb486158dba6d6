"""Corpus lines: ``<id><separator><text>`` with one document per line.

After any leading spaces and commas, the id field runs up to the next space
or comma (or the end of the line).  It must be an ASCII integer
``[+-]?[0-9]+`` that fits 64 bits, so ``007`` and ``+7`` both give 7.  The
text is what follows the id field and the spaces and commas right after it,
kept byte for byte.  Empty and blank lines, non-integer or oversized ids and
ids joined to the text by a tab are malformed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termforge.functions.numbers import strict_long
from termforge.sources.text_files import read_lines

# Leading spaces/commas, the id field, separator spaces/commas, the text.
CORPUS_LINE = "(?s)^[ ,]*([^ ,]*)[ ,]*(.*)\\z"


def _with_parsed_id(lines: DataFrame) -> DataFrame:
    id_field = F.regexp_extract(F.col("line"), CORPUS_LINE, 1)
    return lines.withColumn("doc_id", strict_long(id_field))


def parse_corpus(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Well-formed lines with ``doc_id`` and ``text``; other columns pass through."""
    parsed = _with_parsed_id(lines).where(F.col("doc_id").isNotNull())
    parsed = parsed.withColumn("text", F.regexp_extract(F.col("line"), CORPUS_LINE, 2))
    return parsed if keep_line else parsed.drop("line")


def flag_corpus(lines: DataFrame) -> DataFrame:
    """Every line with ``doc_id`` (NULL when malformed) and ``text``."""
    return _with_parsed_id(lines).withColumn("text", F.regexp_extract(F.col("line"), CORPUS_LINE, 2))


def corpus_quarantine(lines: DataFrame) -> DataFrame:
    """The lines ``parse_corpus`` rejects, unchanged."""
    return _with_parsed_id(lines).where(F.col("doc_id").isNull()).drop("doc_id")


def read_corpus(spark: SparkSession, path: str, on_malformed: str = "fail") -> DataFrame:
    """Typed corpus (``file_name``, ``doc_id``, ``text``) from text files.

    ``on_malformed="fail"`` raises inside the job on the first malformed
    line; ``"drop"`` leaves malformed lines out.
    """
    if on_malformed not in ("fail", "drop"):
        raise ValueError("on_malformed must be 'fail' or 'drop'")
    lines = _with_parsed_id(read_lines(spark, path))
    if on_malformed == "fail":
        lines = lines.where(
            F.when(F.col("doc_id").isNull(), F.raise_error(F.concat(F.lit("malformed corpus line: "), F.col("line"))))
            .otherwise(F.lit(True))
        )
    return parse_corpus(lines.drop("doc_id"))
