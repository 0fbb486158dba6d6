"""Tokenising, stop-word removal and document length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termforge.functions.text import DELIMITERS, token_array
from termforge.sources.stopwords import StopList


def tokenize(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None,
             delimiters: str = DELIMITERS) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns (default ``doc_id``) and ``term``.

    NULL or empty text gives no rows; tokens are never empty.  ``delimiters``
    replaces the default delimiter characters.
    """
    keep = ["doc_id"] if keep is None else keep
    return docs.select(*keep, F.explode(token_array(F.col(text_col), delimiters)).alias("term"))


def remove_stopwords(occurrences: DataFrame, stopwords: StopList | DataFrame) -> DataFrame:
    """Drop occurrences whose term equals a stop entry exactly; other repeats stay."""
    stops = stopwords if isinstance(stopwords, StopList) else StopList.from_table(stopwords)
    return stops.remove_from(occurrences)


def kept_terms(docs: DataFrame, stopwords: StopList, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Tokenise and remove stop words in one generated step.

    The filter runs inside the same whole-stage code as the explode, so no
    join or shuffle is added.
    """
    return remove_stopwords(tokenize(docs, text_col, keep), stopwords)


def kept_token_count(text, stopwords: StopList):
    """Column: the number of tokens of ``text`` that are not stop entries."""
    return F.size(stopwords.kept_tokens(token_array(text)))


def document_length(docs: DataFrame, stopwords: StopList, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per input row with ``doc_len``: its non-stop tokens, repeats included.

    A projection with no shuffle; rows sharing an id stay separate.  NULL
    text, empty text and text of only delimiters or stop words give 0.
    """
    keep = ["doc_id"] if keep is None else keep
    return docs.select(*keep, kept_token_count(F.col(text_col), stopwords).alias("doc_len"))
