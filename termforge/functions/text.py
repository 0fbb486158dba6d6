"""Tokenisation as Spark column expressions.

A token is a maximal run of characters that are not delimiters.  The
delimiters are fixed: space, comma, double quote, semicolon, slash,
hyphen-minus, apostrophe, carriage return and line feed.  Everything else
(tabs, periods, '@', colons, brackets, letters of any script) belongs to a
token, and nothing is lower-cased or normalised, so ``Cat``, ``cat`` and
``cat.`` are three different terms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The delimiter characters: space , " ; / ' - CR LF.
DELIMITERS = " ,\";/'-\r\n"

# One or more delimiters, as a Java regular expression (hyphen last so it is literal).
DELIMITER_RUN = "[ ,\";/'\\r\\n-]+"

# Stop entries used when a job indexes a documents table without a stop file.
STANDARD_STOP_WORDS = ("the", "of", "and", "to", "in", "is", "de", "la", "der", "die")


def delimiter_run(delimiters: str) -> str:
    """A Java pattern matching one or more of the given delimiter characters."""
    if not delimiters:
        raise ValueError("at least one delimiter is required")
    escaped = "".join(f"\\x{{{ord(c):x}}}" for c in sorted(set(delimiters)))
    return f"[{escaped}]+"


def token_array(text: Column | str, delimiters: str = DELIMITERS) -> Column:
    """All tokens of ``text`` in order, repeats kept; NULL text gives an empty array.

    ``split`` on runs of delimiters leaves an empty string before a leading
    delimiter and after a trailing one; removing empty strings drops exactly
    those, since a token is never empty.
    """
    col = F.col(text) if isinstance(text, str) else text
    pattern = DELIMITER_RUN if delimiters == DELIMITERS else delimiter_run(delimiters)
    return F.array_remove(F.split(F.coalesce(col, F.lit("")), pattern), "")
