"""Stored index files of earlier runs: term-frequency and posting lines.

Term-frequency lines are ``term@doc<TAB>tf``.  The term is everything before
the last '@' that is followed by a doc id ``-?[0-9]+``, one tab and a tf
``[0-9]+`` ending the line, so terms may themselves hold '@' or tabs.

Posting lines are ``term<TAB> doc/tf doc/tf ...`` with any number of spaces
around postings.  The term is the part before the last tab and must be
non-empty; every posting must parse and both numbers must fit 64 bits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termforge.functions.numbers import MINUS_INTEGER, UNSIGNED_INTEGER, strict_long
from termforge.sources.text_files import read_lines

# A number of up to 18 digits fits 64 bits; lines of such numbers, nearly all, are told by one pattern.
SHORT, ANY = "{1,18}+", "++"


def _tf_line(digits: str) -> str:
    """A term, the line's last '@', a doc id, one tab and a tf."""
    return f"(?s)^.+@-?[0-9]{digits}\\t[0-9]{digits}\\z"


def _posting_words(digits: str) -> str:
    """Postings ``-?[0-9]+/[0-9]+`` with spaces between them.

    Nothing is tried twice, so a line of millions of postings is matched in
    one pass and without recursion.
    """
    return f"^ *+(?:-?+[0-9]{digits}/[0-9]{digits}(?: ++|\\z))++\\z"


def _where_ok(lines: DataFrame, ok: F.Column, **fields: F.Column) -> DataFrame:
    """``lines`` with ``fields``, NULL where ``ok`` is false."""
    # As a column of its own, ok is worked out once for all fields.
    return lines.withColumn("_well_formed", ok).select(
        *lines.columns, *[F.when(F.col("_well_formed"), field).alias(name) for name, field in fields.items()])


def _tf_fields() -> tuple[F.Column, F.Column, F.Column, F.Column]:
    """Whether a line is well-formed, and its term, doc id and tf."""
    # The id-tab-tf tail holds no '@', so the split point is the line's last '@'.
    line = F.col("line")
    tail = F.substring_index(line, "@", -1)
    term = F.substring(line, 1, F.length(line) - F.length(tail) - 1)
    doc_id = F.substring_index(tail, "\t", 1).try_cast("bigint")
    tf = F.substring_index(tail, "\t", -1).try_cast("bigint")
    ok = line.rlike(_tf_line(SHORT)) | (line.rlike(_tf_line(ANY)) & doc_id.isNotNull() & tf.isNotNull())
    return F.coalesce(ok, F.lit(False)), term.alias("term"), doc_id.alias("doc_id"), tf.alias("tf")


def flag_term_frequencies(lines: DataFrame) -> DataFrame:
    """Every term-frequency line with ``term``, ``doc_id`` and ``tf`` (all NULL when malformed)."""
    ok, term, doc_id, tf = _tf_fields()
    return _where_ok(lines, ok, term=term, doc_id=doc_id, tf=tf)


def parse_term_frequencies(lines: DataFrame) -> DataFrame:
    """Well-formed term-frequency lines as ``term``, ``doc_id``, ``tf``."""
    ok, *fields = _tf_fields()
    return lines.where(ok).select("*", *fields).drop("line")


def stored_tf_quarantine(lines: DataFrame) -> DataFrame:
    """The term-frequency lines ``parse_term_frequencies`` rejects, unchanged."""
    return lines.where(~_tf_fields()[0])


def read_term_frequencies(spark: SparkSession, path: str) -> DataFrame:
    """Typed term frequencies from stored text files; malformed lines left out."""
    return parse_term_frequencies(read_lines(spark, path))


# A common term's line holds millions of postings, so they are parsed by
# functions of the whole line, never one by one.
def _term_and_postings() -> tuple[F.Column, F.Column]:
    """A posting line's text before and after its last tab."""
    line = F.col("line")
    after = F.substring_index(line, "\t", -1)
    return F.substring(line, 1, F.length(line) - F.length(after) - 1), after


def _posting_numbers(words: F.Column) -> F.Column:
    """Doc id and tf of each posting in turn; NULL where one exceeds 64 bits."""
    # Splitting at a single space is faster than at a pattern.
    spaced = F.replace(words, F.lit("/"), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "").try_cast("array<bigint>")


def _is_posting_line() -> F.Column:
    term, words = _term_and_postings()
    long_numbers = words.rlike(_posting_words(ANY)) & F.forall(_posting_numbers(words), F.isnotnull)
    postings = words.rlike(_posting_words(SHORT)) | long_numbers
    return F.coalesce(F.col("line").contains("\t") & (F.length(term) > 0) & postings, F.lit(False))


def _paired(numbers: F.Column) -> F.Column:
    places = F.sequence(F.lit(0), F.greatest(F.size(numbers) - 2, F.lit(0)), F.lit(2))
    return F.transform(places, lambda i: F.struct(F.get(numbers, i).alias("doc_id"), F.get(numbers, i + 1).alias("tf")))


def _sorted_postings(words: F.Column) -> F.Column:
    # As the element of an array, the numbers are read from the line once, not for every posting.
    return F.sort_array(F.get(F.transform(F.array(_posting_numbers(words)), _paired), F.lit(0)))


def flag_postings(lines: DataFrame) -> DataFrame:
    """Every posting line with ``term`` and ``postings`` (both NULL when malformed)."""
    term, words = _term_and_postings()
    return _where_ok(lines, _is_posting_line(), term=term, postings=_sorted_postings(words))


def parse_postings(lines: DataFrame) -> DataFrame:
    """Well-formed posting lines as ``term`` and ``postings``.

    ``postings`` keeps repeats and is sorted by doc_id, then tf.
    """
    term, words = _term_and_postings()
    rows = lines.where(_is_posting_line())
    return rows.select("*", term.alias("term"), _sorted_postings(words).alias("postings")).drop("line")


def stored_postings_quarantine(lines: DataFrame) -> DataFrame:
    """The posting lines ``parse_postings`` rejects, unchanged."""
    return lines.where(~_is_posting_line())


def read_postings(spark: SparkSession, path: str) -> DataFrame:
    """Typed posting lists from stored text files; malformed lines left out."""
    return parse_postings(read_lines(spark, path))


def parse_document_lengths(lines: DataFrame) -> DataFrame:
    """Well-formed ``doc<TAB>length`` lines as ``doc_id`` and ``doc_len``; repeats are kept."""
    field = F.split("line", "\t")
    doc_id, length = strict_long(F.get(field, 0), MINUS_INTEGER), strict_long(F.get(field, 1), UNSIGNED_INTEGER)
    return (lines.select("*", F.when(F.size(field) == 2, doc_id).alias("doc_id"), length.alias("doc_len"))
            .where("doc_id is not null and doc_len is not null").drop("line"))


def parse_kept_values(lines: DataFrame) -> DataFrame:
    """Well-formed ``key<TAB>value`` lines as ``key`` and ``value``; the key ends at the last tab."""
    line = F.col("line")
    last = F.substring_index(line, "\t", -1)
    key = F.substring(line, 1, F.length(line) - F.length(last) - 1)
    return (lines.select("*", key.alias("key"), F.when(F.instr(line, "\t") > 0, strict_long(last, MINUS_INTEGER)).alias("value"))
            .where("value is not null").drop("line"))


# What follows an index line's last " [ ": the idf as Java prints a double, " ] ".
INDEX_TAIL = "^-?[0-9]+\\.[0-9]+(E-?[0-9]+)? \\] \\z"


def parse_index_lines(lines: DataFrame) -> DataFrame:
    """Index lines ``term<TAB>doc/tf ... [ idf ] `` as ``term``, ``postings``, ``idf``.

    The part before the idf tail is read as a posting line; lines that do
    not parse give no row.
    """
    line = F.col("line")
    tail = F.substring_index(line, " [ ", -1)
    body = F.substring(line, 1, F.length(line) - F.length(tail) - 3)
    split = lines.where(tail.rlike(INDEX_TAIL) & line.contains(" [ ")).select(
        *[c for c in lines.columns if c != "line"], body.alias("line"),
        F.substring_index(tail, " ", 1).cast("double").alias("idf"))
    parsed = parse_postings(split)
    return parsed.select(*[c for c in parsed.columns if c != "idf"], "idf")
