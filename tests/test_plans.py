"""Plan checks: the physical plans stay JVM-side, prune columns and add no
shuffle where none is needed."""

import pytest
from pyspark.sql import functions as F

from termforge.catalog import documents, values
from termforge.catalog.tables import STANDARD_STOPS
from termforge.operators.text import document_length, kept_terms
from termforge.sources.stopwords import StopList
from termforge.sources.stored import flag_term_frequencies, parse_postings, parse_term_frequencies


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_term_frequency_runs_without_python_or_join(spark, tables):
    text = plan(documents.documents_term_frequency(spark, tables))
    assert "Python" not in text
    assert "Join" not in text
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in text


def test_document_length_is_a_projection(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    text = plan(document_length(docs, STANDARD_STOPS))
    assert "Exchange" not in text and "Python" not in text


def test_stop_lists_of_any_size_filter_alike(spark):
    table = spark.range(100_001).selectExpr("concat('stop', id) AS term").union(spark.createDataFrame([("a",)], "term string"))
    docs = spark.createDataFrame([(1, "a b a c stop7 stop100000")], "doc_id long, text string")
    for stops in (StopList.from_table(table), StopList.of(["a", "stop7", "stop100000"])):
        assert sorted(r.term for r in kept_terms(docs, stops).collect()) == ["b", "c"]
        assert document_length(docs, stops).first().doc_len == 2


def test_filter_above_has_no_shuffle_and_pushes_down(spark, tables):
    text = plan(values.events_above_threshold(spark, tables))
    assert "Exchange" not in text
    assert "ReadSchema: struct<user_id:bigint,value:double>" in text


def test_stored_lines_are_matched_once_and_not_for_every_column(spark):
    lines = spark.createDataFrame([("cat@1\t2",)], "line string")
    for read in (parse_term_frequencies, flag_term_frequencies):
        assert plan(read(lines)).count("RLIKE") <= 2  # the second is for numbers of 19 digits or more
    postings = plan(parse_postings(lines))
    assert postings.count("RLIKE") <= 2 and "regexp_replace" not in postings


def test_a_line_of_many_postings_is_read_whole(spark):
    n = 300_000
    words = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(n)), lambda i: F.concat(i.cast("string"), F.lit("/2"))), " ")
    lines = spark.range(1).select(F.concat(F.lit("cat\t "), words, F.lit("  ")).alias("line"))
    row = parse_postings(lines).select("term", F.size("postings").alias("n"), F.element_at("postings", -1).alias("last")).first()
    assert (row.term, row.n, tuple(row["last"])) == ("cat", n, (n, 2))
