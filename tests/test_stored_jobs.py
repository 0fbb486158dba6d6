"""Jobs over stored index files whose text a SQL statement cannot state exactly."""

import math
import re

import pytest

from termforge.catalog import stored
from termforge.plans.build import index_from_stored_tf
from termforge.plans.jobs import idf_job
from tests.conftest import lines_df

JAVA_DOUBLE = re.compile(r"^-?(0|[1-9][0-9]*)\.[0-9]+(E-?[0-9]+)?$")


def check_index_line(line, n_docs):
    term, rest = line.rsplit("\t", 1)
    body, idf_text = rest.split(" [ ")
    assert idf_text.endswith(" ] ")
    idf_text = idf_text[:-3]
    postings = body.split(" ")[:-1]
    assert JAVA_DOUBLE.match(idf_text), idf_text
    value = float(idf_text)
    plain = "E" not in idf_text
    assert plain == (value == 0 or 1e-3 <= abs(value) < 1e7)
    assert math.isclose(value, math.log(n_docs / len(postings)), rel_tol=1e-12, abs_tol=0.0)
    pairs = [tuple(int(x) for x in p.split("/")) for p in postings]
    assert pairs == sorted(pairs)
    return term, pairs


def test_idf_job_lines(spark, data_root):
    tables = f"{data_root}/sf0.001"
    rows = stored.stored_idf_job(spark, tables, n_docs=1000).collect()
    assert rows
    for r in rows:
        check_index_line(r.line, 1000)


def test_idf_job_small_values_use_exponent_notation(spark, workdir):
    lines = lines_df(spark, ["a\t 1/1  ", "b\t 1/1 2/1  ", "c\t 5/2 3/1 "], key="line_no")
    idf_job(lines, 2, f"{workdir}/out")
    written = [r.value for r in spark.read.text(f"{workdir}/out").collect()]
    assert sorted(written) == ["a\t1/1  [ 0.6931471805599453 ] ", "b\t1/1 2/1  [ 0.0 ] ", "c\t3/1 5/2  [ 0.0 ] "]
    idf_job(lines, 10_000_000, f"{workdir}/big")
    assert "a\t1/1  [ 16.11809565095832 ] " in [r.value for r in spark.read.text(f"{workdir}/big").collect()]
    with pytest.raises(FileExistsError):
        idf_job(lines, 2, f"{workdir}/out")


def test_index_from_stored_tf_keeps_repeats_and_allows_negative_idf(spark, workdir):
    # Made-up stored lines; "bad line" is deliberately malformed.
    lines = lines_df(spark, ["a@1\t2", "a@1\t2", "a@0\t5", "b@3\t1", "bad line"], key="line_no")
    built = index_from_stored_tf(lines, 2, f"{workdir}/post", f"{workdir}/idx", f"{workdir}/q")
    rows = {r.term: r for r in built.index.collect()}
    assert [(p.doc_id, p.tf) for p in rows["a"].postings] == [(0, 5), (1, 2), (1, 2)]
    assert rows["a"].df == 3 and rows["a"].idf < 0
    assert built.n_malformed == 1
    assert sorted(r.value for r in spark.read.text(f"{workdir}/post").collect()) == ["a\t 0/5 1/2 1/2  ", "b\t 3/1  "]


def test_index_lines_read_back(spark):
    from termforge.sources.stored import parse_index_lines

    # Made-up index lines; the last two are deliberately malformed.
    lines = lines_df(spark, [
        "cat\t1/1 2/1 10/1  [ 0.5108256237659907 ] ",
        "a b\t5/2  [ 9.0E-4 ] ",
        "n\t3/1  [ -0.5 ] ",
        "bad [ x ] ",
        "t\t1/1 [ 0.1 ]",
    ], key="line_no")
    got = {r.term: ([(p.doc_id, p.tf) for p in r.postings], r.idf) for r in parse_index_lines(lines).collect()}
    assert got == {"cat": ([(1, 1), (2, 1), (10, 1)], 0.5108256237659907), "a b": ([(5, 2)], 9.0e-4), "n": ([(3, 1)], -0.5)}
