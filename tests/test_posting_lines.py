"""Which posting lines are well formed, and what is read from them."""

import pytest

from termforge.sources.stored import flag_postings, parse_postings, stored_postings_quarantine

# Made-up lines, some of them malformed on purpose.
GOOD = {
    "t\t 3/1 -2/5  3/0 ": [(-2, 5), (3, 0), (3, 1)],
    "a\tb\t007/1": [(7, 1)],
    "t\t9223372036854775807/1": [(9223372036854775807, 1)],
}
BAD = ["t 1/2", "\t1/2", "t\t", "t\t1/2 3", "t\t1/2/3", "t\t1//2", "t\t/2", "t\t1/", "t\t1/-2", "t\t1-2/3", "t\t--1/2",
       "t\t+1/2", "t\t1/2\r", "t\t9223372036854775808/1", "t\t1/9223372036854775808", "t\t12", "t\t-", None]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(x,) for x in [*GOOD, *BAD]], "line string")


def test_good_lines_are_parsed_and_all_others_set_aside(lines):
    parsed = sorted(([tuple(p) for p in r.postings], r.term) for r in parse_postings(lines).collect())
    assert parsed == sorted((postings, line.rpartition("\t")[0]) for line, postings in GOOD.items())
    bad = [r.line for r in stored_postings_quarantine(lines).collect()]
    assert sorted(bad, key=str) == sorted(BAD, key=str)
    assert {r.line for r in flag_postings(lines).where("postings is null").collect()} == set(BAD)
