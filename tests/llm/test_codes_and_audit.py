"""Vector codes, segment-tree encoding and the filter audit against plain versions, on small made-up rows."""

import itertools
import os
import random

import numpy as np
import pytest
import regex
import tiktoken

from termforge.llm import segment_bpe
from termforge.llm.filter_audit import audit_filters, find_failures
from termforge.llm.segment_bpe import RankTable, encode_segments, merge_words
from termforge.llm.vector_codes import encode_vectors

VECTORS = "vec_id bigint, embedding array<float>, label int, code string"


def plain_codes(rows):
    """k-means over the parts of (id, vector) rows, one distance at a time."""
    whole = [[int(np.floor(np.float32(x).astype(float) * 4096)) for x in v] for _, v in rows]
    width = len(whole[0]) // 8
    parts = [[v[p * width:(p + 1) * width] for v in whole] for p in range(8)]
    first = sorted(range(len(rows)), key=lambda i: rows[i][0])[:16]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    codes, error, books = [""] * len(rows), [0] * len(rows), []
    for own in parts:
        book = [own[i] for i in first]
        for turn in range(7):
            near = [min(range(len(book)), key=lambda e: (far(x, book[e]), e)) for x in own]
            if turn < 6:
                for e in range(len(book)):
                    mine = [x for x, n in zip(own, near) if n == e]
                    if mine:
                        book[e] = [sum(c) // len(mine) for c in zip(*mine)]
        codes = [c + f"{n:02x}" for c, n in zip(codes, near)]
        error = [e + far(x, book[n]) for e, x, n in zip(error, own, near)]
        books.append(book)
    return codes, error, books


@pytest.mark.parametrize("n", [5, 700])
def test_vector_codes_are_those_of_plain_k_means(spark, n):
    rng = np.random.default_rng(n)
    rows = [(i * 7 % 1009, rng.normal(size=16).round(2).tolist()) for i in range(n)]
    rows += [(2000 + i, rows[3][1]) for i in range(n // 3)]  # many copies of one vector
    odd = [(1, None), (2, [None] + [0.0] * 15), (3, [float("nan")] * 16), (4, [float("-inf")] * 16), (5000, [0.0] * 8), (6, [])]
    frame = spark.createDataFrame([(i, v, None, "x") for i, v in rows + odd], VECTORS).repartition(3)
    coded, books = encode_vectors(frame)
    codes, error, want = plain_codes(rows)
    assert books.tolist() == want
    assert sorted(map(tuple, coded.select("vec_id", "code", "error").collect())) == sorted(zip([i for i, _ in rows], codes, error))


def test_vector_codes_of_nothing_and_of_unusable_lengths(spark):
    assert encode_vectors(spark.createDataFrame([], VECTORS))[0].count() == 0
    for vector, problem in (([1.0] * 9, "equal parts"), ([1e6] * 8, "below")):
        with pytest.raises(ValueError, match=problem):
            encode_vectors(spark.createDataFrame([(1, vector, 1, "x")], VECTORS))


RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("test", pat_str=segment_bpe.SPLIT, mergeable_ranks=RankTable(RANKS).ranks, special_tokens={})


def made_up_texts():
    letters = random.Random(3)
    texts = ["".join(letters.choice("aeiounrstlhdABé日本語 .,'\n\t s1ا🙂") for _ in range(n)) for n in range(300)]
    return [None, "", " ", "  a  b ", "x <|endoftext|> y", "don't  WE'LL", "a" * 3000, "abcd" * 400 + " end", *texts]


def test_segment_ids_are_the_librarys_and_decode_back(spark, library):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, ids string")
    found = {r["doc_id"]: r for r in encode_segments(docs, RANKS).collect()}
    for i, text in enumerate(texts):
        assert found[i]["ids"] == library.encode_ordinary(text or "")
        assert bytes(found[i]["decoded"]).decode() == (text or "")
    assert encode_segments(docs.limit(0), RANKS).count() == 0


@pytest.mark.parametrize("long", [0, 4, 10_000])
def test_words_merge_alike_together_and_alone(library, monkeypatch, long):
    monkeypatch.setattr(segment_bpe, "LONG", long)
    words = [w for t in made_up_texts() for w in regex.findall(segment_bpe.SPLIT, t or "")] + ["hello", "zzzzzzzzzzzzz"]
    ids, starts, counts = merge_words(RankTable(RANKS), [w.encode() for w in words])
    assert [ids[a:a + n].tolist() for a, n in zip(starts, counts)] == [library.encode_ordinary(w) for w in words]


def fails(docs, i):
    doc_id, text, _ = docs[i]
    text = text or ""
    words = regex.findall(r"[^\x20\x09-\x0D]+", text)
    first = min((d[0] for d in docs if (d[1] or "") == text and d[0] is not None), default=None)
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(regex.findall("[A-Z]", text)) > 5 * len(text), "D": bool(regex.search(r"[#$%&*|]", text)),
            "E": doc_id != first}


def test_filter_audit_replays_every_order(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [None, "", "short", " ".join(words), " ".join(words), " ".join(words) + " #", " ".join(words[:30] * 3), "A B C " + " ".join(words),
             "A" * 30 + " | " + " ".join(words[:20] * 4), " ".join(words) + " \n x", "short", "short", " ".join(words)]
    docs = [(i * 5 % 13, t, ["a", None, "b", ""][i % 4]) for i, t in enumerate(texts)] + [(None, "only here", "c")]
    marks = [(i, [1, 0, None][i % 3], i % 2) for i in range(13)] + [(3, 1, 1), (None, 1, 1), (99, 1, 1)]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, source string, part string")
    found = audit_filters(find_failures(frame), spark.createDataFrame(marks, "doc_id bigint, good int, toxic int")).collect()
    failed = [fails(docs, i) for i in range(len(docs))]
    failed[-1]["E"] = False  # a row without an id has no earlier copy here
    good, toxic = ({i for i, *own in marks if own[m] == 1 and i is not None} for m in (0, 1))
    want, removals = {}, {}
    for part in {d[2] or "" for d in docs}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [i for i, d in enumerate(docs) if (d[2] or "") == part]
            every = list(left)
            for step, letter in enumerate(order, 1):
                gone = [i for i in left if failed[i][letter]]
                left = [i for i in left if i not in gone]
                removals[part, letter] = removals.get((part, letter), 0) + len(gone)
                want[part, order, step] = (
                    len(left), len(gone), sum(failed[i][letter] for i in every) - len(gone),
                    sum(failed[i] == {k: k == letter for k in "ABCDE"} for i in every),
                    sum(docs[i][0] in good for i in gone), sum(docs[i][0] in toxic for i in gone))
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in columns) for r in found} == want
    assert all(r["shapley"] == removals[r["part"], r["filter_order"][r["step"] - 1]] for r in found)
    assert len(found) == len(want) == 4 * 600


def test_filter_audit_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert audit_filters(find_failures(none), spark.createDataFrame([], "doc_id bigint, good int")).count() == 0
