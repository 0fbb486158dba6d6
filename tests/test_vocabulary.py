"""Close spellings, contained words, phrases and medians against plain versions on made-up rows."""

import random
import statistics
from collections import Counter

import pytest

from termforge.operators.medians import exact_median
from termforge.operators.vocabulary import closest_terms, containing_terms
from termforge.plans.phrase_index import PhraseIndex


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def made_up_words(n, seed):
    letters = random.Random(seed)
    words = {"".join(letters.choice("abé🙂") for _ in range(letters.randint(1, 12))) for _ in range(n)}
    return sorted(words | {"longer" * 9, "longer" * 9 + "x", "a", "日本語"})


def test_closest_terms_match_all_distances(spark):
    vocabulary = {w: 1 + len(w) % 3 for w in made_up_words(250, 1)}
    asked = [w for w in made_up_words(150, 2) + ["longer" * 8 + "lonXXger", "xyzxyzxyz", "longre" + "longer" * 8] if w not in vocabulary]
    found = closest_terms(spark.createDataFrame([(w, 1) for w in asked], "term string, n int"),
                          spark.createDataFrame(list(vocabulary.items()), "term string, df bigint")).collect()
    for r in found:
        distance, _, best = min((edits(r["term"], w), (-df, w.encode()), w) for w, df in vocabulary.items())
        assert (r["suggestion"], r["distance"]) == ((best, distance) if distance <= 2 else (None, None)), r
    assert sorted(r["term"] for r in found) == sorted(asked)


def test_containing_terms_match_all_pairs(spark):
    vocabulary = {w: 1 + len(w) % 3 for w in made_up_words(300, 3)}
    asked = made_up_words(60, 4) + ["b", "%", "ab", "_", ".*"]
    found = containing_terms(spark.createDataFrame([(w,) for w in asked], "term string"),
                             spark.createDataFrame(list(vocabulary.items()), "term string, df bigint"), k=3).collect()
    want = []
    for word in asked:
        matches = sorted(((-df, w.encode(), w) for w, df in vocabulary.items() if word in w))
        want += [(word, rank, w, -df, len(matches)) for rank, (df, _, w) in enumerate(matches[:3], 1)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_phrases_match_every_place(spark, workdir):
    letters = random.Random(5)
    texts = [[letters.choice("abc") for _ in range(letters.randint(0, 30))] for _ in range(40)]
    lines = [("f", i, f"{i % 7}," + letters.choice([" ", "-", "; "]).join(t)) for i, t in enumerate(texts)] + [("f", 99, "no id"), ("g", 0, "3 a b a b a")]
    index = PhraseIndex.store(spark.createDataFrame(lines, "file_name string, byte_offset bigint, line string"), f"{workdir}/index")
    assert index.quarantine.count() == 1
    texts.append(list("ababa"))
    ids = [i % 7 for i in range(40)] + [3]
    queries = ["a", "a b", "b,a", "a b a", "a a a a", "a x", "", None, "c b a c", " a-b "]
    found = index.search(spark.createDataFrame(list(enumerate(queries)), "query_id bigint, query string"), k=3).collect()
    want = []
    for q, query in enumerate(queries):
        phrase = [w for w in (query or "").replace(",", " ").replace("-", " ").split(" ") if w]
        counts = Counter()
        for doc_id, text in zip(ids, texts):
            counts[doc_id] += sum(text[i:i + len(phrase)] == phrase for i in range(len(text) - len(phrase) + 1)) if phrase else 0
        ranked = sorted((-n, doc_id) for doc_id, n in counts.items() if n)[:3]
        want += [(q, rank, doc_id, -n) for rank, (n, doc_id) in enumerate(ranked, 1)]
    assert sorted(map(tuple, found)) == sorted(want)
    with pytest.raises(FileExistsError):
        PhraseIndex.store(spark.createDataFrame(lines, "file_name string, byte_offset bigint, line string"), f"{workdir}/index")
    with pytest.raises(FileNotFoundError):
        PhraseIndex(spark, f"{workdir}/nothing")


def test_phrases_that_share_a_word_are_not_sought_at_all_its_places(spark, workdir):
    lines = [("f", i, f"{i} " + f"common w{i} " * 5) for i in range(50)]
    index = PhraseIndex.store(spark.createDataFrame(lines, "file_name string, byte_offset bigint, line string"), f"{workdir}/index")
    # Each w0, w1, ... is as rare as the next, and half of the phrases stand nowhere.
    phrases = [(i, ["common", "common", f"w{i}"] if i % 2 else ["common", f"w{i}", "common"]) for i in range(50)]
    asked = spark.createDataFrame(phrases + [(99, ["common", "common"])], "phrase bigint, tokens array<string>")
    assert index.candidates(asked).count() <= 50 * 5
    assert index.occurrences(asked).groupBy("phrase").count().where("count = 4").count() == 25


def test_medians_of_extreme_and_repeated_values(spark):
    low, high = -2 ** 63, 2 ** 63 - 1
    groups = {"a": [low, high], "b": [high, high], "c": [low], "d": [-1, 0, 1, 2], "e": [7] * 50 + [8] * 50, "f": [2 ** 53, 2 ** 53 + 1],
              "g": [random.Random(6).randint(-10 ** 6, 10 ** 6) for _ in range(501)], None: [5, 6], "h": [-3, -2]}
    rows = [(k, v) for k, own in groups.items() for v in own] + [("z", None)]
    found = {r["key"]: (r["n_values"], r["median"]) for r in exact_median(spark.createDataFrame(rows, "key string, value bigint")).collect()}
    for key, own in groups.items():
        middle = sorted(own)
        total = middle[(len(own) - 1) // 2] + middle[len(own) // 2]
        assert found[key] == (len(own), total / 2), key
    assert set(found) == set(groups) and found["g"][1] == statistics.median(groups["g"])
