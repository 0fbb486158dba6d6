"""Operators over documents, against plain-Python versions on small made-up rows."""

import itertools
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from termforge.llm.components import connected_components
from termforge.llm.decontamination import drop_contaminated, find_contamination
from termforge.llm.near_duplicates import deduplicate, near_duplicates, shared_variants, similar_pairs
from termforge.llm.quality_classifier import CompressionClassifier, score_quality, train_quality
from termforge.llm.quality_rules import judge_quality, learn_references, measure_quality
from termforge.llm.toxicity import COMMON, NEIGHBOURS, NeighbourClassifier, drop_toxic, score_toxicity, terms, train_toxicity

SCHEMA = "doc_id bigint, text string, lang string, kept string, bits string"
PROSE = (
    "the river is wide and it was slow on that day in summer, for the rain of a whole spring had gone to the sea; a boat "
    "lay in the reeds, and the man that was in it had to wait for the wind. It is a long way on foot to the town on the "
    "hill, and the road was bad in that year.")

# Made-up texts, odd ones among them.
TEXTS = [
    None, "", "   \n\t ", "one", "One two", "a b c d e f g h i j k", PROSE, PROSE, PROSE.upper(), PROSE + "\n" + PROSE,
    "x y z p q " * 5, "line\nline\n\nline \n line", "### $$$ %%% | | | <b> & * # a b c", "é ü 日本 語\v語\f!",
    " ".join(f"w{i}" for i in range(3000)), " ".join(f"w{i % 700}" for i in range(3000)), "q " * 40, "12 34 5,6 7.8 Ab cD",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 3 else None, t, None if i % 5 == 4 else "en", "x", "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = {}
    for i in range(len(words) - 4):
        windows.setdefault(tuple(words[i:i + 5]), []).append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_measures_and_verdict(docs, no_docs):
    measured = measure_quality(docs)
    references = learn_references(measured)
    assert [r.lang for r in references] == ["en"]
    rows = judge_quality(measured, references).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        want = plain_measures(r["text"])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want, r["text"]
        assert r["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r["base_failed"] and r["kept"]) and r["bits"] == "y"
    kept = {r["text"]: r["kept"] for r in rows}
    assert kept[PROSE] and not kept[PROSE.upper()]
    assert learn_references(measure_quality(no_docs)) == []
    assert judge_quality(measure_quality(no_docs), []).count() == 0


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, docs, no_docs):
    near = PROSE * 20
    rows = docs.select("doc_id", "text").collect() + [(100 + i, near + f" word{i}") for i in range(30)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    prints = [(r[0], plain_fingerprint(r[1])) for r in rows]
    group = list(range(len(prints)))
    for i, j in itertools.combinations(range(len(prints)), 2):
        if (prints[i][1] ^ prints[j][1]).bit_count() <= 3:
            group = [group[i] if g == group[j] else g for g in group]
    ids = {g: min(prints[i][0] for i, own in enumerate(group) if own == g and prints[i][0] is not None) for g in set(group)
           if any(prints[i][0] is not None for i, own in enumerate(group) if own == g)}
    want = sorted(((str(p[0]), f"{p[1]:016x}", ids.get(g)) for p, g in zip(prints, group)), key=str)
    assert sorted(((str(r[0]), r[1], r[2]) for r in found), key=str) == want
    assert near_duplicates(no_docs).count() == 0
    assert deduplicate(docs).columns == docs.columns


def test_crowded_variants_lose_no_pair(spark):
    # Up to three set bits among eleven: hundreds of fingerprints share variants.
    values = [sum(1 << (b * 5) for b in c) for n in range(4) for c in itertools.combinations(range(11), n)]
    frame = spark.createDataFrame([(v,) for v in values], "bits bigint")
    found = {(r["a"], r["b"]) for r in similar_pairs(frame).collect()}
    assert found == {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3}


def test_variants_are_never_gathered_to_be_broadcast(spark):
    found = shared_variants(spark.createDataFrame([(0,), (1,), (1 << 40,)], "bits bigint"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    # 0 and 1 share the variant of either half that lacks their differing bit; 0 and 1 << 40 likewise.
    assert {r["bits"] for r in found.collect()} == {0, 1, 1 << 40}


def test_copies_and_duplicates_go_in_one_shuffle_of_the_texts(spark):
    kept = deduplicate(spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (3, "x y z")], "doc_id long, text string"))
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(60)] + [(200, 100), (200, 300), (5, 5)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()))
    assert found == {i: 0 for i in range(61)} | {100: 100, 200: 100, 300: 100}


def test_contamination_matches_all_windows(spark, docs, no_docs):
    item = " ".join(f"w{i}" for i in range(50, 75))
    items = [(1, item), (2, "One, TWO!"), (3, None), (4, "..."), (10, item), (5, " ".join(f"w{i}" for i in range(690, 699)) + " x y")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    extra = [(50, "start " + " ".join(f"W{i}" for i in range(55, 64)) + " end"), (51, "so " + " ".join(f"W{i}" for i in range(55, 65)) + "."),
             (52, "zero one two one two")]
    rows = docs.select("doc_id", "text").collect() + extra
    found = {r["doc_id"]: r for r in find_contamination(spark.createDataFrame(rows, "doc_id bigint, text string"), benchmark).collect()}
    for doc_id, text in rows:
        own, hit, named = words(text), set(), set()
        for item_id, passage in items:
            p = words(passage)
            for window in [p[i:i + 10] for i in range(max(1, len(p) - 9))] if p else []:
                for i in range(len(own) - len(window) + 1):
                    if own[i:i + len(window)] == window:
                        hit |= set(range(i, i + len(window)))
                        named.add(str(item_id))
        r = found[doc_id]
        assert (r["n_words"], r["n_hit"], r["items"], r["n_items"]) == (len(own), len(hit), sorted(named), len(named))
        assert r["contaminated"] == bool(hit)
    assert find_contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0
    assert find_contamination(no_docs, benchmark).count() == 0
    assert {r["doc_id"] for r in drop_contaminated(docs, benchmark).collect()} == set(range(18)) - {3, 4, 14, 15} | {None}


def labelled(spark, telling, n=240):
    """Made-up texts; every fourth one says ``telling`` and has label 1."""
    rows = [(i, " ".join(f"{'abcdefgh'[(i * k) % 8]}{'xyzuv'[(i + k) % 5]}lo" for k in range(30)) + (telling if i % 4 == 0 else ""))
            for i in range(n)]
    docs = spark.createDataFrame(rows + [(n, None), (n + 1, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(n)] + [(n, None), (None, 1)], "doc_id bigint, label int")
    return docs, labels


@pytest.mark.parametrize("train, score, telling", [
    (train_quality, score_quality, " ### $$$ ||| ### %%% &&& ### $$$ |||"), (train_toxicity, score_toxicity, " grumblefoo snarkword")])
def test_classifiers_on_held_out_labels(spark, train, score, telling):
    docs, labels = labelled(spark, telling)
    held_out = F.col("doc_id") % 3 == 1
    rows = score(docs, train(docs, labels, ~held_out, label="label")).collect()
    right = [(r["score"] >= 0.7) == (r["doc_id"] % 4 == 0) for r in rows if r["doc_id"] < 240 and r["doc_id"] % 3 == 1]
    assert np.mean(right) >= 0.95 and len(rows) == 242 and all(0 <= r["score"] <= 1 for r in rows)
    assert score(docs, train(docs, labels.limit(0), ~held_out, label="label")).count() == 242


def test_rows_are_dropped_by_text_whatever_their_ids(spark):
    # Made-up rows: ids are missing, repeated, and shared by clean and rejected texts.
    other = " ".join(f"other{i}" for i in range(40))
    passage = " ".join(f"w{i}" for i in range(20))
    schema = "doc_id bigint, text string, lang string"
    kept = lambda df: sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)

    rows = [(None, PROSE), (None, PROSE), (7, PROSE), (7, PROSE), (7, other), (9, other), (None, passage), (None, passage)]
    docs = spark.createDataFrame([(*r, "en") for r in rows], schema)
    assert kept(deduplicate(docs)) == sorted([(7, PROSE), (7, other), (None, passage)], key=str)

    benchmark = spark.createDataFrame([(1, passage)], "item_id bigint, text string")
    docs = spark.createDataFrame([(*r, "en") for r in [(None, passage), (1, passage), (1, other), (None, other), (2, None)]], schema)
    assert kept(drop_contaminated(docs, benchmark)) == sorted([(1, other), (None, other), (2, None)], key=str)

    examples, labels = labelled(spark, " grumblefoo snarkword")
    model = train_toxicity(examples, labels, F.lit(True), label="label")
    toxic = "helo grumblefoo snarkword"
    docs = spark.createDataFrame([(*r, "en") for r in [(None, toxic), (1, toxic), (1, other), (None, other), (2, None)]], schema)
    assert kept(drop_toxic(docs, model, 0.7)) == sorted([(1, other), (None, other), (2, None)], key=str)
    assert drop_toxic(docs, None, 0.7).count() == 5


def test_block_index_finds_the_nearest_exactly():
    rng = np.random.default_rng(5)
    words = [f"{a}{b}" for a in "bcdfghklmn" for b in ("aro", "eli", "umo", "ist", "onk", "ulf", "ent", "ask")]
    texts = [" ".join(rng.choice(words, 8)) + f" own{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}" if i % 2 else "calm plain text"
             for i in range(1200)]
    model = NeighbourClassifier().fit(np.arange(1200), texts, np.arange(1200) % 2, np.ones(1200))
    assert len(model.idf) > COMMON and set(model.numbers) == {t for text in texts for t in terms(text)}
    dense = np.zeros((len(texts), len(model.idf)))
    for row, i in enumerate(model.ids):
        number, weight = model.vector(terms(texts[i]))
        dense[row, number] = weight
    for text in [*texts[1:40:2], texts[0], "unknown"]:
        number, weight = model.vector(terms(text))
        every = dense[:, number] @ weight
        _, cosines = model.index.nearest((number, weight), NEIGHBOURS)
        assert np.allclose(cosines, np.sort(every[every > 0])[::-1][:NEIGHBOURS])


def test_examples_near_many_texts_are_those_near_each():
    rng = np.random.default_rng(8)
    texts = [" ".join(f"w{chr(97 + i)}{chr(97 + j)}" for i, j in rng.integers(0, 20, (12, 2))) for _ in range(150)]
    model = NeighbourClassifier().fit(np.arange(150), texts, np.arange(150) % 2, np.ones(150))
    vectors = [model.vector(terms(t)) for t in [*texts, "", "unknown"]]
    together = list(model.index.nearest_each(vectors, 5))
    assert len(together) == 152 and not len(together[-1][0])
    for vector, (near, cosines) in zip(vectors, together):
        alone = model.index.nearest(vector, 5)
        assert np.array_equal(near, alone[0]) and np.allclose(cosines, alone[1])


def test_texts_are_shuffled_once_when_near_duplicates_go(spark, tmp_path):
    rows = [(i, f"{PROSE} {i}", "en") for i in range(4)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string").write.parquet(str(tmp_path / "docs"))
    plan = deduplicate(spark.read.parquet(str(tmp_path / "docs")))._jdf.queryExecution().executedPlan().toString()
    # Keys of another type than those they are joined with are cast and dealt out anew, with their texts.
    assert "cast(_key" not in plan


def test_long_texts_keep_their_quality():
    # Made-up texts: the same words as they are or as noise.
    rng = np.random.default_rng(3)
    words = PROSE.split()
    good = lambda n: " ".join(rng.choice(words, n)).encode()
    bad = lambda n: " ".join(w.upper() + "#|$%"[k % 4] for k, w in enumerate(rng.choice(words, n))).encode()
    labels = np.arange(200) // 2 % 2
    model = CompressionClassifier().fit([(good if y else bad)(150) for y in labels], labels, np.ones(200))
    for kind in (good, bad):
        short, long = model.measure([kind(10_000), kind(400_000)])[:, 0]
        assert long / short > 0.8  # in one piece, the difference would fade with the length


def test_other_languages_are_not_held_against_common_words(spark):
    polish = ("Rzeka jest szeroka i płynie powoli przez dolinę, a nad jej brzegiem stoi stary młyn, w którym dawniej mielono zboże. "
              "Dzisiaj mieszka tam rodzina, która latem prowadzi małą gospodę dla wędrowców, a zimą naprawia łodzie i sieci. "
              "Kto przyjdzie wieczorem, dostanie gorącą zupę, chleb z masłem oraz miejsce przy piecu, gdzie można wysuszyć buty.")
    rows = [(polish, "pl"), (polish, None), (polish, "en"), *[(PROSE, "en")] * 3]
    measured = measure_quality(spark.createDataFrame(rows, "text string, lang string"))
    kept = [r["kept"] for r in judge_quality(measured, learn_references(measured.where("text like 'the%'"))).collect()]
    assert kept == [True, False, False, True, True, True]
