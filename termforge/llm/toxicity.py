"""Toxicity by the nearest labelled examples.

A document is compared with labelled examples by the cosine of their TF-IDF
vectors, which hold all terms of the examples. A term counts for more if it
is more common in one class than chance would have it. An inverted index finds
the nearest examples exactly: rare terms have posting lists, and what common
terms add to the cosines is one matrix product for many texts at once. The
neighbours vote with their cosines, and a logistic curve, fitted on the votes
for the examples themselves, makes the vote a calibrated score. The neighbours'
ids are the evidence.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termforge.llm.work import Logistic, labelled_sample, slices

#: Labelled texts of either class that are used at most.
MAX_PER_CLASS = 2000
NEIGHBOURS = 15
#: Texts that are compared with all examples at once.
TOGETHER = 64
#: So many of the commonest terms have a row for all examples instead of a posting list.
COMMON = 256
#: Beginnings of words that count as terms, so that unseen forms are known.
STEM = 4

_WORD = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> Counter:
    """Counts of a text's lower-case words, and of the first letters of longer ones (as ``lett-``)."""
    words = Counter(_WORD.findall((text or "").lower()))
    for word, n in list(words.items()):
        if len(word) > STEM:
            words[word[:STEM] + "-"] += n
    return words


class ExampleIndex:
    """Inverted index of unit vectors for terms numbered from the commonest on.

    Posting lists of rare terms are short. Common terms are in most examples,
    so their weights are a table.
    """

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int) -> None:
        self.size = len(vectors)
        example = np.repeat(np.arange(self.size), [len(t) for t, _ in vectors])
        term = np.concatenate([t for t, _ in vectors]) if vectors else np.empty(0, np.int64)
        weight = np.concatenate([w for _, w in vectors]) if vectors else np.empty(0)
        common = term < COMMON
        self.table = np.zeros((min(COMMON, n_terms), self.size))
        self.table[term[common], example[common]] = weight[common]
        order = np.flatnonzero(~common)[np.argsort(term[~common], kind="stable")]
        self.example, self.weight = example[order].astype(np.int32), weight[order]
        self.start = np.searchsorted(term[order], np.arange(n_terms + 1))

    def nearest(self, vector: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the ``k`` nearest examples with any common term.

        Exact to 12 digits; of equal cosines the earlier example is nearer.
        """
        return next(self.nearest_each([vector], k))

    def nearest_each(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``nearest`` for each of many vectors."""
        for first in range(0, len(vectors), TOGETHER):
            part = vectors[first:first + TOGETHER]
            wanted = np.zeros((len(part), len(self.table)))
            for row, (term, weight) in zip(wanted, part):
                row[term[term < COMMON]] = weight[term < COMMON]
            for (term, weight), sums in zip(part, wanted @ self.table):
                rare = term >= COMMON
                yield self._highest(np.round(sums + self._rare(term[rare], weight[rare]), 12), k)

    def _highest(self, cosines: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        least = np.partition(cosines, self.size - k)[self.size - k] if self.size > k else 0.0
        found = np.flatnonzero((cosines > 0) & (cosines >= least))
        found = found[np.argsort(-cosines[found], kind="stable")[:k]]
        return found, cosines[found]

    def _rare(self, term: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """What rare terms add to the cosine of every example."""
        first, n = self.start[term], self.start[term + 1] - self.start[term]
        at = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
        return np.bincount(self.example[at], np.repeat(weight, n) * self.weight[at], self.size)


class NeighbourClassifier:
    """Votes of the nearest labelled examples."""

    def fit(self, ids: np.ndarray, texts: list[str], labels: np.ndarray, weights: np.ndarray) -> NeighbourClassifier:
        """All texts are indexed; each calibrates the vote by its neighbours without itself."""
        counts = [terms(t) for t in texts]
        self._weigh_terms(counts, labels)
        vectors = [self.vector(c) for c in counts]
        # Of equally near examples the earlier counts, so their order is fixed: by class, then strongest common term.
        strongest = [max(zip(w[t < COMMON], t[t < COMMON]), default=(0, -1))[1] for t, w in vectors]
        order = np.lexsort((strongest, labels))
        self.ids, self.labels, weights = ids[order], labels[order], weights[order]
        vectors = [vectors[i] for i in order]
        self.index = ExampleIndex(vectors, len(self.idf))
        votes = []
        for i, (near, cosines) in enumerate(self.index.nearest_each(vectors, NEIGHBOURS + 1)):
            other = np.flatnonzero(near != i)[:NEIGHBOURS]
            votes.append(self._vote(near[other], cosines[other]))
        self.curve = Logistic().fit(np.array(votes), self.labels.astype(float), weights)
        return self

    def score(self, texts: list[str | None]) -> tuple[np.ndarray, list[list[int]]]:
        """Scores, and for each text the ids of its neighbours, nearest first."""
        votes, found = [], []
        for near, cosines in self.index.nearest_each([self.vector(terms(text)) for text in texts], NEIGHBOURS):
            votes.append(self._vote(near, cosines))
            found.append(self.ids[near].tolist())
        return self.curve.score(np.array(votes).reshape(-1, 2)), found

    def vector(self, counts: Counter) -> tuple[np.ndarray, np.ndarray]:
        """Unit TF-IDF vector: term numbers and weights. Terms that no example has are left out."""
        size, unknown = len(counts), itertools.repeat(-1)
        number = np.fromiter(map(self.numbers.get, counts, unknown), np.int64, size)
        n = np.fromiter(counts.values(), np.int64, size)
        number, n = number[number >= 0], n[number >= 0]
        weight = (1 + np.log(n)) * self.idf[number]
        return number, weight / max(np.sqrt((weight ** 2).sum()), 1e-12)

    def _vote(self, near: np.ndarray, cosines: np.ndarray) -> tuple[float, float]:
        """Share of toxic neighbours weighted by cosine, and the highest cosine to a toxic one."""
        toxic = cosines * self.labels[near]
        return toxic.sum() / max(cosines.sum(), 1e-9), toxic.max(initial=0.0)

    def _weigh_terms(self, counts: list[Counter], labels: np.ndarray) -> None:
        """Numbers all terms from the commonest on and gives each its inverse
        document frequency, times the root of the log-likelihood ratio by which
        its share of toxic texts differs from that of clean ones."""
        having = [Counter(t for c, own in zip(counts, labels) if own == y for t in c) for y in (0, 1)]
        names = [t for t, _ in sorted((having[0] + having[1]).items(), key=lambda x: (-x[1], x[0]))]
        self.numbers = {t: i for i, t in enumerate(names)}
        found = np.array([[h[t] for t in names] for h in having], float)
        sizes = np.bincount(labels, minlength=2).astype(float)[:, None]
        share = found.sum(axis=0) / len(counts)

        def surprise(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
            return seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1))

        ratio = 2 * (surprise(found, sizes * share) + surprise(sizes - found, sizes * (1 - share))).sum(axis=0)
        self.idf = np.log(1 + 1 / share) * np.sqrt(np.maximum(ratio, 0.01))


def train_toxicity(documents: DataFrame, labels: DataFrame, usable: Column, label: str = "toxic",
                   per_class: int = MAX_PER_CLASS) -> NeighbourClassifier | None:
    """A classifier fitted on at most ``per_class`` labelled texts of each class.

    Only labels for which ``usable`` is true are seen. None without labels.
    """
    rows = labelled_sample(documents, labels, label, per_class, usable).orderBy(F.xxhash64("doc_id"), "doc_id")
    table = rows.select("doc_id", "text", "label", "weight").toArrow()
    if not table.num_rows:
        return None
    return NeighbourClassifier().fit(
        table.column("doc_id").to_numpy(), table.column("text").to_pylist(),
        table.column("label").to_numpy(), table.column("weight").to_numpy())


def score_toxicity(documents: DataFrame, model: NeighbourClassifier | None) -> DataFrame:
    """(doc_id, score, evidence) for every row: how likely its whole text is
    toxic, and the ids of the labelled examples that say so, nearest first.

    Null counts as empty text, which has no neighbours. Without a model (no
    labels) every score is 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for part in slices(batches, "text"):
            texts = part.column("text").to_pylist()
            scores, near = own.score(texts) if own else (np.zeros(len(texts)), [[] for _ in texts])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(scores), pa.array(near, pa.list_(pa.int64()))],
                ["doc_id", "score", "evidence"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, score double, evidence array<bigint>")


def drop_toxic(documents: DataFrame, model: NeighbourClassifier | None, threshold: float) -> DataFrame:
    """``documents`` without the rows whose text scores ``threshold`` or more.

    Every row is judged by its own text, whatever its id. Without a model (no
    labels) all rows stay.
    """
    if model is None:
        return documents
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            scores, _ = shared.value.score(part.column("text").to_pylist())
            yield part.filter(pa.array(scores < threshold))

    return documents.mapInArrow(run, documents.schema)
