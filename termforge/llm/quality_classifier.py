"""Quality classifier by compression.

Text compresses better with a dictionary of similar text. Two zstandard
dictionaries, one of good and one of bad labelled texts, compress every
document; the difference of the two sizes, relative to their sum, says which
kind it resembles. The sizes are taken of the text and of its shape (letters,
capitals, digits and marks as written, runs of small letters as one), because
noise shows in the shape whatever the words. A logistic curve, fitted on
labelled texts outside the dictionaries, turns the differences and the
compression ratios into a calibrated score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termforge.llm.work import Logistic, labelled_sample, slices

#: Labelled texts of either class that are used at most.
MAX_PER_CLASS = 4000
#: Bytes of each dictionary, for texts and for shapes.
TEXT_BYTES, SHAPE_BYTES = 400_000, 100_000
#: Bytes compressed at once. In one piece, a long text would soon resemble itself more than a dictionary.
CHUNK = 16_384

_SHAPE = bytes(
    ord("a") if chr(c).islower() and c < 128 or c >= 128 else ord("A") if chr(c).isupper() else
    ord("0") if chr(c).isdigit() else c for c in range(256))
_SMALL = re.compile(rb"a+")


def shape(text: bytes) -> bytes:
    """A text with runs of small (and all non-ASCII) letters as ``a``, capitals as ``A`` and digits as ``0``."""
    return _SMALL.sub(b"a", text.translate(_SHAPE))


class CompressionClassifier:
    """Scores texts by how well dictionaries of good and bad text compress them."""

    def fit(self, texts: list[bytes], labels: np.ndarray, weights: np.ndarray) -> CompressionClassifier:
        """Every other text goes into the dictionaries, the rest calibrates."""
        even = np.arange(len(texts)) % 2 == 0
        self.dictionaries = [
            tuple(self._dictionary([view(t) for t, use in zip(texts, even & (labels == y)) if use], size)
                  for y in (1, 0))
            for view, size in ((bytes, TEXT_BYTES), (shape, SHAPE_BYTES))]
        rest = ~even if len(set(labels[~even].tolist())) > 1 else np.ones(len(texts), bool)
        measures = self.measure([t for t, use in zip(texts, rest) if use])
        self.curve = Logistic().fit(measures, labels[rest].astype(float), weights[rest])
        return self

    def score(self, texts: list[bytes]) -> np.ndarray:
        return self.curve.score(self.measure(texts))

    def measure(self, texts: list[bytes]) -> np.ndarray:
        """For text and shape: relative difference of the sizes, and log ratio of compression."""
        views = [(view, [self._compressor(d) for d in pair])
                 for view, pair in zip((bytes, shape), self.dictionaries)]
        rows = np.empty((len(texts), 4))
        for i, text in enumerate(texts):
            for k, (view, pair) in enumerate(views):
                seen = view(text)
                chunks = [seen[at:at + CHUNK] for at in range(0, max(len(seen), 1), CHUNK)]
                good, bad = (sum(len(c.compress(x)) for x in chunks) for c in pair)
                rows[i, 2 * k] = (bad - good) / (bad + good)
                rows[i, 2 * k + 1] = np.log((bad + good) / (2 * len(seen) + 20))
        return rows

    @staticmethod
    def _dictionary(texts: list[bytes], size: int) -> bytes:
        """Whole texts until ``size`` is reached; one over a twentieth of it is passed over."""
        chosen, room = [], size
        for text in texts:
            if len(text) <= min(room, size // 20):
                chosen.append(text)
                room -= len(text) + 1
        return b"\n".join(chosen)

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(content) > 8 else None
        return zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False, write_dict_id=False)


def train_quality(documents: DataFrame, labels: DataFrame, usable: Column, label: str = "quality",
                  per_class: int = MAX_PER_CLASS) -> CompressionClassifier | None:
    """A classifier fitted on at most ``per_class`` labelled texts of each class.

    Only labels for which ``usable`` is true are seen. None without labels.
    """
    rows = labelled_sample(documents, labels, label, per_class, usable).orderBy(F.xxhash64("doc_id"), "doc_id")
    table = rows.select("text", "label", "weight").toArrow()
    if not table.num_rows:
        return None
    texts = [t.encode() for t in table.column("text").to_pylist()]
    return CompressionClassifier().fit(texts, table.column("label").to_numpy(), table.column("weight").to_numpy())


def score_quality(documents: DataFrame, model: CompressionClassifier | None) -> DataFrame:
    """(doc_id, score) for every row: how likely its whole text is of label 1.

    Null counts as empty text; both get the score of an empty text. Without
    a model (no labels) every score is 0.5.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for part in slices(batches, "text"):
            texts = [(t or "").encode() for t in part.column("text").to_pylist()]
            scores = own.score(texts) if own else np.full(len(texts), 0.5)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
