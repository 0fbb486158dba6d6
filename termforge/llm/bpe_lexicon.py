"""Byte-level BPE encoding with a lexicon of frequent words, and decoding.

The corpus' most frequent words are encoded once and compiled into a minimal
acyclic transducer: words with equal endings share states, and the numbers on
the arcs of a word's path add up to its place in the table of token ids.
The lexicon is one file that every worker of a machine maps into memory.
Words outside it are merged by the tokenizer's own rules, so the ids are the
same as those of the tokenizer, whatever the lexicon holds.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termforge.llm.pieces import encode_parts, gather, spaced_parts, worker_encoder
from termforge.llm.work import slices

#: Words in the lexicon at most.
LEXICON_WORDS = 50_000
#: Characters whose distinct words are looked up together; about 45 MB are needed for them.
GROUP_CHARS = 1 << 20
#: Longer words are merged when they occur.
MAX_WORD_BYTES = 40

# How byte-level BPE splits a text before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """A byte-level BPE tokenizer read from a ``tokenizers`` file.

    The file's ids must follow the order of its merges, as they do where a
    vocabulary was written as it grew; then a token's id is its rank.
    """

    def __init__(self, file: str) -> None:
        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        letters, vocabulary = byte_characters(), spec["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        merged = [vocabulary[a + b] for a, b in pairs]
        if merged != sorted(merged):
            raise ValueError("the ids of the vocabulary do not follow its merges")
        self.bytes_of = {i: bytes(map(letters.__getitem__, token)) for token, i in vocabulary.items()}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = sorted(map(re.escape, self.added), key=len, reverse=True)
        self.added_pattern = re.compile(f"({'|'.join(names)})") if names else None
        self.rules = tiktoken.Encoding(
            os.path.basename(file), pat_str=_SPLIT, special_tokens={},
            mergeable_ranks={token: i for i, token in self.bytes_of.items() if i not in self.added.values()})
        self.bytes_of |= {i: t.encode() for t, i in self.added.items()}

    def encode(self, text: str) -> list[int]:
        """Ids of a text without added tokens, by the merge rules alone."""
        return self.rules.encode_ordinary(text)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


class Lexicon:
    """Minimal acyclic transducer from words to token ids, as arrays in one file.

    ``arcs`` holds state * 256 + byte in ascending order, ``targets`` where
    each arc leads and ``skipped`` how many words it passes over; their sum
    along a word is its number, which points into the table of ids.
    """

    NAMES = ["arcs", "targets", "skipped", "final", "starts", "ids"]

    def __init__(self, arrays: dict[str, np.ndarray]) -> None:
        self.__dict__.update(arrays)

    @classmethod
    def compile(cls, words: dict[bytes, list[int]]) -> Lexicon:
        ordered = sorted(words)
        # States by what follows them: (final, ((byte, state), ...)); equal endings share one.
        states: dict[tuple, int] = {}
        counts: list[int] = []

        def state(final: bool, arcs: list[tuple[int, int]]) -> int:
            key = (final, tuple(arcs))
            if key not in states:
                states[key] = len(counts)
                counts.append(final + sum(counts[s] for _, s in arcs))
            return states[key]

        path: list[list] = [[False, []]]  # open states along the last word
        last = b""

        def close(depth: int) -> None:
            while len(path) - 1 > depth:
                final, arcs = path.pop()
                path[-1][1].append((last[len(path) - 1], state(final, arcs)))

        for word in ordered:
            same = len(os.path.commonprefix([last, word]))
            close(same)
            last = word
            path.extend([False, []] for _ in range(len(word) - same))
            path[-1][0] = True
        close(0)
        root = state(*path[0])
        rows = []
        for (final, arcs), at in states.items():
            before = int(final)
            for byte, target in arcs:
                rows.append((at * 256 + byte, target, before))
                before += counts[target]
        table = np.array(sorted(rows), np.int64).reshape(-1, 3)
        final = np.zeros(len(counts) + 1, np.int64)
        for (is_final, _), at in states.items():
            final[at] = is_final
        final[-1] = root
        ids = [words[w] for w in ordered]
        return cls({"arcs": table[:, 0], "targets": table[:, 1], "skipped": table[:, 2], "final": final,
                    "starts": np.cumsum([0] + [len(i) for i in ids]),
                    "ids": np.array([i for own in ids for i in own], np.int64)})

    def save(self, file: str) -> None:
        arrays = [getattr(self, n) for n in self.NAMES]
        np.concatenate([[len(a) for a in arrays], *arrays]).astype("<i8").tofile(file)

    @classmethod
    def map(cls, file: str) -> Lexicon:
        """The lexicon of a file, mapped into memory."""
        whole = np.memmap(file, "<i8", "r").view(np.ndarray)
        n = len(cls.NAMES)
        cuts = n + np.cumsum([0, *whole[:n]])
        return cls({name: whole[cuts[i]:cuts[i + 1]] for i, name in enumerate(cls.NAMES)})

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, -1 for those outside the lexicon; all walk the transducer together."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        found = np.full(len(words), -1, np.int64)
        if not len(words) or not len(self.arcs):
            return found
        letters = np.frombuffer(b"".join(words), np.uint8)
        begins = np.cumsum(lengths) - lengths
        live = np.arange(len(words))
        at, number = np.full(len(words), self.final[-1]), np.zeros(len(words), np.int64)
        step = 0
        while len(live):
            done = lengths[live] == step
            ends = live[done]
            found[ends] = np.where(self.final[at[done]] == 1, number[done], -1)
            live, at, number = live[~done], at[~done], number[~done]
            key = at * 256 + letters[begins[live] + step]
            arc = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
            has = self.arcs[arc] == key
            live, arc = live[has], arc[has]
            at, number = self.targets[arc], number[has] + self.skipped[arc]
            step += 1
        return found


class LexiconEncoder:
    """Encodes whole texts with a lexicon in front of the merge rules."""

    def __init__(self, bpe: ByteBpe, lexicon: Lexicon) -> None:
        self.bpe, self.lexicon = bpe, lexicon

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; added tokens inside it have ids of their own."""
        split = self.bpe.added_pattern.split if self.bpe.added_pattern else lambda text: [text]
        pieces = [split(t or "") for t in texts]  # text and added tokens in turn
        found = iter(encode_parts([p for own in pieces for p in own[::2]], spaced_parts, self._encode, GROUP_CHARS))
        return [next(found) if len(own) == 1 else np.concatenate([
            [self.bpe.added[p]] if i % 2 else next(found) for i, p in enumerate(own)]) for own in pieces]

    def _encode(self, parts: list) -> tuple[np.ndarray, np.ndarray]:
        words = [i for i, p in enumerate(parts) if isinstance(p, str)]
        number = np.full(len(parts), -1, np.int64)
        number[words] = self.lexicon.numbers([parts[i].encode() for i in words])
        known = number >= 0
        rest = [self._merge(parts[i]) for i in np.flatnonzero(~known).tolist()]
        counts, starts = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
        starts[known] = self.lexicon.starts[number[known]]
        counts[known] = self.lexicon.starts[number[known] + 1] - starts[known]
        sizes = np.fromiter(map(len, rest), np.int64, len(rest))
        starts[~known], counts[~known] = len(self.lexicon.ids) + np.cumsum(sizes) - sizes, sizes
        pool = np.concatenate([self.lexicon.ids, np.fromiter(chain.from_iterable(rest), np.int64, int(sizes.sum()))])
        return gather(pool, starts, counts, np.arange(len(parts)))

    def _merge(self, part: str | tuple[str]) -> list[int]:
        return self.bpe.encode(" " + part if isinstance(part, str) else part[0])


def build_lexicon(docs: DataFrame, tokenizer_file: str, size: int = LEXICON_WORDS) -> str:
    """Compiles the ``size`` most frequent words of ``docs`` (text) and hands
    the file to all executors; returns its name for ``encode_documents``.

    Words are counted over all documents; only the most frequent ones are
    collected.
    """
    bpe = ByteBpe(tokenizer_file)
    words = docs.select(F.explode(F.split("text", " ")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    usable = words.where((F.octet_length("word") > 0) & (F.octet_length("word") <= MAX_WORD_BYTES)
                         & ~F.col("word").rlike(r"\s"))
    frequent = usable.where("n > 1").orderBy(F.desc("n"), "word").limit(size).toArrow().column("word").to_pylist()
    lexicon = Lexicon.compile({w.encode(): bpe.encode(" " + w) for w in frequent})
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    file = os.path.join(tempfile.mkdtemp(prefix="termforge-"), name)
    lexicon.save(file)
    docs.sparkSession.sparkContext.addFile(file)
    return name


def encode_documents(docs: DataFrame, tokenizer_file: str, lexicon: str) -> DataFrame:
    """(doc_id, ids, decoded) for every row of ``docs`` (doc_id, text).

    ids are those of the tokenizer for the whole text, strings of added tokens
    included; decoded is the text that the ids stand for. A null text counts
    as empty and has no ids. ``tokenizer_file`` is read where this is called
    and sent to the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ByteBpe(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(
            lexicon, lambda: LexiconEncoder(shared.value, Lexicon.map(SparkFiles.get(lexicon))))
        for part in slices(batches, "text", GROUP_CHARS):
            ids = encoder.encode(part.column("text").to_pylist())
            cuts = np.cumsum([0] + [len(i) for i in ids]).astype(np.int32)
            flat = pa.array(np.concatenate([*ids, np.empty(0, np.int32)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(cuts), flat), pa.array(map(encoder.bpe.decode, ids), pa.string())],
                ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string")
