"""Byte-level BPE encoding by segment trees, and decoding.

A word is merged pair by pair: always the pair whose bytes together have the
lowest rank, the leftmost of equal ones. A segment tree over the byte
positions keeps that pair at its root. A merge changes three pairs, its own
and those on both sides, and each is one update from a leaf to the root, so a
word of n bytes takes n log n steps however long it is. Words of a text are
merged together, a tree for each, as arrays; a very long word has a tree of
its own.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from termforge.llm.pieces import GROUP_CHARS, encode_parts, encode_words, spaced_parts
from termforge.llm.work import slices

#: How the tokenizer splits a text before merging. Letters younger than
#: Unicode 16 are letters here as soon as the ``regex`` package knows them.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words of more bytes get a tree of their own.
LONG = 512
#: Leaves of the trees that are merged together.
_LEAVES = 1 << 17
_MARKS = (",", ".")
_NONE = np.iinfo(np.int64).max


class RankTable:
    """Ranks of byte strings, read from a ``tiktoken`` file; a token's rank is its id."""

    def __init__(self, file: str) -> None:
        with open(file, "rb") as f:
            pairs = [line.split() for line in f if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.token = {rank: token for token, rank in self.ranks.items()}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self.base = max(self.token) + 1
        joined = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    joined[left * self.base + right] = rank
        self.keys = np.array(sorted(joined), np.int64)
        self.merged = np.array([joined[k] for k in self.keys.tolist()], np.int64)
        every = np.arange(256 * 256)
        self.byte_pairs = self.pair_ranks(self.byte_ids[every // 256], self.byte_ids[every % 256])

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens written together, ``_NONE`` for those
        without one; a right token of -1 is the end of the word."""
        key = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (right >= 0), self.merged[at], _NONE)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.token.__getitem__, ids.tolist()))


def merge_words(table: RankTable, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of the words, each merged on its own: one array of ids, and where
    those of each word start and how many they are."""
    counts = np.zeros(len(words), np.int64)
    starts = np.zeros(len(words), np.int64)
    pools, filled = [], 0

    def add(members: list[int], ids: np.ndarray, sizes: np.ndarray) -> None:
        nonlocal filled
        counts[members] = sizes
        starts[members] = filled + np.cumsum(sizes) - sizes
        pools.append(ids)
        filled += len(ids)

    whole, by_width = [], {}
    for i, word in enumerate(words):
        if word in table.ranks:
            whole.append(i)
        elif len(word) > LONG:
            ids = np.array(_merge_long(table, word), np.int32)
            add([i], ids, np.array([len(ids)]))
        elif word:
            by_width.setdefault(1 << (len(word) - 1).bit_length(), []).append(i)
    add(whole, np.fromiter((table.ranks[words[i]] for i in whole), np.int32, len(whole)), np.ones(len(whole), np.int64))
    for width, members in by_width.items():
        some = max(_LEAVES // width, 1)
        for at in range(0, len(members), some):
            group = members[at:at + some]
            add(group, *_merge_together(table, [words[i] for i in group], width))
    return np.concatenate(pools), starts, counts


def _merge_together(table: RankTable, words: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Words of at most ``width`` bytes, a power of two, each with a tree in one row.

    A leaf holds rank * width + position of the pair that starts there, so the
    smallest value is the leftmost pair of the lowest rank. Arrays are flat;
    a word's positions and its tree begin at fixed places.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    inside = np.arange(width + 1) < lengths[:, None]
    letters = np.zeros(inside.shape, np.int64)
    letters[inside] = np.frombuffer(b"".join(words), np.uint8)
    token = np.where(inside, table.byte_ids[letters], -1).reshape(-1)
    after = np.tile(np.arange(1, width + 2), len(words))
    before = np.tile(np.arange(-1, width), len(words))
    tree = np.full((len(words), 2 * width), _NONE, np.int64)

    def leaf(rank: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.where(rank == _NONE, _NONE, np.minimum(rank, _NONE // width - 1) * width + at)

    rank = np.where(inside[:, 1:], table.byte_pairs[letters[:, :-1] * 256 + letters[:, 1:]], _NONE)
    tree[:, width:] = leaf(rank, np.arange(width))
    for first in (1 << s for s in reversed(range(width.bit_length() - 1))):
        np.minimum(tree[:, 2 * first:4 * first:2], tree[:, 2 * first + 1:4 * first:2], out=tree[:, first:2 * first])
    tree = tree.reshape(-1)

    root = np.arange(len(words)) * 2 * width
    text = np.arange(len(words)) * (width + 1)
    lowest = tree[root + 1]
    while True:
        live = lowest < _NONE
        root, text, lowest = root[live], text[live], lowest[live]
        if not len(root):
            break
        rank, at = lowest // width, lowest % width
        gone = after[text + at]
        then = np.minimum(after[text + gone], width)
        token[text + at], token[text + gone] = rank, -1
        after[text + at], before[text + then] = then, at
        left = before[text + at]
        has = left >= 0
        left, near, other = left[has], text[has], root[has]
        pair = table.pair_ranks(np.concatenate([rank, token[near + left]]), np.concatenate([token[text + then], rank[has]]))
        places = np.concatenate([at, left])
        node = width + np.concatenate([places, gone])
        base = np.concatenate([root, other, root])
        tree[base + node] = np.concatenate([leaf(pair, places), np.full(len(root), _NONE)])
        for _ in range(width.bit_length() - 1):
            below = base + (node & -2)
            node = node >> 1
            tree[base + node] = np.minimum(tree[below], tree[below + 1])
        lowest = tree[root + 1]
    token = token.reshape(len(words), -1)
    kept = token >= 0
    return token[kept].astype(np.int32), kept.sum(axis=1)


def _merge_long(table: RankTable, word: bytes) -> list[int]:
    """One word with a tree of its own; leaves hold (rank, position)."""
    width = 1 << (len(word) - 1).bit_length()
    end = len(word)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    never = (_NONE, 0)

    def leaf(at: int) -> tuple[int, int]:
        then = after[at]
        rank = table.ranks.get(word[at:after[then]]) if then < end else None
        return never if rank is None else (rank, at)

    tree = [never] * width + [leaf(i) for i in range(end)] + [never] * (width - end)
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] is not never:
        at = tree[1][1]
        gone = after[at]
        then = after[at] = after[gone]
        if then < end:
            before[then] = at
        left = before[at]
        for place, value in ((gone, never), (at, leaf(at)), *(((left, leaf(left)),) if left >= 0 else ())):
            node = width + place
            tree[node] = value
            while node > 1:
                node >>= 1
                tree[node] = min(tree[2 * node], tree[2 * node + 1])
    ids, at = [], 0
    while at < end:
        ids.append(table.ranks[word[at:after[at]]])
        at = after[at]
    return ids


class SegmentEncoder:
    """Encodes distinct parts of texts for ``encode_parts``."""

    def __init__(self, table: RankTable) -> None:
        self.table, self.split = table, regex.compile(SPLIT).findall

    def __call__(self, parts: list[str | tuple[str]]) -> tuple[np.ndarray, np.ndarray]:
        # A word of letters, also with one mark behind it, is split without the pattern.
        words = [self.split(p[0]) if type(p) is tuple else (" " + p,) if p.isalpha() else
                 (" " + p[:-1], p[-1]) if p[-1:] in _MARKS and p[:-1].isalpha() else self.split(" " + p) for p in parts]
        return encode_words(words, lambda new: merge_words(self.table, [w.encode() for w in new]))


def encode_segments(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, ids, decoded) for every row of ``docs`` (doc_id, text).

    ids are those of the whole text without special tokens, whose strings are
    ordinary text here; decoded is the binary string that the ids stand for. A
    null text counts as empty and has no ids. Equal words of a few megabytes
    of text are merged once, and nothing is kept beyond them. ``rank_file``
    is read where this is called and sent to the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(RankTable(rank_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = SegmentEncoder(shared.value)
        for part in slices(batches, "text", GROUP_CHARS):
            ids = encode_parts(part.column("text").to_pylist(), spaced_parts, encode)
            cuts = np.cumsum([0] + [len(i) for i in ids]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.concatenate(ids))),
                 pa.array(map(encode.table.decode, ids), pa.binary())], ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded binary")
