"""Short codes for vectors: product quantisation with metric trees.

A vector is cut into parts, and each part is replaced by the number of the
nearest entry in its position's codebook. The codebooks are fitted by k-means
over all vectors, exactly and in whole numbers, so results don't depend on how
the rows are dealt out.

Blocks of vectors get an anchors hierarchy for each part position: anchors
take points from each other until there are about as many of them as points
under each, then the closest balls are joined from the middle out to a root,
and crowded anchors are divided the same way. Every ball knows the sum and the
number of its points. A round of k-means passes the codebook down the trees: a
ball inherits the entries that can still be nearest for its parent, drops
those that are farther for all of its points, and counts as a whole once one
entry is left. Only points in undecided leaves are measured. The trees are
built once and kept as a table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termforge.llm.work import saved

#: Parts of a vector, entries of a codebook, rounds of k-means.
PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Components are rounded down to this fraction of one.
SCALE = 4096
#: Vectors that share trees.
BLOCK = 2048
#: Points under an anchor that is not divided further.
LEAF = 40
#: Whole components below this bound keep every squared distance within a long.
_BOUND = 2 ** 28


@dataclass
class Forest:
    """The trees of a block of vectors, one for each part position, as flat arrays.

    The points of position p are rows p * n to (p + 1) * n of ``points``, so
    ordered that a ball's points are neighbours, from ``first`` to ``last``;
    ``row`` says whose they are. ``left`` and ``right`` are a ball's halves,
    -1 in a leaf. The first balls are the roots.
    """

    row: np.ndarray
    points: np.ndarray
    part: np.ndarray
    first: np.ndarray
    last: np.ndarray
    left: np.ndarray
    right: np.ndarray
    total: np.ndarray
    radius: np.ndarray

    @classmethod
    def grow(cls, vectors: np.ndarray) -> Forest:
        """Trees over whole-number ``vectors`` (one a row)."""
        n, width = len(vectors), vectors.shape[1] // PARTS
        split = vectors.reshape(n, PARTS, width).transpose(1, 0, 2)
        trees = [_divide(own.astype(float), np.arange(n)) for own in split]
        # Roots come first; then each ball's halves, in the order of their points.
        balls = [[part, part * n, (part + 1) * n, -1, -1] for part in range(PARTS)]
        order: list[list[np.ndarray]] = [[] for _ in range(PARTS)]
        stack = [(tree, at) for at, tree in enumerate(trees)]
        while stack:
            tree, at = stack.pop()
            part, first = balls[at][:2]
            if tree.rows is not None:
                order[part].append(tree.rows)
                continue
            for side, half in ((3, tree.halves[0]), (4, tree.halves[1])):
                balls[at][side] = len(balls)
                balls.append([part, first, first + half.size, -1, -1])
                first += half.size
            stack += [(tree.halves[1], balls[at][4]), (tree.halves[0], balls[at][3])]
        rows = [np.concatenate(own) for own in order]
        points = np.concatenate([split[p][own] for p, own in enumerate(rows)])
        part, first, last, left, right = np.array(balls).T
        total = np.stack([points[a:b].sum(axis=0) for a, b in zip(first, last)])
        middle = total / (last - first)[:, None]
        radius = np.array([np.sqrt(((points[a:b] - m) ** 2).sum(axis=1).max()) for a, b, m in zip(first, last, middle)])
        return cls(np.concatenate(rows), points, part, first, last, left, right, total, radius)

    def settle(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The nearest entries in the codebooks (part, entry, component), the lower of equal ones.

        Returns balls that belong to one entry as a whole, their entries, and
        the points of all other balls with theirs.
        """
        entries = books.shape[1]
        same = (books[:, :, None] == books[:, None]).all(axis=-1)
        usable = ~np.tril(same, -1).any(axis=2)  # of equal entries only the first can win
        ball = np.arange(PARTS)
        open_to = usable[self.part[ball]]
        whole, owner, points, nearest = [], [], [], []
        while len(ball):
            book = books[self.part[ball]].astype(float)
            middle = self.total[ball] / (self.last[ball] - self.first[ball])[:, None]
            gap = np.where(open_to, ((middle[:, None] - book) ** 2).sum(axis=-1), np.inf)
            best = gap.argmin(axis=1)
            line = np.arange(len(ball))
            between = np.sqrt(((book - book[line, best][:, None]) ** 2).sum(axis=-1))
            # How far the ball stays on the best entry's side of the plane between two entries.
            least = gap[line, best][:, None]
            reach = 2 * self.radius[ball][:, None] * between
            open_to &= gap - least <= reach + 1e-9 * (least + reach + between ** 2 + 1)
            decided = open_to.sum(axis=1) == 1
            whole.append(ball[decided])
            owner.append(best[decided])
            leaf = ~decided & (self.left[ball] < 0)
            if leaf.any():
                sizes = (self.last - self.first)[ball[leaf]]
                at = np.repeat(self.first[ball[leaf]] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                far = _squares(self.points[at][:, None] - books[np.repeat(self.part[ball[leaf]], sizes)])
                points.append(at)
                nearest.append(np.where(np.repeat(open_to[leaf], sizes, axis=0), far, np.iinfo(np.int64).max).argmin(axis=1))
            inner = ~decided & ~leaf
            ball, open_to = np.concatenate([self.left[ball[inner]], self.right[ball[inner]]]), np.tile(open_to[inner], (2, 1))
        none = np.empty(0, np.int64)
        return np.concatenate(whole), np.concatenate(owner), np.concatenate([*points, none]), np.concatenate([*nearest, none])

    def sums(self, books: np.ndarray) -> np.ndarray:
        """(part, entry, component) sums of the points nearest to each entry, with their number as last component."""
        balls, owner, points, nearest = self.settle(books)
        found = np.zeros((PARTS, books.shape[1], books.shape[2] + 1), np.int64)
        sizes = (self.last - self.first)[balls]
        np.add.at(found, (self.part[balls], owner), np.column_stack([self.total[balls], sizes]))
        n = len(self.row) // PARTS
        np.add.at(found, (points // n, nearest), np.column_stack([self.points[points], np.ones(len(points), np.int64)]))
        return found

    def codes(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every part of every vector, and the squared distance of the whole vector."""
        balls, owner, points, nearest = self.settle(books)
        entry = np.empty(len(self.row), np.int64)
        for a, b, own in zip(self.first[balls], self.last[balls], owner):
            entry[a:b] = own
        entry[points] = nearest
        n = len(self.row) // PARTS
        part = np.repeat(np.arange(PARTS), n)
        codes, error = np.empty((n, PARTS), np.uint8), np.zeros(n, np.int64)
        codes[self.row, part] = entry
        np.add.at(error, self.row, _squares(self.points - books[part, entry]))
        return codes, error


def _squares(difference: np.ndarray) -> np.ndarray:
    return (difference.astype(np.int64) ** 2).sum(axis=-1)


class _Ball:
    """A ball while its tree grows: rows of a leaf, or two halves."""

    def __init__(self, rows: np.ndarray | None, halves: tuple[_Ball, _Ball] | None = None) -> None:
        self.rows, self.halves = rows, halves
        self.size = len(rows) if halves is None else halves[0].size + halves[1].size


def _divide(points: np.ndarray, rows: np.ndarray) -> _Ball:
    """The tree over ``points[rows]``."""
    if len(rows) <= LEAF:
        return _Ball(rows)
    own = points[rows]
    pivots, owner, distance = [own[0]], np.zeros(len(rows), np.int64), np.sqrt(((own - own[0]) ** 2).sum(axis=1))
    while len(pivots) < int(np.sqrt(len(rows))):
        farthest = distance.argmax()
        if distance[farthest] == 0:
            break
        pivot = own[farthest]
        gaps = np.sqrt(((np.array(pivots) - pivot) ** 2).sum(axis=1))
        near = np.flatnonzero(2 * distance > gaps[owner])  # others cannot be nearer to the new anchor
        new = np.sqrt(((own[near] - pivot) ** 2).sum(axis=1))
        won = new < distance[near]
        owner[near[won]], distance[near[won]] = len(pivots), new[won]
        pivots.append(pivot)
    if len(pivots) == 1:
        return _Ball(rows)  # equal points
    order = np.argsort(owner, kind="stable")
    groups = np.split(rows[order], np.cumsum(np.bincount(owner, minlength=len(pivots)))[:-1])
    radii = np.array([distance[owner == i].max(initial=0) for i in range(len(pivots))])
    return _join([_divide(points, g) for g in groups], np.array(pivots), radii)


def _join(balls: list[_Ball], middles: np.ndarray, radii: np.ndarray) -> _Ball:
    """One tree from many: the two balls that fit into the smallest ball are joined until one is left."""
    def enclosing(gap: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        return np.maximum(np.maximum(one, other), (gap + one + other) / 2)

    n = len(balls)
    gaps = np.sqrt(((middles[:, None] - middles) ** 2).sum(axis=-1))
    size = enclosing(gaps, radii[:, None], radii)
    size[np.arange(n), np.arange(n)] = np.inf
    for _ in range(n - 1):
        i, j = divmod(int(size.argmin()), n)
        gap, whole = np.sqrt(((middles[i] - middles[j]) ** 2).sum()), size[i, j]
        if gap > 0:
            middles[i] += (middles[j] - middles[i]) * np.clip((whole - radii[i]) / gap, 0, 1)
        radii[i], balls[i] = whole, _Ball(None, (balls[i], balls[j]))
        size[j] = size[:, j] = np.inf
        live = np.isfinite(size[i])
        row = enclosing(np.sqrt(((middles - middles[i]) ** 2).sum(axis=1)), radii, radii[i])
        size[i] = size[:, i] = np.where(live, row, np.inf)
        last = i
    return balls[last]


def _whole(vectors: np.ndarray) -> np.ndarray:
    scaled = np.floor(vectors.astype(float) * SCALE)
    if scaled.size and np.abs(scaled).max() >= _BOUND:
        raise ValueError(f"vector components must be below {_BOUND // SCALE}")
    return scaled.astype(np.int64)


def _grow_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            block = batch.slice(at, BLOCK)
            vectors = block.column("embedding").flatten().to_numpy().reshape(block.num_rows, -1)
            forest = Forest.grow(_whole(vectors))
            arrays = {f.name: getattr(forest, f.name).reshape(-1) for f in fields(Forest)}
            yield pa.RecordBatch.from_arrays(
                [pa.array([block.column(c).to_pylist()], pa.list_(block.column(c).type)) for c in ("vec_id", "label")]
                + [pa.array([a.astype(_KINDS.get(name, np.int32))]) for name, a in arrays.items()],
                ["vec_id", "label", *arrays])


_KINDS = {"total": np.int64, "radius": np.float64}


def _forests(batch: pa.RecordBatch) -> Iterator[tuple[dict, Forest]]:
    for i in range(batch.num_rows):
        arrays = {f.name: batch.column(f.name)[i].values.to_numpy() for f in fields(Forest)}
        for name in ("points", "total"):
            count = len(arrays["row"] if name == "points" else arrays["part"])
            arrays[name] = arrays[name].reshape(count, -1)
        yield {c: batch.column(c)[i].values for c in ("vec_id", "label")}, Forest(**arrays)


def encode_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes for the rows of ``vectors`` (vec_id, embedding, label), and the codebooks.

    Returns (vec_id, label, code, error): code has two hexadecimal digits for
    each part, error is the squared distance from the coded vector in units of
    1 / 4096; and the codebooks as whole numbers (part, entry, component).

    Rows whose vector is null, holds a null, an infinity or NaN, or differs in
    length from that of the smallest vec_id are left out. The codebooks start
    as the parts of the 16 rows of smallest vec_id (null last, then by
    vector), or of all if there are fewer. Repeated rows count each time. The
    length must be a multiple of 8 and components below 65536.
    """
    spark = vectors.sparkSession
    usable = vectors.select("vec_id", "embedding", "label").where(
        (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)))
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding", "label").limit(ENTRIES).collect()
    kinds = {c: usable.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    if not first:
        return spark.createDataFrame([], f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error bigint"), np.empty((PARTS, 0, 0), np.int64)
    length = len(first[0]["embedding"])
    if length % PARTS:
        raise ValueError(f"vectors of {length} components cannot be cut into {PARTS} equal parts")
    usable = usable.where(F.size("embedding") == length)
    start = np.array([r["embedding"] for r in first if len(r["embedding"]) == length])
    books = _whole(start).reshape(len(start), PARTS, -1).transpose(1, 0, 2)

    schema = ", ".join([f"{c} array<{kind}>" for c, kind in kinds.items()] + [
        f"{f.name} array<{ {np.int64: 'bigint', np.float64: 'double'}.get(_KINDS.get(f.name), 'int') }>" for f in fields(Forest)])
    trees = saved(usable.mapInArrow(_grow_blocks, schema), "vector-trees")
    for _ in range(ROUNDS):
        books = _next_books(trees, books)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, forest in _forests(batch):
                codes, error = forest.codes(books)
                digits = codes.tobytes().hex()
                size = 2 * PARTS
                yield pa.RecordBatch.from_arrays(
                    [own["vec_id"], own["label"], pa.array([digits[i:i + size] for i in range(0, len(digits), size)]), pa.array(error)],
                    ["vec_id", "label", "code", "error"])

    coded = trees.mapInArrow(code, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error bigint")
    return coded, books


def _next_books(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round of k-means: the averages of the parts nearest to each entry, rounded down."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            for _, forest in _forests(batch):
                found += forest.sums(books)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(found.size)), pa.array(found.reshape(-1))], ["place", "total"])

    totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    # One number for each component of the codebooks, whatever the number of vectors.
    for place, total in trees.mapInArrow(run, "place bigint, total bigint").groupBy("place").agg(F.sum("total")).collect():
        totals.reshape(-1)[place] = total
    count = totals[:, :, -1:]
    return np.where(count > 0, totals[:, :, :-1] // np.maximum(count, 1), books)
