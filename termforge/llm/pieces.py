"""Token ids of many texts at once, through a table of the distinct parts they consist of."""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_encoders: dict = {}


def worker_encoder(key: str, make: Callable):
    """What ``make`` returns, kept by this worker for its later tasks of the same job."""
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = make()
    return _encoders[key]


class _Rows(dict):
    """Numbers for pieces; a new piece gets the next one and is noted in ``new``."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list = []

    def __missing__(self, piece: Hashable) -> int:
        row = self[piece] = len(self)
        self.new.append(piece)
        return row


#: Characters whose distinct parts are encoded together; nothing is remembered beyond them.
GROUP_CHARS = 4 << 20
# White space as Python sees it, for Arrow's patterns.
_GAPS = r"\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
# White space next to a space: such a space does not always start a new part.
_IRREGULAR = f" [{_GAPS}]|[{_GAPS}] "
# A single space between two characters that are not white space always does.
_CUT = re.compile(r" (?<=\S )(?=\S)")

#: The distinct parts of some texts, the parts of all texts one after another as
#: numbers of distinct ones, and how many of them each text has.
Parts = tuple[list, np.ndarray, np.ndarray]


def spaced_parts(texts: list[str]) -> Parts:
    """Texts cut at every single space between two characters that are not white space.

    Such a space belongs to the part behind it, which is written without it;
    the first part of a text has none and is a tuple.
    """
    array = pa.array(texts, pa.large_string())
    lists = pc.split_pattern(array, " ")
    irregular = np.flatnonzero(pc.match_substring_regex(array, _IRREGULAR).to_numpy(zero_copy_only=False))
    if len(irregular):
        order = np.arange(len(texts))
        order[irregular] = len(texts) + np.arange(len(irregular))
        lists = pa.concat_arrays([lists, pa.array([_CUT.split(texts[i]) for i in irregular], lists.type)]).take(pa.array(order))
    distinct, row, sizes = distinct_parts(lists)
    first = np.cumsum(sizes) - sizes
    begins = [(distinct[i],) for i in row[first].tolist()]
    row[first] = len(distinct) + np.arange(len(begins))
    return distinct + begins, row, sizes


def distinct_parts(lists: pa.ListArray | pa.LargeListArray) -> Parts:
    """The parts of texts that are already cut."""
    numbered = lists.flatten().dictionary_encode()
    return (numbered.dictionary.to_pylist(), numbered.indices.to_numpy().astype(np.int64),
            pc.list_value_length(lists).to_numpy().astype(np.int64))


def encode_parts(texts: list[str | None], split: Callable[[list[str]], Parts],
                 encode: Callable[[list], tuple[np.ndarray, np.ndarray]], group_chars: int | None = None) -> list[np.ndarray]:
    """Token ids of each text; null is an empty text.

    ``split`` cuts texts into parts with ids of their own, ``encode`` gives
    the ids of distinct parts, all in one array, and their counts. Long texts
    are cut as well, so memory is bounded by ``group_chars`` (``GROUP_CHARS``), or by the
    longest run without a usable space.
    """
    done: list[list[np.ndarray]] = [[] for _ in texts]
    for group in _groups(texts, group_chars or GROUP_CHARS):
        distinct, row, sizes = split([text for _, text in group])
        pool, counts = encode(distinct)
        ids, counts = gather(pool, np.cumsum(counts) - counts, counts, row)
        cuts = np.concatenate([[0], np.cumsum(counts)])[np.cumsum(sizes)].tolist()
        for (i, _), a, b in zip(group, [0, *cuts], cuts):
            done[i].append(ids[a:b])
    return [own[0] if len(own) == 1 else np.concatenate([*own, np.empty(0, np.int32)]) for own in done]


def encode_words(parts: list[tuple[str, ...]], encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray, np.ndarray]]
                 ) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all parts one after another, and their counts, for parts that consist of words.

    ``encode`` gives for distinct words one array of ids, and where those of
    each word start and how many they are.
    """
    number = _Rows()
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    row = np.fromiter(map(number.__getitem__, chain.from_iterable(parts)), np.int64, int(sizes.sum()))
    ids, counts = gather(*encode(number.new), row)
    return ids, np.diff(np.concatenate([[0], np.cumsum(counts)])[np.cumsum(sizes)], prepend=0)


def gather(pool: np.ndarray, starts: np.ndarray, counts: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each row one after another, and their counts; row r has
    ``counts[r]`` ids from ``pool[starts[r]]`` on."""
    counts = counts[row]
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return pool[np.repeat(starts[row] - (ends - counts), counts) + np.arange(total)].astype(np.int32), counts


def _groups(texts: list[str | None], chars: int) -> Iterator[list[tuple[int, str]]]:
    """Pieces of the texts with the number of their text, about ``chars`` characters at once."""
    group, size = [], 0
    for i, text in enumerate(texts):
        at, text = 0, text or ""
        while at < len(text):
            cut = _CUT.search(text, at + chars) if len(text) - at > chars else None
            end = cut.start() if cut else len(text)
            group.append((i, text[at:end]))
            size, at = size + end - at, end
            if size >= chars:
                yield group
                group, size = [], 0
    if group:
        yield group
