"""Periodic runs of words: stretches that repeat a phrase over and over, found by suffix arrays.

The suffixes of many texts are sorted together, words being numbered per text so that no
two texts match. In the sorted suffixes, those that share their first words stand side by
side as an interval. A phrase repeated twice that the next word breaks off (a branching
square) is a suffix ``i`` of an interval whose common prefix is just as long as the
distance to another suffix of it: only the smaller side of each split is visited, and its
suffixes look their partners up by rank. Moving a square left while words agree gives its
run; squares of the same run merge.

A run of at least ``m`` words has a square whose half is longer than ``m / 4`` words, so
suffixes that share fewer words are never ranked beyond that.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_REPEATS = 3
#: Texts are searched together in groups of about so many bytes; a longer one is a group of its own.
GROUP_BYTES = 1 << 20
#: Partners are looked up for at most about so many suffixes at a time.
LOOKUPS = 1 << 20


class _Suffixes:
    """Positions whose next ``depth`` words occur again in their text, in order of what follows them."""

    def __init__(self, words: np.ndarray, depth: int) -> None:
        self.words = np.append(words, -1)
        size = len(words)
        order = np.argsort(words, kind="stable")
        rank, shared = np.zeros(size + 1, np.int64), np.arange(size)
        rank[-1] = -1
        self._refine(rank, order, words[order], np.zeros(size, np.int64))
        known, self.levels, self.at = 1, [], np.full(size + 1, -1)
        while True:
            alone = np.bincount(rank[shared], minlength=size) == 1
            shared = shared[~alone[rank[shared]]]
            if known == depth:
                self.at[shared] = np.arange(len(shared))
                positions = shared
            if known >= depth:
                if not len(shared):
                    break
                self.levels.append((known, rank[positions]))
            longer = 2 * known if known >= depth else min(2 * known, depth)
            following = rank[np.minimum(shared + longer - known, size)]
            order = np.lexsort((following, rank[shared]))
            old = rank[shared[order]]
            self._refine(rank, shared[order], old * (size + 1) + following[order] + 1, old)
            known = longer
        self.sorted = positions[np.argsort(rank[positions])]
        self.place = np.full(size + 1, -1)
        self.place[self.sorted] = np.arange(len(positions))

    @staticmethod
    def _refine(rank: np.ndarray, order: np.ndarray, keys: np.ndarray, old: np.ndarray) -> None:
        """Rank positions by ``keys`` within their old ranks; a rank is the place of its first position."""
        steps = np.arange(len(order))
        first_old, first_new = (np.maximum.accumulate(np.where(np.diff(k, prepend=k[:1] - 1) != 0, steps, 0)) for k in (old, keys))
        rank[order] = old + first_new - first_old

    def common(self, depth: int) -> np.ndarray:
        """How many words each sorted suffix shares with the one before it (0 if fewer than ``depth``)."""
        a, b = self.sorted[:-1], self.sorted[1:]
        length = np.zeros(len(a), np.int64)
        for words, rank in reversed(self.levels):
            at_a, at_b = self.at[a + length], self.at[b + length]
            length += words * ((at_a >= 0) & (at_b >= 0) & (rank[at_a] == rank[at_b]))
        going = length > 0
        for _ in range(depth - 1):
            going &= self.words[np.where(going, a + length, 0)] == self.words[np.where(going, b + length, 0)]
            length += going
        return np.concatenate([[0], length, [0]])


def _sides(common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each split between sorted suffixes, where its left side starts and its right side ends."""
    values, stack = common.tolist(), [0]
    left, right = np.zeros(len(values), np.int64), np.full(len(values), len(values) - 1)
    for k in range(1, len(values)):
        while stack and values[stack[-1]] > values[k]:
            right[stack.pop()] = k
        left[k] = stack[-1] if stack else 0
        stack.append(k)
    return left, right


def _squares(suffixes: _Suffixes, depth: int) -> set[tuple[int, int]]:
    """(end, half) of every branching square with halves of ``depth`` words or more."""
    common = suffixes.common(depth)
    left, right = _sides(common)
    splits = np.flatnonzero(common >= depth)
    found: set[tuple[int, int]] = set()
    smaller_left = splits - left[splits] <= right[splits] - splits
    start, end = np.where(smaller_left, left[splits], splits), np.where(smaller_left, splits, right[splits])
    other, other_end = np.where(smaller_left, splits, left[splits]), np.where(smaller_left, right[splits], splits)
    blocks = np.flatnonzero(np.diff(np.cumsum(end - start) // LOOKUPS, prepend=-1))
    last = len(suffixes.words) - 1
    for block in np.split(np.arange(len(splits)), blocks[1:]):
        sizes = end[block] - start[block]
        split = np.repeat(block, sizes)
        inside = np.arange(len(split)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        here, half = suffixes.sorted[start[split] + inside], common[splits[split]]
        for shift, first in ((half, here), (-half, here - half)):
            partner = suffixes.place[np.where((here + shift < 0) | (here + shift > last), last, here + shift)]
            hit = (partner >= other[split]) & (partner < other_end[split])
            found.update(zip((first[hit] + 2 * half[hit]).tolist(), half[hit].tolist(), strict=True))
    return found


def _rotated(words: np.ndarray, start: int, half: int) -> int:
    """The first position from which ``words`` repeat at distance ``half`` up to ``start``."""
    step = 64
    while start:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + half : start + half])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, step = low, 2 * step
    return 0


def word_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of each run, by start and period.

    ``words`` are numbers of words. A run has ``min_words`` words and ``min_repeats`` (2 or more)
    periods at least, and no neighbouring word continues it.
    """
    depth = min_words // 4 + 1
    if len(words) < min_words:
        return []
    runs: dict[int, list[tuple[int, int]]] = {}
    for end, half in sorted(_squares(_Suffixes(words, depth), depth)):
        known = runs.setdefault(end, [])
        if any(half % period == 0 and start <= end - 2 * half for start, period in known):
            continue  # a square of several periods
        start = _rotated(words, end - 2 * half, half)
        shorter = (p for p in range(1, min(depth, half)) if half % p == 0 and (words[start : end - p] == words[start + p : end]).all())
        known.append((start, next(shorter, half)))
    found = {(start, end - start, period) for end, known in runs.items() for start, period in known}
    return sorted((s, n, p) for s, n, p in found if n >= max(min_words, min_repeats * p))


def collapse(texts: list[bytes], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """Per text: its runs, and its words joined by spaces, of each run only the first period."""
    split = [t.split() for t in texts]
    numbers: list[int] = []
    free = count()
    for words in split:
        of_text: dict[bytes, int] = {}
        numbers += [n if (n := of_text.get(w)) is not None else of_text.setdefault(w, next(free)) for w in words]
    ends = np.cumsum([len(words) for words in split])
    runs = word_runs(np.array(numbers, np.int64), min_words, min_repeats)
    owners = np.searchsorted(ends, [start for start, _, _ in runs], side="right").tolist()
    of_texts: dict[int, list[tuple[int, int, int]]] = {}
    for owner, (start, length, period) in zip(owners, runs, strict=True):
        of_texts.setdefault(owner, []).append((start - int(ends[owner]) + len(split[owner]), length, period))
    for i, words in enumerate(split):
        found = of_texts.get(i, [])
        if found:
            kept = np.ones(len(words), bool)
            for start, length, period in found:
                kept[start + period : start + length] = False
            words = [words[k] for k in np.flatnonzero(kept).tolist()]
        yield found, b" ".join(words)


def collapse_runs(text: Column, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> Column:
    """A column with the periodic runs of ``text`` (``runs``: start, length, period in words) and ``collapsed`` text.

    Words are separated by ASCII white space. Texts are searched whole, however long; null and
    empty ones have no runs and collapse to an empty text. Of overlapping runs each drops its own words.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @F.arrow_udf("struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def collapsed(texts: pa.Array) -> pa.Array:
        data = texts.cast(pa.large_binary())
        sizes = np.cumsum([len(t) if (t := v.as_buffer()) is not None else 0 for v in data]) if len(data) else np.zeros(0, np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(sizes // GROUP_BYTES)) + 1).tolist(), len(data)]
        runs, kept = [], []
        for low, high in zip(cuts, cuts[1:]):
            for found, left in collapse([t or b"" for t in data[low:high].to_pylist()], min_words, min_repeats):
                runs.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in found])
                kept.append(left.decode())
        return pa.StructArray.from_arrays([pa.array(runs, pa.list_(run)), pa.array(kept, pa.string())], ["runs", "collapsed"])

    return collapsed(text)
