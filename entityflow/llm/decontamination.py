"""Benchmark decontamination: find passages of test questions and answers inside documents.

Texts are normalised to words: A-Z lower-cased, everything except ASCII letters, digits
and non-ASCII characters separates. Every run of ``window`` consecutive words of a
benchmark item is a pattern; an item with fewer words is one pattern as a whole. All
patterns go into a single Aho-Corasick automaton over word numbers, so a document is
scanned once whatever the number of items, and matches always start and end at words.

Only the benchmark is broadcast. It is a fixed reference set whose size is checked
against ``MAX_BENCHMARK_BYTES``; documents are never shuffled.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 13
#: A document is contaminated if at least this share of its words is covered (1 in 20).
CONTAMINATED_SHARE = 20
MAX_BENCHMARK_BYTES = 64 << 20
#: Windows of about so many characters of items are searched for at a time (some 170 MB in a Python worker).
PART_CHARS = 1 << 20

_IS_WORD = [48 <= b <= 57 or 97 <= (b | 32) <= 122 and b < 128 or b >= 128 for b in range(256)]
#: Lower-cases A-Z and turns every separating byte into a space.
WORD_BYTES = bytes((b + 32 if 65 <= b <= 90 else b) if _IS_WORD[b] else 32 for b in range(256))
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")

HITS = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:bigint,end:bigint>>>"


def words(text: bytes) -> list[bytes]:
    """The normalised words of a UTF-8 text."""
    return text.translate(WORD_BYTES).split()


def item_windows(text: bytes, window: int) -> list[tuple[bytes, ...]]:
    """All runs of ``window`` words of an item, or the whole item if it is shorter."""
    found = words(text)
    if not found:
        return []
    return [tuple(found[i : i + window]) for i in range(max(1, len(found) - window + 1))]


def covered(ends: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge matches, given as (last word, length) in scan order, into runs [first, end)."""
    runs: list[tuple[int, int]] = []
    for last, length in sorted(ends, key=lambda m: m[0] - m[1]):
        first, end = last - length + 1, last + 1
        if runs and first <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((first, end))
    return runs


class Scanner:
    """The automaton over all item windows, and the scan of one text."""

    def __init__(self, items: list[tuple[str, str]], window: int) -> None:
        patterns: dict[tuple[bytes, ...], set[str]] = {}
        for item_id, text in items:
            for run in item_windows(text.encode(), window):
                patterns.setdefault(run, set()).add(item_id)
        self.numbers: dict[bytes, int] = {}
        for run in patterns:
            for word in run:
                self.numbers.setdefault(word, len(self.numbers) + 1)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for run, ids in patterns.items():
            self.automaton.add_word(tuple(self.numbers[w] for w in run), (len(run), frozenset(ids)))
        self.automaton.make_automaton()
        self.empty = not patterns

    def find(self, found: list[bytes]) -> list[tuple[int, tuple[int, frozenset[str]]]]:
        """(last word, (length, items)) of every item window in a text's words."""
        if self.empty or not found:
            return []
        number = self.numbers.get
        return list(self.automaton.iter(tuple([number(w, 0) for w in found])))


def report(text: str | None, n_words: int, matches: list[tuple[int, tuple[int, frozenset[str]]]]) -> dict:
    """Word counts, found items and covered character spans of one text."""
    out = {"n_words": n_words, "n_hit": 0, "items": [], "spans": []}
    if matches:
        runs = covered(sorted((last, length) for last, (length, _) in matches))
        places = [m.span() for m in _WORD.finditer(text)]
        out["n_hit"] = sum(end - first for first, end in runs)
        out["items"] = sorted(set().union(*(ids for _, (_, ids) in matches)))
        out["spans"] = [{"start": places[first][0], "end": places[end - 1][1]} for first, end in runs]
    return out


def in_parts(items: list[tuple[str, str]], most: int) -> list[tuple[tuple[str, str], ...]]:
    """Items in parts of about ``most`` characters of text, at least one."""
    parts, size = [[]], 0
    for item in items:
        if size > most:
            parts.append([])
            size = 0
        parts[-1].append(item)
        size += len(item[1])
    return [tuple(part) for part in parts]


@lru_cache(maxsize=1)
def _scanner(items: tuple[tuple[str, str], ...], window: int) -> Scanner:
    return Scanner(list(items), window)


def benchmark_hits(text: Column, benchmark: DataFrame, window: int = WINDOW_WORDS) -> Column:
    """A column that reports the benchmark passages inside ``text``.

    ``benchmark`` has ``item_id`` and ``text``. The result holds ``n_words``, ``n_hit``
    (words covered by matches), ``items`` (ids found, sorted as strings) and ``spans``
    (character offsets of the covered runs in the original text).

    A null or empty text has no words and no hits. Null or wordless items match nothing;
    repeated items report each id once; an item without id reports as an empty id. An
    empty benchmark leaves every text without hits.

    Raises ``ValueError`` if the benchmark exceeds ``MAX_BENCHMARK_BYTES``.
    """
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text")).where("text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark holds {size} bytes of text; at most {MAX_BENCHMARK_BYTES} can be sent to every executor")
    shared = benchmark.sparkSession.sparkContext.broadcast(in_parts(sorted((r[0], r[1]) for r in rows.collect()), PART_CHARS))
    kind = pa.struct(
        [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
         ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]
    )

    @F.arrow_udf(HITS)
    def hits(texts: pa.Array) -> pa.Array:
        data = texts.to_pylist()
        sizes, matches = [0] * len(data), [[] for _ in data]
        for part in shared.value:  # one at least
            scanner = _scanner(part, window)
            for k, text in enumerate(data):
                found = words((text or "").encode())
                sizes[k] = len(found)
                matches[k] += scanner.find(found)
        return pa.array(list(map(report, data, sizes, matches)), kind)

    return hits(text)


def is_contaminated(hits: Column, share: int = CONTAMINATED_SHARE) -> Column:
    """Whether matches cover at least one word in ``share`` of a text (and at least one)."""
    return (hits["n_hit"] > 0) & (hits["n_hit"] * share >= hits["n_words"])
