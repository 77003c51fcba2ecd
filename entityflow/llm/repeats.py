"""Removal of byte strings that already occur in an earlier document.

A byte goes if some string of ``LENGTH`` bytes that covers it also starts in a document
with a smaller id. The search is exact and never reads two documents side by side:

1. *Anchors.* In every string of ``LENGTH`` bytes, the ``ANCHOR``-byte gram with the lowest
   hash is an anchor. Equal strings have equal anchors at equal places, so only anchors
   that two documents share can lie in a repeated string.
2. *Sorting by columns.* The surroundings of shared anchors are gathered by anchor and
   put in order column by column: each round adds one symbol of every surrounding at
   once and refines the order and the lengths of common strings, to the left and to the
   right of the anchor. After the last round, two surroundings share a string if their
   places to the left and to the right agree. A passage that very many documents have gives
   equal surroundings; only the first document's stay in memory while the others pass by.
3. *Cutting.* The places of repeated strings go back to their documents.

A suffix array over whole documents built this way would need as many rounds as the
longest document has bytes; here the rounds end at ``LENGTH`` - ``ANCHOR``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTH = 50
ANCHOR = 20
#: Bytes on either side of an anchor that a string around it can reach.
REACH = LENGTH - ANCHOR
#: Anchors are dealt out to so many buckets for each shuffle partition, and to more if a bucket would have the
#: anchors of more than ``BUCKET_BYTES`` of text; one bucket is held in memory at a time.
BUCKETS = 4
BUCKET_BYTES = 4 << 20
#: Surroundings of about so many anchors are put in order together.
AT_A_TIME = 1 << 15
#: Once a bucket has so many surroundings, copies of one are settled before more are read.
HELD = 1 << 18
#: Bits of an anchor's hash that tell it from others in its bucket.
KEY_BITS = 40
#: Bytes hashed at a time (fits a processor's cache).
BLOCK = 1 << 15
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _fold(values: np.ndarray, width: int, join) -> np.ndarray:
    """``join`` over every ``width`` neighbouring values, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = join(values[:-step], values[step:])
        have += step
    return values


def anchor_places(data: np.ndarray) -> np.ndarray:
    """Places of the grams with the lowest hash in some string of ``LENGTH`` bytes."""
    chosen = np.zeros(len(data), bool)
    edge = np.zeros(REACH, np.uint32)
    for start in range(0, len(data) - LENGTH + 1, BLOCK):
        grams = data[start : start + BLOCK + LENGTH - 1].astype(np.uint32)
        grams = _fold(grams, ANCHOR, lambda a, b: (a + np.uint32(7)) * np.uint32(0x9E3779B1) + b)
        grams ^= grams >> np.uint32(15)
        grams *= np.uint32(0x85EBCA6B)
        lows = _fold(grams, REACH + 1, np.minimum)
        highest_low = _fold(np.concatenate([edge, lows, edge]), REACH + 1, np.maximum)
        chosen[start : start + len(grams)] |= grams == highest_low
    return np.flatnonzero(chosen)


def anchors(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
    """Key, text number and place of every anchor, and all bytes (places count within them).

    A key is a bucket followed by ``KEY_BITS`` of the gram's hash. Different grams may share
    a key; that only adds candidates.
    """
    flat = b"".join(texts) + bytes(8)
    data = np.frombuffer(flat, np.uint8)[:-8]
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    places = anchor_places(data)
    owner = np.searchsorted(ends, places, side="right")
    inside = places + ANCHOR <= ends[owner]
    places, owner = places[inside], owner[inside]
    words = np.ndarray(len(data) + 1, "<u8", flat, strides=(1,))  # eight bytes from every place on
    mixed = words[places]
    for further in (8, ANCHOR - 8):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX + words[places + further]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX
    mixed ^= mixed >> np.uint64(29)
    return mixed % np.uint64(buckets << KEY_BITS), owner, places, flat[:-8]


def _bytes(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def _numbers(column: pa.Array, kind: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(column.to_numpy(zero_copy_only=False)).view(kind)


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest distance from the smallest needs."""
    low = numbers.min()
    apart = (numbers - low).astype("<u8")
    width = max(1, (int(apart.max()).bit_length() + 7) // 8)
    return np.array([low, width], "<i8").tobytes() + apart.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    low, width = np.frombuffer(data, "<i8", 2)
    out = np.zeros(((len(data) - 16) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8, offset=16).reshape(-1, width)
    return out.view("<i8").ravel() + low


def _by_bucket(keys: np.ndarray) -> list[tuple[int, int, int]]:
    """(bucket, begin, end) of each bucket in sorted keys."""
    bucket = (keys >> np.uint64(KEY_BITS)).astype(np.int64)
    cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))[: len(bucket)].tolist()
    return [(int(bucket[i]), i, j) for i, j in zip(cuts, [*cuts[1:], len(bucket)], strict=True)] if cuts else []


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The rows of one bucket after the other, from batches sorted by bucket."""
    rows: list[tuple] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if rows and row[0] != rows[0][0]:
                yield rows
                rows = []
            rows.append(row)
    if rows:
        yield rows


def _list_anchors(buckets: int):
    """From (doc_id, text), the anchors of each batch by bucket, packed: keys and documents side by side."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = _numbers(batch.column(0))
            keys, owner, _, _ = anchors(_bytes(batch.column(1)), buckets)
            order = np.argsort(keys, kind="stable")
            keys, owner = keys[order], owner[order]
            new = np.append(True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))[: len(keys)]
            keys, docs = keys[new], ids[owner[new]]
            rows = [(bucket, _pack(keys[i:j].view(np.int64)), _pack(docs[i:j])) for bucket, i, j in _by_bucket(keys)]
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], ["bucket", "keys", "docs"])

    return listed


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From anchors sorted by bucket, (doc_id, anchor) of the anchors that several documents have."""
    for rows in _buckets(batches):
        keys, ids = (np.concatenate([_unpack(row[k]) for row in rows]) for k in (1, 2))
        order = np.argsort(keys)
        keys, ids = keys[order], ids[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        several = np.minimum.reduceat(ids, starts) != np.maximum.reduceat(ids, starts)
        kept = np.repeat(several, np.diff(np.append(starts, len(keys))))
        yield pa.record_batch([pa.array(ids[kept]), pa.array(keys[kept])], ["doc_id", "anchor"])


def _surroundings(buckets: int):
    """From (doc_id, text, shared anchors), the bytes around each shared anchor, packed by bucket."""

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            if not len(batch):
                continue
            ids, texts = _numbers(batch.column(0)), _bytes(batch.column(1))
            keys, owner, places, flat = anchors(texts, buckets)
            kept = np.isin(keys, np.unique(_numbers(batch.column(2).flatten(), np.uint64)))
            order = np.argsort(keys[kept])
            keys, owner, places = keys[kept][order], owner[kept][order], places[kept][order]
            ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
            firsts = np.append(0, ends[:-1])
            begin, end = np.maximum(places - REACH, firsts[owner]), np.minimum(places + LENGTH, ends[owner])
            cut = list(zip(begin.tolist(), end.tolist(), strict=True))
            numbers = (keys.view(np.int64), ids[owner], places - firsts[owner], places - begin, end - begin)
            rows = [
                (bucket, *(_pack(n[i:j]) for n in numbers), pa.compress(b"".join([flat[a:b] for a, b in cut[i:j]]), "zstd", asbytes=True), int((end - begin)[i:j].sum()))
                for bucket, i, j in _by_bucket(keys)
            ]
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], ["bucket", "keys", "docs", "places", "before", "sizes", "around", "n_bytes"])

    return gathered


def _refined(order: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Add one symbol to every string: the new places in order; -1 where a text has ended or the string is alone."""
    out = np.full(len(order), -1, np.int64)
    live = np.flatnonzero((order >= 0) & (symbols >= 0))
    if len(live):
        _, place, times = np.unique(order[live] * 256 + symbols[live], return_inverse=True, return_counts=True)
        out[live] = np.where(times[place] > 1, place, -1)
    return out


def repeated_windows(keys: np.ndarray, docs: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """For each anchor's surroundings, which strings also start in a document with a smaller id.

    ``columns`` has the symbols from ``REACH`` before the anchor on, -1 outside the text.
    Bit k of the result stands for the string that begins k bytes before the anchor.
    """
    start = np.unique(keys, return_inverse=True)[1].astype(np.int64)
    for k in range(ANCHOR):  # equal keys are not enough
        start = _refined(start, columns[REACH + k])
    right = [start]
    for k in range(REACH):
        right.append(_refined(right[-1], columns[LENGTH + k]))
    found, left = np.zeros(len(keys), np.int64), start
    for before in range(REACH + 1):
        if before:
            left = _refined(left, columns[REACH - before])
        other = right[REACH - before]
        live = np.flatnonzero((left >= 0) & (other >= 0))
        if len(live):
            pair = left[live] * len(keys) + other[live]
            order = np.argsort(pair)
            pair, ids = pair[order], docs[live][order]
            starts = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
            first = np.repeat(np.minimum.reduceat(ids, starts), np.diff(np.append(starts, len(pair))))
            found[live[order[first < ids]]] |= 1 << before
    return found


def later_copies(keys: np.ndarray, docs: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Which surroundings (as rows) equal those of the same anchor in a document with a smaller id."""
    words = rows.view("<u8").reshape(len(rows), -1)
    mixed = keys.astype(np.uint64)
    for k in range(words.shape[1]):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX + words[:, k]
    order = np.lexsort((docs, mixed))
    starts = np.append(True, mixed[order][1:] != mixed[order][:-1])[: len(order)]
    first = np.empty(len(rows), np.int64)
    first[order] = order[np.flatnonzero(starts)][np.cumsum(starts) - 1]
    return (docs[first] < docs) & (words == words[first]).all(axis=1) & (keys == keys[first])


def all_strings(rows: np.ndarray) -> np.ndarray:
    """The strings that surroundings have room for, as in ``repeated_windows``."""
    found, inside = np.zeros(len(rows), np.int64), rows >= 0
    for before in range(REACH + 1):  # a string is there if its first and last bytes are
        found |= (inside[:, REACH - before] & inside[:, REACH - before + LENGTH - 1]).astype(np.int64) << before
    return found


def marked_strings(keys: np.ndarray, docs: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """As ``repeated_windows``, for surroundings as rows, where copies of a whole one are common.

    All strings of a copy are repeated if its document isn't the first with it, so only the
    first of each group of equal surroundings has to be sorted by columns.
    """
    copy = later_copies(keys, docs, rows)
    found = np.where(copy, all_strings(rows), 0)
    alone = np.flatnonzero(~copy)
    found[alone] = repeated_windows(keys[alone], docs[alone], np.ascontiguousarray(rows[alone].T))
    return found


def _slices(keys: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """The places of about ``most`` keys at a time, equal keys together."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(keys[order].view(np.uint64)) != 0)) if len(keys) else np.zeros(0, np.int64)
    cuts = starts[np.flatnonzero(np.diff(starts // most, prepend=-1))]
    return iter(np.split(order, cuts[1:]))


class Surroundings(NamedTuple):
    """Anchors with the bytes around them: ``sizes`` bytes each, the anchor ``before`` bytes in."""

    keys: np.ndarray
    docs: np.ndarray
    places: np.ndarray
    before: np.ndarray
    sizes: np.ndarray
    around: np.ndarray

    @classmethod
    def read(cls, packed: tuple) -> Surroundings:
        around = pa.decompress(packed[6], packed[7], "zstd", asbytes=True)
        return cls(*map(_unpack, packed[1:6]), np.frombuffer(around, np.uint8))

    @classmethod
    def joined(cls, parts: list[Surroundings]) -> Surroundings:
        return parts[0] if len(parts) == 1 else cls(*map(np.concatenate, zip(*parts, strict=True)))

    def rows(self, some: np.ndarray) -> np.ndarray:
        """The chosen ones as rows of ``REACH`` + ``LENGTH`` symbols, -1 outside the text."""
        sizes, begins = self.sizes[some], (np.cumsum(self.sizes) - self.sizes)[some]
        rows = np.full((len(some), REACH + LENGTH), -1, np.int16)
        row = np.repeat(np.arange(len(some), dtype=np.int32), sizes)
        inside = np.arange(len(row), dtype=np.int64) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        rows[row, inside + np.repeat(REACH - self.before[some], sizes)] = self.around[inside + np.repeat(begins, sizes)]
        return rows

    def only(self, kept: np.ndarray) -> Surroundings:
        """Those for which ``kept`` is true."""
        return Surroundings(*(column[kept] for column in self[:5]), self.around[np.repeat(kept, self.sizes)])

    def marks(self, some: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
        kept = some[found != 0]
        return pa.record_batch([pa.array(self.docs[kept]), pa.array(self.places[kept].astype(np.int32)), pa.array(found[found != 0])], ["doc_id", "place", "strings"])


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From surroundings sorted by bucket, (doc_id, place, strings) where a string is repeated."""
    packed = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for _, rows in groupby(packed, lambda row: row[0]):
        parts: list[Surroundings] = []
        held, most = 0, HELD
        for row in rows:
            parts.append(Surroundings.read(row))
            held += len(parts[-1].keys)
            if held < most:
                continue
            # What equals an earlier document's surroundings is repeated whole, and tells nothing about others.
            bucket = Surroundings.joined(parts)
            first = np.ones(held, bool)
            for some in _slices(bucket.keys, AT_A_TIME):
                symbols = bucket.rows(some)
                copy = later_copies(bucket.keys[some], bucket.docs[some], symbols)
                first[some[copy]] = False
                yield bucket.marks(some[copy], all_strings(symbols[copy]))
            parts = [bucket.only(first)]
            held = len(parts[0].keys)
            most = max(HELD, 2 * held)
        bucket = Surroundings.joined(parts)
        for some in _slices(bucket.keys, AT_A_TIME):
            yield bucket.marks(some, marked_strings(bucket.keys[some], bucket.docs[some], bucket.rows(some)))


def covered_runs(places: np.ndarray, strings: np.ndarray) -> list[tuple[int, int]]:
    """The maximal runs of bytes covered by repeated strings, as (begin, end)."""
    starts = np.unique(np.concatenate([places[(strings >> k & 1) > 0] - k for k in range(REACH + 1)]))
    breaks = np.flatnonzero(np.diff(starts) > LENGTH) + 1
    return [(int(run[0]), int(run[-1]) + LENGTH) for run in np.split(starts, breaks) if len(run)]


CUT = "struct<kept:binary,spans:array<struct<start:bigint,end:bigint>>>"


def _cut(texts: pa.Array, marks: pa.Array, whole: bool = False) -> pa.Array:
    out = []
    for text, found in zip(_bytes(texts), marks, strict=True):
        runs = []
        if found.is_valid and len(found):
            fields = found.values
            runs = covered_runs(fields.field("place").to_numpy().astype(np.int64), fields.field("strings").to_numpy())
        edges = [0, *(x for run in runs for x in run), len(text)]
        kept = b"".join(text[i:j] for i, j in zip(edges[::2], edges[1::2], strict=True))
        if whole and runs:
            kept = kept.decode("utf-8", "ignore").encode()
        out.append({"kept": kept, "spans": [{"start": i, "end": j} for i, j in runs]})
    kind = pa.struct([("kept", pa.binary()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
    return pa.array(out, kind)


def without_repeats(docs: DataFrame, result: str = "cut", whole_characters: bool = False) -> DataFrame:
    """``docs`` with a column ``result``: the bytes kept, and the spans (in bytes) removed.

    A cut may fall inside a character; with ``whole_characters``, the bytes left of it go too.

    Texts count as UTF-8 bytes, a null text as empty. Strings are judged on the texts as
    given, not on what is left of them. Rows without a ``doc_id`` are kept whole and
    compared with nothing; rows that repeat an id count as one document for each other.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(BUCKETS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    key, anchors_column, marks_column = (_unused(name, docs.columns) for name in ("marked_id", "anchors", "marks"))
    listed = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _list_anchors(buckets), "bucket bigint, keys binary, docs binary"
    )
    shared = listed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_shared, "doc_id bigint, anchor bigint")
    by_doc = shared.groupBy(F.col("doc_id").alias(key)).agg(F.collect_list("anchor").alias(anchors_column))
    # Both joins deal the documents out alike and with all columns, so that Spark does it once.
    place = [docs.columns.index("doc_id"), docs.columns.index("text"), -1]
    gather = _surroundings(buckets)
    around = docs.join(by_doc, docs["doc_id"] == by_doc[key], "left").drop(key).mapInArrow(
        lambda batches: gather(pa.record_batch([b.column(len(b.columns) - 1 if k < 0 else k) for k in place], ["doc_id", "text", "anchors"]) for b in batches),
        "bucket bigint, keys binary, docs binary, places binary, before binary, sizes binary, around binary, n_bytes bigint",
    )
    marks = around.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_marks, "doc_id bigint, place int, strings bigint")
    found = marks.groupBy(F.col("doc_id").alias(key)).agg(F.collect_list(F.struct("place", "strings")).alias(marks_column))
    joined = docs.join(found, docs["doc_id"] == found[key], "left")
    return joined.select(*(docs[c] for c in docs.columns), F.arrow_udf(lambda texts, found: _cut(texts, found, whole_characters), CUT)(docs["text"], found[marks_column]).alias(result))


def _unused(name: str, taken: list[str]) -> str:
    while name in taken:
        name += "_"
    return name
