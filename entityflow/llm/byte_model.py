"""Language-model scores by prediction by partial matching over bytes.

Training counts which byte follows which contexts of up to ``ORDER`` bytes, over all training
texts. A byte's probability comes from the longest known context; if the byte was never
seen there, the model pays for an escape (as likely as the context has distinct
successors) and tries the next shorter context, without the bytes that the longer one has
already ruled out. After the shortest context, the remaining bytes are equally likely. A
text's score is the sum of the log10 probabilities of its bytes and of its end.

All counts stay in a table, whatever the size of the corpus. The probabilities of what was
seen at least once in ``SUPPORT`` bytes are sent to the executors (at most so many); all
other bytes with their contexts meet the counts in a second step, dealt out by the
``SHORT`` bytes before them, so that one task has all longer contexts it needs. Contexts
shorter than that are few in any corpus and are sent along.

Beside it stands a baseline from word counts with one added to each. Words seen at least
once in ``FREQUENT`` are sent to the executors (at most so many); all others meet their
counts in a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entityflow.session import work_dir

ORDER = 5
SUPPORT = 1 << 23
SHORT = 3
#: Counts are dealt out to buckets of about so many; one bucket is held in memory at a time.
BUCKET_COUNTS = 200_000
FREQUENT = 1_000_000
END = b"\n"
#: Texts are read in groups of about so many bytes; counts of a task are passed on at so many entries.
GROUP_BYTES = 2_000_000
HELD_COUNTS = 1_500_000
#: What each distinct successor of a context gives up of its count to the escape.
ESCAPE = 0.5
_ALPHABET = 256
#: Slots of the table that answers for the most frequent bytes with their contexts.
_SLOT_BITS = 21
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def normalised(text: str | None) -> bytes:
    """A-Z lower-cased, words parted by single spaces, closed by the end symbol."""
    return b" ".join((text or "").encode().lower().split()) + END


def codes(texts: list[bytes], order: int = ORDER) -> np.ndarray:
    """For every byte of the texts, it and the ``order`` bytes before it as one number, the byte itself lowest.

    Before a text stand end symbols.
    """
    lead = END * order
    flat = np.frombuffer(b"".join([lead + t for t in texts]), np.uint8)
    begins = np.cumsum([0, *(len(t) + order for t in texts[:-1])])
    inside = np.ones(len(flat), bool)
    inside[(begins[:, None] + np.arange(order)).ravel()] = False
    out = flat.astype(np.uint64)
    for back in range(1, order + 1):
        out[back:] |= flat[:-back].astype(np.uint64) << np.uint64(8 * back)
    return out[inside]


def lowest(numbers: np.ndarray, count: int) -> np.ndarray:
    """The lowest ``count`` bytes of each number."""
    return numbers & np.uint64((1 << 8 * count) - 1)


def _find(table: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of ``wanted`` in a sorted table, -1 where it has none."""
    if not len(table):
        return np.full(len(wanted), -1)
    place = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return np.where(table[place] == wanted, place, -1)


def by_order(numbers: np.ndarray, times: np.ndarray, orders: range) -> list[tuple[np.ndarray, np.ndarray]]:
    """The counts of each order, from counts of bytes with at least as many before them."""
    out = []
    for k in orders:
        low, place = np.unique(lowest(numbers, k + 1), return_inverse=True)
        out.append((low, np.bincount(place, times, len(low))))
    return out


class ByteModel:
    """Probabilities of bytes after contexts, from counts of each order.

    ``counts[k]`` has the numbers of k context bytes with their successor, and how often
    each was seen; with a model of ``shorter`` contexts, they go on from its order. Without
    counts every byte is equally likely.
    """

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]], shorter: ByteModel | None = None) -> None:
        names = ("entries", "times", "contexts", "total", "distinct", "ruled_out")
        self.entries, self.times, self.contexts, self.total, self.distinct, self.ruled_out = (list(getattr(shorter, n, [])) for n in names)
        for k, (numbers, times) in enumerate(counts, len(self.entries)):
            by_number = np.argsort(numbers)
            numbers, times = numbers[by_number].astype(np.uint64), times[by_number].astype(np.float64)
            contexts, first = np.unique(numbers >> np.uint64(8), return_index=True)
            self.entries.append(numbers)
            self.times.append(times)
            self.contexts.append(contexts)
            self.total.append(np.add.reduceat(times, first) if len(first) else times)
            self.distinct.append(np.diff(np.append(first, len(numbers))).astype(np.float64))
            # What the successors of a context weigh in the next shorter one: ruled out after an escape.
            weight = self.times[k - 1][_find(self.entries[k - 1], lowest(numbers, k))] if k and len(first) else times
            self.ruled_out.append(np.add.reduceat(weight, first) if len(first) else times)
        self.order = len(self.entries) - 1

    def _by_escapes(self, numbers: np.ndarray) -> np.ndarray:
        out, left = np.zeros(len(numbers)), np.arange(len(numbers))
        weight, seen = np.zeros(len(numbers)), np.zeros(len(numbers))  # ruled out by the longer context
        for k in range(self.order, -1, -1):
            here = lowest(numbers[left], k + 1)
            context = _find(self.contexts[k], here >> np.uint64(8))
            known = context >= 0
            entry = _find(self.entries[k], here)
            if known.any():
                at = left[known]
                mass = self.total[k][context[known]] - weight[at]
                escape = ESCAPE * (self.distinct[k][context[known]] - seen[at])
                times = np.where(entry[known] >= 0, self.times[k][entry[known]] - ESCAPE, escape)
                out[at] += np.log10(np.where(mass > 0, times, 1) / np.where(mass > 0, mass, 1))
                weight[at], seen[at] = self.ruled_out[k][context[known]], self.distinct[k][context[known]]
            left = left[entry < 0]
        out[left] -= np.log10(np.maximum(_ALPHABET - seen[left], 1))
        return out


class Frequent:
    """Log10 probabilities of the most frequent bytes with their contexts."""

    def __init__(self, numbers: np.ndarray, times: np.ndarray, contexts: np.ndarray, totals: np.ndarray) -> None:
        """From how often each was seen, and how often each of their contexts."""
        by_number, by_context = np.argsort(numbers), np.argsort(contexts)
        self.numbers, times = numbers[by_number].astype(np.uint64), times[by_number]
        context = _find(contexts[by_context].astype(np.uint64), self.numbers >> np.uint64(8))
        self.values = np.log10((times - ESCAPE) / totals[by_context][context]) if len(times) else np.empty(0)
        rare_first = np.argsort(times)
        slots = self._slot(self.numbers[rare_first])
        self.slot_number = np.full(1 << _SLOT_BITS, (1 << 64) - 1, np.uint64)
        self.slot_value = np.zeros(1 << _SLOT_BITS, np.float64)
        self.slot_number[slots], self.slot_value[slots] = self.numbers[rare_first], self.values[rare_first]

    @staticmethod
    def _slot(numbers: np.ndarray) -> np.ndarray:
        return ((numbers * _SPREAD) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    def log10_probability(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Of each normalised text, the sum over its frequent bytes; and the others: text, number, how often."""
        numbers = codes(texts)
        slots = self._slot(numbers)
        value = self.slot_value[slots]
        other = np.flatnonzero(self.slot_number[slots] != numbers)
        place = _find(self.numbers, numbers[other])
        value[other] = np.where(place >= 0, self.values[place], 0) if len(self.values) else 0
        ends = np.cumsum([len(t) for t in texts])
        rare = other[place < 0]
        owner, left = np.searchsorted(ends, rare, side="right"), numbers[rare]
        order = np.lexsort((left, owner))
        owner, left = owner[order], left[order]
        first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (left[1:] != left[:-1]))[: len(left)])
        return np.add.reduceat(value, np.append(0, ends[:-1])), owner[first], left[first], np.diff(np.append(first, len(left)))


def _groups(texts: pa.Array) -> Iterator[list[bytes]]:
    group, size = [], 0
    for value in texts:
        group.append(normalised(value.as_py()))
        size += len(group[-1])
        if size > GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From texts, how often each word (or end) and each byte with its context occurs."""

    def told(words: Counter, numbers: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        some = pa.nulls(len(numbers), pa.string())
        return pa.record_batch(
            [
                pa.concat_arrays([pa.array(list(words), pa.string()), some]),
                pa.concat_arrays([pa.nulls(len(words), pa.int64()), pa.array(numbers.view(np.int64))]),
                pa.concat_arrays([pa.array(list(words.values()), pa.int64()), pa.array(times)]),
            ],
            ["word", "gram", "n"],
        )

    words, numbers, times = Counter(), np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        for group in _groups(batch.column(0)):
            words.update([w.decode() for t in group for w in t.split()])
            words["\n"] += len(group)
            new, seen = np.unique(codes(group), return_counts=True)
            both, place = np.unique(np.concatenate([numbers, new]), return_inverse=True)
            times = np.bincount(place, np.concatenate([times, seen]), len(both)).astype(np.int64)
            numbers = both
            if len(words) + len(numbers) > HELD_COUNTS:
                yield told(words, numbers, times)
                words, numbers, times = Counter(), np.empty(0, np.uint64), np.empty(0, np.int64)
    yield told(words, numbers, times)


@dataclass
class Trained:
    """The counts of bytes with their contexts and of words in the training texts, and what is sent of them."""

    likely: Broadcast[Frequent]
    short: Broadcast[ByteModel]
    grams: DataFrame
    buckets: int
    frequent: Broadcast[dict[str, int]]
    words: DataFrame
    tokens: int
    distinct: int


def train(texts: DataFrame) -> Trained:
    """Count all rows of ``text`` (null: empty) and build the model from the counts."""
    spark = texts.sparkSession
    path = work_dir(spark, "word-counts")
    texts.select("text").mapInArrow(_count, "word string, gram bigint, n bigint").groupBy("word", "gram").agg(F.sum("n").alias("n")).write.parquet(path)
    counts = spark.read.parquet(path)
    words = counts.where("word is not null").select("word", "n")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = {r[0]: r[1] for r in words.where(F.col("n") * FREQUENT >= tokens).collect()}

    grams = counts.where("gram is not null").select("gram", "n")
    size, different = grams.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    def summed(number: Column) -> DataFrame:
        return grams.groupBy(number.alias("gram")).agg(F.sum("n").alias("n"))

    def collected(some: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        table = some.toArrow()
        return table["gram"].to_numpy(), table["n"].to_numpy()

    often = F.col("n") * SUPPORT >= size
    likely = Frequent(*collected(grams.where(often)), *collected(summed(F.shiftright("gram", 8)).where(often)))
    numbers, times = collected(summed(F.col("gram").bitwiseAND((1 << 8 * SHORT) - 1)))
    short = ByteModel(by_order(numbers.astype(np.uint64), times, range(SHORT)))
    buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), different // BUCKET_COUNTS)
    share = spark.sparkContext.broadcast
    return Trained(share(likely), share(short), grams, buckets, share(frequent), words, tokens, distinct)


def _rare_values(asked: DataFrame, trained: Trained) -> DataFrame:
    """(``gram``, ``value``): the log10 probability of each distinct ``gram``, from all counts."""
    short = trained.short

    def valued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From counts and asked numbers (without a count), sorted by bucket."""

        def told(parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
            numbers, times = (np.concatenate(c) for c in zip(*parts, strict=True))
            wanted = numbers[times == 0]
            if len(wanted):
                seen = times > 0
                model = ByteModel(by_order(numbers[seen], times[seen], range(SHORT, ORDER + 1)), short.value)
                yield pa.record_batch([pa.array(wanted.view(np.int64)), pa.array(model._by_escapes(wanted))], ["gram", "value"])

        held, bucket = [], None
        for batch in batches:
            buckets, numbers, times = (c.to_numpy() for c in batch.columns)
            cuts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))[: len(buckets)].tolist()
            for i, j in zip(cuts, [*cuts[1:], len(buckets)], strict=False):
                if held and buckets[i] != bucket:
                    yield from told(held)
                    held = []
                bucket = buckets[i]
                held.append((numbers[i:j].astype(np.uint64), times[i:j]))
        if held:
            yield from told(held)

    before = F.shiftright("gram", 8).bitwiseAND((1 << 8 * SHORT) - 1)
    rows = trained.grams.union(asked.select("gram", F.lit(0).cast("long")))
    dealt = rows.select(F.pmod(F.xxhash64(before), F.lit(trained.buckets)).alias("bucket"), "gram", "n")
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(valued, "gram bigint, value double")


def score(docs: DataFrame, trained: Trained) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): token counts, ``base_score`` and the model's ``score``.

    ``n_tokens`` counts words and one end, ``n_known`` those met in training. Both scores
    are log10 probabilities. Null and empty texts consist of their end alone. Rows are
    scored one by one, also where ids repeat or are null.
    """
    likely, frequent = trained.likely, trained.frequent
    spark = docs.sparkSession

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per text, and one for each of its words, and bytes with their contexts, that aren't frequent."""
        known = {word: (n, log10(n + 1)) for word, n in frequent.value.items()}
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            at = 0
            for group in _groups(batch.column(2)):
                out = []
                values, owner, grams, seen = likely.value.log10_probability(group)
                rare = {"row": pa.array(np.array(rows[at : at + len(group)], np.int64)[owner]), "gram": pa.array(grams.view(np.int64)), "times": pa.array(seen)}
                yield pa.record_batch([rare.get(name, pa.nulls(len(grams), kind)) for name, kind in zip(_NAMES, _KINDS, strict=True)], _NAMES)
                for place, (text, value) in enumerate(zip(group, values.tolist(), strict=True), at):
                    words = text.decode().split()
                    n_known, total, row = 0, 0.0, rows[place]
                    for word, times in Counter([*words, "\n"]).items():
                        if word in known:
                            n_known += times
                            total += times * known[word][1]
                        else:
                            out.append((row, None, word, None, times, 0, 0, 0.0, 0.0))
                    # No word has white space, so this key finds no count, and rows spread over all tasks.
                    out.append((row, ids[place], f"row {row}", None, 0, len(words) + 1, n_known, total, value))
                at += len(group)
                yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*out, strict=True), _KINDS, strict=True)], _NAMES)

    path = work_dir(spark, "scored-parts")
    docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), "text").mapInArrow(
        scored, "row bigint, doc_id bigint, word string, gram bigint, times bigint, n_tokens bigint, n_known bigint, counted double, score double"
    ).write.parquet(path)
    parts = spark.read.parquet(path)
    found = F.coalesce("n", F.lit(0))
    met = parts.where("gram is null").join(trained.words, "word", "left").select(
        "row",
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.when(found > 0, F.col("times")).otherwise(0)).alias("n_known"),
        (F.col("counted") + F.col("times") * F.log10(found + 1)).alias("counted"),
        "score",
    )
    rare = parts.where("gram is not null").select("row", "gram", "times")
    valued = rare.join(_rare_values(rare.select("gram").distinct(), trained), "gram").select("row", (F.col("times") * F.col("value")).alias("score"))
    sums = met.unionByName(valued, allowMissingColumns=True).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), *(F.sum(name).alias(name) for name in ("n_tokens", "n_known", "counted", "score"))
    )
    return sums.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(trained.tokens).cast("long").alias("train_tokens"),
        (F.col("counted") - F.col("n_tokens") * log10(trained.tokens + trained.distinct + 1)).alias("base_score"),
        "score",
    )


_NAMES = ["row", "doc_id", "word", "gram", "times", "n_tokens", "n_known", "counted", "score"]
_KINDS = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
