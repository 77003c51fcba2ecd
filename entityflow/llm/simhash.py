"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Fingerprints: a bit is set if more than half of a text's shingle hashes (XXH64) have it.

Search: by the general pigeonhole principle, if ``m`` partitions of the 64 bits have
thresholds that add up to ``max_bits - m + 1``, two fingerprints within ``max_bits`` agree in
some partition up to its threshold. Correlated bits share a partition, so that they do
not weaken several at once, and dynamic programming chooses the thresholds (-1 leaves a
partition out) for the lowest estimated cost: keys written plus candidates compared. A
partition with threshold t gives one key for each way to mask t of its bits, so equal
keys mean at most t differences there. The larger the corpus, the more selective the
chosen keys; any choice finds all links.

Verification: the distinct fingerprints under one key are compared, and a spanning forest
of their links is kept instead of all pairs, so a group of near copies costs as many
links as it has members. Keys with more than ``BLOCK`` fingerprints are dealt out in
blocks and every two blocks are compared by a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb, inf

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entityflow.operators.components import component_roots
from entityflow.session import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
BITS = 64
BLOCK = 4096
#: Cost of comparing two fingerprints, as a share of the cost of writing and sorting a key.
PAIR_COST = 0.1


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of one text; a text without words has fingerprint zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[i:j], HASH_SEED) for i, j in zip(starts, ends[min(shingle, len(words)) - 1 :].tolist(), strict=False)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_in = bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_in > len(hashes), bitorder="little").tobytes(), "little")


def simhash(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """A column with the SimHash of ``text`` as a signed 64-bit number.

    Words are separated by ASCII white space, A-Z are lower-cased, repeats count. A text
    of fewer words is one shingle; null, empty and blank texts get zero.
    """

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return hashed(text)


def bit_agreement(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and a 64 x 64 matrix: how many have both bits set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False)).view(np.uint8)
            bits = np.unpackbits(values.reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            n += len(bits)
        places = np.flatnonzero(total)
        yield pa.record_batch([pa.array(np.append(places, -1)), pa.array(np.append(total.ravel()[places], n).astype(np.int64))], ["place", "n"])

    sums = prints.select("fingerprint").mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n")).collect()
    both = np.zeros(BITS * BITS)
    n = 0
    for place, value in sums:
        if place < 0:
            n = value
        else:
            both[place] = value
    return n, both.reshape(BITS, BITS)


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits out to ``parts`` partitions of even size, each bit beside those it correlates with."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    link = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(link, 0)
    left, groups = list(range(BITS)), []
    for k in range(parts, 0, -1):
        group = [left.pop(int(np.argmax(link[np.ix_(left, left)].sum(axis=1))))]
        while len(group) < len(left + group) // k:
            group.append(left.pop(int(np.argmax(link[np.ix_(left, group)].sum(axis=1)))))
        groups.append(sorted(group))
    return groups


def allocate(n: int, agree: np.ndarray, groups: list[list[int]], max_bits: int) -> tuple[float, list[int]]:
    """The cheapest thresholds of the partitions that add up to ``max_bits - len(groups) + 1``.

    ``agree`` holds, for each bit, the chance that two fingerprints have it alike. The
    candidates of a threshold are estimated as the pairs alike in all bits but the masked.
    """

    def cost(group: list[int], t: int) -> float:
        if t < 0:
            return 0.0
        # Elementary symmetric sum: all ways to mask t bits, each weighted by the chance that the rest agree.
        ways = [float(np.prod(agree[group]))] + [0.0] * t
        sums = [1.0] + [0.0] * t
        for bit in group:
            for k in range(t, 0, -1):
                sums[k] += sums[k - 1] / max(agree[bit], 1e-9)
        return n * comb(len(group), t) + PAIR_COST * n * n / 2 * ways[0] * sums[t]

    goal = max_bits - len(groups) + 1
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        step: dict[int, tuple[float, list[int]]] = {}
        for total, (spent, chosen) in best.items():
            for t in range(-1, min(max_bits, len(group)) + 1):
                found = (spent + cost(group, t), [*chosen, t])
                if found[0] < step.get(total + t, (inf,))[0]:
                    step[total + t] = found
        best = step
    return best[goal]


def plan_keys(n: int, both: np.ndarray, max_bits: int) -> list[int]:
    """The bits that each key of a fingerprint keeps, for the cheapest partitioning."""
    share = np.diag(both) / max(n, 1)
    agree = share**2 + (1 - share) ** 2
    options = []
    for parts in range(1, max_bits + 2):
        groups = group_bits(n, both, parts)
        options.append((*allocate(n, agree, groups, max_bits), groups))
    _, thresholds, groups = min(options, key=lambda option: option[0])
    return [
        sum(1 << bit for bit in set(group).difference(masked))
        for group, t in zip(groups, thresholds, strict=True)
        if t >= 0
        for masked in combinations(group, t)
    ]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _forest(values: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the values of one key as far as steps of ``max_bits`` do."""
    left = values
    while len(left):
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            at, reached = reached[0], reached[1:]
            near = np.bitwise_count(left ^ at) <= max_bits
            if near.any():
                found, left = left[near], left[~near]
                yield np.full(len(found), at), found
                reached = np.concatenate([reached, found])


def _linker(max_bits: int, most: float):
    """Compare the fingerprints under each key; rows come sorted by key.

    Gives links (a, b). A key with more than ``most`` fingerprints gives one row with the
    key as ``a`` and no ``b`` instead.
    """
    small = 16

    def links(keys: np.ndarray, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(np.append(starts, len(keys)))
        for at, size in zip(starts[sizes > small].tolist(), sizes[sizes > small].tolist(), strict=True):
            yield from _forest(prints[at : at + size], max_bits)
        few = np.repeat((sizes > 1) & (sizes <= small), sizes)
        keys, prints = keys[few], prints[few]
        for step in range(1, small):
            alike = np.flatnonzero(keys[step:] == keys[:-step])
            if not len(alike):
                break
            near = alike[np.bitwise_count(prints[alike] ^ prints[alike + step]) <= max_bits]
            yield prints[near], prints[near + step]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
            ends = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.view(np.int64))
            return pa.record_batch([pa.array(a.view(np.int64)), ends], ["a", "b"])

        def told(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
            found = [pair for pair in links(keys, prints) if len(pair[0])] if len(keys) else []
            if found:
                yield out(np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found]))

        keys, prints, busy = np.empty(0, np.uint64), np.empty(0, np.uint64), None
        for batch in batches:
            new = [np.ascontiguousarray(c.to_numpy(zero_copy_only=False)).view(np.uint64) for c in batch.columns[:2]]
            keys, prints = np.concatenate([keys, new[0]]), np.concatenate([prints, new[1]])
            if busy is not None:
                keys, prints = keys[keys != busy], prints[keys != busy]
            if not len(keys):
                continue
            last = int(np.searchsorted(keys == keys[-1], True))
            yield from told(keys[:last], prints[:last])
            keys, prints, busy = keys[last:], prints[last:], None
            if len(keys) > most:
                busy = keys[0]
                yield out(keys[:1], None)
                keys, prints = keys[:0], prints[:0]
        yield from told(keys, prints)

    return link


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links ``a``-``b`` that connect distinct fingerprints as all pairs within ``max_bits`` would.

    ``prints`` has distinct 64-bit numbers in ``fingerprint``.
    """
    masks = plan_keys(*bit_agreement(prints), max_bits)
    # The key's hash stands for it: a collision only adds candidates to compare.
    key = F.explode(F.array(*(F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(_signed(m)))) for k, m in enumerate(masks))))
    keyed = prints.select(key.alias("key"), "fingerprint")

    def compared(rows: DataFrame, most: float) -> DataFrame:
        return rows.repartition("key").sortWithinPartitions("key").mapInArrow(_linker(max_bits, most), "a bigint, b bigint")

    found = cut_lineage(compared(keyed, block))
    links, busy = found.where("b is not null"), found.where("b is null").select(F.col("a").alias("key"))
    if busy.isEmpty():
        return links
    members = keyed.join(busy, "key")
    blocks = members.groupBy("key").agg(F.ceil(F.count("*") / block).alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    dealt = members.join(blocks, "key").select("key", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return links.union(compared(dealt.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "fingerprint"), inf))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id reachable over links, itself included. Repeated
    rows come back as often as they are given; a row without doc_id gets the component of
    its fingerprint. No documents give no rows.
    """
    marked = cut_lineage(docs.select("doc_id", simhash(F.col("text"), shingle).alias("fingerprint")))
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = component_roots(near_links(prints.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    placed = prints.join(roots, "fingerprint", "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    firsts = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(placed.join(firsts, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")
