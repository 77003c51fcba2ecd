"""Document fingerprints from spot signatures, compared by Jaccard similarity.

Wherever one of the common words (anchors) stands before a content word, that content word
and the next ones form a chain; the set of a text's chains is its fingerprint. Boilerplate
such as menus and lists has few common words and so hardly counts. So that texts with
hardly any anchors can be told from others as well, every set also has some of the pairs of
neighbouring words, chosen by their hashes alone. The rule is the same for texts of any
length, so a small edit never changes more than a few members of a set.

Sets are partitioned by their length, since sets whose lengths differ too much can't be
similar enough; the same bound spares comparisons of single pairs. ``matches`` looks up a
stated set of texts this way. Everything is made of built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "als auf das dem den der des die ein eine für im ist mit nicht und von zu "
    "avec dans de des du en est et la le les pas pour que qui sur un une "
    "al con del el los las no para por se su y"
).split()
CHAIN = 2
#: Pairs of neighbouring words count if their hash is among so many lowest of the text, or a multiple of ``PAIR_SHARE``.
LOWEST_PAIRS = 8
PAIR_SHARE = 16
SIMILAR = 0.8
_MARK = "\x01"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def spots(text: Column, chain: int = CHAIN) -> Column:
    """The sorted, distinct hashes of the text's chains and chosen pairs.

    A chain at the end of the text is shorter. Null and empty texts, and texts without any
    letter or digit, have none.
    """
    anchors = "|".join(sorted(set(ANCHORS)))
    spaced = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "), F.lit(" "))

    def content_words(all_words: Column) -> Column:
        """Words that aren't anchors; a run of anchors becomes a mark on the word behind it."""
        # The possessive ++ keeps the matcher from nesting once for each anchor of a long run.
        marked = F.regexp_replace(all_words, f" (?:(?:{anchors}) )++", f" {_MARK}")
        return F.filter(F.split(marked, " "), lambda word: (word != "") & (word != _MARK))

    def chains(words: Column) -> Column:
        def at(word: Column, k: Column) -> Column:
            joined = F.hash(*(F.ltrim(F.get(words, k + step), F.lit(_MARK)) for step in range(chain)))
            return F.when(word.startswith(_MARK), joined)

        return F.array_distinct(F.array_compact(F.transform(words, at)))

    def pairs(words: Column) -> Column:
        every = F.array_sort(F.array_distinct(F.transform(words, lambda word, k: F.hash(word, F.get(words, k + 1)))))
        return _let(every, lambda found: F.array_union(F.slice(found, 1, LOWEST_PAIRS), F.filter(found, lambda h: h % PAIR_SHARE == 0)))

    def chosen(all_words: Column) -> Column:
        single = F.filter(F.split(all_words, " "), lambda word: word != "")
        return F.array_sort(F.array_union(_let(content_words(all_words), chains), _let(single, pairs)))

    return _let(spaced, chosen)


def fingerprint(found: Column) -> Column:
    """The spots as one string, eight hex digits each."""
    return F.array_join(F.transform(found, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "").alias("fingerprint")


def likeness(one: Column, other: Column, least: float = 0.0) -> Column:
    """Jaccard similarity (0 to 1) of two sets of spots; two empty sets are alike.

    Sets whose lengths alone rule out a similarity of ``least`` are not compared and give 0.
    """
    short, long = F.least(F.size(one), F.size(other)), F.greatest(F.size(one), F.size(other))
    shared = F.size(F.array_intersect(one, other))
    return F.when(long == 0, 1.0).when(short < long * least, 0.0).otherwise(shared / (short + long - shared))


def length_part(found: Column, least: float = SIMILAR) -> Column:
    """Partition of a set by its length: sets at least ``least`` similar lie in the same or in neighbouring parts."""
    return F.floor(F.log(F.greatest(F.size(found), F.lit(1))) / -log(least)).cast("int")


def matches(queries: DataFrame, docs: DataFrame, least: float = SIMILAR) -> DataFrame:
    """(``query_id``, ``doc_id``, ``likeness``) of the documents at least ``least`` similar to each query.

    Both frames have ``doc_id`` and ``text``; ``queries`` is a stated set, small beside ``docs``.
    A match shares a chain with its query among any ``n - ceil(least * n) + 1`` of the query's
    ``n``, so only so many are looked up, in the query's length part and its neighbours.
    Texts without chains match nothing.
    """
    asked = queries.select(F.col("doc_id").alias("query_id"), spots(F.col("text")).alias("asked")).where(F.size("asked") > 0)
    looked_up = F.slice("asked", 1, (F.size("asked") - F.ceil(F.size("asked") * least - 1e-9) + 1).cast("int"))
    part = length_part(F.col("asked"), least)
    probes = asked.select("query_id", "asked", F.explode(F.array(part - 1, part, part + 1)).alias("part"), looked_up.alias("spots")).withColumn("spot", F.explode("spots")).drop("spots")
    held = docs.select("doc_id", spots(F.col("text")).alias("found")).where(F.size("found") > 0)
    entries = held.select("doc_id", "found", length_part(F.col("found"), least).alias("part"), F.explode("found").alias("spot"))
    alike = probes.join(entries, ["part", "spot"]).select("query_id", "doc_id", likeness(F.col("asked"), F.col("found"), least).alias("likeness"))
    return alike.where(F.col("likeness") >= least).distinct()
