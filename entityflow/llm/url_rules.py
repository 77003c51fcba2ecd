"""URL filters: given rules for hosts and paths, and rules mined from labelled URLs.

Spark's FP-growth finds combinations of URL tokens (words of host, path and query) that
often occur with unwanted pages. A combination becomes a blocking rule if it has enough
``SUPPORT`` among the labelled URLs and enough ``CONFIDENCE``, and if no smaller combination
within it is at least as sure. Tokens that only ever occur together count as one, so that a
long URL that many pages share does not yield every part of itself. The support also bounds the number of rules, whatever the
size of the corpus, so that an inverted index from token to rules fits every executor.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entityflow.session import cut_lineage

SUPPORT = 0.002
#: Fewer URLs than this are no evidence, however few are labelled.
LEAST_URLS = 10
CONFIDENCE = 0.5
#: Stands for "unwanted" among a URL's tokens; no token has white space.
_UNWANTED = "is unwanted"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class HostRule:
    """A verdict for a host with its subdomains, below a path."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def match_rules(host: Column, path: Column, rules: list[HostRule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    fits = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: (-len(r.name), r.name))
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def url_tokens(url: Column) -> Column:
    """The distinct lower-case words of a URL behind its scheme; numbers only tell that there is one."""
    rest = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"(?s)^.*?://", "")
    words = F.split(F.regexp_replace(rest, r"[0-9]+", "0"), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.filter(words, lambda word: word != ""))


def token_groups(rows: DataFrame, least: int) -> dict[str, frozenset[str]]:
    """Tokens that ``least`` of the rows (``row``, ``tokens``) have, those of exactly the same rows together under one of them.

    Few enough to collect: a row has few tokens, and each of these is in a set share of all rows.
    """
    token = rows.select(F.explode("tokens").alias("token"), F.xxhash64("row").cast("decimal(38,0)").alias("row"))
    seen = token.groupBy("token").agg(F.count("*").alias("n"), F.sum("row").alias("rows")).where(F.col("n") >= least)
    together = seen.groupBy("n", "rows").agg(F.collect_set("token").alias("tokens"))
    return {min(r.tokens): frozenset(r.tokens) for r in together.collect()}


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> dict[frozenset[str], float]:
    """Token combinations that block, with their confidence, from ``url`` and ``unwanted`` (1 or 0).

    Rows without url or label are left out; without unwanted rows there are no rules.
    """
    rows = labelled.where("url is not null and unwanted is not null")
    total, unwanted = rows.agg(F.count("*"), F.coalesce(F.sum("unwanted"), F.lit(0))).first()
    if not unwanted:
        return {}
    least = min(max(support, LEAST_URLS / total), 1.0)
    read = cut_lineage(rows.select(url_tokens(F.col("url")).alias("tokens"), "unwanted", F.monotonically_increasing_id().alias("row")))
    groups = token_groups(read, math.ceil(least * total))
    known = F.array_intersect("tokens", F.lit(sorted(groups))) if groups else F.array().cast("array<string>")
    items = F.when(F.col("unwanted") == 1, F.array_append(known, F.lit(_UNWANTED))).otherwise(known)
    model = FPGrowth(itemsCol="items", minSupport=least, minConfidence=confidence).fit(read.select(items.alias("items")))
    found = model.associationRules.where(F.col("consequent")[0] == _UNWANTED)
    rules = {frozenset().union(*(groups[t] for t in r[0])): r[1] for r in found.select("antecedent", "confidence").collect()}
    return {tokens: sure for tokens, sure in rules.items() if not any(other < tokens and rules[other] >= sure for other in rules)}


def mined_rule(url: Column, rules: dict[frozenset[str], float]) -> Column:
    """The surest mined rule whose tokens a URL has, as its sorted tokens; null if none matches."""
    ranked = sorted(rules, key=lambda tokens: (-rules[tokens], sorted(tokens)))
    index: dict[str, list[int]] = defaultdict(list)
    for number, tokens in enumerate(ranked):
        for token in tokens:
            index[token].append(number)
    sizes, names = [len(tokens) for tokens in ranked], [" ".join(sorted(tokens)) for tokens in ranked]

    def match(batch: pa.Array) -> pa.Array:
        out = []
        for tokens in batch.to_pylist():
            met = Counter(number for token in tokens for number in index.get(token, ()))
            out.append(min((number for number, n in met.items() if n == sizes[number]), default=None))
        return pa.array([None if number is None else names[number] for number in out], pa.string())

    return F.arrow_udf(match, "string")(url_tokens(url))


def judge_urls(pages: DataFrame, rules: list[HostRule], mined: dict[frozenset[str], float]) -> DataFrame:
    """Per row of ``pages`` (``page_id``, ``url``): ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule``.

    The longest fitting host rule decides; without one, a matching mined rule blocks and
    any other URL is allowed. Null and empty URLs are allowed.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), mined_rule(F.col("url"), mined).alias("mined_rule"))
    given = parts.withColumn("given", match_rules(F.col("host"), F.col("path"), rules))
    otherwise = F.when(F.col("mined_rule").isNotNull(), "block").otherwise("allow")
    return given.select("page_id", "host", "path", F.col("given.rule").alias("rule"), F.coalesce("given.verdict", otherwise).alias("verdict"), "mined_rule")
