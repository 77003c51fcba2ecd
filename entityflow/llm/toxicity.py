"""Toxicity by a weighted finite-state grammar of clauses.

Words are read as tags: insult, threat, target, negation, report or other. Small
transducers each follow one thing in a clause (an insult; a threat that finds its target;
someone being addressed; a negation; reported speech) and weigh what the others see. They
are composed into a single automaton, which gives every clause a weight: "you are an idiot"
weighs more than "idiot", "not an idiot" and "he said: idiot" less.

Insults are learned from labelled texts: words, or beginnings of words, that toxic texts use
far more often. So is the curve from a text's clause weights and its length to a probability.
Only the text enters a score, and all of it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: At most so many labelled texts are read for training, chosen by a hash of their ids.
TRAINING_TEXTS = 6000
#: An insult is so many letters long, in so many toxic texts, and so many times as frequent there.
SHORTEST, SEEN_IN, MORE_FREQUENT = 4, 4, 20.0
#: The share of toxic texts that an insult is in at least.
SHARE = 0.01
#: Words further apart than this do not belong together.
REACH = 4

WORDS = {
    "target": "you your yours yourself they them du dich dir ihr euch sie tu te toi vous ils tú ti usted ustedes ellos",
    "negation": "not never no isn't aren't nicht nie kein keine pas jamais aucun nunca jamás ningún",
    "report": "said says called wrote quoted claimed sagte nannte schrieb zitierte dit disait appelé écrit dijo llamó escribió citó",
    "threat": "kill hurt stab shoot strangle töten umbringen erschießen erwürgen tuer poignarder étrangler matar apuñalar estrangular",
}
TAGS = {word: tag for tag, words in WORDS.items() for word in words.split()}

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE = re.compile(r"[.!?;\n]+")


@dataclass(frozen=True)
class Transducer:
    """``step(state, tag)`` gives the next state, what it found (added up) and how much that counts (multiplied)."""

    start: int
    step: Callable[[int, str], tuple[int, float, float]]


def _recently(tag: str, factor: float) -> Transducer:
    """Multiply what is found within reach behind a word tagged ``tag``."""
    return Transducer(0, lambda left, seen: (REACH if seen == tag else max(left - 1, 0), 0.0, factor if left else 1.0))


INSULT = Transducer(0, lambda state, tag: (0, float(tag == "insult"), 1.0))
#: A threat counts once its target follows.
THREAT = Transducer(0, lambda left, tag: (REACH if tag == "threat" else 0 if tag == "target" else max(left - 1, 0), float(left > 0 and tag == "target"), 1.0))
TARGET = _recently("target", 1.5)
NEGATION = _recently("negation", 0.25)
REPORT = Transducer(0, lambda told, tag: (int(told or tag == "report"), 0.0, 0.5 if told else 1.0))


def compose(*parts: Transducer) -> dict[tuple[int, str], tuple[int, float]]:
    """One automaton that runs all ``parts`` side by side: (state, tag) to (next state, weight); it starts in 0."""
    numbers = {tuple(p.start for p in parts): 0}
    table, waiting = {}, list(numbers)
    while waiting:
        states = waiting.pop()
        for tag in ("insult", "other", *WORDS):
            moved = [p.step(s, tag) for p, s in zip(parts, states, strict=True)]
            following = tuple(m[0] for m in moved)
            if following not in numbers:
                numbers[following] = len(numbers)
                waiting.append(following)
            table[numbers[states], tag] = numbers[following], sum(m[1] for m in moved) * math.prod(m[2] for m in moved)
    return table


@dataclass
class Grammar:
    """Insults (beginnings of words, with weights) and the curve of scores; compiled when first used."""

    insults: dict[str, float] = field(default_factory=dict)
    #: Of a text's weight, its weight per hundred words, and of every text.
    curve: tuple[float, float, float] = (1.0, 1.0, -3.0)

    def __post_init__(self) -> None:
        self.table = compose(INSULT, THREAT, TARGET, NEGATION, REPORT)
        starts = "|".join(map(re.escape, sorted(self.insults, key=len, reverse=True)))
        threats = "|".join(WORDS["threat"].split())
        self.insult = re.compile(starts or r"(?!)")
        self.core = re.compile(f"{starts}|{threats}" if starts else threats)

    def clause_weight(self, clause: str) -> float:
        """The weight of what the grammar matches in a lower-case clause."""
        state, total = 0, 0.0
        for word in _WORD.findall(clause):
            start = self.insult.match(word)
            state, weight = self.table[state, "insult" if start else TAGS.get(word, "other")]
            total += weight * (self.insults[start[0]] if start else 1.0)
        return total

    def features(self, text: str) -> tuple[float, float]:
        lower = text.lower()
        if not self.core.search(lower):
            return 0.0, 0.0
        total = sum(self.clause_weight(c) for c in _CLAUSE.split(lower) if self.core.search(c))
        return math.log1p(total), math.log1p(100 * total / (1 + text.count(" ")))

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        seen = np.array([self.features(t or "") for t in texts]).reshape(-1, 2)
        return 1 / (1 + np.exp(-(seen @ self.curve[:2] + self.curve[2])))


def _beginnings(words: Iterable[str], wanted: Callable[[str], bool] = bool) -> Counter[str]:
    return Counter(p for w in words for k in range(SHORTEST, len(w) + 1) if wanted(p := w[:k]))


def learn_insults(texts: list[str], toxic: list[bool]) -> dict[str, float]:
    """Beginnings of words that toxic texts use far more often, weighed by how much more (1 at most).

    Each text counts a word once. Of beginnings that contain each other, the one that tells most stays.
    """
    words = [set(_WORD.findall(t.lower())) for t in texts]
    seen_in: Counter[str] = Counter()
    for of_text, bad in zip(words, toxic, strict=True):
        if bad:
            seen_in.update(set(_beginnings(of_text)))
    least = max(SEEN_IN, SHARE * sum(toxic))
    counts = {True: Counter(), False: Counter()}
    for of_text, bad in zip(words, toxic, strict=True):
        counts[bad].update(_beginnings(of_text, lambda p: seen_in[p] >= least))
    sizes = {bad: 1 + sum(len(w) for w, b in zip(words, toxic, strict=True) if b == bad) for bad in counts}
    told = {}
    for start, n in counts[True].items():
        more = math.log((n + 0.5) / sizes[True]) - math.log((counts[False][start] + 0.5) / sizes[False])
        if more >= math.log(MORE_FREQUENT):
            told[start] = more
    chosen: dict[str, float] = {}
    for start in sorted(told, key=lambda s: (-told[s] * counts[True][s], -len(s), s)):
        if not any(start.startswith(c) or c.startswith(start) for c in chosen):
            chosen[start] = told[start]
    most = max(chosen.values(), default=1.0)
    return {start: more / most for start, more in chosen.items()}


def _fit(seen: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's method; a small penalty keeps weights finite."""
    x, weights = np.column_stack([seen, np.ones(len(seen))]), np.array(Grammar().curve)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - toxic) + 0.1 * weights
        weights = weights - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
    return tuple(weights.tolist())


def train_grammar(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> Grammar:
    """Learn insults and curve from the texts of at most ``most`` labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (1 or 0). Rows without id,
    text or label are left out; copies of a text count once. Without any row, only threats are known.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("boolean").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most)
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").distinct().collect()
    if not rows:
        return Grammar()
    rows.sort()  # the same grammar however the tables are split
    texts, toxic = [r.text for r in rows], [r.toxic for r in rows]
    grammar = Grammar(learn_insults(texts, toxic))
    grammar.curve = _fit(np.array([grammar.features(t) for t in texts]), np.array(toxic, float))
    return grammar


def toxicity_score(text: Column, grammar: Grammar) -> Column:
    """A column with the probability (0 to 1) that ``text`` is toxic; null and empty texts get the lowest."""
    insults, curve = grammar.insults, grammar.curve
    compiled: list[Grammar] = []

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not compiled:
            compiled.append(Grammar(insults, curve))
        return pa.array(compiled[0].score(t.as_py() for t in texts), pa.float64())

    return score(text)
