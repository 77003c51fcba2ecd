"""Text quality from a byte-level convolutional network, trained and applied with numpy.

A text's UTF-8 bytes are cut into chunks that overlap by a filter's width, so that every
window of the whole text is seen. Learned filters slide over each chunk two bytes at a
time, the strongest response of each filter is kept (max-pooling), and the mean of the
chunks' responses goes through a logistic output. Long texts thus weigh all their chunks.
Nothing but the text enters a score.

Training uses at most ``TRAINING_TEXTS`` labelled texts, spread evenly over hashes of their
ids; the weights (some 70 KB) are sent to the executors, where scoring needs no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_TEXTS = 4000
#: Eight, so that one 64-bit number holds a rounded response of each.
FILTERS = 8
WIDTH = 8
CHUNK = 256
EPOCHS = 8
BATCH = 64
LEARNING_RATE = 0.02
#: Texts are scored in groups of about so many bytes, which bounds memory for any text length mix.
GROUP_BYTES = 1 << 20
BAD_BELOW = 0.3


def chunked(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping chunks of all texts (bytes as rows), and the number of chunks of each text.

    A text's end is filled up with zero bytes; an empty text is one chunk of them.
    """
    counts = np.array([max(1, -(-len(t) // CHUNK)) for t in texts])
    flat = b"".join([t.ljust(int(n) * CHUNK, b"\0") for t, n in zip(texts, counts, strict=True)])
    rows = np.frombuffer(flat, np.uint8).reshape(-1, CHUNK)
    follows = np.zeros((len(rows), WIDTH), np.uint8)
    follows[:-1] = rows[1:, :WIDTH]
    follows[np.cumsum(counts) - 1] = 0  # a text's last chunk doesn't reach into the next text
    return np.concatenate([rows, follows], axis=1), counts


class Network:
    """Filter weights by offset, byte and filter, and the output layer."""

    def __init__(self, seed: int = 7) -> None:
        draw = np.random.default_rng(seed)
        self.filters = draw.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.shift = np.zeros(FILTERS, np.float32)
        self.out = draw.normal(0, 0.3, FILTERS).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def train(self, texts: list[bytes], good: np.ndarray, seed: int = 7) -> None:
        """Fit the weights to labelled texts by Adam on the logistic loss.

        Each chunk passes its gradient on to the window that a filter answered most.
        """
        order = np.random.default_rng(seed)
        weights = [self.filters, self.shift, self.out, self.bias]
        mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        for _ in range(EPOCHS):
            shuffled = order.permutation(len(texts))
            for start in range(0, len(texts), BATCH):
                step += 1
                pick = shuffled[start : start + BATCH]
                for w, g, m, s in zip(weights, self._gradients([texts[i] for i in pick], good[pick]), mean, square, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= LEARNING_RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)

    def _gradients(self, texts: list[bytes], good: np.ndarray) -> list[np.ndarray]:
        chunks, counts = chunked(texts)
        found = sum(self.filters[k][chunks[:, k : k + CHUNK : 2]] for k in range(WIDTH))
        place = found.argmax(axis=1)
        top = np.take_along_axis(found, place[:, None, :], 1)[:, 0] + self.shift
        means = _text_means(np.maximum(top, 0), counts)
        error = (self._probability(means) - good) / len(texts)
        back = np.repeat(error[:, None] * self.out / counts[:, None], counts, axis=0) * (top > 0)
        filters = np.zeros_like(self.filters)
        row, column = np.arange(len(chunks))[:, None], np.arange(FILTERS)[None, :]
        for k in range(WIDTH):
            np.add.at(filters[k], (chunks[row, 2 * place + k], column), back)
        return [filters, back.sum(axis=0), means.T @ error, error.sum(keepdims=True)]

    def _probability(self, means: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(means @ self.out + self.bias).astype(np.float64)))


def _text_means(kept: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(kept, np.append(0, np.cumsum(counts)[:-1])) / counts[:, None]


class Scorer:
    """A trained network, arranged to score many texts fast.

    Responses to each two bytes are rounded to 6 bits and those of all eight filters
    are packed into one 64-bit number, so that a sum of numbers adds all filters at once.
    """

    def __init__(self, network: Network) -> None:
        self.network = network
        pairs = [(network.filters[k][None] + network.filters[k + 1][:, None]).reshape(65536, FILTERS) for k in range(0, WIDTH, 2)]
        self.low = sum(p.min(axis=0) for p in pairs)
        self.unit = np.maximum(np.max([np.ptp(p, axis=0) for p in pairs], axis=0) / (256 // len(pairs) - 1), 1e-9)
        self.tables = [np.rint((p - p.min(axis=0)) / self.unit).astype(np.uint8).view("<u8").ravel() for p in pairs]

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of good quality of each text."""
        chunks, counts = chunked(texts)
        codes = chunks.view("<u2")
        steps = CHUNK // 2
        packed = self.tables[0].take(codes[:, :steps])
        for k, table in enumerate(self.tables[1:], 1):
            packed += table.take(codes[:, k : k + steps])
        found = packed.view(np.uint8)
        while found.shape[1] > FILTERS:  # halves against each other: the strongest of all steps
            half = found.shape[1] // 2
            found = np.maximum(found[:, :half], found[:, half:])
        top = found * self.unit + self.low + self.network.shift
        return self.network._probability(_text_means(np.maximum(top, 0), counts))


def train_network(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> Network:
    """Train on the texts of at most ``most`` labelled documents, chosen by a hash of their ids.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``good`` (1 or 0). Rows
    without id, text or label are left out. Without any row the weights stay random.
    """
    known = labels.where("doc_id is not null and good is not null").select("doc_id", F.col("good").cast("int").alias("good"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(most)
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.encode("text", "UTF-8"), "good").collect()
    rows.sort()  # the same weights however the tables are split
    network = Network()
    if rows:
        network.train([bytes(r[0]) for r in rows], np.array([r[1] for r in rows], np.float32))
    return network


def quality_score(text: Column, network: Network) -> Column:
    """A column with the probability (0 to 1) that ``text`` is of good quality.

    Null and empty texts count as one empty chunk and get a score as well.
    """
    scorer: list[Scorer] = []

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not scorer:
            scorer.append(Scorer(network))
        data = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
        ends = np.cumsum([len(t) + CHUNK for t in data]) // GROUP_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(data)]
        return pa.array(np.concatenate([np.empty(0), *(scorer[0].score(data[i:j]) for i, j in zip(cuts, cuts[1:]) if j > i)]))

    return score(text)
