"""SentencePiece encoding and decoding with a table of distinct marked words.

SentencePiece marks white space with U+2581 and, in a vocabulary whose pieces carry that
mark only at their start, no piece reaches from one marked word into the next. The
segmentation of a text is then the concatenation of the segmentations of its marked
words. Each batch of texts is cut into marked words, every distinct one that is not yet
in the task's table is segmented once by the library, and the ids are joined back by
position. A table of more than ``TABLE_WORDS`` words is cut back to those met first, mostly
the frequent ones, so memory stays bounded on any vocabulary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MARK = "▁"
TABLE_WORDS = 100_000
GROUP_CHARS = 1_000_000
#: Words of more characters than this rarely repeat and do not stay in the table.
LONG_WORD = 64

_MARKED = re.compile(" +[^ ]*")


class PieceTable:
    """Segments texts through a table from marked words to piece ids."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        if any(MARK in piece.lstrip(MARK) for piece in pieces):
            raise ValueError("this vocabulary has pieces that reach across white space")
        if self.library.encode(" a ", out_type=str)[0] == MARK + "a" or self.library.encode("a", out_type=str)[0][0] != MARK:
            raise ValueError("this model trims or does not mark leading white space")
        self.end = self.library.eos_id()
        #: A mark with nothing behind it (white space at the end); the library drops an empty text.
        self.lone_mark = self.library.encode("a ")[len(self.library.encode("a")) :]
        #: One object for each id, shared by all words.
        self.numbers = list(range(len(pieces)))
        self.table: dict[str, tuple[int, ...]] = {}

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """Piece ids of each text, followed by the end id; a null text counts as empty."""
        cut = [_MARKED.findall(" " + t.replace(MARK, " ")) if t else [] for t in texts]
        table = self.table
        new = [w for w in set(chain.from_iterable(cut)) if w not in table]
        found = self.library.encode([w[1:] for w in new], num_threads=1)
        fresh = {w: tuple([self.numbers[i] for i in ids]) for w, ids in zip(new, found, strict=True)}
        if " " in fresh:
            fresh[" "] = tuple(self.lone_mark)
        table.update(fresh)
        out = [[*chain.from_iterable(map(table.__getitem__, marked)), self.end] for marked in cut]
        if len(table) > TABLE_WORDS:  # the first words met are the frequent ones
            self.table = {w: table[w] for w in islice(table, TABLE_WORDS // 2) if len(w) <= LONG_WORD}
        return out

    def decode(self, ids: list[list[int]]) -> list[str]:
        """The text of each id list; an empty list gives an empty text."""
        return self.library.decode(ids, num_threads=1) if ids else []


def groups(column: pa.Array) -> Iterator[list[str | None]]:
    """The texts of a batch in groups of about ``GROUP_CHARS``, which bounds memory."""
    group, size = [], 0
    for value in column:
        text = value.as_py()
        group.append(text)
        size += len(text or "")
        if size > GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


@lru_cache(maxsize=2)
def piece_table(model: bytes) -> PieceTable:
    return PieceTable(model)


def shared_model(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """The model file's bytes, sent to the executors once (a vocabulary file, some 0.5 MB)."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_pieces(text: Column, model_path: str) -> Column:
    """A column of piece ids (array of int) for ``text``, closed by the end id.

    Ids equal those of the sentencepiece library without sampling. Null and empty texts
    give the end id alone.
    """
    model = shared_model(SparkSession.active(), model_path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        parts = []
        for group in groups(texts):
            ids = piece_table(model.value).encode(group)
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            parts.append(pa.ListArray.from_arrays(ends, np.fromiter(chain.from_iterable(ids), np.int32, int(ends[-1]))))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode(text)


def decode_pieces(ids: Column, model_path: str) -> Column:
    """A column with the text that the sentencepiece library decodes from ``ids``."""
    model = shared_model(SparkSession.active(), model_path)

    @F.arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        ends, ids = batch.offsets.to_numpy(), batch.values.to_numpy()
        lists = (ids[i:j].tolist() for i, j in zip(ends, ends[1:]))
        return pa.array([piece_table(model.value).decode([one])[0] for one in lists], pa.string())

    return decode(ids)
