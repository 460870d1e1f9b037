"""Character n-grams over a small alphabet, so that tables of them have a fixed size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 0 white space, 1 digits, 2 signs, 3 to 28 the letters a to z, and the rest shared by all others.
ALPHABET = 48
SPACE, DIGIT, SIGN, LETTER, OTHER = 0, 1, 2, 3, 29
_TABLE_SIZE = 0x3000
_CHUNK = 1 << 22


def _table() -> np.ndarray:
    codes = np.full(_TABLE_SIZE, SIGN, np.int32)
    for point in range(_TABLE_SIZE):
        char = chr(point)
        if char.isspace():
            codes[point] = SPACE
        elif char.isdigit():
            codes[point] = DIGIT
        elif "a" <= char <= "z":
            codes[point] = LETTER + point - ord("a")
        elif char.isalpha():
            codes[point] = OTHER + point % (ALPHABET - OTHER)
    return codes


_CODES = _table()


def codes_of(text: str) -> np.ndarray:
    """The code of each character of a lower-cased text."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    known = points < _TABLE_SIZE
    return np.where(known, _CODES[np.where(known, points, 0)], OTHER + points % (ALPHABET - OTHER)).astype(np.int32)


def grams_of(text: str | None, order: int) -> np.ndarray:
    """The n-grams of a text as numbers, one for each character; a space precedes the text."""
    codes = codes_of(" " * (order - 1) + (text or "").lower())
    grams = codes[: len(codes) - order + 1].copy()
    for i in range(1, order):
        grams = grams * ALPHABET + codes[i : len(codes) - order + 1 + i]
    return grams


def gram_counts(texts: DataFrame, order: int) -> DataFrame:
    """``gram``, ``count`` over the whole ``text`` of all rows; each task adds up its own first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held, size = np.zeros(ALPHABET**order, np.int64), [], 0

        def add() -> None:
            if held:
                grams, counts = np.unique(np.concatenate(held), return_counts=True)
                total[grams] += counts
                held.clear()

        for batch in batches:
            for text in batch.column(0):
                held.append(grams_of(text.as_py(), order))
                size += len(held[-1])
                if size > _CHUNK:
                    add()
                    size = 0
        add()
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["gram", "count"])

    parts = texts.select("text").mapInArrow(count, "gram long, count long")
    return parts.groupBy("gram").agg(F.sum("count").alias("count"))
