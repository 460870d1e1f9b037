"""Benchmark items that documents contain, with up to a few edits."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundingspark.llm.common import BROADCAST_LIMIT

_WORD = re.compile(r"[^\W_]+")
_GAP = re.compile(r"[\W_]+")
_MATCH = "array<struct<item_id: string, start: long, end: long, distance: int>>"
_MATCH_ARROW = pa.list_(
    pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("distance", pa.int32())])
)


def normalised(text: str) -> str:
    """Lower-case words with one space before, between and after them; empty without words."""
    words = _GAP.sub(" ", text.lower()).strip()
    return f" {words} " if words else ""


def edit_distances(pattern: str, text: str, anchored: bool = False) -> Iterator[int]:
    """For each end in ``text``, the distance of ``pattern`` to the nearest passage that ends there.

    Myers' bit-parallel recurrence over whole columns.  ``anchored`` passages begin at the start
    of ``text``.
    """
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    places: dict[str, int] = defaultdict(int)
    for i, char in enumerate(pattern):
        places[char] |= 1 << i
    plus, minus, distance = full, 0, len(pattern)
    for char in text:
        equal = places.get(char, 0)
        cross = (((equal & plus) + plus) ^ plus) | equal | minus
        up, down = (minus | ~(cross | plus)) & full, plus & cross
        distance += bool(up & last) - bool(down & last)
        up, down = ((up << 1) | anchored) & full, (down << 1) & full
        vertical = equal | minus
        plus, minus = (down | ~(vertical | up)) & full, up & vertical
        yield distance


class ItemMatcher:
    """Finds passages of a text within an edit budget of any of some items.

    The budget is one edit for every ``chars_per_edit`` normalised characters.  An item is cut
    into one piece more than its budget, so that any passage within it holds a piece unchanged.
    """

    def __init__(self, items: list[tuple[str, str]], chars_per_edit: int):
        self.items, pieces = [], defaultdict(list)
        for item_id, text in items:
            if pattern := normalised(text):
                budget = len(pattern) // chars_per_edit
                cuts = [len(pattern) * i // (budget + 1) for i in range(budget + 2)]
                for a, b in zip(cuts, cuts[1:], strict=False):
                    pieces[pattern[a:b]].append((len(self.items), b))
                self.items.append((item_id, pattern, budget))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        if pieces:
            self.automaton.make_automaton()

    def matches(self, text: str | None) -> list[dict]:
        """The non-overlapping passages of each item, in text order, with original positions."""
        if not self.items or not text or not (plain := normalised(text)):
            return []
        windows = defaultdict(list)
        for end, places in self.automaton.iter(plain):
            for item, offset in places:
                _, pattern, budget = self.items[item]
                start = end + 1 - offset - budget
                runs = windows[item]
                if runs and start <= runs[-1][1]:
                    runs[-1] = (min(start, runs[-1][0]), max(runs[-1][1], start + len(pattern) + 2 * budget))
                else:
                    runs.append((start, start + len(pattern) + 2 * budget))
        found = []
        for item, runs in windows.items():
            item_id, pattern, budget = self.items[item]
            for a, b in runs:
                for start, end, distance in _passages(pattern, budget, plain, max(a, 0), b):
                    found.append({"item_id": item_id, "start": start, "end": end, "distance": distance})
        if found:
            _to_original(found, text)
        return sorted(found, key=lambda m: (m["start"], m["end"], m["item_id"]))


def _passages(pattern: str, budget: int, text: str, start: int, end: int) -> Iterator[tuple[int, int, int]]:
    distances = list(edit_distances(pattern, text[start:end]))
    at = 0
    while at < len(distances):
        if distances[at] > budget:
            at += 1
            continue
        near = range(at, min(len(distances), at + 2 * budget + 1))
        best = min(near, key=distances.__getitem__)
        stop = start + best + 1
        backwards = text[max(start, stop - len(pattern) - budget) : stop][::-1]
        lengths = list(edit_distances(pattern[::-1], backwards, anchored=True))
        yield stop - 1 - lengths.index(min(lengths)), stop, distances[best]
        at = best + max(1, len(pattern) - budget)


def _to_original(found: list[dict], text: str) -> None:
    """Replace positions in the normalised text by those of the same words in ``text``."""
    spans, starts, at = [m.span() for m in _WORD.finditer(text)], [], 1
    for a, b in spans:
        starts.append(at)
        at += len(text[a:b].lower()) + 1
    for match in found:
        first = max(0, bisect_right(starts, match["start"] + 1) - 1)
        last = max(first, bisect_right(starts, match["end"] - 2) - 1)
        a, b = spans[first]
        match["start"] = min(b, a + max(0, match["start"] + 1 - starts[first]))
        a, b = spans[last]
        match["end"] = min(b, a + max(0, match["end"] - 1 - starts[last]))


def _item_blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks that fit the limit; most benchmarks are one block."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text").distinct()
    size = items.agg(F.sum(4 * F.length("text") + 64)).first()[0] or 0
    blocks = size // limit + 1
    for i in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).collect()]


def benchmark_matches(
    text: Column, benchmark: DataFrame, chars_per_edit: int = 16, limit: int = BROADCAST_LIMIT // 16
) -> Column:
    """All passages of a text column that copy a benchmark item, as an array of structs.

    ``benchmark`` has ``item_id`` and ``text``.  Case, punctuation and spacing do not count as
    edits.  Null texts and texts without words match nothing, on either side; an item shorter
    than ``chars_per_edit`` must occur unchanged.  Items go to the tasks in blocks of at most
    ``limit`` bytes; each further block costs one more look at the text.
    """
    parts = [_finder(benchmark.sparkSession, items, chars_per_edit)(text) for items in _item_blocks(benchmark, limit)]
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def _finder(spark: SparkSession, items: list[tuple[str, str]], chars_per_edit: int) -> Callable[[Column], Column]:
    sent, ready = spark.sparkContext.broadcast(items), []

    @F.arrow_udf(_MATCH)
    def find(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.append(ItemMatcher(sent.value, chars_per_edit))
        return pa.array([ready[0].matches(t.as_py()) for t in texts], _MATCH_ARROW)

    return find


def contaminations(documents: DataFrame, benchmark: DataFrame, chars_per_edit: int = 16) -> DataFrame:
    """One row for each passage of a document that copies a benchmark item.

    Returns ``doc_id``, ``item_id``, the passage's ``start`` and ``end`` in characters of the
    text, and its edit ``distance``.  Documents without such a passage have no row; repeated
    documents have their rows repeatedly.
    """
    found = documents.select("doc_id", F.explode(benchmark_matches(F.col("text"), benchmark, chars_per_edit)).alias("m"))
    kind = benchmark.schema["item_id"].dataType
    return found.select("doc_id", F.col("m.item_id").cast(kind).alias("item_id"), "m.start", "m.end", "m.distance")


def without_contaminated(documents: DataFrame, benchmark: DataFrame, chars_per_edit: int = 16) -> DataFrame:
    """The documents that copy no benchmark item, with all their columns."""
    return documents.where(F.size(benchmark_matches(F.col("text"), benchmark, chars_per_edit)) == 0)
