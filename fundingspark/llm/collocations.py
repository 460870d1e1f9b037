"""Phrases whose words occur together more often than their parts would make them.

Each shard of the corpus counts its phrases into weighted automata, one for each range of prefixes.
The automata of one range are united, their counts added up, and the parts of frequent phrases are
looked up in them.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundingspark.llm.count_automaton import COLUMNS, SCHEMA, at_least, between, count_phrases, counts_of
from fundingspark.llm.count_automaton import first_from, fold, in_order, unfold, union
from fundingspark.session import materialize

#: Words that a shard counts at once, and bytes of text for each range of prefixes.
SHARD_WORDS, RANGE_BYTES = 600_000, 4_000_000
#: Texts, and phrases of each, in the sample that sets the limits of the ranges.
SAMPLE_TEXTS, SAMPLE_PHRASES = 4000, 500

#: Signs and line ends that part phrases, all of which become full stops.
STOPS = b".,;:!?\n\v\f\r"
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + STOPS, bytes(range(97, 123)) + b"." * len(STOPS))


def collocations(
    documents: DataFrame, longest: int = 3, min_count: int = 10, top: int = 2000, covered: int = 50
) -> DataFrame:
    """The best ``top`` phrases of two to ``longest`` words for each language.

    ``documents`` has ``text`` and ``lang``; a missing language is ``und``.  A phrase with ``a``
    occurrences, ``min_count`` at least, is cut in two where ``1000000 a a / (l r)`` is least, with
    ``l`` and ``r`` the counts of its parts; this, rounded down, is its ``score``.  A phrase goes if
    one longer phrase around it has ``covered`` percent of its occurrences or more.  Returns
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.

    A to Z count as small letters; texts that are null or hold no word add nothing.  All texts are
    counted whole, repeated rows as often as they occur; samples only balance the ranges.
    """
    texts = documents.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).cast("binary").alias("lang"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"),
    )
    starts = _range_starts(texts, longest)
    ranged = f"range int, {SCHEMA}"
    shards = texts.mapInArrow(_counted_shards(starts, longest), ranged)
    united = materialize(shards.groupBy("range").applyInArrow(_united(longest, min_count), ranged), "phrase-counts")
    listed = united.mapInArrow(_listed(longest), "lang binary, words array<binary>, a long")
    counted = materialize(listed, "phrases")

    candidates = counted.where(F.size("words") > 1)
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.slice("words", F.lit(1), F.col("k")))
    cuts = cuts.withColumn("rest", F.slice("words", F.col("k") + 1, F.size("words")))
    parts = cuts.select("lang", F.explode(F.array("first", "rest")).alias("part")).distinct()
    parts = materialize(_count_parts(parts, united, starts, longest), "parts")
    named = lambda part, count: parts.select("lang", F.col("part").alias(part), F.col("count").alias(count))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    cuts = cuts.join(named("first", "l"), ["lang", "first"]).join(named("rest", "r"), ["lang", "rest"])
    cuts = cuts.withColumn("above", exact("a") * exact("a") * 1_000_000).withColumn("below", exact("l") * exact("r"))
    weakest = (
        cuts.select("lang", "words", "a", F.struct(F.expr("above div below").alias("score"), "k", "l", "r").alias("cut"))
        .groupBy("lang", "words")
        .agg(F.first("a").alias("a"), F.min("cut").alias("cut"))
    )

    lengths, at = F.sequence(F.lit(2), F.size("words") - 1), F.size("words") + 1
    inner = F.flatten(F.transform(lengths, lambda n: F.transform(F.sequence(F.lit(1), at - n), lambda i: F.slice("words", i, n))))
    around = (
        candidates.where(F.size("words") > 2)
        .select("lang", "a", F.explode(inner).alias("words"))
        .groupBy("lang", "words")
        .agg(F.max("a").alias("around"))
    )
    phrase = F.array_join(F.transform("words", lambda word: word.cast("string")), " ")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    n = counted.where(F.size("words") == 0).select("lang", F.col("a").alias("n"))
    return (
        weakest.join(around, ["lang", "words"], "left")
        .where(F.col("around").isNull() | (F.col("around") * 100 < F.col("a") * covered))
        .select("lang", phrase.alias("phrase"), "a", "cut.*")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .join(n, "lang")
        .select(F.col("lang").cast("string").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score")
    )


def _words(text: bytes) -> list[bytes]:
    """The words of a text in small letters, with a full stop between pieces."""
    return text.translate(_PLAIN).replace(b".", b" . ").split()


def _range_starts(texts: DataFrame, longest: int) -> list[tuple[bytes, ...]]:
    """Phrases at which ranges of about equal size begin, except for the first range."""
    total = texts.agg(F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("bytes")).first()
    ranges = -(-(total.bytes or 0) // RANGE_BYTES)
    if ranges < 2:
        return []

    def some_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrases = []
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                words = [word for word in _words(text) if word != b"."]
                for at in range(0, len(words), max(50, len(words) // SAMPLE_PHRASES)):
                    phrases.append([lang, *words[at : at + longest]])
            yield pa.RecordBatch.from_pydict({"phrase": pa.array(phrases, pa.list_(pa.binary()))})

    share = min(1.0, SAMPLE_TEXTS / total.rows)
    sample = texts.where(F.rand(7) < share).mapInArrow(some_phrases, "phrase array<binary>").toArrow()
    phrases = sorted(map(tuple, sample["phrase"].to_pylist()))
    return sorted({phrases[len(phrases) * i // ranges] for i in range(1, ranges)}) if phrases else []


def _stored(ranges: list[int], automata: list[dict]) -> pa.RecordBatch:
    columns = {name: pa.array([row[name] for row in automata], kind) for name, kind in COLUMNS.items()}
    return pa.RecordBatch.from_pydict({"range": pa.array(ranges, pa.int32())} | columns)


def _counted_shards(starts: list[tuple[bytes, ...]], longest: int) -> Callable:
    """Counts the phrases of texts, shard by shard, into an automaton for each range that has any."""

    def shard(words: list[bytes], langs: list[tuple[bytes, int]], n_starts: int) -> pa.RecordBatch:
        different, codes = in_order(pa.array([*words, b".", *(lang for lang, _ in langs)], pa.binary()))
        n = len(words)
        lang = np.repeat(codes[n + 1 :], [count for _, count in langs])
        levels = count_phrases(lang, codes[:n], codes[n], longest, n_starts)
        listed = different.to_pylist()
        limits = [[0] * len(levels), *(first_from(levels, listed, start) for start in starts)]
        limits.append([len(level.word) for level in levels])
        parts = {i: between(levels, *limits[i : i + 2]) for i in range(len(limits) - 1)}
        parts = {i: part for i, part in parts.items() if len(part[0].word)}
        return _stored(list(parts), [fold(part, different) for part in parts.values()])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, langs = [], []
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                new = _words(text.as_py())
                words += [*new, b"."]
                langs.append((lang.as_py(), len(new) + 1))
                if len(words) >= SHARD_WORDS:
                    yield from pieces(words, langs)
                    words, langs = [], []
        yield from pieces(words, langs)

    def pieces(words: list[bytes], langs: list[tuple[bytes, int]]) -> Iterator[pa.RecordBatch]:
        """Very long texts are counted in pieces that see on past their end for phrases begun in them."""
        ends = np.cumsum([count for _, count in langs])
        for start in range(0, len(words), SHARD_WORDS):
            end = min(start + SHARD_WORDS, len(words))
            seen = min(end + longest, len(words))
            own = [
                (lang, int(min(stop, seen) - max(stop - count, start)))
                for (lang, count), stop in zip(langs, ends)
                if stop > start and stop - count < seen
            ]
            yield shard(words[start:seen], own, end - start)

    return shards


def _automata(table: pa.Table, longest: int) -> tuple[pa.Array, list[list]]:
    """The phrases of stored automata over their common words."""
    columns = {name: table[name].combine_chunks() for name in COLUMNS}
    words, codes = in_order(columns["words"].flatten())
    offsets = columns["words"].offsets.to_numpy()
    many = []
    for i in range(len(table)):
        row = {name: columns[name][i].values.to_numpy() for name in COLUMNS if name != "words"}
        own = codes[offsets[i] - offsets[0] : offsets[i + 1] - offsets[0]]
        many.append([level._replace(word=own[level.word]) for level in unfold(row, longest + 1)])
    return words, many


def _united(longest: int, min_count: int) -> Callable:
    """Unites the automata of one range.  Rarer phrases go: no part is rarer than its phrase."""

    def unite(table: pa.Table) -> pa.Table:
        words, many = _automata(table, longest)
        levels = at_least(union(many, len(words)), min_count)
        return pa.Table.from_batches([_stored([table["range"][0].as_py()], [fold(levels, words)])])

    return unite


def _listed(longest: int) -> Callable:
    """Every counted phrase as a row; one without words has the words of its language as its count."""

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                words, (levels,) = _automata(pa.Table.from_batches([batch.slice(i, 1)]), longest)
                words, before = words.to_pylist(), [[]]
                for level in levels:
                    before = [[*before[parent], words[word]] for parent, word in zip(level.parent, level.word)]
                    counted = [(phrase, count) for phrase, count in zip(before, level.count.tolist()) if count]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "lang": pa.array([phrase[0] for phrase, _ in counted], pa.binary()),
                            "words": pa.array([phrase[1:] for phrase, _ in counted], pa.list_(pa.binary())),
                            "a": pa.array([count for _, count in counted], pa.int64()),
                        }
                    )

    return phrases


def _count_parts(parts: DataFrame, united: DataFrame, starts: list[tuple[bytes, ...]], longest: int) -> DataFrame:
    """The counts of phrases, each looked up in the automaton of its range."""

    def with_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrases = zip(batch["lang"].to_pylist(), batch["part"].to_pylist())
            ranges = [bisect_right(starts, (lang, *part)) for lang, part in phrases]
            yield batch.append_column("range", pa.array(ranges, pa.int32()))

    def look_up(wanted: pa.Table, counted: pa.Table) -> pa.Table:
        words, many = _automata(counted, longest)
        numbers = {word: number for number, word in enumerate(words.to_pylist())}
        phrases = np.full((len(wanted), longest + 1), -1)
        for row, (lang, part) in enumerate(zip(wanted["lang"].to_pylist(), wanted["part"].to_pylist())):
            phrases[row, : len(part) + 1] = [numbers.get(word, len(words)) for word in (lang, *part)]
        counts = sum((counts_of(levels, phrases, len(words)) for levels in many), np.zeros(len(wanted), dtype=np.int64))
        return wanted.select(["lang", "part"]).append_column("count", pa.array(counts))

    ranged = parts.mapInArrow(with_range, "lang binary, part array<binary>, range int").groupBy("range")
    return ranged.cogroup(united.groupBy("range")).applyInArrow(look_up, "lang binary, part array<binary>, count long")
