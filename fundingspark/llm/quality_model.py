"""Perplexity of documents under a word model of trusted text."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundingspark.llm.common import broadcast_if_small, labelled
from fundingspark.session import exchanges_removed, materialize, materialize_parts, new_work_dir
from fundingspark.sources.history import remove_folder

#: What stands before the first and after the last word of a text.
START, END = 2, 4
#: Grams are numbered by even hashes, so that an odd number can stand for a document among them.
_EVEN = np.uint64(2**64 - 2)
_TURN = 25
_CHUNK = 1 << 20
_FILTER_BITS = 28
#: Into how many parts the pairs of the model and the documents are cut, as both exchange more than they read.
_MODEL_PARTS, _PARTS = 4, 6


class _Numbers(dict):
    """The hash of each word, remembered for as many words as a chunk can hold."""

    def __missing__(self, word: str) -> int:
        if len(self) > _CHUNK:
            self.clear()
        self[word] = number = xxhash.xxh64_intdigest(word.encode("utf-8", "replace")) & ~1
        return number


def _words(text: str | None, numbers: _Numbers) -> np.ndarray:
    return np.array([START, *map(numbers.__getitem__, (text or "").split()), END], np.uint64)


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A number for each pair of neighbouring words, which depends on their order."""
    return (((first << np.uint64(_TURN)) | (first >> np.uint64(64 - _TURN))) ^ second) & _EVEN


def _pair_column() -> Column:
    """The same number from the columns ``first`` and ``second``."""
    turned = F.shiftleft("first", _TURN).bitwiseOR(F.shiftrightunsigned("first", 64 - _TURN))
    return turned.bitwiseXOR(F.col("second")).bitwiseAND(F.lit(-2))


def pair_counts(texts: DataFrame) -> DataFrame:
    """``first``, ``second`` and ``count`` of neighbouring words over whole texts.

    Each task adds up chunks of its own texts before the counts are spread by pair.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, held, size = _Numbers(), [], 0
        for batch in batches:
            for text in batch.column(0):
                held.append(_words(text.as_py(), numbers))
                size += len(held[-1])
                if size > _CHUNK:
                    yield _counted(held)
                    held, size = [], 0
        if held:
            yield _counted(held)

    parts = texts.select("text").mapInArrow(count, "first long, second long, count long")
    return parts.groupBy("first", "second").agg(F.sum("count").alias("count"))


def _counted(held: list[np.ndarray]) -> pa.RecordBatch:
    first, second = (np.concatenate([words[part] for words in held]) for part in (slice(None, -1), slice(1, None)))
    _, places, counts = np.unique(_pairs(first, second), return_index=True, return_counts=True)
    columns = [x.view(np.int64) for x in (first[places], second[places], counts)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["first", "second", "count"])


class WordModel(NamedTuple):
    """Interpolated modified Kneser-Ney shares of words after one another, as sums of weights.

    The log probability of a text is ``unknown`` for each word and the end, and the ``weight`` of
    every word and pair of neighbours in it that ``weights`` (``gram``, ``count``, ``weight``) has.
    """

    weights: DataFrame
    unknown: float


def _cut(counts: DataFrame) -> Column:
    """What modified Kneser-Ney takes off a count of 1, of 2, and of 3 or more."""
    few = dict(counts.where("count <= 4").groupBy("count").count().collect())
    n1, n2, n3, n4 = (few.get(i, 0) or 1 for i in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    cuts = [min(max(i - (i + 1) * y * b / a, 0.1), i - 0.1) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return F.when(F.col("count") == 1, cuts[0]).when(F.col("count") == 2, cuts[1]).otherwise(cuts[2])


def kneser_ney(trusted: DataFrame) -> WordModel | None:
    """The model of all ``text`` rows; None without any."""
    spark = trusted.sparkSession
    folder = new_work_dir(spark, "word-model")
    try:
        with exchanges_removed(spark):
            weights = _weights(trusted, folder)
            return weights and WordModel(materialize_parts(weights[0], "weights", new_work_dir(spark, "weights")), weights[1])
    finally:
        remove_folder(spark, folder)


def _weights(trusted: DataFrame, folder: str) -> tuple[list[DataFrame], float] | None:
    """The model in parts, read from intermediate tables in ``folder``."""
    pairs = materialize(pair_counts(trusted), "pairs", folder)
    words = materialize(
        pairs.groupBy(F.col("second").alias("word")).agg(F.count("*").alias("count"), F.sum("count").alias("seen")), "words", folder
    )
    rows = words.select("word", "seen", "count", _cut(words).alias("cut"))
    kinds, total, left = rows.agg(F.count("*"), F.sum("count"), F.sum("cut")).first()
    if not kinds:
        return None
    unknown = left / total / (kinds + 1)
    shares = rows.select("word", "seen", ((F.col("count") - F.col("cut")) / total + unknown).alias("share"))
    cut_pairs = pairs.withColumn("cut", _cut(pairs))
    contexts = cut_pairs.groupBy(F.col("first").alias("word")).agg(
        F.sum("count").alias("total"), (F.sum("cut") / F.sum("count")).alias("left")
    )
    known = materialize(shares.join(contexts, "word", "full"), "shares", folder)
    before = known.where("total is not null").select(F.col("word").alias("first"), "total", "left")
    after = known.where("share is not null").select(F.col("word").alias("second"), "share")
    ratio = (F.col("count") - F.col("cut")) / F.col("total") / F.col("left")
    found = cut_pairs.join(broadcast_if_small(before, 64), "first").select("first", "second", "count", ratio.alias("ratio"))
    found = found.join(broadcast_if_small(after, 64), "second")
    alone = F.coalesce(F.log(F.col("share") / unknown), F.lit(0.0)) + F.coalesce(F.log("left"), F.lit(0.0))
    weights = found.select(_pair_column().alias("gram"), "count", F.log1p(F.col("ratio") / F.col("share")).cast("float").alias("weight"))
    alone = known.select(F.col("word").alias("gram"), F.coalesce("seen", "total").alias("count"), alone.cast("float").alias("weight"))
    return [alone, *(weights.where(_in_part("second", part, _MODEL_PARTS)) for part in range(_MODEL_PARTS))], float(np.log(unknown))


def _in_part(key: str, part: int, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)) == part


class _Frequent(NamedTuple):
    """Weights that every task holds, and a bit for each gram that the model may have."""

    grams: np.ndarray
    weights: np.ndarray
    bits: np.ndarray

    def split(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The weight of each gram as far as it is held, and whether the model must be asked."""
        slots = grams >> np.uint64(64 - _FILTER_BITS)
        maybe = np.flatnonzero((self.bits[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1))
        weights, ask = np.zeros(len(grams)), np.zeros(len(grams), bool)
        if len(self.grams):
            places = np.minimum(np.searchsorted(self.grams, grams[maybe]), len(self.grams) - 1)
            held = self.grams[places] == grams[maybe]
            weights[maybe[held]] = self.weights[places[held]]
            maybe = maybe[~held]
        ask[maybe] = True
        return weights, ask


def _frequent(model: WordModel, share: float) -> _Frequent:
    total = model.weights.agg(F.sum("count")).first()[0]
    often = model.weights.where(F.col("count") > total * share).select("gram", "weight").toArrow()
    grams, weights = (often.column(i).to_numpy() for i in (0, 1))
    order = np.argsort(grams.view(np.uint64))
    slot = F.shiftrightunsigned("gram", 64 - _FILTER_BITS)
    one = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(gram, {64 - _FILTER_BITS}) & 63 as int))")
    filled = model.weights.groupBy(F.shiftright(slot, 6).alias("place")).agg(F.bit_or(one).alias("bits")).toArrow()
    bits = np.zeros(1 << (_FILTER_BITS - 6), np.uint64)
    bits[filled.column(0).to_numpy()] = filled.column(1).to_numpy().view(np.uint64)
    return _Frequent(grams.view(np.uint64)[order], weights[order], bits)


def perplexity(documents: DataFrame, model: WordModel, share: float = 1e-6) -> DataFrame:
    """``doc_id``, ``lang`` and the ``perplexity`` of each word of every document.

    Grams with more than ``share`` of all counts, which are at most ``1 / share``, are weighed
    where the text is read.  The others go to the shard of the model that has their range of
    numbers and come back as sums, packed for a few hundred documents at a time.  A filter of
    fixed size spares most grams that the model lacks; the larger the model, the less it spares,
    with the same results.  The documents go through in parts, so that the disk never holds the
    grams of all of them.
    """
    spark = documents.sparkSession
    with exchanges_removed(spark):
        sent = spark.sparkContext.broadcast(_frequent(model, share))
        size = max(model.weights.count() >> 18, documents.count() >> 12)
        shift = np.uint64(64 - max(size.bit_length(), 1))
        parts = (_scored(documents.where(_in_part("doc_id", part, _PARTS)), model, sent, shift) for part in range(_PARTS))
        return materialize_parts(parts, "perplexities", new_work_dir(spark, "perplexities"))


def _scored(documents: DataFrame, model: WordModel, sent: Broadcast[_Frequent], shift: np.uint64) -> DataFrame:
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, seed = _Numbers(), TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                yield _asked(batch.slice(start, 256), sent.value, numbers, shift, seed)
                seed += 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size > _CHUNK:
                yield _packed(held, shift)
                held, size = [], 0
        if size:
            yield _packed(held, shift)

    unknown = model.unknown

    def add_up(rows: pa.Table) -> pa.Table:
        return _perplexities(rows, unknown)

    kind = documents.schema["doc_id"].dataType.simpleString()
    own = f"doc_id array<{kind}>, lang array<string>, n array<long>, known array<double>"
    asked = documents.select("doc_id", "lang", "text", F.xxhash64("doc_id", "lang", "text")).mapInArrow(
        look_up, f"slot long, grams binary, chunk long, asked int, places binary, sizes binary, {own}"
    )
    weights = model.weights.select("gram", "weight").mapInArrow(pack, "slot long, grams binary, weights binary")
    met = asked.unionByName(weights, allowMissingColumns=True).repartition(F.shiftright("slot", 1)).sortWithinPartitions("slot")
    sums = met.mapInArrow(_answers, f"chunk long, asked int, places binary, sums binary, {own}")
    return sums.groupBy("chunk").applyInArrow(add_up, f"doc_id {kind}, lang string, perplexity double")


def _by_shard(grams: np.ndarray, shift: np.uint64) -> np.ndarray:
    """The order by shard, else as given; numbers of 16 bits are sorted in linear time."""
    return np.argsort((grams >> shift).astype(np.uint16 if shift >= 48 else np.uint64), kind="stable")


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where any of the sorted keys changes, the first place included."""
    return np.flatnonzero(np.concatenate([[True], np.any([key[1:] != key[:-1] for key in keys], axis=0)]))


def _binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The bytes of the values from each start to the next."""
    ends = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])


def _packed(held: list[pa.RecordBatch], shift: np.uint64) -> pa.RecordBatch:
    """A row with the grams and weights of each shard, at even slots."""
    grams = np.concatenate([batch.column(0).to_numpy() for batch in held]).view(np.uint64)
    weights = np.concatenate([batch.column(1).to_numpy() for batch in held])
    order = _by_shard(grams, shift)
    grams, weights = grams[order], weights[order]
    shards = grams >> shift
    starts = _starts(shards)
    columns = [pa.array((shards[starts] << np.uint64(1)).view(np.int64)), _binary(grams, starts), _binary(weights, starts)]
    return pa.RecordBatch.from_arrays(columns, names=["slot", "grams", "weights"])


def _asked(
    batch: pa.RecordBatch, frequent: _Frequent, numbers: _Numbers, shift: np.uint64, seed: int
) -> pa.RecordBatch:
    """A row for each shard that must be asked, at odd slots, with the grams document by document.

    The first row also has what is known of the documents.  An odd number, which no model has,
    stands for a chunk that asks nothing.
    """
    chunk = xxhash.xxh64_intdigest(batch.column(3).to_numpy().tobytes(), seed) | 1
    rows, grams, sizes, known = [np.zeros(1, np.int32)], [np.array([chunk], np.uint64)], [], []
    for row, text in enumerate(batch.column(2)):
        words = _words(text.as_py(), numbers)
        looked = np.concatenate([words, _pairs(words[:-1], words[1:])])
        weights, ask = frequent.split(looked)
        sizes.append(len(words) - 1)
        known.append(weights.sum())
        grams.append(looked[ask])
        rows.append(np.full(len(grams[-1]), row, np.int32))
    row, gram = np.concatenate(rows), np.concatenate(grams)
    order = _by_shard(gram, shift)
    row, gram = row[order], gram[order]
    shards = gram >> shift
    starts = _starts(shards, row)
    lists = _starts(shards[starts])
    n = len(lists)
    own = [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(known, pa.float64())]
    columns = {
        "slot": pa.array((shards[starts[lists]] << np.uint64(1) | np.uint64(1)).view(np.int64)),
        "grams": _binary(gram, starts[lists]),
        "chunk": pa.array(np.full(n, chunk, np.uint64).view(np.int64)),
        "asked": pa.array(np.full(n, n, np.int32)),
        "places": _binary(row[starts], lists),
        "sizes": _binary(np.diff(np.append(starts, len(gram))).astype(np.int32), lists),
    } | {name: _first_list(values, n) for name, values in zip(("doc_id", "lang", "n", "known"), own, strict=True)}
    return pa.RecordBatch.from_pydict(columns)


def _first_list(values: pa.Array, n: int) -> pa.Array:
    """``n`` lists, of which the first has all values and the others are null."""
    whole = pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    return pa.concat_arrays([whole, pa.nulls(n - 1, whole.type)])


def _joined(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weights of each document's grams in each shard, added up; a shard's model comes before its documents."""
    at, grams, weights = -1, np.empty(0, np.uint64), np.empty(0, np.float32)
    for batch in batches:
        slots = batch.column("slot").to_numpy()
        if not len(slots):
            continue
        starts = _starts(slots)
        for start, end in zip(starts, [*starts[1:], len(slots)], strict=True):
            part, slot = batch.slice(start, end - start), slots[start]
            numbers = _joined(part.column("grams"), np.uint64)
            if slot >> 1 != at:
                at, grams, weights = slot >> 1, grams[:0], weights[:0]
            if slot & 1 == 0:
                grams = np.concatenate([grams, numbers])
                weights = np.concatenate([weights, _joined(part.column("weights"), np.float32)])
                order = np.argsort(grams)
                grams, weights = grams[order], weights[order]
                continue
            found = np.zeros(len(numbers))
            if len(grams):
                places = np.minimum(np.searchsorted(grams, numbers), len(grams) - 1)
                found = np.where(grams[places] == numbers, weights[places], found)
            sizes = _joined(part.column("sizes"), np.int32)
            sums = np.add.reduceat(found, np.cumsum(sizes) - sizes)
            lengths = [len(places) // 4 for places in part.column("places").to_pylist()]
            names = ["chunk", "asked", "places", "sums", "doc_id", "lang", "n", "known"]
            columns = [_binary(sums, np.cumsum(lengths) - lengths) if c == "sums" else part.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(columns, names=names)


def _perplexities(rows: pa.Table, unknown: float) -> pa.Table:
    """The documents of one chunk, from the answers of all shards that it asked."""
    if rows.num_rows != rows["asked"][0].as_py():
        raise RuntimeError("the documents came in another order when a lost task ran again; write them to a table first")
    own = rows.filter(pc.is_valid(rows["n"]))
    doc_id, lang, n, known = (pc.list_flatten(own[name]) for name in ("doc_id", "lang", "n", "known"))
    sums = np.bincount(_joined(rows["places"], np.int32), _joined(rows["sums"], np.float64), len(n)) + known.to_numpy()
    return pa.table({"doc_id": doc_id, "lang": lang, "perplexity": np.exp(-sums / n.to_numpy() - unknown)})


def judge_perplexity(
    documents: DataFrame, labels: DataFrame, quantile: float = 0.99, slack: float = 1.1, min_trusted: int = 20
) -> DataFrame:
    """The perplexity of every document, and whether it is low enough for its language.

    Trusted text is that of all documents whose ``quality`` label is 1.  Four fifths of it, by
    ``doc_id``, train the model; the rest, which the model has not seen, sets the thresholds.
    Returns ``doc_id``, ``lang``, ``perplexity``, ``threshold`` and ``kept``.  The threshold is
    ``slack`` times the given quantile of the unseen trusted documents in the language, or of all
    of them for languages with fewer than ``min_trusted``, a null language included.  Null and
    empty texts have the perplexity of an end without words.  Without trusted text to train on,
    perplexities are null; without a threshold every document is kept.
    """
    unseen = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    model = kneser_ney(labelled(documents, labels, "quality", "text").where("quality = 1").where(~unseen))
    if model is None:
        measured = documents.select("doc_id", "lang", F.lit(None).cast("double").alias("perplexity"))
    else:
        measured = perplexity(documents, model)
    known = labelled(measured, labels, "quality", "lang", "perplexity").where("quality = 1").where(unseen)
    limit = (F.percentile_approx("perplexity", quantile, 10_000) * slack).alias("threshold")
    by_language = known.groupBy("lang").agg(limit, F.count("*").alias("n")).where(F.col("n") >= min_trusted)
    overall = known.agg(limit).first()[0]
    by_language = by_language.where("lang is not null").select("lang", "threshold")
    return (
        measured.join(broadcast_if_small(by_language, 64), "lang", "left")
        .withColumn("threshold", F.coalesce("threshold", F.lit(overall).cast("double")))
        .select(
            "doc_id", "lang", "perplexity", "threshold",
            F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)).alias("kept"),
        )
    )
