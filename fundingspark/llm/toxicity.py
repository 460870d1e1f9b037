"""Toxicity of texts, with disguised words restored first."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundingspark.llm.characters import ALPHABET, codes_of, gram_counts
from fundingspark.llm.common import broadcast_if_small
from fundingspark.session import materialize

#: Letters that digits and signs stand for in disguised words.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
#: Lengths of the word beginnings that count as features, for languages that inflect.
_STEMS = (4, 5, 6)
#: How much of a string, with runs of one character cut to two, is restored.  That is twelve letters or
#: more, while features are words and beginnings of at most six letters; the rest of a key adds nothing.
_READ = 24
#: Signs that join words, as in file names and addresses, and stand for no letter.
_JOINTS = re.compile(r"[-_./\\,:;=&?#*~%'\"<>\[\]{}]+")
#: Log probabilities of writing a letter as a lookalike, of repeating it, and of leaving it alone.
_SWAPPED, _REPEATED = -1.0, -0.7

_EDGES = ".,;:?\"'`~#*%&<>=/\\[]{})-_^…«»“”‘’¿¡"
_SPACED = re.compile(r"(?<!\w)(?:[^\W_]|[@$!|+])(?:(?:[ \t]|[.\-_*·]{1,2})(?:[^\W_]|[@$!|+])){2,}(?!\w)")
_GAPS = re.compile(r"[ \t.\-_*·]+")
_DOUBLED = re.compile(r"([^\W\d_])\1")
_RUN = re.compile(r"(.)\1+")
_LONG_RUN = re.compile(r"(.)\1{2,}")
#: Numbers and amounts, which stand for no word.
_NUMBER = re.compile(r"[$€£+(| ]*+\d[\d.,:/%| -]*+[$€£+!|( ]*+")
#: One letter for all characters that may stand for each other.
_SKELETON = str.maketrans({"l": "i"} | {sign: letters[0].replace("l", "i") for sign, letters in LOOKALIKES.items()})
_WORDS = re.compile(r"[^\W\d_]+")


class ToxicityModel(NamedTuple):
    """Toxic shares of words and word beginnings, the share without any, and letter statistics."""

    shares: dict[str, float]
    floor: float
    trigrams: np.ndarray


def restore(written: str, trigrams: np.ndarray) -> str:
    """The likeliest word behind a disguised one, by the Viterbi algorithm.

    The lattice has, for each character, itself if it is a letter and the letters it resembles; a
    repeated letter may also stand for no further one, and must from its third time on.  A space may
    part two words or stand for nothing.  Paths are
    weighed by the trigram model of characters and by how the writer is assumed to disguise.  Of
    equal paths the first in alphabetical order wins.
    """
    paths = {(0, 0, ""): (0.0, "", 0)}  # last two codes, last letter -> score, letters, times written
    for char in written:
        if char == " ":
            for (a, b, last), (score, letters, _) in list(paths.items()):
                if last:
                    gain = float(trigrams[(a * ALPHABET + b) * ALPHABET])
                    paths.setdefault((b, 0, ""), (score + gain, letters + " ", 0))
            continue
        choices = [(char, 0.0)] if char.isalpha() else [(c, _SWAPPED) for c in LOOKALIKES.get(char, "")]
        if not choices:
            continue
        ahead: dict[tuple, tuple] = {}
        for (a, b, last), (score, letters, times) in paths.items():
            for letter, cost in choices:
                options = []
                if letter == last:
                    options.append(((a, b, last), (score + cost + _REPEATED * (times < 2), letters, times + 1)))
                if letter != last or times < 2:
                    code = int(codes_of(letter)[0])
                    gain = float(trigrams[(a * ALPHABET + b) * ALPHABET + code])
                    options.append(((b, code, letter), (score + cost + gain, letters + letter, times + 1 if letter == last else 1)))
                for state, path in options:
                    old = ahead.get(state)
                    if old is None or (-path[0], path[1]) < (-old[0], old[1]):
                        ahead[state] = path
        paths = ahead
    ends = [(score + float(trigrams[(a * ALPHABET + b) * ALPHABET]), letters) for (a, b, _), (score, letters, _) in paths.items()]
    return min(ends, key=lambda e: (-e[0], e[1]))[1]


def _skeleton(written: str) -> str:
    """What a disguised word shares with every word it may stand for: runs and lookalikes made one."""
    return _RUN.sub(r"\1", "".join(filter(str.isalpha, written.translate(_SKELETON))))


def restorer(starts: set[str], trigrams: np.ndarray) -> Callable[[str], str]:
    """Restores disguised words, each different one once; empty for those that cannot begin so.

    A word that begins with one of ``starts`` has a skeleton that begins with the skeleton of this
    start, so no disguise of such a word is passed over.
    """
    skeletons = {_skeleton(start) for start in starts}
    lengths = {len(s) for s in skeletons}

    @lru_cache(1 << 16)
    def restored(written: str) -> str:
        whole = _skeleton(written)
        places = range(len(whole)) if " " in written else (0,)
        possible = any(whole[at : at + n] in skeletons for at in places for n in lengths)
        return restore(written, trigrams) if possible else ""

    return restored


def _plain_and_disguised(text: str) -> tuple[set[str], set[str]]:
    text = text.lower()
    plain, disguised = set(), {_GAPS.sub(" ", m[0]) for m in _SPACED.finditer(text)}
    for token in set(text.split()):
        word = token.strip(_EDGES)
        if word.isalpha():
            plain.add(word)
            if _DOUBLED.search(word):
                disguised.add(_LONG_RUN.sub(r"\1\1", word))
        elif word:
            plain.update(_WORDS.findall(word))
            for part in {word, *_JOINTS.split(word)}:
                if not part.isalpha() or _DOUBLED.search(part):
                    part = _LONG_RUN.sub(r"\1\1", part)
                    disguised.update((part, part.rstrip("!$|+@(")))
    return plain, {w if " " in w else w[:_READ] for w in disguised if w and not _NUMBER.fullmatch(w)}


def words_in(text: str | None, restored: Callable[[str], str] | None = None) -> set[str]:
    """The different lower-case words of a text, with those that disguised ones stand for."""
    plain, disguised = _plain_and_disguised(text or "")
    if restored:
        plain.update(word for written in disguised for word in restored(written).split())
    return plain


def features_of(words: set[str]) -> set[str]:
    """The words themselves, and their beginnings, which end in an asterisk."""
    found = set(words)
    for n in _STEMS:
        found.update([w[:n] + "*" for w in words if len(w) > n])
    return found


def _letter_model(counts: dict[int, int], words: dict[str, float]) -> np.ndarray:
    """Log probability of a character after two others, from all texts and the telling words."""

    def shares(table: np.ndarray) -> np.ndarray:
        table = table.reshape(-1, ALPHABET) + 0.01
        return table / table.sum(axis=1, keepdims=True)

    corpus, telling = np.zeros(ALPHABET**3), np.zeros(ALPHABET**3)
    corpus[list(counts)] = list(counts.values())
    for word in words:
        codes = codes_of(f"  {word[:-1]}" if word.endswith("*") else f"  {word} ")
        np.add.at(telling, (codes[:-2] * ALPHABET + codes[1:-1]) * ALPHABET + codes[2:], 1)
    return np.log((shares(corpus) + shares(telling)) / 2).ravel()


def _feature_counts(texts: DataFrame) -> DataFrame:
    """``feature``, ``toxic``, ``texts``: how many texts have a feature, and how many toxic ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, list[int]] = {}
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
                for feature in features_of(words_in(text.as_py())):
                    entry = counts.setdefault(feature, [0, 0])
                    entry[0] += toxic
                    entry[1] += 1
            columns = [list(counts), [c[0] for c in counts.values()], [c[1] for c in counts.values()]]
            kinds = [pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), names=["feature", "toxic", "texts"])

    parts = texts.mapInArrow(count, "feature string, toxic long, texts long")
    return parts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))


def train(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> ToxicityModel:
    """Learn which words mark toxic texts from the labelled documents given.

    At most ``max_rows`` labels are used, chosen by the hash of ``doc_id``.  A word or word beginning
    counts if it stands in two texts or more, over nine tenths of them toxic, and a likelihood-ratio test
    that allows for the number of features tried makes chance unlikely.  Copies of one text count
    once.  The character statistics cover all documents.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    texts = documents.select("doc_id", "text").join(broadcast_if_small(chosen, 48), "doc_id").select("text", "toxic")
    texts = texts.groupBy(F.xxhash64("text")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
    totals = chosen.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    rate = min(max(totals[1] / max(totals[0], 1), 1e-6), 0.5)
    counts = materialize(_feature_counts(texts).where("texts >= 2"), "features")
    other = F.col("texts") - F.col("toxic")
    term = lambda n, expected: F.when(n > 0, n * F.log(n / (F.col("texts") * expected))).otherwise(0.0)
    ratio = 2 * (term(F.col("toxic"), rate) + term(other, 1 - rate))
    tried = counts.count()
    found = (
        counts.withColumn("ratio", ratio).where((10 * F.col("toxic") > 9 * F.col("texts"))
            & (F.col("ratio") > 1.5 * math.log(max(tried, 2))))
        .collect()
    )
    shares = {r.feature: (r.toxic + rate) / (r.texts + 1) for r in found}
    letters = {r["gram"]: r["count"] for r in gram_counts(documents, 3).collect()}
    return ToxicityModel(shares, 1 / (totals[0] + 2), _letter_model(letters, shares))


def toxicity(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic; near zero for texts without telling words.

    Each different word counts once, with the highest share of itself and its beginnings, and the
    words count as independent signs of which one is enough.  Null and empty texts have none.
    """
    sent, ready = spark.sparkContext.broadcast(tuple(model)), []

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        shares, floor, trigrams = sent.value
        if not ready:
            starts = {feature[: _STEMS[0]].rstrip("*") for feature in shares}
            ready.extend((restorer(starts, trigrams), starts))
        restored, starts = ready
        shortest, scores = _STEMS[0], []
        for value in texts:
            clean = 1 - floor
            words = words_in(value.as_py(), restored)
            signs: dict[str, float] = {}
            for feature in features_of({w for w in words if w[:shortest] in starts}) & shares.keys():
                start = feature[:shortest]
                signs[start] = max(signs.get(start, 0.0), shares[feature])
            for share in signs.values():
                clean *= 1 - share
            scores.append(1 - clean)
        return pa.array(scores, pa.float64())

    return score(text)


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from training, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def score_toxicity(documents: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """The toxicity of every document, learned from the labels outside the held-out fold.

    Returns ``doc_id``, ``held_out``, ``score`` from 0 to 1, and ``predicted``, 1 from 0.5 on.
    """
    model = train(documents, labels.where(~is_held_out(F.col("doc_id"), folds)))
    scored = documents.select(
        "doc_id",
        is_held_out(F.col("doc_id"), folds).alias("held_out"),
        toxicity(documents.sparkSession, F.col("text"), model).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(documents: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The documents that score under the limit, with all their columns."""
    model = train(documents, labels)
    return documents.where(toxicity(documents.sparkSession, F.col("text"), model) < limit)
