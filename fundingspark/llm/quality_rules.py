"""Rules for worthwhile text: repetition and length, and likeness to trusted text."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundingspark.llm.common import SPACES, broadcast_if_small, constant_array, words_of

BUCKETS = 10_000
_REPEAT_WORDS = 8


def ngram_log_ratios(documents: DataFrame, trusted_ids: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """For each bucket of hashed words, the log of its share in trusted over its share in all text.

    As many buckets of pairs of adjacent words follow, with shares among all pairs, so that word
    order counts.

    All rows of ``documents`` are counted; those whose ``doc_id`` is in ``trusted_ids`` make up the
    trusted corpus.  Counts start at one, so that an unseen bucket is nearly neutral.  The result
    has one number for each of these buckets, however large the tables are.
    """
    ids = trusted_ids.where("doc_id is not null").select("doc_id").distinct().withColumn("trusted", F.lit(1))
    grams = (
        documents.select("doc_id", "text")
        .join(broadcast_if_small(ids, 40), "doc_id", "left")
        .select("trusted", _word_hashes(words_of(F.col("text"))).alias("words"))
        .select(
            "trusted",
            F.size("words").alias("n_words"),
            F.posexplode(F.concat("words", _joined_hashes(F.col("words"), 1))).alias("at", "gram"),
        )
    )
    bucket = F.pmod("gram", F.lit(buckets)).cast("int") + F.when(F.col("at") < F.col("n_words"), 0).otherwise(buckets)
    counts = {r[0]: r[1:] for r in grams.groupBy(bucket).agg(F.count("*"), F.count("trusted")).collect()}
    ratios = []
    for first in (0, buckets):
        seen = [counts.get(b, (0, 0)) for b in range(first, first + buckets)]
        raw, target = (sum(n[i] for n in seen) for i in (0, 1))
        scale = math.log((raw + buckets) / (target + buckets))
        ratios += [round(math.log((t + 1) / (r + 1)) + scale, 6) if target else 0.0 for r, t in seen]
    return ratios


def _word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _joined_hashes(hashes: Column, offset: int) -> Column:
    """Hashes over twice as many words: each combined with the one ``offset`` places on."""
    return F.zip_with(hashes, F.slice(hashes, offset + 1, F.size(hashes)), lambda a, b: F.xxhash64(a, b))


def _repeated_words(windows: Column, size: int) -> Column:
    """Words covered by windows whose hash occurs again; ``windows`` has a hash for each start."""
    sorted_ = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    hashes = F.transform(sorted_, lambda p: p.h)
    none = F.array(F.lit(None).cast("long"))
    before = F.concat(none, F.slice(hashes, 1, F.size(hashes) - 1))
    after = F.concat(F.slice(hashes, 2, F.size(hashes)), none)
    near = F.zip_with(before, after, lambda b, a: F.struct(b.alias("b"), a.alias("a")))
    starts = F.array_sort(
        F.filter(
            F.zip_with(sorted_, near, lambda p, n: F.when(p.h.eqNullSafe(n.b) | p.h.eqNullSafe(n.a), p.i)),
            lambda i: i.isNotNull(),
        )
    )
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last")),
        lambda s, i: F.struct((s.n + F.least(i - s["last"], F.lit(size))).alias("n"), i.alias("last")),
        lambda s: s.n,
    )
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered)


def judge_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    min_score: float = -0.15,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Rule figures and a verdict for every document.

    Returns ``doc_id``; ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, those
    of ``#*$%&|<>``; ``n_dup_lines``, non-blank lines equal to an earlier one; ``n_repeat_words``,
    the words in windows of eight that occur again in the text; ``score``; ``base_failed``, true
    for texts under ``min_words`` or with over ``max_repeat_percent`` per cent repeated words; and
    ``kept``, true if the rules hold and the score is at least ``min_score``.

    The score is the log-likelihood ratio of the text between the trusted and the raw corpus, both
    as multinomials over buckets of hashed words and of word pairs, divided by the number of words.  The same
    threshold holds for every document, without sampling.  Null and blank texts have no words,
    score 0 and fail; without trusted text every score is 0.
    """
    ratios = constant_array(ngram_log_ratios(documents, trusted_ids, buckets))
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{SPACES}]"))
    read = documents.select(
        "doc_id",
        words_of(F.col("text")).alias("words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    counted = read.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _word_hashes(F.col("words")).alias("windows"),
    )

    def plus_ratios(total: Column, first: int) -> Column:
        bucket = lambda h: F.pmod(h, F.lit(buckets)).cast("int") + first
        return F.aggregate("windows", total, lambda total, h: total + F.get(ratios, bucket(h)))

    counted = counted.withColumn("total", plus_ratios(F.lit(0.0), 0))
    for offset in (1, 2, 4):
        counted = counted.withColumn("windows", _joined_hashes(F.col("windows"), offset))
        if offset == 1:
            counted = counted.withColumn("total", plus_ratios(F.col("total"), buckets))
    whole = F.greatest(F.col("n_words").cast("int") - _REPEAT_WORDS + 1, F.lit(0))
    counted = counted.withColumn("windows", F.slice("windows", 1, whole))
    judged = counted.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        _repeated_words(F.col("windows"), _REPEAT_WORDS).cast("long").alias("n_repeat_words"),
        (F.col("total") / F.greatest("n_words", F.lit(1))).alias("score"),
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= min_score)
    )
