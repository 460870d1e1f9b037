"""Rates of documents that give a corpus the wanted share of each domain."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundingspark.llm.common import constant_array, words_of
from fundingspark.session import materialize

BUCKETS = 4096
_EVIDENCE_WORDS = 20


def _bucket(word: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")


def domain_model(labelled: DataFrame, domains: list[str], buckets: int = BUCKETS) -> tuple[list[float], list[list[float]]]:
    """Log shares of the domains, and for each domain the log share of each word bucket.

    ``labelled`` has ``text`` and ``domain``; rows of other domains do not count.
    """
    rows = labelled.where(F.col("domain").isin(domains))
    sizes = dict(rows.groupBy("domain").count().collect())
    words = rows.select("domain", F.explode(words_of(F.col("text"))).alias("word"))
    bucket = _bucket(F.col("word"), buckets)
    counts = {(d, b): n for d, b, n in words.groupBy("domain", bucket).count().collect()}
    prior = [math.log((sizes.get(d, 0) + 1) / (sum(sizes.values()) + len(domains))) for d in domains]
    shares = []
    for d in domains:
        row = [counts.get((d, b), 0) + 1 for b in range(buckets)]
        total = math.log(sum(row))
        shares.append([round(math.log(n) - total, 6) for n in row])
    return prior, shares


def _total(words: Column, values: Column, buckets: int) -> Column:
    return F.aggregate(words, F.lit(0.0), lambda total, w: total + F.get(values, _bucket(w, buckets)))


def domain_posteriors(documents: DataFrame, labelled: DataFrame, domains: list[str], buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_words`` and ``membership``, the probability of each domain in order.

    Naive Bayes over hashed words; a text counts as at most so many words of evidence that long
    texts keep a soft membership.  Texts without words have the shares of the labelled rows.
    """
    prior, shares = domain_model(labelled, domains, buckets)
    read = documents.select("doc_id", words_of(F.col("text")).alias("words"))
    n = F.size("words")
    sums = [F.lit(0.0)]
    for share in shares[1:]:
        odds = constant_array([round(a - b, 6) for a, b in zip(share, shares[0], strict=True)])
        sums.append(_total(F.col("words"), odds, buckets))
    weight = F.lit(1.0) / F.greatest(n / _EVIDENCE_WORDS, F.lit(1.0))
    scored = read.select(
        "doc_id",
        n.cast("long").alias("n_words"),
        F.array(*(F.lit(p) + weight * s for p, s in zip(prior, sums, strict=True))).alias("logs"),
    )
    powers = scored.withColumn(
        "powers", F.transform("logs", lambda x: F.exp(x - F.array_max("logs")))
    )
    total = F.aggregate("powers", F.lit(0.0), lambda a, x: a + x)
    return powers.select("doc_id", "n_words", F.transform("powers", lambda x: x / total).alias("membership"))


def fit_rates(members: DataFrame, shares: list[float], max_steps: int = 40, tolerance: float = 1e-6) -> Column:
    """The rate of each row of ``members``, as a column of its ``membership``.

    Rates r >= 0 minimise the squared distance between the expected words of each domain,
    sum(r * n_words * membership), and its target share of all words.  Projected gradient descent
    from r = 1: each step moves all rates against the gradient, scaled by the domains' Gram matrix,
    and sets negative ones to zero.  A step is one aggregate of a few sums over all rows, and is
    halved while it does not help; rates are a function of the steps so far and are never gathered.
    """
    k = len(shares)
    part = [F.get("membership", F.lit(i)) for i in range(k)]

    def rate(steps: list[np.ndarray]) -> Column:
        if not steps:
            return F.lit(1.0)
        flat = constant_array([float(x) for step in steps for x in step])
        move = lambda i: sum((part[j] * F.get(flat, i * k + j) for j in range(1, k)), part[0] * F.get(flat, i * k))
        return F.aggregate(
            F.sequence(F.lit(0), F.lit(len(steps) - 1)),
            F.lit(1.0),
            lambda r, i: F.greatest(r + move(i), F.lit(0.0)),
        )

    def state(steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        r, n = rate(steps), F.col("n_words")
        sums = [F.sum(r * n * p) for p in part]
        gram = [F.sum(F.when(r > 0, n * part[i] * part[j]).otherwise(0.0)) for i in range(k) for j in range(i, k)]
        row = [x or 0.0 for x in members.agg(*sums, *gram).first()]
        matrix = np.zeros((k, k))
        matrix[np.triu_indices(k)] = row[k:]
        return np.array(row[:k]), matrix + np.triu(matrix, 1).T

    steps: list[np.ndarray] = []
    totals, gram = state(steps)
    words = totals.sum()
    target = words * np.array(shares) / (sum(shares) or 1)
    size = 1.0
    for _ in range(max_steps):
        miss = target - totals
        if np.abs(miss).max(initial=0.0) <= tolerance * words:
            break
        step = size * np.linalg.pinv(gram, rcond=1e-9, hermitian=True) @ miss
        new_totals, new_gram = state([*steps, step])
        if np.linalg.norm(target - new_totals) < np.linalg.norm(miss):
            steps, totals, gram, size = [*steps, step], new_totals, new_gram, 1.0
        elif size < 1e-3:
            break
        else:
            size /= 4
    return rate(steps)


def mix_to_targets(documents: DataFrame, labelled: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """How often to use each document so that the domains reach their target shares of all words.

    ``labelled`` has ``text`` and ``domain``; ``targets`` has the wanted share of each domain.
    Returns ``doc_id``, ``n_words``, ``membership`` (a probability for each domain) and ``rate``,
    the expected number of uses.  A rate is 0 or more; documents without words have one too, which
    changes no total.  If the targets cannot be met, the rates come as near as they can.
    """
    domains = sorted(targets)
    members = materialize(domain_posteriors(documents, labelled, domains), "members")
    rates = fit_rates(members, [targets[d] for d in domains])
    named = F.map_from_arrays(F.array(*map(F.lit, domains)), F.col("membership"))
    return members.withColumn("rate", rates).select("doc_id", "n_words", named.alias("membership"), "rate")
