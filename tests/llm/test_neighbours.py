"""Nearest neighbours against a comparison with every vector."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundingspark.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, query_id int"


def plain(vectors, query, k):
    """The k best of all vectors for one of them, by inner product and then id."""
    scored = [(-float(np.dot(vectors[query], v)), i) for i, v in vectors.items() if i != query]
    return [i for _, i in sorted(scored)[:k]]


def answers(found):
    rows = sorted(found.collect(), key=lambda r: (r.query_id, r["rank"]))
    return {q: [r.vec_id for r in rows if r.query_id == q] for q in {r.query_id for r in rows}}


def test_ties_copies_and_unusable_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.integers(-3, 4, 6).astype(float) for i in range(300)}
    vectors |= {i: np.array([1.0, 2, 0, 0, 1, 3]) for i in range(300, 500)}
    vectors = {i: v for i, v in vectors.items() if v.any()}
    odd = [None, [], [0.0] * 6, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [9.0] * 5]
    rows = [(i, v.tolist(), 0) for i, v in vectors.items()] + [(1000 + i, v, 0) for i, v in enumerate(odd)]
    rows += [(None, [9.0] * 6, 0), rows[0], rows[0]]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, k=7)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    got = answers(found)
    assert set(got) == {i for i in vectors if i % 10 == 0}
    wanted = {q: plain(vectors, q, 7) for q in got}
    # Copies of one vector fill whole answers, which then are exact; others may miss a few.
    assert all(got[q] == wanted[q] for q in got if q >= 300)
    hits = sum(len(set(got[q]) & set(wanted[q])) for q in got)
    assert hits >= 0.9 * 7 * len(got)


@pytest.mark.parametrize("n", [0, 1, 5])
def test_few_vectors_give_all_candidates(spark, n):
    rows = [(i, [1.0, float(i)], 0) for i in range(n)]
    got = answers(nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.lit(True), k=20))
    assert got == ({q: sorted((i for i in range(n) if i != q), key=lambda i: (-i * q, i)) for q in range(n)} if n > 1 else {})


def test_recall_and_scores_on_stored_vectors(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet")
    vectors = {r.vec_id: np.array(r.embedding, dtype=float) for r in table.collect()}
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0)
    for r in found.collect():
        assert r.score == pytest.approx(float(np.dot(vectors[r.query_id], vectors[r.vec_id])), abs=1e-12)
    got = answers(found)
    hits = sum(len(set(got[q]) & set(plain(vectors, q, 20))) for q in got)
    assert len(got) == sum(i % 20 == 0 for i in vectors) and hits >= 0.9 * 20 * len(got)
