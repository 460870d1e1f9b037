"""Nearest neighbours by inner product, found in an inverted multi-index.

A vector is cut into two halves, each half is quantised by a codebook of its own, and every pair of
centroids is a cell of the index.  A query walks through the cells by summed distance until it has
met enough vectors, and only these are compared with it exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.window import Window

from fundingspark.session import materialize

#: Vectors for each cell that the codebooks aim at, and the most centroids for a half.
CELL_SIZE, MAX_CENTROIDS = 50, 1024
#: Vectors for each centroid in the sample that the codebooks are fitted on.
SAMPLE_PER_CENTROID = 64
#: Queries that the depth of the walk is tuned on, with the share of neighbours that it must reach.
TUNING_QUERIES, REACH = 128, 0.95
#: Vectors, or queries, that one task compares at once.
BLOCK_ROWS = 20_000


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, nearest first.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the rows to search for, and all
    rows are candidates for all others.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id, and a query with fewer candidates gets them all.

    Rows without an id take no part, nor do vectors that are null, zero or of another length than
    most, or that hold null or non-finite components.  Repeated rows count once; rows that share an
    id are no candidates for each other.  Equal vectors are one entry of the index with their
    ``k + 1`` smallest ids, which is all that any answer can hold, so a vector with very many copies
    costs no more than another.  The index covers every row; only codebooks and the depth of the
    walk are fitted on samples, whose sizes are the constants above.
    """
    rows = _usable(vectors, is_query)
    by_vector = Window.partitionBy("entry").orderBy("vec_id")
    entries = materialize(
        rows.withColumn("nth", F.dense_rank().over(by_vector))
        .where(F.col("nth") <= k + 1)
        .groupBy("entry")
        .agg(F.first("vector").alias("vector"), F.array_sort(F.collect_set("vec_id")).alias("ids")),
        "vectors",
    )
    queries = rows.where("is_query").select("vec_id", "entry").distinct()
    searched = queries.select("entry").distinct().join(entries, "entry").select("entry", "vector")
    size = entries.count()
    if size == 0:
        found = entries.selectExpr("entry AS query", "ids[0] AS vec_id", "0D AS score")
    else:
        found = _search(entries, materialize(searched, "queries"), size, k + 1)
    nearest = (
        found.withColumn("nth", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")))
        .where(F.col("nth") <= k + 1)
        .groupBy(F.col("query").alias("entry"))
        .agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("key"), "vec_id", "score"))).alias("found"))
    )
    others = F.slice(F.filter("found", lambda x: x.vec_id != F.col("query_id")), 1, k)
    return (
        queries.withColumnRenamed("vec_id", "query_id")
        .join(nearest, "entry")
        .select("query_id", F.posexplode(others).alias("at", "other"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "other.vec_id", "other.score")
    )


def _usable(vectors: DataFrame, is_query: Column) -> DataFrame:
    """The vectors that take part, with a digest that equal ones share."""
    vector = F.col("vector")
    kind = vectors.schema["embedding"].dataType.simpleString()
    usable = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (
        vectors.select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.col("embedding").cast(kind if kind == "array<float>" else "array<double>").alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("is_query"),
        )
        .where(F.col("vec_id").isNotNull() & vector.isNotNull())
        .where(usable & F.exists(vector, lambda x: x != 0))
    )
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    if length:
        rows = rows.where(F.size("vector") == length.n)
    return rows.withColumn("entry", F.md5(F.concat_ws(" ", vector.cast("array<string>"))))


class MultiIndex:
    """Codebooks for the halves of vectors, and how many vectors each pair of centroids holds.

    The nearest vector by inner product is also the nearest by distance once each half has one more
    component that brings all of them to one length, and queries have a zero there.
    """

    def __init__(self, sample: np.ndarray, centroids: int):
        self.cut = max(1, sample.shape[1] // 2)
        halves = self._halves(sample)
        self.reach = [(half**2).sum(1).max(initial=0.0) for half in halves]
        self.books = [_centroids(self._lengthened(half, i), centroids) for i, half in enumerate(halves)]
        self.sizes = np.zeros([len(book) for book in self.books], dtype=np.int64)

    def _halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, : self.cut], vectors[:, self.cut :]

    def _lengthened(self, half: np.ndarray, i: int) -> np.ndarray:
        return np.c_[half, np.sqrt(np.maximum(self.reach[i] - (half**2).sum(1), 0))]

    def codes(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The nearest centroid of each half."""
        halves = enumerate(self._halves(vectors))
        return [_distances(self._lengthened(half, i), self.books[i]).argmin(1) for i, half in halves]

    def walks(self, queries: np.ndarray) -> Iterator[Iterator[tuple[int, int, int]]]:
        """For each query its cells from near to far, with the number of vectors met so far."""
        halves = [np.c_[half, np.zeros(len(half))] for half in self._halves(queries)]
        for near in zip(*(_distances(half, book) for half, book in zip(halves, self.books)), strict=True):
            yield self._walk(*near)

    def _walk(self, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int, int]]:
        rows, columns = np.argsort(first), np.argsort(second)
        heap, met = [(first[rows[0]] + second[columns[0]], 0, 0)], 0
        while heap:
            _, i, j = heapq.heappop(heap)
            if size := int(self.sizes[rows[i], columns[j]]):
                met += size
                yield int(rows[i]), int(columns[j]), met
            if j + 1 < len(columns):
                heapq.heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(heap, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, less the squared length of each point."""
    return (centroids**2).sum(1) - 2 * points @ centroids.T


def _centroids(points: np.ndarray, count: int, passes: int = 12) -> np.ndarray:
    centroids = np.unique(points, axis=0)
    centroids = centroids[np.random.default_rng(0).permutation(len(centroids))[:count]]
    for _ in range(passes):
        nearest = _distances(points, centroids).argmin(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        held = np.bincount(nearest, minlength=len(centroids))[:, None]
        centroids = np.where(held > 0, sums / np.maximum(held, 1), centroids)
    return centroids


def _search(entries: DataFrame, queries: DataFrame, size: int, k: int) -> DataFrame:
    """The ``k`` nearest ids of each searched entry within each block of the index, or more."""
    centroids = min(MAX_CENTROIDS, max(1, round((size / CELL_SIZE) ** 0.5)))
    share = F.pmod(F.xxhash64("entry"), F.lit(size)) < centroids * SAMPLE_PER_CENTROID
    sample = entries.where(share).select("vector").toPandas()["vector"]
    if sample.empty:
        sample = entries.select("vector").limit(1).toPandas()["vector"]
    index = MultiIndex(_stacked(sample), centroids)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                batch["first"], batch["second"] = index.codes(_stacked(batch["vector"]))
                yield batch

    schema = StructType([*entries.schema, *(StructField(name, IntegerType()) for name in ("first", "second"))])
    indexed = materialize(entries.mapInPandas(encode, schema), "index")
    cells = indexed.groupBy("first", "second").count().toPandas()
    index.sizes[cells["first"], cells["second"]] = cells["count"]
    depth = max(k, _depth(indexed, queries, index, k))

    blocks = -(-index.sizes.sum(1) // BLOCK_ROWS)
    kind = queries.schema["vector"].dataType.simpleString()
    schema = f"query string, vector {kind}, first int, seconds array<int>"
    visits = materialize(queries.mapInPandas(_visits_of(index, depth), schema), "visits")
    visited = visits.groupBy("first").count().toPandas()
    query_blocks = np.ones(len(blocks), dtype=np.int64)
    query_blocks[visited["first"]] = -(-visited["count"] // BLOCK_ROWS)
    block_of = lambda key, counts: F.pmod(F.xxhash64(key), _of_centroid(counts)).cast("int")
    all_blocks = lambda counts: F.explode(F.sequence(F.lit(0), _of_centroid(counts).cast("int") - 1))
    left = indexed.withColumn("block", block_of("entry", blocks)).withColumn("part", all_blocks(query_blocks))
    right = visits.withColumn("part", block_of("query", query_blocks)).withColumn("block", all_blocks(blocks))
    keys = ["first", "block", "part"]
    compared = (
        left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_comparison(k), "query string, ids array<long>, score double")
    )
    return compared.select("query", F.explode("ids").alias("vec_id"), "score")


def _of_centroid(counts: np.ndarray) -> Column:
    """The count that belongs to the centroid in column ``first``, 1 at least."""
    listed = F.split(F.lit(",".join(str(max(1, int(n))) for n in counts)), ",").cast("array<long>")
    return F.get(listed, F.col("first"))


def _visits_of(index: MultiIndex, depth: int):
    """For each query and first centroid that it walks through, the second centroids there."""

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part, rows = batch.iloc[start : start + 1000], []
                for query, vector, walk in zip(part["entry"], part["vector"], index.walks(_stacked(part["vector"]))):
                    cells: dict[int, list[int]] = {}
                    for first, second, met in walk:
                        cells.setdefault(first, []).append(second)
                        if met >= depth:
                            break
                    rows += [(query, vector, first, seconds) for first, seconds in cells.items()]
                yield pd.DataFrame(rows, columns=["query", "vector", "first", "seconds"])

    return visits


def _stacked(column: pd.Series) -> np.ndarray:
    return np.stack(column).astype(np.float64)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64)


def _top(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` greatest scores of each row, with all that tie with the last."""
    if scores.shape[1] > k:
        last = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k, None]
        return np.nonzero((scores >= last - 1e-9 * np.abs(last)) & (scores > -np.inf))
    return np.nonzero(scores > -np.inf)


def _comparison(k: int):
    """Compares the queries of a block with the vectors of the cells that each of them visits."""

    def compare(entries: pa.Table, queries: pa.Table) -> pa.Table:
        entries = entries.sort_by("second")
        seconds, ids = entries["second"].to_numpy(), entries["ids"].combine_chunks()
        queried, query_ids, kept = queries["seconds"].combine_chunks(), queries["query"].combine_chunks(), []
        if len(entries) and len(queries):
            vectors, wanted = _matrix(entries["vector"]), _matrix(queries["vector"])
            cells, starts = np.unique(seconds, return_index=True)
            ends = np.append(starts[1:], len(seconds))
            least = ids.flatten().to_numpy()[ids.offsets.to_numpy()[:-1] - ids.offsets[0].as_py()]
            for at in range(0, len(queries), 256):
                some = wanted[at : at + 256]
                listed = queried.slice(at, 256)
                visitor = np.repeat(np.arange(len(some)), listed.value_lengths().to_numpy())
                visited = listed.flatten().to_numpy()
                scores = np.full((len(some), len(vectors)), -np.inf)
                for cell, start, end in zip(cells, starts, ends):
                    visitors = visitor[visited == cell]
                    scores[visitors, start:end] = some[visitors] @ vectors[start:end].T
                row, column = _top(scores, k)
                exact = (some[row] * vectors[column]).sum(1)
                order = np.lexsort((least[column], -exact, row))
                row, column, exact = row[order], column[order], exact[order]
                nth = np.arange(len(row)) - np.searchsorted(row, row)
                kept.append((row[nth < k] + at, column[nth < k], exact[nth < k]))
        row, column, exact = (np.concatenate(x) for x in zip(*kept)) if kept else (np.empty(0, int),) * 2 + (np.empty(0),)
        return pa.table({"query": query_ids.take(pa.array(row)), "ids": ids.take(pa.array(column)), "score": exact})

    return compare


def _depth(indexed: DataFrame, queries: DataFrame, index: MultiIndex, k: int) -> int:
    """How many vectors a walk must meet to reach the share ``REACH`` of true neighbours.

    A few queries are compared with all vectors; their walks tell when each neighbour's cell comes.
    """
    sample = queries.orderBy(F.xxhash64("entry"), "entry").limit(TUNING_QUERIES).toPandas()
    if sample.empty:
        return k
    wanted = _stacked(sample["vector"])

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                scores = wanted @ _stacked(batch["vector"]).T
                row, column = _top(scores, k)
                cells = batch.iloc[column]
                yield pd.DataFrame({"query": row, "score": scores[row, column], "first": cells["first"].to_numpy(), "second": cells["second"].to_numpy()})

    best = Window.partitionBy("query").orderBy(F.desc("score"), "first", "second")
    found = (
        indexed.select("vector", "first", "second")
        .mapInPandas(nearest, "query int, score double, first int, second int")
        .withColumn("nth", F.row_number().over(best))
        .where(F.col("nth") <= k)
        .toPandas()
    )
    cells = found.groupby("query")[["first", "second"]].apply(lambda x: list(zip(x["first"], x["second"]))).to_dict()
    needed = []
    for query, walk in enumerate(index.walks(wanted)):
        met = {(first, second): count for first, second, count in walk}
        needed += [met[cell] for cell in cells.get(query, [])]
    return int(np.quantile(needed, REACH, method="higher"))
