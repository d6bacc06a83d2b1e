"""Exact top-k search by inner product with multi-resolution segment bounds.

A vector is cut into segments. From the mean and deviation of each segment of
two vectors follows a lower bound of their distance and so, with their norms,
an upper bound of their inner product. Bounds are taken from few segments to
many; a query and a vector are compared in full only if their bound reaches the
query's threshold. The first thresholds come from a small sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smsguard.llm.texts import written
from smsguard.session import new_run_dir
from smsguard.sources.tables import read_table

SCALE = 1024
TOP = 10
QUERY_EVERY = 100
SEGMENTS = (4, 16)
# Queries searched in one pass over the table, and vectors compared at once.
QUERY_BLOCK = 4096
CHUNK = 1024
# Vectors, at any input size, from which the first thresholds are taken.
SAMPLE = 2000


def scaled_vectors(vectors: DataFrame, vec_id: str = "vec_id",
                   vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``v``, the floor of 1024 times each component.

    Rows whose id or vector is null, or whose vector is empty or has a null or
    non-finite component, are left out.
    """
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)
    return (vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("v"))
            .where(F.col("vec_id").isNotNull() & (F.size("v") > 0) & F.forall("v", finite))
            .select("vec_id", F.transform("v", lambda x: F.floor(x.cast("double") * SCALE)
                                          .cast("double")).alias("v")))


def segment_features(x: np.ndarray, count: int) -> np.ndarray:
    """Features whose inner products bound those of the vectors from above."""
    width = -(-x.shape[1] // count)
    parts = np.pad(x, ((0, 0), (0, width * count - x.shape[1]))).reshape(len(x), count, width)
    return np.concatenate([parts.mean(2), parts.std(2)], 1) * np.sqrt(width)


class Search:
    """The best vectors found so far for a block of queries of equal length.

    ``least`` has, for each query, a score that its last match surely reaches.
    """

    def __init__(self, ids: np.ndarray, queries: np.ndarray, top: int, least: np.ndarray):
        self.ids, self.queries, self.top, self.least = ids, queries, top, least.copy()
        self.features = [segment_features(queries, s) for s in SEGMENTS]
        self.best = [(np.zeros(0), np.zeros(0, "int64"))] * len(ids)
        self.compared = 0

    def survivors(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Query and vector numbers of the pairs that no bound rules out."""
        coarse, *finer = self.features
        bound = coarse @ segment_features(vectors, SEGMENTS[0]).T
        # The bounds are rounded, so they get a small allowance.
        slack = 1 + 1e-9 * np.abs(bound).max(initial=0)
        query, at = np.nonzero(bound + slack >= self.least[:, None])
        for count, features in zip(SEGMENTS[1:], finer):
            query, at = self.reaching(query, at, features, segment_features(vectors, count), slack)
        return query, at

    def reaching(self, query: np.ndarray, at: np.ndarray, left: np.ndarray, right: np.ndarray,
                 slack: float) -> tuple[np.ndarray, np.ndarray]:
        """The pairs whose product of rows reaches the query's least score."""
        keep = products(query, at, left, right) + slack >= self.least[query]
        return query[keep], at[keep]

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        query, at = self.survivors(vectors)
        own = self.ids[query] == ids[at]
        query, at = query[~own], at[~own]
        self.compared += len(query)
        scores = products(query, at, self.queries, vectors)
        hopeful = scores >= self.least[query]
        query, at, scores = query[hopeful], at[hopeful], scores[hopeful]
        edges = np.flatnonzero(np.r_[True, query[1:] != query[:-1], True]) if len(query) else [0]
        for a, b in zip(edges[:-1], edges[1:]):
            q = query[a]
            points = np.r_[self.best[q][0], scores[a:b]]
            names = np.r_[self.best[q][1], ids[at[a:b]]]
            order = np.lexsort((names, -points))[:self.top]
            self.best[q] = points[order], names[order]
            if len(order) == self.top:
                self.least[q] = max(self.least[q], points[order[-1]])


def products(query: np.ndarray, at: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of given pairs of rows; all at once if most pairs are asked for."""
    if 8 * len(query) > len(left) * len(right):
        return (left @ right.T)[query, at]
    out = np.empty(len(query))
    for start in range(0, len(query), 4096):
        part = slice(start, start + 4096)
        out[part] = np.einsum("ij,ij->i", left[query[part]], right[at[part]])
    return out


def first_thresholds(ids: np.ndarray, queries: np.ndarray, sample: list[tuple[int, list[float]]],
                     top: int) -> np.ndarray:
    """A score that ``top`` vectors of a sample reach, for each query."""
    near = [(i, v) for i, v in sample if len(v) == queries.shape[1]]
    if len(near) <= top:
        return np.full(len(ids), -np.inf)
    scores = queries @ np.array([v for _, v in near]).T
    scores[ids[:, None] == np.array([i for i, _ in near])] = -np.inf
    return np.partition(scores, -top, axis=1)[:, -top]


def search_block(vectors: DataFrame, queries: list[tuple[int, list[float]]], top: int,
                 sample: list[tuple[int, list[float]]]) -> DataFrame:
    """The best of each partition of ``vectors`` for one block of queries.

    Vectors of different length are not compared.
    """
    lengths = sorted({len(v) for _, v in queries})
    sides = [(n, np.array([i for i, v in queries if len(v) == n], "int64"),
              np.array([v for _, v in queries if len(v) == n])) for n in lengths]
    least = {n: first_thresholds(ids, matrix, sample, top) for n, ids, matrix in sides}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running = {n: Search(ids, matrix, top, least[n]) for n, ids, matrix in sides}
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                rows = batch.slice(start, CHUNK)
                ids, sizes = rows.column(0).to_numpy(), np.diff(rows.column(1).offsets.to_numpy())
                flat = rows.column(1).flatten().to_numpy()
                for n, state in running.items():
                    of_length = sizes == n
                    if of_length.any():
                        state.add(ids[of_length], flat[np.repeat(of_length, sizes)].reshape(-1, n))
        for state in running.values():
            counts = [len(p) for p, _ in state.best]
            yield pa.record_batch([
                pa.array(np.repeat(state.ids, counts)),
                pa.array(np.concatenate([n for _, n in state.best]).astype("int64")),
                pa.array(np.concatenate([p for p, _ in state.best]).astype("int64"))],
                names=["query_id", "vec_id", "score"])

    return vectors.mapInArrow(search, "query_id long, vec_id long, score long")


def top_matches(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` vectors with the highest inner product for every query.

    Both sides come from :func:`scaled_vectors`. Ties go to the smaller id. A
    query is not compared with rows of its own id; of queries that repeat an
    id, the smallest vector counts. Repeated vectors are all candidates.
    Queries are searched in blocks of bounded size, each in one pass.
    """
    spark = vectors.sparkSession
    asked = queries.groupBy("vec_id").agg(F.min("v").alias("v"))
    blocks = asked.count() // QUERY_BLOCK + 1
    asked = written(asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))),
                    "search-queries")
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id", "v").limit(SAMPLE).collect()
    sample = [(r.vec_id, r.v) for r in drawn]
    path = new_run_dir(spark, "search-parts")
    for block in range(blocks):
        held = [(r.vec_id, r.v) for r in asked.where(F.col("block") == block).collect()]
        search_block(vectors, held, top, sample).write.mode("append").parquet(path)
    parts = spark.read.schema("query_id long, vec_id long, score long").parquet(path)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (parts.withColumn("rank", place).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten closest embeddings of every hundredth one."""
    vectors = scaled_vectors(read_table(spark, root, "embeddings", "vec_id", "embedding"))
    return top_matches(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
