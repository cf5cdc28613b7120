"""Exact top-k inner products over an impact-ordered index.

Vectors are dealt into blocks. A block keeps, for each dimension, its vectors in segments of equal
quantised impact. A query adds up segments by descending impact and stops when what is left can
no longer lift a vector past the k-th best; vectors that might still belong to the best are scored
exactly. Block results are merged by score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlens.llm.tables import materialize

SCALE = 1024
#: Vectors and queries that meet in one task. Each vector is sent once for every block of queries.
BLOCK, QUERIES = 8192, 8192
LEVELS = 16
#: Shares of all segments after which a query looks whether it can stop.
STOPS = (0.15, 0.3, 0.5, 0.75)


def quantised(vector: Column) -> Column:
    """floor(1024 x) of each component x as a double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))


class ImpactIndex:
    """Segments of a block of integer vectors (rows of ``vectors``)."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, n, dims = vectors, *vectors.shape
        self.low, high = vectors.min(0), vectors.max(0)
        self.width = np.maximum(1, -(-(high - self.low + 1) // LEVELS))
        level = (vectors - self.low) // self.width
        key = level + np.arange(dims) * LEVELS
        self.rows = np.argsort(key.T.reshape(-1), kind="stable") % n
        self.edges = np.searchsorted(np.sort(key.reshape(-1)), np.arange(dims * LEVELS + 1))
        self.top = level.max(0)

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that hold the ``k`` best scores for ``query``, ties included, and their scores."""
        n, dims = self.vectors.shape
        q = np.abs(query)[:, None]
        steps = np.arange(LEVELS)[None]
        # What a segment adds at least, counted from the worst end of its dimension, and the room
        # between the least and the most that one level holds.
        rank = np.where(query[:, None] >= 0, steps, self.top[:, None] - steps)
        gain = np.where(rank >= 0, q * rank * self.width[:, None], -1)
        room = int((q[:, 0] * 2 * self.width).sum())
        order = np.argsort(-gain, axis=None)
        order = order[gain.reshape(-1)[order] > 0]
        left = np.maximum(gain, 0)
        least, done = np.zeros(n), 0
        possible = np.arange(n)
        for share in STOPS:
            upto = int(len(order) * share)
            now, done = order[done:upto], upto
            size = self.edges[now + 1] - self.edges[now]
            at = np.repeat(self.edges[now] - np.cumsum(size) + size, size) + np.arange(size.sum())
            least += np.bincount(self.rows[at], np.repeat(gain.reshape(-1)[now], size), minlength=n)
            left.reshape(-1)[now] = 0
            bound = np.partition(least, n - k)[n - k] if n > k else 0
            possible = np.flatnonzero(least + left.max(1).sum() + room >= bound)
            if len(possible) <= max(4 * k, n // 16):
                break
        scores = self.vectors[possible] @ query
        if len(scores) > k:
            best = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            possible, scores = possible[best], scores[best]
        return possible, scores


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, id_: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: each query's ``k`` best other rows.

    Scores are inner products of the quantised vectors; ties go to the smaller id. Vectors that are
    null or have a null, NaN or infinite component take no part, nor do rows without an id. Only
    vectors of equal length have a score. A repeated row is another row: it can be a result of its
    twin and is a query of its own.
    """
    usable = F.col("v").isNotNull() & (F.size("v") > 0) & F.forall(
        "v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    rows = vectors.select(F.col(id_).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks"))
    rows = materialize(
        rows.where(usable & F.col("id").isNotNull())
        .select("id", quantised(F.col("v")).alias("v"), F.size("v").alias("length"), "asks", F.monotonically_increasing_id().alias("row")),
        "search-vectors",
    )
    total = rows.agg(F.count("*").alias("n"), F.count(F.when(F.col("asks"), 1)).alias("q")).first()
    blocks, parts = max(1, -(-total.n // BLOCK)), max(1, -(-total.q // QUERIES))
    # Every block of vectors meets every block of queries; both have a fixed size.
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    kept = rows.select("id", "v", "length", "row", F.pmod(F.xxhash64("row"), blocks).cast("int").alias("block"), every(parts).alias("part"))
    asked = rows.where("asks").select("id", "v", "length", "row", every(blocks).alias("block"), F.pmod(F.xxhash64("row"), parts).cast("int").alias("part"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [np.zeros(0, "i8")] * 4
        if left.num_rows and right.num_rows:
            dense = lambda t: np.array(t.column("v").combine_chunks().flatten(), "i8").reshape(t.num_rows, -1)
            ids, own = left.column("id").to_numpy(), left.column("row").to_numpy()
            index, found = ImpactIndex(dense(left)), []
            queries = zip(right.column("id").to_numpy(), right.column("row").to_numpy(), dense(right), strict=True)
            for i, row, query in queries:
                at, score = index.search(query, k + 1)  # one more, for the query's own row
                other = own[at] != row
                at, score = at[other], score[other]
                best = np.lexsort((ids[at], -score))[:k]
                found.append((np.full(len(best), row), np.full(len(best), i), ids[at[best]], score[best]))
            out = [np.concatenate(x) for x in zip(*found, strict=True)]
        return pa.table(dict(zip(("row", "query_id", "vec_id", "score"), map(pa.array, out), strict=True)))

    meet = ["block", "part", "length"]
    found = kept.groupBy(*meet).cogroup(asked.groupBy(*meet)).applyInArrow(
        search, "row bigint, query_id bigint, vec_id bigint, score bigint"
    )
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_vectors(spark, data_dir: str) -> DataFrame:
    """The ten best matches of each hundredth vector among all vectors."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_k(vectors, F.coalesce(F.col("vec_id") % 100 == 0, F.lit(False)))
