"""Nearest vectors by inner product: hashing that counts collisions in query-centred windows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.session import read_table


#: Rows that are verified for each wanted neighbour at least, which small blocks need.
VERIFIED_EACH = 60


@dataclass(frozen=True)
class Collisions:
    """Parameters of the search within a block of vectors.

    ``projections`` single random projections are sorted. A query's window on each starts at
    ``width`` on either side (in units of the largest length) and widens by ``growth``, until at least
    the share ``verified`` of the block fell into ``threshold`` of all windows.
    """

    projections: int = 32
    width: float = 0.95
    growth: float = 1.15
    threshold: float = 0.6
    verified: float = 0.5


class SortedProjections:
    """One sorted array per projection, over vectors brought to equal length by an additional component.

    At equal lengths the largest inner product is the smallest distance.
    """

    def __init__(self, vectors: np.ndarray, largest: float, how: Collisions, seed: int = 11):
        self.how, self.vectors = how, vectors
        self.axes = np.random.default_rng(seed).standard_normal((how.projections, vectors.shape[1] + 1))
        rest = np.sqrt(np.maximum(largest**2 - (vectors**2).sum(1), 0))
        values = (np.column_stack([vectors, rest]) @ self.axes.T).T / largest
        self.order = values.argsort(axis=1)
        # one ascending array of all projections: each is moved past the one before it
        self.moved = np.arange(how.projections) * 4 * np.abs(values).max(initial=1.0)
        self.values = (np.take_along_axis(values, self.order, 1) + self.moved[:, None]).ravel()
        self.order = self.order.ravel()
        self.room = np.empty_like(self.order)

    def candidates(self, query: np.ndarray, least: int) -> np.ndarray:
        """Rows that collide with the query in enough windows, at least ``least`` of them if there are as many."""
        n = len(self.vectors)
        centre = self.axes[:, :-1] @ (query / np.linalg.norm(query))
        first = np.arange(len(centre)) * n
        wanted = min(n, max(least, int(self.how.verified * n)))
        need = int(np.ceil(self.how.threshold * len(centre)))
        at = self.moved + np.clip(centre, -np.abs(self.moved[1] / 4), np.abs(self.moved[1] / 4))
        left = right = self.values.searchsorted(at)
        counts, width = np.zeros(n, np.int64), self.how.width
        while True:
            lower = np.maximum(self.values.searchsorted(at - width), first)
            upper = np.minimum(self.values.searchsorted(at + width), first + n)
            ends = np.stack([lower, left, right, upper], 1).tolist()
            new = [self.order[i:j] for a, b, c, d in ends for i, j in ((a, b), (c, d))]
            counts += np.bincount(np.concatenate(new, out=self.room[: sum(map(len, new))]), minlength=n)
            left, right = lower, upper
            found = np.flatnonzero(counts >= need)
            if len(found) >= wanted:
                return found
            width *= self.how.growth


def _search(k: int, how: Collisions):
    def matrix(table: pa.Table) -> np.ndarray:
        return table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if queries.num_rows and rows.num_rows:
            vectors, ids = matrix(rows), rows.column("vec_id").to_numpy()
            # vectors of unlike length hide each other's angles, so each range of lengths has its own index
            norms = np.sqrt((vectors**2).sum(1))
            ranges = np.array_split(norms.argsort(), min(12, 1 + int(np.log(norms.max() / norms.min()) / np.log(1.15))))
            indexes, room = [(part, SortedProjections(vectors[part], norms[part].max(), how)) for part in ranges if len(part)], np.empty_like(vectors)
            for query_id, query in zip(queries.column("vec_id").to_pylist(), matrix(queries)):
                near = np.concatenate([part[index.candidates(query, VERIFIED_EACH * k // len(indexes))] for part, index in indexes])
                near = near[ids[near] != query_id]
                scores = np.take(vectors, near, 0, out=room[: len(near)], mode="clip") @ query
                best = np.lexsort((ids[near], -scores))[:k]
                for column, values in zip(out, ([query_id] * len(best), ids[near][best].tolist(), scores[best].tolist())):
                    column += values
        return pa.table({"query_id": pa.array(out[0], pa.int64()), "vec_id": pa.array(out[1], pa.int64()), "score": pa.array(out[2], pa.float64())})

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, how: Collisions = Collisions(), block_rows: int = 16_384, block_queries: int = 1_024) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, embedding) nearest to each of ``queries`` by inner product, without the query's own id.

    Returns query_id, rank (from 1), vec_id and score, ties to the smaller id. Vectors and queries are
    dealt into blocks by hash, and each block of queries searches each block of vectors in a task of
    its own, so memory is bounded and no rows are left out. Null ids, and vectors that are null, empty,
    zero, or hold null or non-finite components, take no part. All others must have the same length.
    """
    finite = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(embedding, x -> x <> 0)"
    usable = lambda df: df.where("vec_id is not null").where(finite).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    rows, asked = usable(vectors), usable(queries)
    row_blocks, query_blocks = max(1, -(-rows.count() // block_rows)), max(1, -(-asked.count() // block_queries))
    block = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id(), F.lit(salt)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    # a row's own block is settled before the row is copied to the blocks of the other side
    left = asked.withColumn("q", block(query_blocks, 1)).select("vec_id", "vector", "q", every(row_blocks).alias("r"))
    right = rows.withColumn("r", block(row_blocks, 2)).select("vec_id", "vector", "r", every(query_blocks).alias("q"))
    found = left.groupBy("q", "r").cogroup(right.groupBy("q", "r")).applyInArrow(_search(k, how), "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings to every twentieth one."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
