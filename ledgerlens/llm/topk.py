"""Exact top-k search by inner product: ball-tree branch and bound in every shard.

Candidates are dealt over shards of bounded size, each under a ball tree.  No vector in a ball can score
above ``query . centre + |query| * radius``, so a search takes the nodes in the order of that bound and ends
where it falls below the query's current kth score.  Every query first searches one shard; the kth score it
finds there is shared with all the others, which return only what reaches it.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.vectors import is_finite, matrix
from ledgerlens.session import materialize

LEAF_ROWS = 64
GROUP_ROWS = 64
_NONE = -(2**62)


class BallTree:
    """A binary tree of balls over the rows of ``points``, split across their direction of widest spread."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.ids, self.points = ids, points
        self.centres, self.radii, self.parts = [], [], []
        if len(ids):
            self._add(np.arange(len(ids)))
            self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def _add(self, rows: np.ndarray) -> int:
        node, points = len(self.parts), self.points[rows]
        centre = points.mean(axis=0)
        away = np.linalg.norm(points - centre, axis=1)
        self.centres.append(centre)
        self.radii.append(away.max() * (1 + 1e-9))
        self.parts.append(rows)
        if len(rows) > LEAF_ROWS and away.max() > 0:
            one = points[away.argmax()]
            other = points[np.linalg.norm(points - one, axis=1).argmax()]
            order = np.argsort(points @ (other - one), kind="stable")
            self.parts[node] = tuple(self._add(rows[half]) for half in np.array_split(order, 2))
        return node

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The k best scores of every query and their ids, best first; ties go to smaller ids.

        Only scores of at least ``floor`` and ids other than the query's own count; free places hold _NONE.
        Similar queries go down the tree together.
        """
        scores, found = np.full((len(queries), k), _NONE, np.int64), np.full((len(queries), k), np.iinfo(np.int64).max)
        if not len(self.ids) or not len(queries):
            return scores, found
        norms, floor = np.linalg.norm(queries, axis=1), floor.copy()
        leaves = [i for i, p in enumerate(self.parts) if isinstance(p, np.ndarray)]
        home = (queries @ self.centres[leaves].T).argmax(axis=1)
        for group in np.array_split(np.argsort(home, kind="stable"), -(-len(queries) // GROUP_ROWS)):
            bound = queries[group] @ self.centres.T + norms[group, None] * self.radii
            bound += 1e-9 * np.abs(bound) + 1e-3  # for rounding; scores are whole numbers
            heap = [(-bound[:, 0].max(), 0)]
            while heap:
                _, node = heapq.heappop(heap)
                reach = bound[:, node] >= floor[group]
                if not reach.any():
                    continue
                if isinstance(self.parts[node], tuple):
                    for child in self.parts[node]:
                        if (open_ := bound[:, child] >= floor[group]).any():
                            heapq.heappush(heap, (-bound[open_, child].max(), child))
                    continue
                rows, at = self.parts[node], group[reach]
                new = np.rint(queries[at] @ self.points[rows].T).astype(np.int64)
                new[(self.ids[rows] == query_ids[at, None]) | (new < floor[at, None])] = _NONE
                at, new = at[better := (new > _NONE).any(axis=1)], new[better]
                new_ids = np.where(new > _NONE, self.ids[rows], np.iinfo(np.int64).max)
                new, new_ids = np.hstack([scores[at], new]), np.hstack([found[at], new_ids])
                best = np.lexsort((new_ids, -new), axis=1)[:, :k]
                scores[at], found[at] = np.take_along_axis(new, best, 1), np.take_along_axis(new_ids, best, 1)
                floor[at] = np.maximum(floor[at], scores[at, -1])
        return scores, found


def top_k(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding", scale: int = 256, shard_rows: int = 32_768) -> DataFrame:
    """The k best inner products of every query among all other rows: query_id, rank (from 1), key, score.

    A component x counts as floor(scale * x), so scores are whole and exact; ties go to the smaller key.
    Vectors that are null, empty or hold null or non-finite components take no part, and vectors are of one
    length.  Rows that share a key are one: the least vector stands for them.  A query with fewer than k other rows
    gets them all; an empty table gives no rows.  A scaled vector longer than 2**26 raises an error, because
    its scores would not be exact in double precision.
    """
    rows = vectors.where(is_finite(vector) & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), is_query.alias("is_query"), F.expr(f"transform(`{vector}`, x -> double(floor({scale} * double(x))))").alias("v"))
    rows = materialize(rows.groupBy("id").agg(F.min("v").alias("v"), F.max("is_query").alias("is_query")), "vectors")
    total, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = max(1, -(-total // shard_rows)), max(1, -(-asked // shard_rows))
    shard, block = F.pmod(F.xxhash64("id"), F.lit(shards)), F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(blocks))
    queries = rows.where("is_query").select(F.col("id").alias("query_id"), F.col("v").alias("query"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"query_id": [], "id": [], "score": []}
        if left.num_rows and right.num_rows:
            ids, asked = left.column("id").to_numpy(), right.column("query_id").to_numpy()
            points, wanted = matrix(left.column("v")), matrix(right.column("query"))
            if max(np.linalg.norm(points, axis=1).max(), np.linalg.norm(wanted, axis=1).max()) > 2**26:
                raise ValueError("a vector is too long for exact scores")
            scores, found = BallTree(ids, points).search(asked, wanted, k, right.column("floor").to_numpy())
            row, place = np.nonzero(scores > _NONE)
            out = {"query_id": asked[row], "id": found[row, place], "score": scores[row, place]}
        return pa.table({c: pa.array(x, pa.int64()) for c, x in out.items()})

    def search_all(candidates: DataFrame, queries: DataFrame) -> DataFrame:
        return candidates.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block")).applyInArrow(search, "query_id long, id long, score long")

    # First every query in the one shard that its own id falls into, then in all with the kth score of that search.
    here = search_all(rows.select("id", "v", shard.alias("shard"), F.lit(0).alias("block")), queries.select("query_id", "query", F.lit(_NONE).alias("floor"), F.pmod(F.xxhash64("query_id"), F.lit(shards)).alias("shard"), F.lit(0).alias("block")))
    floors = here.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("found"))
    queries = materialize(queries.join(floors, "query_id", "left").select("query_id", "query", F.coalesce("found", F.lit(_NONE)).alias("floor")), "queries")
    queries = queries.select("query_id", "query", "floor", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"))
    candidates = rows.select("id", "v", shard.alias("shard"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    found = search_all(candidates, queries)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
