"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors at the median of a random projection, again and again; vectors near a split go
to both sides.  Vectors are compared by cosine within the leaves, so every link is verified.  A pair that
meets in several leaves counts in the first of them.  The splits are fitted on a bounded sample; every row is
then sent down every tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.vectors import is_finite, matrix
from ledgerlens.session import materialize

TREES = 8
LEAF_ROWS = 1_000  # what splitting aims at
BLOCK_ROWS = 2_000  # a larger leaf is compared block by block
SAMPLE_ROWS = 50_000
OVERLAP = 0.025  # how far beyond a split a vector of length 1 still goes to both sides


class ProjectionTree:
    """A tree of random splits, as arrays by node; node n has the children 2n + 1 and 2n + 2."""

    def __init__(self, sample: np.ndarray, depth: int, seed: int):
        random = np.random.default_rng(seed)
        nodes = 2**depth - 1
        self.depth = depth
        self.directions = random.standard_normal((nodes, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=1, keepdims=True)
        self.at = np.zeros(nodes)
        rows = {0: np.arange(len(sample))}
        for node in range(nodes):
            own = rows.pop(node)
            along = sample[own] @ self.directions[node]
            self.at[node] = np.median(along) if len(own) else 0.0
            rows[2 * node + 1], rows[2 * node + 2] = own[along <= self.at[node]], own[along > self.at[node]]

    def leaves(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the leaves they go to; a row can go to several."""
        row, node = np.arange(len(points)), np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            along = np.einsum("ij,ij->i", points[row], self.directions[node]) - self.at[node]
            low, high = along <= OVERLAP, along > -OVERLAP
            row, node = np.concatenate([row[low], row[high]]), np.concatenate([2 * node[low] + 1, 2 * node[high] + 2])
        return row, node


def _components(linked: np.ndarray) -> np.ndarray:
    """For every row of a symmetric matrix of links, the first row it can reach."""
    label = np.arange(len(linked))
    while True:
        new = np.minimum(label, np.where(linked, label, len(label)).min(axis=1, initial=len(label)))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """For every row: key, n_links, component_id and kept.

    n_links counts the other rows found with at least this cosine, component_id is the least key reachable by
    such links, and kept is true where that is the row's own key.  Vectors that are null, empty, zero or hold
    null or non-finite components link with nothing.  Equal vectors are compared once, for all their rows.
    """
    usable = is_finite(vector) & F.exists(F.coalesce(vector, F.array()), lambda x: x != 0)
    rows = materialize(vectors.select(F.col(key).alias("id"), F.when(usable, F.col(vector)).alias("v")), "vectors")
    classes = materialize(rows.where("v is not null").groupBy("v").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "classes")
    total = classes.count()
    if not total:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    share = min(1.0, SAMPLE_ROWS / total)
    sample = classes.where(F.pmod(F.xxhash64("v", F.lit(7)), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).select("v").toArrow()
    sample = matrix(sample.column("v")) if sample.num_rows else np.ones((1, len(classes.first().v)))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    depth = max(0, int(np.log2(max(1, min(total / LEAF_ROWS, len(sample) / 8)))))
    forest = [ProjectionTree(sample, depth, seed) for seed in range(TREES)]

    def places(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and leaves of all trees, by row; leaves are numbered across the forest."""
        found = [tree.leaves(points) for tree in forest]
        row = np.concatenate([r for r, _ in found])
        leaf = np.concatenate([n + (i << depth + 1) for i, (_, n) in enumerate(found)])
        order = np.lexsort((leaf, row))
        return row[order], leaf[order]

    def unit(batch: pa.RecordBatch) -> np.ndarray:
        points = matrix(batch.column("v"))
        points /= np.abs(points).max(axis=1, keepdims=True)
        return points / np.linalg.norm(points, axis=1, keepdims=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf, n = np.unique(places(unit(batch))[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(leaf), pa.array(n)], names=["leaf", "n"])

    # One small row for each leaf of the forest, whose size is fixed by the sample.
    sizes = classes.select("v").mapInArrow(count, "leaf long, n long").groupBy("leaf").agg(F.sum("n")).collect()
    blocks = np.ones(TREES << depth + 1, np.int64)
    for leaf, n in sizes:
        blocks[leaf] = -(-n // BLOCK_ROWS)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 2_000) for i in range(0, whole.num_rows, 2_000)):
                points = unit(batch)
                row, leaf = places(points)
                begins = np.searchsorted(row, np.arange(len(points) + 1))
                own = batch.column("salt").to_numpy()[row] % blocks[leaf]
                times = blocks[leaf]
                at = np.repeat(np.arange(len(row)), times)
                other = np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
                all_leaves = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(leaf))
                lists = pa.FixedSizeListArray.from_arrays(pa.array(points.ravel()), points.shape[1]).cast(pa.list_(pa.float64()))
                take = pa.array(row[at])
                columns = [leaf[at], np.minimum(own[at], other), np.maximum(own[at], other), own[at]]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), batch.column("first").take(take), batch.column("copies").take(take), lists.take(take), all_leaves.take(take)], names=["leaf", "one", "two", "own", "first", "copies", "v", "leaves"])

    def compare(group: pa.Table) -> pa.Table:
        points, copies, own = matrix(group.column("v")), group.column("copies").to_numpy(), group.column("own").to_numpy()
        linked = points @ points.T >= cosine
        if group.column("one")[0] != group.column("two")[0]:
            linked &= own[:, None] != own
        np.fill_diagonal(linked, False)
        some = np.flatnonzero(linked.any(axis=1))
        linked, first = linked[np.ix_(some, some)], group.column("first").take(pa.array(some))
        lists = group.column("leaves").combine_chunks().take(pa.array(some))
        lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
        leaf, row = lists.flatten().to_numpy(), np.repeat(np.arange(len(some)), np.diff(lists.offsets.to_numpy()))
        earlier, column = np.unique(leaf[(before := leaf < group.column("leaf")[0].as_py())], return_inverse=True)
        member = np.zeros((len(some), len(earlier)), np.float32)
        member[row[before], column] = 1
        root = _components(linked)
        new = linked & (member @ member.T == 0)
        return pa.table({"first": first, "root": first.take(pa.array(root)), "links": pa.array(new @ copies[some], pa.int64())})

    id_type = rows.schema["id"].dataType.simpleString()
    dealt = classes.withColumn("salt", F.xxhash64("v").bitwiseAND((1 << 62) - 1)).mapInArrow(deal, f"leaf long, one long, two long, own long, first {id_type}, copies long, v array<double>, leaves array<long>")
    found = materialize(dealt.groupBy("leaf", "one", "two").applyInArrow(compare, f"first {id_type}, root {id_type}, links long"), "found")
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "first", "root").withColumnRenamed("node", "first")
    classes = classes.join(links, "first", "left").join(groups, "first", "left")
    classes = materialize(classes.select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")), "classes")
    out = rows.join(classes, "v", "left").select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return out.withColumn("kept", F.col(key) == F.col("component_id"))
