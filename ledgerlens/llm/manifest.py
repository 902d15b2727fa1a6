"""A Merkle manifest of a table: one digest for all of it, and short proofs for single rows.

The leaves of each tree stand in order; every run of FAN nodes has the digest of their digests as parent, until one
node remains.  The roots of all trees are the leaves of one more tree, whose root stands for the whole table.

Nodes are stored by content, as records from a digest to its descendants PAGE_LEVELS levels below it, so that
equal parts of a table share their records.  A proof is found from the root: a request looks the digest up, follows the
digits of its leaf's rank and collects the nodes beside its way.  Requests for leaves of one page go down together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlens.llm.sharding import number_rows
from ledgerlens.session import materialize

FAN = 3
PAGE_LEVELS = 6
PAGE = FAN**PAGE_LEVELS
_WAY = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))


def row_digest(*columns: Column) -> Column:
    """The digest of a row's values: each as its UTF-8 length, a colon and its text, and a null as a hyphen."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in text)).cast("binary"), 256)


def _levels(nodes: Column) -> Column:
    """How many levels lie above this many nodes."""
    return F.size(F.filter(F.array(*(F.lit(FAN**i) for i in range(39))), lambda p: p < nodes))


def _pages(nodes: DataFrame) -> DataFrame:
    """Gather nodes (tree, place, nodes in their level, digest) in pages, and give each page's topmost digest."""
    page = F.floor(F.col("place") / PAGE)
    ordered = F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"]
    pages = nodes.groupBy("tree", page.alias("place")).agg(ordered.alias("below"), F.max("nodes").alias("nodes"))
    pages = pages.withColumn("levels", F.least(F.lit(PAGE_LEVELS), _levels(F.col("nodes"))))
    run = f"transform(sequence(0, (size(x) - 1) div {FAN}), i -> sha2(cast(array_join(slice(x, i * {FAN} + 1, {FAN}), '') as binary), 256))"
    top = F.expr(f"aggregate(array_repeat(0, levels), below, (x, _) -> {run})[0]")
    return pages.withColumns({"digest": top, "nodes": F.ceil(F.col("nodes") / PAGE)})


def merkle_records(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records (digest, levels, below) and roots (tree, digest, pages: how many records lie on the way to a leaf).

    ``leaves`` has tree, place (from 0, without gaps), nodes (the tree's number of leaves) and digest.
    """
    records, roots, height = [], [], 0
    while True:
        pages = materialize(_pages(leaves), "pages")
        height += 1
        records.append(pages.where("levels > 0").select("digest", "levels", "below"))
        roots.append(pages.where("nodes = 1").select("tree", "digest", F.when(F.col("levels") > 0, height).otherwise(0).alias("pages")))
        leaves = pages.where("nodes > 1").select("tree", "place", "nodes", "digest")
        if leaves.isEmpty():
            break
    for more in records[1:]:
        records[0] = records[0].union(more)
    for more in roots[1:]:
        roots[0] = roots[0].union(more)
    return materialize(records[0].dropDuplicates(["digest"]), "records"), roots[0]


def digest_of(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def ways(below: list[str], levels: int) -> Iterator[list[dict]]:
    """For each node of a page, what stands before and after it and its forebears, from the lowest level up."""
    rows = [below]
    for _ in range(levels - 1):
        rows.append([digest_of(rows[-1][i : i + FAN]) for i in range(0, len(rows[-1]), FAN)])
    for at in range(len(below)):
        way = []
        for row in rows[:levels]:
            first = at // FAN * FAN
            way.append({"before": "".join(row[first:at]), "after": "".join(row[at + 1 : first + FAN])})
            at //= FAN
        yield way


def _each(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch, one at a time, as pages are large."""
    return (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows))


def _descend(requests: DataFrame, records: DataFrame, until: int) -> DataFrame:
    """Follow requests (tree, place, digest, pages, way) down the records until ``until`` pages are left.

    ``place`` grows by a digit in each page; what a page adds to the way comes before what the pages above it gave.
    """
    schema = requests.schema

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in _each(batch):
                rows = [
                    {"tree": r["tree"], "place": r["place"] * PAGE + i, "digest": r["below"][i], "pages": r["pages"] - 1, "way": way + r["way"]}
                    for i, way in enumerate(ways(r["below"], r["levels"]))
                ]
                yield pa.RecordBatch.from_pylist(rows, arrow)

    arrow = to_arrow_schema(schema)
    while not (going := requests.where(F.col("pages") > until)).isEmpty():
        requests = materialize(going.join(records, "digest").mapInArrow(step, schema).union(requests.where(F.col("pages") <= until)), "requests")
    return requests


def manifest_proofs(rows: DataFrame, key: str = "doc_id", tree: str = "source", leaf: str = "leaf", received: str = "received") -> DataFrame:
    """Prove every row's ``leaf`` digest against the manifest of all rows, and check the digest ``received`` by it.

    Each value of ``tree`` has a tree of its own, with leaves by ascending ``key``, then digest; trees stand in the order of
    their values.  Nulls come first in both orders, and repeated rows are leaves of their own.  Returns key, leaf,
    subroot, root, proof_sha256 (of all nodes beside the leaf's way, from the lowest level up), folded_root (what the
    received digest and these nodes give) and verified (whether that is the root).  An empty table has no rows.
    """
    rows = rows.select(F.col(tree).alias("source"), F.col(key).alias("key"), F.col(leaf).alias("digest"), F.col(received).alias("received"))
    numbered = materialize(number_rows(rows, ["source", "key", "digest"], "number"), "leaves")
    trees = materialize(numbered.groupBy("source").agg(F.min("number").alias("tree"), F.count("*").alias("nodes")), "trees")
    leaves = numbered.join(trees, numbered["source"].eqNullSafe(trees["source"])).withColumn("place", F.col("number") - F.col("tree"))
    leaves = materialize(leaves.select("tree", "place", "nodes", "key", "digest", "received"), "leaves")
    records, subroots = merkle_records(leaves)

    # The trees' first row numbers ascend with their values.
    order = number_rows(subroots.select("tree", "digest", "pages"), ["tree"], "place")
    order = materialize(order, "subroots")
    above, tops = merkle_records(order.select(F.lit(0).cast("long").alias("tree"), "place", F.lit(order.count()).cast("long").alias("nodes"), "digest"))
    root = (tops.first() or {"digest": None})["digest"]
    start = tops.select("tree", F.lit(0).cast("long").alias("place"), "digest", "pages", F.array().cast(_WAY).alias("way"))
    found = _descend(materialize(start, "requests"), above, 0).select("place", "way")

    requests = order.join(found, "place").select("tree", F.lit(0).cast("long").alias("place"), "digest", "pages", "way")
    pages = _descend(materialize(requests, "requests"), records, 1).withColumnsRenamed({"place": "page", "digest": "top"})
    pages = pages.join(records.withColumnRenamed("digest", "top"), "top", "left").select("tree", "page", "levels", "way")
    members = leaves.groupBy("tree", F.floor(F.col("place") / PAGE).alias("page")).agg(F.array_sort(F.collect_list(F.struct("place", "key", "digest", "received"))).alias("leaves"))
    whole = members.join(pages, ["tree", "page"]).join(order.select("tree", F.col("digest").alias("subroot")), "tree")

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in _each(batch):
                out = []
                below = [x["digest"] for x in page["leaves"]]
                for x, way in zip(page["leaves"], ways(below, page["levels"]) if page["levels"] else [[]]):
                    way, folded = way + page["way"], x["received"]
                    for step in way:
                        folded = digest_of([step["before"], folded, step["after"]])
                    proof = digest_of([step[side] for step in way for side in ("before", "after")])
                    out.append({"key": x["key"], "leaf": x["digest"], "subroot": page["subroot"], "root": root, "proof_sha256": proof, "folded_root": folded, "verified": folded == root})
                yield pa.RecordBatch.from_pylist(out, names)

    text = ("leaf", "subroot", "root", "proof_sha256", "folded_root")
    schema = T.StructType([T.StructField("key", rows.schema["key"].dataType), *(T.StructField(c, T.StringType()) for c in text), T.StructField("verified", T.BooleanType())])
    names = to_arrow_schema(schema)
    return whole.mapInArrow(prove, schema).withColumnRenamed("key", key)
