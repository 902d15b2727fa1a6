"""Versioned Parquet tables updated by key, with a commit log for restarts.

Each commit writes a full new version ``v=<n>`` and then a one-row JSON
commit record ``_commits/<n>``; a version without its record is ignored and
rewritten on retry, so a stop at any point leaves the last committed version
readable.  An update replaces the rows whose key matches any row of the
update set (NULL keys match NULL keys) and deletes the rows of ``remove``
keys; everything else is carried over.  Without a transactional table format
on the classpath this is the copy-on-write equivalent of ``MERGE INTO``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


class KeyedTable:
    """A Parquet table at ``root`` whose rows are replaced by key."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)

    def _commits(self) -> list[dict]:
        fs, p = _fs(self.spark, f"{self.root}/_commits")
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.isdigit():
                stream = fs.open(st.getPath())
                try:
                    data = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
                finally:
                    stream.close()
                out.append(json.loads(data))
        return sorted(out, key=lambda c: c["version"])

    def last_commit(self) -> dict | None:
        commits = self._commits()
        return commits[-1] if commits else None

    def committed(self) -> list[dict]:
        return self._commits()

    def read(self) -> DataFrame:
        last = self.last_commit()
        if last is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={last['version']}")

    def commit(self, upserts: DataFrame, meta: dict, remove: DataFrame | None = None) -> int:
        """Write the next version: rows of ``upserts`` replace rows with the same key."""
        last = self.last_commit()
        version = (last["version"] if last else 0) + 1
        new = upserts.select(*[f.name for f in self.schema.fields])
        if last:
            current = self.read()
            gone = upserts.select(*self.keys)
            if remove is not None:
                gone = gone.unionByName(remove.select(*self.keys))
            gone = gone.distinct()
            new = current.join(gone, _key_match(current, gone, self.keys), "left_anti").unionByName(new)
        new.write.mode("overwrite").parquet(f"{self.root}/v={version}")
        fs, p = _fs(self.spark, f"{self.root}/_commits/{version}")
        out = fs.create(p, True)
        try:
            out.write(bytearray(json.dumps({**meta, "version": version}).encode()))
        finally:
            out.close()
        return version
