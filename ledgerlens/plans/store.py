"""Stage tables kept in the shared folder, keyed by their inputs.

The cleaned ledger, the feature tables and the models' outputs feed many jobs.
A stage is written once as Parquet under
``<spark.checkpoint.dir>/ledgerlens-stages/<name>-<fingerprint>`` and read back
by later jobs, also of later applications; the fingerprint covers the input
files' paths, sizes and modification times and the stage parameters, so new
data or new parameters build a new stage.  Each writer has a folder of its own
there, and readers take one with a ``_SUCCESS`` marker: a stopped or a second
writer does no harm.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import shared_dir

# Part of every fingerprint.  Raise it when a change of rules alters what stages hold.
RULES = 6


def _path(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system of a path, and the path there."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def fingerprint(spark: SparkSession, paths: Iterable[str], params: object = None) -> str:
    """Short hash of the input files (path, size, modification time) and parameters, in any store Spark reads."""
    h = hashlib.sha256(repr((RULES, params)).encode())
    for name in sorted(paths):
        h.update(name.encode())
        fs, path = _path(spark, name)
        if fs.exists(path):
            files, found = fs.listFiles(path, True), []
            while files.hasNext():
                f = files.next()
                found.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
            h.update("\n".join(sorted(found)).encode())
    return h.hexdigest()[:16]


def stage_root(spark: SparkSession) -> str:
    return shared_dir(spark) + "/ledgerlens-stages"


def work_folder(spark: SparkSession, inputs: Iterable[str], name: str) -> str:
    """Where a job over these inputs keeps its progress, so that a restart, also by another application, resumes."""
    return f"{stage_root(spark)}/{name}-{fingerprint(spark, inputs, name)}"


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _finished(spark: SparkSession, folder: str) -> str | None:
    """The first completely written table in ``folder``."""
    fs, p = _path(spark, folder)
    written = sorted(str(s.getPath()) for s in fs.listStatus(p)) if fs.exists(p) else []
    return next((w for w in written if _exists(spark, w + "/_SUCCESS")), None)


def stage(
    spark: SparkSession,
    name: str,
    inputs: Iterable[str],
    build: Callable[[], DataFrame],
    params: object = None,
) -> DataFrame:
    """Read stage ``name`` for these inputs, building and writing it first if needed."""
    folder = f"{stage_root(spark)}/{name}-{fingerprint(spark, inputs, params)}"
    path = _finished(spark, folder)
    if path is None:
        path = f"{folder}/{uuid.uuid4().hex[:12]}"
        build().write.parquet(path)
    return spark.read.parquet(path)


def stored_folder(spark: SparkSession, name: str, inputs: Iterable[str], fill: Callable[[str], None], params: object = None) -> str:
    """The folder of results that aren't one table, such as models: ``fill`` writes them there if no earlier job did."""
    folder = f"{stage_root(spark)}/{name}-{fingerprint(spark, inputs, params)}"
    path = _finished(spark, folder)
    if path is None:
        path = f"{folder}/{uuid.uuid4().hex[:12]}"
        fill(path)
        fs, marker = _path(spark, path + "/_SUCCESS")
        fs.create(marker).close()
    return path
