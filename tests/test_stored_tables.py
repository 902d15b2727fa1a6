"""Stored tables: built once per input, rebuilt when it changes, safe beside a stopped writer."""

import tempfile

from ledgerlens.plans import store


def test_a_stage_is_built_once_and_again_after_its_input_changed(spark):
    export, built = tempfile.mkdtemp(prefix="run-") + "/t.parquet", []

    def total():
        def build():
            built.append(1)
            return spark.read.parquet(export).groupBy().sum("id")

        return store.stage(spark, "test-total", [export], build).first()[0]

    spark.range(4).write.parquet(export)
    assert total() == total() == 6 and len(built) == 1
    spark.range(5).write.mode("overwrite").parquet(export)
    assert total() == 10 and len(built) == 2


def test_a_stopped_writer_is_ignored(spark):
    export = tempfile.mkdtemp(prefix="run-") + "/t.parquet"
    spark.range(3).write.parquet(export)
    folder = store.work_folder(spark, [export], "test-stopped").replace("file:", "")
    # Made up for the test: what a writer leaves that stopped before its success marker.
    marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    spark.range(9).write.options(**marker).parquet(f"{folder}/0")
    assert store._finished(spark, folder) is None
    spark.range(3).write.parquet(f"{folder}/1")
    assert store._finished(spark, folder).endswith("/1")
