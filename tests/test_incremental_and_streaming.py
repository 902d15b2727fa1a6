"""Incremental merges and streams end equal to the batch results, also across a stop and restart."""

import os
import tempfile

import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from ledgerlens.functions import utc_day
from ledgerlens.plans import batch
from ledgerlens.sources import read_ledger_raw
from ledgerlens.streaming import alerts, ingest


def _files(table):
    """Names of the data files of every bucket."""
    return {b: sorted(os.listdir(os.path.join(table.rows, b))) for b in os.listdir(table.rows) if b.startswith("bucket=")}


def _split_arrivals(spark, base_dir, out_dir):
    raw = read_ledger_raw(spark, os.path.join(base_dir, "ledger_raw.parquet"))
    month = F.date_format(utc_day(F.col("recorded_at")), "yyyy-MM")
    for i, m in enumerate(sorted(r[0] for r in raw.select(month.alias("m")).distinct().collect())):
        part = raw.where(month == m).orderBy("recorded_at", "txn_id")
        part.coalesce(1).write.parquet(os.path.join(out_dir, f"arrivals-{i:03d}"))
    return sorted(os.listdir(out_dir))


def test_streams_restart_without_loss_or_repeats(spark, sf0001):
    staging = tempfile.mkdtemp(prefix="run-")
    parts = _split_arrivals(spark, sf0001, staging)
    inbox = tempfile.mkdtemp(prefix="run-")
    work = tempfile.mkdtemp(prefix="run-")
    half = len(parts) // 2

    def deliver(names):
        for name in names:
            src = os.path.join(staging, name)
            for f in os.listdir(src):
                if f.endswith(".parquet"):
                    os.link(os.path.join(src, f), os.path.join(inbox, f"{name}.parquet"))

    def run():
        stream = ingest.read_raw_stream(spark, inbox, "*.parquet", files_per_batch=3)
        ledger, quarantine = ingest.ingest_ledger(stream, f"{work}/ledger", f"{work}/ledger-ckpt")
        stream = ingest.read_raw_stream(spark, inbox, "*.parquet", files_per_batch=3)
        daily = ingest.daily_totals_stream(stream, f"{work}/daily", f"{work}/daily-ckpt")
        stream = ingest.read_raw_stream(spark, inbox, "*.parquet", files_per_batch=3)
        monthly = ingest.monthly_totals_stream(stream, f"{work}/monthly", f"{work}/monthly-ckpt")
        return ledger, quarantine, daily, monthly

    deliver(parts[:half])
    run()
    deliver(parts[half:])
    ledger, quarantine, daily, monthly = run()

    expected = batch.ledger_cleaning(spark, sf0001).drop("running_balance").toPandas()
    assert_same(ledger.read().drop("_group"), expected, ["txn_id"])
    invalid = batch.invalid_transactions(spark, sf0001).toPandas()
    assert_same(quarantine.read().drop("_group"), invalid, ["txn_id"])
    d = batch.daily_features(spark, sf0001).select(
        "user_id", "date", "daily_transaction_count", "daily_total_spending", "daily_total_income"
    )
    assert_same(daily.read(), d.toPandas(), ["user_id", "date"])
    assert_same(monthly.read(), batch.monthly_totals(spark, sf0001).toPandas(), ["user_id", "year_month"])


def test_refresh_resumes_after_a_stop(spark, sf0001):
    from ledgerlens.plans.refresh import Refresh

    work = tempfile.mkdtemp(prefix="run-")
    Refresh(spark, sf0001, work).run(stop_after="daily")
    assert os.path.exists(os.path.join(work, "daily", "_SUCCESS"))
    assert not os.path.exists(os.path.join(work, "monthly"))
    ledger_files = sorted(os.listdir(os.path.join(work, "ledger")))
    signals = Refresh(spark, sf0001, work).run(stop_after="signals")
    assert sorted(os.listdir(os.path.join(work, "ledger"))) == ledger_files
    assert_same(signals, batch.user_month_signals(spark, sf0001).toPandas(), ["user_id", "year_month"])


def test_streams_read_a_table_of_part_files(spark, sf0001):
    base = tempfile.mkdtemp(prefix="run-")
    raw = spark.read.parquet(os.path.join(sf0001, "ledger_raw.parquet"))
    raw.repartition(3).write.parquet(os.path.join(base, "ledger_raw.parquet"))
    ledger = batch.ledger_cleaning(spark, sf0001).drop("running_balance")
    assert_same(ingest.streaming_ledger_ingest(spark, base), ledger.toPandas(), ["txn_id"])
    daily = batch.daily_features(spark, sf0001).select("user_id", "date", "daily_transaction_count", "daily_total_spending", "daily_total_income")
    assert_same(ingest.streaming_daily_totals(spark, base), daily.toPandas(), ["user_id", "date"])
    assert_same(ingest.streaming_monthly_totals(spark, base), batch.monthly_totals(spark, sf0001).toPandas(), ["user_id", "year_month"])


def test_alerts_are_the_same_however_the_stream_is_cut(spark, sf0001):
    staging, inbox, work = (tempfile.mkdtemp(prefix="run-") for _ in range(3))
    for name in _split_arrivals(spark, sf0001, staging):
        part = next(f for f in os.listdir(os.path.join(staging, name)) if f.endswith(".parquet"))
        os.link(os.path.join(staging, name, part), os.path.join(inbox, f"{name}.parquet"))
    stream = ingest.read_raw_stream(spark, inbox, files_per_batch=9)
    cut = alerts.spike_alerts(stream, f"{work}/tables", f"{work}/checkpoint")
    whole = alerts.streaming_spike_alerts(spark, sf0001)
    assert whole.count() > 0
    assert_same(cut, whole.toPandas(), ["txn_id"])


@pytest.mark.parametrize("run", [ingest.streaming_ledger_ingest, ingest.streaming_daily_totals, alerts.streaming_spike_alerts])
def test_streams_hold_no_records_in_a_state_store(spark, sf0001, run):
    work = tempfile.mkdtemp(prefix="run-")
    assert run(spark, sf0001, work).count() > 0
    assert "state" not in os.listdir(f"{work}/checkpoint")
