"""Jobs that keep coarse bars up to date, account for every message, and read markets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tests.golden import T0, message_rows, write_tables
from tickmetrics.operators import outages
from tickmetrics.plans import dashboard, streams, trades

JOBS = {
    "merge_minute_bars": trades.merge_minute_bars,
    "trade_candles": trades.trade_candles,
    "collector_outages": trades.collector_outages,
    "price_comovement": dashboard.price_comovement,
    "audit_message_flow": streams.audit_message_flow,
}


def _trades(spark, tmp_path, items, arrival_ms=None):
    folder = str(tmp_path / "tables")
    write_tables(spark, folder, message_rows(items, arrival_ms), ["BTCUSDT", "ETHUSDT"])
    return folder


def test_candles_by_hand(spark, tmp_path):
    hour = 3_600_000
    items = [
        ("BTCUSDT", 2, T0 + 5, "7", "1"),
        ("BTCUSDT", 1, T0 + 5, "9", "2"),  # same time, smaller id: first
        ("BTCUSDT", 3, T0 + 3 * hour, "8", None),
        ("BTCUSDT", 4, T0 + 28 * hour, "5", "1"),  # more than a day later
        ("ETHUSDT", 1, T0, "none", "1"),
    ]
    found = trades.trade_candles(spark, _trades(spark, tmp_path, items)).orderBy("timestamp").collect()
    assert [(r.timestamp - T0) // hour for r in found] == [0, 1, 2, 3, 28]
    assert tuple(found[0])[2:] == (9.0, 9.0, 7.0, 7.0, 2, 3.0, 3.0)
    assert tuple(found[1])[2:] == (7.0, 7.0, 7.0, 7.0, 0, 0.0, 0.0)


def test_silence_is_judged_across_slots(spark):
    at = [0, 299, 600, 900, 1_201]  # seconds; only steps of over 300 count
    rows = spark.createDataFrame([(s,) for s in at], "s long").select(F.timestamp_seconds("s").alias("timestamp"))
    found = outages.silences(rows).orderBy("silent_from").collect()
    assert [(r.silent_ms, r.empty_windows) for r in found] == [(301_000, 5), (301_000, 5)]


def test_late_trades_are_accounted_for_and_a_second_run_goes_on(spark, odd, tmp_path):
    root = str(tmp_path / "run")
    flow = streams.audit_message_flow(spark, odd, root, files_per_batch=1).collect()
    assert sum(r.late for r in flow) > 0
    assert all(r.messages == r.trades + r.rejected and r.trades == r.counted + r.late and r.late >= 0 for r in flow)
    stored = streams.jobs.stored_bars(spark, root).agg(F.sum("trade_count")).first()[0]
    assert sum(r.counted for r in flow) == stored
    progress = spark.read.parquet(f"{root}/progress")
    assert progress.count() > 1 and progress.agg(F.sum("input_rows")).first()[0] == sum(r.trades for r in flow)
    assert sorted(streams.audit_message_flow(spark, odd, root).collect()) == sorted(flow)
