"""Micro-batch model against brute-force SQL, plus its laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of
from tickmetrics.plans import streams as s
from tickmetrics.plans import trades as t

JOBS = {
    "stream_updates": s.stream_updates,
    "stream_late_data": s.stream_late_data,
    "stream_watermark": s.stream_watermark,
    "late_trade_summary": s.late_trade_summary,
}


def test_last_revision_equals_batch_bars_for_windows_without_drops(spark, sf001):
    log = s.stream_updates(spark, sf001)
    late = s.stream_late_data(spark, sf001).select(
        "symbol", (F.unix_millis("trade_time") - F.pmod(F.unix_millis("trade_time"), F.lit(60000))).alias("timestamp")
    ).distinct()
    last = log.groupBy("symbol", "timestamp").agg(F.max("batch_index").alias("batch_index"))
    final = log.join(last, ["symbol", "timestamp", "batch_index"]).drop("batch_index")
    bars = t.trade_bars(spark, sf001)
    clean_final = final.join(late, ["symbol", "timestamp"], "left_anti")
    clean_bars = bars.join(late, ["symbol", "timestamp"], "left_anti")
    assert_same_rows(rows_of(clean_final.select(*bars.columns)), rows_of(clean_bars))


def test_watermark_never_decreases(spark, sf001):
    rows = s.stream_watermark(spark, sf001).orderBy("batch_index").collect()
    marks = [r.watermark_ms for r in rows if r.watermark_ms is not None]
    assert marks == sorted(marks)
    assert rows[0].watermark_ms is None
