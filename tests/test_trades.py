"""Message decoding, trades and bars against their plain-SQL statements."""

from __future__ import annotations

import pytest
from tickmetrics.plans import trades as t

JOBS = {
    "decode_trades": t.decode_trades,
    "quarantine_bad_messages": t.quarantine_bad_messages,
    "quarantine_summary": t.quarantine_summary,
    "filter_universe": t.filter_universe,
    "scan_trade_topics": t.scan_trade_topics,
    "topic_name": t.topic_name_job,
    "duplicate_trades": t.duplicate_trades,
    "dedup_trades": t.dedup_trades,
    "epoch_time": t.epoch_time,
    "stream_tumbling": t.stream_tumbling,
    "trade_bars": t.trade_bars,
    "trade_volume": t.trade_volume,
    "price_trends": t.price_trends,
    "volatility": t.volatility,
    "vwap": t.vwap,
    "tag_metric": t.tag_metric,
    "exact_interval_bars": t.exact_interval_bars,
    "literal_ms_bars": t.literal_ms_bars,
}


def test_minute_bars_sum_to_coarse_bars(spark, sf001):
    from pyspark.sql import functions as F

    minute = t.trade_bars(spark, sf001)
    coarse = t.exact_interval_bars(spark, sf001, "15m")
    summed = minute.groupBy("symbol", (F.col("timestamp") - F.col("timestamp") % 900_000).alias("timestamp")).agg(
        F.sum("trade_count").alias("trade_count"), F.sum("total_trade_volume").alias("total_trade_volume")
    )
    got = {(r.symbol, r.timestamp): (r.trade_count, r.total_trade_volume) for r in coarse.collect()}
    want = {(r.symbol, r.timestamp): (r.trade_count, r.total_trade_volume) for r in summed.collect()}
    assert got.keys() == want.keys()
    for key, (n, v) in want.items():
        assert got[key][0] == n
        assert (got[key][1] is None and v is None) or abs(got[key][1] - v) <= 1e-9 * max(1.0, abs(v))
