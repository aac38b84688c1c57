"""Mending stored bars, replaying quarantined messages and the whole chain, with answers worked out apart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of
from tests.test_robust import MINUTE, messages, payload, store
from tickmetrics.model import SYMBOLS_SCHEMA
from tickmetrics.operators import decode as dec
from tickmetrics.plans import dashboard, feed, streams

KEY = ["symbol", "timestamp"]


@pytest.fixture()
def small(spark, tmp_path):
    """Three made-up trades in two minutes, and messages that lack a proper trade time."""
    texts = [payload(), payload(MINUTE + 5, "20", "2", 2), payload(MINUTE + 60_000, "30", "1", 3)]
    texts += [payload(str(MINUTE + 9), "30", "1", 4)] * 2 + [payload(str(MINUTE + 200_000), "7", None, 5)]
    texts += [payload(f" {MINUTE}"), payload("1" * 16), payload("-5"), payload(str(MINUTE), symbol=3), payload("٣"), "[]"]
    pairs = spark.createDataFrame([("AAA", "A", "A", "trades_aaa", True, 0.1, None, None)], SYMBOLS_SCHEMA)
    return store(str(tmp_path / "tables"), pairs, messages(spark, texts), 2), str(tmp_path / "root")


def test_dashboard_serves_exactly_what_was_sent(spark, odd, tmp_path):
    root = str(tmp_path)
    served = rows_of(streams.feed_to_dashboard(spark, odd, root))
    sent = feed.publish_trades_to_topics(spark, odd).select("topic", "value")
    envelope = sent.withColumns({c: F.lit(None).cast(k) for c, k in (("partition", "int"), ("offset", "long"), ("timestamp", "timestamp"))})
    bars = streams.jobs.trade_bars(dec.accepted(dec.classify(envelope)))
    columns = {"price": "rolling_avg_price", "vwap": "vwap", "volume": "total_trade_volume", "volatility": "price_volatility"}
    values = [bars.select(F.lit(m).alias("m"), *KEY, *[F.col(c).alias(f"v{i}") for i in range(3)]) for m, c in columns.items()]
    assert_same_rows(served, [row for v in values for row in rows_of(v)])
    report = spark.read.parquet(f"{root}/send_report")
    assert report.agg(F.sum("sent"), F.sum("failed")).first() == (sent.count(), 0)
    assert dashboard.market_changes(spark, root).count() > 0


def test_a_feed_without_trades(spark, odd, tmp_path):
    for table in ("feed_events", "symbols"):
        rows = spark.read.parquet(f"{odd}/{table}.parquet")
        (rows if table == "symbols" else rows.limit(0)).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert streams.feed_to_dashboard(spark, str(tmp_path), str(tmp_path / "root")).count() == 0
