"""Known answers on tiny inputs: bars, chart and changes, and edge cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.golden import GOLDEN_TRADES, T0, message_rows, wire, write_tables
from tickmetrics.model import interval_ms, resolve_metric
from tickmetrics.operators import bars as b
from tickmetrics.plans import dashboard as d
from tickmetrics.plans import trades as t


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    items = [(s, i, T0 + off, p, q) for s, i, off, p, q in GOLDEN_TRADES]
    write_tables(spark, folder, message_rows(items), ["BTCUSDT", "ETHUSDT"])
    bars = t.trade_bars(spark, folder).withColumn("batch_id", F.lit(1).cast("long"))
    for kind in ("trade_volume", "price_trends", "volatility", "vwap"):
        table = {"trade_volume": "volume_bars", "price_trends": "price_bars", "volatility": "volatility_bars", "vwap": "vwap_bars"}[kind]
        b.metric_rows(bars, kind).withColumn("batch_id", F.lit(1).cast("long")).write.parquet(
            os.path.join(folder, f"{table}.parquet")
        )
    return folder


def _bars(spark, folder):
    return {(r.symbol, r.timestamp - T0): r for r in t.trade_bars(spark, folder).collect()}


def test_golden_bars(spark, golden_dir):
    bars = _bars(spark, golden_dir)
    btc0, btc1 = bars[("BTCUSDT", 0)], bars[("BTCUSDT", 60_000)]
    eth0, eth1 = bars[("ETHUSDT", 0)], bars[("ETHUSDT", 60_000)]
    assert (btc0.trade_count, btc0.total_trade_volume) == (3, 8.0)
    assert btc0.avg_trade_size == pytest.approx(8 / 3)
    assert (btc0.rolling_avg_price, btc0.price_momentum, btc0.price_range) == (102.0, 4.0, 4.0)
    assert btc0.price_volatility == pytest.approx(2.0)
    assert btc0.vwap == pytest.approx(102.75)
    assert (btc1.trade_count, btc1.price_volatility, btc1.vwap, btc1.price_momentum) == (1, None, 110.0, 0.0)
    assert (eth0.total_trade_volume, eth0.avg_trade_size, eth0.vwap, eth0.price_volatility) == (0.0, 0.0, None, None)
    assert (eth1.rolling_avg_price, eth1.vwap) == (9.0, 9.0)


def test_golden_series(spark, golden_dir):
    price = d.metric_series(spark, golden_dir, "BTCUSDT", "price", "5m").collect()
    assert [(r.bucket - T0, r.avg_value, r.max_value, r.min_value) for r in price] == [(0, 106.0, 110.0, 102.0)]
    vwap = d.metric_series(spark, golden_dir, "BTCUSDT", "vwap", "5m").collect()
    assert vwap[0].avg_value == pytest.approx(106.375)
    assert d.metric_series(spark, golden_dir, "btcusdt", "price", "5m").count() == 0


def test_golden_changes(spark, golden_dir):
    rows = {r.symbol: r for r in d.market_changes(spark, golden_dir, "1m", T0 + 120_000).collect()}
    assert rows["BTCUSDT"].price_change == pytest.approx(7.843137, abs=1e-6)
    assert rows["BTCUSDT"].volume_change == pytest.approx(-75.0)
    assert rows["ETHUSDT"].price_change == pytest.approx(-10.0)
    assert rows["ETHUSDT"].volume_change is None
    table = {r.symbol: r for r in d.movers_table(spark, golden_dir, "1m", T0 + 120_000).collect()}
    assert table["BTCUSDT"].rank == 1 and table["BTCUSDT"].price_text == "7.84%"
    assert table["ETHUSDT"].price_text == "-10.00%" and table["ETHUSDT"].volume_text == "N/A"
    assert table["ETHUSDT"].price_direction == "down" and table["ETHUSDT"].volume_direction is None


def test_lookback_ends_are_included_and_one_bar_gives_zero(spark, golden_dir):
    # now = T0 + 60,000 with 1m: lookback [T0 - 60,000, T0 + 60,000] holds both bars.
    both = d.filter_lookback(spark, golden_dir, "1m", T0 + 60_000).count()
    assert both == 4
    one = {r.symbol: r for r in d.movers_table(spark, golden_dir, "1m", T0).collect()}
    assert one["BTCUSDT"].price_change == 0.0 and one["BTCUSDT"].price_text == "N/A"
    assert one["BTCUSDT"].price_direction == "up"


def test_interval_and_metric_fallbacks():
    assert interval_ms("15m") == 900_000
    assert interval_ms("2h") == 60_000
    assert resolve_metric("foo").name == "volume"
    with pytest.raises(ValueError):
        interval_ms("2h", strict=True)
    with pytest.raises(ValueError):
        resolve_metric("foo", strict=True)


def test_edge_messages(spark, tmp_path):
    folder = str(tmp_path)
    items = [
        ("BTCUSDT", 4_400_000_000, T0 + 1_000, "abc", "2"),  # bad price, long trade id
        ("BTCUSDT", 7, T0 + 2_000, "100", "1"),
        ("ETHUSDT", 7, T0 + 3_000, "10", "1"),  # same id under another symbol
        ("ETHUSDT", 7, T0 + 3_000, "10", "1"),  # a repeat of it
    ]
    rows = message_rows(items)
    bad = list(rows[0])
    bad_rows = []
    for i, value in enumerate([b'{"tradeTime":17', b'{"symbol":"BTCUSDT"}', b'{"tradeTime":"1","symbol":"BTCUSDT"}',
                               b"\xff\xfe", b"[]", b"", None, b'{"tradeTime":1,"symbol":5}']):
        r = list(bad)
        r[2], r[6] = 100 + i, value
        bad_rows.append(tuple(r))
    write_tables(spark, folder, rows + bad_rows, ["BTCUSDT", "ETHUSDT"])
    trades = t.decode_trades(spark, folder)
    assert trades.count() == 4
    big = trades.where(F.col("trade_id") == 4_400_000_000).first()
    assert big.price is None and big.quantity == 2.0
    bars = {r.symbol: r for r in t.trade_bars(spark, folder).collect()}
    assert bars["BTCUSDT"].trade_count == 2 and bars["BTCUSDT"].total_trade_volume == 3.0
    reasons = sorted(r.reason for r in t.quarantine_bad_messages(spark, folder).collect())
    assert reasons == sorted(["not_json", "no_trade_time", "no_trade_time", "not_utf8", "not_object", "not_json", "null_value", "no_symbol"])
    kept = t.dedup_trades(spark, folder)
    assert kept.where(F.col("trade_id") == 7).count() == 2
    assert wire("A", 1, 1, None, "1").startswith(b"{")
