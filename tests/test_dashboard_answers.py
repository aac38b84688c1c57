"""Dashboard parameters and limits, with answers worked out by hand."""

from __future__ import annotations

import pytest

from tickmetrics.model import METRIC_TABLES
from tickmetrics.plans import dashboard

MINUTE = 60_000


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """150 minutes of bars of A; B and C rise as much as each other, D falls."""
    root = str(tmp_path_factory.mktemp("stored"))
    rows = [("A", i * MINUTE, float(i), 1) for i in range(150)] + [("A", 0, 99.0, 0)]
    for symbol, last in (("B", 20.0), ("C", 20.0), ("D", 5.0)):
        rows += [(symbol, 148 * MINUTE, 10.0, 1), (symbol, 149 * MINUTE, last, 3)]
    for table in METRIC_TABLES.values():
        measures = [f"{'1L' if m == 'trade_count' else 'v'} as {m}" for m in table.measures]
        bars = spark.createDataFrame(rows, "symbol string, timestamp long, v double, batch_id long")
        bars = bars.selectExpr("symbol", "timestamp", *measures, f"'{table.tag}' as metric", "batch_id")
        bars.write.parquet(f"{root}/{table.table}.parquet")
    commits = [("vwap", 0, 1_000), ("vwap", 1, 4_500), ("vwap", 1, 4_500)]
    commits = spark.createDataFrame(commits, "metric string, batch_id long, ms long")
    commits = commits.selectExpr("metric", "batch_id", "timestamp_millis(ms) as committed_at")
    commits.write.parquet(f"{root}/batch_commits.parquet")
    return root


def test_a_series_has_the_newest_hundred_buckets(spark, stored):
    series = dashboard.metric_series(spark, stored, symbol="A", metric="vwap", interval="1m").collect()
    assert sorted(r["bucket"] for r in series) == [i * MINUTE for i in range(50, 150)]


def test_raw_scan_keeps_every_revision(spark, stored):
    assert dashboard.scan_metric(spark, stored, "vwap", raw=True).where("symbol = 'A'").count() == 151
    latest = dashboard.scan_metric(spark, stored, "vwap").where("symbol = 'A' and timestamp = 0").collect()
    assert [r.vwap for r in latest] == [0.0]


def test_time_between_revisions(spark, stored):
    found = {(r.symbol, r.timestamp): r for r in dashboard.revision_lag(spark, stored).where("metric = 'vwap'").collect()}
    assert (found["A", 0].revisions, found["A", 0].lag_ms) == (2, 3_500)
    assert (found["A", MINUTE].revisions, found["A", MINUTE].lag_ms) == (1, 0)
    assert found["B", 149 * MINUTE].lag_ms is None


@pytest.mark.parametrize(("seen", "newer"), [(148 * MINUTE, True), (149 * MINUTE, False), (150 * MINUTE, False)])
def test_new_data_is_newer_than_what_was_seen(spark, stored, seen, newer):
    assert newer in tuple(dashboard.has_new_data(spark, stored, last_seen=seen).first())
    assert (dashboard.chart_refresh(spark, stored, symbol="A", last_seen=seen).count() > 0) == newer


@pytest.mark.parametrize("by", ["price", "volume"])
def test_ranking_in_both_directions_and_with_ties(spark, stored, by):
    now = 149 * MINUTE
    down = dashboard.rank_movers(spark, stored, "1m", now, by).orderBy("rank").collect()
    up = dashboard.rank_movers(spark, stored, "1m", now, by, descending=False).orderBy("rank").collect()
    assert [r.symbol for r in down] == ["B", "C", "A", "D"]  # tied symbols in their own order
    assert up[0].symbol == "D" and {r.symbol for r in up[2:]} == {"B", "C"}
