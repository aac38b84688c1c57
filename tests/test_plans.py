"""Physical plans: no Python in the hot path, filters reach the scan,
aggregates combine map-side, and the fused bars shuffle once."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tickmetrics.plans import dashboard as d
from tickmetrics.plans import feed as fd
from tickmetrics.plans import streams
from tickmetrics.plans import trades as t


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize(
    "job",
    [
        t.trade_bars,
        t.decode_trades,
        t.quarantine_bad_messages,
        t.dedup_trades,
        t.duplicate_trades,
        d.market_changes,
        d.metric_series,
        d.rollup_all_metrics,
        d.movers_table,
        fd.publish_trades_to_topics,
        streams.stream_updates,
    ],
)
def test_no_python_evaluation(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_symbol_filter_reaches_the_scan(spark, sf001):
    text = plan(d.metric_series(spark, sf001, symbol="KORAUSDT"))
    assert re.search(r"PushedFilters: \[.*EqualTo\(symbol,KORAUSDT\)", text)


def test_lookback_reaches_the_scan(spark, sf001):
    text = plan(d.market_changes(spark, sf001, "5m", 1_770_751_740_000))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(timestamp,1770751140000\)", text)
    assert re.search(r"LessThanOrEqual\(timestamp,1770751740000\)", text)


def test_only_needed_columns_are_read(spark, sf001):
    text = plan(d.metric_series(spark, sf001, metric="vwap"))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas == ["struct<symbol:string,timestamp:bigint,vwap:double,batch_id:bigint>"]


def test_fused_bars_shuffle_once_for_the_aggregate(spark, sf001):
    text = plan(t.trade_bars(spark, sf001))
    hashed = re.findall(r"Arguments: hashpartitioning\(([^)]*)", text)
    # One shuffle of trades (the aggregate); the only other one is the
    # distinct over the small symbols table on the broadcast side.
    assert len([h for h in hashed if "window" in h]) == 1
    assert all("window" in h or h.startswith("topic") for h in hashed)
    assert "partial_count" in text and "partial_stddev_samp" in text
    assert "BroadcastHashJoin LeftSemi" in text


def test_latest_revision_combines_map_side(spark, sf001):
    text = plan(d.select_metric(spark, sf001))
    assert "partial_max" in text
    assert "Window" not in text
