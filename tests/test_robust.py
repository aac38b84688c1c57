"""Bad messages, tables in folders, empty reruns and first arrivals, with answers worked out by hand."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tickmetrics.operators import decode as dec
from tickmetrics.operators.dedup import dedup_stream, first_arrivals
from tickmetrics.plans import dashboard, streams

MESSAGE = "topic string, partition int, offset long, timestamp timestamp, timestamp_type int, key binary, value binary"
MINUTE = 1_770_000_000_000 // 60_000 * 60_000


def payload(ms=MINUTE, price="10", quantity="2", trade_id=1, **more):
    fields = {"tradeTime": ms, "symbol": "AAA", "price": price, "quantity": quantity, "tradeId": trade_id}
    return json.dumps(fields | {"isBuyerMaker": True, "maker": True} | more)


# Deliberately broken messages, made up for the test, and why each is set aside.
BROKEN = [
    (payload(ms="abc"), "no_trade_time"),
    (payload(ms={}), "no_trade_time"),
    (payload(ms=True), "no_trade_time"),
    (payload(ms=1 << 70), "no_trade_time"),
    (payload(ms=MINUTE * 1_000_000), "no_trade_time"),
    (payload(symbol=7), "no_symbol"),
    (payload() + " xyz", "not_json"),
    (payload() + payload(), "not_json"),
    (payload() + "," + payload(), "not_json"),
    (payload() + ',"#end of payload#"],[1', "not_json"),
    (payload()[:-5], "not_json"),
    ("[]", "not_object"),
]


def messages(spark, values, at=None):
    rows = [
        ("trades_aaa", 0, i, datetime.fromtimestamp((at or range(99))[i], timezone.utc), 0, None, bytearray(v.encode()))
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, MESSAGE)


@pytest.fixture(scope="module")
def symbols(spark):
    kinds = "symbol string, base_asset string, quote_asset string, topic string, tracked boolean, tick_size double"
    return spark.createDataFrame([("AAA", "A", "A", "trades_aaa", True, 0.1)], kinds).withColumns(
        {c: F.lit(None).cast("timestamp") for c in ("listed_at", "delisted_at")}
    )


def store(folder, symbols, landed, files):
    symbols.write.parquet(f"{folder}/symbols.parquet")
    landed.repartition(files).write.parquet(f"{folder}/trade_messages.parquet")
    return folder


def test_broken_messages_are_set_aside(spark):
    found = dec.quarantine(messages(spark, [v for v, _ in BROKEN])).collect()
    assert {r.offset: r.reason for r in found} == {i: reason for i, (_, reason) in enumerate(BROKEN)}


@pytest.fixture(scope="module")
def streamed(spark, symbols, tmp_path_factory):
    """Good trades among broken ones, in a table of several files, streamed to a new root."""
    good = [payload(), payload(MINUTE + 5, "20", "2", 2), payload(MINUTE + 60_000, "30", "1", 3)]
    landed = messages(spark, good + [v for v, _ in BROKEN])
    tables, root = (str(tmp_path_factory.mktemp(x)) for x in ("tables", "root"))
    store(tables, symbols, landed, 4)
    return tables, root, streams.stream_trade_metrics(spark, tables, root).collect()


def test_good_trades_beside_broken_ones_form_bars(spark, streamed):
    tables, _, bars = streamed
    expected = {(MINUTE, 2, 15.0), (MINUTE + 60_000, 1, 30.0)}
    assert {(r.timestamp, r.trade_count, r.vwap) for r in bars} == expected
    deduplicated = streams.stream_trade_metrics_dedup(spark, tables).collect()
    assert {(r.timestamp, r.trade_count, r.vwap) for r in deduplicated} == expected
    assert streams.stream_final_bars(spark, tables).count() == 0  # no window is closed yet


def test_dashboard_reads_what_the_stream_wrote(spark, streamed):
    _, root, _ = streamed
    series = dashboard.metric_series(spark, root, symbol="AAA", metric="vwap", interval="1m").collect()
    assert sorted(r[1] for r in series) == [15.0, 30.0] or sorted(r.value for r in series) == [15.0, 30.0]
    assert dict(dashboard.scan_metric_job(spark, root).dtypes)["batch_id"] == "bigint"
    change = dashboard.market_changes(spark, root, interval="1m", now=MINUTE + 60_000).collect()
    assert len(change) == 1 and change[0].symbol == "AAA"
    assert dashboard.chart_refresh(spark, root, symbol="AAA").count() >= 1


def test_stream_keeps_the_first_arrival(spark, scratch_dir):
    # copies differ in price; the order of rows and files is not that of arrival
    values = [payload(MINUTE, str(p), "1", i) for i in range(40) for p in (3, 1, 2)]
    arrival = [10 * i + (2, 0, 1)[k] for i in range(40) for k in range(3)]
    messages(spark, values, arrival).repartition(5).write.parquet(f"{scratch_dir}/in")
    read = spark.readStream.schema(MESSAGE).parquet(f"{scratch_dir}/in")
    kept = dedup_stream(dec.accepted(dec.classify(read), keep_arrival=True))
    kept.writeStream.format("memory").queryName("kept").trigger(availableNow=True).start().awaitTermination()
    assert {(r.trade_id, r.price) for r in spark.table("kept").collect()} == {(i, 1.0) for i in range(40)}


def test_rows_without_an_id_all_stay_and_messages_are_parsed_once(spark, capsys):
    twice = messages(spark, [payload(trade_id=None)] * 2 + [payload(trade_id=5)] * 3)
    trades = dec.accepted(dec.classify(twice.unionByName(twice)), keep_arrival=True)
    firsts = first_arrivals(trades)
    assert sorted(r.trade_id or 0 for r in firsts.collect()) == [0, 0, 0, 0, 5]
    first_arrivals(dec.accepted(dec.classify(messages(spark, [payload()])), keep_arrival=True)).explain()
    assert capsys.readouterr().out.count("parse_json") <= 1
