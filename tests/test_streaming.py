"""The streaming metrics job and the metric-table sinks."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of
from tickmetrics.operators import bars as b
from tickmetrics.plans import streams
from tickmetrics.plans import trades as t


def test_one_micro_batch_equals_batch_bars(spark, sf001):
    streamed = streams.stream_trade_metrics(spark, sf001)
    assert_same_rows(rows_of(streamed), rows_of(t.trade_bars(spark, sf001)))


def test_dedup_stream_equals_bars_of_first_arrivals(spark, odd):
    streamed = streams.stream_trade_metrics_dedup(spark, odd)
    expected = b.trade_bars(t.dedup_trades(spark, odd))
    assert_same_rows(rows_of(streamed), rows_of(expected))


def test_append_mode_keeps_only_closed_windows(spark, sf001):
    final = streams.stream_final_bars(spark, sf001)
    bars = t.trade_bars(spark, sf001)
    high = t.tracked_trades(spark, sf001).agg(F.max(F.unix_millis("trade_time"))).first()[0]
    closed = bars.where(F.col("timestamp") + 60_000 <= high - 300_000)
    assert_same_rows(rows_of(final), rows_of(closed))


def test_precombine_keeps_first_row_per_key_and_all_unkeyed(spark):
    from tickmetrics.operators.dedup import precombine

    # Made-up rows for the test: a key repeated many times, a null id twice.
    # The column n is the order of arrival.
    rows = [("A", 1, i) for i in range(50)] + [("B", None, 0), ("B", None, 1), ("A", 2, 0), (None, 3, 0), (None, 3, 1)]
    df = spark.createDataFrame(rows, "symbol string, trade_id long, n long")
    df = df.selectExpr("*", "timestamp_millis(n) as timestamp", "n as offset").orderBy(F.desc("n")).coalesce(1)
    def key(r):
        return tuple((v is None, v if v is not None else 0) for v in r)

    out = sorted((tuple(r) for r in precombine(df).select("symbol", "trade_id", "n").collect()), key=key)
    assert out == sorted([("A", 1, 0), ("B", None, 0), ("B", None, 1), ("A", 2, 0), (None, 3, 0)], key=key)


def test_repeats_are_sought_in_few_rows_at_a_time():
    import pyarrow as pa

    from tickmetrics.operators import dedup

    read = 0

    def batches():  # made-up trades without a repeat
        nonlocal read
        for start in range(0, 4 * dedup.ROWS_AT_ONCE, 8_192):
            read += 8_192
            ids = list(range(start, start + 8_192))
            yield pa.RecordBatch.from_pydict({"symbol": ["A"] * 8_192, "trade_id": ids, "timestamp": ids, "offset": ids})

    found = dedup._firsts_of_stretches(batches())
    first = next(found).num_rows
    assert read == dedup.ROWS_AT_ONCE
    assert first + sum(b.num_rows for b in found) == read


def test_first_in_batch_equals_first_arrivals(spark):
    from tickmetrics.operators import dedup

    # Made-up trades for the test: repeats in several partitions, some without a trade id.
    trades = spark.range(0, 20_000, 1, 7).selectExpr(
        "if(id % 3 = 0, 'A', null) AS symbol", "nullif(id % 5000, 7) AS trade_id",
        "timestamp_millis(1000 - id div 100) AS timestamp", "id AS offset", "'t' AS topic", "0 AS partition", "id * 0.5D AS price",
    )
    assert_same_rows(rows_of(dedup.first_in_batch(trades)), rows_of(dedup.first_arrivals(trades)))
