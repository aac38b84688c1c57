"""Per-symbol bars over tumbling event-time windows.

One fused aggregate computes every measure of the four metric tables in a
single pass (one shuffle, one state store when streaming); the metric tables
are projections of it.  The grouping uses ``window(trade_time, ...)`` so the
same code serves batch input and a watermarked stream, where Spark evicts a
window's state once the watermark passes its end.

Windows are ``[start, start + width)`` aligned to the epoch; ``timestamp``
is the window start in epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmetrics.functions.time import epoch_ms
from tickmetrics.model import BAR_MEASURES, BAR_WIDTH_MS, METRIC_TABLES


def window_of(trade_time: str, width_ms: int):
    """The tumbling window column of ``width_ms`` over an event-time column."""
    return F.window(trade_time, f"{int(width_ms)} milliseconds")


def bar_aggregates() -> list:
    """The measures of one bar, as aggregate expressions over trades.

    * ``trade_count`` counts every trade, also those with null price or
      quantity.
    * volume and size use the non-null quantities; price measures the
      non-null prices.
    * volatility is the sample standard deviation, null below two prices
      (stated explicitly, not left to a session setting).
    * VWAP divides the sum of ``price * quantity`` over trades with both
      values by the sum of all non-null quantities; null when that sum is 0
      or null.
    """
    price, qty = F.col("price"), F.col("quantity")
    notional = F.sum(price * qty)
    volume = F.sum(qty)
    return [
        F.count(F.lit(1)).alias("trade_count"),
        volume.alias("total_trade_volume"),
        F.avg(qty).alias("avg_trade_size"),
        F.avg(price).alias("rolling_avg_price"),
        (F.max(price) - F.min(price)).alias("price_momentum"),
        F.when(F.count(price) >= 2, F.stddev_samp(price)).alias("price_volatility"),
        (F.max(price) - F.min(price)).alias("price_range"),
        F.when(volume != 0, notional / volume).alias("vwap"),
    ]


def trade_bars(trades: DataFrame, width_ms: int = BAR_WIDTH_MS, keep_window: bool = False) -> DataFrame:
    """``symbol, timestamp`` and all bar measures, one row per window with a trade.

    ``trades`` needs ``symbol, trade_time, price, quantity``; only those
    columns are read.  Partial aggregation runs before the shuffle, so a
    symbol that holds a large share of trades is combined map-side.
    """
    grouped = trades.groupBy(window_of("trade_time", width_ms).alias("window"), "symbol").agg(
        *bar_aggregates()
    )
    cols = ["symbol", epoch_ms("window.start").alias("timestamp")]
    if keep_window:
        cols.append(epoch_ms("window.end").alias("window_end_ms"))
    return grouped.select(*cols, *BAR_MEASURES)


def metric_rows(bars: DataFrame, kind: str) -> DataFrame:
    """One metric table's rows from fused bars: its measures and its tag."""
    table = METRIC_TABLES[kind]
    return bars.select(
        "symbol", "timestamp", *table.measures, F.lit(table.tag).alias("metric")
    )


def tag_metric(bars_with_window: DataFrame, kind: str = "trade_volume") -> DataFrame:
    """Window start and end in epoch ms plus the metric tag."""
    return bars_with_window.select(
        "symbol",
        "timestamp",
        "window_end_ms",
        F.lit(METRIC_TABLES[kind].tag).alias("metric"),
    )


def assign_windows(trades: DataFrame, width_ms: int = BAR_WIDTH_MS) -> DataFrame:
    """Every trade with the start and end of its tumbling window."""
    w = window_of("trade_time", width_ms)
    return trades.withColumn("_w", w).select(
        "topic",
        "partition",
        "offset",
        "symbol",
        "trade_time",
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
    )
