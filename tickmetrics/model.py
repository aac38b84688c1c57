"""Data model: schemas, the metric catalogue and the interval lookup."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Trade as carried on the wire (JSON object per broker message).  Field name,
# JSON type expected, Spark type produced.
WIRE_FIELDS = (
    ("tradeTime", "integer", T.LongType()),
    ("symbol", "string", T.StringType()),
    ("price", "number text", T.StringType()),
    ("quantity", "number text", T.StringType()),
    ("isBuyerMaker", "boolean", T.BooleanType()),
    ("maker", "boolean", T.BooleanType()),
    ("tradeId", "integer", T.LongType()),
)

# Broker message envelope as landed from the topics.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Raw exchange feed as the collector receives it.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_id", T.LongType()),
        T.StructField("price", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("buyer_order_id", T.LongType()),
        T.StructField("seller_order_id", T.LongType()),
        T.StructField("trade_time", T.LongType()),
        T.StructField("is_buyer_maker", T.BooleanType()),
        T.StructField("maker", T.BooleanType()),
    ]
)

SYMBOLS_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("base_asset", T.StringType()),
        T.StructField("quote_asset", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("tracked", T.BooleanType()),
        T.StructField("tick_size", T.DoubleType()),
        T.StructField("listed_at", T.TimestampType()),
        T.StructField("delisted_at", T.TimestampType()),
    ]
)

# Decoded trade columns, in output order.
TRADE_COLUMNS = (
    "topic",
    "partition",
    "offset",
    "symbol",
    "trade_id",
    "trade_time",
    "price",
    "quantity",
    "is_buyer_maker",
    "maker",
)

# Measures of the fused one-pass bar, in output order.
BAR_MEASURES = (
    "trade_count",
    "total_trade_volume",
    "avg_trade_size",
    "rolling_avg_price",
    "price_momentum",
    "price_volatility",
    "price_range",
    "vwap",
)


@dataclass(frozen=True)
class MetricTable:
    """One stored metric table: its name, measures and constant tag."""

    table: str
    tag: str
    measures: tuple[str, ...]


# The four stored metric tables.  Each row also has symbol, timestamp (window
# start, epoch ms), metric (the tag) and batch_id.
METRIC_TABLES = {
    "trade_volume": MetricTable(
        "volume_bars", "trade_volume", ("trade_count", "total_trade_volume", "avg_trade_size")
    ),
    "price_trends": MetricTable("price_bars", "price_trends", ("rolling_avg_price", "price_momentum")),
    "volatility": MetricTable(
        "volatility_bars", "volatility_analysis", ("price_volatility", "price_range")
    ),
    "vwap": MetricTable("vwap_bars", "vwap", ("vwap",)),
}


@dataclass(frozen=True)
class Metric:
    """A dashboard metric: the table and measure it reads and its label."""

    name: str
    kind: str  # key of METRIC_TABLES
    column: str
    label: str

    @property
    def table(self) -> str:
        return METRIC_TABLES[self.kind].table


# Dashboard metric name -> stored table, measure column and display label.
METRICS = {
    "volume": Metric("volume", "trade_volume", "total_trade_volume", "Trade Volume"),
    "price": Metric("price", "price_trends", "rolling_avg_price", "Price"),
    "volatility": Metric("volatility", "volatility", "price_volatility", "Volatility"),
    "vwap": Metric("vwap", "vwap", "vwap", "VWAP"),
}
DEFAULT_METRIC = "volume"

# Interval name -> width in epoch milliseconds.
INTERVALS_MS = {
    "1m": 60_000,
    "5m": 300_000,
    "15m": 900_000,
    "30m": 1_800_000,
    "1h": 3_600_000,
}
DEFAULT_INTERVAL = "1m"

BAR_WIDTH_MS = 60_000  # one-minute bars
WATERMARK_DELAY_MS = 300_000  # five minutes
TRIGGER_INTERVAL_MS = 10_000  # micro-batch every ten seconds
SERIES_LIMIT = 100  # newest buckets shown on a chart


def resolve_metric(name: str | None, strict: bool = False) -> Metric:
    """Dashboard metric by name; unknown names fall back to volume."""
    if name in METRICS:
        return METRICS[name]
    if strict:
        raise ValueError(f"unknown metric {name!r}; expected one of {sorted(METRICS)}")
    return METRICS[DEFAULT_METRIC]


def interval_ms(name: str | None, strict: bool = False) -> int:
    """Width of a named interval in ms; unknown names fall back to one minute."""
    if name in INTERVALS_MS:
        return INTERVALS_MS[name]
    if strict:
        raise ValueError(f"unknown interval {name!r}; expected one of {sorted(INTERVALS_MS)}")
    return INTERVALS_MS[DEFAULT_INTERVAL]
