"""From the raw exchange feed to broker messages.

The collector reduces each feed event to the seven fields carried on the
wire, serialises them as JSON and routes the message to its symbol's topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmetrics.functions.numbers import parse_decimal
from tickmetrics.functions.topics import topic_name
from tickmetrics.operators.decode import classify, spread
from tickmetrics.operators.universe import of_tracked_symbols, on_tracked_topics

WIRE_COLUMNS = ("trade_time", "symbol", "price", "quantity", "is_buyer_maker", "maker", "trade_id")


def normalize_trades(feed: DataFrame) -> DataFrame:
    """The seven wire fields of each event; nothing is cast or trimmed."""
    return feed.select(*WIRE_COLUMNS)


def wire_json(trades: DataFrame) -> F.Column:
    """The wire JSON object of a normalised trade.

    Null price or quantity is written as JSON ``null`` (the field is never
    dropped); the field names are those of the wire format.
    """
    obj = F.struct(
        F.col("trade_time").alias("tradeTime"),
        F.col("symbol").alias("symbol"),
        F.col("price").alias("price"),
        F.col("quantity").alias("quantity"),
        F.col("is_buyer_maker").alias("isBuyerMaker"),
        F.col("maker").alias("maker"),
        F.col("trade_id").alias("tradeId"),
    )
    return F.to_json(obj, {"ignoreNullFields": "false"})


def encode_trades(trades: DataFrame) -> DataFrame:
    """``symbol, trade_id, value``: each normalised trade as wire JSON text."""
    return trades.select("symbol", "trade_id", wire_json(trades).alias("value"))


def cast_numerics(feed: DataFrame) -> DataFrame:
    """Price and quantity text next to their parsed doubles (null when no number)."""
    return feed.select(
        "symbol",
        "trade_id",
        F.col("price").alias("price_text"),
        F.col("quantity").alias("quantity_text"),
        parse_decimal("price").alias("price"),
        parse_decimal("quantity").alias("quantity"),
    )


def publish_messages(feed: DataFrame, symbols: DataFrame) -> DataFrame:
    """``topic, trade_id, value``: one keyless message per tracked feed event.

    Untracked symbols give no message; replayed events give repeated
    messages.  ``value`` is the UTF-8 bytes of the wire JSON.
    """
    tracked = of_tracked_symbols(normalize_trades(feed), symbols)
    return tracked.select(
        topic_name("symbol").alias("topic"),
        "trade_id",
        wire_json(tracked).cast("binary").alias("value"),
    )


def with_envelope(messages: DataFrame, first_offset: int = 0) -> DataFrame:
    """Messages with the columns that a broker would add, for topics kept as files."""
    offset = F.monotonically_increasing_id() + F.lit(first_offset)
    return messages.withColumns({"partition": F.lit(0), "offset": offset, "timestamp": F.current_timestamp()})


def lost_trades(feed: DataFrame, symbols: DataFrame, messages: DataFrame) -> DataFrame:
    """``topic, symbol, trade_id, first_event_time, value`` of every tracked trade in
    the feed that none of ``messages`` holds, with the message of its first event.

    A message counts for its trade also where it can't be decoded for another
    reason, so that such a trade isn't sent again and again.
    """
    read = classify(spread(on_tracked_topics(messages, symbols)))
    arrived = read.select(F.explode(F.array("_d")).alias("_d")).select("_d.symbol", "_d.trade_id").distinct()
    missing = of_tracked_symbols(feed, symbols).join(arrived, ["symbol", "trade_id"], "left_anti")
    first = F.min(F.struct("event_time", wire_json(missing).cast("binary").alias("value"))).alias("first")
    return missing.groupBy("symbol", "trade_id").agg(first).select(
        topic_name("symbol").alias("topic"), "symbol", "trade_id", F.col("first.event_time").alias("first_event_time"), "first.value"
    )
