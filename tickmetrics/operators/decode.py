"""Decoding broker messages into typed trades.

A message is accepted when its value is non-null, valid UTF-8, one JSON
object and nothing after it, with ``tradeTime`` a JSON integer that a
timestamp can hold and ``symbol`` a JSON string.
Everything else is kept apart with the first reason that applies, so that it
can be inspected and replayed.

The payload is parsed once into a ``VARIANT`` (Spark's semi-structured
binary form), and the fixed wire schema is applied by extracting each field
at its declared JSON type.  Checking the JSON type of a field (a quoted
``"123"`` is text, not an integer) is exact this way, and nothing depends on
session settings such as partial results of ``from_json``.  The schema is
never inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmetrics.functions.numbers import parse_decimal
from tickmetrics.functions.time import from_epoch_ms
from tickmetrics.model import TRADE_COLUMNS

# Reasons a message cannot become a trade, in the order they are tested.
REASONS = ("null_value", "not_utf8", "not_json", "not_object", "no_trade_time", "no_symbol")

# JSON type names as reported for a variant value.
_INTEGER = "BIGINT"
_STRING = "STRING"
_BOOLEAN = "BOOLEAN"

# The parser stops after the first JSON value, so the payload is parsed as the
# first element of an array that ends in this text: it is only found where the
# payload was read to its end.
_END = "#end of payload#"
_MAX_MS = (1 << 63) // 1000 - 1  # timestamps hold microseconds in a long


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$[0].{name}", "variant")


def _json_type(v: Column, name: str) -> Column:
    """JSON type of one top-level field (null when the field is absent)."""
    return F.schema_of_variant(_field(v, name))


def _typed(v: Column, name: str, json_type: str, spark_type: str) -> Column:
    """The field converted to ``spark_type`` when its JSON type matches, else null."""
    return F.when(_json_type(v, name) == json_type, F.variant_get(v, f"$[0].{name}", spark_type))


def _number_text(v: Column, name: str) -> Column:
    """A decimal given as text (or as a JSON number), as a finite double or null."""
    return parse_decimal(F.try_variant_get(v, f"$[0].{name}", "string"))


def spread(
    messages: DataFrame, partitions: int | None = None, source: DataFrame | None = None
) -> DataFrame:
    """Spreads an under-split source over the cluster before parsing.

    Parsing JSON is the costly step.  A batch source that arrives in fewer
    partitions than the cluster has cores (a few large files, or one large
    row group) is redistributed round-robin first; a large landed table
    already has more splits than cores and is left as it is, without a
    shuffle.  A stream is spread only when ``partitions`` is given (a file
    stream of few large files); a Kafka stream should rather set the
    source's ``minPartitions``.

    ``source`` is the plain scan ``messages`` derives from through narrow
    operations (a broadcast filter); its split count is read instead, so
    that planning the check never runs a stage of ``messages``.
    """
    if messages.isStreaming:
        return messages.repartition(partitions) if partitions else messages
    cores = messages.sparkSession.sparkContext.defaultParallelism
    probe = source if source is not None else messages
    if probe.rdd.getNumPartitions() >= cores:
        return messages
    return messages.repartition(cores)


def classify(messages: DataFrame, time_as_text: bool = False) -> DataFrame:
    """Envelope columns plus ``_d``: the reason (null when accepted) and the
    decoded fields of every message.

    The payload is parsed once, in its own projection (``_v``); the reason
    and every field read that parsed value.  ``time_as_text`` also takes a trade
    time given as text, if that is 1 to 15 digits and nothing else.
    """
    value = F.col("value")
    text = value.cast("string")
    utf8 = F.is_valid_utf8(text)
    staged = messages.select(
        "*", utf8.alias("_utf8"), text.rlike(r"^[ \t\r\n]*\{").alias("_brace"),
        F.when(utf8 & ~text.contains(_END), F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))).alias("_v"),
    )
    v = F.col("_v")
    whole = F.coalesce(F.try_variant_get(v, "$[1]", "string") == _END, F.lit(False))
    trade_time = _typed(v, "tradeTime", _INTEGER, "bigint")
    if time_as_text:
        digits = _typed(v, "tradeTime", _STRING, "string")
        trade_time = F.coalesce(trade_time, F.when(digits.rlike(r"\A[0-9]{1,15}\z"), digits.try_cast("bigint")))
    reason = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(~F.col("_utf8"), F.lit("not_utf8"))
        .when(~whole, F.lit("not_json"))
        .when(~F.col("_brace"), F.lit("not_object"))
        .when(~F.coalesce(trade_time.between(-_MAX_MS, _MAX_MS), F.lit(False)), F.lit("no_trade_time"))
        .when(F.coalesce(_json_type(v, "symbol") != _STRING, F.lit(True)), F.lit("no_symbol"))
    )
    decoded = F.struct(
        reason.alias("reason"),
        _typed(v, "symbol", _STRING, "string").alias("symbol"),
        _typed(v, "tradeId", _INTEGER, "bigint").alias("trade_id"),
        trade_time.alias("trade_time_ms"),
        _number_text(v, "price").alias("price"),
        _number_text(v, "quantity").alias("quantity"),
        _typed(v, "isBuyerMaker", _BOOLEAN, "boolean").alias("is_buyer_maker"),
        _typed(v, "maker", _BOOLEAN, "boolean").alias("maker"),
    )
    return staged.select(*messages.columns, decoded.alias("_d"))


def _where(classified: DataFrame, accepted_rows: bool) -> DataFrame:
    """Rows of one side of the split, with ``_d`` kept.

    Written as an ``explode`` of a zero- or one-element array rather than a
    filter: the optimizer pushes filters below projections by inlining them,
    which would parse each payload a second time; a generator is a barrier
    it does not inline into.
    """
    side = F.col("_d.reason").isNull() if accepted_rows else F.col("_d.reason").isNotNull()
    keep = [c for c in classified.columns if c != "_d"]
    return classified.select(*keep, F.explode(F.when(side, F.array("_d"))).alias("_d"))


def accepted(classified: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Typed trades of the accepted messages (``TRADE_COLUMNS``).

    ``keep_arrival`` also keeps the broker ``timestamp`` after ``offset``,
    for jobs that order trades by arrival.
    """
    arrival = ["timestamp"] if keep_arrival else []
    return _where(classified, True).select(
        "topic",
        "partition",
        "offset",
        *arrival,
        F.col("_d.symbol").alias("symbol"),
        F.col("_d.trade_id").alias("trade_id"),
        from_epoch_ms("_d.trade_time_ms").alias("trade_time"),
        F.col("_d.price").alias("price"),
        F.col("_d.quantity").alias("quantity"),
        F.col("_d.is_buyer_maker").alias("is_buyer_maker"),
        F.col("_d.maker").alias("maker"),
    )


def rejected(classified: DataFrame) -> DataFrame:
    """Messages that cannot become trades, with their raw value and reason."""
    return _where(classified, False).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("value").alias("raw_value"),
        F.col("_d.reason").alias("reason"),
    )


def decode_trades(messages: DataFrame) -> DataFrame:
    """Accepted messages as typed trades; repeated messages stay repeated."""
    out = accepted(classify(spread(messages)))
    assert tuple(out.columns) == TRADE_COLUMNS
    return out


def quarantine(messages: DataFrame) -> DataFrame:
    """Rejected messages with the first reason that applies."""
    return rejected(classify(spread(messages)))
