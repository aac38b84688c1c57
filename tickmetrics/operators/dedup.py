"""Repeated deliveries of the same trade.

A trade is identified by ``(symbol, trade_id)``; the same id under two
symbols is two trades.  Rows without a trade id cannot be matched and are
all kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmetrics.model import WATERMARK_DELAY_MS

KEY = ("symbol", "trade_id")
ROWS_AT_ONCE = 1 << 16  # searched for repeats before the shuffle
KEY_GROUPS = 1 << 10  # a micro-batch of a hundred million trades has a hundred thousand in each
TRADE_FIELDS = ("trade_time", "price", "quantity", "is_buyer_maker", "maker")


def first_arrivals(trades: DataFrame, arrival: tuple[str, ...] = ("timestamp", "offset")) -> DataFrame:
    """Batch deduplication: per key, the row that arrived first.

    Arrival order is broker timestamp, then offset (then topic and partition,
    so the pick is deterministic).  Planned as a hash aggregate of
    ``min(struct(arrival..., row))``: partial aggregation collapses repeats
    before the shuffle, and a hot key never gathers its rows in one place.
    """
    order = [*arrival, *[c for c in ("topic", "partition") if c not in arrival]]
    rest = [c for c in trades.columns if c not in order and c not in KEY]
    row = F.struct(*order, *rest)
    # a row without an id is its own key; its exact copies are counted and unfolded again
    alone = F.when(F.col("trade_id").isNull(), row).alias("_alone")
    first = trades.groupBy(*KEY, alone).agg(F.min(row).alias("_f"), F.count(F.lit(1)).alias("_n"))
    copies = F.when(F.col("trade_id").isNull(), F.col("_n").cast("int")).otherwise(1)
    unfolded = first.select(*KEY, F.explode(F.array_repeat("_f", copies)).alias("_f"))
    return unfolded.select(*[c if c in KEY else F.col(f"_f.{c}").alias(c) for c in trades.columns])


def _firsts(table):
    """The earliest row of each ``(symbol, trade_id)`` of an Arrow table, by broker
    timestamp, then offset; rows without a trade id all stay."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    table = table.sort_by([("timestamp", "ascending"), ("offset", "ascending")])
    index = np.arange(table.num_rows, dtype=np.int64)
    alone = pc.if_else(pc.is_null(table["trade_id"]), pa.array(index), None)
    keys = table.select(KEY).append_column("_alone", alone).append_column("_i", pa.array(index))
    return table.take(keys.group_by([*KEY, "_alone"]).aggregate([("_i", "min")])["_i_min"])


def _firsts_of_stretches(batches):
    """The earliest row of each key within every ``ROWS_AT_ONCE`` rows."""
    import pyarrow as pa

    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= ROWS_AT_ONCE:
            yield from _firsts(pa.Table.from_batches(held)).to_batches()
            held, n = [], 0
    if held:
        yield from _firsts(pa.Table.from_batches(held)).to_batches()


def precombine(trades: DataFrame) -> DataFrame:
    """Drops repeats that lie close to each other within a partition.

    Applied before a shuffle by key, it keeps a trade that is repeated very often
    from filling one task, as partial aggregation does in a batch.  A task holds
    ``ROWS_AT_ONCE`` rows, however many it reads.
    """
    return trades.mapInArrow(_firsts_of_stretches, trades.schema)


def first_in_batch(trades: DataFrame) -> DataFrame:
    """The first arrival of each key within a micro-batch; rows without a trade id all stay.

    Spark has no stateless operator for this on a stream, so it is an Arrow
    function (executors need pyarrow).  Keys are dealt to ``KEY_GROUPS`` groups,
    which Spark sorts apart, on disk if need be; Python holds one at a time.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(trades.schema)  # names UTC where the session may name its own time zone
    own_row = F.when(F.col("trade_id").isNull(), F.col("offset"))
    group = F.pmod(F.xxhash64(*KEY, own_row), F.lit(KEY_GROUPS))
    return precombine(trades).groupBy(group).applyInArrow(lambda rows: _firsts(rows).cast(schema), trades.schema)


def dedup_stream(trades: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Streaming deduplication on ``(symbol, trade_id)`` within the watermark.

    ``trades`` carry the broker ``timestamp`` and ``offset``: of a key's copies
    in one micro-batch the first to arrive is kept, however rows are shuffled.
    ``dropDuplicatesWithinWatermark`` then drops those whose key came in an
    earlier batch, and forgets a key once the watermark passes its event time,
    so state stays bounded.  Rows without a trade id get a per-row key so that
    none of them is dropped.
    """
    keyed = first_in_batch(trades).withColumn("_row_key", F.when(F.col("trade_id").isNull(), F.expr("uuid()")))
    return (
        keyed.withWatermark("trade_time", f"{int(delay_ms)} milliseconds")
        .dropDuplicatesWithinWatermark([*KEY, "_row_key"])
        .drop("_row_key")
    )


def duplicate_report(trades: DataFrame) -> DataFrame:
    """Trades delivered more than once: copies, distinct offsets, and whether
    all copies agree on the trade fields (nulls equal).

    Two map-side-combined aggregates: per message (topic, partition, offset),
    then per trade.  Agreement is tested as ``min(fields) <=> max(fields)``,
    which needs no per-trade list of values.
    """
    fields = F.struct(*[F.col(c) for c in TRADE_FIELDS])
    per_message = (
        trades.where(F.col("trade_id").isNotNull())
        .groupBy(*KEY, "topic", "partition", "offset")
        .agg(F.count(F.lit(1)).alias("n"), F.min(fields).alias("lo"), F.max(fields).alias("hi"))
    )
    per_trade = per_message.groupBy(*KEY).agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("distinct_offsets"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    return per_trade.where(F.col("copies") >= 2).select(
        *KEY, "copies", "distinct_offsets", F.col("lo").eqNullSafe(F.col("hi")).alias("identical")
    )

