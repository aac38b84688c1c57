"""Micro-batch semantics computed in batch: which trades a streaming run sees
in which micro-batch, which it drops as late, and what it emits.

A run with a 10-second trigger puts every trade into the batch of its
arrival interval: ``floor(broker time ms / 10,000)``, numbered ``k = 0, 1,
...`` over the intervals that hold trades.  The watermark in force for batch
``k`` is the largest event time of the batches before ``k`` minus the delay
(none for ``k = 0``).  A trade whose window ended at or before that
watermark is dropped; any other trade, however late, revises its window.

All of this is expressed with joins, aggregates and windows over data that
Spark partitions: trades are never ordered globally.  The only ordered scans
run over the per-interval summary (one row per 10-second interval that holds
trades), first within a day and then over the per-day totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmetrics.functions.time import epoch_ms, floor_bucket
from tickmetrics.operators.universe import bounded_broadcast
from tickmetrics.model import BAR_WIDTH_MS, TRIGGER_INTERVAL_MS, WATERMARK_DELAY_MS

INTERVALS_PER_BLOCK = 8_640  # one day of 10-second intervals


def batch_table(
    trades: DataFrame,
    trigger_ms: int = TRIGGER_INTERVAL_MS,
    delay_ms: int = WATERMARK_DELAY_MS,
) -> DataFrame:
    """One row per micro-batch: ``interval, batch_index, trades,
    max_trade_time_ms`` (largest event time up to and including the batch)
    and ``watermark_ms`` (in force while the batch runs).

    ``trades`` needs the broker ``timestamp`` and ``trade_time``.
    """
    per_interval = (
        trades.select(
            F.floor(epoch_ms("timestamp") / trigger_ms).cast("long").alias("interval"),
            epoch_ms("trade_time").alias("tt"),
        )
        .groupBy("interval")
        .agg(F.count(F.lit(1)).alias("trades"), F.max("tt").alias("batch_max"))
        .withColumn("block", F.floor(F.col("interval") / INTERVALS_PER_BLOCK).cast("long"))
    )
    in_block = Window.partitionBy("block").orderBy("interval")
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    through = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = per_interval.select(
        "interval",
        "block",
        "trades",
        (F.row_number().over(in_block) - 1).alias("local_index"),
        F.max("batch_max").over(before).alias("local_before"),
        F.max("batch_max").over(through).alias("local_through"),
    )
    # Per-day totals: a handful of rows per day of data, scanned in order.
    blocks = per_interval.groupBy("block").agg(
        F.count(F.lit(1)).alias("n"), F.max("batch_max").alias("block_max")
    )
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "block",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"),
        F.max("block_max").over(earlier).alias("prior_max"),
    )
    seen_before = F.greatest(F.col("prior_max"), F.col("local_before"))
    out = local.join(offsets, "block").select(
        "interval",
        (F.col("offset") + F.col("local_index")).cast("long").alias("batch_index"),
        "trades",
        F.greatest(F.col("prior_max"), F.col("local_through")).alias("max_trade_time_ms"),
        (seen_before - F.lit(delay_ms)).alias("watermark_ms"),
    )
    # The watermark of the previous batch, by an equi-join of the (small)
    # batch table to itself on the next index.
    previous = out.select(
        (F.col("batch_index") + 1).alias("batch_index"), F.col("watermark_ms").alias("previous_watermark_ms")
    )
    return out.join(previous, "batch_index", "left").select(
        "interval", "batch_index", "trades", "max_trade_time_ms", "watermark_ms", "previous_watermark_ms"
    )


def assign_batches(
    trades: DataFrame,
    width_ms: int = BAR_WIDTH_MS,
    trigger_ms: int = TRIGGER_INTERVAL_MS,
    delay_ms: int = WATERMARK_DELAY_MS,
    late_filter_lag: int = 0,
) -> DataFrame:
    """Every trade with ``batch_index``, ``watermark_ms`` (the one that
    decides lateness), its window start (``timestamp_ms``) and ``dropped``.

    With ``late_filter_lag=0`` a trade of batch ``k`` is late against the
    watermark in force for batch ``k``.  Spark's stateful operators filter
    late rows with the previous batch's watermark (while evicting state with
    the current one); ``late_filter_lag=1`` reproduces a real run exactly.
    """
    if late_filter_lag not in (0, 1):
        raise ValueError("late_filter_lag must be 0 or 1")
    deciding = "watermark_ms" if late_filter_lag == 0 else "previous_watermark_ms"
    # One row per 10-second interval with trades: bounded by the time span,
    # not the volume, and broadcast after a count so that a busy interval is
    # never gathered into one task by a shuffle.
    batches = bounded_broadcast(
        batch_table(trades, trigger_ms, delay_ms).select(
            "interval", "batch_index", F.col(deciding).alias("watermark_ms")
        )
    )
    tt = epoch_ms("trade_time")
    keyed = trades.withColumn(
        "interval", F.floor(epoch_ms("timestamp") / trigger_ms).cast("long")
    ).withColumn("timestamp_ms", floor_bucket(tt, width_ms))
    out = keyed.join(batches, "interval").drop("interval")
    window_end = F.col("timestamp_ms") + F.lit(width_ms)
    return out.withColumn(
        "dropped", F.coalesce(window_end <= F.col("watermark_ms"), F.lit(False))
    )


def late_trades(assigned: DataFrame) -> DataFrame:
    """The trades a run drops, with their batch and the watermark that dropped them."""
    return assigned.where("dropped").select(
        "topic",
        "partition",
        "offset",
        "symbol",
        "trade_id",
        "trade_time",
        "batch_index",
        "watermark_ms",
    )


def watermark_progress(trades: DataFrame, assigned: DataFrame) -> DataFrame:
    """Per batch: trades in, largest event time so far, watermark, rows dropped."""
    dropped = assigned.where("dropped").groupBy("batch_index").agg(
        F.count(F.lit(1)).alias("dropped")
    )
    return (
        batch_table(trades)
        .drop("previous_watermark_ms")
        .join(dropped, "batch_index", "left")
        .select(
            "batch_index",
            F.col("trades").cast("long").alias("trades"),
            "max_trade_time_ms",
            "watermark_ms",
            F.coalesce(F.col("dropped"), F.lit(0)).cast("long").alias("dropped"),
        )
    )


def update_log(assigned: DataFrame) -> DataFrame:
    """The update-mode output: per batch, the running bar of every window the
    batch changed.

    Each (symbol, window, batch) is first reduced to mergeable partial
    state (counts, sums, extremes and the centred second moment of price) by
    a map-side-combined aggregate.  The running bars are then merged over
    the few batches that touched each window.  Price variance is merged with
    the pairwise (Chan et al.) update, centred on the window's first batch
    mean so that it does not lose precision on large prices.
    """
    kept = assigned.where(~F.col("dropped"))
    price, qty = F.col("price"), F.col("quantity")
    partial = kept.groupBy("symbol", "timestamp_ms", "batch_index").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(qty).alias("qn"),
        F.sum(qty).alias("qs"),
        F.count(price).alias("pn"),
        F.avg(price).alias("pmean"),
        F.max(price).alias("pmax"),
        F.min(price).alias("pmin"),
        (F.var_pop(price) * F.count(price)).alias("pm2"),
        F.sum(price * qty).alias("pq"),
    )
    order = Window.partitionBy("symbol", "timestamp_ms").orderBy("batch_index")
    run = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    centre = F.first("pmean", ignorenulls=True).over(run)
    dev = F.col("pmean") - F.col("_c")
    staged = partial.withColumn("_c", centre).select(
        "*",
        (F.col("pn") * dev).alias("_s"),
        (F.col("pn") * dev * dev).alias("_q"),
    )
    cum = staged.select(
        "batch_index",
        "symbol",
        F.col("timestamp_ms").alias("timestamp"),
        F.sum("n").over(run).alias("trade_count"),
        F.sum("qn").over(run).alias("_qn"),
        F.sum("qs").over(run).alias("total_trade_volume"),
        F.sum("pn").over(run).alias("_pn"),
        F.sum(F.col("pn") * F.col("pmean")).over(run).alias("_ps"),
        F.max("pmax").over(run).alias("_pmax"),
        F.min("pmin").over(run).alias("_pmin"),
        F.sum("pm2").over(run).alias("_m2"),
        F.sum("_s").over(run).alias("_ss"),
        F.sum("_q").over(run).alias("_qq"),
        F.sum("pq").over(run).alias("_pq"),
    )
    m2 = F.col("_m2") + F.col("_qq") - F.col("_ss") * F.col("_ss") / F.col("_pn")
    volume = F.col("total_trade_volume")
    return cum.select(
        "batch_index",
        "symbol",
        "timestamp",
        "trade_count",
        "total_trade_volume",
        F.when(F.col("_qn") > 0, volume / F.col("_qn")).alias("avg_trade_size"),
        F.when(F.col("_pn") > 0, F.col("_ps") / F.col("_pn")).alias("rolling_avg_price"),
        (F.col("_pmax") - F.col("_pmin")).alias("price_momentum"),
        F.when(F.col("_pn") >= 2, F.sqrt(F.greatest(m2, F.lit(0.0)) / (F.col("_pn") - 1))).alias(
            "price_volatility"
        ),
        (F.col("_pmax") - F.col("_pmin")).alias("price_range"),
        F.when(volume != 0, F.col("_pq") / volume).alias("vwap"),
    )

