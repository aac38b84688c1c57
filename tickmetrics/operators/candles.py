"""Candles: open, high, low and close price per symbol and window, without holes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmetrics.functions.time import epoch_ms, floor_bucket

LONGEST_FILL_MS = 86_400_000  # a symbol silent for longer than a day is not drawn through


def trade_candles(trades: DataFrame, width_ms: int) -> DataFrame:
    """``symbol, timestamp, open, high, low, close, trades, volume, taker_buy_volume``.

    Only trades with a price count.  The first and last are found by trade time,
    then trade id, then price, in one aggregate that is combined before the
    shuffle.  Windows without trades repeat the close before them, unless the
    next candle starts more than ``LONGEST_FILL_MS`` later.
    """
    priced = trades.where(F.col("price").isNotNull())
    moment = F.struct("trade_time", "trade_id", "price")
    bought = F.when(~F.col("is_buyer_maker"), F.col("quantity"))
    candles = priced.groupBy("symbol", floor_bucket(epoch_ms("trade_time"), width_ms).alias("timestamp")).agg(
        F.min(moment)["price"].alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(moment)["price"].alias("close"),
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("volume"),
        F.coalesce(F.sum(bought), F.lit(0.0)).alias("taker_buy_volume"),
    )
    following = F.lead("timestamp").over(Window.partitionBy("symbol").orderBy("timestamp"))
    until = F.when(following - F.col("timestamp") <= LONGEST_FILL_MS, following - width_ms)
    starts = F.sequence("timestamp", F.coalesce(until, F.col("timestamp")), F.lit(width_ms).cast("long"))
    spread = candles.withColumn("starts", starts).withColumn("start", F.explode("starts"))
    empty = F.col("start") > F.col("timestamp")
    prices = [F.when(empty, F.col("close")).otherwise(F.col(c)).alias(c) for c in ("open", "high", "low", "close")]
    sums = [F.when(empty, 0).otherwise(F.col(c)).alias(c) for c in ("trades", "volume", "taker_buy_volume")]
    return spread.select("symbol", F.col("start").alias("timestamp"), *prices, *sums)
