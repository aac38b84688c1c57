"""Stretches in which no message arrived at all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmetrics.model import BAR_WIDTH_MS

MIN_SILENCE_MS = 300_000


def silences(arrivals: DataFrame, min_silence_ms: int = MIN_SILENCE_MS) -> DataFrame:
    """``silent_from, silent_until, silent_ms, empty_windows`` of every two consecutive
    values of ``timestamp`` more than ``min_silence_ms`` apart.

    Two arrivals within one slot of that length are never so far apart.  So only
    each slot's first and last arrival are put in order: one row per five minutes,
    however many messages there are.
    """
    width, minute = int(min_silence_ms) * 1000, BAR_WIDTH_MS * 1000
    at = F.unix_micros("timestamp").alias("at")
    slots = arrivals.select(at).groupBy((F.col("at") - F.pmod("at", F.lit(width))).alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    gaps = slots.select(F.lag("last").over(Window.orderBy("slot")).alias("from"), F.col("first").alias("until"))
    gaps = gaps.where(F.col("until") - F.col("from") > width)
    whole = (F.col("until") - F.pmod("until", F.lit(minute))) - (F.col("from") + F.pmod(-F.col("from"), F.lit(minute)))
    return gaps.select(
        F.timestamp_micros("from").alias("silent_from"),
        F.timestamp_micros("until").alias("silent_until"),
        F.call_function("div", F.col("until") - F.col("from"), F.lit(1000)).alias("silent_ms"),
        F.greatest(F.call_function("div", whole, F.lit(minute)), F.lit(0)).cast("long").alias("empty_windows"),
    )
