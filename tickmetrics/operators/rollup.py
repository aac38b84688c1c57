"""Regrouping one-minute bars into coarser buckets, and the chart series limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmetrics.functions.time import floor_bucket
from tickmetrics.model import SERIES_LIMIT

ROLLUP_COLUMNS = ("symbol", "bucket", "avg_value", "max_value", "min_value")


def with_bucket(values: DataFrame, width_ms: int) -> DataFrame:
    """Adds ``bucket``: the epoch-aligned start of the bar's coarser bucket."""
    return values.withColumn("bucket", floor_bucket("timestamp", width_ms))


def rollup(values: DataFrame, width_ms: int, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Unweighted avg, max and min of ``value`` per key and bucket.

    Nulls are ignored (all-null buckets give null); buckets without bars do
    not appear.  Volume is averaged, not summed, and VWAP is not reweighted:
    this is a regrouping of stored bars, not a recomputation from trades.
    Partial aggregation runs before the shuffle.
    """
    return (
        with_bucket(values, width_ms)
        .groupBy(*keys, "bucket")
        .agg(
            F.avg("value").alias("avg_value"),
            F.max("value").alias("max_value"),
            F.min("value").alias("min_value"),
        )
    )


def rollup_with_counts(values: DataFrame, width_ms: int) -> DataFrame:
    """As :func:`rollup`, plus ``stored_rows``: rows that fell in the bucket."""
    return (
        with_bucket(values, width_ms)
        .groupBy("symbol", "bucket")
        .agg(
            F.avg("value").alias("avg_value"),
            F.max("value").alias("max_value"),
            F.min("value").alias("min_value"),
            F.count(F.lit(1)).alias("stored_rows"),
        )
    )


def newest_buckets(rolled: DataFrame, k: int = SERIES_LIMIT, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Per key, the ``k`` newest buckets, numbered 1..n oldest first.

    ``row_number`` over a descending order with ``rn <= k`` is planned as a
    per-partition group limit before the window, so at most ``k`` rows per
    key reach the final numbering.  Rows per key are bounded by the number of
    buckets in the stored span, not by trade volume.
    """
    newest_first = Window.partitionBy(*keys).orderBy(F.col("bucket").desc())
    kept = rolled.withColumn("_rn", F.row_number().over(newest_first)).where(F.col("_rn") <= k)
    oldest_first = Window.partitionBy(*keys).orderBy("bucket")
    return kept.drop("_rn").withColumn("position", F.row_number().over(oldest_first))


def series_for_symbol(rolled_one_symbol: DataFrame, k: int = SERIES_LIMIT) -> DataFrame:
    """The chart series of one symbol: its ``k`` newest buckets, oldest first.

    Planned as a top-k (``TakeOrderedAndProject``) and a sort of at most
    ``k`` rows.
    """
    return rolled_one_symbol.orderBy(F.col("bucket").desc()).limit(k).orderBy("bucket")
