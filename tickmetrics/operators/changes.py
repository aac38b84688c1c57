"""Earliest/latest bars in a lookback, and percentage changes per symbol.

The lookback for an interval of width ``w`` ending at ``now`` is
``now - 2w <= timestamp <= now`` with both ends included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmetrics.functions.display import change_direction, format_pct
from tickmetrics.functions.numbers import pct_change
from tickmetrics.model import interval_ms
from tickmetrics.sources.metrics import latest_revision

LOOKBACK_FACTOR = 2


def lookback_start(now: int, width_ms: int) -> int:
    return now - LOOKBACK_FACTOR * width_ms


def in_lookback(values: DataFrame, now: int, width_ms: int) -> DataFrame:
    """Rows whose window start lies in the lookback (a literal range, so it
    is pushed down to the Parquet scan)."""
    return values.where(F.col("timestamp").between(lookback_start(now, width_ms), now))


def endpoints(
    values: DataFrame, now: int, intervals: Sequence[str], latest: bool = True
) -> DataFrame:
    """``interval, symbol, first_timestamp, last_timestamp, earliest, latest``.

    ``values`` has ``symbol, timestamp, value, batch_id``.  The widest
    lookback is read once; each bar is then fanned out to the intervals
    whose lookback contains it (at most ``len(intervals)`` copies of a small,
    already filtered set), and one aggregate computes every interval.
    ``min_by``/``max_by`` replace a sort: the value of the bar with the
    smallest and largest timestamp is kept even when it is null.
    """
    widths = {name: interval_ms(name) for name in intervals}
    ranged = in_lookback(values, now, max(widths.values()))
    if latest:
        ranged = latest_revision(ranged)
    spans = F.array(
        *[
            F.struct(F.lit(name).alias("interval"), F.lit(lookback_start(now, w)).alias("lo"))
            for name, w in widths.items()
        ]
    )
    fanned = (
        ranged.select("symbol", "timestamp", "value", F.explode(spans).alias("_s"))
        .where(F.col("timestamp") >= F.col("_s.lo"))
        .select(F.col("_s.interval").alias("interval"), "symbol", "timestamp", "value")
    )
    return fanned.groupBy("interval", "symbol").agg(
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.min_by("value", "timestamp").alias("earliest"),
        F.max_by("value", "timestamp").alias("latest"),
    )


def join_changes(price_ends: DataFrame, volume_ends: DataFrame) -> DataFrame:
    """Left outer equi-join of volume endpoints onto price endpoints.

    Both sides hold one row per (interval, symbol), so the join is small; a
    symbol without volume bars keeps null volumes and a symbol with only
    volume bars is dropped.  Adaptive execution picks the join strategy from
    the measured sizes.
    """
    p = price_ends.select(
        "interval",
        "symbol",
        F.col("earliest").alias("earliest_price"),
        F.col("latest").alias("latest_price"),
    )
    v = volume_ends.select(
        "interval",
        "symbol",
        F.col("earliest").alias("earliest_volume"),
        F.col("latest").alias("latest_volume"),
    )
    return p.join(v, ["interval", "symbol"], "left")


def with_changes(joined: DataFrame) -> DataFrame:
    """Adds ``price_change`` and ``volume_change`` in percent."""
    return joined.withColumn("price_change", pct_change("earliest_price", "latest_price")).withColumn(
        "volume_change", pct_change("earliest_volume", "latest_volume")
    )


def market_changes(
    price_values: DataFrame, volume_values: DataFrame, now: int, intervals: Sequence[str]
) -> DataFrame:
    """``interval, symbol, price_change, volume_change`` for each interval."""
    joined = join_changes(
        endpoints(price_values, now, intervals), endpoints(volume_values, now, intervals)
    )
    return with_changes(joined).select("interval", "symbol", "price_change", "volume_change")


def rank_movers(changes: DataFrame, sort_by: str = "price", descending: bool = True) -> DataFrame:
    """Adds ``rank`` 1..n by the chosen change (null read as 0), ties by symbol.

    The input holds one row per symbol, so the single ordered partition the
    ranking needs is as large as the symbol universe, never the trade data.
    """
    if sort_by not in ("price", "volume"):
        raise ValueError(f"sort_by must be 'price' or 'volume', not {sort_by!r}")
    key = F.coalesce(F.col(f"{sort_by}_change"), F.lit(0.0))
    order = Window.orderBy(key.desc() if descending else key.asc(), F.col("symbol").asc())
    return changes.withColumn("rank", F.row_number().over(order))


def format_changes(changes: DataFrame) -> DataFrame:
    """Adds display text and direction for both changes."""
    return (
        changes.withColumn("price_text", format_pct("price_change"))
        .withColumn("volume_text", format_pct("volume_change"))
        .withColumn("price_direction", change_direction("price_change"))
        .withColumn("volume_direction", change_direction("volume_change"))
    )
