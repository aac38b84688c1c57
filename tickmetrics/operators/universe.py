"""Restricting data to the tracked symbol universe.

The universe is a DataFrame (the ``symbols`` table), not a literal list, so
it may be large: membership is a left semi join.  The universe is broadcast
only after counting it: a list of at most ``BROADCAST_MAX_ROWS`` keys is a
few megabytes on every executor and the large side is never shuffled (one
topic may hold a third of all messages, which a shuffle by topic would send
to one task).  A larger universe falls back to a shuffled join, whose skewed
partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(keys: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``keys`` marked for broadcast when it has at most ``max_rows`` rows.

    The count is one small job over the dimension table, so the broadcast is
    backed by a checked size rather than an estimate.
    """
    return F.broadcast(keys) if keys.count() <= max_rows else keys


def tracked_symbols(symbols: DataFrame) -> DataFrame:
    """``symbol`` of every tracked pair."""
    return symbols.where(F.col("tracked")).select("symbol")


def tracked_topics(symbols: DataFrame) -> DataFrame:
    """``topic`` of every tracked pair."""
    return symbols.where(F.col("tracked")).select("topic")


def on_tracked_topics(rows: DataFrame, symbols: DataFrame) -> DataFrame:
    """Rows whose ``topic`` is a tracked pair's topic (exact match)."""
    keys = bounded_broadcast(tracked_topics(symbols).distinct())
    return rows.join(keys, "topic", "left_semi").select(*rows.columns)


def of_tracked_symbols(rows: DataFrame, symbols: DataFrame) -> DataFrame:
    """Rows whose ``symbol`` is a tracked pair (exact match; null never matches)."""
    keys = bounded_broadcast(tracked_symbols(symbols).distinct())
    return rows.join(keys, "symbol", "left_semi").select(*rows.columns)


def topics_of(symbols: DataFrame, topics: list[str] | None) -> DataFrame:
    """A one-column DataFrame of topics: the given list, or every tracked topic."""
    if topics is None:
        return bounded_broadcast(tracked_topics(symbols).distinct())
    spark = symbols.sparkSession
    return F.broadcast(spark.createDataFrame([(t,) for t in topics], "topic string").distinct())
