"""The raw exchange trade feed as the collector receives it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmetrics.model import FEED_SCHEMA
from tickmetrics.sources.tables import read_table, stream_table

IDENTITY = ("symbol", "trade_id", "trade_time")


def landed_feed(spark: SparkSession, tables_dir: str, stream: bool = False) -> DataFrame:
    """The landed feed with its fixed schema (never inferred)."""
    if stream:
        return stream_table(spark, tables_dir, "feed_events", FEED_SCHEMA)
    return read_table(spark, tables_dir, "feed_events", FEED_SCHEMA)


def _complete() -> F.Column:
    cond = F.lit(True)
    for c in IDENTITY:
        cond = cond & F.col(c).isNotNull()
    return cond


def usable_events(feed: DataFrame) -> DataFrame:
    """Events with symbol, trade id and trade time present; all columns as landed."""
    return feed.where(_complete()).select(*FEED_SCHEMA.fieldNames())


def set_aside_events(feed: DataFrame) -> DataFrame:
    """Events missing their identity or time, kept readable for inspection."""
    return feed.where(~_complete())
