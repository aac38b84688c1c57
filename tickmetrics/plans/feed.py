"""Queries over the raw exchange feed: the collector's work as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmetrics.model import SYMBOLS_SCHEMA
from tickmetrics.operators import ingest
from tickmetrics.session import stage
from tickmetrics.sources import sinks
from tickmetrics.sources.feed import landed_feed, set_aside_events, usable_events
from tickmetrics.sources.tables import read_table


def scan_raw_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed events with their identity and time present, read with the fixed schema.

    Events missing symbol, trade id or trade time are set aside; see
    :func:`set_aside_feed`.
    """
    return usable_events(landed_feed(spark, tables_dir))


def set_aside_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed events missing their identity or time."""
    return set_aside_events(landed_feed(spark, tables_dir))


def normalize_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed event reduced to the seven wire fields."""
    return ingest.normalize_trades(landed_feed(spark, tables_dir))


def encode_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every normalised feed event serialised as wire JSON text."""
    return ingest.encode_trades(ingest.normalize_trades(landed_feed(spark, tables_dir)))


def cast_numerics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed price and quantity text with their parsed doubles."""
    return ingest.cast_numerics(landed_feed(spark, tables_dir))


def publish_trades_to_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One keyless message per tracked feed event, routed to its symbol's topic.

    Write the result with :func:`tickmetrics.sources.sinks.publish`.
    """
    symbols = read_table(spark, tables_dir, "symbols", SYMBOLS_SCHEMA)
    return ingest.publish_messages(landed_feed(spark, tables_dir), symbols)


def resend_lost_trades(feed: DataFrame, symbols: DataFrame, topics: str) -> tuple[DataFrame, DataFrame]:
    """Sends every tracked trade of ``feed`` that has no message in the folder ``topics`` again.

    Returns the lost trades and, per topic, how many of them were sent now and
    how many failed again.  Those are found by the next recovery.
    """
    arrived = feed.sparkSession.read.parquet(topics)
    lost = stage(ingest.lost_trades(feed, symbols, arrived), "lost_trades")
    newest = arrived.agg(F.max("offset")).first()[0]
    messages = ingest.with_envelope(lost.select("topic", "value"), 0 if newest is None else newest + 1)
    return lost, sinks.send(messages, topics)
