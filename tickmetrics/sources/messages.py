"""Broker messages: one topic per symbol, JSON trade in the value.

Offline the landed ``trade_messages`` table stands in for the topics; with a
broker, :func:`kafka_messages` subscribes to the same topics and yields the
same envelope columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickmetrics.model import MESSAGE_SCHEMA
from tickmetrics.operators.universe import topics_of
from tickmetrics.sources.tables import read_table, stream_table

ENVELOPE = ("topic", "partition", "offset", "timestamp", "value")


def landed_messages(
    spark: SparkSession, tables_dir: str, stream: bool = False, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The landed message table, as a batch or as a stream, with its fixed schema."""
    if stream:
        return stream_table(spark, tables_dir, "trade_messages", MESSAGE_SCHEMA, max_files_per_trigger)
    return read_table(spark, tables_dir, "trade_messages", MESSAGE_SCHEMA)


def kafka_messages(
    spark: SparkSession,
    brokers: str,
    topics: Sequence[str],
    starting_offsets: str = "latest",
    stream: bool = True,
    min_partitions: int | None = None,
) -> DataFrame:
    """Messages of ``topics`` from a Kafka cluster (needs the Kafka connector).

    ``starting_offsets`` is ``earliest`` or ``latest``; a batch read runs to
    the latest offsets.  Each topic has one partition and one topic may
    carry a large share of all trades, so ``min_partitions`` (e.g. the
    cluster's core count) splits large offset ranges into several tasks at
    the source, without a shuffle.
    """
    reader = spark.readStream if stream else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    if min_partitions:
        reader = reader.option("minPartitions", int(min_partitions))
    return reader.load().select(*ENVELOPE)


def scan_topics(messages: DataFrame, symbols: DataFrame, topics: Sequence[str] | None = None) -> DataFrame:
    """Envelope columns of the messages on ``topics`` (default: every tracked topic).

    Membership is a left semi join against the topic list, so a long list
    costs no more than a short one; works on batch and streaming messages.
    """
    wanted = topics_of(symbols, list(topics) if topics is not None else None)
    return messages.join(wanted, "topic", "left_semi").select(*ENVELOPE)


def union_topics(per_topic: Sequence[DataFrame]) -> DataFrame:
    """One message stream from per-topic streams: a union that keeps repeats."""
    if not per_topic:
        raise ValueError("no topics to combine")
    out = per_topic[0].select(*ENVELOPE)
    for df in per_topic[1:]:
        out = out.unionByName(df.select(*ENVELOPE))
    return out
