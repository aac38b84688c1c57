"""Feed jobs against plain SQL, and the wire round trip."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck, rows_of
from tickmetrics.operators import decode as dec
from tickmetrics.plans import feed as fd
from tickmetrics.plans.queries_sql import load_sql

JOBS = {
    "scan_raw_feed": fd.scan_raw_feed,
    "set_aside_feed": fd.set_aside_feed,
    "normalize_trades": fd.normalize_trades,
    "encode_trades": fd.encode_trades,
    "cast_numerics": fd.cast_numerics,
    "publish_trades_to_topics": fd.publish_trades_to_topics,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, name, folder, request):
    tables_dir = request.getfixturevalue(folder)
    df = JOBS[name](spark, tables_dir)
    cols, expected = duck(tables_dir, load_sql(name))
    assert df.columns == cols
    assert_same_rows(rows_of(df), expected)


def test_published_messages_decode_back_to_the_feed(spark, odd):
    published = fd.publish_trades_to_topics(spark, odd).withColumn(
        "offset", F.monotonically_increasing_id()
    )
    messages = published.select(
        "topic",
        F.lit(0).alias("partition"),
        "offset",
        F.current_timestamp().alias("timestamp"),
        "value",
        F.col("trade_id").alias("_sent_id"),
    )
    classified = dec.classify(messages)
    # Feed events without a trade time cannot be decoded; every other one must be.
    assert classified.where(F.col("_d.reason").isNotNull()).where(
        F.col("_d.reason") != "no_trade_time"
    ).count() == 0
    decoded = dec.accepted(classified).select("symbol", "trade_id", "price", "quantity")
    feed = (
        fd.normalize_trades(spark, odd)
        .where(F.col("trade_time").isNotNull())
        .join(
            spark.read.parquet(f"{odd}/symbols.parquet").where("tracked").select("symbol"),
            "symbol",
            "left_semi",
        )
        .select(
            "symbol",
            "trade_id",
            F.col("price").try_cast("double").alias("price"),
            F.col("quantity").try_cast("double").alias("quantity"),
        )
    )
    assert decoded.exceptAll(feed).count() == 0
    assert feed.exceptAll(decoded).count() == 0


def test_topic_counts_equal_feed_counts(spark, sf001):
    published = fd.publish_trades_to_topics(spark, sf001).groupBy("topic").count()
    feed = (
        fd.normalize_trades(spark, sf001)
        .join(spark.read.parquet(f"{sf001}/symbols.parquet").where("tracked"), "symbol")
        .groupBy("topic")
        .count()
    )
    assert sorted(published.collect()) == sorted(feed.collect())
