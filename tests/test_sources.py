"""Sources read the same rows as a batch and as a stream."""

from __future__ import annotations

from tests.compare import rows_of
from tickmetrics.plans import trades as t


def test_topic_scan_as_stream_equals_batch(spark, sf001):
    stream = t.scan_trade_topics(spark, sf001, stream=True)
    assert stream.isStreaming
    q = (
        stream.writeStream.format("memory")
        .queryName("scanned_topics")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    streamed = spark.table("scanned_topics")
    batch = t.scan_trade_topics(spark, sf001)
    assert sorted(rows_of(streamed)) == sorted(rows_of(batch))


def test_explicit_topic_list(spark, sf001):
    one = t.scan_trade_topics(spark, sf001, topics=["trades_korausdt"])
    topics = {r.topic for r in one.select("topic").distinct().collect()}
    assert topics == {"trades_korausdt"}
    none = t.scan_trade_topics(spark, sf001, topics=["TRADES_KORAUSDT"])
    assert none.count() == 0
