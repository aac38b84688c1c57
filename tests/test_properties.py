"""Laws checked on generated or landed data."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickmetrics.functions.numbers import parse_decimal
from tickmetrics.operators import decode as dec
from tickmetrics.operators import ingest
from tickmetrics.plans import trades as t

_DECIMAL = re.compile(r"[ \t\n\r\f\x0b]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f\x0b]*")


def reference_decimal(text: str | None) -> float | None:
    if text is None or not _DECIMAL.fullmatch(text):
        return None
    value = float(text.strip(" \t\n\r\f\x0b"))
    return value if math.isfinite(value) else None


number_text = st.one_of(
    st.from_regex(r"\A[ \t]?[+-]?[0-9]{1,12}(\.[0-9]{0,10})?([eE][+-]?[0-9]{1,3})?[ \t]?\Z"),
    st.sampled_from(["NaN", "Infinity", "-inf", "1,250.50", "12.5.1", "", "-", "abc", "1e999", "0x10", "1.5d", ".5", "5."]),
    st.text(alphabet="0123456789.,+-eE xX", max_size=8),
    st.none(),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(number_text, min_size=1, max_size=40))
def test_parse_decimal_matches_a_plain_parser(spark, texts):
    df = spark.createDataFrame([(x,) for x in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal("t")).collect()]
    for text, value in zip(texts, got):
        want = reference_decimal(text)
        assert (value is None and want is None) or math.isclose(value, want, rel_tol=1e-15), (text, value, want)


trade = st.tuples(
    st.text(alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", min_size=1, max_size=10),
    st.integers(min_value=0, max_value=2**62),
    st.integers(min_value=0, max_value=4_102_444_800_000),
    st.one_of(st.none(), st.decimals(min_value=0, max_value=10**9, places=8).map(str)),
    st.one_of(st.none(), st.decimals(min_value=0, max_value=10**6, places=8).map(str)),
    st.booleans(),
    st.booleans(),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(trade, min_size=1, max_size=30))
def test_decode_inverts_encode(spark, rows):
    # Made-up trades for the test.
    feed = spark.createDataFrame(
        rows, "symbol string, trade_id long, trade_time long, price string, quantity string, "
        "is_buyer_maker boolean, maker boolean",
    )
    encoded = ingest.encode_trades(feed).select(
        F.lit("trades_x").alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.col("value").cast("binary").alias("value"),
    )
    decoded = dec.accepted(dec.classify(encoded)).select(
        "symbol", "trade_id", F.unix_millis("trade_time").alias("trade_time"), "price", "quantity",
        "is_buyer_maker", "maker",
    )
    expected = feed.select(
        "symbol", "trade_id", "trade_time", parse_decimal("price").alias("price"),
        parse_decimal("quantity").alias("quantity"), "is_buyer_maker", "maker",
    )
    assert sorted(decoded.collect()) == sorted(expected.collect())


def test_vwap_lies_within_the_price_range(spark, sf001):
    trades = t.tracked_trades(spark, sf001)
    priced = trades.groupBy(
        "symbol", (F.unix_millis("trade_time") - F.pmod(F.unix_millis("trade_time"), F.lit(60_000))).alias("timestamp")
    ).agg(F.bool_and(F.col("price").isNotNull()).alias("all_priced"), F.min("price").alias("lo"), F.max("price").alias("hi"))
    bars = t.trade_bars(spark, sf001).join(priced, ["symbol", "timestamp"]).where("all_priced AND vwap IS NOT NULL")
    bad = bars.where((F.col("vwap") < F.col("lo") * (1 - 1e-12)) | (F.col("vwap") > F.col("hi") * (1 + 1e-12)))
    assert bars.count() > 0 and bad.count() == 0
