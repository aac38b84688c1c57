"""Scalar functions on small made-up values."""

from __future__ import annotations

import pytest

from tickmetrics.functions import (
    change_direction,
    floor_bucket,
    format_pct,
    format_time,
    metric_label,
    parse_decimal,
    pct_change,
    topic_name,
)


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"x {ddl}")


def test_format_pct(spark):
    df = one_column(spark, [12.3, -0.05, 0.0, None, -5.25, 1234.5, -0.001, 100.0], "double")
    got = [r[0] for r in df.select(format_pct("x")).collect()]
    assert got == ["12.30%", "-0.05%", "N/A", "N/A", "-5.25%", "1234.50%", "-0.00%", "100.00%"]


def test_change_direction(spark):
    df = one_column(spark, [0.0, 1.5, -0.1, None], "double")
    assert [r[0] for r in df.select(change_direction("x")).collect()] == ["up", "up", "down", None]


def test_pct_change(spark):
    df = spark.createDataFrame(
        [(100.0, 110.0), (0.0, 5.0), (None, 1.0), (2.0, None), (8.0, 2.0)], "e double, l double"
    )
    got = [r[0] for r in df.select(pct_change("e", "l")).collect()]
    assert got[0] == pytest.approx(10.0) and got[1:4] == [None, None, None] and got[4] == pytest.approx(-75.0)


def test_floor_bucket_aligns_to_the_epoch_also_before_it(spark):
    df = one_column(spark, [0, 299_999, 300_000, -1, -300_000, -300_001], "long")
    got = [r[0] for r in df.select(floor_bucket("x", 300_000)).collect()]
    assert got == [0, 0, 300_000, -300_000, -300_000, -600_000]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/St_Johns"])
def test_format_time_ignores_the_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = one_column(spark, [1_770_751_740_000, 0, 951_782_399_999, None], "long")
        got = [r[0] for r in df.select(format_time("x")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == ["2026-02-10 19:29:00 UTC", "1970-01-01 00:00:00 UTC", "2000-02-28 23:59:59 UTC", "Never"]


def test_topic_name_and_label(spark):
    df = one_column(spark, ["KORAUSDT", "1000VOLTAUSDT", " Ab "], "string")
    assert [r[0] for r in df.select(topic_name("x")).collect()] == ["trades_korausdt", "trades_1000voltausdt", "trades_ ab "]
    labels = one_column(spark, ["volume", "price", "volatility", "vwap", "foo"], "string")
    assert [r[0] for r in labels.select(metric_label("x")).collect()] == ["Trade Volume", "Price", "Volatility", "VWAP", "Trade Volume"]


def test_parse_decimal_edges(spark):
    df = one_column(spark, [" 1.5 ", "1e3", "NaN", "Infinity", "1,250.50", "", "-", "12.5.1", "1e999", "+.5", "5.", None], "string")
    got = [r[0] for r in df.select(parse_decimal("x")).collect()]
    assert got == [1.5, 1000.0, None, None, None, None, None, None, None, 0.5, 5.0, None]
