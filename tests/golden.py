"""Small hand-made inputs with known answers (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import SparkSession

T0 = 1_735_689_600_000  # 2025-01-01 00:00:00 UTC in epoch ms

# (symbol, trade_id, offset from T0 in ms, price, quantity)
GOLDEN_TRADES = [
    ("BTCUSDT", 1, 1_000, "100", "1"),
    ("BTCUSDT", 2, 20_000, "102", "3"),
    ("BTCUSDT", 3, 59_999, "104", "4"),
    ("BTCUSDT", 4, 60_000, "110", "2"),
    ("ETHUSDT", 1, 1_000, "10", "0"),
    ("ETHUSDT", 2, 61_000, "9", "5"),
]

MESSAGE_DDL = (
    "topic string, partition int, offset long, timestamp timestamp, timestamp_type int, "
    "key binary, value binary"
)


def wire(symbol: str, trade_id: int, ms: int, price, qty) -> bytes:
    return json.dumps(
        {
            "tradeTime": ms,
            "symbol": symbol,
            "price": price,
            "quantity": qty,
            "isBuyerMaker": False,
            "maker": True,
            "tradeId": trade_id,
        }
    ).encode()


def message_rows(items, arrival_ms=None):
    """Broker messages for (symbol, trade_id, ms, price, qty) items."""
    rows = []
    for i, (symbol, trade_id, ms, price, qty) in enumerate(items):
        at = arrival_ms[i] if arrival_ms else ms
        rows.append(
            (
                "trades_" + symbol.lower(),
                0,
                i,
                dt.datetime.fromtimestamp(at / 1000, dt.timezone.utc),
                0,
                None,
                wire(symbol, trade_id, ms, price, qty),
            )
        )
    return rows


def symbols_rows(symbols):
    listed = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return [(s, s[:-4], "USDT", "trades_" + s.lower(), True, 0.01, listed, None) for s in symbols]


def write_tables(spark: SparkSession, folder: str, messages, symbols) -> None:
    """Writes ``trade_messages`` and ``symbols`` tables into ``folder``."""
    from tickmetrics.model import SYMBOLS_SCHEMA

    spark.createDataFrame(messages, MESSAGE_DDL).coalesce(1).write.parquet(
        os.path.join(folder, "trade_messages.parquet")
    )
    spark.createDataFrame(symbols_rows(symbols), SYMBOLS_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "symbols.parquet")
    )
