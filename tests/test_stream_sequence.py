"""A six-batch stream with a repeat, a late trade and a too-late trade.

Inputs are (trade_id, seconds after T0, quantity) for one symbol, made up
for the test; each batch is one file read per trigger.  Expected window
results are (window start in seconds: count, volume).
"""

from __future__ import annotations

import os

import pytest

from tests.golden import T0, message_rows, symbols_rows
from tickmetrics.model import MESSAGE_SCHEMA, SYMBOLS_SCHEMA

BATCHES = [
    [(1, 1, 1), (2, 20, 3)],
    [(3, 40, 4), (2, 20, 3), (4, 330, 1)],
    [(5, 335, 1)],
    [(6, 10, 2), (7, 420, 1)],
    [(8, 425, 1)],
    [(9, 30, 5), (10, 430, 1)],
]

UPDATES = [
    {0: (2, 4.0)},
    {0: (4, 11.0), 300: (1, 1.0)},
    {300: (2, 2.0)},
    {0: (5, 13.0), 420: (1, 1.0)},
    {420: (2, 2.0)},
    {420: (3, 3.0)},
]

DEDUP_UPDATES = [
    {0: (2, 4.0)},
    {0: (3, 8.0), 300: (1, 1.0)},
    {300: (2, 2.0)},
    {420: (1, 1.0)},
    {420: (2, 2.0)},
    {420: (3, 3.0)},
]


def _items(batch):
    return [("BTCUSDT", tid, T0 + sec * 1000, "100", str(q)) for tid, sec, q in batch]


@pytest.fixture(scope="module")
def batch_files(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("sequence"))
    offset = 0
    for k, batch in enumerate(BATCHES):
        rows = message_rows(_items(batch), [T0 + 600_000 + k * 10_000] * len(batch))
        rows = [(r[0], r[1], offset + i, *r[3:]) for i, r in enumerate(rows)]
        offset += len(rows)
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(
            os.path.join(folder, "input", f"b{k}")
        )
    spark.createDataFrame(symbols_rows(["BTCUSDT"]), SYMBOLS_SCHEMA).write.parquet(
        os.path.join(folder, "symbols.parquet")
    )
    return folder


def _per_batch(spark, root):
    rows = spark.read.parquet(f"{root}/volume_bars.parquet").collect()
    out = {}
    for r in rows:
        out.setdefault(r.batch_id, {})[(r.timestamp - T0) // 1000] = (r.trade_count, r.total_trade_volume)
    return [out.get(k, {}) for k in range(len(BATCHES))], out


def test_batch_model_matches_the_stream(spark, batch_files):
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(os.path.join(batch_files, "input", "b*"))
    from tickmetrics.operators import decode as dec
    from tickmetrics.streaming import replay

    trades = dec.accepted(dec.classify(messages), keep_arrival=True)
    log = replay.update_log(replay.assign_batches(trades)).collect()
    model = [{} for _ in BATCHES]
    for r in log:
        model[r.batch_index][(r.timestamp - T0) // 1000] = (r.trade_count, r.total_trade_volume)
    assert model == UPDATES
    late = replay.late_trades(replay.assign_batches(trades)).select("trade_id", "batch_index").collect()
    assert [(r.trade_id, r.batch_index) for r in late] == [(9, 5)]
