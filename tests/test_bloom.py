"""The growing filter of seen trades: no repeat passes, few new trades are lost, runs can fail."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickmetrics.operators import bloom
from tickmetrics.plans import trades as t
from tickmetrics.sources import landing


def _truth(spark, tables_dir):
    w = Window.partitionBy("symbol", "trade_id").orderBy("timestamp", "offset", "topic", "partition")
    return t._keyed_trades(spark, tables_dir).withColumn("first", F.row_number().over(w) == 1)


def _made_up(spark, start, end, copies=2):
    """Made-up trades ``start`` to ``end``, each sent ``copies`` times."""
    n = end - start
    return spark.range(n * copies).select(
        F.lit("trades_x").alias("topic"),
        F.lit(0).alias("partition"),
        "id",
        F.col("id").alias("offset"),
        F.timestamp_seconds("id").alias("timestamp"),
        F.lit("XUSDT").alias("symbol"),
        (start + F.col("id") % n).alias("trade_id"),
    )


def test_repeats_never_pass_and_false_positives_are_rare(spark, odd):
    probed = t.bloom_new_trades(spark, odd)
    truth = _truth(spark, odd)
    assert probed.count() == truth.count()
    firsts = truth.where("first").select("symbol", "trade_id", "topic", "partition", "offset")
    new = probed.where("is_new").select(*firsts.columns)
    assert new.exceptAll(firsts).count() == 0
    assert firsts.count() - new.count() <= max(3, 0.015 * firsts.count())


def test_landed_trades_are_the_first_arrivals(spark, odd, tmp_path):
    expected = t.dedup_trades(spark, odd).where("trade_id IS NOT NULL")
    root = str(tmp_path / "landed")
    landed = t.land_new_trades(spark, odd, root, runs=4)
    assert landed.columns == expected.columns
    assert landed.exceptAll(expected).count() == 0
    assert expected.count() - landed.count() <= max(3, 0.015 * expected.count())
    again = t.land_new_trades(spark, odd, root, runs=1)  # all messages once more
    assert again.count() == landed.count()
    assert not t.bloom_new_trades(spark, odd, root).where("is_new").count()


def test_filter_grows_over_many_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bloom, "FIRST_CAPACITY", 10_000)
    monkeypatch.setattr(landing, "MERGED_RUNS", 3)
    root, size = str(tmp_path), 4_000
    for run in range(8):  # half of each run's trades are those of the run before
        landing.land(_made_up(spark, max(0, run - 1) * size, (run + 1) * size), root)
    landed = landing.landed_trades(spark, root)
    assert landed.select("trade_id").distinct().count() == landed.count()
    assert 8 * size - landed.count() <= 0.015 * 8 * size
    last, layers = landing.finished(spark, root)
    assert last == 7 and [layer.number for layer in layers] == [0, 1]
    assert sum(layer.keys for layer in layers) == landed.count()


def test_false_positives_of_full_layers(spark, monkeypatch):
    monkeypatch.setattr(bloom, "FIRST_CAPACITY", 20_000)
    layers = [bloom.Layer(0, 20_000), bloom.Layer(1, 80_000), bloom.Layer(2, 320_000)]
    blocks, start = None, 0
    for layer in layers:
        part = bloom.blocks_of(_made_up(spark, start, start + layer.keys, 1), layer)
        blocks, start = part if blocks is None else blocks.unionByName(part), start + layer.keys
    assert bloom.unseen(_made_up(spark, 0, start, 1), blocks, layers).count() == 0
    passed = bloom.unseen(_made_up(spark, start, start + 100_000, 1), blocks, layers).count()
    assert 98_500 <= passed <= 100_000


@pytest.mark.parametrize("step", ["blocks_of", "layer_for"])
def test_a_failed_run_is_repeated(spark, tmp_path, monkeypatch, step):
    root = str(tmp_path)
    landing.land(_made_up(spark, 0, 100), root)
    with monkeypatch.context() as broken:
        broken.setattr(bloom, step, lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            landing.land(_made_up(spark, 50, 200), root)
    assert landing.landed_trades(spark, root).count() == 100
    assert landing.land(_made_up(spark, 50, 200), root) == 100
    assert sorted(r.trade_id for r in landing.landed_trades(spark, root).collect()) == list(range(200))
    assert landing.land(_made_up(spark, 0, 200), root) == 0
    assert landing.land(_made_up(spark, 0, 201), root) == 1
