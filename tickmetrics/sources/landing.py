"""A table of trades in which each trade lands once, over any number of runs.

Layout under the table's root folder::

    trades/run=<n>/   the trades that run n found new
    filter/run=<n>/   what these trades add to the filter of seen keys
    runs/run=<n>/     the state of the filter after run n; written last

A run counts once its state is written.  One that fails before leaves folders
that nobody reads and that its repetition overwrites, so it loses and doubles
nothing.  A root takes one run at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmetrics.operators import bloom
from tickmetrics.operators.dedup import first_arrivals
from tickmetrics.sources.files import path_exists

MERGED_RUNS = 16  # a layer's parts are merged when so many runs have added to it


def finished(spark: SparkSession, root: str) -> tuple[int, list[bloom.Layer]]:
    """The last finished run (-1 before the first) and the filter's layers after it."""
    if not path_exists(spark, f"{root}/runs"):
        return -1, []
    states = spark.read.parquet(f"{root}/runs")
    last = states.agg(F.max("run")).first()[0]
    rows = states.where(F.col("run") == last).orderBy("number").collect()  # one per layer
    return last, [bloom.Layer(r.number, r.keys, r.since) for r in rows if r.keys]


def _blocks(spark: SparkSession, root: str, layers: list[bloom.Layer], last: int) -> DataFrame | None:
    if not layers:
        return None
    valid = F.lit(False)
    for layer in layers:
        valid = valid | ((F.col("layer") == layer.number) & F.col("run").between(layer.since, last))
    return spark.read.parquet(f"{root}/filter").where(valid).drop("run")


def land(trades: DataFrame, root: str) -> int:
    """Lands those of ``trades`` that neither this nor an earlier run has seen; returns their number.

    ``trades`` need ``symbol``, ``trade_id`` (not null), and the broker's
    ``timestamp`` and ``offset``: of a trade's repeats the first to arrive lands.
    """
    spark = trades.sparkSession
    last, layers = finished(spark, root)
    run, blocks = last + 1, _blocks(spark, root, layers, last)
    folder = f"{root}/trades/run={run}"
    bloom.unseen(first_arrivals(trades), blocks, layers).write.mode("overwrite").parquet(folder)
    landed = spark.read.schema(trades.schema).parquet(folder)
    keys = landed.count()
    if keys:
        layer = bloom.layer_for(layers, keys)
        grown = bloom.blocks_of(landed, layer)
        known = [old for old in layers if old.number != layer.number]
        if len(known) == len(layers):
            layer = layer._replace(since=run)
        elif run - layer.since >= MERGED_RUNS:
            grown = bloom.merged(grown.unionByName(blocks.where(F.col("layer") == layer.number)))
            layer = layer._replace(since=run)
        grown.write.mode("overwrite").parquet(f"{root}/filter/run={run}")
        layers = [*known, layer]
    state = spark.createDataFrame(layers or [bloom.Layer(0)], "number int, keys long, since int")
    state.coalesce(1).write.mode("overwrite").parquet(f"{root}/runs/run={run}")
    return keys


def landed_trades(spark: SparkSession, root: str) -> DataFrame:
    """All trades of finished runs."""
    last, _ = finished(spark, root)
    return spark.read.parquet(f"{root}/trades").where(F.col("run") <= last).drop("run")
