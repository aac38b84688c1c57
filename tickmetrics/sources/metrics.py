"""Reading stored metric tables.

A metric table is an update-mode log: one row per (symbol, window start)
*and* micro-batch that changed the window, plus exact copies when a batch was
retried.  Queries read the latest revision by default - the row with the
highest ``batch_id`` per (symbol, timestamp) - and the raw log on request.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmetrics.model import METRICS, resolve_metric
from tickmetrics.sources.tables import read_table

KEY = ("symbol", "timestamp")


def latest_revision(bars: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """One row per key: the stored row with the highest ``batch_id``.

    Planned as one aggregate of ``max_by(column, batch_id)`` per column:
    partial aggregation runs before the shuffle, so a key with many
    revisions (or a symbol holding a large share of rows) is reduced
    map-side, and no sort is needed while every column is fixed-width (the
    value columns the queries read), which lets Spark use its hash
    aggregate.  Rows tied on ``batch_id`` are exact copies, so the columns
    picked from them agree.  Column order is preserved.
    """
    key = list(key)
    others = [c for c in bars.columns if c not in key and c != "batch_id"]
    picks = [F.max_by(c, "batch_id").alias(c) for c in others]
    out = bars.groupBy(*key).agg(*picks, F.max("batch_id").alias("batch_id"))
    return out.select(*bars.columns)


def scan_metric(
    spark: SparkSession, tables_dir: str, metric: str = "volume", raw: bool = False
) -> DataFrame:
    """A stored metric table: latest revision per window, or every row if ``raw``."""
    bars = read_table(spark, tables_dir, resolve_metric(metric).table)
    return bars if raw else latest_revision(bars)


def metric_values(
    spark: SparkSession, tables_dir: str, metric: str, raw: bool = False
) -> DataFrame:
    """``symbol, timestamp, value, batch_id`` of one dashboard metric.

    Only the four columns are read (column pruning reaches the scan).
    """
    m = resolve_metric(metric)
    bars = read_table(spark, tables_dir, m.table).select(
        "symbol", "timestamp", F.col(m.column).alias("value"), "batch_id"
    )
    return bars if raw else latest_revision(bars)


def all_metric_values(spark: SparkSession, tables_dir: str, raw: bool = False) -> DataFrame:
    """``metric, symbol, timestamp, value, batch_id`` for all four metrics.

    The union runs each table's own latest-revision aggregate; the metric
    name is a literal per branch, so filters on it prune whole branches.
    """
    parts = [
        metric_values(spark, tables_dir, name, raw).select(
            F.lit(name).alias("metric"), "symbol", "timestamp", "value", "batch_id"
        )
        for name in METRICS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
