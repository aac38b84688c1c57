"""Streaming metrics jobs and audits of their micro-batch behaviour.

``stream_updates``, ``stream_late_data`` and ``stream_watermark`` model a
run with a 10-second trigger over the landed messages, in batch, so that a
run's output log, its late drops and its event-time progress can be audited
and reproduced.  The jobs that actually stream live in
:mod:`tickmetrics.streaming.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmetrics.model import DEFAULT_INTERVAL, METRIC_TABLES, SYMBOLS_SCHEMA
from tickmetrics.operators.ingest import publish_messages, with_envelope
from tickmetrics.plans.dashboard import rollup_all_metrics
from tickmetrics.plans.trades import tracked_trades
from tickmetrics.session import new_run_dir, stage
from tickmetrics.sources import sinks
from tickmetrics.sources.feed import landed_feed
from tickmetrics.sources.files import path_exists
from tickmetrics.sources.messages import landed_messages
from tickmetrics.sources.tables import read_table, table_path
from tickmetrics.streaming import decoded, jobs, replay


def _assigned(spark: SparkSession, tables_dir: str, late_filter_lag: int) -> tuple[DataFrame, DataFrame]:
    # The model reads the trades twice (batch summary, then assignment), so
    # they are decoded once and staged.
    trades = stage(tracked_trades(spark, tables_dir, keep_arrival=True), "decoded_trades")
    return trades, replay.assign_batches(trades, late_filter_lag=late_filter_lag)


def stream_updates(spark: SparkSession, tables_dir: str, late_filter_lag: int = 0) -> DataFrame:
    """The update-mode output log: per batch, the running bars it changed.

    ``late_filter_lag=1`` applies Spark's own late-row filter, which uses
    the previous batch's watermark (see :func:`replay.assign_batches`).
    """
    _, assigned = _assigned(spark, tables_dir, late_filter_lag)
    return replay.update_log(assigned)


def stream_late_data(spark: SparkSession, tables_dir: str, late_filter_lag: int = 0) -> DataFrame:
    """Trades a streaming run drops because their window had closed."""
    _, assigned = _assigned(spark, tables_dir, late_filter_lag)
    return replay.late_trades(assigned)


def stream_watermark(spark: SparkSession, tables_dir: str, late_filter_lag: int = 0) -> DataFrame:
    """Per micro-batch: trades in, event-time high mark, watermark, drops."""
    trades, assigned = _assigned(spark, tables_dir, late_filter_lag)
    return replay.watermark_progress(trades, assigned)


# -- running the streaming job ---------------------------------------------


def _run(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    root: str | None,
    output_mode: str = "update",
    dedup: bool = False,
) -> DataFrame:
    root = root or new_run_dir(spark, name)
    symbols = read_table(spark, tables_dir, "symbols", SYMBOLS_SCHEMA)
    messages = landed_messages(spark, tables_dir, stream=True)
    # The landed table is one large file per scale: spread its parsing.
    cores = spark.sparkContext.defaultParallelism
    quarantine = jobs.start_quarantine(messages, symbols, root, parse_partitions=cores)
    metrics = jobs.start_metrics(
        messages,
        symbols,
        root,
        output_mode=output_mode,
        dedup=dedup,
        trigger=None,
        parse_partitions=cores,
    )
    jobs.run_to_end(quarantine)
    jobs.run_to_end(metrics)
    return jobs.stored_bars(spark, root)


def stream_trade_metrics(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Streams the landed messages through the metrics job (update mode) and
    returns the latest revision of every stored window."""
    return _run(spark, tables_dir, "stream_trade_metrics", root)


def stream_trade_metrics_dedup(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """As :func:`stream_trade_metrics`, counting each (symbol, trade_id) once."""
    return _run(spark, tables_dir, "stream_trade_metrics_dedup", root, dedup=True)


def stream_final_bars(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The metrics job in append mode: each window stored once, when closed."""
    return _run(spark, tables_dir, "stream_final_bars", root, output_mode="append")


def feed_to_dashboard(
    spark: SparkSession, tables_dir: str, root: str | None = None, interval: str = DEFAULT_INTERVAL
) -> DataFrame:
    """The whole chain: sends the feed's trades to their topics, streams these
    into the metric tables, and serves the chart series of all metrics from them.

    ``root`` then holds all that a dashboard needs, the messages by topic and
    ``send_report``: per topic what was sent and what failed.
    """
    root = root or new_run_dir(spark, "feed_to_dashboard")
    symbols = read_table(spark, tables_dir, "symbols", SYMBOLS_SCHEMA)
    symbols.write.mode("ignore").parquet(table_path(root, "symbols"))
    messages = with_envelope(publish_messages(landed_feed(spark, tables_dir), symbols).drop("trade_id"))
    report = sinks.send(messages, table_path(root, "trade_messages"))
    report.write.mode("append").parquet(f"{root}/send_report")
    _run(spark, root, "feed_to_dashboard", root)
    for kind, table in METRIC_TABLES.items():  # a feed without tracked trades leaves none
        if not path_exists(spark, table_path(root, table.table)):
            sinks.write_batch(sinks.read_metric_table(spark, root, kind).drop("batch_id"), table_path(root, table.table), 0)
    return rollup_all_metrics(spark, root, interval)


def audit_message_flow(
    spark: SparkSession, tables_dir: str, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Streams the landed messages, each parsed once, and accounts for all of them:
    per tracked topic, how many are counted in a bar, came too late or were rejected.

    A ``root`` of earlier calls goes on with what has arrived since.
    """
    root = root or new_run_dir(spark, "audit_message_flow")
    symbols = read_table(spark, tables_dir, "symbols", SYMBOLS_SCHEMA)
    messages = landed_messages(spark, tables_dir, stream=True)
    decoded.stream_available(messages, symbols, root, spark.sparkContext.defaultParallelism, files_per_batch)
    return decoded.message_flow(spark, symbols, root)


def late_trade_summary(spark: SparkSession, tables_dir: str, late_filter_lag: int = 0) -> DataFrame:
    """Per symbol and UTC day of trade time: trades, trades a 10-second
    streaming run drops behind the watermark, and their share - to size the
    watermark delay."""
    _, assigned = _assigned(spark, tables_dir, late_filter_lag)
    day_ms = 86_400_000
    ms = F.unix_millis("trade_time")
    return (
        assigned.groupBy("symbol", (ms - F.pmod(ms, F.lit(day_ms))).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.sum(F.col("dropped").cast("long")).alias("dropped"),
        )
        .withColumn("dropped_share", F.col("dropped") / F.col("trades"))
    )
