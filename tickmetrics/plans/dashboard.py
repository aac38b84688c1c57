"""Queries over the stored metric tables: the chart and changes APIs and
their building blocks.

Defaults: symbol ``KORAUSDT``; metric ``volume``; interval ``5m`` (``1m``
for the chart refresh, as on the chart page); ``now`` is the newest stored
window start of the price table, i.e. the moment the dashboard last saw
data.  The files in ``sql/`` state the same results in plain SQL over the
tables (one view per table name); the tests compare each job with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickmetrics.functions.display import format_time, metric_label
from tickmetrics.functions.time import floor_bucket
from tickmetrics.model import INTERVALS_MS, METRIC_TABLES, METRICS, SERIES_LIMIT, interval_ms, resolve_metric
from tickmetrics.operators import changes as chg
from tickmetrics.operators import rollup as ru
from tickmetrics.operators.comovement import comovement
from tickmetrics.operators.forecast import backtest, bar_features, fit_and_predict
from tickmetrics.session import stage
from tickmetrics.sources.metrics import all_metric_values, latest_revision, metric_values, scan_metric
from tickmetrics.sources.tables import read_table

DEFAULT_SYMBOL = "KORAUSDT"
CHANGES_INTERVAL = "5m"


def default_now(spark: SparkSession, tables_dir: str) -> int | None:
    """Newest stored window start of the price table (one scalar)."""
    row = read_table(spark, tables_dir, "price_bars").agg(F.max("timestamp")).first()
    return row[0]


def _now(spark: SparkSession, tables_dir: str, now: int | None) -> int:
    if now is not None:
        return int(now)
    found = default_now(spark, tables_dir)
    # An empty price table has no lookback; any instant gives empty results.
    return int(found) if found is not None else 0


# -- stored tables -----------------------------------------------------------


def select_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four metrics as one long table of latest-revision values."""
    return all_metric_values(spark, tables_dir)


def scan_metric_job(
    spark: SparkSession, tables_dir: str, metric: str = "volume", raw: bool = False
) -> DataFrame:
    """A stored metric table: latest revision per window (or every row)."""
    return scan_metric(spark, tables_dir, metric, raw)


def filter_symbol(spark: SparkSession, tables_dir: str, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """Every stored volume row of one symbol (exact, case-sensitive match)."""
    return read_table(spark, tables_dir, "volume_bars").where(F.col("symbol") == F.lit(symbol))


def filter_lookback(
    spark: SparkSession, tables_dir: str, interval: str = CHANGES_INTERVAL, now: int | None = None
) -> DataFrame:
    """Every stored volume row whose window start is in the lookback."""
    now = _now(spark, tables_dir, now)
    return chg.in_lookback(read_table(spark, tables_dir, "volume_bars"), now, interval_ms(interval))


def list_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct symbols of the volume table, over all rows."""
    return read_table(spark, tables_dir, "volume_bars").select("symbol").distinct()


def latest_timestamp(spark: SparkSession, tables_dir: str, metric: str = "volume") -> DataFrame:
    """Exactly one row: the newest window start of the metric's table (null if empty)."""
    table = read_table(spark, tables_dir, resolve_metric(metric).table)
    return table.agg(F.max("timestamp").alias("timestamp"))


def has_new_data(
    spark: SparkSession, tables_dir: str, metric: str = "volume", last_seen: int | None = None
) -> DataFrame:
    """One row: the newest window start and whether it is newer than ``last_seen``."""
    latest = F.col("latest_timestamp")
    seen = F.lit(last_seen).cast("long")
    newer = latest.isNotNull() & (seen.isNull() | (seen < latest))
    return (
        latest_timestamp(spark, tables_dir, metric)
        .select(F.col("timestamp").alias("latest_timestamp"))
        .withColumn("has_new", F.coalesce(newer, F.lit(False)))
    )


def format_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per metric: newest window start and its display text (``Never`` if none)."""
    parts = [
        latest_timestamp(spark, tables_dir, name).select(F.lit(name).alias("metric"), "timestamp")
        for name in METRICS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("time_text", format_time("timestamp"))


def symbol_freshness(spark: SparkSession, tables_dir: str, now: int | None = None) -> DataFrame:
    """Per metric and symbol: newest window, newest batch and lag behind ``now``."""
    now = _now(spark, tables_dir, now)
    parts = []
    for name, m in METRICS.items():
        t = read_table(spark, tables_dir, m.table)
        parts.append(
            t.groupBy("symbol").agg(
                F.max("timestamp").alias("latest_timestamp"), F.max("batch_id").alias("last_batch")
            ).select(F.lit(name).alias("metric"), "symbol", "latest_timestamp", "last_batch")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("lag_ms", F.lit(now).cast("long") - F.col("latest_timestamp"))


def window_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored window: rows, revisions, first/last batch and trade counts.

    Copies are first collapsed per (symbol, timestamp, batch_id), then the
    revisions of a window are summarised; both steps aggregate map-side.
    """
    per_batch = (
        read_table(spark, tables_dir, "volume_bars")
        .groupBy("symbol", "timestamp", "batch_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("trade_count").alias("trade_count"))
    )
    return per_batch.groupBy("symbol", "timestamp").agg(
        F.sum("rows").alias("stored_rows"),
        F.count(F.lit(1)).alias("revisions"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.min_by("trade_count", "batch_id").alias("first_count"),
        F.max_by("trade_count", "batch_id").alias("final_count"),
    )


def floor_bucket_job(spark: SparkSession, tables_dir: str, interval: str = CHANGES_INTERVAL) -> DataFrame:
    """Distinct stored window starts with the start of their coarser bucket."""
    ts = read_table(spark, tables_dir, "volume_bars").select("timestamp").distinct()
    return ts.withColumn("bucket", floor_bucket("timestamp", interval_ms(interval)))


def order_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest price bars numbered 1..n per symbol by window start."""
    bars = latest_revision(
        read_table(spark, tables_dir, "price_bars").select(
            "symbol", "timestamp", "rolling_avg_price", "batch_id"
        )
    )
    w = Window.partitionBy("symbol").orderBy("timestamp")
    return bars.select(
        "symbol", "timestamp", "rolling_avg_price", F.row_number().over(w).alias("position")
    )


# -- rollups and series ------------------------------------------------------


def rollup_metric(
    spark: SparkSession, tables_dir: str, metric: str = "volume", interval: str = CHANGES_INTERVAL
) -> DataFrame:
    """Latest bars of one metric regrouped into coarser buckets, all symbols."""
    values = metric_values(spark, tables_dir, metric)
    return ru.rollup(values, interval_ms(interval)).select(*ru.ROLLUP_COLUMNS)


def rollup_raw_log(
    spark: SparkSession, tables_dir: str, metric: str = "volume", interval: str = CHANGES_INTERVAL
) -> DataFrame:
    """Legacy rollup over every stored revision and copy, with row counts."""
    values = metric_values(spark, tables_dir, metric, raw=True)
    return ru.rollup_with_counts(values, interval_ms(interval)).select(
        *ru.ROLLUP_COLUMNS, "stored_rows"
    )


def rollup_all_metrics(spark: SparkSession, tables_dir: str, interval: str = CHANGES_INTERVAL) -> DataFrame:
    """Rollups of all four metrics in one job, in long form."""
    values = all_metric_values(spark, tables_dir)
    return ru.rollup(values, interval_ms(interval), keys=("metric", "symbol")).select(
        "metric", *ru.ROLLUP_COLUMNS
    )


def newest_buckets(
    spark: SparkSession,
    tables_dir: str,
    metric: str = "volume",
    interval: str = CHANGES_INTERVAL,
    k: int = SERIES_LIMIT,
) -> DataFrame:
    """Each symbol's ``k`` newest rollup buckets, numbered oldest first."""
    return ru.newest_buckets(rollup_metric(spark, tables_dir, metric, interval), k)


def metric_series(
    spark: SparkSession,
    tables_dir: str,
    symbol: str = DEFAULT_SYMBOL,
    metric: str = "volume",
    interval: str = CHANGES_INTERVAL,
) -> DataFrame:
    """The chart API: one symbol's metric regrouped into buckets, newest 100.

    The symbol filter reaches the Parquet scan before the latest-revision
    aggregate, so only that symbol's rows are read past the row groups'
    statistics.
    """
    values = metric_values(spark, tables_dir, metric, raw=True).where(F.col("symbol") == F.lit(symbol))
    rolled = ru.rollup(latest_revision(values), interval_ms(interval))
    return ru.series_for_symbol(rolled.select("bucket", "avg_value", "max_value", "min_value"))


def chart_points(
    spark: SparkSession,
    tables_dir: str,
    symbol: str = DEFAULT_SYMBOL,
    metric: str = "volume",
    interval: str = CHANGES_INTERVAL,
) -> DataFrame:
    """Series rows as chart points (time, value, max, min), numbered by time."""
    series = metric_series(spark, tables_dir, symbol, metric, interval)
    return series.select(
        F.col("bucket").alias("timestamp"),
        F.col("avg_value").alias("value"),
        F.col("max_value").alias("max"),
        F.col("min_value").alias("min"),
        F.row_number().over(Window.orderBy("bucket")).alias("position"),
    )


def chart_refresh(
    spark: SparkSession,
    tables_dir: str,
    symbol: str = DEFAULT_SYMBOL,
    metric: str = "volume",
    interval: str = "1m",
    last_seen: int | None = None,
) -> DataFrame:
    """The chart page's poll: chart points with label and time text when the
    metric has a newer window than ``last_seen``, otherwise no rows."""
    m = resolve_metric(metric)
    fresh = has_new_data(spark, tables_dir, m.name, last_seen).where("has_new").select(
        F.lit(1).alias("_go")
    )
    series = metric_series(spark, tables_dir, symbol, m.name, interval)
    # The freshness check is one row; the semi join keeps the series only when
    # it says there is news.
    gated = series.withColumn("_go", F.lit(1)).join(fresh, "_go", "left_semi")
    return gated.select(
        F.col("bucket").alias("timestamp"),
        F.col("avg_value").alias("value"),
        F.col("max_value").alias("max"),
        F.col("min_value").alias("min"),
        metric_label(F.lit(m.name)).alias("label"),
        format_time("bucket").alias("time_text"),
    )


# -- changes -------------------------------------------------------------------


def _ends(spark, tables_dir, metric, interval, now):
    values = metric_values(spark, tables_dir, metric, raw=True)
    return chg.endpoints(values, now, [interval])


def price_endpoints(
    spark: SparkSession, tables_dir: str, interval: str = CHANGES_INTERVAL, now: int | None = None
) -> DataFrame:
    """Earliest and latest mean price per symbol in the lookback."""
    now = _now(spark, tables_dir, now)
    return _ends(spark, tables_dir, "price", interval, now).select(
        "symbol",
        "first_timestamp",
        "last_timestamp",
        F.col("earliest").alias("earliest_price"),
        F.col("latest").alias("latest_price"),
    )


def volume_endpoints(
    spark: SparkSession, tables_dir: str, interval: str = CHANGES_INTERVAL, now: int | None = None
) -> DataFrame:
    """Earliest and latest one-minute volume per symbol in the lookback."""
    now = _now(spark, tables_dir, now)
    return _ends(spark, tables_dir, "volume", interval, now).select(
        "symbol",
        "first_timestamp",
        "last_timestamp",
        F.col("earliest").alias("earliest_volume"),
        F.col("latest").alias("latest_volume"),
    )


def _joined(spark, tables_dir, interval, now):
    return chg.join_changes(
        _ends(spark, tables_dir, "price", interval, now),
        _ends(spark, tables_dir, "volume", interval, now),
    )


def join_changes(
    spark: SparkSession, tables_dir: str, interval: str = CHANGES_INTERVAL, now: int | None = None
) -> DataFrame:
    """Volume endpoints attached to price endpoints, keeping price-only symbols."""
    now = _now(spark, tables_dir, now)
    return _joined(spark, tables_dir, interval, now).select(
        "symbol", "earliest_price", "latest_price", "earliest_volume", "latest_volume"
    )


def pct_change_job(
    spark: SparkSession, tables_dir: str, interval: str = CHANGES_INTERVAL, now: int | None = None
) -> DataFrame:
    """Percentage changes computed from the joined endpoints."""
    now = _now(spark, tables_dir, now)
    return chg.with_changes(_joined(spark, tables_dir, interval, now)).select(
        "symbol", "price_change", "volume_change"
    )


def market_changes(
    spark: SparkSession, tables_dir: str, interval: str = CHANGES_INTERVAL, now: int | None = None
) -> DataFrame:
    """The changes API: price and volume change per symbol over the lookback."""
    now = _now(spark, tables_dir, now)
    price = metric_values(spark, tables_dir, "price", raw=True)
    volume = metric_values(spark, tables_dir, "volume", raw=True)
    return chg.market_changes(price, volume, now, [interval]).select(
        "symbol", "price_change", "volume_change"
    )


def changes_all_intervals(spark: SparkSession, tables_dir: str, now: int | None = None) -> DataFrame:
    """Price and volume changes for every supported interval in one pass."""
    now = _now(spark, tables_dir, now)
    price = metric_values(spark, tables_dir, "price", raw=True)
    volume = metric_values(spark, tables_dir, "volume", raw=True)
    return chg.market_changes(price, volume, now, list(INTERVALS_MS))


def rank_movers(
    spark: SparkSession,
    tables_dir: str,
    interval: str = CHANGES_INTERVAL,
    now: int | None = None,
    sort_by: str = "price",
    descending: bool = True,
) -> DataFrame:
    """Symbols ranked by price or volume change."""
    ranked = chg.rank_movers(market_changes(spark, tables_dir, interval, now), sort_by, descending)
    return ranked.select("rank", "symbol", "price_change", "volume_change")


def format_pct_job(
    spark: SparkSession, tables_dir: str, interval: str = CHANGES_INTERVAL, now: int | None = None
) -> DataFrame:
    """Display text of both changes per symbol."""
    return chg.format_changes(market_changes(spark, tables_dir, interval, now)).select(
        "symbol", "price_text", "volume_text"
    )


def change_direction_job(
    spark: SparkSession, tables_dir: str, interval: str = CHANGES_INTERVAL, now: int | None = None
) -> DataFrame:
    """Up/down class of both changes per symbol."""
    return chg.format_changes(market_changes(spark, tables_dir, interval, now)).select(
        "symbol", "price_direction", "volume_direction"
    )


def movers_table(
    spark: SparkSession,
    tables_dir: str,
    interval: str = CHANGES_INTERVAL,
    now: int | None = None,
    sort_by: str = "price",
    descending: bool = True,
) -> DataFrame:
    """The changes page: ranked symbols with formatted changes and directions."""
    ranked = chg.rank_movers(market_changes(spark, tables_dir, interval, now), sort_by, descending)
    return chg.format_changes(ranked).select(
        "rank",
        "symbol",
        "price_change",
        "volume_change",
        "price_text",
        "volume_text",
        "price_direction",
        "volume_direction",
    )


# -- forecasting -------------------------------------------------------------


def stored_metric_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest revision of the four stored metric tables joined per window."""
    parts = []
    for table in METRIC_TABLES.values():
        t = latest_revision(read_table(spark, tables_dir, table.table).drop("metric"))
        parts.append(t.select("symbol", "timestamp", *table.measures))
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, ["symbol", "timestamp"], "full")
    return out


def price_direction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted direction of each symbol's next one-minute mean price, with
    the model's held-out accuracy.  Fitting makes several passes over the
    features, so they are staged once."""
    return fit_and_predict(stage(bar_features(stored_metric_bars(spark, tables_dir)), "bar_features"))


def price_direction_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts every stored bar's price direction from earlier bars only, beside what happened."""
    price, volume, vwap = (
        latest_revision(read_table(spark, tables_dir, table).select("symbol", "timestamp", measure, "batch_id")).drop("batch_id")
        for table, measure in (("price_bars", "rolling_avg_price"), ("volume_bars", "total_trade_volume"), ("vwap_bars", "vwap"))
    )
    key = ["symbol", "timestamp"]
    bars = price.where("rolling_avg_price IS NOT NULL").join(volume, key, "left").join(vwap, key, "left")
    return backtest(stage(bars, "backtest_bars"))


def forecast_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, the share of right forecasts in the backtest beside that of always forecasting "up"."""
    tested = price_direction_backtest(spark, tables_dir)
    actual = F.col("actual_direction")
    return tested.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        F.avg((F.col("predicted_direction") == actual).cast("double")).alias("right_share"),
        F.avg((actual == "up").cast("double")).alias("always_up_share"),
    )


def revision_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored window, the time between its first and last revision.

    The watermark must be at least as long as late trades keep revising
    windows.  Batches may take longer than their trigger, so the time comes
    from the commit log; a batch that it lacks leaves a null.
    """
    rows = None
    for table in METRIC_TABLES.values():
        one = read_table(spark, tables_dir, table.table).select(
            F.lit(table.tag).alias("metric"), "symbol", "timestamp", "batch_id"
        )
        rows = one if rows is None else rows.unionByName(one)
    windows = rows.distinct().groupBy("metric", "symbol", "timestamp").agg(
        F.count("batch_id").alias("revisions"), F.min("batch_id").alias("first"), F.max("batch_id").alias("last")
    )
    commits = read_table(spark, tables_dir, "batch_commits").groupBy("metric", "batch_id").agg(F.min("committed_at").alias("at"))
    for end in ("first", "last"):
        known = commits.select("metric", F.col("batch_id").alias(end), F.col("at").alias(f"{end}_committed_at"))
        windows = windows.join(known, ["metric", end], "left")
    lag = F.unix_millis("last_committed_at") - F.unix_millis("first_committed_at")
    return windows.select(
        "metric", "symbol", "timestamp", "revisions", "first_committed_at", "last_committed_at", lag.alias("lag_ms")
    )


def price_comovement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which symbols' prices move together, and which a minute ahead, over all stored bars."""
    bars = read_table(spark, tables_dir, "price_bars").select("symbol", "timestamp", "rolling_avg_price", "batch_id")
    return comovement(latest_revision(bars))
