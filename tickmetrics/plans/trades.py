"""Queries from landed broker messages to trades and bars.

"Trades" are the decoded messages on the topics of tracked symbols; decoded
rows are not deduplicated unless a job says so.  Bars use one-minute windows
unless a job takes a width.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmetrics.functions.time import epoch_ms, floor_bucket
from tickmetrics.functions.topics import topic_name
from tickmetrics.model import BAR_WIDTH_MS, SYMBOLS_SCHEMA, interval_ms
from tickmetrics.operators import bars as b
from tickmetrics.operators import bloom
from tickmetrics.operators import candles, outages
from tickmetrics.operators import decode as dec
from tickmetrics.operators.dedup import duplicate_report, first_arrivals
from tickmetrics.operators.universe import of_tracked_symbols, on_tracked_topics
from tickmetrics.session import new_run_dir, stage
from tickmetrics.sources import coarse_bars, landing
from tickmetrics.sources.messages import landed_messages, scan_topics
from tickmetrics.sources.tables import read_table

LITERAL_MS_WIDTH = 60  # the legacy 'one-minute' bars: milliseconds read as seconds


def symbols_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The symbol universe with its fixed schema."""
    return read_table(spark, tables_dir, "symbols", SYMBOLS_SCHEMA)


def tracked_trades(spark: SparkSession, tables_dir: str, keep_arrival: bool = False) -> DataFrame:
    """Decoded trades of the messages on tracked topics.

    The topic filter runs before decoding, so untracked messages are never
    parsed.  ``keep_arrival`` keeps the broker ``timestamp`` for ordering.
    """
    landed = landed_messages(spark, tables_dir)
    messages = on_tracked_topics(landed, symbols_table(spark, tables_dir))
    return dec.accepted(dec.classify(dec.spread(messages, source=landed)), keep_arrival)


# -- messages ----------------------------------------------------------------


def decode_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted message as a typed trade (all topics)."""
    return dec.decode_trades(landed_messages(spark, tables_dir))


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected message with the reason and its raw value."""
    return dec.quarantine(landed_messages(spark, tables_dir))


def filter_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded trades whose symbol is a tracked pair."""
    return of_tracked_symbols(decode_trades(spark, tables_dir), symbols_table(spark, tables_dir))


def scan_trade_topics(
    spark: SparkSession, tables_dir: str, topics: Sequence[str] | None = None, stream: bool = False
) -> DataFrame:
    """Envelope of the messages on ``topics`` (default: all tracked topics)."""
    return scan_topics(
        landed_messages(spark, tables_dir, stream=stream), symbols_table(spark, tables_dir), topics
    )


def topic_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's derived topic name and whether the stored topic agrees."""
    s = symbols_table(spark, tables_dir)
    return s.select(
        "symbol",
        topic_name("symbol").alias("topic_name"),
        (topic_name("symbol") == F.col("topic")).alias("matches"),
    )


def duplicate_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades delivered more than once (all topics), before deduplication."""
    return duplicate_report(decode_trades(spark, tables_dir))


def dedup_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked-topic trades with repeated deliveries removed (first arrival kept)."""
    return first_arrivals(tracked_trades(spark, tables_dir, keep_arrival=True)).select(
        *dec.TRADE_COLUMNS
    )


def epoch_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trade times as instant, epoch ms and one-minute window start."""
    times = decode_trades(spark, tables_dir).select("trade_time").distinct()
    ms = epoch_ms("trade_time")
    return times.select(
        "trade_time", ms.alias("trade_time_ms"), floor_bucket(ms, BAR_WIDTH_MS).alias("window_start_ms")
    )


def stream_tumbling(spark: SparkSession, tables_dir: str, width_ms: int = BAR_WIDTH_MS) -> DataFrame:
    """Every tracked-topic trade with its tumbling window."""
    return b.assign_windows(tracked_trades(spark, tables_dir), width_ms)


# -- bars --------------------------------------------------------------------


def trade_bars(spark: SparkSession, tables_dir: str, width_ms: int = BAR_WIDTH_MS) -> DataFrame:
    """All bar measures per symbol and window, in one pass over the trades."""
    return b.trade_bars(tracked_trades(spark, tables_dir), width_ms)


def _metric(spark, tables_dir, kind):
    return b.metric_rows(trade_bars(spark, tables_dir), kind)


def trade_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute trade count, volume and average size per symbol."""
    return _metric(spark, tables_dir, "trade_volume")


def price_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute mean price and momentum per symbol."""
    return _metric(spark, tables_dir, "price_trends")


def volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute price volatility and range per symbol."""
    return _metric(spark, tables_dir, "volatility")


def vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute volume-weighted average price per symbol."""
    return _metric(spark, tables_dir, "vwap")


def tag_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume bars flattened to window start/end in epoch ms plus the tag."""
    bars = b.trade_bars(tracked_trades(spark, tables_dir), BAR_WIDTH_MS, keep_window=True)
    return b.tag_metric(bars, "trade_volume")


def exact_interval_bars(spark: SparkSession, tables_dir: str, interval: str = "5m") -> DataFrame:
    """Bars computed from trades over the interval's own windows."""
    return trade_bars(spark, tables_dir, interval_ms(interval))


def literal_ms_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy bars with 60 ms windows."""
    return trade_bars(spark, tables_dir, LITERAL_MS_WIDTH)


def merge_minute_bars(spark: SparkSession, tables_dir: str, root: str | None = None, runs: int = 3) -> DataFrame:
    """Exact bars of 5 to 60 minutes, kept up to date over several runs.

    Each run reads its own trades and the minutes that earlier runs have stored,
    and renews only the coarse bars its trades touch; late trades do so, too.
    With a ``root`` of earlier calls the job goes on after their last arrival.
    """
    root = root or new_run_dir(spark, "merge_minute_bars")
    trades = stage(tracked_trades(spark, tables_dir, keep_arrival=True), "arriving_trades")
    for part in _by_arrival(trades, runs):
        coarse_bars.add_trades(part, root)
    return coarse_bars.coarse_bars(spark, root)


def trade_candles(spark: SparkSession, tables_dir: str, interval: str = "1h") -> DataFrame:
    """Candle chart data per symbol, without holes."""
    return candles.trade_candles(tracked_trades(spark, tables_dir), interval_ms(interval))


def collector_outages(spark: SparkSession, tables_dir: str, min_silence_ms: int = outages.MIN_SILENCE_MS) -> DataFrame:
    """When nothing arrived for any tracked symbol, and how many minute bars are missing for it.

    One symbol's silence while others trade is a quiet market, no outage.
    """
    messages = on_tracked_topics(landed_messages(spark, tables_dir).select("topic", "timestamp"), symbols_table(spark, tables_dir))
    return outages.silences(messages, min_silence_ms)


# -- first-seen filter -------------------------------------------------------


def _keyed_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades with an id and their arrival, decoded once and staged: a job reads them run by run."""
    trades = tracked_trades(spark, tables_dir, keep_arrival=True)
    return stage(trades.where(F.col("trade_id").isNotNull()), "keyed_trades")


def _by_arrival(trades: DataFrame, runs: int) -> Iterator[DataFrame]:
    """``trades`` in ``runs`` parts of about equal size, in order of arrival."""
    arrival = F.coalesce(F.unix_micros("timestamp"), F.lit(0))
    shares = [i / runs for i in range(1, runs)]
    cuts = sorted(set(trades.agg(F.percentile_approx(arrival, shares)).first()[0] or [])) if shares else []
    for after, until in zip([None, *cuts], [*cuts, None]):
        part = trades if after is None else trades.where(arrival > after)
        yield part if until is None else part.where(arrival <= until)


def _land_in_runs(trades: DataFrame, root: str, runs: int) -> DataFrame:
    for part in _by_arrival(trades, runs):
        landing.land(part, root)
    return landing.landed_trades(trades.sparkSession, root)


def land_new_trades(spark: SparkSession, tables_dir: str, root: str | None = None, runs: int = 3) -> DataFrame:
    """Lands every trade once, in several runs that know earlier ones only by
    the filter these saved; returns the landed trades.

    With a ``root`` of earlier calls the job goes on from there.  At most about
    one new trade in a hundred is taken for a repeat; no repeat ever lands.
    """
    landed = _land_in_runs(_keyed_trades(spark, tables_dir), root or new_run_dir(spark, "land_new_trades"), runs)
    return landed.select(*dec.TRADE_COLUMNS)


def bloom_seen_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compact filter of every seen trade key, as one layer: ``layer, block`` and the block's words."""
    keys = _keyed_trades(spark, tables_dir).select("symbol", "trade_id")
    return bloom.blocks_of(keys, bloom.layer_for([], keys.count()))


def bloom_new_trades(spark: SparkSession, tables_dir: str, root: str | None = None, runs: int = 2) -> DataFrame:
    """First-seen test of every trade with an id, in order of arrival.

    Each run is tested against the filter of the runs before; with a ``root``
    of earlier calls also against theirs.
    """
    root = root or new_run_dir(spark, "bloom_new_trades")
    event = ["topic", "partition", "offset", "timestamp", "symbol", "trade_id"]
    keys = _keyed_trades(spark, tables_dir).select(*event)
    before, _ = landing.finished(spark, root)
    _land_in_runs(keys, root, runs)
    new = spark.read.parquet(f"{root}/trades").where(F.col("run") > before).select(*event, F.lit(True).alias("_new"))
    # of a message's exact copies only one is new
    events = keys.groupBy(*event).agg(F.count("*").cast("int").alias("_copies")).join(new, event, "left")
    copies = events.select("*", F.posexplode(F.array_repeat(F.lit(0), F.col("_copies"))).alias("_copy", "_"))
    is_new = F.coalesce("_new", F.lit(False)) & (F.col("_copy") == 0)
    return copies.select("topic", "partition", "offset", "symbol", "trade_id", is_new.alias("is_new"))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per topic and reason, with the first and last broker
    time they arrived: a producer-health report over the quarantine."""
    rejects = dec.quarantine(landed_messages(spark, tables_dir))
    return rejects.groupBy("topic", "reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
