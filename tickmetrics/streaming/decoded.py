"""Streaming with every message parsed once.

One query decodes the messages on tracked topics and lands them; the bars and the
quarantine both read what it landed.  Trades and rejected messages go through
one file sink, so a batch lands either whole or not at all, and its readers see
each row once, whatever is stopped and restarted.

Layout under a run's root folder, beside the metric tables::

    decoded/kind=trade/      decoded trades
    decoded/kind=rejected/   messages that can't become trades, with the reason
    progress/batch_id=<n>/   rows read, rows dropped and watermark of each batch of bars
"""

from __future__ import annotations

from threading import Event

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tickmetrics.functions.time import epoch_ms, floor_bucket, from_epoch_ms
from tickmetrics.model import BAR_WIDTH_MS, TRIGGER_INTERVAL_MS
from tickmetrics.operators import decode as dec
from tickmetrics.operators.universe import on_tracked_topics, tracked_topics
from tickmetrics.sources.files import path_exists
from tickmetrics.sources.metrics import latest_revision
from tickmetrics.sources.sinks import read_metric_table, write_batch
from tickmetrics.streaming.jobs import bars_of_stream, run_to_end, start_bars

DECODED_DDL = (
    "topic string, partition int, offset long, timestamp timestamp, raw_value binary, reason string, symbol string, "
    "trade_id long, trade_time timestamp, price double, quantity double, is_buyer_maker boolean, maker boolean, kind string"
)
EVERY = f"{TRIGGER_INTERVAL_MS // 1000} seconds"


def start_decoding(
    messages: DataFrame, symbols: DataFrame, root: str, trigger: str | None = EVERY, parse_partitions: int | None = None
) -> StreamingQuery:
    """Starts the query that decodes and lands the messages; ``trigger=None`` takes what is there and stops."""
    read = dec.classify(dec.spread(on_tracked_topics(messages, symbols), parse_partitions))
    # taken out of its array, the decoded row is a value that no later step computes again
    read = read.withColumn("_d", F.explode(F.array("_d")))
    rejected = F.col("_d.reason").isNotNull()
    fields = ["symbol", "trade_id", "trade_time", "price", "quantity", "is_buyer_maker", "maker"]
    rows = read.select(
        "topic", "partition", "offset", "timestamp", F.when(rejected, F.col("value")).alias("raw_value"), "_d.*"
    ).withColumn("trade_time", F.when(F.col("reason").isNull(), from_epoch_ms("trade_time_ms")))
    kind = F.when(F.col("reason").isNull(), "trade").otherwise("rejected").alias("kind")
    sink = (
        rows.select("topic", "partition", "offset", "timestamp", "raw_value", "reason", *fields, kind)
        .writeStream.format("parquet")
        .partitionBy("kind")
        .option("path", f"{root}/decoded")
        .option("checkpointLocation", f"{root}/_checkpoints/decoded")
    )
    return (sink.trigger(availableNow=True) if trigger is None else sink.trigger(processingTime=trigger)).start()


def start_bars_of_decoded(
    spark: SparkSession, root: str, trigger: str | None = EVERY, files_per_batch: int | None = None
) -> StreamingQuery:
    """Starts the query that turns landed trades into the metric tables."""
    reader = spark.readStream.schema(DECODED_DDL)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    trades = reader.parquet(f"{root}/decoded").where("kind = 'trade'")
    return start_bars(bars_of_stream(trades), root, trigger=trigger)


class ProgressLog(StreamingQueryListener):
    """Stores what each batch of the bars under ``root`` has read and dropped, and its watermark.

    Use it as a context around the query: leaving it waits for the last report.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.run, self.ended = spark, root, None, Event()

    def __enter__(self) -> ProgressLog:
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *failure) -> None:
        if self.run is not None:
            self.ended.wait(60)
        self.spark.streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        if event.name == f"metrics {self.root}":
            self.run = event.runId

    def onQueryProgress(self, event) -> None:
        p = event.progress
        if p.runId != self.run:
            return
        dropped = sum(op.numRowsDroppedByWatermark for op in p.stateOperators)
        row = (p.numInputRows, dropped, p.eventTime.get("watermark"))
        report = self.spark.createDataFrame([row], "input_rows long, dropped_rows long, watermark string")
        report = report.withColumn("watermark", F.to_timestamp("watermark"))
        write_batch(report.coalesce(1), f"{self.root}/progress", p.batchId)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run:
            self.ended.set()


def stream_available(
    messages: DataFrame, symbols: DataFrame, root: str, parse_partitions: int | None = None, files_per_batch: int | None = None
) -> None:
    """Takes all messages that are there through decoding and bars, going on where an earlier run stopped."""
    spark = messages.sparkSession
    run_to_end(start_decoding(messages, symbols, root, None, parse_partitions))
    with ProgressLog(spark, root):
        run_to_end(start_bars_of_decoded(spark, root, None, files_per_batch))


def decoded(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The landed rows of a ``kind``, ``trade`` or ``rejected``."""
    path = f"{root}/decoded"
    rows = spark.read.schema(DECODED_DDL).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], DECODED_DDL)
    return rows.where(F.col("kind") == kind)


def message_flow(spark: SparkSession, symbols: DataFrame, root: str) -> DataFrame:
    """``topic, messages, trades, rejected, late, counted`` for every tracked topic.

    A closed window stays closed: of a window's trades, those missing from its
    stored bar are the last to have landed.  So counts per window, topic and
    landing time are enough to say which topics they came on.
    """
    landed = decoded(spark, root, "trade").select("*", F.col("_metadata.file_modification_time").alias("landed"))
    window = floor_bucket(epoch_ms("trade_time"), BAR_WIDTH_MS).alias("start")
    trades = landed.groupBy("symbol", window, "topic", "landed").agg(F.count(F.lit(1)).alias("n"))
    stored = latest_revision(read_metric_table(spark, root, "trade_volume").select("symbol", "timestamp", "trade_count", "batch_id"))
    stored = stored.select("symbol", F.col("timestamp").alias("start"), "trade_count")
    first = Window.partitionBy("symbol", "start").orderBy("landed", "topic").rowsBetween(Window.unboundedPreceding, -1)
    room = F.coalesce("trade_count", F.lit(0)) - F.coalesce(F.sum("n").over(first), F.lit(0))
    counted = F.greatest(F.lit(0), F.least(F.col("n"), room))
    taken = trades.join(stored, ["symbol", "start"], "left").withColumn("counted", counted)
    taken = taken.groupBy("topic").agg(F.sum("n").alias("trades"), F.sum("counted").alias("counted"))
    rejected = decoded(spark, root, "rejected").groupBy("topic").agg(F.count(F.lit(1)).alias("rejected"))
    flow = tracked_topics(symbols).distinct().join(taken, "topic", "left").join(rejected, "topic", "left").na.fill(0)
    return flow.select(
        "topic",
        (F.col("trades") + F.col("rejected")).alias("messages"),
        "trades",
        "rejected",
        (F.col("trades") - F.col("counted")).alias("late"),
        "counted",
    )
