"""Which symbols move together, and which move first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmetrics.model import BAR_WIDTH_MS


def price_changes(bars: DataFrame) -> DataFrame:
    """``symbol, timestamp, change``: each minute's price against the minute before, where both are known."""
    price = F.col("rolling_avg_price")
    usable = bars.where((price > 0) & (price < float("inf")))  # NaN counts as larger than any number
    before = Window.partitionBy("symbol").orderBy("timestamp")
    change = F.when(F.lag("timestamp").over(before) == F.col("timestamp") - BAR_WIDTH_MS, price / F.lag(price).over(before) - 1)
    return usable.select("symbol", "timestamp", change.alias("change")).where("change IS NOT NULL")


def comovement(bars: DataFrame) -> DataFrame:
    """Per ordered pair of symbols, the correlation of their price changes in the
    same minutes, and of the leader's with the follower's a minute later.

    ``bars`` has one row per ``symbol, timestamp``.  Changes meet by minute, and
    each task adds up its pairs before they are shuffled, so that the work grows
    with the minutes and only the totals with the number of pairs.  Both orders of
    a pair share one figure for the same minutes.
    """
    changes = price_changes(bars)
    lead = changes.select(F.col("symbol").alias("leader"), "timestamp", F.col("change").alias("x"))
    steps = F.array(*[F.struct(F.lit(step).alias("step"), (F.col("timestamp") - step * BAR_WIDTH_MS).alias("timestamp")) for step in (0, 1)])
    follow = changes.select(F.col("symbol").alias("follower"), F.col("change").alias("y"), F.inline(steps))
    pairs = lead.join(follow, "timestamp").where("leader < follower OR (step = 1 AND leader != follower)")
    varied = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    within = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr("x", "y")))
    found = pairs.groupBy("leader", "follower", "step").agg(F.count(F.lit(1)).alias("n"), F.when(varied, within).alias("r"))
    ways = F.array(F.struct("leader", "follower"), F.struct(F.col("follower").alias("leader"), F.col("leader").alias("follower")))
    both = found.where("step = 0").select("step", "n", "r", F.inline(ways))
    every = both.unionByName(found.where("step = 1"))

    def of(step: int, column: str):
        return F.max(F.when(F.col("step") == step, F.col(column)))

    return every.groupBy("leader", "follower").agg(
        F.coalesce(of(0, "n"), F.lit(0)).alias("same_minutes"),
        of(0, "r").alias("same_correlation"),
        F.coalesce(of(1, "n"), F.lit(0)).alias("lead_minutes"),
        of(1, "r").alias("lead_correlation"),
    )
