"""Next-window price direction per symbol, learned from the stored bars.

Features of a bar come from its own measures and its predecessors in the
same symbol's series (returns over one and two bars, VWAP gap, relative
volatility and range, volume change, gap to the previous bar); the label
is whether the next bar's mean price is higher.  A logistic regression
(Spark MLlib, trained distributed) is fitted on the earliest 80% of time
and scored on the rest; every symbol's newest bar then gets a prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ("ret1", "ret2", "vwap_gap", "rel_volatility", "rel_range", "volume_change", "gap_bars")
TRAIN_SHARE = 0.8
PREDICTIONS = (
    "symbol string, timestamp long, prob_up double, direction string, "
    "test_accuracy double, baseline_accuracy double, train_rows long, test_rows long"
)


def bar_features(bars: DataFrame) -> DataFrame:
    """Adds the features and the label (null for a symbol's newest bar).

    ``bars`` has one row per symbol and window with ``rolling_avg_price``,
    ``total_trade_volume``, ``price_volatility``, ``price_range`` and
    ``vwap``.  The window functions partition by symbol; a symbol's series
    is one bar per minute with trades, bounded by the stored time span.
    """
    w = Window.partitionBy("symbol").orderBy("timestamp")
    price = F.col("rolling_avg_price")
    prev, prev2 = F.lag(price, 1).over(w), F.lag(price, 2).over(w)

    def rel(x):
        return F.when(price != 0, x / price)

    out = bars.select(
        "symbol",
        "timestamp",
        price.alias("price"),
        rel(price - prev).alias("ret1"),
        rel(price - prev2).alias("ret2"),
        rel(F.col("vwap") - price).alias("vwap_gap"),
        rel(F.col("price_volatility")).alias("rel_volatility"),
        rel(F.col("price_range")).alias("rel_range"),
        (F.log1p(F.col("total_trade_volume")) - F.log1p(F.lag("total_trade_volume").over(w))).alias(
            "volume_change"
        ),
        ((F.col("timestamp") - F.lag("timestamp").over(w)) / 60_000.0).alias("gap_bars"),
        F.lead(price).over(w).alias("next_price"),
    )
    nxt, now = F.col("next_price"), F.col("price")
    label = F.when(nxt.isNotNull() & now.isNotNull(), (nxt > now).cast("double"))
    return out.withColumn("label", label).fillna(0.0, subset=list(FEATURES))


def fit_and_predict(features: DataFrame) -> DataFrame:
    """Per symbol: newest bar, probability of a rise, direction, and the
    model's held-out accuracy next to the majority-class baseline.

    No rows when no symbol has two successive bars to learn from.
    """
    labelled = features.where(F.col("label").isNotNull())
    cut = labelled.approxQuantile("timestamp", [TRAIN_SHARE], 0.001)
    if not cut:
        return features.sparkSession.createDataFrame([], PREDICTIONS)
    train = labelled.where(F.col("timestamp") <= cut[0])
    test = labelled.where(F.col("timestamp") > cut[0])
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.01, labelCol="label"),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    quality = scored.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("test_accuracy"),
        F.greatest(F.avg("label"), 1 - F.avg("label")).alias("baseline_accuracy"),
        F.count(F.lit(1)).alias("test_rows"),
    ).first()
    train_rows = train.count()
    newest = Window.partitionBy("symbol").orderBy(F.col("timestamp").desc())
    latest = features.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").drop("_rn")
    return model.transform(latest).select(
        "symbol",
        "timestamp",
        vector_to_array("probability")[1].alias("prob_up"),
        F.when(F.col("prediction") == 1.0, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
        F.lit(quality["test_accuracy"]).cast("double").alias("test_accuracy"),
        F.lit(quality["baseline_accuracy"]).cast("double").alias("baseline_accuracy"),
        F.lit(train_rows).cast("long").alias("train_rows"),
        F.lit(quality["test_rows"]).cast("long").alias("test_rows"),
    )


def _sign(value: Column) -> Column:
    return F.coalesce(F.signum(value), F.lit(0.0)).cast("int")


def backtest(bars: DataFrame) -> DataFrame:
    """A forecast of every bar's direction from earlier bars only, beside what happened.

    The situation before a bar is described by the signs of the last two price
    changes, of the gap between VWAP and price, and of the last change of volume.
    The forecast is the direction that followed more often whenever any
    symbol was in the same situation before, as counted anew for every minute.
    ``bars`` have one row per symbol and window with ``rolling_avg_price`` (not
    null), ``total_trade_volume`` and ``vwap``.

    Counts are reduced to one row per situation and minute before they are
    added up in time, so no task sees more rows than there are minutes.
    """
    series = Window.partitionBy("symbol").orderBy("timestamp")  # a bar a minute at most
    price, change = F.col("rolling_avg_price"), F.col("change")
    moves = bars.withColumns({
        "previous_timestamp": F.lag("timestamp").over(series),
        "change": price - F.lag(price).over(series),
        "flow": F.col("total_trade_volume") - F.lag("total_trade_volume").over(series),
    })
    state = F.struct(_sign(change), _sign(F.col("vwap") - price), _sign(F.col("flow")), _sign(F.lag(change).over(series)))
    states = moves.withColumn("state", F.to_json(state))
    rows = states.select(
        "symbol",
        "timestamp",
        "previous_timestamp",
        F.when(change >= 0, "up").otherwise("down").alias("actual_direction"),
        F.lag("state").over(series).alias("state"),
    ).where("previous_timestamp IS NOT NULL")
    up = F.when(F.col("actual_direction") == "up", 1).otherwise(-1)
    minutes = rows.groupBy("state", "timestamp").agg(F.sum(up).alias("balance"))
    earlier = Window.partitionBy("state").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)
    learned = minutes.select("state", "timestamp", F.coalesce(F.sum("balance").over(earlier), F.lit(0)).alias("balance"))
    return rows.join(learned, ["state", "timestamp"]).select(
        "symbol",
        "timestamp",
        "previous_timestamp",
        "actual_direction",
        F.when(F.col("balance") >= 0, "up").otherwise("down").alias("predicted_direction"),
    )
