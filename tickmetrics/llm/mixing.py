"""Mixing sources to target weights by iterative proportional fitting.

Documents are summed into cells, one per combination of the mixed columns
(say source, language and topic).  Fitting scales the cells' token weights to
each column's target shares in turn until all of them hold at once.  A
document is then kept with a probability proportional to its cell's fitted
weight over its natural weight, scaled so that the largest is 1: the kept
tokens follow the targets and no document is repeated.

A null is a value like any other.  A value without a target keeps its natural
share; targets are scaled to sum to 1.  Where targets are tempered shares, a
value with next to no tokens would be raised far more than all others, and one
stray document would thin the whole corpus: such values are fitted together.
Everything runs as DataFrame
operations; only one row per cell takes part in the fitting.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmetrics.operators.universe import bounded_broadcast
from tickmetrics.session import stage

TOLERANCE = 1e-6
ROUNDS_PER_STEP = 3  # fitted in one plan before the cells are written and tested
MAX_STEPS = 20
POOLED_SHARE = 1e-3  # of all tokens: the smallest values up to it are fitted as one


def n_tokens(text: Column | str) -> Column:
    """Number of white-space separated words; 0 for a null."""
    words = F.split(F.trim(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))), r"\s+")
    return F.size(F.array_remove(words, "")).cast("long")


def cells_of(documents: DataFrame, by: dict[str, Column], size: Column) -> DataFrame:
    """The columns ``by`` and ``natural``, their share of all ``size``."""
    sums = documents.select(*[c.alias(k) for k, c in by.items()], size.alias("natural")).groupBy(*by).agg(
        F.sum("natural").cast("double").alias("natural")
    )
    sums = stage(sums.where("natural > 0"), "mixing-cells")
    total = sums.agg(F.sum("natural")).first()[0]
    return sums.withColumn("natural", F.col("natural") / F.lit(total))


def tempered_targets(cells: DataFrame, column: str, power: float) -> DataFrame:
    """``column, share`` with each value's natural share raised to ``power``:
    below 1, large values give way to small ones."""
    return cells.groupBy(column).agg(F.pow(F.sum("natural"), F.lit(power)).alias("share"))


def fit_weights(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with ``fitted``, their shares after raking to all ``targets``.

    Each target has its column and ``share``.  Targets that contradict each
    other leave the best fit after ``MAX_STEPS`` steps.
    """
    fitted = cells.withColumn("fitted", F.col("natural"))
    for column, target in targets.items():
        goal = target.select(F.col(column).alias("_value_"), F.col("share").alias("_share_"))
        fitted = (
            fitted.join(goal, fitted[column].eqNullSafe(goal["_value_"]), "left")
            .withColumn(f"_goal_{column}", F.coalesce("_share_", F.sum("natural").over(Window.partitionBy(column))))
            .drop("_value_", "_share_")
        )
    goals = {c: fitted.groupBy(c).agg(F.first(f"_goal_{c}").alias("g")).agg(F.sum("g")).first()[0] for c in targets}
    fitted = stage(fitted, "mixing")
    for _ in range(MAX_STEPS):
        for _ in range(ROUNDS_PER_STEP):
            for c in targets:
                now = F.sum("fitted").over(Window.partitionBy(c))
                fitted = fitted.withColumn("fitted", F.col("fitted") * F.col(f"_goal_{c}") / goals[c] / now)
        fitted = stage(fitted, "mixing")
        off = [
            fitted.groupBy(c).agg((F.sum("fitted") - F.first(f"_goal_{c}") / goals[c]).alias("off")).select(F.max(F.abs("off")).alias("off"))
            for c in list(targets)[:-1]  # the last was fitted last and holds
        ]
        if not off or max((r[0] or 0.0) for o in off for r in o.collect()) < TOLERANCE:
            break
    return fitted.select(*cells.columns, "fitted")


def pooled(cells: DataFrame, column: str) -> DataFrame:
    """``cells`` with ``_pool_<column>``: the value, or one mark for the smallest ones.

    The smallest values are pooled as long as they have less than ``POOLED_SHARE``
    together, and the next larger one joins them, so that the pool is no smaller
    than the values left.  Sizes are compared by powers of two.
    """
    power = lambda share: F.floor(F.log2(share))
    sizes = (
        cells.groupBy(F.col(column).alias("value"))
        .agg(F.sum("natural").alias("share"))
        .groupBy(power("share").alias("power"))
        .agg(F.sum("share").alias("share"), F.min(F.struct("share", "value")).alias("least"))
        .orderBy("power")
        .collect()
    )
    total, small = 0.0, F.lit(False)
    for size in sizes:
        if total + size["share"] >= POOLED_SHARE:
            if total:
                share = F.sum("natural").over(Window.partitionBy(column))
                small = (power(share) < size["power"]) | F.col(column).eqNullSafe(F.lit(size["least"]["value"]))
            break
        total += size["share"]
    marked = cells.withColumn("_small_", small)
    value = F.when(~F.col("_small_"), F.col(column)).alias("value")
    return marked.withColumn(f"_pool_{column}", F.struct("_small_", value)).drop("_small_")


def fit_tempered(cells: DataFrame, columns: Iterable[str], power: float) -> DataFrame:
    """``cells`` with ``fitted``, raked to each column's tempered shares."""
    given = cells.columns
    for column in columns:
        cells = pooled(cells, column)
    cells = stage(cells, "mixing-pools")
    pools = [f"_pool_{c}" for c in columns]
    return fit_weights(cells, {c: tempered_targets(cells, c, power) for c in pools}).select(*given, "fitted")


def with_probability(
    documents: DataFrame, by: dict[str, Column], fitted: DataFrame, name: str = "probability"
) -> DataFrame:
    """``documents`` with the probability to keep each row, which meets the targets in expectation.

    Rows without tokens take no part in the weights and have probability 1
    where their combination has none.
    """
    ratio = F.col("fitted") / F.col("natural")
    top = fitted.agg(F.max(ratio)).first()[0]
    cells = fitted.select(*[F.col(k).alias(f"_cell_{k}") for k in by], (ratio / F.lit(top)).alias("_kept_share_"))
    same = F.lit(True)
    for k in by:
        same = same & F.col(f"_of_{k}").eqNullSafe(F.col(f"_cell_{k}"))
    # Null-safe keys are evaluated twice in a join, so texts are searched before it.
    keyed = documents.select("*", *[c.alias(f"_of_{k}") for k, c in by.items()])
    joined = keyed.join(bounded_broadcast(cells), same, "left")
    kept = F.coalesce("_kept_share_", F.lit(1.0))
    return joined.withColumn(name, kept).drop("_kept_share_", *[f"{p}_{k}" for p in ("_of", "_cell") for k in by])


def drawn(probability: Column | str, *identity: str, seed: int = 17) -> Column:
    """True with the given probability, decided by a hash of the ``identity``
    columns: a repeated task and a repeated row draw alike."""
    bits = F.xxhash64(F.lit(seed), *identity).bitwiseAND(F.lit((1 << 53) - 1))
    return bits / F.lit(float(1 << 53)) < (F.col(probability) if isinstance(probability, str) else probability)
