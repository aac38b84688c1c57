"""Display formatting for the dashboard pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickmetrics.model import METRICS

# Window times are rendered as UTC wall-clock text, to the second.
TIME_ZONE = "UTC"
NEVER = "Never"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_pct(change: Column | str) -> Column:
    """Two decimals and ``%`` (``-5.25%``); null and exactly 0 give ``N/A``.

    ``format_string`` rounds half-up on the decimal value, so the output does
    not depend on locale or on binary rounding of ``round``.
    """
    c = _col(change)
    return F.when(c.isNull() | (c == 0), F.lit("N/A")).otherwise(
        F.concat(F.format_string("%.2f", c), F.lit("%"))
    )


def change_direction(change: Column | str) -> Column:
    """``up`` for a change >= 0, ``down`` below 0, null for null."""
    c = _col(change)
    return F.when(c >= 0, F.lit("up")).when(c < 0, F.lit("down"))


def format_time(ms: Column | str) -> Column:
    """Epoch ms as ``yyyy-MM-dd HH:mm:ss UTC``, or ``Never`` when null.

    The text is built from the UTC calendar date and the time of day, both
    derived arithmetically from the epoch value, so neither the session time
    zone nor the locale can change it.
    """
    m = _col(ms)
    day_ms = 86_400_000
    day = F.date_from_unix_date(F.floor(m / day_ms).cast("int"))
    second_of_day = F.pmod(m, F.lit(day_ms)).cast("long") / 1000

    def two(x: Column) -> Column:
        return F.lpad(F.floor(x).cast("int").cast("string"), 2, "0")

    text = F.concat(
        day.cast("string"),
        F.lit(" "),
        two(second_of_day / 3600),
        F.lit(":"),
        two(F.pmod(F.floor(second_of_day / 60), F.lit(60))),
        F.lit(":"),
        two(F.pmod(F.floor(second_of_day), F.lit(60))),
        F.lit(" " + TIME_ZONE),
    )
    return F.when(m.isNull(), F.lit(NEVER)).otherwise(text)


def metric_label(metric: Column | str) -> Column:
    """Display label of a dashboard metric name (unknown names read as volume)."""
    m = _col(metric)
    expr = F.when(m == F.lit("volume"), F.lit(METRICS["volume"].label))
    for name in ("price", "volatility", "vwap"):
        expr = expr.when(m == F.lit(name), F.lit(METRICS[name].label))
    return expr.otherwise(F.lit(METRICS["volume"].label))
