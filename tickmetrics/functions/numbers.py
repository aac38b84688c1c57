"""Numeric parsing and arithmetic that never fails a job on bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent, optional white space around it.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(text: Column | str) -> Column:
    """Decimal text to double; anything that is no finite number gives null.

    Spark's own cast also accepts ``NaN``, ``Infinity`` and suffixes such as
    ``1.5d``; the pattern rules those out, and overflow to infinity is nulled.
    """
    t = _col(text)
    value = t.try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(t.rlike(DECIMAL_TEXT) & finite, value)


def pct_change(earliest: Column | str, latest: Column | str) -> Column:
    """``(latest - earliest) / earliest * 100``; null when earliest is 0 or null
    or latest is null."""
    e, l_ = _col(earliest), _col(latest)
    return F.when(e != 0, (l_ - e) / e * 100.0)
