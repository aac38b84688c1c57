"""Topic naming: one broker topic per symbol."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOPIC_PREFIX = "trades_"


def topic_name(symbol: Column | str) -> Column:
    """``trades_`` followed by the lower-cased symbol (no trimming)."""
    s = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.concat(F.lit(TOPIC_PREFIX), F.lower(s))


def topic_for(symbol: str) -> str:
    """Plan-time counterpart of :func:`topic_name` for one literal symbol."""
    return TOPIC_PREFIX + symbol.lower()
