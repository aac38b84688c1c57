"""Event-time conversions.

Times are carried as epoch milliseconds (``long``) at rest and as
``TimestampType`` instants while windowing.  The conversions below are exact
and independent of the session time zone: an instant has no zone, only its
rendering does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_ms(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp instant."""
    return F.timestamp_millis(_col(ms))


def epoch_ms(ts: Column | str) -> Column:
    """Timestamp instant to epoch milliseconds (microseconds are truncated)."""
    return F.unix_millis(_col(ts))


def floor_bucket(ms: Column | str, width_ms: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_ms`` holding ``ms``.

    The remainder is taken as non-negative, so ``bucket <= ms < bucket + width``
    also before 1970.
    """
    c = _col(ms)
    return c - F.pmod(c, F.lit(width_ms).cast("long"))
