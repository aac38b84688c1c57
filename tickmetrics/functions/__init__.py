"""Scalar column expressions built from Spark's built-in functions.

Everything here returns a ``Column`` and stays inside whole-stage code
generation; none of it is a Python UDF.
"""

from tickmetrics.functions.display import change_direction, format_pct, format_time, metric_label
from tickmetrics.functions.numbers import parse_decimal, pct_change
from tickmetrics.functions.time import epoch_ms, floor_bucket, from_epoch_ms
from tickmetrics.functions.topics import topic_name

__all__ = [
    "change_direction",
    "epoch_ms",
    "floor_bucket",
    "format_pct",
    "format_time",
    "from_epoch_ms",
    "metric_label",
    "parse_decimal",
    "pct_change",
    "topic_name",
]
