"""Broadcasting only what is measured to be small."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

MOST_BYTES = 32 << 20


def _bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, (StringType, BinaryType)):
        return F.octet_length(value).cast("long") + 16
    if isinstance(kind, StructType):
        return reduce(add, (F.coalesce(_bytes(value[f.name], f.dataType), F.lit(8)) for f in kind.fields), F.lit(8))
    if isinstance(kind, ArrayType):
        if isinstance(kind.elementType, (StringType, BinaryType, StructType, ArrayType)):
            step = lambda total, item: total + F.coalesce(_bytes(item, kind.elementType), F.lit(8))
            return F.aggregate(value, F.lit(16).cast("long"), step)
        return F.size(value).cast("long") * 8 + 16
    return F.lit(8).cast("long")


def is_small(rows: DataFrame) -> bool:
    """Whether the values of ``rows`` take at most ``MOST_BYTES``.  Reads them once."""
    parts = [F.coalesce(_bytes(F.col(f"`{f.name}`"), f.dataType), F.lit(8)) for f in rows.schema.fields]
    return (rows.agg(F.sum(reduce(add, parts))).first()[0] or 0) <= MOST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """``rows`` marked for broadcast if they are small.

    Otherwise Spark joins them by a shuffle, with the same result.
    """
    return F.broadcast(rows) if is_small(rows) else rows
