"""Rewriting stored metric tables while streams append to them and dashboards read them.

A metric table grows by a folder per micro-batch.  Rewritten rows go to new
files, and a small list names the files that are valid; readers take the newest
list and the batches that came after it.  Writing the list is the last step, so a
rewrite that stops midway changes nothing.  Superseded files stay in place, unread,
for the store's own retention to clear away.

Layout within a table's folder; names with an underscore are hidden from plain readers::

    batch_id=<n>/           one micro-batch
    _days/<run>/day=<d>/    rewritten rows, by day (since 1970, UTC) of the window start
    _valid/<n>.json         the lists
"""

from __future__ import annotations

import json
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickmetrics.sources.files import is_folder, numbers_in, write_text

DAY_MS = 86_400_000
CORRECTIONS_FROM = 1 << 40  # batch ids from here on are corrections; no stream gets so far


class Part(NamedTuple):
    """A valid folder or file: the day whose rows it holds (null: any) and their number."""

    path: str
    day: int | None = None
    rows: int | None = None


class Files(NamedTuple):
    """A list of valid files; batches of streams up to ``streamed`` and corrections up to ``corrected`` are in them."""

    schema: StructType
    parts: list[Part]
    streamed: int = -1
    corrected: int = CORRECTIONS_FROM - 1


def valid_files(spark: SparkSession, path: str) -> Files | None:
    """The newest list of the table at ``path``, if it has one."""
    lists = numbers_in(spark, f"{path}/_valid", after=".json") if is_folder(spark, path) else []
    if not lists:
        return None
    found = json.loads(spark.read.text(f"{path}/_valid/{lists[-1]}.json", wholetext=True).first()[0])
    parts = [Part(*part) for part in found["parts"]]
    return Files(StructType.fromJson(found["schema"]), parts, found["streamed"], found["corrected"])


def publish_files(spark: SparkSession, path: str, files: Files) -> None:
    """Makes ``files`` the valid ones; fails if another list was written meanwhile."""
    number = max(numbers_in(spark, f"{path}/_valid", after=".json"), default=0) + 1
    text = json.dumps(files._asdict() | {"schema": files.schema.jsonValue()})
    write_text(spark, f"{path}/_valid/{number}.json", text)


def adopt(spark: SparkSession, source: str, path: str) -> None:
    """Starts a table at ``path`` with the rows of the table at ``source``, without copying them."""
    files = valid_files(spark, source)
    if files is None:
        rows = spark.read.parquet(source)
        files = Files(rows.withColumn("batch_id", F.col("batch_id").cast("long")).schema, [Part(source)])
    publish_files(spark, path, files)


def _read(spark: SparkSession, schema: StructType, paths: list[str], **options) -> DataFrame:
    rows = spark.read.options(**options).parquet(*paths)
    return rows.select(*(F.col(f.name).cast(f.dataType) for f in schema.fields))


def new_batches(spark: SparkSession, path: str, files: Files) -> list[int]:
    """Ids of the batches written since the list."""
    ids = numbers_in(spark, path, before="batch_id=")
    return [i for i in ids if i > (files.streamed if i < CORRECTIONS_FROM else files.corrected)]


def read_parts(spark: SparkSession, path: str, files: Files, parts: list[Part], batches: list[int]) -> DataFrame:
    """All rows of some valid parts and batches."""
    found = spark.createDataFrame([], files.schema)
    whole, days = ([p.path for p in parts if (p.day is None) == spanning] for spanning in (True, False))
    for folder in whole:
        found = found.unionByName(_read(spark, files.schema, [folder]))
    if days:
        found = found.unionByName(_read(spark, files.schema, days))
    if batches:
        found = found.unionByName(_read(spark, files.schema, [f"{path}/batch_id={i}" for i in batches], basePath=path))
    return found


def read_valid(spark: SparkSession, path: str, files: Files) -> DataFrame:
    """The table's rows: those of the list and of all batches since."""
    return read_parts(spark, path, files, files.parts, new_batches(spark, path, files))


def day_of(timestamp: Column | str) -> Column:
    return F.floor((F.col(timestamp) if isinstance(timestamp, str) else timestamp) / DAY_MS).cast("long")


def rewrite_days(spark: SparkSession, path: str, committed: list[int] | None, rewrite) -> DataFrame:
    """Rewrites all days that have new rows, day by day, by ``rewrite(rows)``, and makes the result valid.

    ``rows`` have a ``day``.  Only batches in ``committed`` (null: all) are taken in; a
    day without any keeps its files.  Returns ``day, stored_rows, kept_rows`` of every day.
    """
    files = valid_files(spark, path)
    if files is None:
        first = numbers_in(spark, path, before="batch_id=")
        rows = spark.read.option("basePath", path).parquet(f"{path}/batch_id={first[0]}") if first else spark.read.parquet(path)
        files = Files(rows.withColumn("batch_id", F.col("batch_id").cast("long")).schema, [])
    batches = new_batches(spark, path, files)
    if committed is not None:
        batches = sorted(set(batches) & set(committed))
    spanning = [p for p in files.parts if p.day is None]
    new = read_parts(spark, path, files, spanning, batches)
    changed = {r.day for r in new.select(day_of("timestamp").alias("day")).distinct().collect()}
    kept = [p for p in files.parts if p.day is not None and p.day not in changed]
    counts = [(p.day, p.rows, p.rows) for p in kept]
    if changed:
        old = [p for p in files.parts if p.day in changed]
        rows = read_parts(spark, path, files, [*spanning, *old], batches).withColumn("day", day_of("timestamp"))
        before = {r.day: r["count"] for r in rows.groupBy("day").count().collect()}
        target = f"{path}/_days/{uuid.uuid4().hex}"
        order = ["day", "symbol", "timestamp", "batch_id"]
        written = rewrite(rows).repartitionByRange(*order).sortWithinPartitions(*order)
        written.write.partitionBy("day").parquet(target)
        after = {r.day: r["count"] for r in spark.read.parquet(target).groupBy("day").count().collect()}
        kept += [Part(f"{target}/day={day}", day, after[day]) for day in sorted(after)]
        counts += [(day, before[day], after.get(day, 0)) for day in before]
        ids = [[i for i in batches if (i < CORRECTIONS_FROM) == streamed] for streamed in (True, False)]
        last = [max(i, default=old) for i, old in zip(ids, (files.streamed, files.corrected))]
        publish_files(spark, path, Files(files.schema, kept, *last))
    return spark.createDataFrame(counts, "day long, stored_rows long, kept_rows long")
