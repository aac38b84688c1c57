"""Where jobs keep their checkpoints and output tables.

Jobs use the shared folder the cluster names in ``spark.checkpoint.dir``.
Only when that setting is absent on a local session (tests, a laptop) is a
fresh folder created and registered; on a cluster the setting is required,
since a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickmetrics.sources.files import located

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set only where unset."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    local = tempfile.mkdtemp(prefix="tickmetrics-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tickmetrics/{job}-{uuid.uuid4().hex[:12]}"


def stage(df, job: str):
    """Writes ``df`` to a fresh folder under the checkpoint root and reads it back.

    Used where a job makes several passes over rows that are costly to
    derive (decoded messages): every pass then reads the written columns, the
    lineage is cut, and a lost executor costs a re-read rather than a re-parse.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, job)}/staged"
    df.write.parquet(path)
    return spark.read.parquet(path)


def stage_for_now(df: DataFrame, job: str) -> tuple[DataFrame, Callable[[], None]]:
    """As :func:`stage`, with a function that removes the staged files.

    For large steps of a longer job: call it once all that reads them has been
    written itself.  The shuffle files behind ``df`` are freed as soon as it is
    written, not when the driver next collects its garbage.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, job)
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(f"{folder}/staged")
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)

    def remove() -> None:
        files, made_here = located(spark, folder)
        files.delete(made_here, True)

    return spark.read.parquet(f"{folder}/staged"), remove
