"""Small file operations on any store that Spark reads."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def located(spark: SparkSession, path: str):
    """The file system of ``path``, and the path in its terms."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists; a store that can't be read raises its error."""
    files, found = located(spark, path)
    return files.exists(found)


def is_folder(spark: SparkSession, path: str) -> bool:
    files, found = located(spark, path)
    return files.exists(found) and files.getFileStatus(found).isDirectory()


def numbers_in(spark: SparkSession, folder: str, before: str = "", after: str = "") -> list[int]:
    """The numbers ``n`` of all entries named ``<before>n<after>`` in ``folder``, in one listing."""
    if not path_exists(spark, folder):
        return []
    files, found = located(spark, folder)
    jvm = spark.sparkContext._jvm
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(files.listStatus(found))
    names = jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)  # one call for all names
    return sorted(int(n) for n in re.findall(rf"/{re.escape(before)}(\d+){re.escape(after)}(?=[,}}])", names))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a new small file, which appears under its name only once it is whole."""
    files, found = located(spark, path)
    partial = found.suffix(".partial")
    out = files.create(partial, True)
    out.write(bytearray(text.encode()))
    out.close()
    if not files.rename(partial, found):
        raise FileExistsError(path)
