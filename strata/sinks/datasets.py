"""Dataset writers.  Every batch write replaces its dataset as a whole.

The new version is written beside the old one and takes its place only when it is
complete, so a failed write leaves the old rows readable.  The old version stays next
to the dataset under a name that Spark's readers skip (``_previous-...``); remove such
folders with the storage's own retention rules.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from strata.session import work_dir


def _replace(df: DataFrame, path: str, write: Callable[[str], None]) -> None:
    """Have ``write`` fill a new folder, then put it in the place of ``path``."""
    spark = df.sparkSession
    folder, slash, name = path.rstrip("/").rpartition("/")
    beside = f"{name.replace('=', '-')}-{uuid.uuid4().hex}"
    new, previous = f"{folder}{slash}_new-{beside}", f"{folder}{slash}_previous-{beside}"
    write(new)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    at, fresh, old = (hadoop_path(p) for p in (path, new, previous))
    fs = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    moved = fs.exists(at)
    if moved and not fs.rename(at, old):
        raise OSError(f"cannot move the old version of {path} aside; the new one is in {new}")
    if not fs.rename(fresh, at):
        if moved:
            fs.rename(old, at)
        raise OSError(f"cannot put the new version of {path} in place; it is in {new}")
    spark.catalog.refreshByPath(path)


def parquet_sink(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Replace the dataset at ``path`` with ``df`` as Parquet."""
    w = df.write
    if partition_by:
        # Group each task's rows by partition value so a task keeps one file
        # open at a time instead of one per value.
        df = df.sortWithinPartitions(*partition_by)
        w = df.write.partitionBy(*partition_by)
    _replace(df, path, w.parquet)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` as it is now, kept as Parquet in the work folder for a job that reads it several times."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Timestamps in CSV output: microseconds and the UTC offset, so they read back unchanged.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def csv_sink(df: DataFrame, path: str, header: bool = False) -> None:
    """Replace the directory at ``path`` with CSV files (no header by default).

    Timestamps are written to the microsecond so they read back unchanged.
    """
    _replace(df, path, df.write.option("header", header).option("timestampFormat", CSV_TIMESTAMP_FORMAT).csv)
