"""Replacing single partitions of a stored dataset; all other files stay as they are.

New partitions are written beside the dataset together with a list of those that they
replace.  Only then do they change places, one by one.  A job that ends between two
of these moves leaves the list behind, and the next one finishes the moves first, so no
partition is lost or counted twice.  Old partitions stay beside the dataset under a name
that Spark's readers skip (``_previous-...``).  A dataset has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The folder value that Spark's readers take as NULL.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _beside(path: str, kind: str) -> str:
    folder, slash, name = path.rstrip("/").rpartition("/")
    return f"{folder}{slash}_{kind}-{name}-"


def _files(spark: SparkSession, path: str):
    """The filesystem of ``path`` and a function from text to its paths."""
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return to_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), to_path


def replace_partitions(df: DataFrame, path: str, column: str, values: Iterable, arranged: bool = False) -> None:
    """Make ``df`` the whole content of the partitions ``column=value`` for all of ``values``.

    ``values`` are dates, whole numbers or None, and ``df`` has no others.  One without rows in ``df`` loses its partition.
    ``arranged`` says that each partition's rows already lie in few tasks, so that they need not be moved again.
    """
    spark = df.sparkSession
    finish_replacements(spark, path)
    staged = _beside(path, "replacing") + uuid.uuid4().hex
    # Rebalancing gives each partition few files, and a very large one several tasks.
    rows = df if arranged else df.hint("rebalance", column)
    rows.sortWithinPartitions(column).write.partitionBy(column).parquet(f"{staged}/new")
    fs, to_path = _files(spark, path)
    filled = {status.getPath().getName() for status in fs.listStatus(to_path(f"{staged}/new"))}
    names = {f"{column}={NO_VALUE if value is None else value}" for value in values}
    strays = {name for name in filled - names if "=" in name}
    if strays:
        raise ValueError(f"rows outside the partitions to replace, for example {min(strays)}")
    touched = [(name, name in filled) for name in sorted(names)]
    spark.createDataFrame(touched, "name string, filled boolean").coalesce(1).write.parquet(f"{staged}/touched")
    _swap(spark, staged, path)


def finish_replacements(spark: SparkSession, path: str) -> None:
    """Finish what an interrupted :func:`replace_partitions` began."""
    fs, to_path = _files(spark, path)
    for status in fs.globStatus(to_path(_beside(path, "replacing") + "*")) or []:
        staged = status.getPath().toString()
        if fs.exists(to_path(f"{staged}/touched/_SUCCESS")):
            _swap(spark, staged, path)


def _swap(spark: SparkSession, staged: str, path: str) -> None:
    """Put each new partition in its place; may run again from any point at which it stopped."""
    fs, to_path = _files(spark, path)

    def move(source: str, target: str) -> None:
        if not fs.rename(to_path(source), to_path(target)):
            raise OSError(f"cannot move {source} to {target}; the next run tries again")

    fs.mkdirs(to_path(path))
    fs.mkdirs(to_path(f"{staged}/old"))
    for name, filled in spark.read.parquet(f"{staged}/touched").collect():
        new, at = f"{staged}/new/{name}", f"{path}/{name}"
        if filled and not fs.exists(to_path(new)):
            continue  # moved before
        if fs.exists(to_path(at)):
            move(at, f"{staged}/old/{name}")
        if filled:
            move(new, at)
    move(staged, staged.replace(_beside(path, "replacing"), _beside(path, "previous")))
    spark.catalog.refreshByPath(path)


def in_partitions(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """The rows of ``df`` in the partitions of ``values``, None included; only these are read."""
    values = list(values)
    found = F.col(column).isin([v for v in values if v is not None])
    return df.where(found | F.col(column).isNull() if None in values else found)
