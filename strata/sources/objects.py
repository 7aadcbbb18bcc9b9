"""Read a folder of object files back whole, one row per file.

A bronze folder may hold one file for each of millions of texts.  Executors list its
folders and read its files, so the driver never sees them one by one.
"""

from __future__ import annotations

import fnmatch
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.model import spread
from strata.session import bound_batches, is_local_path, ship_package, to_local_path, work_dir

#: Bytes of files that a task hands on at a time; a single file may be larger.
READ_BYTES = 2 << 20


def filesystem(root: str):
    """The filesystem client for ``root`` and the path of ``root`` in it, for use inside a task."""
    from pyarrow import fs

    if is_local_path(root):
        return fs.LocalFileSystem(), to_local_path(root).rstrip("/")
    scheme, _, place = root.partition("://")
    client, base = fs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{place}")
    return client, base.rstrip("/")


def _hidden(name: str) -> bool:
    """Whether Spark's readers pass over a file or folder of this name."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name) or name.endswith("._COPYING_")


def list_object_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """``(object_key, folder)`` of all that lies under ``root``, level by level; ``folder`` is false for files.

    ``glob`` selects files by name.  Each level of folders is one job, in which a folder is listed by one task.
    """
    bound_batches(spark)
    ship_package(spark)

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        client, base = filesystem(root)
        for pdf in batches:
            for key in pdf["object_key"]:
                found = [(f"{key}{info.base_name}", info.type == fs.FileType.Directory)
                         for info in client.get_file_info(fs.FileSelector(f"{base}/{key}"))
                         if not _hidden(info.base_name)
                         and (info.type == fs.FileType.Directory or not glob or fnmatch.fnmatchcase(info.base_name, glob))]
                for at in range(0, len(found), 10_000):
                    yield pd.DataFrame(found[at:at + 10_000], columns=["object_key", "folder"])

    work, levels = work_dir(spark, "object_keys"), []
    folders = spark.createDataFrame([("",)], "object_key string")
    while not folders.isEmpty():
        levels.append(f"{work}/{len(levels)}")
        folders.mapInPandas(entries, "object_key string, folder boolean").write.parquet(levels[-1])
        level = spark.read.schema("object_key string, folder boolean").parquet(levels[-1])
        folders = spread(level.where("folder").select(F.concat("object_key", F.lit("/")).alias("object_key")))
    return spark.read.schema("object_key string, folder boolean").parquet(*levels)


def read_object_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file under ``root`` (recursively) as ``(object_key, body)``, empty files included.

    The bytes are decoded as UTF-8 without touching line endings.  ``object_key`` is the path relative to ``root``.
    """
    keys = list_object_files(spark, root, glob).where("NOT folder").select("object_key")

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client, base = filesystem(root)
        for batch in batches:
            names, bodies, size = [], [], 0
            for key in batch.column(0).to_pylist():
                with client.open_input_stream(f"{base}/{key}") as file:
                    bodies.append(file.read())
                names.append(key)
                size += len(bodies[-1])
                if size >= READ_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(bodies, pa.binary())], ["object_key", "content"])
                    names, bodies, size = [], [], 0
            if names:
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(bodies, pa.binary())], ["object_key", "content"])

    files = spread(keys).mapInArrow(contents, "object_key string, content binary")
    return files.select("object_key", F.decode("content", "UTF-8").alias("body"))


def relative_key(path, root: str):
    """Path relative to ``root``, whatever scheme prefix the reader added."""
    tail = root.rstrip("/")
    for prefix in ("file://", "file:"):
        if tail.startswith(prefix):
            tail = tail[len(prefix):]
    marker = tail + "/"
    # Everything after the first occurrence of the root's path.
    start = F.instr(path, marker) + F.lit(len(marker))
    return F.substring(path, start, F.lit((1 << 31) - 1))
