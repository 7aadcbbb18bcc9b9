"""Spark session settings and the shared work folder.

Jobs never pick a machine-local folder on a cluster: intermediate tables and
stream checkpoints go under ``spark.checkpoint.dir``, which a cluster points at
shared storage.  Only a local-mode session without that setting falls back to a
fresh folder under the system temp dir.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job of this library expects.  AQE re-plans joins, splits skewed
# join partitions and coalesces shuffle partitions toward the advisory size at
# run time, so a high shuffle partition count is safe on small inputs.  Arrow
# batches for Python stages are capped at 1,000 rows because one row can hold
# a whole web page or document.  Results never depend on the session time
# zone; UTC only makes printed timestamps read as stored.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "strata",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Local sessions without the setting get a new temp folder (as tests do);
    a cluster session without it is a configuration error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="strata-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/strata-work/{name}/{uuid.uuid4().hex}"


def to_local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_path(path: str) -> bool:
    """Whether ``path`` is on the local filesystem."""
    return "://" not in path or path.startswith("file:")


def ensure_dir(path: str) -> None:
    """Create a local folder (other filesystems create folders on write)."""
    if is_local_path(path):
        os.makedirs(to_local_path(path), exist_ok=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) filesystem."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


#: Bytes handed to a Python worker at a time; a single row may be larger.
BATCH_BYTES = 2 << 20


def bound_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches by size, so that a worker's memory does not grow with the rows of a task."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of a local session.

    Pandas UDFs are pickled by reference, so workers import this package.  On
    a cluster it is installed on the executors (or passed with ``--py-files``);
    a local session started outside the source tree gets a zip of it once.
    """
    import strata

    pkg_dir = os.path.dirname(os.path.abspath(strata.__file__))
    parent = os.path.dirname(pkg_dir)
    key = spark.sparkContext.applicationId
    if not _is_local(spark) or key in _SHIPPED:
        return
    on_path = parent in os.environ.get("PYTHONPATH", "").split(os.pathsep) or os.getcwd() == parent
    if not on_path:
        import zipfile

        zpath = os.path.join(tempfile.mkdtemp(prefix="strata-py-"), "strata.zip")
        with zipfile.ZipFile(zpath, "w") as z:
            for root, _, files in os.walk(pkg_dir):
                for f in files:
                    if f.endswith(".py") or f.endswith(".sql"):
                        full = os.path.join(root, f)
                        z.write(full, os.path.relpath(full, parent))
        spark.sparkContext.addPyFile(zpath)
    _SHIPPED.add(key)
