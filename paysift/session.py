"""Spark session defaults and the shared working folder.

Jobs that write tables (stored transactions, weight snapshots, chunk files,
finding exports, stream state) put them under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be visible to every executor, so it
is read from the session and never replaced by a machine-local folder, except
in local mode when nothing is configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def build_session(master: str = "local[*]", app_name: str = "paysift",
                  shuffle_partitions: int = 8, max_partition_bytes: str = "128m",
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    UTC session time, adaptive execution with skew-join handling, and no web UI.
    ``shuffle_partitions`` should be sized to the data (about 128-256 MB of
    shuffle data per partition); adaptive execution coalesces small ones.
    ``max_partition_bytes`` bounds the size of a file split read by one task.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder, from ``spark.checkpoint.dir``.

    Where that is unset, the folder given to ``setCheckpointDir`` serves.
    In local mode with neither, a folder is created once per
    SparkContext and registered as its checkpoint folder. On a cluster an
    unset value is an error: a machine-local folder would not be seen by the
    executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="paysift-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/paysift/{job}-{uuid.uuid4().hex[:12]}"


def _hadoop(spark: SparkSession, path: str):
    """A path and its file system, as the session's Hadoop configuration gives it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists."""
    hpath, fs = _hadoop(spark, path)
    return bool(fs.exists(hpath))


def new_folder(spark: SparkSession, path: str) -> None:
    """Make a folder, unless it exists."""
    hpath, fs = _hadoop(spark, path)
    fs.mkdirs(hpath)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or folder; ``target`` must not exist."""
    hpath, fs = _hadoop(spark, path)
    if not fs.rename(hpath, _hadoop(spark, target)[0]):
        raise OSError(f"could not rename {path} to {target}")


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it is absent)."""
    hpath, fs = _hadoop(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())
