"""Session settings and the shared folder that jobs write to.

Jobs persist intermediate and final tables (checkpoints, named tables,
stream state) under the folder named by ``spark.checkpoint.dir``.  On a
cluster that setting must point at shared storage; it is read from the
session and never replaced.  Only a local session without the setting gets
a private temporary folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming aggregation state in RocksDB (off-heap, spills to local disk, checkpointed incrementally).
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "staylens") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder for persisted job output: ``spark.checkpoint.dir`` of the session.

    A local session without the setting gets a fresh temporary folder; any
    other session without it is a configuration error, because executors on
    different machines could not see a machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            # The setting was given to the session after the context started; checkpoint() needs it on the context.
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="staylens-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("spark.checkpoint.dir must name a folder on shared storage")


def run_name() -> str:
    """A new name that sorts after those made before it, by UTC time to the microsecond."""
    seconds, fraction = divmod(time.time_ns() // 1000, 1_000_000)
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime(seconds))}.{fraction:06d}-{uuid.uuid4().hex[:12]}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job, below the shared folder.

    The name starts with the UTC time, so the newest run of a job sorts
    last.
    """
    path = f"{shared_dir(spark)}/staylens/{job}/{run_name()}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path`` (empty when it does not exist)."""
    fs, hpath = file_system(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()) if fs.exists(hpath) else []


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path}/_SUCCESS")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared folder (a reliable checkpoint).

    For a small intermediate result that a plan reads several times: the
    branches then read the checkpoint instead of each recomputing its
    inputs from the source tables.  Survives the loss of executors.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()
