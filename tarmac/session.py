"""Spark session settings and the shared storage the jobs write to.

Jobs cut long lineages and store intermediate tables under the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, so a lost executor never loses a materialised table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# coalescing of shuffle partitions and skew-join splitting) and ANSI mode.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # The JVM never compiles methods of over 8,000 bytes. Plans over the wide feature table generate such
    # methods, which would run interpreted; with this limit they run operator by operator instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streams remember every id they have seen; that state lives on disk, not in the heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A batch saves only what it changed, not a snapshot of every store.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tarmac", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    # The web UI is a server of its own; jobs run without it unless asked for.
    for key, value in {"spark.ui.enabled": "false", **SESSION_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the runtime settings to an existing session."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)
    checkpoint_dir(spark)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from the SparkContext or from ``spark.checkpoint.dir``. Only a
    local-mode session without either gets a fresh folder of its own; on a
    cluster the setting is required, because a machine-local folder would
    not survive the loss of the machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        configured = tempfile.mkdtemp(prefix="tarmac-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path in the shared checkpoint folder for a job's own output."""
    base = checkpoint_dir(spark).rstrip("/")
    # The checkpoint folder is a per-application subfolder; keep job output beside it.
    return f"{base}/tarmac-{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder of any store Spark can reach; none if it doesn't exist."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []
