"""Session settings the jobs rely on and a helper for a shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC wall clock for zone-less timestamps,
# adaptive execution (partition coalescing and skew-join splitting).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Partition sizing for large inputs (applied only when asked for): start shuffles wide and let
# AQE coalesce them to about 256 MB each, split scans at 256 MB, and treat a shuffle partition as
# skewed past 5x the median and 512 MB (AQE then splits it for joins).
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    # the state of streams goes to disk, as it holds every version key seen
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "roadedits",
                  extra: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create (or get) a session with the job settings and the UI off; ``cluster`` adds CLUSTER_CONF."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in {**JOB_CONF, **(CLUSTER_CONF if cluster else {}), **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below it.  On a
    cluster the setting must be there.  A local session without it, as in
    tests, gets a temporary folder for as long as it lasts.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for checkpoints")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roadedits-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` as a table in a fresh folder below the checkpoint root and read it back.

    ``options`` go to the Parquet writer.  The folder is removed when the
    session's JVM ends.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    df.write.options(**(options or {})).parquet(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once for several readers.

    With ``spark.checkpoint.dir`` set, the rows are written as a table in
    that shared folder and read back: the lineage is cut and a lost
    executor costs only a re-read.  Without it, they are persisted to memory
    and disk (lost blocks are recomputed from the lineage).
    """
    spark = df.sparkSession
    if spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir():
        return written(df, purpose)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
