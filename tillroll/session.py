"""Session helpers: building a local session, and the shared folders jobs write to.

Jobs that cut lineage (exact global ranks, iterative model fits, streams) need a
folder every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir`` (or set with ``SparkContext.setCheckpointDir``); the
library reads it from the session and never invents one there. Only a local
session without a setting gets a fresh folder of its own under the system
temporary directory.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_local_session(cores: int = 8, shuffle_partitions: int | None = None,
                        app_name: str = "tillroll") -> SparkSession:
    """A local session with the settings this library is tuned for."""
    parts = shuffle_partitions or cores
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only where none is set.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; a local
    session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster needs a shared folder for "
            "checkpoints and job output")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-checkpoint-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output tables, beside the checkpoints."""
    root = ensure_checkpoint_dir(spark)
    path = f"{root.rstrip('/')}/tillroll/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def table_home(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the jobs over ``data_dir`` publish the table ``name``; the same folder in every session of a cluster."""
    ensure_checkpoint_dir(spark)
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/tillroll-tables/{source}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder, computing it once.

    A reliable checkpoint writes its files in a second pass over the data; the
    data is kept in memory (spilling to disk) between the two passes so it is not
    recomputed, then released. The result reads the checkpoint files, with the
    same partitions in the same order, and survives the loss of any executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
