"""Tables updated once per micro-batch, replayable and readable at their last commit.

A micro-batch may run again after a failure (with the same batch id). Each
update therefore writes a whole new version under ``<table>/v/<batch id>``,
computed from the newest version committed *before* that batch, and only then
appends the batch id to ``<table>/_commits``. Running a batch twice rewrites
the same version from the same input; readers only see committed versions.

A table that only grows holds just the new rows of each batch in its folder, and is read
as all committed batches together. Other readers can open it as a plain Parquet folder.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _commits(spark: SparkSession, table: str) -> list[int]:
    try:
        rows = spark.read.parquet(f"{table}/_commits").select("version").distinct().collect()
    except AnalysisException:
        return []
    return sorted(r["version"] for r in rows)


def latest_version(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    versions = [v for v in _commits(spark, table) if before is None or v < before]
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The newest committed version (optionally the newest before ``before``), or None."""
    version = latest_version(spark, table, before)
    if version is None:
        return None
    return spark.read.parquet(f"{table}/v/{version}")


def commit_version(df: DataFrame, table: str, version: int) -> None:
    """Write ``df`` as ``version`` (replacing a partial earlier attempt) and commit it."""
    df.write.mode("overwrite").parquet(f"{table}/v/{version}")
    _commit(df.sparkSession, table, version)


def _commit(spark: SparkSession, table: str, version: int) -> None:
    spark.range(1).select(F.lit(version).cast("bigint").alias("version")).write.mode(
        "append").parquet(f"{table}/_commits")


def append_batch(df: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Write the rows that a micro-batch adds to ``table``, in place of an earlier attempt's, and return them as stored."""
    path = f"{table}/batch_id={batch_id}"
    df.write.mode("overwrite").parquet(path)
    _commit(df.sparkSession, table, batch_id)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_batches(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The rows of all committed batches (optionally those before ``before``), or None."""
    paths = [f"{table}/batch_id={v}" for v in _commits(spark, table) if before is None or v < before]
    return spark.read.parquet(*paths) if paths else None


def publish(df: DataFrame, table: str) -> str:
    """Make ``df`` the current version of ``table`` and return its path.

    Readers of the version before keep their files; one that failed half way is never current.
    """
    version = time.time_ns()
    commit_version(df, table, version)
    return f"{table}/v/{version}"


def upsert(current: DataFrame | None, changes: DataFrame, key: str) -> DataFrame:
    """Rows of ``current`` whose key is not in ``changes``, plus all of ``changes``."""
    if current is None:
        return changes
    kept = current.join(changes.select(key), key, "left_anti")
    return kept.unionByName(changes)
