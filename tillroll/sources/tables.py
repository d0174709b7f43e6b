"""Readers for the shop's tables and writers for the tables the jobs produce.

Every reader takes the folder that holds the tables; nothing here knows where a
particular deployment keeps its data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INVOICE_LINES = "invoice_lines"
RETAIL_EXPORTS = "retail_exports"
SEGMENT_ACTIONS = "segment_actions"

# Raw invoice lines as the shop system exports them.
RAW_LINE_SCHEMA = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_date", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

RETAIL_EXPORT_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("exported_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

SEGMENT_ACTION_SCHEMA = T.StructType([
    T.StructField("segment", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("headline", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("offer_pct", T.DoubleType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoice lines, columns in export order."""
    df = read_table(spark, data_dir, INVOICE_LINES)
    return df.select(*[f.name for f in RAW_LINE_SCHEMA.fields])


def read_retail_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, RETAIL_EXPORTS)
    return df.select(*[f.name for f in RETAIL_EXPORT_SCHEMA.fields])


def read_segment_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, SEGMENT_ACTIONS)
    return df.select(*[f.name for f in SEGMENT_ACTION_SCHEMA.fields])


def read_stage(spark: SparkSession, path: str, schema: T.StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Reload a stage table written by a job (Parquet, or CSV with a header)."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"').option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_table(df: DataFrame, path: str, sort_by: list[str] | None = None,
                fmt: str = "parquet") -> str:
    """Write (replacing) a stage table; optionally in global order of ``sort_by``."""
    if sort_by:
        df = df.orderBy(*sort_by)
    df.write.mode("overwrite").format(fmt).save(path)
    return path


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write a CSV with a header: a folder of part files, or one file at ``path``.

    ``single_file`` passes every row through one task, so use it only for lists
    that people open by hand. The rows are written as one part into a folder
    made for this write; the part is renamed to ``path`` (which must not exist
    yet) and the emptied folder is removed, on any Hadoop-compatible file system.
    """
    writer_opts = {"header": True, "escape": '"', "encoding": "UTF-8"}
    if not single_file:
        df.write.mode("overwrite").options(**writer_opts).csv(path)
        return path
    staging = f"{path}.parts-{uuid.uuid4().hex[:12]}"
    df.coalesce(1).write.mode("overwrite").options(**writer_opts).csv(staging)
    _keep_parts(df.sparkSession, staging, {"": path})
    return path


def write_csv_lists(df: DataFrame, key: str, order: str, folder: str) -> dict[str, str]:
    """Write one CSV file with a header for each value of ``key``, named by it, its rows in the order of ``order``.

    A file needs a single writer, so each list passes through one task, which sorts it on disk if
    need be; the lists are written side by side. Returns the path of each file.
    """
    names = sorted(r[key] for r in df.select(key).distinct().collect())
    number = F.array_position(F.lit(names).cast("array<string>"), F.col(key)).alias("list")
    staging = f"{folder}/lists-{uuid.uuid4().hex[:12]}"
    (df.select(number, F.struct("*").alias("row")).repartition(max(len(names), 1), "list").sortWithinPartitions("list", f"row.{order}")
     .select("list", "row.*").drop(key, order).write.partitionBy("list").options(header=True, escape='"', encoding="UTF-8").csv(staging))
    paths = {name: f"{folder}/{name}" for name in names}
    _keep_parts(df.sparkSession, staging, {f"/list={i}": paths[name] for i, name in enumerate(names, 1)})
    return paths


def _keep_parts(spark: SparkSession, staging: str, targets: dict[str, str]) -> None:
    """Rename the only part file of each folder under ``staging``, which this run has made, and remove the rest of it."""
    jvm = spark.sparkContext._jvm
    staged = jvm.org.apache.hadoop.fs.Path(staging)
    fs = staged.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for folder, path in targets.items():
        parts = [st.getPath() for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(staging + folder))
                 if st.getPath().getName().startswith("part-")]
        target = jvm.org.apache.hadoop.fs.Path(path)
        if fs.exists(target) or not fs.rename(parts[0], target):
            raise FileExistsError(f"{path} exists or cannot be written; the CSV is in {staging}")
    fs.delete(staged, True)
