"""Streaming ingest of raw CSV export files as they land.

Export files arrive as rows (file number, name, time, whole text) in Parquet
files in a landing folder. Each micro-batch parses its files into typed lines
and appends them with Spark's exactly-once Parquet file sink; the checkpoint
records which landing files were taken, so a restart neither loses nor repeats
a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.export_files import parse_exports
from tillroll.sources.tables import RETAIL_EXPORT_SCHEMA


def stream_ingest_exports(spark: SparkSession, landing: str, raw_table: str, checkpoint: str,
                          max_files_per_trigger: int = 1) -> None:
    exports = (spark.readStream.schema(RETAIL_EXPORT_SCHEMA)
               .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing))
    query = (parse_exports(exports).writeStream.format("parquet").outputMode("append")
             .option("path", raw_table).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_ingested(spark: SparkSession, raw_table: str) -> DataFrame:
    return spark.read.parquet(raw_table)
