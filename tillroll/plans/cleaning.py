"""The cleaning job and its reports, over a folder holding the shop's tables.

Each function takes a session and the folder and returns a DataFrame; the job
``run_cleaning`` also writes its tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning, features, profiling
from tillroll.reporting import report
from tillroll.session import table_home
from tillroll.sources import export_files, tables
from tillroll.streaming import versioned


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_invoice_lines(spark, data_dir)


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_transactions(raw_lines(spark, data_dir))


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job: profiles and audit reported, clean lines and revenue per day
    published in place of the previous ones; returns the written clean lines table."""
    result = run_cleaning(spark, data_dir, table_home(spark, data_dir, "cleaning"), log_reports=True)
    return spark.read.parquet(result.clean_path)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each cleaning rule removes, in rule order, and the rows left after each."""
    return cleaning.cleaning_audit(raw_lines(spark, data_dir))


def raw_column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column positions, types, row count and non-null counts of the raw lines."""
    return profiling.table_overview(raw_lines(spark, data_dir))


def raw_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per raw column, worst first, affected columns only."""
    return profiling.missing_report(raw_lines(spark, data_dir))


def raw_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that repeat an earlier line in every column."""
    return profiling.duplicate_count(raw_lines(spark, data_dir))


def raw_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five raw lines, a quick look at the input."""
    return profiling.preview(raw_lines(spark, data_dir), 5)


def clean_residual_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values left in each clean column, with their total."""
    return profiling.residual_nulls(clean_lines(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact revenue per calendar day of sale."""
    return features.daily_revenue(clean_lines(spark, data_dir))


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, date range and distinct customers, products and countries of the clean lines."""
    return features.transaction_summary(clean_lines(spark, data_dir))


def reference_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recency anchor: one day after the latest clean sale."""
    return features.reference_date(clean_lines(spark, data_dir))


@dataclass
class CleaningResult:
    clean_path: str
    daily_revenue_path: str
    overview: DataFrame
    missing: DataFrame
    duplicates: DataFrame
    audit: DataFrame


def run_cleaning(spark: SparkSession, data_dir: str, out_dir: str,
                 log_reports: bool = False) -> CleaningResult:
    """The whole cleaning job.

    Profiles the raw lines, reports what each rule removes, writes the clean
    lines table (replacing the previous one) in ascending sale time, and writes
    revenue per day. An unparseable sale time fails the job before anything
    is written. With ``log_reports`` the profiles and the audit are logged.
    """
    raw = raw_lines(spark, data_dir)
    if log_reports:
        report("raw column overview", profiling.table_overview(raw))
        report("raw missing values", profiling.missing_report(raw))
        report("raw duplicate rows", profiling.duplicate_count(raw))
        report("rows removed by each cleaning rule", cleaning.cleaning_audit(raw))
    # Parsing every date fails on a bad one even where cleaning would drop its line.
    cleaning.parse_lines(raw).agg(F.max("invoice_date")).collect()
    clean = cleaning.clean_transactions(raw)
    clean_path = versioned.publish(clean.orderBy("invoice_date"), f"{out_dir}/clean_lines")
    written = spark.read.parquet(clean_path)
    if log_reports:
        report("clean lines summary", features.transaction_summary(written))
        report("missing values after cleaning", profiling.residual_nulls(written))
    revenue_path = versioned.publish(features.daily_revenue(written).orderBy("day"), f"{out_dir}/daily_revenue")
    return CleaningResult(
        clean_path=clean_path,
        daily_revenue_path=revenue_path,
        overview=profiling.table_overview(raw),
        missing=profiling.missing_report(raw),
        duplicates=profiling.duplicate_count(raw),
        audit=cleaning.cleaning_audit(raw),
    )


def ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw CSV export files into typed invoice lines, one row per record, and publish them as a table."""
    parsed = export_files.parse_exports(tables.read_retail_exports(spark, data_dir))
    return spark.read.parquet(versioned.publish(parsed, table_home(spark, data_dir, "raw_export_lines")))


def clean_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines with line totals from the parsed export files."""
    return export_files.clean_export_lines(export_files.parse_exports(tables.read_retail_exports(spark, data_dir)))
