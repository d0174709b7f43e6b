"""Customer feature queries and the feature job, over a folder of the shop's tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import features as feat
from tillroll.operators import profiling
from tillroll.plans.cleaning import clean_lines
from tillroll.reporting import report
from tillroll.session import table_home
from tillroll.streaming import versioned

RFM_METRICS = ["recency", "frequency", "monetary"]


def rfm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return feat.rfm_table(clean_lines(spark, data_dir))


def customer_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the smallest ids, with their RFM values."""
    return profiling.preview(rfm_table(spark, data_dir), 10, order_by=["customer_id"])


def recency_quintile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four inner quintile edges of recency; fails if two coincide."""
    edges = feat.recency_quintile_edges(rfm_table(spark, data_dir))
    return feat.edges_frame(spark, edges)


def describe_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of R, F and M."""
    return profiling.describe_numeric(rfm_table(spark, data_dir), RFM_METRICS, "customer_id")


def approx_describe_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count, min and max of R, F and M with sketched quartiles."""
    return profiling.approx_describe_numeric(rfm_table(spark, data_dir), RFM_METRICS)


def rfm_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins each of recency, frequency and spend."""
    return profiling.histogram(rfm_table(spark, data_dir), RFM_METRICS, bins=50)


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer: RFM, quintile scores, churn label and three measures."""
    return feat.customer_features(clean_lines(spark, data_dir))


def build_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature job: publishes the customer feature table in place of the previous one,
    reports on it, and returns the written table."""
    home = table_home(spark, data_dir, "features")
    return spark.read.parquet(write_features(clean_lines(spark, data_dir), home, log_reports=True).features_path)


def feature_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in each column of the feature table, with their total."""
    return profiling.residual_nulls(customer_features(spark, data_dir))


def churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.churn_summary(customer_features(spark, data_dir))


def rfm_score_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.rfm_score_range(customer_features(spark, data_dir))


def frequency_spend_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact global ranks by order count and by spend, ties by customer id."""
    return feat.frequency_spend_ranks(rfm_table(spark, data_dir))


def approx_recency_quintile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.approx_recency_quintile_edges(rfm_table(spark, data_dir))


def approx_unique_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.approx_unique_products(clean_lines(spark, data_dir))


@dataclass
class FeatureResult:
    features_path: str
    statistics: DataFrame
    score_range: DataFrame
    churn_balance: DataFrame
    missing: DataFrame


def write_features(clean: DataFrame, out_dir: str, log_reports: bool = False) -> FeatureResult:
    """The whole feature job over clean lines.

    Fails with ``RepeatedEdgesError`` before writing anything if recency quintile
    edges repeat. Publishes the feature table and returns the reports on it.
    """
    path = versioned.publish(feat.customer_features(clean), f"{out_dir}/customer_features")
    written = clean.sparkSession.read.parquet(path)
    result = FeatureResult(
        features_path=path,
        statistics=profiling.describe_numeric(written, RFM_METRICS, "customer_id"),
        score_range=feat.rfm_score_range(written),
        churn_balance=feat.churn_summary(written),
        missing=profiling.residual_nulls(written),
    )
    if log_reports:
        report("feature statistics", result.statistics)
        report("rfm score range", result.score_range)
        report("churn balance", result.churn_balance)
        report("missing values in features", result.missing)
    return result
