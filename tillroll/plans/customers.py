"""Queries on how customers behave over time and across countries, over a folder of the shop's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import baskets, cohorts, discounts, pauses, refunds, segmentation, transitions, unusual_days
from tillroll.plans import models
from tillroll.plans.cleaning import clean_lines, raw_lines
from tillroll.sources import tables


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention curve of each first-purchase month."""
    return cohorts.cohort_retention(clean_lines(spark, data_dir))


def customer_country_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and revenue by country, with the share of buyers trading in several."""
    return cohorts.customer_country_mix(clean_lines(spark, data_dir))


def net_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend of each customer before and after refunds."""
    return refunds.net_customer_spend(raw_lines(spark, data_dir), clean_lines(spark, data_dir),
                                      tables.read_table(spark, data_dir, "invoice_returns"))


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers moving between segments from one monthly refresh to the next, clustered by recency."""
    return transitions.segment_transitions(clean_lines(spark, data_dir))


def loyal_customer_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five products to offer to each customer whom the fitted segments call loyal."""
    loyal = models.segmented(spark, data_dir).where(F.col("segment") == segmentation.LOYAL)
    return baskets.recommend_products(clean_lines(spark, data_dir), loyal)


def return_after_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long customers pause between purchases and how many never return."""
    return pauses.return_after_silence(clean_lines(spark, data_dir))


def customer_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each customer saved against the going prices."""
    return discounts.customer_discounts(clean_lines(spark, data_dir))


def unusual_revenue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with far more or less revenue than their weekday and season suggest."""
    return unusual_days.unusual_revenue_days(clean_lines(spark, data_dir))
