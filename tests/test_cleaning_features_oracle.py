"""Cleaning and feature queries agree with the DuckDB statements of their results."""

import pytest

from tests.compare import assert_same
from tillroll.plans import cleaning as pc
from tillroll.plans import customers
from tillroll.plans import features as pf
from tillroll.plans import reference_sql as sql

CASES = [
    ("clean_invoice_lines", pc.clean_invoice_lines, sql.CLEAN_INVOICE_LINES_SQL),
    ("cleaning_audit", pc.cleaning_audit, sql.CLEANING_AUDIT_SQL),
    ("daily_revenue", pc.daily_revenue, sql.DAILY_REVENUE_SQL),
    ("transaction_summary", pc.transaction_summary, sql.TRANSACTION_SUMMARY_SQL),
    ("reference_date", pc.reference_date, sql.REFERENCE_DATE_SQL),
    ("clean_residual_nulls", pc.clean_residual_nulls, sql.CLEAN_RESIDUAL_NULLS_SQL),
    ("raw_column_overview", pc.raw_column_overview, sql.RAW_COLUMN_OVERVIEW_SQL),
    ("raw_missing_report", pc.raw_missing_report, sql.RAW_MISSING_REPORT_SQL),
    ("raw_duplicate_count", pc.raw_duplicate_count, sql.RAW_DUPLICATE_COUNT_SQL),
    ("rfm_table", pf.rfm_table, sql.RFM_TABLE_SQL),
    ("customer_preview", pf.customer_preview, sql.CUSTOMER_PREVIEW_SQL),
    ("recency_quintile_edges", pf.recency_quintile_edges, sql.RECENCY_QUINTILE_EDGES_SQL),
    ("cohort_retention", customers.cohort_retention, sql.COHORT_RETENTION_SQL),
    ("customer_country_mix", customers.customer_country_mix, sql.CUSTOMER_COUNTRY_MIX_SQL),
    ("net_customer_spend", customers.net_customer_spend, sql.NET_CUSTOMER_SPEND_SQL),
    ("feature_missing_report", pf.feature_missing_report, sql.FEATURE_MISSING_REPORT_SQL),
    ("describe_rfm", pf.describe_rfm, sql.DESCRIBE_RFM_SQL),
    ("rfm_histogram", pf.rfm_histogram, sql.RFM_HISTOGRAM_SQL),
    ("build_customer_features", pf.build_customer_features, sql.BUILD_CUSTOMER_FEATURES_SQL),
    ("churn_summary", pf.churn_summary, sql.CHURN_SUMMARY_SQL),
    ("rfm_score_range", pf.rfm_score_range, sql.RFM_SCORE_RANGE_SQL),
    ("frequency_spend_ranks", pf.frequency_spend_ranks, sql.FREQUENCY_SPEND_RANKS_SQL),
]


@pytest.mark.parametrize("name,query,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, query, statement):
    assert_same(query(spark, sf001), sf001, statement)


@pytest.mark.parametrize("name,query,statement", CASES[:13], ids=[c[0] for c in CASES[:13]])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, query, statement):
    assert_same(query(spark, odd_dir), odd_dir, statement)
