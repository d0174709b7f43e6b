"""Physical plans keep the properties that matter at scale."""

import io
import re
from contextlib import redirect_stdout
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tillroll.functions.text import parse_invoice_date
from tillroll.operators import cleaning, features, reports
from tillroll.plans import cleaning as pc
from tillroll.plans import features as pf
from tillroll.sources.tables import RAW_LINE_SCHEMA


def plan(df):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_cleaning_filters_reach_the_scan(spark, sf0001):
    text = plan(spark.read.parquet(f"{sf0001}/invoice_lines.parquet")
                .transform(cleaning.clean_transactions))
    assert "GreaterThan(quantity,0)" in text and "GreaterThan(price,0.0)" in text
    assert "StringStartsWith(invoice,C)" in text
    assert "BatchEvalPython" not in text


def test_customer_aggregate_is_partial_before_each_shuffle(spark, sf0001):
    tx = pc.clean_lines(spark, sf0001)
    text = plan(features.customer_aggregates(tx))
    assert "Expand" in text and "partial_count" in text and "partial_max" in text
    assert "Window" not in text and "Python" not in text


def test_ranked_outputs_use_no_single_task_window(spark, sf0001):
    feats = pf.customer_features(spark, sf0001)
    assert "Window" not in plan(feats)
    scored = feats.selectExpr("*", "'At Risk' AS segment", "0.5 AS churn_probability",
                              "'Medium' AS churn_risk")
    assert "Window" not in plan(reports.segment_customer_list(scored))
    assert "Window" not in plan(pf.frequency_spend_ranks(spark, sf0001))


def test_lines_of_an_invoice_stay_together_after_cleaning(spark):
    text = plan(cleaning.clean_transactions(spark.createDataFrame([], RAW_LINE_SCHEMA)))
    assert re.findall(r"hashpartitioning\((\w+)#\w+, (\w+)#\w+, \d+\)", text) == [("customer_id", "invoice")]
    assert text.count("hashpartitioning") == 1


def test_a_sale_time_is_matched_once(spark):
    text = plan(cleaning.parse_lines(spark.createDataFrame([], RAW_LINE_SCHEMA).repartition(1)))
    assert text.upper().count("RLIKE") == 1


def test_sale_times_parse_strictly(spark):
    texts = spark.createDataFrame([("2011-12-09 12:50:00",), (None,)], "t string")
    assert [r[0] for r in texts.select(parse_invoice_date(F.col("t"))).collect()] == [datetime(2011, 12, 9, 12, 50), None]
    for wrong in ("2011-12-09", "2011-12-09T12:50:00", "2011-02-30 12:50:00", ""):
        with pytest.raises(Exception, match="does not parse"):
            texts.select(parse_invoice_date(F.lit(wrong))).collect()
