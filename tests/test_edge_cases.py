"""Hand-made inputs for the semantics that the shop's tables cannot expose."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tillroll.functions.numeric import quintile_from_rank, round_half_even
from tillroll.operators import cleaning, features, metrics, reports, segmentation
from tillroll.operators.churn import risk_band, split_quotas
from tillroll.sources.tables import RAW_LINE_SCHEMA

# Made-up invoice lines for the test: a repeated line, an empty description, a
# cancellation, a null invoice, missing and junk buyer numbers, a zero quantity,
# a zero price and a NaN price.
DIRTY = [
    ("1001", "A1", "mug", 2, "2011-12-09 12:50:00", 2.50, "1.0", "UK"),
    ("1001", "A1", "mug", 2, "2011-12-09 12:50:00", 2.50, "1.0", "UK"),
    ("1001", "B2", None, 1, "2011-12-09 12:50:00", 4.00, "1.0", "UK"),
    ("C1002", "A1", "mug", -2, "2011-12-10 09:00:00", 2.50, "1.0", "UK"),
    ("1003", "A1", "mug", 1, "2011-09-10 13:00:00", 2.50, "2.0", "FR"),
    ("1004", "A1", "mug", 4, "2011-09-10 12:50:00", 2.50, "3.0", "FR"),
    (None, "B2", '7" frame, red', 1, "2011-06-01 10:00:00", 4.00, "3.0", "DE"),
    ("1005", "A1", "mug", 1, "2011-11-01 10:00:00", 2.50, None, "UK"),
    ("1006", "A1", "mug", 1, "2011-11-01 10:00:00", 2.50, "abc", "UK"),
    ("1007", "A1", "mug", 0, "2011-11-01 10:00:00", 2.50, "2.0", "FR"),
    ("1008", "A1", "mug", 1, "2011-11-01 10:00:00", 0.00, "2.0", "FR"),
    ("1009", "A1", "mug", 1, "2011-11-01 10:00:00", float("nan"), "2.0", "FR"),
]
LOADED = dt.datetime(2012, 1, 1)


@pytest.fixture(scope="module")
def dirty(spark):
    return spark.createDataFrame([r + (LOADED,) for r in DIRTY], RAW_LINE_SCHEMA)


def test_cleaning_rules_in_order(dirty):
    audit = {r["step"]: (r["removed"], r["remaining"])
             for r in cleaning.cleaning_audit(dirty).collect()}
    assert audit == {"cancellation": (1, 11), "no_customer": (2, 9),
                     "not_positive": (3, 6), "duplicate": (1, 5)}
    assert cleaning.clean_transactions(dirty).count() == 5


def test_customer_features_of_dirty_lines(dirty):
    tx = cleaning.clean_transactions(dirty)
    anchor = features.reference_date(tx).first()["anchor"]
    assert anchor == dt.datetime(2011, 12, 10, 12, 50)
    rows = {r["customer_id"]: r for r in features.customer_aggregates(tx).transform(
        features.rfm_from_aggregates).collect()}
    assert (rows[1]["recency"], rows[1]["frequency"], rows[1]["monetary"]) == (1, 1, 9.0)
    assert (rows[2]["recency"], rows[2]["monetary"]) == (90, 2.5)
    # The null invoice adds to spend but not to the invoice count.
    assert (rows[3]["recency"], rows[3]["frequency"], rows[3]["monetary"]) == (91, 1, 14.0)
    assert rows[3]["unique_countries"] == 2 and rows[3]["unique_products"] == 2


def test_unparseable_sale_time_fails(spark):
    bad = spark.createDataFrame(
        [("1", "A", "x", 1, "10/09/2011 12:00", 1.0, "1", "UK", LOADED)], RAW_LINE_SCHEMA)
    with pytest.raises(Exception, match="does not parse"):
        cleaning.clean_transactions(bad).collect()


def test_recency_counts_whole_days_across_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        agg = spark.createDataFrame(
            [(1, dt.datetime(2011, 3, 13, 2, 30)), (2, dt.datetime(2011, 6, 11, 2, 45))],
            "customer_id bigint, last_purchase timestamp_ntz")
        rec = {r["customer_id"]: r["recency"]
               for r in features._with_recency(agg).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rec == {1: 91, 2: 1}


def test_rank_quintiles_of_seven(spark):
    df = spark.range(1, 8).select(F.col("id").alias("r"))
    got = [r[0] for r in df.select(quintile_from_rank(F.col("r"), F.lit(7))).orderBy("r")
           .collect()]
    assert sorted(got) == [1, 1, 2, 3, 4, 5, 5]


def test_rank_quintiles_match_pandas_equal_count_bins(spark):
    pd = pytest.importorskip("pandas")
    for n in (2, 3, 7, 11, 14, 23, 58):
        df = spark.range(1, n + 1).select(F.col("id").alias("r"))
        got = [r[0] for r in df.orderBy("r").select(
            quintile_from_rank(F.col("r"), F.lit(n))).collect()]
        want = list(pd.qcut(pd.Series(range(1, n + 1)), 5, labels=[1, 2, 3, 4, 5])
                    .astype(int)) if n >= 5 else None
        if want is not None:
            assert got == want, n


def test_repeated_recency_edges_raise(spark):
    rfm = spark.createDataFrame([(i, r) for i, r in enumerate([1, 1, 1, 1, 1, 2, 3])],
                                "customer_id bigint, recency bigint")
    with pytest.raises(features.RepeatedEdgesError):
        features.recency_quintile_edges(rfm)


def test_half_even_rounding_matches_numpy(spark):
    values = [0.125, 1.005, 2.675, 8.345, 10.075]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round_half_even(F.col("v"), 2)).collect()]
    assert got == [0.12, 1.0, 2.68, 8.35, 10.07]


def test_risk_bands_are_right_closed(spark):
    values = [0.0, 0.001, 0.33, 0.331, 0.66, 0.661, 1.0]
    df = spark.createDataFrame([(v,) for v in values], "p double")
    got = [r[0] for r in df.select(risk_band(F.col("p"))).collect()]
    assert got == [None, "Low", "Low", "Medium", "Medium", "High", "High"]


def test_cluster_name_rules(spark):
    means = [(59, 6), (60, 6), (59, 5), (89, 3), (90, 3), (10, 2), (300, 1), (301, 1)]
    df = spark.createDataFrame([(i, float(r), float(f)) for i, (r, f) in enumerate(means)],
                               "cluster int, recency double, frequency double")
    got = [r["segment"] for r in segmentation.name_clusters(df).orderBy("cluster").collect()]
    assert got == ["Champions", "Loyal Customers", "Loyal Customers", "Loyal Customers",
                   "At Risk", "At Risk", "At Risk", "Lost Customers"]


def test_probability_histogram_places_edges_exactly(spark):
    df = spark.createDataFrame([(p,) for p in (0.0, 0.025, 0.075, 0.999, 1.0)],
                               "churn_probability double")
    h = {r["bin"]: r["customers"] for r in reports.probability_histogram(df).collect()}
    assert len(h) == 40 and h[0] == 1 and h[1] == 1 and h[3] == 1 and h[39] == 2


def test_risk_list_sorts_by_number_not_text(spark):
    df = spark.createDataFrame(
        [(1, "At Risk", 10, 1, 5.0, 0.099, "Low"), (2, "At Risk", 10, 1, 5.0, 0.85, "High"),
         (3, "At Risk", 10, 1, 5.0, 1.0, "High")],
        "customer_id bigint, segment string, recency bigint, frequency bigint, "
        "monetary double, churn_probability double, churn_risk string")
    got = [r["churn_probability_pct"] for r in
           reports.risk_customer_list(df, "All").orderBy("position").collect()]
    assert got == ["100.0%", "85.0%", "9.9%"]


def test_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(1, 0, 0.1), (2, 0, 0.5), (3, 1, 0.5), (4, 1, 0.9)],
                               "customer_id bigint, churned int, churn_probability double")
    assert metrics.roc_auc(df).first()["roc_auc"] == pytest.approx(0.875)
    assert metrics.approx_roc_auc(df).first()["roc_auc_est"] == pytest.approx(0.875)


def test_auc_is_null_for_one_class(spark):
    df = spark.createDataFrame([(1, 0, 0.1), (2, 0, 0.5)],
                               "customer_id bigint, churned int, churn_probability double")
    assert metrics.roc_auc(df).first()["roc_auc"] is None


def test_roc_auc_over_many_ranges_matches_all_pairs(spark):
    rng = random.Random(4)
    rows = [(rng.choice((None, *map(float, range(60)))), rng.choice((0, 0, 1))) for _ in range(400)]
    df = spark.createDataFrame(rows, "churn_probability double, churned int")
    value = lambda s: -1 if s is None else s
    pairs = [(value(a), value(b)) for a, x in rows if x == 1 for b, y in rows if y == 0]
    expected = sum((a > b) + (a == b) / 2 for a, b in pairs) / len(pairs)
    assert metrics.roc_auc(df).first()["roc_auc"] == pytest.approx(expected, abs=1e-12)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps the ranges apart
    try:
        assert metrics.roc_auc(df).first()["roc_auc"] == pytest.approx(expected, abs=1e-12)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_split_quota_sizes():
    q = split_quotas({0: 2000, 1: 3878})
    assert sum(q.values()) == 1176
    q = split_quotas({0: 455, 1: 1045})
    assert sum(q.values()) == 300 and q == {0: 91, 1: 209}


def test_classification_report_zero_division(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "churned int, prediction int")
    rows = {r["label"]: r for r in metrics.classification_report(df).collect()}
    assert rows["Churned"]["precision"] == 0.0 and rows["Churned"]["support"] == 0
    assert rows["accuracy"]["f1"] == 1.0 and rows["accuracy"]["precision"] is None


def test_standardized_columns_and_constant_column(spark):
    import math

    rows = [(i, 30, f, m) for i, (f, m) in enumerate([(1, 10.0), (2, 20.0), (4, 80.0)])]
    rfm = spark.createDataFrame(rows, "customer_id bigint, recency bigint, frequency bigint, "
                                      "monetary double")
    z = {r["customer_id"]: r for r in segmentation.standardized(rfm).collect()}
    assert all(r["z_recency"] == 0.0 for r in z.values())
    logs = [math.log1p(f) for _, _, f, _ in rows]
    mean = sum(logs) / 3
    std = math.sqrt(sum((x - mean) ** 2 for x in logs) / 3)
    for i, x in enumerate(logs):
        assert z[i]["z_frequency"] == pytest.approx((x - mean) / std)


def test_attach_features_keeps_every_customer(spark):
    customers = spark.createDataFrame([(1, 5), (2, 7), (3, 9)],
                                      "customer_id bigint, recency bigint")
    measure = spark.createDataFrame([(1, 2.5), (3, 1.0)], "customer_id bigint, extra double")
    got = {r["customer_id"]: r["extra"]
           for r in features.attach_features(customers, measure).collect()}
    assert got == {1: 2.5, 2: None, 3: 1.0}
