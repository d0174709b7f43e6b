"""The distributed exact operators agree with brute force and do not depend on partitioning."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import churn, ranking


def _values(n, seed, distinct):
    rng = random.Random(seed)
    return [(i, rng.randint(0, distinct)) for i in range(n)]


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_global_rank_matches_sorted_order(spark, parts):
    rows = _values(3000, 7, 5)  # heavy ties: five values for 3000 rows
    df = spark.createDataFrame(rows, "k bigint, v bigint").repartition(parts)
    ranked = ranking.global_rank(df, ["v", "k"], "r", num_partitions=parts)
    got = {r["k"]: r["r"] for r in ranked.collect()}
    want = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=lambda t: (t[1], t[0])))}
    assert got == want


def test_global_rank_descending(spark):
    rows = _values(500, 3, 40)
    df = spark.createDataFrame(rows, "k bigint, v bigint")
    ranked = ranking.global_rank(df, [F.col("v").desc(), F.col("k")], "r")
    got = {r["k"]: r["r"] for r in ranked.collect()}
    want = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=lambda t: (-t[1], t[0])))}
    assert got == want


def test_exact_quantiles_match_linear_interpolation(spark):
    rows = _values(1001, 11, 300)
    df = spark.createDataFrame(rows, "k bigint, v bigint")
    probs = [0.2, 0.25, 0.4, 0.5, 0.6, 0.75, 0.8]
    got = ranking.exact_quantiles(df, "v", "k", probs)[None]
    want = np.percentile([v for _, v in rows], [p * 100 for p in probs], method="linear")
    assert np.allclose(got, want, rtol=0, atol=1e-9)


def test_stratified_split_has_exact_quotas_and_is_repeatable(spark):
    rows = [(i, 1 if i % 3 else 0) for i in range(1, 1238)]
    df = spark.createDataFrame(rows, "customer_id bigint, churned int")
    a = churn.stratified_split(df).collect()
    b = churn.stratified_split(df.repartition(5)).collect()
    counts = {}
    for r in a:
        counts[(r["churned"], r["split"])] = counts.get((r["churned"], r["split"]), 0) + 1
    quotas = churn.split_quotas({0: sum(1 for _, c in rows if c == 0),
                                 1: sum(1 for _, c in rows if c == 1)})
    assert counts[(0, "test")] == quotas[0] and counts[(1, "test")] == quotas[1]
    assert {r["customer_id"] for r in a if r["split"] == "test"} == \
        {r["customer_id"] for r in b if r["split"] == "test"}


def test_features_do_not_depend_on_shuffle_partitions(spark, sf0001):
    from tillroll.plans.features import build_customer_features

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in build_customer_features(spark, sf0001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(tuple(r) for r in build_customer_features(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b and len(a) > 0
