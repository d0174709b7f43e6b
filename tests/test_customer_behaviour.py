"""Recommendations, segment moves and forecasts against plain versions. All lines are made up, but for the comparisons with SQL."""

import random
from collections import Counter
from datetime import datetime, timedelta
from math import sqrt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tillroll.operators import baskets, churn, discounts, forecasting, metrics, pauses, unusual_days
from tillroll.plans import customers, forecasts, reference_sql

LINE = ("customer_id long, invoice string, stock_code string, invoice_date timestamp_ntz, quantity long, price double, loaded_at timestamp_ntz")
START = datetime(2024, 1, 1)


def lines(spark, rows):
    """(customer, invoice, product, day, price) → clean lines."""
    return spark.createDataFrame([(c, i, p, START + timedelta(days=d), 1, float(x), START + timedelta(days=d)) for c, i, p, d, x in rows], LINE)


@pytest.mark.parametrize("block", [2, 1000])
def test_recommendations_equal_brute_force(spark, block):
    rng = random.Random(block)
    rows = [(c, rng.choice([f"i{c}-{n}", f"i{c}-{n}", None]), rng.choice([f"{rng.randint(1, 12)}a", f"{rng.randint(1, 12)}A", "POST"]), 0, 1)
            for c in range(12) for n in range(3) for _ in range(rng.randint(1, 9))]
    bought, sold = {}, {}
    for c, i, p, _, _ in rows:
        if i and p != "POST":
            bought.setdefault(c, set()).add(p.upper())
            sold.setdefault(p.upper(), set()).add(i)
    expected = set()
    for c in (0, 1, 2, 3):
        score = {p: round(sum(len(sold[p] & sold[q]) / sqrt(len(sold[p]) * len(sold[q])) for q in bought[c]), 6) for p in sold if p not in bought[c]}
        best = sorted((-s, p) for p, s in score.items() if s > 0)[:5]
        expected |= {(c, n + 1, p, -s) for n, (s, p) in enumerate(best)}
    found = baskets.recommend_products(lines(spark, rows), spark.range(4).withColumnRenamed("id", "customer_id"), block=block)
    assert {tuple(r) for r in found.collect()} == expected


def test_a_long_invoice_is_paired_in_parts(spark):
    rows = [(1, "big", str(p), 0, 1) for p in range(300)]
    basket = lines(spark, rows).select("invoice", F.col("stock_code").alias("product"))
    pairs = baskets._shared_invoices(basket, 50).collect()
    assert len(pairs) == 300 * 299 // 2 and {r.shared for r in pairs} == {1} and all(r.product < r.other for r in pairs)


def test_only_the_best_products_of_a_block_leave_a_task():
    customers = pa.table({"customer_id": [1, 2], "products": [["1", "2"], ["9"]]})
    similar = pa.table({"product": ["1", "1", "2", "2", "1"], "other": ["3", "4", "5", "3", "2"], "similarity": [0.5, 0.25, 0.25, 0.5, 1.0]})
    assert baskets._best_of_block(2)(customers, similar).to_pydict() == {"customer_id": [1, 1], "product": ["3", "4"], "score": [1.0, 0.25]}


def test_segment_moves_equal_sql_and_add_up(spark, sf001, sf0001):
    for folder in (sf001, sf0001):
        assert_same(customers.segment_transitions(spark, folder), folder, reference_sql.SEGMENT_TRANSITIONS_SQL)


@pytest.mark.parametrize("query, sql", [
    (customers.return_after_silence, reference_sql.RETURN_AFTER_SILENCE_SQL), (customers.customer_discounts, reference_sql.CUSTOMER_DISCOUNTS_SQL),
    (customers.unusual_revenue_days, reference_sql.UNUSUAL_REVENUE_DAYS_SQL)])
def test_behaviour_reports_equal_sql(spark, sf001, sf0001, query, sql):
    for folder in (sf001, sf0001):
        assert_same(query(spark, folder), folder, sql)


def test_pauses_by_hand(spark):
    # Customer 1 returns after 2 and 3 days and then stays away for 6; customer 2 bought once, 1 day before the end.
    tx = lines(spark, [(1, "a", "1", 0, 1), (1, "b", "1", 2, 1), (1, "c", "1", 5, 1), (2, "d", "1", 10, 1)])
    found = [tuple(r)[:4] + (round(r.silent_pct, 6),) for r in pauses.return_after_silence(tx).orderBy("purchases", "days").collect()]
    assert found == [("1-2", 1, 3, 0, 100.0), ("1-2", 2, 2, 1, 50.0), ("1-2", 3, 1, 1, 0.0), *[("3-5", d, 1, 0, 100.0) for d in range(1, 7)]]


def test_unchanged_prices_are_no_discount(spark):
    rows = [(c, f"{c}{d}", "1a" if d % 2 else "1A", d, 7) for c in (1, 2) for d in range(0, 90, 11)] + [(3, "x", "2", 5, 10), (4, "y", "2", 5, 10), (3, "z", "2", 6, 4)]
    found = {r.customer_id: (r.full_spend, r.discount) for r in discounts.customer_discounts(lines(spark, rows)).collect()}
    assert found == {1: (63.0, 0.0), 2: (63.0, 0.0), 3: (20.0, 6.0), 4: (10.0, 0.0)}


def test_a_weekly_rhythm_is_not_unusual(spark):
    rows = [(1, f"i{d}", "1", d, 100 if d % 7 else 900) for d in range(98) if d % 7 != 3]
    assert unusual_days.unusual_revenue_days(lines(spark, rows)).count() == 0
    planted = [r for r in rows if r[3] != 50] + [(1, "spike", "1", 40, 5000)]
    found = unusual_days.unusual_revenue_days(lines(spark, planted)).orderBy("day").collect()
    assert [(str(r.day), r.revenue, r.expected, r.top_invoice) for r in found] == [
        ("2024-02-10", 5100.0, 100.0, "spike"), ("2024-02-20", 0.0, 100.0, None)]


def test_snapshots_know_nothing_of_later_lines(spark):
    rng = random.Random(3)
    rows = [(c := rng.randint(1, 9), rng.choice([f"i{c}-{d // 30}", None]), str(rng.randint(1, 5)), d, rng.randint(1, 9)) for d in range(0, 400, 2)]
    at = START + timedelta(days=200)
    whole = forecasting.customer_snapshots(lines(spark, rows), [at, at + timedelta(days=91)]).where(F.col("as_of") == F.lit(str(at)).cast("timestamp_ntz"))
    cut = forecasting.customer_snapshots(lines(spark, [r for r in rows if r[3] <= 200]), [at])
    known = ["customer_id", *forecasting.KNOWN]
    assert sorted(map(tuple, whole.select(known).collect())) == sorted(map(tuple, cut.select(known).collect()))
    spent, orders, returned = Counter(), {}, set()
    for c, i, _, d, x in rows:
        if 200 < d <= 291:
            returned.add(c)
            spent[c] += x
            orders.setdefault(c, set()).add(i)
    for r in whole.collect():
        assert (r.returned, r.next_spend, r.next_orders) == (r.customer_id in returned, spent[r.customer_id], len(orders.get(r.customer_id, set()) - {None}))
    assert {r.lapsed for r in forecasting.active_customers(cut).collect()} == {1}


def test_forecasts_learn_who_comes_back(spark, monkeypatch):
    # Even customers buy every month, odd ones stop at some time; all of them spend ten pounds an order.
    rows = [(c, f"{c}-{d}", "1", d + c % 28, 10) for c in range(120) for d in range(0, 720, 30) if c % 2 == 0 or d < 90 + 5 * c]
    monkeypatch.setattr(forecasts, "clean_lines", lambda spark, folder: lines(spark, rows))
    monkeypatch.setitem(churn.GBT_PARAMS, "maxIter", 5)
    found = forecasts.forecast_churn(spark, "made-up").persist()
    past = found.where("lapsed is not null")
    assert metrics.roc_auc(past, "lapsed", "lapse_probability").first()[0] > 0.6
    assert found.where("lapsed is null").count() > 50 and found.where("lapse_probability is null").count() == 0
    total = forecasts.forecast_customer_value(spark, "made-up").groupBy("as_of").agg(
        F.sum("orders"), F.sum("expected_orders"), F.sum("spend"), F.sum("expected_spend"), F.min("expected_spend")).orderBy("as_of").collect()
    orders, expected_orders, spend, expected_spend, least = total[0][1:]
    assert orders / 1.5 < expected_orders < orders * 1.5 and spend / 1.5 < expected_spend < spend * 1.5 and least >= 0
    assert total[1][1] is None and total[1][2] > 0


def test_forecasts_without_lines_or_history(spark, monkeypatch):
    for rows in ([], [(1, "a", "1", 0, 5)]):
        monkeypatch.setattr(forecasts, "clean_lines", lambda spark, folder: lines(spark, rows))
        lapse, value = forecasts.forecast_churn(spark, "few"), forecasts.forecast_customer_value(spark, "few")
        assert [r.lapse_probability for r in lapse.collect()] == [None] * len(rows)
        assert [(r.expected_orders, r.expected_spend) for r in value.collect()] == [(None, None)] * len(rows)
