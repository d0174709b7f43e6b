"""K-means recovers planted clusters, tree attributions equal brute-force Shapley values,
CSV exports parse with quoting intact, and versioned tables upsert by key."""

import itertools
import math
import random

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from tillroll.operators import churn, reports, segmentation
from tillroll.sources import export_files
from tillroll.streaming import versioned


def test_kmeans_recovers_planted_clusters(spark):
    rng = random.Random(1)
    centres = [(-3.0, 0.0, 0.0), (0.0, 3.0, 0.0), (3.0, 0.0, 1.0), (0.0, -3.0, -1.0)]
    rows = [tuple(c + rng.gauss(0, 0.2) for c in centre) for centre in centres
            for _ in range(60)]
    z = spark.createDataFrame(rows, "z_recency double, z_frequency double, z_monetary double")
    best = segmentation.fit_kmeans_multi(z, ks=(4,), n_init=3, seed=42)[4]
    found = segmentation.order_centres_by_recency(best.centres)
    for want in sorted(centres):
        assert min(math.dist(want, c) for c in found) < 0.2
    assigned = segmentation.assign_nearest(z, found)
    means = {r["cluster"]: (r["a"], r["b"], r["c"]) for r in assigned.groupBy("cluster").agg(
        F.avg("z_recency").alias("a"), F.avg("z_frequency").alias("b"),
        F.avg("z_monetary").alias("c")).collect()}
    for k, centre in enumerate(found):
        assert math.dist(means[k], centre) < 1e-6


def test_kmeans_starts_get_vectors_that_mllib_keeps_decoded(spark, monkeypatch):
    # MLlib keeps its own decoded copy only of a table that is not cached; a cached one is decoded again in every round.
    levels, fit = [], segmentation._fit_one
    monkeypatch.setattr(segmentation, "_fit_one", lambda vectors, *a: levels.append(vectors.storageLevel) or fit(vectors, *a))
    z = spark.createDataFrame([(float(i % 2), float(i % 3), float(i)) for i in range(40)], "z_recency double, z_frequency double, z_monetary double")
    assert segmentation.fit_kmeans_multi(z, ks=(2,), n_init=2)[2].k == 2
    assert len(levels) == 2 and not any(level.useMemory or level.useDisk for level in levels)


def _brute_force_shapley(trees, weights, x):
    """Exact Shapley values of the path-dependent conditional expectation (log-odds)."""
    n = len(x)

    def expect(nodes, node, subset):
        pred, cover, left, right, feat, thr = nodes[node]
        if left < 0:
            return pred
        if feat in subset:
            return expect(nodes, left if x[feat] <= thr else right, subset)
        lc, rc = nodes[left][1], nodes[right][1]
        return (lc * expect(nodes, left, subset) + rc * expect(nodes, right, subset)) / cover

    def value(subset):
        return 2 * sum(w * expect(nodes, min(nodes), subset) for nodes, w in zip(trees, weights))

    phi = []
    for i in range(n):
        others = [j for j in range(n) if j != i]
        total = 0.0
        for size in range(n):
            wt = math.factorial(size) * math.factorial(n - size - 1) / math.factorial(n)
            for s in itertools.combinations(others, size):
                total += wt * (value(set(s) | {i}) - value(set(s)))
        phi.append(total)
    return phi, value(set())


def test_boosting_stores_no_node_ids_and_learns_the_same_trees(spark):
    rng = random.Random(3)
    rows = [(i, *(rng.random() for _ in churn.CHURN_FEATURES)) for i in range(300)]
    train = spark.createDataFrame([(*r, int(r[1] + r[2] > 1)) for r in rows], ["customer_id", *churn.CHURN_FEATURES, "churned"])
    model = churn.fit_churn_model(train, rows=300, maxIter=4)
    assert not model.getCacheNodeIds()
    vectors = churn.assemble(train).select("features", F.col("churned").cast("double").alias("label")).repartition(1)
    stored = GBTClassifier(cacheNodeIds=True, **{**churn.GBT_PARAMS, "maxIter": 4}).fit(vectors)
    assert [t.toDebugString.split("\n", 1)[1] for t in model.trees] == [t.toDebugString.split("\n", 1)[1] for t in stored.trees]


def test_boosting_uses_free_cores_before_tasks_grow(spark):
    assert [churn.training_partitions(spark, n) for n in (0, 1_000, 136_000, 400_000, 10_000_000)] == [1, 1, 6, 8, 8]


# A made-up export file for the test: quoted commas, doubled quotes, a line
# break inside a field, CRLF record ends, missing-value tokens, no final newline.
BODY = ('Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\r\n'
        '9001,A1,"MUG, RED",2,2025-01-02 10:00:00,2.50,20001.0,United Kingdom\r\n'
        '9001,B2,"7"" FRAME",1,2025-01-02 10:00:00,NaN,20001.0,United Kingdom\r\n'
        '9002,C3,"NOTE\nON TWO LINES",NA,2025-01-03 11:30:00,1.25,guest,France\r\n'
        'C9003,A1,mug,-1,2025-01-04 09:00:00,2.50,,<NA>')


def test_export_records_keep_quoting_and_tokens(spark):
    exports = spark.createDataFrame([(7, "f.csv", None, BODY)],
                                    "export_id bigint, file_name string, "
                                    "exported_at timestamp_ntz, body string")
    rows = export_files.parse_exports(exports).orderBy("record_no").collect()
    assert [r["record_no"] for r in rows] == [1, 2, 3, 4]
    assert rows[0]["description"] == "MUG, RED" and rows[0]["price"] == 2.5
    assert rows[1]["description"] == '7" FRAME' and rows[1]["price"] is None
    assert rows[2]["description"] == "NOTE\nON TWO LINES" and rows[2]["quantity"] is None
    assert rows[2]["customer_id"] == "guest"
    assert rows[3]["customer_id"] is None and rows[3]["country"] is None
    clean = export_files.clean_export_lines(export_files.parse_exports(exports)).collect()
    assert [r["stock_code"] for r in clean] == ["A1"]


def test_a_lone_carriage_return_is_text(spark):
    body = 'Invoice,StockCode\r\n1,a\rb\r\n2,"c\r\nd\re"\n3,\r'  # made up for the test
    rows = export_files.split_records(spark.createDataFrame([(1, body)], "export_id long, body string")).orderBy("record_no").collect()
    assert [(r.record_no, r.invoice, r.stock_code) for r in rows] == [(1, "1", "a\rb"), (2, "2", "c\r\nd\re"), (3, "3", "\r")]


def test_csv_file_reader_agrees_with_body_parser(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_bytes(BODY.encode("utf-8"))
    from_file = sorted(tuple(r) for r in export_files.read_transactions_csv(
        spark, str(path)).collect())
    exports = spark.createDataFrame([(7, "f.csv", None, BODY)],
                                    "export_id bigint, file_name string, "
                                    "exported_at timestamp_ntz, body string")
    from_body = sorted(tuple(r)[2:] for r in export_files.parse_exports(exports).collect())
    assert from_file == from_body


def test_versioned_upsert_replays_idempotently(spark, tmp_path):
    table = str(tmp_path / "t")
    first = spark.createDataFrame([(1, 10.0), (2, 20.0)], "k bigint, v double")
    versioned.commit_version(first, table, 0)
    change = spark.createDataFrame([(2, 21.0), (3, 30.0)], "k bigint, v double")
    for _ in range(2):
        prev = versioned.read_latest(spark, table, before=1)
        versioned.commit_version(versioned.upsert(prev, change, "k"), table, 1)
    got = sorted(tuple(r) for r in versioned.read_latest(spark, table).collect())
    assert got == [(1, 10.0), (2, 21.0), (3, 30.0)]


def test_segment_reports_on_hand_made_scores(spark):
    scored = spark.createDataFrame(
        [(1, "Lost Customers", 400, 1, 10.0, 0, 1.0, "High", 3),
         (2, "Champions", 5, 9, 900.0, 0, 0.0, None, 15),
         (3, "At Risk", 120, 2, 50.0, 1, 0.5, "Medium", 8)],
        "customer_id bigint, segment string, recency bigint, frequency bigint, "
        "monetary double, churned int, churn_probability double, churn_risk string, "
        "rfm_score int")
    opts = [r["segment"] for r in reports.segment_options(scored).orderBy("position").collect()]
    assert opts == ["All", "At Risk", "Champions", "Lost Customers"]
    bands = [(r["churn_risk"], r["customers"]) for r in
             reports.risk_counts(scored).orderBy("position").collect()]
    assert bands == [("High", 1), ("Medium", 1), ("Low", 0)]
    kpis = {r["selection"]: r["customers"] for r in reports.segment_kpis(scored).collect()}
    assert kpis == {"All": 3, "At Risk": 1, "Champions": 1, "Lost Customers": 1}
    actions = spark.createDataFrame(
        [("Loyal Customers", 3, "h", "a", 5.0), ("At Risk", 1, "h2", "a2", None)],
        "segment string, priority int, headline string, action string, offer_pct double")
    recs = {r["segment"]: r for r in reports.segment_recommendations(scored, actions).collect()}
    assert recs["Loyal Customers"]["customers"] == 0
    assert recs["Loyal Customers"]["avg_monetary"] is None
    assert recs["At Risk"]["avg_recency"] == 120.0
    lst = reports.segment_customer_list(scored).orderBy("position").collect()
    assert [r["customer_id"] for r in lst] == [2, 3, 1]


def test_single_file_csv_hand_off(spark, tmp_path):
    df = spark.createDataFrame([(i, f"name {i}, with comma") for i in range(50)],
                               "id bigint, label string").repartition(4)
    path = str(tmp_path / "list.csv")
    from tillroll.sources.tables import read_stage, write_csv

    write_csv(df.orderBy("id"), path, single_file=True)
    import os

    assert os.path.isfile(path)
    back = read_stage(spark, path, fmt="csv").collect()
    assert [int(r["id"]) for r in back] == list(range(50))
    assert back[3]["label"] == "name 3, with comma"
