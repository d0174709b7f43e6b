"""The dashboard's numbers and downloads agree with the report operators; saved models give the same scores."""

from tillroll.operators import reports
from tillroll.plans import models, refresh
from tillroll.sources import tables


def test_cards_and_downloads_agree_with_reports(spark, sf0001, tmp_path):
    scored = spark.read.parquet(tables.write_table(models.scored_customers(spark, sf0001), f"{tmp_path}/scored"))
    cards = refresh.customer_dashboard(spark, sf0001).collect()
    counts = {c.label: c.value for c in cards if (c.page, c.widget) == ("Overview", "segment_counts")}
    assert counts == {f"{r.segment} / customers": r.customers for r in reports.segment_counts(scored).collect()}
    kpis = reports.overview_kpis(scored).first().asDict()
    assert {c.label: c.value for c in cards if (c.page, c.widget) == ("Overview", "kpis")} == {
        k: kpis[k] for k in ("customers", "avg_monetary", "churn_pct", "high_risk")}
    assert sum(c.widget == "feature_importance" for c in cards) == 7
    files = refresh.write_exports(scored, tables.read_segment_actions(spark, sf0001), f"{tmp_path}/out")
    rows = {name: tables.read_stage(spark, path, fmt="csv").count() for name, path in files.items() if name.startswith("segment_")}
    assert rows.pop("segment_all.csv") == scored.count() == sum(rows.values())


def test_download_files(spark, tmp_path):
    # Customers made up for the test; two spend alike.
    rows = [(3, "At Risk", 95, 2, 10.0, 7, "High", 0.9), (1, "At Risk", 99, 1, 10.0, 6, "Low", 0.1), (2, "Champions", 4, 9, 7.5, 15, "Low", 0.1)]
    scored = spark.createDataFrame(rows, "customer_id long, segment string, recency long, frequency long, monetary double, rfm_score int, "
                                         "churn_risk string, churn_probability double")
    lists = reports.customer_lists(scored)
    assert sorted((r.file_name, r.position or 0, r.customer_id) for r in lists.collect()) == [
        ("churn_risk_customers.csv", 0, 3), ("segment_all.csv", 1, 1), ("segment_all.csv", 2, 3), ("segment_all.csv", 3, 2),
        ("segment_at_risk.csv", 1, 1), ("segment_at_risk.csv", 2, 3), ("segment_champions.csv", 1, 2)]
    files = refresh.write_customer_lists(lists, str(tmp_path))
    text = {name: (tmp_path / name).read_text().splitlines() for name in files}
    assert text["segment_at_risk.csv"] == [
        "Customer ID,Segment,Recency (days),Orders,Total Spend (£),RFM Score,Churn Risk,Churn Probability",
        "1,At Risk,99,1,10.0,6,Low,0.1", "3,At Risk,95,2,10.0,7,High,0.9"]
    assert text["churn_risk_customers.csv"] == [
        "Customer ID,Segment,Recency,Frequency,Monetary,ChurnProbability,ChurnRisk", "3,At Risk,95,2,10.0,0.9,High"]
    assert not [p for p in tmp_path.iterdir() if p.is_dir()]


def test_reloaded_models_score_alike(spark, sf0001):
    again = models.save_and_reload_models(spark, sf0001)
    assert again.count() and not again.where("not (cluster_same and segment_same and probability_same)").count()


def test_elbow_has_every_k(spark, sf0001):
    curve = [tuple(r) for r in models.kmeans_elbow(spark, sf0001, ks=(2, 4, 6), n_init=3).orderBy("k").collect()]
    assert [k for k, _ in curve] == [2, 4, 6] and curve[0][1] > curve[1][1] > curve[2][1]
