"""Whole jobs: the model job, the dashboard's tables and downloads, and the
end-to-end refresh that runs cleaning, features, models, scoring, reports and
exports in order on one data set, writing every table under one output folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import attribution, metrics, reports, segmentation
from tillroll.operators import churn as churn_ops
from tillroll.plans import models
from tillroll.plans.cleaning import run_cleaning
from tillroll.plans.features import write_features
from tillroll.session import materialize, work_dir
from tillroll.sources import tables


@dataclass
class ModelResult:
    scored_path: str
    saved: models.SavedModels
    holdout: DataFrame
    report: DataFrame
    attributions_path: str
    importance: DataFrame
    elbow: list
    clusters: DataFrame


def run_model_job(spark: SparkSession, features_path: str, out_dir: str,
                  elbow_ks=models.ELBOW_KS) -> ModelResult:
    """Segment, split, train, evaluate, explain and score every customer; save all models.

    Writes the 19-column scored table, the fitted models, and the training-row
    attributions under ``out_dir``.
    """
    feats = materialize(spark.read.parquet(features_path))
    seg = models.fit_segmentation_on(feats)
    seg_df = materialize(models.segment_on(feats, seg))
    split = materialize(churn_ops.stratified_split(churn_ops.churn_feature_matrix(feats)))
    fit = models.fit_churn_on(split, f"{out_dir}/models")
    test = split.where(F.col("split") == "test")
    pred = churn_ops.predict(fit.model, test)
    holdout = metrics.churn_metrics(pred, score="probability")
    report = metrics.classification_report(pred)
    scored = churn_ops.score_customers(fit.model, seg_df).select(*models.SCORED_COLUMNS)
    scored_path = tables.write_table(scored, f"{out_dir}/scored_customers")
    saved = models.save_fitted_models(spark, seg, fit, seg_df, f"{out_dir}/models")
    attr = attribution.churn_attributions(
        spark, fit.model, split.where(F.col("split") == "train"),
        f"{out_dir}/models/explained_copy")
    attr_path = tables.write_table(attr, f"{out_dir}/churn_attributions")
    elbow = models.elbow_on(feats, seg, elbow_ks)
    written = spark.read.parquet(scored_path)
    return ModelResult(
        scored_path=scored_path, saved=saved, holdout=holdout, report=report,
        attributions_path=attr_path,
        importance=attribution.attribution_importance(spark.read.parquet(attr_path)),
        elbow=elbow, clusters=segmentation.cluster_summary(written))


def dashboard_cards(scored: DataFrame, actions: DataFrame, importance: DataFrame) -> DataFrame:
    """Every number the dashboard shows, as (page, widget, selection, label, value).

    Overview KPIs; per-segment counts, spend and KPIs for every filter choice;
    risk band counts and shares, band by segment, and the probability
    histogram; and how much each model input drives the churn scores. Each part is
    one small aggregate over the scored table, which should be a stored one.
    """
    def cards(df: DataFrame, page: str, widget: str, selection, label_cols, value_cols):
        values = F.array(*[F.struct(
            F.concat_ws(" / ", *[F.col(c).cast("string") for c in label_cols], F.lit(v)).alias("label"),
            F.col(v).cast("double").alias("value")) for v in value_cols])
        return df.select(F.lit(page).alias("page"), F.lit(widget).alias("widget"),
                         selection.alias("selection"), F.inline(values))

    allsel = F.lit(reports.ALL)
    pieces = [
        cards(reports.overview_kpis(scored), "Overview", "kpis", allsel, [],
              ["customers", "avg_monetary", "churn_pct", "high_risk"]),
        cards(reports.segment_counts(scored), "Overview", "segment_counts", allsel,
              ["segment"], ["customers"]),
        cards(reports.risk_counts(scored), "Overview", "risk_counts", allsel,
              ["churn_risk"], ["customers"]),
        cards(reports.segment_revenue(scored), "Overview", "segment_revenue", allsel,
              ["segment"], ["avg_monetary"]),
        cards(reports.segment_kpis(scored), "Customer Segments", "kpis", F.col("selection"),
              [], ["customers", "avg_recency", "avg_frequency", "avg_monetary"]),
        cards(reports.segment_recommendations(scored, actions), "Customer Segments",
              "recommendations", F.col("segment"), ["headline"],
              ["customers", "avg_monetary", "avg_recency"]),
        cards(reports.risk_kpis(scored), "Churn Risk", "kpis", allsel, [],
              ["high_count", "high_pct", "medium_count", "medium_pct", "low_count", "low_pct",
               "mean_probability"]),
        cards(reports.risk_by_segment(scored), "Churn Risk", "risk_by_segment", allsel,
              ["segment", "churn_risk"], ["customers"]),
        cards(reports.probability_histogram(scored), "Churn Risk", "probability_histogram",
              allsel, ["bin"], ["customers"]),
        cards(importance, "Churn Risk", "feature_importance", allsel, ["feature"], ["mean_abs_shap"]),
    ]
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out


def write_customer_lists(lists: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the rows of ``reports.customer_lists`` as CSV files with their headings; returns each file's path by name."""
    def titled(rows: DataFrame, headings: dict) -> DataFrame:
        return rows.select("file_name", "position", *[F.col(c).alias(h) for c, h in headings.items()])

    risk = F.col("file_name") == reports.RISK_EXPORT_NAME
    files = tables.write_csv_lists(titled(lists.where(~risk), reports.SEGMENT_EXPORT_HEADINGS), "file_name", "position", out_dir)
    return files | {reports.RISK_EXPORT_NAME: tables.write_csv(
        titled(lists.where(risk), reports.RISK_EXPORT_HEADINGS).drop("file_name", "position"),
        f"{out_dir}/{reports.RISK_EXPORT_NAME}", single_file=True)}


def write_exports(scored: DataFrame, actions: DataFrame, out_dir: str) -> dict[str, str]:
    """The dashboard's downloads and the CRM hand-off, each one CSV file with a header; returns their paths by file name."""
    files = write_customer_lists(materialize(reports.customer_lists(scored)), out_dir)
    targets = reports.retention_targets(scored, actions).orderBy("position")
    return files | {"retention_targets.csv": tables.write_csv(targets, f"{out_dir}/retention_targets.csv", single_file=True)}


def run_end_to_end(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Cleaning, features, models, scoring, reports and exports, in order.

    Returns one row per written output: step, output name, rows and path.
    """
    written = []
    cleaned = run_cleaning(spark, data_dir, f"{out_dir}/cleaning")
    written += [("clean", "clean_lines", cleaned.clean_path),
                ("clean", "daily_revenue", cleaned.daily_revenue_path)]
    feats = write_features(spark.read.parquet(cleaned.clean_path), f"{out_dir}/features")
    written.append(("features", "customer_features", feats.features_path))
    modelled = run_model_job(spark, feats.features_path, f"{out_dir}/model")
    written += [("model", "scored_customers", modelled.scored_path),
                ("model", "churn_attributions", modelled.attributions_path)]
    scored = spark.read.parquet(modelled.scored_path)
    actions = tables.read_segment_actions(spark, data_dir)
    cards_path = tables.write_table(dashboard_cards(scored, actions, modelled.importance),
                                    f"{out_dir}/reports/dashboard_cards")
    written.append(("reports", "dashboard_cards", cards_path))
    exports = write_exports(scored, actions, f"{out_dir}/exports")
    written += [("exports", name, path) for name, path in exports.items()]
    rows = []
    for step, name, path in written:
        fmt = "csv" if path.endswith(".csv") else "parquet"
        n = tables.read_stage(spark, path, fmt=fmt).count()
        rows.append((step, name, int(n), path))
    return spark.createDataFrame(rows, "step string, output string, rows bigint, path string")


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage on the tables in ``data_dir``; one row per output written."""
    return run_end_to_end(spark, data_dir, work_dir(spark, "refresh"))


def customer_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard over the model-scored customers: returns its numbers (see
    ``dashboard_cards``) and writes its lists as downloads (see ``write_exports``)."""
    out = work_dir(spark, "dashboard")
    scored = spark.read.parquet(tables.write_table(models.scored_customers(spark, data_dir), f"{out}/scored_customers"))
    actions = tables.read_segment_actions(spark, data_dir)
    write_exports(scored, actions, f"{out}/downloads")
    return dashboard_cards(scored, actions, models.attribution_importance(spark, data_dir))


def publish_dashboard_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's customer lists as CSV files for use in a CRM system, with how much each model input matters.

    Returns the rows written: one for each file and customer.
    """
    out = work_dir(spark, "downloads")
    scored = spark.read.parquet(tables.write_table(models.scored_customers(spark, data_dir), f"{out}/scored_customers"))
    lists = materialize(reports.customer_lists(scored))
    write_customer_lists(lists, out)
    importance = models.attribution_importance(spark, data_dir).orderBy(F.col("mean_abs_shap").desc(), "feature")
    tables.write_csv(importance, f"{out}/feature_importance.csv", single_file=True)
    return lists
