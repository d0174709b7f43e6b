"""Segmentation and churn-model queries and the model job, over a folder of the shop's tables.

Fitting is the expensive part (ten k-means starts, two hundred boosting rounds),
so fitted models are kept for the life of the session, per state of the input
files and settings, and shared by the queries that need them. Everything else is
recomputed from the tables on each call.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import attribution, churn, metrics, segmentation
from tillroll.operators.features import customer_features
from tillroll.plans.cleaning import clean_lines
from tillroll.plans.features import rfm_table
from tillroll.reporting import report
from tillroll.session import materialize, work_dir
from tillroll.sources import tables

# Four fixed centres in (z_recency, z_frequency, z_monetary) space, clusters 0-3.
FIXED_CENTRES = [(-1.0, 1.2, 1.2), (-0.8, -0.2, -0.1), (0.7, 0.3, 0.2), (1.0, -1.0, -0.9)]
ELBOW_KS = tuple(range(2, 11))

_lock = threading.Lock()
_fits: dict = {}


def _input_version(spark: SparkSession, data_dir: str) -> tuple:
    """Paths, sizes and times of the raw line files: changes whenever the table does."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load(tables.table_path(data_dir, tables.INVOICE_LINES))
             .select("path", "length", F.unix_micros("modificationTime")))
    return tuple(sorted(map(tuple, files.collect())))


def _memo(spark: SparkSession, key: tuple, build):
    full = (spark.sparkContext.applicationId, _input_version(spark, key[1])) + key
    with _lock:
        if full in _fits:
            return _fits[full]
    value = build()
    with _lock:
        _fits[full] = value
    return value


def customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features, checkpointed for the session (fits and scoring reuse them)."""
    return _memo(spark, ("features", data_dir),
                 lambda: customer_features(clean_lines(spark, data_dir)))


def scaled_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and standardised recency, frequency and spend per customer."""
    z = segmentation.standardized(rfm_table(spark, data_dir))
    return z.select("customer_id", *segmentation.LOG_COLUMNS, *segmentation.Z_COLUMNS)


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population std of each log RFM column."""
    logged = segmentation.log_features(rfm_table(spark, data_dir))
    return segmentation.scaler_statistics(logged)


def assign_nearest_centre(spark: SparkSession, data_dir: str,
                          centres=FIXED_CENTRES) -> DataFrame:
    """Each customer's nearest fixed centre and the squared distance to it."""
    z = scaled_rfm(spark, data_dir)
    return segmentation.assign_nearest(z, centres).select(
        "customer_id", "cluster", "sq_distance")


@dataclass
class Segmentation:
    stats: segmentation.ScalerStats
    centres: list
    cost: float
    model: object


def fit_segmentation_on(features: DataFrame, k: int = 4, n_init: int = 10,
                        seed: int = 42) -> Segmentation:
    """Scaler statistics and the best of ``n_init`` k-means fits on customer features."""
    rfm = features.select("customer_id", "recency", "frequency", "monetary")
    z, stats = segmentation.scaled_rfm(rfm)
    best = segmentation.fit_kmeans_multi(z, ks=(k,), n_init=n_init, seed=seed).get(k)
    if best is None:
        raise ValueError(f"the customers do not fill {k} clusters")
    centres = segmentation.order_centres_by_recency(best.centres)
    return Segmentation(stats, centres, best.cost, best.model)


def fitted_segmentation(spark: SparkSession, data_dir: str, k: int = 4, n_init: int = 10,
                        seed: int = 42) -> Segmentation:
    return _memo(spark, ("kmeans", data_dir, k, n_init, seed),
                 lambda: fit_segmentation_on(customer_table(spark, data_dir), k, n_init, seed))


def segment_on(features: DataFrame, seg: Segmentation) -> DataFrame:
    """Features plus logs, z values, cluster, centre and segment name."""
    feats = features
    z = segmentation.standardize(segmentation.log_features(feats), seg.stats)
    assigned = segmentation.assign_nearest(z, seg.centres)
    centre = F.element_at(F.array(*[F.array(*[F.lit(float(v)) for v in c])
                                    for c in seg.centres]), F.col("cluster") + 1)
    assigned = assigned.select("*", *[centre[i].alias(name) for i, name in
                                      enumerate(segmentation.CENTRE_COLUMNS)])
    names = segmentation.name_clusters(assigned)
    return segmentation.assign_segments(assigned, names)


def segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_on(customer_table(spark, data_dir), fitted_segmentation(spark, data_dir))


def fit_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-cluster k-means (best of ten starts): cluster and centre per customer."""
    return segmented(spark, data_dir).select("customer_id", "cluster",
                                             *segmentation.CENTRE_COLUMNS)


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs, cluster and business segment name per customer."""
    return segmented(spark, data_dir).select("customer_id", *segmentation.LOG_COLUMNS,
                                             "cluster", "segment")


def elbow_on(features: DataFrame, seg: Segmentation, ks=ELBOW_KS, n_init: int = 10,
             seed: int = 42) -> list[tuple[int, float]]:
    """(k, cost) of the best fit for each k; that of ``seg`` is not fitted again."""
    z = segmentation.standardize(segmentation.log_features(features), seg.stats)
    known = len(seg.centres)
    fits = segmentation.fit_kmeans_multi(z, ks=[k for k in ks if k != known], n_init=n_init, seed=seed)
    return sorted(segmentation.elbow_curve(fits) + [(k, seg.cost) for k in ks if k == known])


def kmeans_elbow(spark: SparkSession, data_dir: str, ks=ELBOW_KS, n_init: int = 10,
                 seed: int = 42) -> DataFrame:
    """Within-cluster sum of squares of the best of ten fits for each k."""
    def build():
        return elbow_on(customer_table(spark, data_dir), fitted_segmentation(spark, data_dir, 4, n_init, seed),
                        ks, n_init, seed)
    curve = _memo(spark, ("elbow", data_dir, tuple(ks), n_init, seed), build)
    return spark.createDataFrame(curve, "k int, inertia double")


def churn_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_feature_matrix(customer_table(spark, data_dir))


def split_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _memo(spark, ("split", data_dir), lambda: materialize(churn.stratified_split(
        churn_feature_matrix(spark, data_dir))))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split with exact per-class test quotas."""
    return split_matrix(spark, data_dir).select("customer_id", "churned", "split")


@dataclass
class ChurnFit:
    model: object
    train_rows: int
    test_rows: int
    model_path: str


def fit_churn_on(split: DataFrame, model_dir: str) -> ChurnFit:
    """Boosted trees on the train rows of a split customer table; the model is saved."""
    counts = {r["split"]: r["n"] for r in split.groupBy("split").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    train = split.where(F.col("split") == "train")
    model = churn.fit_churn_model(train, rows=counts.get("train", 0))
    path = churn.save_model(model, f"{model_dir}/churn_model")
    return ChurnFit(model, counts.get("train", 0), counts.get("test", 0), path)


def trained_churn_model(spark: SparkSession, data_dir: str) -> ChurnFit:
    return _memo(spark, ("gbt", data_dir), lambda: fit_churn_on(
        split_matrix(spark, data_dir), work_dir(spark, "models")))


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and unrounded probability for the test customers."""
    fit = trained_churn_model(spark, data_dir)
    test = split_matrix(spark, data_dir).where(F.col("split") == "test")
    return churn.predict(fit.model, test).select(
        "customer_id", "churned", "probability", "prediction")


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the train split; hold-out accuracy, F1 and exact ROC AUC."""
    fit = trained_churn_model(spark, data_dir)
    pred = predict_holdout(spark, data_dir)
    m = metrics.churn_metrics(pred, score="probability")
    return m.select(F.lit(fit.train_rows).cast("bigint").alias("train_rows"),
                    F.lit(fit.test_rows).cast("bigint").alias("test_rows"),
                    "accuracy", "f1", "roc_auc")


def holdout_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(predict_holdout(spark, data_dir))


def score_all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded churn probability and risk band for every customer, written as a table."""
    fit = trained_churn_model(spark, data_dir)
    scored = churn.score_customers(fit.model, customer_table(spark, data_dir)).select(
        "customer_id", "churned", "churn_probability", "churn_risk")
    path = tables.write_table(scored, f"{work_dir(spark, 'scores')}/customer_scores")
    return spark.read.parquet(path)


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_matrix(spark, data_dir).where(F.col("split") == "train")


def churn_explainer(spark: SparkSession, data_dir: str):
    fit = trained_churn_model(spark, data_dir)
    return _memo(spark, ("explainer", data_dir), lambda: attribution.model_explainer(
        spark, fit.model, f"{work_dir(spark, 'attribution')}/model_copy"))


def churn_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer, per-feature log-odds contributions on the training rows, with base."""
    fit = trained_churn_model(spark, data_dir)
    return attribution.churn_attributions(spark, fit.model, _train_rows(spark, data_dir),
                                          explainer=churn_explainer(spark, data_dir))


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.attribution_summary(churn_attributions(spark, data_dir))


def attribution_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.attribution_importance(churn_attributions(spark, data_dir))


def scored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 19-column scored table: features, logs, cluster, segment, probability, band."""
    fit = trained_churn_model(spark, data_dir)
    seg = segmented(spark, data_dir)
    scored = churn.score_customers(fit.model, seg)
    return scored.select(*SCORED_COLUMNS)


SCORED_COLUMNS = ["customer_id", "recency", "frequency", "monetary", "r_score", "f_score",
                  "m_score", "rfm_score", "churned", "avg_order_value", "unique_products",
                  "unique_countries", "log_recency", "log_frequency", "log_monetary",
                  "cluster", "segment", "churn_probability", "churn_risk"]


def train_segment_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model job: segments, churn model, scores and bands for every customer.

    Saves the scaler statistics, k-means model, segment names and churn model,
    writes the scored table, and reports hold-out quality, the classification
    report, feature attributions, the elbow curve and the cluster profile.
    Returns the written scored table.
    """
    out = work_dir(spark, "model-job")
    save_models(spark, data_dir, f"{out}/models")
    path = tables.write_table(scored_customers(spark, data_dir), f"{out}/scored_customers")
    written = spark.read.parquet(path)
    report("hold-out quality", train_churn_model(spark, data_dir))
    report("hold-out classification report", holdout_classification_report(spark, data_dir))
    report("churn attributions", attribution_importance(spark, data_dir))
    report("elbow curve", kmeans_elbow(spark, data_dir))
    report("cluster profile", segmentation.cluster_summary(written))
    return written


@dataclass
class SavedModels:
    folder: str
    scaler_path: str
    kmeans_path: str
    names_path: str
    churn_path: str


def save_models(spark: SparkSession, data_dir: str, folder: str) -> SavedModels:
    """Scaler statistics, k-means model, segment names and churn model under ``folder``."""
    return save_fitted_models(spark, fitted_segmentation(spark, data_dir),
                              trained_churn_model(spark, data_dir),
                              segmented(spark, data_dir), folder)


def save_fitted_models(spark: SparkSession, seg: Segmentation, fit: ChurnFit,
                       segmented_customers: DataFrame, folder: str) -> SavedModels:
    """Persist fitted models: statistics and names as Parquet, models in MLlib format."""
    scaler_path = tables.write_table(seg.stats.to_frame(spark), f"{folder}/scaler_statistics")
    kmeans_path = f"{folder}/kmeans_model"
    seg.model.write().overwrite().save(kmeans_path)
    names = segmentation.name_clusters(segmented_customers)
    names_path = tables.write_table(names, f"{folder}/segment_names")
    churn_path = churn.save_model(fit.model, f"{folder}/churn_model")
    return SavedModels(folder, scaler_path, kmeans_path, names_path, churn_path)


def score_with_saved_models(spark: SparkSession, features: DataFrame,
                            saved: SavedModels) -> DataFrame:
    """Re-score customer features with reloaded models only (no refit)."""
    stats = segmentation.ScalerStats.from_frame(spark.read.parquet(saved.scaler_path))
    centres = segmentation.load_centres(saved.kmeans_path)
    names = spark.read.parquet(saved.names_path)
    model = churn.load_model(saved.churn_path)
    z = segmentation.standardize(segmentation.log_features(features), stats)
    seg = segmentation.assign_segments(segmentation.assign_nearest(z, centres), names)
    return churn.score_customers(model, seg).select(*SCORED_COLUMNS)


def save_and_reload_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every model, reload, re-score, and compare with the in-session scores.

    One row per customer: the cluster, segment and probability from the
    reloaded models and whether each equals the in-session value.
    """
    saved = save_models(spark, data_dir, work_dir(spark, "saved_models"))
    feats = customer_table(spark, data_dir)
    again = score_with_saved_models(spark, feats, saved).select(
        "customer_id", F.col("cluster").alias("reloaded_cluster"),
        F.col("segment").alias("reloaded_segment"),
        F.col("churn_probability").alias("reloaded_probability"))
    now = scored_customers(spark, data_dir).select("customer_id", "cluster", "segment",
                                                   "churn_probability")
    both = now.join(again, "customer_id")
    return both.select(
        "customer_id", "reloaded_cluster", "reloaded_segment", "reloaded_probability",
        (F.col("cluster") == F.col("reloaded_cluster")).alias("cluster_same"),
        F.col("segment").eqNullSafe(F.col("reloaded_segment")).alias("segment_same"),
        (F.col("churn_probability") == F.col("reloaded_probability")).alias("probability_same"))
