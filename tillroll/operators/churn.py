"""Churn model: feature matrix, exact stratified split, boosted trees, scoring, risk bands.

The label is ``recency > 90``. Recency is left out of the inputs, but
``rfm_score - f_score - m_score`` is the recency quintile, which largely settles
the label, so hold-out quality reflects that leakage rather than forecasting
skill. The input list is a parameter.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numeric import round_half_even
from tillroll.operators.ranking import global_rank
from tillroll.session import ensure_checkpoint_dir, shuffle_partitions

CHURN_FEATURES = ["frequency", "monetary", "f_score", "m_score", "rfm_score",
                  "avg_order_value", "unique_products"]
LABEL = "churned"

# Gradient-boosted tree settings: trees, learning rate, depth, row sample, seed.
GBT_PARAMS = dict(maxIter=200, stepSize=0.05, maxDepth=4, subsamplingRate=0.8, seed=42,
                  lossType="logistic", maxBins=256)

# Risk bands on the rounded probability: right-closed (0, .33], (.33, .66], (.66, 1].
RISK_EDGES = (0.0, 0.33, 0.66, 1.0)
RISK_LABELS = ("Low", "Medium", "High")


def churn_feature_matrix(features: DataFrame, inputs=CHURN_FEATURES) -> DataFrame:
    return features.select("customer_id", *inputs, LABEL)


def split_quotas(class_counts: dict[int, int], test_share: float = 0.2) -> dict[int, int]:
    """Test rows per class: ceil(share × n) in all, shared by largest remainder."""
    n = sum(class_counts.values())
    share = Fraction(str(test_share))
    t = math.ceil(share * n)
    exact = {c: Fraction(t * m, n) for c, m in class_counts.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = t - sum(quotas.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quotas[c]), c))[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(matrix: DataFrame, label: str = LABEL, test_share: float = 0.2,
                     seed: int = 42, key: str = "customer_id") -> DataFrame:
    """Add ``split`` = test / train with exact per-class quotas.

    Within a class, rows are taken in the order of md5("seed:key"), so the same
    seed and data give the same rows on any cluster. The order is one global
    distributed rank over (class, hash, key); a class's rows start after the
    classes before it.
    """
    counts = {r[label]: r["n"] for r in matrix.groupBy(label).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return matrix.withColumn("split", F.lit(None).cast("string"))
    quotas = split_quotas(counts, test_share)
    starts, running = {}, 0
    for c in sorted(counts):
        starts[c] = running
        running += counts[c]
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    ranked = global_rank(matrix.withColumn("_h", h), [label, "_h", key], "_r")
    start = F.coalesce(*[F.when(F.col(label) == F.lit(c), F.lit(s)) for c, s in starts.items()])
    quota = F.coalesce(*[F.when(F.col(label) == F.lit(c), F.lit(q)) for c, q in quotas.items()])
    within = F.col("_r") - start
    return ranked.withColumn("split", F.when(within <= quota, "test").otherwise("train")).drop(
        "_h", "_r")


def assemble(df: DataFrame, inputs=CHURN_FEATURES) -> DataFrame:
    """Adds the ``features`` vector of the model inputs; other columns keep their types."""
    return VectorAssembler(inputCols=list(inputs), outputCol="features",
                           handleInvalid="error").transform(df)


def training_partitions(spark: SparkSession, rows: int) -> int:
    """Partitions for boosting, which runs very many small jobs: 25k rows fill a task as long as
    cores are free, and beyond that 100k do."""
    spread = min(spark.sparkContext.defaultParallelism, math.ceil(rows / 25_000))
    return max(1, min(shuffle_partitions(spark), max(spread, math.ceil(rows / 100_000))))


def fit_churn_model(train: DataFrame, inputs=CHURN_FEATURES, label: str = LABEL,
                    rows: int | None = None, **overrides) -> GBTClassificationModel:
    """Gradient-boosted trees on log loss; defaults in ``GBT_PARAMS``.

    The training vectors are cached in as many partitions as ``training_partitions`` says, and
    residuals are checkpointed every 10 trees to keep lineage short. Node ids are not cached: the
    trees are shallow, so finding a row's node takes less time than storing it at each level.
    """
    spark = train.sparkSession
    ensure_checkpoint_dir(spark)
    params = {**GBT_PARAMS, **overrides}
    vectors = assemble(train, inputs).select("features", F.col(label).cast("double")
                                             .alias("label"))
    if rows is not None:
        vectors = vectors.repartition(training_partitions(spark, rows))
    vectors = vectors.cache()
    try:
        model = GBTClassifier(featuresCol="features", labelCol="label", cacheNodeIds=False,
                              checkpointInterval=10, **params).fit(vectors)
    finally:
        vectors.unpersist()
    return model


def churn_probability(model: GBTClassificationModel, df: DataFrame,
                      inputs=CHURN_FEATURES) -> DataFrame:
    """Adds the model's unrounded churn probability as ``probability``."""
    scored = model.transform(assemble(df, inputs))
    return scored.withColumn("_p", vector_to_array(F.col("probability"))[1]).drop(
        "features", "rawPrediction", "probability", "prediction").withColumnRenamed(
        "_p", "probability")


def predict(model: GBTClassificationModel, df: DataFrame, inputs=CHURN_FEATURES) -> DataFrame:
    """probability and prediction = 1 if probability > 0.5."""
    return churn_probability(model, df, inputs).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int"))


def risk_band(p: Column, edges=RISK_EDGES, labels=RISK_LABELS,
              include_lowest: bool = False) -> Column:
    """Right-closed bands on the probability; a value on the lowest edge gets no band
    unless ``include_lowest``."""
    out = None
    for i, name in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        lower_ok = (p >= lo) if (include_lowest and i == 0) else (p > lo)
        cond = lower_ok & (p <= hi)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(None).cast("string"))


def score_customers(model: GBTClassificationModel, features: DataFrame,
                    inputs=CHURN_FEATURES) -> DataFrame:
    """Adds churn_probability (3 decimals, half to even) and churn_risk for every row."""
    scored = churn_probability(model, features, inputs)
    p = round_half_even(F.col("probability"), 3)
    return (scored.withColumn("churn_probability", p)
            .withColumn("churn_risk", risk_band(F.col("churn_probability")))
            .drop("probability"))


def save_model(model: GBTClassificationModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> GBTClassificationModel:
    return GBTClassificationModel.load(path)
