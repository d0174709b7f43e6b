"""Customer segmentation: log and standardise RFM, k-means, business names.

The clustering input is three standardised log columns. Only bounded summaries
travel to the driver: three means and standard deviations, and k centres per
fit. Assigning customers to centres is a plain projection (no UDF): the squared
distance to every centre, then the smallest (distance, cluster) pair.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numeric import round_half_even
from tillroll.functions.text import format_pounds
from tillroll.session import materialize

RFM_COLUMNS = ["recency", "frequency", "monetary"]
LOG_COLUMNS = ["log_recency", "log_frequency", "log_monetary"]
Z_COLUMNS = ["z_recency", "z_frequency", "z_monetary"]
CENTRE_COLUMNS = ["c_recency", "c_frequency", "c_monetary"]

# Segment names, and the thresholds on a cluster's mean recency (days) and
# mean frequency (invoices) that decide them, checked in this order.
CHAMPIONS = "Champions"
LOYAL = "Loyal Customers"
LOST = "Lost Customers"
AT_RISK = "At Risk"
SEGMENT_NAMES = [CHAMPIONS, LOYAL, AT_RISK, LOST]
CHAMPION_MAX_RECENCY, CHAMPION_MIN_FREQUENCY = 60, 5
LOYAL_MAX_RECENCY, LOYAL_MIN_FREQUENCY = 90, 3
LOST_MIN_RECENCY = 300

# Longest recency (days) of each cluster but the last, where recency alone decides the cluster.
RECENCY_BANDS = (45, 100, 300)


def log_features(df: DataFrame) -> DataFrame:
    """ln(1 + x) of recency, frequency and monetary."""
    return df.select("*", *[F.log1p(F.col(c).cast("double")).alias(f"log_{c}")
                            for c in RFM_COLUMNS])


def scaler_statistics(df: DataFrame, cols=LOG_COLUMNS) -> DataFrame:
    """Mean and population standard deviation of each column (one aggregate)."""
    one = df.agg(*[agg for c in cols for agg in (F.avg(c).alias(f"{c}__m"),
                                                  F.stddev_pop(c).alias(f"{c}__s"))])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}__m").cast("double").alias("mean"),
                 F.col(f"{c}__s").cast("double").alias("std")) for c in cols])))


@dataclass(frozen=True)
class ScalerStats:
    """Means and population standard deviations of the log columns.

    ``constant`` marks a column whose values are all equal; it scales by 1 and
    its z-score is exactly 0 (a floating point std of equal values need not be
    exactly 0).
    """
    features: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]
    constant: tuple[bool, ...]

    @staticmethod
    def fit(logged: DataFrame, cols=LOG_COLUMNS) -> "ScalerStats":
        row = logged.agg(*[agg for c in cols for agg in (
            F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s"),
            (F.min(c) == F.max(c)).alias(f"{c}__k"))]).first()
        return ScalerStats(tuple(cols), tuple(row[f"{c}__m"] for c in cols),
                           tuple(row[f"{c}__s"] for c in cols),
                           tuple(bool(row[f"{c}__k"]) for c in cols))

    @staticmethod
    def from_frame(stats: DataFrame) -> "ScalerStats":
        rows = {r["feature"]: r.asDict() for r in stats.collect()}
        feats = tuple(f for f in LOG_COLUMNS if f in rows)
        return ScalerStats(feats, tuple(rows[f]["mean"] for f in feats),
                           tuple(rows[f]["std"] for f in feats),
                           tuple(bool(rows[f].get("constant") or False) for f in feats))

    def to_frame(self, spark) -> DataFrame:
        return spark.createDataFrame(
            list(zip(self.features, self.means, self.stds, self.constant)),
            "feature string, mean double, std double, constant boolean")


def standardize(df: DataFrame, stats: ScalerStats) -> DataFrame:
    """z = (x - mean) / std; a zero std is replaced by 1 and a constant column gives 0."""
    cols = []
    for feat, mean, std, const in zip(stats.features, stats.means, stats.stds, stats.constant):
        name = feat.replace("log_", "z_")
        if const:
            cols.append(F.lit(0.0).alias(name))
            continue
        scale = std if std not in (None, 0.0) else 1.0
        cols.append(((F.col(feat) - F.lit(mean)) / F.lit(scale)).alias(name))
    return df.select("*", *cols)


def standardized(rfm: DataFrame) -> DataFrame:
    """Log columns and their z-scores, with the statistics as one scalar subquery.

    The plan stays lazy: means and population standard deviations (a zero std
    replaced by 1, a constant column giving 0) are computed inside the same
    query that uses them.
    """
    logged = log_features(rfm.select("customer_id", *RFM_COLUMNS))
    stats = logged.agg(F.struct(*[agg for c in LOG_COLUMNS for agg in (
        F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s"),
        (F.min(c) == F.max(c)).alias(f"{c}__k"))]).alias("s")).scalar()
    zs = []
    for c in LOG_COLUMNS:
        sd = stats[f"{c}__s"]
        scale = F.when(sd == 0, F.lit(1.0)).otherwise(sd)
        z = F.when(stats[f"{c}__k"], F.lit(0.0)).otherwise((F.col(c) - stats[f"{c}__m"]) / scale)
        zs.append(z.alias(c.replace("log_", "z_")))
    return logged.select("*", *zs)


def scaled_rfm(rfm: DataFrame) -> tuple[DataFrame, ScalerStats]:
    logged = log_features(rfm.select("customer_id", *RFM_COLUMNS))
    stats = ScalerStats.fit(logged)
    return standardize(logged, stats), stats


def _sq_distance(centre) -> Column:
    return sum(((F.col(z) - F.lit(float(c))) ** 2 for z, c in zip(Z_COLUMNS, centre)),
               F.lit(0.0))


def assign_nearest(df: DataFrame, centres: list[tuple[float, float, float]]) -> DataFrame:
    """Nearest centre by Euclidean distance, ties to the lower cluster number.

    Adds ``cluster`` and ``sq_distance``; a projection over literal centres.
    """
    pairs = F.array(*[F.struct(_sq_distance(c).alias("d"), F.lit(i).alias("k"))
                      for i, c in enumerate(centres)])
    best = F.array_min(pairs)
    return (df.withColumn("_best", best)
            .withColumn("cluster", F.col("_best.k").cast("int"))
            .withColumn("sq_distance", F.col("_best.d"))
            .drop("_best"))


@dataclass
class KMeansFit:
    k: int
    cost: float
    centres: list[tuple[float, float, float]]
    model: object
    seed: int


def _fit_one(vectors: DataFrame, k: int, seed: int, max_iter: int, tol: float):
    while True:
        km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features",
                    predictionCol="_k", initMode="k-means||")
        model = km.fit(vectors)
        if model.summary.numIter < max_iter:
            break
        max_iter *= 4  # the centres still moved, so they are not yet the means of their members
    sizes = model.summary.clusterSizes
    if len(model.clusterCenters()) < k or any(s == 0 for s in sizes):
        return None
    centres = [tuple(float(v) for v in c) for c in model.clusterCenters()]
    return KMeansFit(k, float(model.summary.trainingCost), centres, model, seed)


def kmeans_vectors(z: DataFrame) -> DataFrame:
    assembler = VectorAssembler(inputCols=Z_COLUMNS, outputCol="features")
    return assembler.transform(z.select(*Z_COLUMNS)).select("features")


def fit_kmeans_multi(z: DataFrame, ks=(4,), n_init: int = 10, seed: int = 42,
                     max_iter: int = 300, tol: float = 1e-9,
                     parallelism: int = 8, rows_per_partition: int = 200_000
                     ) -> dict[int, KMeansFit]:
    """Best of ``n_init`` seeded k-means|| starts for each k, by within-cluster cost.

    The vectors are checkpointed once, in about one partition per
    ``rows_per_partition`` customers so each Lloyd round is a job of a few
    well-filled tasks, and the starts run as concurrent Spark jobs. They are not
    cached here: MLlib then keeps them decoded, with their norms, for as long as a
    start runs, where it would decode a cached table again in every round. Each start
    goes on until no centre moves by more than ``tol``, so each centre is the
    mean of its members; one that needs more than ``max_iter`` rounds is run again
    with more. Starts that leave a cluster empty are discarded; a k all of whose
    starts do is absent.
    """
    n = z.count()
    parts = max(1, min(int(z.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")),
                       -(-n // rows_per_partition)))
    vectors = materialize(kmeans_vectors(z).repartition(parts))
    jobs = [(k, seed + i) for k in ks for i in range(n_init)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        fits = list(pool.map(lambda job: _fit_one(vectors, job[0], job[1], max_iter, tol), jobs))
    best: dict[int, KMeansFit] = {}
    for fit in fits:
        if fit is None:
            continue
        if fit.k not in best or fit.cost < best[fit.k].cost:
            best[fit.k] = fit
    return best


def order_centres_by_recency(centres):
    """Renumber clusters so centres run in ascending z_recency (stable ids)."""
    return sorted(centres, key=lambda c: (c[0], c[1], c[2]))


def load_centres(path: str) -> list[tuple[float, ...]]:
    """Centres of a saved k-means model, in the order that numbers the clusters."""
    return order_centres_by_recency([tuple(map(float, c)) for c in KMeansModel.load(path).clusterCenters()])


def recency_band(recency: Column, bands=RECENCY_BANDS) -> Column:
    """Cluster by recency alone: 0 up to the first band, one more above each."""
    return sum(((recency > b).cast("int") for b in bands), F.lit(0)).cast("int")


def name_rule(r: Column, f: Column) -> Column:
    """First matching rule on a cluster's unrounded mean recency and frequency."""
    return (F.when((r < CHAMPION_MAX_RECENCY) & (f > CHAMPION_MIN_FREQUENCY), F.lit(CHAMPIONS))
            .when((r < LOYAL_MAX_RECENCY) & (f >= LOYAL_MIN_FREQUENCY), F.lit(LOYAL))
            .when(r > LOST_MIN_RECENCY, F.lit(LOST))
            .otherwise(F.lit(AT_RISK)))


def name_clusters(customers: DataFrame) -> DataFrame:
    """(cluster, segment) from each cluster's mean recency and frequency; spend ignored."""
    means = customers.groupBy("cluster").agg(F.avg("recency").alias("_r"),
                                             F.avg("frequency").alias("_f"))
    return means.select(F.col("cluster").cast("int"),
                        name_rule(F.col("_r"), F.col("_f")).alias("segment"))


def assign_segments(customers: DataFrame, names: DataFrame) -> DataFrame:
    """Give each customer the name of its cluster (a table of one row per cluster)."""
    return customers.join(F.broadcast(names), "cluster", "left")


def cluster_summary(scored: DataFrame) -> DataFrame:
    """Size, mean recency and frequency, churn rate and mean spend of each cluster.

    The churn rate is rounded to 2 decimals before scaling, so it is a whole
    percent; spend is shown as whole pounds with separators.
    """
    g = scored.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency").alias("_r"), F.avg("frequency").alias("_f"),
        F.avg("churned").alias("_c"), F.avg("monetary").alias("_m"))
    return g.select(
        F.col("cluster").cast("int"), F.col("customers").cast("bigint"),
        round_half_even(F.col("_r"), 2).alias("avg_recency"),
        round_half_even(F.col("_f"), 2).alias("avg_frequency"),
        F.rint(F.col("_c") * F.lit(100.0)).alias("churn_rate"),
        format_pounds(round_half_even(F.col("_m"), 2)).alias("avg_spend"))


def cluster_segment_counts(scored: DataFrame) -> DataFrame:
    return scored.groupBy(F.col("cluster").cast("int").alias("cluster"), "segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"))


def elbow_curve(fits: dict[int, KMeansFit]) -> list[tuple[int, float]]:
    return [(k, fits[k].cost) for k in sorted(fits)]
