"""Per-customer recency / frequency / monetary features, scores and churn label.

All per-customer measures come from one aggregate over the clean lines (one
shuffle on ``customer_id``; partial aggregation map-side, so a wholesale account
holding a third of all lines arrives at its reducer as one partial row per map
task). Distinct counts use Spark's two-level distinct aggregation, which first
spreads a customer's values by (customer, value), never a set per customer.

Money is summed exactly in micro-pounds (see ``tillroll.functions.numeric``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numeric import (
    line_total_micros,
    mean_micros_round_2dp,
    micros_round_2dp,
    micros_to_double,
    quintile_from_rank,
    round_half_even,
)
from tillroll.operators.ranking import global_rank
from tillroll.session import materialize

CHURN_DAYS = 90
SCORE_BINS = 5
RECENCY_QUANTILES = [0.2, 0.4, 0.6, 0.8]

RFM_COLUMNS = ["customer_id", "recency", "frequency", "monetary"]
FEATURE_COLUMNS = ["customer_id", "recency", "frequency", "monetary", "r_score", "f_score",
                   "m_score", "rfm_score", "churned", "avg_order_value", "unique_products",
                   "unique_countries"]


class RepeatedEdgesError(ValueError):
    """Recency quintile edges coincide, so the recency score is undefined."""


def daily_revenue(tx: DataFrame) -> DataFrame:
    """Revenue per calendar day of sale, summed exactly; days without sales are absent."""
    return (tx.groupBy(F.to_date("invoice_date").alias("day"))
            .agg(F.sum(line_total_micros(F.col("quantity"), F.col("price"))).alias("_micros"))
            .select("day", micros_to_double(F.col("_micros")).alias("revenue")))


def reference_date(tx: DataFrame) -> DataFrame:
    """One row: the latest clean sale plus exactly one day, time of day kept."""
    return tx.agg((F.max("invoice_date") + F.expr("INTERVAL 1 DAY")).alias("anchor"))


def customer_aggregates(tx: DataFrame) -> DataFrame:
    """Everything the features need from the lines, in one aggregate per customer."""
    return tx.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase"),
        F.count_distinct("invoice").alias("frequency"),
        F.sum(line_total_micros(F.col("quantity"), F.col("price"))).alias("spend_micros"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("stock_code").alias("unique_products"),
        F.count_distinct("country").alias("unique_countries"),
    )


def _with_recency(agg: DataFrame) -> DataFrame:
    """Recency = whole 24-hour periods from the last purchase to the anchor.

    The anchor is a scalar subquery over the same aggregate, evaluated once.
    Subtracting timestamp_ntz values gives an exact day-time interval, so the
    result does not depend on any time zone.
    """
    anchor = agg.select((F.max("last_purchase") + F.expr("INTERVAL 1 DAY")).alias("a")).scalar()
    elapsed = anchor - F.col("last_purchase")
    return agg.withColumn("recency", F.extract(F.lit("DAY"), elapsed).cast("bigint"))


def rfm_from_aggregates(agg: DataFrame) -> DataFrame:
    """Recency, frequency and monetary (rounded half to even to pence) per customer."""
    with_r = _with_recency(agg)
    return with_r.select(
        "customer_id", "recency", F.col("frequency").cast("bigint").alias("frequency"),
        micros_round_2dp(F.col("spend_micros")).alias("monetary"),
        *[c for c in agg.columns if c not in ("customer_id", "frequency")])


def rfm_table(tx: DataFrame) -> DataFrame:
    """customer_id, recency, frequency, monetary.

    The aggregate is kept, because recency needs the latest purchase of all
    customers first: the lines are read once.
    """
    agg = materialize(customer_aggregates(tx).select("customer_id", "last_purchase", "frequency", "spend_micros"))
    return rfm_from_aggregates(agg).select(*RFM_COLUMNS)


def recency_edges_and_count(rfm: DataFrame, quantiles=RECENCY_QUANTILES
                            ) -> tuple[list[float], int]:
    """The inner quintile edges of recency (linearly interpolated, exact) and the row count.

    Recency is a whole number of days, so the exact percentile buffer holds at
    most one entry per day of trading history, however many customers there
    are. Raises ``RepeatedEdgesError`` if two edges coincide.
    """
    row = rfm.agg(F.percentile(F.col("recency").cast("double"), list(quantiles)).alias("e"),
                  F.count(F.lit(1)).alias("n")).first()
    edges = list(row["e"]) if row and row["e"] is not None else []
    if len(set(edges)) != len(edges):
        raise RepeatedEdgesError(
            f"recency quintile edges repeat ({edges}); the recency score is undefined")
    return edges, (row["n"] if row else 0)


def recency_quintile_edges(rfm: DataFrame, quantiles=RECENCY_QUANTILES) -> list[float]:
    return recency_edges_and_count(rfm, quantiles)[0]


def edges_frame(spark, edges: list[float]) -> DataFrame:
    return spark.createDataFrame([(i + 1, float(e)) for i, e in enumerate(edges)],
                                 "edge_no int, edge double")


def recency_score(edges: list[float]):
    """5 minus the number of edges strictly below the recency: recent buyers score 5."""
    below = sum((F.when(F.lit(e) < F.col("recency").cast("double"), 1).otherwise(0)
                 for e in edges), F.lit(0))
    return (F.lit(len(edges) + 1) - below).cast("int")


def churn_label(days: int = CHURN_DAYS):
    return (F.col("recency") > F.lit(days)).cast("int")


def customer_features(tx: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """The 12-column feature table, one row per customer.

    ``avg_order_value`` is the mean line total (per line, not per invoice),
    exact, rounded half to even to pence. ``f_score`` and ``m_score`` are equal
    count bins of the global rank by (value, customer_id); they come from the
    distributed exact rank in ``tillroll.operators.ranking``.
    """
    # Cached, not checkpointed: recomputing it after a lost executor gives the same
    # rows, and the finished feature table is checkpointed before it is released.
    agg = customer_aggregates(tx).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return features_from_aggregates(agg, churn_days)
    finally:
        agg.unpersist()


def features_from_aggregates(agg: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Features from per-customer aggregates (last_purchase, frequency, spend_micros,
    lines, unique_products, unique_countries), however those were accumulated.

    The finished table is checkpointed before returning, so ``agg`` may be
    released afterwards and later reads do not recompute the aggregate.
    """
    rfm = rfm_from_aggregates(agg).withColumn(
        "avg_order_value", mean_micros_round_2dp(F.col("spend_micros"), F.col("lines")))
    edges, n = recency_edges_and_count(rfm)
    scored = rfm.withColumn("r_score", recency_score(edges)).join(
        frequency_and_spend_ranks(rfm, n), "customer_id")
    n_col = F.lit(n).cast("bigint")
    scored = (scored
              .withColumn("f_score", quintile_from_rank(F.col("_f_rank"), n_col, SCORE_BINS))
              .withColumn("m_score", quintile_from_rank(F.col("_m_rank"), n_col, SCORE_BINS))
              .withColumn("rfm_score", (F.col("r_score") + F.col("f_score") + F.col("m_score"))
                          .cast("int"))
              .withColumn("churned", churn_label(churn_days)))
    return materialize(scored.select(
        F.col("customer_id").cast("bigint"), F.col("recency").cast("bigint"),
        F.col("frequency").cast("bigint"), "monetary", "r_score", "f_score", "m_score",
        "rfm_score", "churned", "avg_order_value",
        F.col("unique_products").cast("bigint"), F.col("unique_countries").cast("bigint")))


def frequency_and_spend_ranks(rfm: DataFrame, n: int) -> DataFrame:
    """(customer_id, _f_rank, _m_rank) from one exact ranking pass over both measures.

    Frequency and spend are stacked as (measure, value, customer) rows and ranked
    together; frequency rows come first, so a spend rank is its position minus n.
    """
    stacked = rfm.select("customer_id", F.explode(F.array(
        F.struct(F.lit(0).alias("m"), F.col("frequency").cast("double").alias("v")),
        F.struct(F.lit(1).alias("m"), F.col("monetary").cast("double").alias("v")))
    ).alias("_s")).select("customer_id", "_s.m", "_s.v")
    ranked = global_rank(stacked, ["m", "v", "customer_id"], "_r")
    return ranked.groupBy("customer_id").agg(
        F.max(F.when(F.col("m") == 0, F.col("_r"))).alias("_f_rank"),
        F.max(F.when(F.col("m") == 1, F.col("_r") - F.lit(n))).alias("_m_rank"))


def attach_features(customers: DataFrame, other: DataFrame, key: str = "customer_id"
                    ) -> DataFrame:
    """Left equi-join of further per-customer measures (one row per key in ``other``)."""
    return customers.join(other, key, "left")


def frequency_spend_ranks(rfm: DataFrame) -> DataFrame:
    """Exact 1-based ranks by (frequency, customer_id) and by (monetary, customer_id)."""
    kept = rfm.select(*RFM_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranks = frequency_and_spend_ranks(kept, kept.count())
    finally:
        kept.unpersist()
    return ranks.select("customer_id", F.col("_f_rank").alias("frequency_rank"),
                        F.col("_m_rank").alias("monetary_rank"))


def churn_summary(features: DataFrame) -> DataFrame:
    """Churned and Active counts with their share of all customers (1 decimal)."""
    one = features.agg(F.count(F.lit(1)).alias("n"),
                       F.count_if(F.col("churned") == 1).alias("c"),
                       F.count_if(F.col("churned") == 0).alias("a"))

    def pct(col):
        return F.when(F.col("n") > 0, round_half_even(col * F.lit(100.0) / F.col("n"), 1))

    return one.select(F.inline(F.array(
        F.struct(F.lit("Churned").alias("status"), F.col("c").cast("bigint").alias("customers"),
                 pct(F.col("c")).alias("pct")),
        F.struct(F.lit("Active").alias("status"), F.col("a").cast("bigint").alias("customers"),
                 pct(F.col("a")).alias("pct")))))


def rfm_score_range(features: DataFrame) -> DataFrame:
    return features.agg(F.min("rfm_score").cast("int").alias("min_rfm_score"),
                        F.max("rfm_score").cast("int").alias("max_rfm_score"))


def approx_recency_quintile_edges(rfm: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Recency quintile edges from ``percentile_approx`` (rank error ≤ 1/accuracy)."""
    est = rfm.agg(F.percentile_approx(F.col("recency").cast("double"), RECENCY_QUANTILES,
                                      accuracy).alias("e"))
    return est.select(F.posexplode("e").alias("pos", "edge")).select(
        (F.col("pos") + 1).cast("int").alias("edge_no"), F.col("edge").cast("double"))


def approx_unique_products(tx: DataFrame, log_size: int = 12) -> DataFrame:
    """Distinct products per customer from a HyperLogLog sketch of bounded size.

    Small sketches keep the values' hashes themselves, so small counts are exact;
    with 2^12 slots larger ones have a relative standard error of about 2%.
    """
    return tx.groupBy("customer_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("stock_code", log_size)).cast("bigint")
        .alias("unique_products_est"))


def transaction_summary(tx: DataFrame) -> DataFrame:
    """Size, date range and distinct customers, products and countries of clean lines."""
    return tx.agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.lit(len(tx.columns)).cast("int").alias("columns"),
        F.to_date(F.min("invoice_date")).alias("first_day"),
        F.to_date(F.max("invoice_date")).alias("last_day"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        F.count_distinct("stock_code").cast("bigint").alias("products"),
        F.count_distinct("country").cast("bigint").alias("countries"),
    )
