"""Report tables over scored customers: the dashboard's KPIs, breakdowns and lists.

Every function accepts any table with the scored-customer columns it uses, so
the same code serves the real model output and hand-made tables in tests.
Lists are numbered with the distributed exact rank, so a list of every
customer never passes through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numeric import round_half_even
from tillroll.functions.text import format_percent_1dp
from tillroll.operators.profiling import histogram
from tillroll.operators.ranking import global_rank

ALL = "All"
LAPSING_SEGMENTS = ("At Risk", "Lost Customers")
BAND_ORDER = ("High", "Medium", "Low")


def overview_kpis(scored: DataFrame) -> DataFrame:
    """Customers, mean spend, churn percentage and high-risk customers."""
    return scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.avg("monetary").alias("avg_monetary"),
        (F.avg(F.col("churned").cast("double")) * F.lit(100.0)).alias("churn_pct"),
        F.count_if(F.col("churn_risk") == "High").cast("bigint").alias("high_risk"))


def segment_counts(scored: DataFrame) -> DataFrame:
    """Customers per segment name, largest first."""
    return (scored.groupBy("segment").agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
            .orderBy(F.col("customers").desc(), "segment"))


def risk_counts(scored: DataFrame) -> DataFrame:
    """Exactly three rows High, Medium, Low with their position and count (0 if none)."""
    one = scored.agg(*[F.count_if(F.col("churn_risk") == b).alias(b) for b in BAND_ORDER])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(b).alias("churn_risk"), F.lit(i + 1).cast("int").alias("position"),
                 F.col(b).cast("bigint").alias("customers"))
        for i, b in enumerate(BAND_ORDER)])))


def segment_revenue(scored: DataFrame) -> DataFrame:
    """Mean spend per segment, ascending."""
    return (scored.groupBy("segment").agg(F.avg("monetary").alias("avg_monetary"))
            .orderBy("avg_monetary", "segment"))


def segment_options(scored: DataFrame) -> DataFrame:
    """Filter choices: All at position 0, then each segment name in code-point order.

    Segment names come from the clusters, so there are at most k of them; only
    that short list reaches the driver.
    """
    names = sorted(r["segment"] for r in scored.select("segment").distinct().collect()
                   if r["segment"] is not None)
    rows = [(0, ALL)] + [(i + 1, s) for i, s in enumerate(names)]
    return scored.sparkSession.createDataFrame(rows, "position int, segment string")


def filter_segment(scored: DataFrame, segment: str = ALL) -> DataFrame:
    return scored if segment == ALL else scored.where(F.col("segment") == segment)


def filter_risk(scored: DataFrame, risk: str = "High") -> DataFrame:
    return scored if risk == ALL else scored.where(F.col("churn_risk") == risk)


def segment_kpis(scored: DataFrame) -> DataFrame:
    """Size and mean R, F and M for All and for each segment, from one rollup."""
    g = scored.rollup("segment").agg(
        F.grouping("segment").alias("_all"),
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.avg(F.col("recency").cast("double")).alias("avg_recency"),
        F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
        F.avg("monetary").alias("avg_monetary"))
    return g.select(F.when(F.col("_all") == 1, F.lit(ALL)).otherwise(F.col("segment"))
                    .alias("selection"), "customers", "avg_recency", "avg_frequency",
                    "avg_monetary")


def segment_recommendations(scored: DataFrame, actions: DataFrame,
                            lapsing=LAPSING_SEGMENTS) -> DataFrame:
    """Each playbook row with its segment's size and mean spend (mean recency if lapsing)."""
    stats = scored.groupBy("segment").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("monetary").alias("_m"),
        F.avg(F.col("recency").cast("double")).alias("_r"))
    joined = actions.join(stats, "segment", "left")
    return joined.select(
        "segment", F.col("priority").cast("int"), "headline", "action",
        F.col("offer_pct").cast("double"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("customers"),
        F.col("_m").alias("avg_monetary"),
        F.when(F.col("segment").isin(list(lapsing)), F.col("_r")).alias("avg_recency"))


def segment_customer_list(scored: DataFrame, segment: str = ALL) -> DataFrame:
    """A segment selection's customers, highest spend first, numbered by position."""
    rows = filter_segment(scored, segment).select(
        "customer_id", "segment", "recency", "frequency",
        round_half_even(F.col("monetary"), 2).alias("monetary"), "rfm_score", "churn_risk",
        "churn_probability")
    ranked = global_rank(rows, [F.col("monetary").desc(), F.col("customer_id")], "position")
    return ranked.select("position", "customer_id", "segment", "recency", "frequency",
                         "monetary", "rfm_score", "churn_risk", "churn_probability")


def risk_kpis(scored: DataFrame) -> DataFrame:
    """Count and share of each band (shares of all customers) and mean probability."""
    n = F.count(F.lit(1))
    cols = []
    for b in BAND_ORDER:
        c = F.count_if(F.col("churn_risk") == b)
        cols += [c.cast("bigint").alias(f"{b.lower()}_count"),
                 F.try_divide(c.cast("double") * F.lit(100.0), n).alias(f"{b.lower()}_pct")]
    return scored.agg(*cols, F.avg("churn_probability").alias("mean_probability"))


def probability_histogram(scored: DataFrame, bins: int = 40) -> DataFrame:
    """Churn probability in ``bins`` equal bins over [0, 1]; the last holds 1."""
    h = histogram(scored, ["churn_probability"], bins=bins, fixed_range=(0.0, 1.0),
                  exact_digits=3)
    return h.select("bin", "bin_lo", "bin_hi", "customers")


def risk_by_segment(scored: DataFrame) -> DataFrame:
    """Customers per (segment, band) pair that occurs; no band left out."""
    return (scored.where(F.col("churn_risk").isNotNull())
            .groupBy("segment", "churn_risk")
            .agg(F.count(F.lit(1)).cast("bigint").alias("customers")))


def risk_customer_list(scored: DataFrame, risk: str = "High") -> DataFrame:
    """A band's customers, riskiest first by the number, probability shown as a percent."""
    rows = filter_risk(scored, risk).select(
        "customer_id", "segment", "recency", "frequency",
        round_half_even(F.col("monetary"), 2).alias("monetary"),
        format_percent_1dp(F.col("churn_probability")).alias("churn_probability_pct"),
        "churn_risk", "churn_probability")
    ranked = global_rank(rows, [F.col("churn_probability").desc(), F.col("customer_id")],
                         "position")
    return ranked.select("position", "customer_id", "segment", "recency", "frequency",
                         "monetary", "churn_probability_pct", "churn_risk")


def retention_targets(scored: DataFrame, actions: DataFrame, segments=LAPSING_SEGMENTS,
                      band: str = "High") -> DataFrame:
    """High-risk customers of the lapsing segments with their segment's action.

    Highest spend first. The playbook join is an ordinary equi-join; adaptive
    execution broadcasts the playbook while it stays small.
    """
    chosen = scored.where(F.col("segment").isin(list(segments)) & (F.col("churn_risk") == band))
    rows = chosen.select(
        "customer_id", "segment", "recency", "frequency",
        round_half_even(F.col("monetary"), 2).alias("monetary"), "churn_probability")
    with_action = rows.join(actions.select("segment", "headline", "action", "offer_pct"),
                            "segment", "left")
    ranked = global_rank(with_action, [F.col("monetary").desc(), F.col("customer_id")],
                         "position")
    return ranked.select("position", "customer_id", "segment", "recency", "frequency",
                         "monetary", "churn_probability", "headline", "action",
                         F.col("offer_pct").cast("double"))


# Columns of the download files with their headings, in file order.
SEGMENT_EXPORT_HEADINGS = {
    "customer_id": "Customer ID", "segment": "Segment", "recency": "Recency (days)", "frequency": "Orders",
    "monetary": "Total Spend (£)", "rfm_score": "RFM Score", "churn_risk": "Churn Risk", "churn_probability": "Churn Probability"}
RISK_EXPORT_HEADINGS = {
    "customer_id": "Customer ID", "segment": "Segment", "recency": "Recency", "frequency": "Frequency", "monetary": "Monetary",
    "churn_probability": "ChurnProbability", "churn_risk": "ChurnRisk"}
RISK_EXPORT_NAME = "churn_risk_customers.csv"


def segment_export_name(segment: Column) -> Column:
    """File name of a segment's list."""
    return F.concat(F.lit("segment_"), F.replace(F.lower(segment), F.lit(" "), F.lit("_")), F.lit(".csv"))


def customer_lists(scored: DataFrame, risk: str = "High") -> DataFrame:
    """(file_name, position, ...): the rows of all download files: every customer, each segment, and the band ``risk``.

    ``position`` counts from the highest spend in a segment list; equal spends go by customer id. One
    ranking serves all of these lists. The risk list has neither position nor score.
    """
    columns = [c for c in SEGMENT_EXPORT_HEADINGS if c != "monetary"]
    rows = scored.select(*columns, round_half_even(F.col("monetary"), 2).alias("monetary"))
    names = F.array_compact(F.array(segment_export_name(F.lit(ALL)), segment_export_name(F.col("segment"))))
    ranked = global_rank(rows.withColumn("file_name", F.explode(names)), ["file_name", F.col("monetary").desc(), "customer_id"], "rank")
    # One row for each list: it starts after the lists before it.
    starts = ranked.groupBy("file_name").agg((F.min("rank") - 1).alias("start"))
    segments = ranked.join(F.broadcast(starts), "file_name").withColumn("position", F.col("rank") - F.col("start"))
    risky = filter_risk(rows, risk).withColumns({
        "file_name": F.lit(RISK_EXPORT_NAME), "position": F.lit(None).cast("long"), "rfm_score": F.lit(None).cast("int")})
    order = ["file_name", "customer_id", "position", *[c for c in SEGMENT_EXPORT_HEADINGS if c != "customer_id"]]
    return segments.select(*order).unionByName(risky.select(*order))
