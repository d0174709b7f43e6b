"""Spend by customer, net of the purchases that were cancelled later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numeric import line_total_micros, micros_round_2dp
from tillroll.operators.cleaning import parse_lines
from tillroll.session import materialize


def net_customer_spend(raw: DataFrame, clean: DataFrame, returns: DataFrame) -> DataFrame:
    """Gross spend, refunds and their difference for each customer of the clean lines.

    ``returns`` links a cancellation to the invoice it reverses; the link entered last
    counts. Its refund goes to the buyer of that invoice, whatever buyer the
    cancellation names. Without clean lines of the invoice there is no refund.
    """
    micros = F.sum(line_total_micros(F.col("quantity"), F.col("price"))).alias("micros")
    bought = materialize(clean.groupBy("customer_id", "invoice").agg(micros))
    links = (returns.groupBy("cancellation").agg(F.max_by("original_invoice", "return_id").alias("original"))
             .where(F.col("original").isNotNull()))
    negative = (F.col("quantity") < 0) & (F.col("price") > 0) & ~F.isnan("price")
    refunds = (parse_lines(raw.where(negative)).distinct().groupBy(F.col("invoice").alias("cancellation")).agg(micros)
               .join(links, "cancellation"))
    buyers = bought.groupBy(F.col("invoice").alias("original")).agg(F.min("customer_id").alias("customer_id"))
    refunded = (refunds.join(buyers, "original").groupBy("customer_id")
                .agg((-F.sum("micros")).alias("back"), F.count(F.lit(1)).alias("cancellations")))
    gross = bought.groupBy("customer_id").agg(F.sum("micros").alias("gross"))
    back = F.coalesce("back", F.lit(0))
    return gross.join(refunded, "customer_id", "left").select(
        "customer_id", micros_round_2dp(F.col("gross")).alias("gross_spend"), micros_round_2dp(back).alias("refunded"),
        micros_round_2dp(F.col("gross") - back).alias("net_spend"), F.coalesce("cancellations", F.lit(0)).alias("cancellations"))
