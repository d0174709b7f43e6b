"""Who keeps buying, and from where: retention by first month, and buyers by country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numeric import line_total_micros, micros_to_double
from tillroll.session import materialize


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Share of each first-purchase month's customers who buy in each later month.

    Every cohort has a row for each month up to the latest sale, also for months in
    which none of it bought. A customer's set of months is bounded by the months of
    trading, so one shuffle by customer is enough.
    """
    month = F.trunc("invoice_date", "month")
    customers = tx.groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    # At most one row for each pair of months, kept because three branches read it.
    active = materialize(customers.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
                         .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active")))
    number = F.months_between("month", "cohort_month").cast("int")
    latest = active.agg(F.max("month")).scalar()
    grid = active.where("month = cohort_month").select(
        "cohort_month", F.col("active").alias("cohort_customers"),
        F.explode(F.sequence(F.lit(0), F.months_between(latest, "cohort_month").cast("int"))).alias("month_no"))
    found = grid.join(active.select("cohort_month", number.alias("month_no"), "active"), ["cohort_month", "month_no"], "left")
    buyers = F.coalesce("active", F.lit(0)).cast("bigint")
    return found.select("cohort_month", "month_no", "cohort_customers", buyers.alias("active_customers"),
                        (F.lit(100.0) * buyers / F.col("cohort_customers")).alias("retention_pct"))


def customer_country_mix(tx: DataFrame) -> DataFrame:
    """Customers and revenue by country, and the share of buyers who trade in two or more countries.

    Lines are summed by customer and country first, so the wholesale account is one
    row for each of its countries before anything is gathered.
    """
    spend = tx.groupBy("customer_id", "country").agg(F.sum(line_total_micros(F.col("quantity"), F.col("price"))).alias("micros"))
    buyers = spend.groupBy("customer_id").agg((F.count("country") > 1).alias("several"),
                                              F.collect_list(F.struct("country", "micros")).alias("parts"))
    each = buyers.select("several", F.inline("parts"))
    sums = each.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("micros").alias("micros"), F.count_if("several").alias("several"),
        F.sum(F.when(F.col("several"), F.col("micros")).otherwise(0)).alias("several_micros"))
    return sums.select("country", "customers", micros_to_double(F.col("micros")).alias("revenue"),
                       (F.lit(100.0) * F.col("several") / F.col("customers")).alias("multi_country_customers_pct"),
                       (F.lit(100.0) * F.col("several_micros") / F.col("micros")).alias("multi_country_revenue_pct"))
