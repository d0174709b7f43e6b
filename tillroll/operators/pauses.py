"""How long customers pause between purchases, and how many of them never return."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Groups by the purchases made when a pause began: the least number and its name.
GROUPS = ((1, "1-2"), (3, "3-5"), (6, "6+"))


def return_after_silence(tx: DataFrame) -> DataFrame:
    """Survival curve of pauses, by how often the customer had bought when the pause began.

    A pause runs from one purchase time to the next in whole 24-hour periods; the last one is still
    open a day after the latest sale. ``at_risk`` pauses last at least ``days``, ``returned`` of them
    end right then, and ``silent_pct`` is the share that outlasts these days, open pauses
    counted as long as they were seen. Pauses of less than a day are left out. A customer's
    purchase times are sorted by customer; everything after is at most one row for each group and day.
    """
    times = tx.select("customer_id", "invoice_date").distinct()
    by_time = Window.partitionBy("customer_id").orderBy("invoice_date")
    end = tx.agg(F.max("invoice_date") + F.expr("INTERVAL 1 DAY")).scalar()
    number, following = F.row_number().over(by_time), F.lead("invoice_date").over(by_time)
    group = F.lit(None).cast("string")
    for least, name in GROUPS:
        group = F.when(F.col("number") >= least, name).otherwise(group)
    pauses = times.select("invoice_date", number.alias("number"), following.alias("next")).select(
        group.alias("purchases"), F.col("next").isNotNull().alias("ended"),
        F.extract(F.lit("DAY"), F.coalesce("next", end) - F.col("invoice_date")).cast("int").alias("days"))
    counts = pauses.where(F.col("days") > 0).groupBy("purchases", "days").agg(F.count(F.lit(1)).alias("pauses"), F.count_if("ended").alias("returned"))
    # Every day up to the longest pause, also those on which no pause ended.
    longest = counts.groupBy("purchases").agg(F.max("days").alias("longest"))
    days = longest.select("purchases", F.explode(F.sequence(F.lit(1), "longest")).alias("days"))
    filled = days.join(counts, ["purchases", "days"], "left").fillna(0, ["pauses", "returned"])
    onwards = Window.partitionBy("purchases").orderBy(F.col("days").desc())
    at_risk = filled.withColumn("at_risk", F.sum("pauses").over(onwards))
    so_far = Window.partitionBy("purchases").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    # The product as a sum of logarithms, until everybody has returned.
    stay = F.log((F.col("at_risk") - F.col("returned")) / F.col("at_risk"))
    all_back = F.max((F.col("at_risk") == F.col("returned")).cast("int")).over(so_far) == 1
    silent = F.when(all_back, 0.0).otherwise(100 * F.exp(F.sum(F.coalesce(stay, F.lit(0.0))).over(so_far)))
    return at_risk.select("purchases", "days", "at_risk", "returned", silent.alias("silent_pct"))
