"""Days whose revenue is far from what their weekday and season suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numeric import line_total_micros, micros_to_double
from tillroll.session import materialize

#: Weeks before and after a day that it is compared with, and how many times more or less is unusual.
WEEKS, FACTOR = 4, 3


def unusual_revenue_days(tx: DataFrame, weeks: int = WEEKS, factor: float = FACTOR) -> DataFrame:
    """Days with more than ``factor`` times the expected revenue or less than that part of it, each with its largest invoice.

    Expected is the median revenue of the same weekday in the ``weeks`` before and after. Days without
    sales between the first and the last count as 0; days with nothing to compare are left out. Only
    sums by invoice and day are kept, and everything but the largest invoices works on a row a day.
    """
    invoices = materialize(tx.groupBy(F.to_date("invoice_date").alias("day"), "invoice").agg(
        F.sum(line_total_micros(F.col("quantity"), F.col("price"))).alias("micros")))
    daily = invoices.groupBy("day").agg(F.sum("micros").alias("micros"), F.max(F.when(F.col("invoice").isNotNull(), F.col("micros"))).alias("most"))
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where(F.col("first").isNotNull())
    days = materialize(span.select(F.explode(F.sequence("first", "last")).alias("day")).join(daily, "day", "left").fillna(0, ["micros"]))
    # Each day tells its revenue to the same weekdays around it.
    offsets = F.array(*[F.lit(7 * w) for w in range(-weeks, weeks + 1) if w])
    told = days.select(F.explode(F.transform(offsets, lambda o: F.date_add("day", o))).alias("day"), F.col("micros").alias("other"))
    expected = told.groupBy("day").agg(F.median("other").alias("expected"))
    odd = days.join(expected, "day").where((F.col("micros") > factor * F.col("expected")) | (factor * F.col("micros") < F.col("expected")))
    top = (invoices.where(F.col("invoice").isNotNull()).join(odd.select("day", "most"), "day").where(F.col("micros") == F.col("most"))
           .groupBy("day").agg(F.min("invoice").alias("top_invoice")))
    return odd.join(top, "day", "left").select("day", micros_to_double(F.col("micros")).alias("revenue"), (F.col("expected") / 1e6).alias("expected"),
                                               "top_invoice", micros_to_double(F.col("most")).alias("top_invoice_revenue"))
