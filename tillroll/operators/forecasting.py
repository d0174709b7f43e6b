"""Forecasts of customer behaviour: what was known at a date, and what followed.

A snapshot describes each customer at a date by the lines up to it, and adds what happened in the
period after it. A model learns from a snapshot one period back, whose outcome is known by then,
so no line after the date can influence a forecast made for it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numeric import line_total_micros, micros_round_2dp

#: Days of the period that is forecast.
PERIOD_DAYS = 91
#: What a model knows of a customer.
KNOWN = ["recency", "frequency", "monetary", "tenure", "recent_orders", "recent_spend", "order_gap", "gaps_silent", "products"]


def _days(interval: Column) -> Column:
    """An interval as a fractional number of days."""
    return F.extract(F.lit("DAY"), interval) + F.extract(F.lit("HOUR"), interval) / 24


def customer_snapshots(tx: DataFrame, dates: Sequence[datetime], period: int = PERIOD_DAYS) -> DataFrame:
    """(as_of, customer_id, ...): customers with a line at or before each date, as they were then.

    ``recency``, ``frequency`` and ``monetary`` are measured as in the feature table, with ``as_of`` for
    the anchor. ``next_orders`` and ``next_spend`` cover the period after the date, as far as the lines
    reach. Every other column comes from lines up to the date. The lines are read once, as sums by
    customer, invoice and time.
    """
    orders = tx.groupBy("customer_id", "invoice", "invoice_date").agg(
        F.sum(line_total_micros(F.col("quantity"), F.col("price"))).alias("micros"), F.count_distinct("stock_code").alias("products"))
    length = F.expr(f"INTERVAL {period} DAYS")
    at = F.explode(F.array(*[F.lit(str(d)).cast("timestamp_ntz") for d in dates]))
    placed = orders.withColumn("as_of", at).where(F.col("invoice_date") <= F.col("as_of") + length)
    past, recent = F.col("invoice_date") <= F.col("as_of"), F.col("invoice_date") > F.col("as_of") - length
    # One row for each invoice first, so that an invoice of several times counts once.
    invoices = placed.groupBy("as_of", "customer_id", "invoice").agg(
        F.max(F.when(past, F.col("invoice_date"))).alias("last"), F.min(F.when(past, F.col("invoice_date"))).alias("first"),
        F.sum(F.when(past, F.col("micros"))).alias("micros"), F.sum(F.when(past & recent, F.col("micros"))).alias("recent_micros"),
        F.sum(F.when(~past, F.col("micros"))).alias("next_micros"), F.sum(F.when(past, F.col("products"))).alias("products"),
        F.max(past & recent).alias("is_recent"), F.max(~past).alias("is_next"))
    numbered = F.col("invoice").isNotNull()
    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    known = invoices.groupBy("as_of", "customer_id").agg(
        F.max("last").alias("last"), F.min("first").alias("first"), F.count_if(numbered & F.col("last").isNotNull()).alias("frequency"),
        total("micros").alias("micros"), total("recent_micros").alias("recent_micros"), F.count_if(numbered & F.col("is_recent")).alias("recent_orders"),
        F.max("products").alias("products"), F.count_if(numbered & F.col("is_next")).alias("next_orders"),
        F.max("is_next").alias("returned"), total("next_micros").alias("next_micros")).where(F.col("last").isNotNull())
    silent = F.col("as_of") - F.col("last")
    gap = _days(F.col("last") - F.col("first")) / F.greatest(F.col("frequency") - 1, F.lit(1))
    return known.select(
        "as_of", "customer_id", F.extract(F.lit("DAY"), silent).cast("long").alias("recency"), "frequency",
        micros_round_2dp(F.col("micros")).alias("monetary"), _days(F.col("as_of") - F.col("first")).alias("tenure"), "recent_orders",
        micros_round_2dp(F.col("recent_micros")).alias("recent_spend"), gap.alias("order_gap"),
        (_days(silent) / F.greatest(gap, F.lit(1.0))).alias("gaps_silent"), "products", "returned", "next_orders",
        micros_round_2dp(F.col("next_micros")).alias("next_spend"))


def active_customers(snapshots: DataFrame, period: int = PERIOD_DAYS) -> DataFrame:
    """Customers whose latest line is less than a period old, with ``lapsed`` = 1 if no line follows within the next one."""
    return snapshots.where(F.col("recency") < period).withColumn("lapsed", (~F.col("returned")).cast("int"))
