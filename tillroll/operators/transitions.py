"""How customers move between segments from one monthly refresh to the next.

A refresh at the start of a month sees only the lines loaded before it. All refreshes are replayed
in one pass over the lines: each line counts from the first refresh that sees it, so a customer's
state at a refresh is a running total over monthly sums, of which there are as many as months.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.segmentation import name_rule, recency_band
from tillroll.session import materialize

#: The segment before the refresh that first sees a customer.
NEW = "New"


def _monthly_sums(tx: DataFrame) -> DataFrame:
    """(customer_id, refresh_date, last, invoices): latest sale and invoices not seen before, by the refresh that first sees them."""
    refresh = F.add_months(F.trunc("loaded_at", "month"), 1)
    loads = tx.groupBy("customer_id", "invoice", refresh.alias("refresh_date")).agg(F.max("invoice_date").alias("last"))
    first = F.row_number().over(Window.partitionBy("customer_id", "invoice").orderBy("refresh_date")) == 1
    return (loads.withColumn("first", first & F.col("invoice").isNotNull())
            .groupBy("customer_id", "refresh_date").agg(F.max("last").alias("last"), F.count_if("first").alias("invoices")))


def customer_states(tx: DataFrame) -> DataFrame:
    """(refresh_date, customer_id, recency, frequency): every customer at every monthly refresh that knows them.

    ``tx`` has clean lines with ``loaded_at``. Refreshes run from the first start of a month after the
    earliest load to the first after the latest. Recency runs up to one day after the latest
    sale that the refresh has seen, frequency counts the invoices it has seen.
    """
    sums = materialize(_monthly_sums(tx))
    end = sums.agg(F.max("refresh_date")).scalar()
    so_far = Window.partitionBy("customer_id").orderBy("refresh_date")
    # A state holds until the refresh before the one that sees something new of the customer.
    until = F.coalesce(F.add_months(F.lead("refresh_date").over(so_far), -1), end)
    held = sums.select("customer_id", F.max("last").over(so_far).alias("last"), F.sum("invoices").over(so_far).alias("frequency"),
                       F.col("refresh_date").alias("since"), until.alias("until"))
    states = held.withColumn("refresh_date", F.explode(F.sequence("since", "until", F.expr("INTERVAL 1 MONTH"))))
    anchors = states.groupBy("refresh_date").agg((F.max("last") + F.expr("INTERVAL 1 DAY")).alias("anchor"))
    recency = F.extract(F.lit("DAY"), F.col("anchor") - F.col("last")).cast("long")
    return states.join(anchors, "refresh_date").select("refresh_date", "customer_id", recency.alias("recency"), "frequency")


def segment_transitions(tx: DataFrame, cluster: Callable[[Column], Column] = recency_band) -> DataFrame:
    """Customers by refresh, segment a month earlier and segment now; who was not known then comes from ``New``.

    ``cluster`` gives a customer's cluster from the recency. Each refresh names its clusters anew, by
    their mean recency and frequency. The customers of a refresh add up to all that it knows.
    """
    known = customer_states(tx).withColumn("cluster", cluster(F.col("recency")))
    before = F.lag("cluster").over(Window.partitionBy("customer_id").orderBy("refresh_date"))
    # From here on there is a row for each refresh and two clusters, however many customers there are.
    moves = materialize(known.withColumn("before", before).groupBy("refresh_date", "before", "cluster").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("recency").alias("recency"), F.sum("frequency").alias("frequency")))
    mean = lambda column: F.sum(column) / F.sum("customers")
    names = moves.groupBy("refresh_date", "cluster").agg(name_rule(mean("recency"), mean("frequency")).alias("to_segment"))
    earlier = names.select(F.add_months("refresh_date", 1).alias("refresh_date"), F.col("cluster").alias("before"),
                           F.col("to_segment").alias("from_segment"))
    return (moves.join(names, ["refresh_date", "cluster"]).join(earlier, ["refresh_date", "before"], "left")
            .groupBy("refresh_date", F.coalesce("from_segment", F.lit(NEW)).alias("from_segment"), "to_segment")
            .agg(F.sum("customers").alias("customers")))
