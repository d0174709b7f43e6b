"""Cleaning raw invoice lines into typed, filtered, de-duplicated clean lines.

Rules, in order; a line counts against the first rule it fails:

1. ``cancellation`` - the invoice starts with upper-case ``C`` (a null invoice passes);
2. ``no_customer`` - the buyer number is missing, empty or not a number;
3. ``not_positive`` - quantity or price is null, NaN or not above zero;
4. ``duplicate`` - equal in every parsed column to another line that passed 1-3.

Text is passed through untouched. Lines that differ only in ``loaded_at`` are
different deliveries and both stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import parse_customer_id, parse_invoice_date

CANCELLATION_PREFIX = "C"

RULES = ["cancellation", "no_customer", "not_positive", "duplicate"]

PARSED_COLUMNS = ["invoice", "stock_code", "description", "quantity", "invoice_date",
                  "price", "customer_id", "country", "loaded_at"]
CLEAN_COLUMNS = PARSED_COLUMNS + ["total_price"]


def parse_lines(raw: DataFrame) -> DataFrame:
    """Type the raw text columns: sale time to timestamp_ntz, buyer number to long."""
    cols = []
    for name in raw.columns:
        if name == "invoice_date" and dict(raw.dtypes)[name] == "string":
            cols.append(parse_invoice_date(F.col(name)).alias(name))
        elif name == "customer_id" and dict(raw.dtypes)[name] != "bigint":
            cols.append(parse_customer_id(F.col(name).cast("string")).alias(name))
        else:
            cols.append(F.col(name))
    return raw.select(*cols)


def is_cancellation(prefix: str = CANCELLATION_PREFIX) -> Column:
    return F.coalesce(F.col("invoice").startswith(prefix), F.lit(False))


def has_customer() -> Column:
    return F.col("customer_id").isNotNull()


def is_positive() -> Column:
    """Quantity and price above zero; null and NaN are not."""
    return F.coalesce(
        (F.col("quantity") > 0) & (F.col("price") > 0) & ~F.isnan(F.col("price")),
        F.lit(False))


def rule_failed(prefix: str = CANCELLATION_PREFIX) -> Column:
    """1-3 for the first of the row-level rules a parsed line fails, 0 if none."""
    return (
        F.when(is_cancellation(prefix), F.lit(1))
        .when(~has_customer(), F.lit(2))
        .when(~is_positive(), F.lit(3))
        .otherwise(F.lit(0))
    )


# The filters below state the rules in forms the Parquet reader can apply
# (a null comparison drops the row in a WHERE, as the rules require), so row
# groups that cannot pass are skipped at the scan.

def drop_cancellations(df: DataFrame, prefix: str = CANCELLATION_PREFIX) -> DataFrame:
    return df.where(F.col("invoice").isNull() | ~F.col("invoice").startswith(prefix))


def drop_missing_customer(df: DataFrame) -> DataFrame:
    return df.where(has_customer())


def drop_non_positive(df: DataFrame) -> DataFrame:
    return df.where((F.col("quantity") > 0) & (F.col("price") > 0) & ~F.isnan(F.col("price")))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Exact de-duplication on every column, null equal to null."""
    return df.dropDuplicates()


def add_total_price(df: DataFrame) -> DataFrame:
    """Line total quantity × price, unrounded."""
    return df.withColumn("total_price", F.col("quantity") * F.col("price"))


def clean_transactions(raw: DataFrame, prefix: str = CANCELLATION_PREFIX) -> DataFrame:
    """The whole cleaning stage: parse, filter, de-duplicate, add line totals.

    Filters are fused into one projection before the single shuffle that
    de-duplicates; nothing is sorted here (sort at the sink if needed). That shuffle
    keeps the lines of a customer's invoice together, so that counts by customer, which
    often follow, send on one row for an invoice and not one for each of its lines.
    """
    parsed = parse_lines(raw)
    kept = drop_non_positive(drop_missing_customer(drop_cancellations(parsed, prefix)))
    return add_total_price(drop_duplicate_rows(kept.repartition("customer_id", "invoice")))


def cleaning_audit(raw: DataFrame, prefix: str = CANCELLATION_PREFIX) -> DataFrame:
    """Rows each rule removes, in rule order, and the rows left after each.

    One pass and one shuffle: lines that fail a row-level rule collapse to one
    group per rule during the map-side partial aggregation, so only passing
    lines travel, grouped by all their columns to count the duplicates.
    """
    parsed = parse_lines(raw)
    cols = parsed.columns
    reason = rule_failed(prefix)
    keyed = parsed.select(
        reason.alias("_rule"),
        *[F.when(reason == 0, F.col(c)).alias(c) for c in cols])
    groups = keyed.groupBy("_rule", *cols).agg(F.count(F.lit(1)).alias("_n"))
    totals = groups.agg(
        F.sum("_n").alias("total"),
        F.sum(F.when(F.col("_rule") == 1, F.col("_n")).otherwise(0)).alias("r1"),
        F.sum(F.when(F.col("_rule") == 2, F.col("_n")).otherwise(0)).alias("r2"),
        F.sum(F.when(F.col("_rule") == 3, F.col("_n")).otherwise(0)).alias("r3"),
        F.sum(F.when(F.col("_rule") == 0, F.col("_n") - 1).otherwise(0)).alias("r4"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
               for c in ["total", "r1", "r2", "r3", "r4"]])
    steps = []
    removed_so_far = F.lit(0).cast("bigint")
    for i, name in enumerate(RULES, start=1):
        removed = F.col(f"r{i}")
        removed_so_far = removed_so_far + removed
        steps.append(F.struct(
            F.lit(i).cast("int").alias("step_no"),
            F.lit(name).alias("step"),
            removed.alias("removed"),
            (F.col("total") - removed_so_far).alias("remaining")))
    return totals.select(F.inline(F.array(*steps)))
