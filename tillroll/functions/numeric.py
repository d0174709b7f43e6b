"""Exact money arithmetic and half-to-even rounding as Spark column expressions.

Money is summed in whole micro-pounds (price × 10^6 as a long), so a sum is exact
and does not depend on the order in which partitions are combined. Prices carry
at most six decimals. Long overflow raises an error under ANSI mode instead of
silently wrapping; at £9 trillion per group that is far beyond any real account.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_UNIT = 1_000_000


def is_missing(col: Column, is_double: bool) -> Column:
    """Null, or NaN for a floating point column."""
    return col.isNull() | F.isnan(col) if is_double else col.isNull()


def round_half_even(col: Column, digits: int) -> Column:
    """Scale, round half to even, scale back; the way pandas and NumPy round doubles."""
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def to_micros(price: Column) -> Column:
    """A double amount as whole micro-units (exact for up to six decimals)."""
    return F.rint(price * F.lit(float(MICROS_PER_UNIT))).cast("bigint")


def line_total_micros(quantity: Column, price: Column) -> Column:
    """quantity × price in micro-units, exact."""
    return quantity.cast("bigint") * to_micros(price)


def micros_to_double(micros: Column) -> Column:
    """An exact micro-unit amount as the nearest double."""
    return micros.cast("double") / F.lit(float(MICROS_PER_UNIT))


def div_round_half_even(num: Column, den: Column) -> Column:
    """Integer num / den rounded half to even, exactly; den must be positive."""
    rem = F.pmod(num, den)
    quot = (num - rem).cast("bigint") / den
    quot = quot.cast("bigint")
    twice = rem * F.lit(2)
    return (
        F.when(twice > den, quot + F.lit(1))
        .when(twice == den, quot + F.pmod(quot, F.lit(2)))
        .otherwise(quot)
    )


def micros_round_2dp(micros: Column) -> Column:
    """An exact micro-unit amount rounded half to even to pence, as a double."""
    return div_round_half_even(micros, F.lit(MICROS_PER_UNIT // 100)).cast("double") / F.lit(100.0)


def mean_micros_round_2dp(micros_sum: Column, count: Column) -> Column:
    """The exact mean of micro-unit amounts, rounded half to even to pence."""
    den = count.cast("bigint") * F.lit(MICROS_PER_UNIT // 100)
    return div_round_half_even(micros_sum, den).cast("double") / F.lit(100.0)


def quintile_from_rank(rank: Column, n: Column, q: int = 5) -> Column:
    """Score 1..q of the r-th of n ordered rows: max(1, ceil(q (r - 1) / (n - 1))).

    Equal-count bins over ranks, computed in integers; a single row scores 1.
    """
    num = F.lit(q) * (rank - F.lit(1))
    den = n - F.lit(1)
    ceil_div = F.when(den > 0, F.floor((num + den - F.lit(1)) / den)).otherwise(F.lit(0))
    return F.greatest(F.lit(1), ceil_div.cast("int")).cast("int")
