"""What customers saved against the going price of their products at the time.

A product's prices are counted by day first. The counts grow with products, days and prices, not with
lines, so the rolling month is worked out on a table that stays small however many lines there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import micros_round_2dp, to_micros
from tillroll.operators.baskets import product_lines
from tillroll.session import materialize

#: Days of prices that make the going price, the day itself included.
PRICE_DAYS = 30


def going_prices(counts: DataFrame, days: int = PRICE_DAYS) -> DataFrame:
    """(product, day, going): the smallest price such that half of the lines of the last ``days`` cost no more, for each day with lines.

    ``counts`` has the lines of each product, day and price (``lines``).
    """
    sold = counts.select("product", "day").distinct()
    # A price counts on its own day and the days after it, as far as the product is sold then.
    spread = counts.select("product", F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "price", "lines")
    month = spread.groupBy("product", "day", "price").agg(F.sum("lines").alias("lines")).join(sold, ["product", "day"], "left_semi")
    whole = Window.partitionBy("product", "day")
    up_to = F.sum("lines").over(whole.orderBy("price"))
    return (month.select("product", "day", "price", up_to.alias("up_to"), F.sum("lines").over(whole).alias("all"))
            .where(2 * F.col("up_to") >= F.col("all")).groupBy("product", "day").agg(F.min("price").alias("going")))


def customer_discounts(tx: DataFrame, days: int = PRICE_DAYS) -> DataFrame:
    """Spend at going prices, the discount against it, and the discount in per cent, for each customer.

    Only lines below the going price count as a discount; dearer ones offset nothing. Money is summed
    in whole millionths of a pound.
    """
    lines = product_lines(tx).groupBy("customer_id", "product", F.to_date("invoice_date").alias("day"), to_micros(F.col("price")).alias("price")).agg(
        F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("lines"))
    lines = materialize(lines)
    going = going_prices(lines.groupBy("product", "day", "price").agg(F.sum("lines").alias("lines")), days)
    full, saved = F.col("quantity") * F.col("going"), F.col("quantity") * F.greatest(F.col("going") - F.col("price"), F.lit(0))
    sums = lines.join(going, ["product", "day"]).groupBy("customer_id").agg(F.sum(full).alias("full"), F.sum(saved).alias("saved"))
    return sums.select("customer_id", micros_round_2dp(F.col("full")).alias("full_spend"), micros_round_2dp(F.col("saved")).alias("discount"),
                       (100 * F.col("saved").cast("double") / F.col("full")).alias("discount_pct"))
