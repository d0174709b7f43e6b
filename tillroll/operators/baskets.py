"""Product recommendations from what is bought together.

Two products are alike when they share many invoices for how often each is sold. Both steps, counting
shared invoices and adding up likeness, meet every product with every other one. They run by blocks of
products: a task holds the counts of one pair of blocks, or the scores of one block, and passes on only
the totals or each customer's best products. What is shuffled so grows with the lines, not with their pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

#: Products in a block, on average.
BLOCK = 1024
#: Lines whose pairs are counted together, and customers whose scores are, on average.
LINES, CUSTOMERS = 8_000_000, 30_000
#: Pairs of products that are laid out in memory at once.
PAIRS = 4_000_000


def product_lines(tx: DataFrame) -> DataFrame:
    """Lines of products, with ``product``: the stock code in upper case. Codes that start with a letter are services."""
    return tx.where(F.col("stock_code").rlike("^[0-9]")).withColumn("product", F.upper("stock_code"))


def _dealt(key: str, groups: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(groups)).cast("int")


def _numbered(names: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Each name's place among the different names in code point order, and these names."""
    coded = names.combine_chunks().dictionary_encode()
    coded = coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded
    order = pa.compute.sort_indices(coded.dictionary).to_numpy()
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    return place[coded.indices.to_numpy()], coded.dictionary.take(pa.array(order))


def _spans(lists: pa.ChunkedArray) -> tuple[pa.ChunkedArray, np.ndarray]:
    """The values of all lists in a row, and where each list starts and the last one ends."""
    sizes = pa.compute.list_value_length(lists).to_numpy()
    return pa.compute.list_flatten(lists), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def _count_pairs(invoices: pa.Table) -> pa.Table:
    """How many of the invoices hold each product of one block together with each of the other."""
    values, starts = _spans(invoices["low_items"])
    low, low_names = _numbered(values)
    values, other_starts = _spans(invoices["high_items"])
    high, high_names = _numbered(values)
    partners = np.repeat(np.diff(other_starts), np.diff(starts))
    first_partner = np.repeat(other_starts[:-1], np.diff(starts))
    ends = np.cumsum(partners)
    shared = np.zeros(len(low_names) * len(high_names), dtype=np.int64)
    at = 0
    while at < len(low):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + PAIRS, side="right")))
        n = partners[at:to]
        second = np.arange(n.sum()) + np.repeat(first_partner[at:to] - (ends[at:to] - n - done), n)
        shared += np.bincount(np.repeat(low[at:to], n) * len(high_names) + high[second], minlength=len(shared))
        at = to
    found = np.flatnonzero(shared)
    return pa.table({"product": low_names.take(pa.array(found // len(high_names))), "other": high_names.take(pa.array(found % len(high_names))),
                     "shared": shared[found]})


def _shared_invoices(baskets: DataFrame, block: int) -> DataFrame:
    """(product, other, shared): invoices that hold both, for each two products in code order that have any."""
    size = baskets.agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("product").alias("products")).first()
    blocks, parts = max(1, math.ceil(size["products"] / block)), max(1, math.ceil(size["lines"] / LINES))
    held = (baskets.select("invoice", "product", _dealt("product", blocks).alias("block")).repartition("invoice")
            .groupBy("invoice", "block").agg(F.collect_set("product").alias("items"))
            .groupBy("invoice").agg(F.collect_list(F.struct("block", "items")).alias("held")))
    low = held.select(_dealt("invoice", parts).alias("part"), "held", F.explode("held").alias("low"))
    pairs = low.select("part", "low", F.explode(F.filter("held", lambda b: b["block"] >= F.col("low.block"))).alias("high"))
    counted = (pairs.select("part", F.col("low.block").alias("low"), F.col("high.block").alias("high"),
                            F.col("low.items").alias("low_items"), F.col("high.items").alias("high_items"))
               .groupBy("part", "low", "high").applyInArrow(_count_pairs, "product string, other string, shared long"))
    # Within a block each pair comes both ways round, and each product with itself.
    once = counted.select(F.least("product", "other").alias("product"), F.greatest("product", "other").alias("other"), "shared",
                          (_dealt("product", blocks) == _dealt("other", blocks)).alias("within"), (F.col("product") < F.col("other")).alias("ordered"))
    return once.where(~F.col("within") | F.col("ordered")).groupBy("product", "other").agg(F.sum("shared").alias("shared"))


def product_similarity(tx: DataFrame, block: int = BLOCK) -> DataFrame:
    """(product, other, similarity), both ways round: shared invoices over the root of the product of their invoice counts.

    The table has at most one row for each two products, however many lines there are.
    """
    return _similarity(materialize(product_lines(tx.where(F.col("invoice").isNotNull())).select("invoice", "product").distinct()), block)


def _similarity(baskets: DataFrame, block: int) -> DataFrame:
    sold = baskets.groupBy("product").agg(F.count_distinct("invoice").alias("sold"))
    shared = _shared_invoices(baskets, block)
    scored = (shared.join(sold, "product").join(sold.select(F.col("product").alias("other"), F.col("sold").alias("other_sold")), "other")
              .withColumn("similarity", F.col("shared") / F.sqrt(F.col("sold").cast("double") * F.col("other_sold"))))
    return scored.select(F.inline(F.array(F.struct("product", "other", "similarity"),
                                          F.struct(F.col("other").alias("product"), F.col("product").alias("other"), "similarity"))))


def _best_of_block(products: int):
    """A function (customers with what they bought, likenesses to a block's products) → each customer's best products of the block."""
    def best(customers: pa.Table, similar: pa.Table) -> pa.Table:
        if not customers.num_rows or not similar.num_rows:
            return pa.table({"customer_id": pa.array([], "int64"), "product": pa.array([], "string"), "score": pa.array([], "float64")})
        product, names = _numbered(similar["product"])
        other, offered = _numbered(similar["other"])
        order = np.lexsort((other, product))
        other, likeness = other[order], similar["similarity"].to_numpy()[order]
        rows = np.searchsorted(product[order], np.arange(len(names) + 1))
        values, starts = _spans(customers["products"])
        values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values

        def places(known: pa.Array) -> np.ndarray:
            return pa.compute.fill_null(pa.compute.index_in(values, value_set=known), -1).to_numpy()

        bought, own = places(names), places(offered)
        found, scores, counts = [], [], []
        for a, b in zip(starts, starts[1:]):
            spans = [slice(rows[p], rows[p + 1]) for p in np.sort(bought[a:b]) if p >= 0]
            if not spans:
                counts.append(0)
                continue
            score = np.bincount(np.concatenate([other[s] for s in spans]), np.concatenate([likeness[s] for s in spans]), len(offered))
            score = np.rint(score * 1e6) / 1e6
            score[own[a:b][own[a:b] >= 0]] = 0
            top = np.argsort(-score, kind="stable")[:products]
            top = top[score[top] > 0]
            found.append(top)
            scores.append(score[top])
            counts.append(len(top))
        found, scores = (np.concatenate([np.empty(0, t), *parts]) for t, parts in ((np.int64, found), (float, scores)))
        return pa.table({"customer_id": np.repeat(customers["customer_id"].to_numpy(), counts), "product": offered.take(pa.array(found)), "score": scores})

    return best


def recommend_products(tx: DataFrame, customers: DataFrame, products: int = 5, block: int = BLOCK) -> DataFrame:
    """The ``products`` best products for each of the ``customers`` that they have never bought.

    A product's score is its summed similarity to everything the customer has bought, rounded half
    to even to 6 decimals; equal scores go by product code. Products without a score above 0 are
    left out, so some customers get fewer, or none. Lines without an invoice number count neither
    as purchases nor for the similarity.
    """
    purchases = materialize(product_lines(tx.where(F.col("invoice").isNotNull())).select("customer_id", "invoice", "product").distinct())
    similar = materialize(_similarity(purchases, block))
    bought = materialize(purchases.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
                         .groupBy(F.col("customer_id").cast("long").alias("customer_id")).agg(F.collect_set("product").alias("products")))
    parts = max(1, math.ceil(bought.count() / CUSTOMERS))
    blocks = max(1, math.ceil(similar.select("other").distinct().count() / block))
    # Every customer meets every block of products once.
    asked = bought.select("customer_id", "products", _dealt("customer_id", parts).alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    offers = similar.select("product", "other", "similarity", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), _dealt("other", blocks).alias("block"))
    scored = (asked.groupBy("part", "block").cogroup(offers.groupBy("part", "block"))
              .applyInArrow(_best_of_block(products), "customer_id long, product string, score double"))
    best = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "product")
    return (scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= products)
            .select("customer_id", "position", "product", "score"))
