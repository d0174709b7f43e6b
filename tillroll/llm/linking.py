"""Links between similar items, without ever listing all pairs of a bucket as rows.

Hash buckets propose which items may be alike. Listing every pair of a bucket
would grow with the square of its size, so the buckets only join items into
clusters, along one edge per item and bucket. Each cluster is then compared
inside tasks, in square blocks of bounded size: a cluster of a thousand blocks is
spread over the whole machine park, and only a count and one edge per item leave
a task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import stored
from tillroll.session import shuffle_partitions

#: Items on one side of a block.
BLOCK = 512

#: Takes the payloads of two lists of items, returns the boolean matrix of their links.
Matcher = Callable[[list, list], np.ndarray]


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each node of ``edges`` (a, b) reaches.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which
    need about log(nodes) turns and never add edges. Nodes without an edge to
    another node are absent.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .where("high > low").distinct(), "edges")
    before = _fingerprint(edges)
    while True:
        around = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            edges.select("low", "high"))
        least = around.groupBy("node").agg(F.min("other").alias("least"))
        large = (around.join(least, "node").where("other > node")
                 .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
                 .distinct())
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (large.join(least, "high").where("low > least")
                 .select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .union(least).distinct())
        edges = stored(small, "edges")
        after = _fingerprint(edges)
        if after == before:
            return (edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
                    .union(edges.select("low", "low").distinct()))
        before = after


def candidate_clusters(buckets: DataFrame) -> DataFrame:
    """(node, cluster) of the nodes that share a bucket with another, from (node, bucket) rows."""
    first = (buckets.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last"))
             .where("first < last").select("bucket", "first"))
    edges = buckets.join(first, "bucket").select(F.col("node").alias("a"), F.col("first").alias("b"))
    return connected_components(edges).withColumnRenamed("component", "cluster")


def _roots(links: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The smallest key that each item reaches through the boolean link matrix."""
    roots = keys.copy()
    while True:
        best = np.array([roots[row].min() if row.any() else own for row, own in zip(links, roots, strict=True)])
        best = np.minimum(best, roots)
        if (best == roots).all():
            return roots
        roots = best


def links_in_clusters(members: DataFrame, matcher: Matcher, block: int = BLOCK) -> DataFrame:
    """Compare all members of each cluster: (node, n_links, root), several rows a node.

    ``members`` has node, cluster, copies (how many rows the node stands for) and
    payload, what ``matcher`` compares. Repeated rows of a node count once. Sum
    n_links by node; the (node, root) rows connect every linked pair.
    """
    spread = members.join(
        members.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")), "cluster")
    spread = (spread.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                      "own", "node", "copies", "payload"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node").sort_values("node")
        left, right = rows[rows.own == rows.i.iat[0]], rows[rows.own == rows.j.iat[0]]
        same = rows.i.iat[0] == rows.j.iat[0]
        found = np.zeros((len(rows), len(rows)), bool)
        if len(left) and len(right):
            links = matcher(list(left.payload), list(right.payload))
            at = {node: k for k, node in enumerate(rows.node)}
            a, b = [at[x] for x in left.node], [at[x] for x in right.node]
            found[np.ix_(a, b)] |= links
            found[np.ix_(b, a)] |= links.T
            if same:
                np.fill_diagonal(found, False)
        keys = rows.node.to_numpy()
        return pd.DataFrame({"node": keys, "n_links": found @ rows.copies.to_numpy(), "root": _roots(found, keys)})

    # Dealt out by block: the join has left all blocks of a cluster in one place.
    dealt = spread.repartition(shuffle_partitions(members.sparkSession), "cluster", "i", "j")
    return dealt.groupBy("cluster", "i", "j").applyInPandas(compare, "node long, n_links long, root long")


def label_rows(rows: DataFrame, links: DataFrame, id_column: str) -> DataFrame:
    """Give each row (id, node) n_links, other rows linked to it, and component_id, the smallest id it reaches.

    Rows of one node are copies, linked with each other; a node may be null: the
    row then links with nothing and is its own component.
    """
    links = stored(links, "links")
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    nodes = (rows.where("node is not null").groupBy("node")
             .agg(F.count(F.lit(1)).alias("copies"), F.min(id_column).alias("first_id"))
             .join(links.groupBy("node").agg(F.sum("n_links").alias("others")), "node", "left")
             .join(roots, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    nodes = stored(nodes, "nodes")
    least = nodes.groupBy("component").agg(F.min("first_id").alias("least_id"))
    nodes = nodes.join(least, "component").select(
        "node", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "least_id")
    return rows.join(nodes, "node", "left").select(
        *[c for c in rows.columns if c != "node"], F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("least_id", id_column).alias("component_id"))
