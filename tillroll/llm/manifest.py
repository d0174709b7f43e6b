"""Merkle manifest of a dataset: one digest that stands for every row, and a proof for each row.

Rows are the leaves of one tree per group, and the groups' roots are the leaves of a last tree.
Whoever knows the dataset's root can check a single row with the digests beside its path,
without any other row.

Conditional aggregates spread the children of each parent into columns, one for each slot. The
columns joined together give the parent's digest; without the own slot they are a child's
siblings. A shuffle spreads ``FANOUT ** LEVELS`` nodes at once, so a few shuffles reach the root
of any number of rows, and no task ever holds more nodes of a tree than that in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import stored
from tillroll.operators.ranking import global_rank

#: Children of a node.
FANOUT = 2
#: Levels that one shuffle climbs.
LEVELS = 5
SLOTS = FANOUT ** LEVELS


def row_digest(*values: Column) -> Column:
    """Hex SHA-256 of a row: each value as its UTF-8 byte count, a colon and the text; ``-`` for null."""
    told = lambda text: F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[told(v.cast("string")) for v in values]), 256)


def proof_digest(proof: Column) -> Column:
    """Hex SHA-256 of all siblings of a proof, level by level."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings lead to. It is the dataset's root only if the leaf is unchanged."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def _spread(nodes: DataFrame) -> DataFrame:
    """(tree, run, width, slot_0, ...): each run of ``SLOTS`` neighbouring nodes in one row."""
    slot = F.col("place") % SLOTS
    return nodes.groupBy("tree", F.expr(f"place div {SLOTS}").alias("run")).agg(
        F.max("width").alias("width"),
        *[F.first(F.when(slot == i, F.struct("digest", "row")), ignorenulls=True).alias(f"slot_{i}") for i in range(SLOTS)])


def _parents(nodes: Column, count: int, grows: Column) -> Column:
    """Digests of ``count`` parents, null where a parent has no children; the nodes as they are if their tree grows no more."""
    def parent(p: Column) -> Column:
        run = F.slice(nodes, p * FANOUT + 1, FANOUT)
        return F.when(~grows, nodes[p]).when(run[0].isNotNull(), F.sha2(F.concat_ws("", run), 256))

    return F.transform(F.sequence(F.lit(0), F.lit(count - 1)), parent)


def _hashed(runs: DataFrame) -> DataFrame:
    """(tree, run, width, digest, children): the node above each run, and its children with their siblings on the way there.

    A tree stops growing at the level where a single node is left.
    """
    slots = [F.col(f"slot_{i}") for i in range(SLOTS)]
    level = runs.select("tree", "run", "width", F.array(*slots).alias("slots"), F.array(*[s["digest"] for s in slots]).alias("nodes_0"))
    for n in range(LEVELS):
        level = level.withColumn(f"nodes_{n + 1}", _parents(F.col(f"nodes_{n}"), FANOUT ** (LEVELS - n - 1), F.col("width") > FANOUT ** n))

    def beside(n: int, slot: Column) -> Column:
        """The siblings of the slot's node on level ``n``: its parent's columns without the own one."""
        at = F.floor(slot / FANOUT ** n).cast("int")
        own = at % FANOUT
        run = lambda start, length: F.concat_ws("", F.slice(F.col(f"nodes_{n}"), start + 1, length))
        return F.when(F.col("width") > FANOUT ** n, F.struct(run(at - own, own).alias("before"), run(at + 1, FANOUT - 1 - own).alias("after")))

    def child(slot: Column, i: Column) -> Column:
        proof = F.filter(F.array(*[beside(n, i) for n in range(LEVELS)]), lambda s: s.isNotNull())
        return F.when(slot.isNotNull(), F.struct((F.col("run") * SLOTS + i).alias("place"), slot["digest"].alias("digest"),
                                                 slot["row"].alias("row"), proof.alias("proof")))

    return level.select("tree", "run", "width", F.col(f"nodes_{LEVELS}")[0].alias("digest"),
                        F.filter(F.transform("slots", child), lambda c: c.isNotNull()).alias("children"))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The stored runs of (tree, place, width, digest, row), from the leaves to the last shuffle, after which each tree has one node."""
    widest = nodes.agg(F.max("width")).first()[0] or 0
    passes = [stored(_spread(nodes), "manifest-runs")]
    while widest > SLOTS:
        widest = -(-widest // SLOTS)
        above = _hashed(passes[-1]).select("tree", F.col("run").alias("place"), F.expr(f"(width + {SLOTS - 1}) div {SLOTS}").alias("width"),
                                           "digest", F.lit(None).cast("boolean").alias("row"))
        passes.append(stored(_spread(above), "manifest-runs"))
    return passes


def _descend(passes: list[DataFrame], tops: DataFrame) -> DataFrame:
    """(digest, row, proof, top): each leaf with all siblings on its way up; ``tops`` has (tree, run, proof, top) of each tree's last node."""
    for runs in reversed(passes):
        # The outer form, as Spark would copy all hashing into a filter of empty lists below the plain one. No list is empty.
        opened = _hashed(runs).join(tops, ["tree", "run"]).select("tree", "top", F.col("proof").alias("rest"), F.explode_outer("children").alias("c"))
        leaves = opened.select("tree", F.col("c.place").alias("run"), F.concat("c.proof", "rest").alias("proof"), "top", "c.digest", "c.row")
        tops = leaves.select("tree", "run", "proof", "top")
    return leaves.select("digest", "row", "proof", "top")


def add_proofs(rows: DataFrame, digest: str, group: str, order: str) -> DataFrame:
    """``rows`` with ``subroot`` (of their group), ``root`` (of all rows) and ``proof``, the siblings from the row up to the root.

    ``digest`` names the column with the row's digest. A group's rows are ordered by
    ``order``, nulls first; rows that tie there are ordered by their digests, so repeated rows
    are leaves of their own and reruns give the same root. Groups are ordered by value; null
    is a group too, the first. Each level's digests are hashed in runs of ``FANOUT``, the last of
    which may be shorter. Columns may have any name. No rows give no rows.
    """
    named = rows.select(F.col(group).alias("group"), F.col(order).alias("order"), F.col(digest).alias("digest"), F.struct("*").alias("row"))
    ranked = global_rank(named, ["group", "order", "digest"], "rank")
    # A group is told by the rank of its first row, which is never null.
    groups = stored(ranked.groupBy("group").agg(F.min("rank").alias("tree"), F.count(F.lit(1)).alias("width")), "manifest-groups")
    leaves = ranked.join(groups.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of")))
    passes = _climb(leaves.select("tree", (F.col("rank") - F.col("tree")).alias("place"), "width", "digest", "row"))
    subroots = global_rank(_hashed(passes[-1]).select("tree", "digest"), ["tree"], "rank")
    last = _climb(subroots.select(F.lit(0).alias("tree"), (F.col("rank") - 1).alias("place"), F.lit(subroots.count()).alias("width"),
                                  "digest", F.struct("tree").alias("row")))
    none = F.array().cast("array<struct<before:string,after:string>>")
    root = _hashed(last[-1]).select("tree", "run", none.alias("proof"), F.struct(F.col("digest").alias("root")).alias("top"))
    tops = _descend(last, root).select("row.tree", F.lit(0).cast("long").alias("run"), "proof",
                                       F.struct(F.col("digest").alias("subroot"), "top.root").alias("top"))
    return _descend(passes, tops).select("row.*", "top.subroot", "top.root", "proof")
