"""Hard negatives by inner product: rows of another label that score close below a positive.

The candidates lie in cover trees, one for each few thousand of them. An extra component gives all
vectors of a tree the same norm, so that they lie on a sphere, where the angle alone decides the
inner product with an anchor. A node covers all points within a covering radius around its centre;
the radius halves from level to level. Centre and radius bound the inner products below a node:
the descent takes the nodes with the highest bounds first, leaves out those outside the window that
is asked for, and multiplies out the vectors that are left in whole numbers.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import stored

#: Vectors in a tree, and anchors that one task takes through it.
TREE_ROWS, ANCHOR_ROWS = 8192, 20_000
#: A node with so few points is a leaf.
LEAF = 4
#: Nodes that a descent opens at a time.
OPENED = 64


def matrix(vectors: list, width: int = 0) -> np.ndarray:
    """Rows of whole numbers; shorter vectors end in zeros, so missing components add nothing to a product."""
    width = max([width, *map(len, vectors)], default=width)
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def _cover(points: np.ndarray, members: np.ndarray, least: float) -> list[np.ndarray]:
    """Groups of members, each within the angle with cosine ``least`` of its first member."""
    groups = []
    while len(members):
        head = members[:512]
        near = points[head] @ points[head].T >= least
        free, centres = np.ones(len(head), bool), []
        for i in range(len(head)):
            if free[i]:
                centres.append(head[i])
                free &= ~near[i]
        cosines = points[members] @ points[centres].T
        best = cosines.argmax(axis=1)
        inside = cosines[np.arange(len(members)), best] >= least
        inside[np.isin(members, centres)] = True
        best[np.isin(members, centres)] = np.arange(len(centres))
        order = np.argsort(best[inside], kind="stable")
        cuts = np.flatnonzero(np.diff(best[inside][order])) + 1
        for centre, group in zip(centres, np.split(members[inside][order], cuts)):
            groups.append(np.concatenate([[centre], group[group != centre]]))
        members = members[~inside]
    return groups


def build_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
    """A cover tree. Node k has children first[k] to last[k], or is a leaf with those places of ``order``."""
    norms = (vectors.astype(float) ** 2).sum(axis=1)
    largest = max(norms.max(initial=0), 1.0)
    points = np.column_stack([vectors, np.sqrt(largest - norms)]) / np.sqrt(largest)
    nodes, first, last, leaf, order = [(np.arange(len(ids)), 0)], [], [], [], []
    centres, radii = [], []
    for members, level in nodes:  # grows as it goes
        spread = np.arccos(np.clip(points[members] @ points[members[0]], -1, 1)).max()
        centres.append(members[0])
        radii.append(spread)
        leaf.append(len(members) <= LEAF or spread < 1e-6)
        if leaf[-1]:
            first.append(len(order))
            order.extend(members)
            last.append(len(order))
            continue
        while spread <= np.pi / 2 ** (level + 1):  # one group would hold all of them
            level += 1
        groups = _cover(points, members, np.cos(np.pi / 2 ** (level + 1)))
        first.append(len(nodes))
        nodes.extend((g, level + 1) for g in groups)
        last.append(len(nodes))
    return {"ids": ids, "labels": labels, "vectors": vectors, "centres": points[centres, :-1], "radii": np.array(radii),
            "norm": np.sqrt(largest), "first": np.array(first), "last": np.array(last), "leaf": np.array(leaf), "order": np.array(order)}


def descend(tree: dict, anchor: np.ndarray, wanted: np.ndarray, low: float, high: float, k: int) -> list[tuple[int, int]]:
    """(id, score) of the ``k`` best ``wanted`` points whose score is from ``low`` to ``high``; equal scores by smaller id."""
    length = np.sqrt((anchor.astype(float) ** 2).sum())
    reach, slack = length * tree["norm"], 1e-6 * length * tree["norm"] + 1e-6
    nodes, upper = np.array([0]), np.array([np.inf])
    ids, scores = np.array([], np.int64), np.array([], np.int64)
    while len(nodes):
        pick = np.argpartition(-upper, OPENED)[:OPENED] if len(nodes) > OPENED else np.arange(len(nodes))
        opened = nodes[pick]
        nodes, upper = np.delete(nodes, pick), np.delete(upper, pick)
        ends = tree["leaf"][opened]
        spans = [np.arange(tree["first"][n], tree["last"][n]) for n in opened[ends]]
        if spans:
            points = tree["order"][np.concatenate(spans)]
            points = points[wanted[points]]
            exact = tree["vectors"][points] @ anchor
            fits = (exact >= low) & (exact <= high)
            ids, scores = np.concatenate([ids, tree["ids"][points[fits]]]), np.concatenate([scores, exact[fits]])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
        for n in opened[~ends]:
            below = slice(tree["first"][n], tree["last"][n])
            angle = np.arccos(np.clip(tree["centres"][below] @ anchor / max(length, 1e-300), -1, 1))
            top = reach * np.cos(np.maximum(angle - tree["radii"][below], 0)) + slack
            bottom = reach * np.cos(np.minimum(angle + tree["radii"][below], np.pi)) - slack
            inside = (top >= low) & (bottom <= high)
            nodes = np.concatenate([nodes, np.arange(below.start, below.stop)[inside]])
            upper = np.concatenate([upper, top[inside]])
        if len(ids) == k:
            nodes, upper = nodes[upper >= scores[-1]], upper[upper >= scores[-1]]
    return list(zip(ids.tolist(), scores.tolist()))


def _trees(rows: DataFrame) -> tuple[DataFrame, int]:
    """(tree, packed): cover trees of all rows, stored, and their number."""
    count = max(1, -(-rows.count() // TREE_ROWS))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part, file = part.sort_values("id"), io.BytesIO()
        np.savez(file, **build_tree(part["id"].to_numpy(), part["label"].to_numpy(), matrix(part["vector"].tolist())))
        return pd.DataFrame({"tree": part["tree"].iloc[:1], "packed": [file.getvalue()]})

    dealt = rows.withColumn("tree", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")).repartition(count, "tree")
    return stored(dealt.groupBy("tree").applyInPandas(pack, "tree int, packed binary"), "cover-trees"), count


def _search(anchors: DataFrame, trees: DataFrame, count: int, ask: Column, k: int, alike: bool) -> DataFrame:
    """(anchor, asked, id, score): the best ``k`` of each tree for each anchor and each of its questions ``ask`` (asked, low, high).

    ``alike`` looks among the rows of the anchor's label, else among the others. The anchors
    meet every tree, a batch at a time.
    """
    batches = max(1, -(-anchors.count() // ANCHOR_ROWS))
    batch = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(batches)).cast("int")
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = anchors.select("id", "label", "vector", ask.alias("ask"), batch.alias("batch"), numbers(count).alias("tree"))
    dealt = lambda df: df.repartition(count * batches, "tree", "batch").groupBy("tree", "batch")

    def look(questions: pd.DataFrame, packed: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(questions) and len(packed):
            tree = dict(np.load(io.BytesIO(packed["packed"].iloc[0])))
            width = tree["vectors"].shape[1]
            for q in questions.itertuples():
                anchor = matrix([q.vector], width)[0][:width]
                wanted = (tree["labels"] == q.label) == alike
                wanted &= tree["ids"] != q.id
                for a in q.ask:
                    found += [(q.id, a["asked"], *hit) for hit in descend(tree, anchor, wanted, a["low"], a["high"], k)]
        return pd.DataFrame(found, columns=["anchor", "asked", "id", "score"]).astype("int64")

    return dealt(asked).cogroup(dealt(trees.select("tree", "packed", numbers(batches).alias("batch")))).applyInPandas(
        look, "anchor long, asked long, id long, score long")


def _best(found: DataFrame, k: int, *of: str) -> DataFrame:
    """The ``k`` best finds of all trees, with their ``rank``."""
    order = Window.partitionBy(*of).orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        window: tuple[int, int] = (80, 100)) -> DataFrame:
    """The best ``negatives`` of each anchor and each of its best ``positives``.

    ``rows`` has ``id``, ``label`` and ``vector`` (whole numbers whose products fit 64 bits); other
    columns are ignored. A positive is another row of the anchor's label, a negative a row of another
    label that scores between ``window`` per cent of the positive's score. Rows with a null id,
    label or vector, or a null inside the vector, take no part. Of rows that share an id the one with
    the smallest label and vector counts. A shorter vector counts as ending in zeros. Anchors
    without positives or without negatives have no rows.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    whole = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    one = rows.where(whole).groupBy(F.col("id").cast("long").alias("id")).agg(
        F.min(F.struct("label", F.col("vector").cast("array<long>").alias("vector"))).alias("row"))
    kept = stored(one.select("id", "row.*"), "candidates")
    trees, count = _trees(kept)
    anchors = kept.where(is_anchor)
    question = lambda asked, low, high: F.struct(asked.cast("long").alias("asked"), low.cast("double").alias("low"), high.cast("double").alias("high"))
    any_score = F.array(question(F.lit(0), F.lit(float("-inf")), F.lit(float("inf"))))
    near = _best(_search(anchors, trees, count, any_score, positives, True), positives, "anchor")
    # Whole-number bounds of the window; a negative score has none, as its share lies above it.
    low, high = (-F.floor(-F.col("score") * window[0] / 100)), F.floor(F.col("score") * window[1] / 100)
    asked = stored(near.groupBy("anchor").agg(F.collect_list(question(F.col("id"), low, high)).alias("ask"),
                                              F.collect_list(F.struct("id", "score")).alias("positive")), "positives")
    asking = anchors.join(asked.withColumnRenamed("anchor", "id"), "id")
    hard = _best(_search(asking, trees, count, F.col("ask"), negatives, False), negatives, "anchor", "asked")
    scores = asked.select("anchor", F.explode("positive").alias("p")).select("anchor", F.col("p.id").alias("asked"), F.col("p.score").alias("positive_score"))
    return hard.join(scores, ["anchor", "asked"]).select(
        F.col("anchor").alias("anchor_id"), F.col("asked").alias("positive_id"), "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
