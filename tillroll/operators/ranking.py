"""Exact global ordinals and order statistics without funnelling rows into one task.

An unpartitioned window (``row_number() OVER (ORDER BY ...)``) moves every row
into a single task. Instead:

1. range-partition on the full sort key (value and a unique tie-breaker, so a
   heavily repeated value is still split across partitions) and sort within
   partitions;
2. checkpoint that layout to the shared checkpoint folder, so the partition
   boundaries are fixed once and survive a lost executor;
3. count the rows of each partition (one small row per partition reaches the
   driver) and turn the counts into offsets;
4. the ordinal of a row is its partition's offset plus its position inside the
   partition, read from ``monotonically_increasing_id`` in the same projection.

The boundaries only affect balance, never the answer.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir, materialize

_LOW_BITS = 33


def _as_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_rank(df: DataFrame, order: Sequence[str | Column], rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1-based position of each row in the global ``order``.

    ``order`` must make rows unique (end it with a key) for the rank to be
    deterministic. Ascending, nulls first, as Spark sorts by default; pass
    ``F.col(...).desc()`` etc. for other orders.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    cols = _as_columns(order)
    # The range exchange reads its input twice (a sample for the boundaries, then
    # the shuffle); keeping the input computes everything upstream only once.
    src = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Without a fixed count the range exchange uses spark.sql.shuffle.partitions
        # and adaptive execution coalesces it to the advisory partition size.
        ranged = (src.repartitionByRange(num_partitions, *cols) if num_partitions
                  else src.repartitionByRange(*cols))
        laid_out = materialize(ranged.sortWithinPartitions(*cols))
    finally:
        src.unpersist()
    counts = (laid_out.groupBy(F.spark_partition_id().alias("pid")).count()
              .collect())
    sizes = {row["pid"]: row["count"] for row in counts}
    n_parts = laid_out.rdd.getNumPartitions()
    offsets, running = [], 0
    for pid in range(n_parts):
        offsets.append(running)
        running += sizes.get(pid, 0)
    if not offsets:
        offsets = [0]
    pid = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), _LOW_BITS)
    offset = F.element_at(F.lit(offsets).cast("array<bigint>"), pid + F.lit(1))
    return laid_out.withColumn(rank_col, (offset + local + F.lit(1)).cast("bigint"))


def exact_quantiles(df: DataFrame, value_col: str, key_col: str,
                    probs: Sequence[float], group_col: str | None = None) -> dict:
    """Linearly interpolated quantiles (h = (n - 1) q + 1), exactly, at any size.

    Ranks the values once, then reads only the neighbouring order statistics
    each quantile needs, so at most 2 × len(probs) rows per group reach the
    driver. With ``group_col`` the values of all groups are ranked in one pass
    and quantiles are returned per group: ``{group: [q1, q2, ...]}``; without
    it, ``{None: [...]}``. A group with no values maps to Nones.
    """
    base = df.where(F.col(value_col).isNotNull())
    gcol = F.col(group_col) if group_col else F.lit(None).cast("string")
    base = base.select(gcol.alias("_g"), F.col(value_col).cast("double").alias("_v"),
                       F.col(key_col).alias("_k")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _quantiles_of(base, probs)
    finally:
        base.unpersist()


def _quantiles_of(base: DataFrame, probs: Sequence[float]) -> dict:
    sizes = {r["_g"]: r["n"] for r in base.groupBy("_g").agg(F.count(F.lit(1)).alias("n"))
             .collect()}
    if not sizes:
        return {}
    # Ranks are global over (group, value, key); a group's first rank follows
    # the sizes of the groups sorted before it.
    ordered_groups = sorted(sizes, key=lambda g: (g is not None, g))
    start, wanted, plan = 0, set(), {}
    for g in ordered_groups:
        n = sizes[g]
        plan[g] = []
        for q in probs:
            h = (n - 1) * Fraction(str(q)) + 1
            lo = int(h)
            frac = float(h - lo)
            hi = min(lo + 1, n)
            plan[g].append((start + lo, start + hi, frac))
            wanted.update({start + lo, start + hi})
        start += n
    ranked = global_rank(base, ["_g", "_v", "_k"], "_r")
    picked = {r["_r"]: r["_v"] for r in ranked.where(F.col("_r").isin(sorted(wanted)))
              .select("_r", "_v").collect()}
    out = {}
    for g, items in plan.items():
        out[g] = [picked[lo] + frac * (picked[hi] - picked[lo]) for lo, hi, frac in items]
    return out
