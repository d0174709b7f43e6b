"""Mix sources to target weights by entropy balancing.

Every document gets a rate, the number of times the mix takes it on average. Of all
rates that bring a source to its target number of words, those closest to 1 in
relative entropy are exponential in the document's size, cut at the highest rate
allowed. The exponent of each source is the solution of a convex dual problem,
found by Newton steps over counts of documents by source and size. The rates are then rounded
to whole copies, such that a source stays within a few words of its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import WORD, read_columns, stored
from tillroll.operators.ranking import global_rank

#: Weights of the sources in code point order, repeating, and the mix's share of all words.
WEIGHTS, SHARE = (3, 1, 2), 1.5
#: No document is taken more often than this.
MOST = 2

#: Equally long documents are dealt to this many groups at least, of about GROUP_ROWS each in a large table.
LEAST_GROUPS, GROUP_ROWS = 64, 1 << 16


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Add ``number`` and ``target`` to (source, source_size).

    Targets share ``share`` of all words by weight. None exceeds MOST times its
    source; what is cut off is shared among the others, until no target is above.
    """
    ranked = global_rank(sources, [F.col("source").asc_nulls_last()], "number")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = stored(ranked.withColumn("weight", weight).withColumn("most", MOST * F.col("source_size")), "sources")
    total = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    level, below = 0.0, None
    while True:  # words a unit of weight, over the sources that are not at their limit
        at_limit = F.col("most") <= F.lit(level) * F.col("weight")
        fixed, open_weight = ranked.agg(F.sum(F.when(at_limit, F.col("most")).otherwise(0)),
                                        F.sum(F.when(~at_limit, F.col("weight")).otherwise(0.0))).first()
        if not open_weight or below == open_weight:
            break
        level, below = (total - fixed) / open_weight, open_weight
    return ranked.withColumn("target", F.least("most", F.lit(level) * F.col("weight")).cast("double"))


def _rate(tilt: str = "tilt") -> F.Column:
    return F.when(F.col("target") >= F.col("most"), F.lit(float(MOST))).otherwise(
        F.least(F.lit(float(MOST)), F.exp(F.col(tilt) * F.col("size") / F.col("scale"))))


def solve_tilts(sizes: DataFrame, targets: DataFrame, precision: float = 1e-6) -> DataFrame:
    """Add each source's ``tilt`` and ``scale``, given (number, size, n): how many documents have a size.

    Newton steps on the logarithm of the words taken, kept between bounds that hold
    the solution.
    """
    ratio = F.log(F.col("target") / F.col("source_size"))
    scale = sizes.groupBy("number").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("scale"))
    state = (targets.where("source_size > 0").join(scale, "number")
             .select("number", "most", "target", "scale", ratio.alias("tilt"),
                     F.least(F.lit(0.0), ratio * F.col("scale")).alias("low"),
                     (F.log(F.lit(float(MOST))) * F.col("scale")).alias("high")))
    for _ in range(100):
        state = stored(state, "tilts")
        words = F.col("n") * F.col("size") * _rate()
        sums = (sizes.join(state, "number").groupBy("number")
                .agg(F.sum(words).alias("words"),
                     F.sum(F.when(_rate() < MOST, words * F.col("size") / F.col("scale")).otherwise(0.0)).alias("slope")))
        sums = stored(state.join(sums, "number"), "tilts")
        off = F.when(F.col("target") < F.col("most"), F.abs(F.col("words") / F.col("target") - 1)).otherwise(0.0)
        if (sums.agg(F.max(off)).first()[0] or 0.0) <= precision:
            return state.select("number", "scale", "tilt")
        low = F.when(F.col("words") <= F.col("target"), F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("words") > F.col("target"), F.col("tilt")).otherwise(F.col("high"))
        step = F.when(F.col("slope") > 0, F.col("tilt") - F.col("words") / F.col("slope") * F.log(F.col("words") / F.col("target")))
        state = (sums.select("number", "most", "target", "scale", low.alias("low"), high.alias("high"), step.alias("step"))
                 .select("number", "most", "target", "scale", "low", "high",
                         F.when((F.col("step") > F.col("low")) & (F.col("step") < F.col("high")), F.col("step"))
                         .otherwise((F.col("low") + F.col("high")) / 2).alias("tilt")))
    raise RuntimeError("the words taken of some source stay away from its target")


def round_copies(rated: DataFrame) -> DataFrame:
    """Whole ``copies`` for each (number, size) with ``n`` documents at ``rate``, close to ``target`` words a source.

    Running totals of the rates, largest documents first, are rounded. What a
    source then lacks or has too much is mended three times by a copy of the
    size that comes closest.
    """
    upto = Window.partitionBy("number").orderBy(F.col("size").desc())
    total = F.sum(F.col("n") * F.col("rate")).over(upto)
    out = (rated.withColumn("upto", F.floor(total + 0.5))
           .withColumn("copies", F.col("upto") - F.coalesce(F.lag("upto").over(upto), F.lit(0)))
           .withColumn("copies", F.greatest(F.lit(0), F.least("copies", MOST * F.col("n"))))
           .select("number", "size", "n", "target", "copies"))
    for _ in range(3):
        gap = out.groupBy("number").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
        fits = F.when(F.col("gap") > 0, F.col("copies") < MOST * F.col("n")).otherwise(F.col("copies") > 0)
        left = F.abs(F.abs("gap") - F.col("size"))
        best = (out.join(gap, "number").where(fits & (left < F.abs("gap"))).groupBy("number")
                .agg(F.min_by(F.struct("size", F.signum("gap").cast("int").alias("more")), F.struct(left, "size")).alias("best"))
                .select("number", "best.size", "best.more"))
        out = stored(out.join(best, ["number", "size"], "left")
                     .withColumn("copies", F.col("copies") + F.coalesce("more", F.lit(0))).drop("more"), "copies")
    return out


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """(id, size, source_size, target, copies) for each row: how often the mix takes it.

    Size counts runs of non-white-space, 0 for null. Null sources are one source,
    last in order. Rows without words get no copy. Rows may repeat; the same table
    gives the same mix again.
    """
    rows = stored(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                              F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                              F.xxhash64(id_column, text_column).alias("mark")), "sizes")
    rows = rows.withColumn("salt", F.pmod("mark", F.lit(max(LEAST_GROUPS, rows.count() // GROUP_ROWS))))
    salted = rows.groupBy("source", "size", "salt").agg(F.count(F.lit(1)).alias("n"))
    targets = stored(source_targets(salted.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size")),
                                    weights, share), "targets")
    key = F.col("s.source").eqNullSafe(F.col("t.source"))
    salted = stored(salted.alias("s").join(targets.alias("t"), key).select("number", "size", "salt", "n"), "size-counts")
    sizes = stored(salted.where("size > 0").groupBy("number", "size").agg(F.sum("n").alias("n")), "size-counts")
    rated = (sizes.join(solve_tilts(sizes, targets), "number").join(targets.select("number", "target", "most"), "number")
             .select("number", "size", "n", "target", _rate().alias("rate")))
    copies = round_copies(rated)
    # The copies of equally long documents go to them in turn: by salt, then by id.
    before = Window.partitionBy("number", "size").orderBy("salt")
    turns = (salted.withColumn("before", F.sum("n").over(before) - F.col("n"))
             .join(copies.select("number", "size", F.col("n").alias("all"), "copies"), ["number", "size"])
             .join(targets.select("number", "source"), "number"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("d.source", "d.size", "d.salt").orderBy("id", "mark"))
    match = (F.col("d.source").eqNullSafe(F.col("t.source")) & (F.col("d.size") == F.col("t.size"))
             & (F.col("d.salt") == F.col("t.salt")))
    share_of = lambda at: F.floor(at * F.col("copies") / F.col("all"))
    dealt = (rows.alias("d").join(turns.alias("t"), match, "left").withColumn("place", place)
             .select("id", F.col("d.source").alias("source"), F.col("d.size").alias("size"),
                     F.coalesce(share_of(F.col("place")) - share_of(F.col("place") - 1), F.lit(0)).cast("int").alias("copies")))
    return (dealt.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
            .select(F.col("id").alias(id_column), "size", "source_size", "target", "copies"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents by source; ``taken`` counts the words the mix takes of each."""
    mix = mix_sources(read_columns(spark, data_dir, "documents", "doc_id", "text", "source"))
    return mix.withColumn("taken", F.col("copies") * F.col("size"))
