"""Streaming jobs over invoice lines as they land: clean lines, revenue by day,
customer features and churn scores kept current.

Lines land as Parquet files in a landing folder, in ``loaded_at`` order. Every
job is a Structured Streaming query with a checkpoint folder, so a stopped job
resumes where it stopped: the file source records which files each
micro-batch took, and the sinks are either Spark's exactly-once file sink or
versioned tables written idempotently per batch id (``tillroll.streaming.versioned``).

Repeated lines are dropped by comparing a micro-batch with the lines kept from
earlier ones. Copies of a line share ``loaded_at``, so only kept lines loaded in the
batch's own span of time are read: with lines landing in order that is next to nothing,
and a file that lands late is still compared with all it could repeat. No line is ever
too late: ``invoice_date`` may lag by weeks, and counts at the sale time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.numeric import line_total_micros, micros_to_double
from tillroll.operators import churn, cleaning
from tillroll.operators.features import RepeatedEdgesError, features_from_aggregates
from tillroll.sources.tables import RAW_LINE_SCHEMA
from tillroll.streaming import versioned


@dataclass
class StreamPaths:
    """Folders a streaming job uses; all must be on storage every executor can reach."""
    landing: str
    checkpoint: str


def raw_line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1
                    ) -> DataFrame:
    return (spark.readStream.schema(RAW_LINE_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing))


def clean_line_stream(raw: DataFrame) -> DataFrame:
    """The cleaning rules for single lines on a stream; ``keep_new_lines`` drops the repeated ones."""
    parsed = cleaning.parse_lines(raw)
    kept = cleaning.drop_non_positive(cleaning.drop_missing_customer(
        cleaning.drop_cancellations(parsed)))
    return cleaning.add_total_price(kept)


def keep_new_lines(batch: DataFrame, batch_id: int, table: str) -> DataFrame:
    """Append the batch's distinct lines that no earlier batch brought to ``table``, and return them as stored."""
    span = batch.agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last")).first()
    new = batch.dropDuplicates(cleaning.PARSED_COLUMNS)
    earlier = versioned.read_batches(batch.sparkSession, table, before=batch_id)
    if earlier is not None:
        first, last = (F.lit(None if t is None else str(t)).cast("timestamp_ntz") for t in span)
        earlier = earlier.where(F.col("loaded_at").between(first, last) | F.col("loaded_at").isNull())
        if not earlier.isEmpty():
            n, e = new.alias("n"), earlier.alias("e")
            new = n.join(e, [F.col(f"n.{c}").eqNullSafe(F.col(f"e.{c}")) for c in cleaning.PARSED_COLUMNS], "left_anti")
    return versioned.append_batch(new.select(*cleaning.CLEAN_COLUMNS), table, batch_id)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_clean_lines(spark: SparkSession, paths: StreamPaths, clean_table: str,
                       max_files_per_trigger: int = 1) -> None:
    """Append newly landed clean lines to ``clean_table`` until the landing folder is drained.

    A micro-batch that runs again replaces its own lines, and readers see whole batches only,
    so a restart with the same checkpoint neither loses nor repeats lines.
    """
    clean = clean_line_stream(raw_line_stream(spark, paths.landing, max_files_per_trigger))

    def append(batch: DataFrame, batch_id: int) -> None:
        keep_new_lines(batch, batch_id, clean_table)

    query = (clean.writeStream.foreachBatch(append)
             .option("checkpointLocation", paths.checkpoint)
             .trigger(availableNow=True).start())
    _run(query)


def read_clean_table(spark: SparkSession, clean_table: str) -> DataFrame:
    lines = versioned.read_batches(spark, clean_table)
    if lines is None:
        lines = clean_line_stream(spark.createDataFrame([], RAW_LINE_SCHEMA))
    return lines.select(*cleaning.CLEAN_COLUMNS)


def stream_daily_revenue(spark: SparkSession, paths: StreamPaths, revenue_table: str,
                         max_files_per_trigger: int = 1) -> None:
    """Keep revenue per sale day current; late lines add to their own sale day.

    Each micro-batch sums its new distinct clean lines per day exactly (micro-
    pounds) and adds them to the previous committed version. The table has one
    row per trading day, so each version is small; the lines are kept beside it.
    """
    clean = clean_line_stream(raw_line_stream(spark, paths.landing, max_files_per_trigger))

    def merge(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        new = keep_new_lines(batch, batch_id, f"{revenue_table}/lines")
        added = new.groupBy(F.to_date("invoice_date").alias("day")).agg(
            F.sum(line_total_micros(F.col("quantity"), F.col("price"))).alias("micros"))
        previous = versioned.read_latest(s, revenue_table, before=batch_id)
        if previous is not None:
            added = (previous.unionByName(added).groupBy("day")
                     .agg(F.sum("micros").alias("micros")))
        versioned.commit_version(added, revenue_table, batch_id)

    query = (clean.writeStream.foreachBatch(merge)
             .option("checkpointLocation", paths.checkpoint)
             .trigger(availableNow=True).start())
    _run(query)


def read_daily_revenue(spark: SparkSession, revenue_table: str) -> DataFrame:
    current = versioned.read_latest(spark, revenue_table)
    if current is None:
        return spark.createDataFrame([], "day date, revenue double")
    return current.select("day", micros_to_double(F.col("micros")).alias("revenue"))


# Kinds of distinct (customer, value) pairs behind the three distinct counts.
_PAIR_KINDS = {"invoice": "frequency", "stock_code": "unique_products",
               "country": "unique_countries"}


def _batch_pairs(batch: DataFrame) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(col).alias("kind"), F.col(col).alias("value"))
                      for col in _PAIR_KINDS])
    return (batch.select("customer_id", F.explode(pairs).alias("_p"))
            .select("customer_id", "_p.kind", "_p.value")
            .where(F.col("value").isNotNull()).distinct())


def _merge_partials(previous: DataFrame | None, batch: DataFrame, new_pairs: DataFrame
                    ) -> DataFrame:
    """Per-customer aggregates after this batch: max sale time, exact spend, lines,
    and distinct counts raised by the pairs never seen before."""
    lines = batch.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase"),
        F.sum(line_total_micros(F.col("quantity"), F.col("price"))).alias("spend_micros"),
        F.count(F.lit(1)).alias("lines"))
    counts = new_pairs.groupBy("customer_id").agg(
        *[F.count_if(F.col("kind") == kind).alias(name) for kind, name in _PAIR_KINDS.items()])
    added = lines.join(counts, "customer_id", "full")
    cols = ["last_purchase", "spend_micros", "lines", *_PAIR_KINDS.values()]
    if previous is None:
        return added.select("customer_id", *[
            F.coalesce(F.col(c), F.lit(0)).alias(c) if c != "last_purchase" else F.col(c)
            for c in cols])
    a, p = added.alias("a"), previous.alias("p")
    merged = p.join(a, F.col("p.customer_id") == F.col("a.customer_id"), "full")
    out = [F.coalesce(F.col("p.customer_id"), F.col("a.customer_id")).alias("customer_id"),
           F.greatest(F.col("p.last_purchase"), F.col("a.last_purchase")).alias("last_purchase")]
    for c in cols[1:]:
        out.append((F.coalesce(F.col(f"p.{c}"), F.lit(0))
                    + F.coalesce(F.col(f"a.{c}"), F.lit(0))).alias(c))
    return merged.select(*out)


def stream_customer_features(spark: SparkSession, paths: StreamPaths, partials_table: str,
                             pairs_table: str, features_table: str, changes_table: str,
                             max_files_per_trigger: int = 1) -> None:
    """Keep the customer feature table current, upserting customers by id.

    Each micro-batch of new distinct clean lines is folded into per-customer
    partial aggregates: the latest sale time and exact spend and line count
    merge directly; the three distinct counts grow by the (customer, invoice),
    (customer, product) and (customer, country) pairs not seen in earlier
    batches, kept in an append-only pair table. The features are then derived
    from the partials - recency, scores and labels depend on every customer and
    on the latest sale, so rows of customers without new lines may change - and
    the changed rows are upserted and appended to ``changes_table``, a change
    feed for re-scoring. A batch compares its pairs only with the stored pairs of
    its own customers. A replayed batch rewrites its own outputs from the
    state committed before it, so restarts neither lose nor double-count lines.
    """
    clean = clean_line_stream(raw_line_stream(spark, paths.landing, max_files_per_trigger))

    def merge(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        new = keep_new_lines(batch, batch_id, f"{partials_table}/lines")
        pairs = _batch_pairs(new)
        seen = versioned.read_batches(s, pairs_table, before=batch_id)
        if seen is not None:
            # Adaptive execution broadcasts the batch's customers while they are few.
            relevant = seen.join(new.select("customer_id").distinct(), "customer_id", "left_semi")
            pairs = pairs.join(relevant, ["customer_id", "kind", "value"], "left_anti")
        new_pairs = versioned.append_batch(pairs, pairs_table, batch_id)
        previous_partials = versioned.read_latest(s, partials_table, before=batch_id)
        versioned.commit_version(_merge_partials(previous_partials, new, new_pairs), partials_table, batch_id)
        try:
            fresh = features_from_aggregates(
                versioned.read_latest(s, partials_table, before=batch_id + 1))
        except RepeatedEdgesError:
            return  # too few trading days to score yet; a later batch publishes all customers
        previous = versioned.read_latest(s, features_table, before=batch_id)
        changed = fresh if previous is None else fresh.join(previous, fresh.columns,
                                                            "left_anti")
        changed = changed.persist()
        try:
            versioned.commit_version(versioned.upsert(previous, changed, "customer_id"),
                                     features_table, batch_id)
            changed.write.mode("overwrite").parquet(f"{changes_table}/batch_id={batch_id}")
        finally:
            changed.unpersist()

    query = (clean.writeStream.foreachBatch(merge)
             .option("checkpointLocation", paths.checkpoint)
             .trigger(availableNow=True).start())
    _run(query)


def read_features(spark: SparkSession, features_table: str) -> DataFrame | None:
    return versioned.read_latest(spark, features_table)


def stream_scores(spark: SparkSession, changes_table: str, feature_schema, model_path: str,
                  scored_table: str, checkpoint: str) -> None:
    """Re-score changed customers with the saved churn model and upsert their scores.

    Reads the feature change feed as a stream; the model is loaded once and never
    refitted. Scores are rounded to 3 decimals and banded.
    """
    model = churn.load_model(model_path)
    schema = T.StructType([f for f in feature_schema.fields if f.name != "batch_id"]
                          + [T.StructField("batch_id", T.LongType())])
    changes = spark.readStream.schema(schema).parquet(changes_table)
    cols = [f.name for f in feature_schema.fields if f.name != "batch_id"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        # A customer changed by several feature batches keeps its newest row.
        newest = batch.groupBy("customer_id").agg(
            F.max_by(F.struct(*[c for c in cols if c != "customer_id"]), "batch_id")
            .alias("_row")).select("customer_id", "_row.*")
        scored = churn.score_customers(model, newest).select(
            "customer_id", "churned", "churn_probability", "churn_risk")
        previous = versioned.read_latest(s, scored_table, before=batch_id)
        versioned.commit_version(versioned.upsert(previous, scored, "customer_id"),
                                 scored_table, batch_id)

    query = (changes.writeStream.foreachBatch(merge)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    _run(query)


def read_scores(spark: SparkSession, scored_table: str) -> DataFrame | None:
    return versioned.read_latest(spark, scored_table)
