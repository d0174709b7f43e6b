"""Results follow their input files, and late or odd input loses nothing."""

import pytest
from pyspark.sql import functions as F

from tillroll.operators.features import approx_unique_products
from tillroll.plans import cleaning, models
from tillroll.session import table_home
from tillroll.streaming import versioned
from tillroll.streaming.lines import StreamPaths, stream_clean_lines

LINE = ("invoice string, stock_code string, description string, quantity long, invoice_date string, "
        "price double, customer_id string, country string, loaded_at timestamp_ntz")


def lines(spark, customers, loaded="2024-05-01 12:00:00", date="2024-04-{:02d} 10:00:00", invoice="5"):
    """Made-up invoice lines, one for each customer."""
    rows = [(f"{invoice}{c}", "A", "x", 1 + c % 7, date.format(1 + c % 28), 2.0, f"{c}.0", "UK") for c in customers]
    return spark.createDataFrame(rows, LINE.rpartition(",")[0]).withColumn(
        "loaded_at", F.lit(loaded).cast("timestamp_ntz"))


def test_features_follow_a_replaced_table(spark, tmp_path):
    path = f"{tmp_path}/invoice_lines.parquet"
    lines(spark, range(20)).write.parquet(path)
    assert models.customer_table(spark, str(tmp_path)).count() == 20
    lines(spark, range(25)).write.mode("overwrite").parquet(path)
    assert models.customer_table(spark, str(tmp_path)).count() == 25


def test_a_late_file_loses_no_lines_and_late_copies_are_dropped(spark, tmp_path):
    paths = StreamPaths(landing=f"{tmp_path}/in", checkpoint=f"{tmp_path}/state")
    out = f"{tmp_path}/clean"
    lines(spark, [1], "2024-05-01 12:00:00").write.mode("append").parquet(paths.landing)
    stream_clean_lines(spark, paths, out)
    lines(spark, [2], "2024-05-01 08:00:00").write.mode("append").parquet(paths.landing)
    lines(spark, [1], "2024-05-01 12:00:00").write.mode("append").parquet(paths.landing)
    stream_clean_lines(spark, paths, out)
    assert sorted(r.customer_id for r in spark.read.parquet(out).collect()) == [1, 2]


def test_a_bad_date_on_a_cancelled_line_fails_the_job(spark, tmp_path):
    lines(spark, [1]).union(lines(spark, [2], date="soon", invoice="C")).write.parquet(f"{tmp_path}/invoice_lines.parquet")
    with pytest.raises(Exception, match="soon"):
        cleaning.run_cleaning(spark, str(tmp_path), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_small_product_counts_are_exact(spark):
    tx = spark.range(60_000).select((F.col("id") % 20_000).alias("customer_id"), F.col("id").cast("string").alias("stock_code"))
    assert approx_unique_products(tx).where("unique_products_est != 3").count() == 0


def test_jobs_run_twice_publish_one_current_table(spark, tmp_path):
    source = f"{tmp_path}/invoice_lines.parquet"
    home = table_home(spark, str(tmp_path), "cleaning") + "/clean_lines"
    lines(spark, range(20)).write.parquet(source)
    before = cleaning.clean_invoice_lines(spark, str(tmp_path))
    assert versioned.read_latest(spark, home).count() == 20
    lines(spark, range(25)).write.mode("overwrite").parquet(source)
    cleaning.clean_invoice_lines(spark, str(tmp_path))
    assert versioned.read_latest(spark, home).count() == 25 and before.count() == 20
    lines(spark, [1]).union(lines(spark, [2], date="soon", invoice="C")).write.mode("overwrite").parquet(source)
    with pytest.raises(Exception, match="soon"):
        cleaning.clean_invoice_lines(spark, str(tmp_path))
    assert versioned.read_latest(spark, home).count() == 25
