"""Streaming jobs give the batch results across micro-batches and a restart."""

import datetime as dt

from tillroll.operators import cleaning, features
from tillroll.sources.tables import RAW_LINE_SCHEMA
from tillroll.streaming import lines

T0 = dt.datetime(2025, 3, 1, 8, 0)

# Made-up lines for the test. The second file repeats a line of the first with
# the same loaded_at (a copy split across batches) and brings a line sold weeks
# before it arrived, plus a cancellation.
FIRST = [
    ("5001", "A1", "mug", 2, "2025-02-28 10:00:00", 2.5, "20001.0", "UK", T0),
    ("5001", "B2", "jar", 1, "2025-02-28 10:00:00", 4.0, "20001.0", "UK", T0),
    ("5002", "A1", "mug", 3, "2025-02-28 11:00:00", 2.5, "20002", "FR", T0),
]
SECOND = [
    ("5002", "A1", "mug", 3, "2025-02-28 11:00:00", 2.5, "20002", "FR", T0),
    ("5003", "C3", "tin", 1, "2025-01-20 09:30:00", 1.25, "20001.0", "UK",
     T0 + dt.timedelta(minutes=30)),
    ("C5004", "A1", "mug", -1, "2025-03-01 07:00:00", 2.5, "20001.0", "UK",
     T0 + dt.timedelta(minutes=30)),
]


def _land(spark, rows, landing):
    spark.createDataFrame(rows, RAW_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(
        landing)


def test_clean_and_revenue_streams_match_batch_after_restart(spark, tmp_path):
    landing = str(tmp_path / "landing")
    clean_paths = lines.StreamPaths(landing, str(tmp_path / "ck-clean"))
    revenue_paths = lines.StreamPaths(landing, str(tmp_path / "ck-revenue"))
    for batch in (FIRST, SECOND):
        _land(spark, batch, landing)
        lines.stream_clean_lines(spark, clean_paths, str(tmp_path / "clean"))
        lines.stream_daily_revenue(spark, revenue_paths, str(tmp_path / "revenue"))
    everything = spark.createDataFrame(FIRST + SECOND, RAW_LINE_SCHEMA)
    want = sorted(tuple(r) for r in cleaning.clean_transactions(everything).collect())
    got = sorted(tuple(r) for r in lines.read_clean_table(spark, str(tmp_path / "clean"))
                 .collect())
    assert got == want and len(got) == 4
    want_rev = sorted(tuple(r) for r in features.daily_revenue(
        cleaning.clean_transactions(everything)).collect())
    got_rev = sorted(tuple(r) for r in lines.read_daily_revenue(
        spark, str(tmp_path / "revenue")).collect())
    assert got_rev == want_rev


def test_streams_hold_no_lines_in_memory(spark, tmp_path):
    # A copy that lands in a later file is found in the stored lines; a streaming state would hold every line in memory.
    paths = lines.StreamPaths(str(tmp_path / "landing"), str(tmp_path / "checkpoint"))
    for batch in (FIRST, SECOND, FIRST):
        _land(spark, batch, paths.landing)
    lines.stream_daily_revenue(spark, paths, str(tmp_path / "revenue"))
    assert not (tmp_path / "checkpoint" / "state").exists()
    assert {str(r.day): r.revenue for r in lines.read_daily_revenue(spark, str(tmp_path / "revenue")).collect()} == {"2025-02-28": 16.5, "2025-01-20": 1.25}
