"""Properties that must hold whatever the session settings or scan sizes."""

from __future__ import annotations

from pyspark.sql import functions as F

from postlens import jobs
from postlens.operators import scan
from postlens.plans import ingest
from tests.conftest import rows_of_spark

ZONE_FREE = [
    "response_times", "response_times_shifted", "weekly_activity", "weekly_activity_local", "daily_activity",
    "posting_hour_profile", "late_posts", "edit_lag_by_type", "yearly_summary",
]


def test_results_do_not_depend_on_session_zone(spark, odd):
    utc = {n: sorted(rows_of_spark(getattr(jobs, n)(spark, odd)), key=str) for n in ZONE_FREE}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for n in ZONE_FREE:
            assert sorted(rows_of_spark(getattr(jobs, n)(spark, odd)), key=str) == utc[n], n
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_full_histogram_sums_to_response_times(spark, sf001):
    total = jobs.response_histogram_full(spark, sf001).agg(F.sum("cnt")).collect()[0][0]
    assert total == jobs.response_times(spark, sf001).count()


def test_subset_is_the_same_at_any_block_size(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/dump_lines.parquet")
    want = sorted(map(tuple, ingest.subset_plan(lines, "line_id", 100_000).select("file", "seq", "bytes", "before").collect()))
    old = scan.DEFAULT_BLOCK
    try:
        scan.DEFAULT_BLOCK = 17
        got = sorted(map(tuple, ingest.subset_plan(lines, "line_id", 100_000).select("file", "seq", "bytes", "before").collect()))
    finally:
        scan.DEFAULT_BLOCK = old
    assert got == want and len(want) > 10
