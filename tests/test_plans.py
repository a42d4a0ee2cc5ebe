"""Physical plans: pruned scans, top-k without a full sort, no Python on the
analysis path, one XML parse per record."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from postlens import jobs
from postlens.sources import dump

PURE_JVM = [
    "question_count", "most_viewed", "response_times", "response_histogram", "weekly_activity",
    "popular_tags", "popular_tag_combinations", "tag_cooccurrence", "dedupe_posts", "late_posts",
    "accepted_answer_issues", "response_time_by_tag", "scan_xml_records",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE_JVM)
def test_no_python_on_the_path(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_attributes(spark, sf0001):
    plan = plan_of(jobs.question_count(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("Title" not in s and "Tags" not in s for s in scans)
    assert all("PostTypeId" in s for s in scans)


@pytest.mark.parametrize("name", ["most_viewed", "popular_tags", "question_tags", "unanswered_most_viewed"])
def test_top_k_without_full_sort(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_one_xml_parse_per_record(spark, sf0001):
    plan = plan_of(jobs.parse_xml_attributes(spark, sf0001))
    assert plan.count("from_xml(") + plan.count("xmltostructs(") == 1


def test_record_cutting_leaves_the_text_in_place(spark, tmp_path):
    whole = spark.range(1, 3001, numPartitions=6).select(
        F.lit("a.xml").alias("file"), F.col("id").alias("line_no"), F.format_string('  <row Id="%d" />', "id").alias("text")
    )
    whole.write.parquet(f"{tmp_path}/whole")
    assert "Exchange hash" not in plan_of(dump.scan_xml_records(spark.read.parquet(f"{tmp_path}/whole")))

    # A record that crosses two lines: only lines that may share a record reach a shuffle.
    torn = whole.withColumn("text", F.when(F.col("line_no") == 7, "<row Id=").when(F.col("line_no") == 8, '"7" />').otherwise(F.col("text")))
    torn.write.parquet(f"{tmp_path}/torn")
    lines = spark.read.parquet(f"{tmp_path}/torn")
    in_place, shared = plan_of(dump.scan_xml_records(lines)).split("Exchange hash", 1)
    assert "Generate explode(regexp_extract_all" in in_place
    assert "substring_index(text" in shared
    got = dump.scan_xml_records(lines)
    assert got.count() == got.select("seq").distinct().count() == got.agg(F.max("seq")).first()[0] == 2999


def test_near_duplicate_titles_stay_off_the_driver(spark, sf0001):
    plan = plan_of(jobs.title_near_duplicates(spark, sf0001))
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_stratified_sample_shuffles_candidates_only(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a table too large to send around
    try:
        plan = plan_of(jobs.stratified_sample(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
