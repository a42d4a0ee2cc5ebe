"""Validation, version handling, sampling and estimates."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from postlens import jobs
from postlens.operators import quality, versions
from postlens.schema import TEXT_COLUMNS
from tests.conftest import assert_same, duck, rows_of_duck, rows_of_spark

CASES = {
    "lenient_cast_failures": quality.LENIENT_CAST_FAILURES_SQL,
    "duplicate_post_ids": quality.DUPLICATE_POST_IDS_SQL,
    "accepted_answer_issues": quality.ACCEPTED_ANSWER_ISSUES_SQL,
    "dedupe_posts": versions.DEDUPE_POSTS_SQL,
    "upsert_snapshots": versions.UPSERT_SNAPSHOTS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    d = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, d), CASES[name], d)


def test_upsert_rerun_is_noop(spark, odd, tmp_path):
    table = str(tmp_path / "table")
    versions.create_stored_posts(jobs.read_post_fields(spark, odd), table)
    deltas = jobs.read_post_deltas(spark, odd)
    dates = sorted(r[0] for r in deltas.select("SnapshotDate").distinct().collect())
    # Merge the newest export first, then all of them: the result must not depend on it.
    assert versions.merge_snapshots(deltas.where(F.col("SnapshotDate") == dates[-1]), table) == 1
    assert versions.merge_snapshots(deltas, table) == len(dates) - 1
    before = sorted(rows_of_spark(versions.stored_posts(spark, table)), key=str)
    assert versions.merge_snapshots(deltas, table) == 0
    assert sorted(rows_of_spark(versions.stored_posts(spark, table)), key=str) == before
    want = rows_of_duck(duck(odd), versions.UPSERT_SNAPSHOTS_SQL)
    assert before == sorted(want, key=str)


@pytest.mark.parametrize("finished", [0, 1])
def test_a_stopped_merge_loses_nothing(spark, odd, tmp_path, monkeypatch, finished):
    table = str(tmp_path / "table")
    versions.create_stored_posts(jobs.read_post_fields(spark, odd), table)
    before = sorted(map(str, versions.stored_posts(spark, table).collect()))
    deltas = jobs.read_post_deltas(spark, odd)
    write, done = DataFrameWriter.parquet, []

    def stops(self, *args, **kwargs):
        if len(done) == finished:
            raise OSError("storage is gone")
        done.append(write(self, *args, **kwargs))

    with monkeypatch.context() as m:
        m.setattr(DataFrameWriter, "parquet", stops)
        with pytest.raises(OSError):
            versions.merge_snapshots(deltas, table)
    assert sorted(map(str, versions.stored_posts(spark, table).collect())) == before
    assert versions.merge_snapshots(deltas, table) > 0
    want = rows_of_duck(duck(odd), versions.UPSERT_SNAPSHOTS_SQL)
    assert sorted(rows_of_spark(versions.stored_posts(spark, table)), key=str) == sorted(want, key=str)


def test_snapshot_changes_and_history_agree(spark, odd):
    changes = jobs.snapshot_changes(spark, odd)
    history = jobs.post_history(spark, odd)
    # Every id's version count is 1 for a base row plus one per 'updated' delivery,
    # or, without a base row, one per 'inserted' plus 'updated' delivery.
    per_id = changes.groupBy("Id").agg(
        F.count_if(F.col("change") != "unchanged").alias("new_versions"),
        F.count_if(F.col("change") == "inserted").alias("inserted"),
    )
    dedup = jobs.dedupe_posts(spark, odd).select(F.col("Id").cast("bigint").alias("Id")).distinct()
    expected = per_id.join(dedup.withColumn("in_base", F.lit(1)), "Id", "full").select(
        "Id", (F.coalesce("new_versions", F.lit(0)) + F.coalesce("in_base", F.lit(0))).alias("n")
    )
    got = history.groupBy(F.col("Id").cast("bigint").alias("Id")).agg(F.count("*").alias("n"))
    assert sorted(expected.collect()) == sorted(got.collect())
    # Exactly one current version per id; validity intervals chain.
    assert history.where("is_current").count() == history.select("Id").distinct().count()
    bad = history.where("NOT is_current AND valid_to IS NULL").count()
    assert bad == 0
    # An update names at least one attribute, other changes none.
    assert changes.where("change = 'updated' AND size(changed) = 0").count() == 0
    assert changes.where("change <> 'updated' AND size(changed) > 0").count() == 0


def test_samples(spark, sf001):
    n = jobs.read_post_fields(spark, sf001).count()
    s1 = jobs.sample_posts(spark, sf001)
    k = s1.count()
    assert abs(k - 0.01 * n) <= 5 * math.sqrt(n * 0.01 * 0.99) + 1
    assert sorted(map(tuple, s1.collect()), key=str) == sorted(map(tuple, jobs.sample_posts(spark, sf001).collect()), key=str)
    strat = jobs.stratified_sample(spark, sf001)
    sizes = dict(jobs.read_post_fields(spark, sf001).groupBy("PostTypeId").count().collect())
    got = dict(strat.groupBy("PostTypeId").count().collect())
    assert got == {t: min(1000, c) for t, c in sizes.items()}
    # Sampled rows are input rows, never more copies than the input holds.
    extra = strat.exceptAll(jobs.read_post_fields(spark, sf001))
    assert extra.count() == 0


def test_estimates(spark, sf001):
    exact_users = rows_of_duck(duck(sf001), "SELECT count(DISTINCT TRY_CAST(trim(OwnerUserId) AS BIGINT)) FROM post_fields")[0][0]
    est = jobs.approx_distinct_users(spark, sf001).collect()[0][0]
    assert abs(est - exact_users) <= math.ceil(0.02 * exact_users)
    top = jobs.approx_popular_tags(spark, sf001).collect()
    exact = dict(rows_of_spark(jobs.popular_tags(spark, sf001)))
    total = jobs.tag_counts(spark, sf001).collect()[0][1]
    for tag, estimate in top:
        if tag in exact:
            assert abs(estimate - exact[tag]) <= 0.005 * total
    weekly = dict(jobs.approx_weekly_active_users(spark, sf001).collect())
    exact_weekly = dict(jobs.weekly_active_users(spark, sf001).select("week_start", "active_users").collect())
    assert weekly.keys() == exact_weekly.keys()
    for w, v in exact_weekly.items():
        assert abs(weekly[w] - v) <= math.ceil(0.05 * v)


def test_samples_do_not_depend_on_split_size(spark, sf001):
    def drawn(size):
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            return [sorted(map(str, f(spark, sf001).collect())) for f in (jobs.sample_posts, jobs.stratified_sample)]
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)

    assert drawn("64k") == drawn("128m")
