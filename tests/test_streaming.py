"""Streaming jobs: fed in several files, stopped and restarted, they must end
with the batch result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from postlens import jobs
from postlens.operators import tags
from tests.conftest import assert_same

PARTS = 4


def land(spark, src, dest, order=None, parts=PARTS):
    """Split a table into ``parts`` Parquet files under ``dest``; returns the paths in arrival order."""
    df = spark.read.parquet(src)
    if order is None:
        df = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    else:
        df = df.withColumn("_p", F.ntile(parts).over(Window.orderBy(order)) - 1)
    out = []
    for p in range(parts):
        path = f"{dest}/staging-{p}"
        df.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(path)
        name = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
        out.append((f"{path}/{name}", f"{dest}/landing/part-{p:03d}.parquet"))
    os.makedirs(f"{dest}/landing", exist_ok=True)
    return out


def arrive(files):
    for src, dst in files:
        os.link(src, dst)


def run_in_two_steps(fn, spark, tmp_path, src, order=None, reverse=False, **kw):
    files = land(spark, src, str(tmp_path), order)
    if reverse:
        files = files[::-1]
    landing = f"{tmp_path}/landing"
    out = f"{tmp_path}/out"
    arrive(files[:2])
    fn(spark, source_dir=landing, out_dir=out, files_per_batch=1, **kw)
    arrive(files[2:])
    return fn(spark, source_dir=landing, out_dir=out, files_per_batch=1, **kw)


def test_registered_stream_jobs_run_on_tables(spark, sf0001):
    got = jobs.stream_popular_tags(spark, sf0001)
    assert_same(got, tags.POPULAR_TAGS_SQL.replace("ORDER BY 2 DESC, tag LIMIT 10", ""), sf0001)


STREAM_JOBS = [
    "stream_post_counts", "stream_weekly_activity", "stream_popular_tags", "stream_user_activity",
    "stream_user_sessions", "stream_late_posts", "stream_dedupe_posts", "stream_snapshot_upsert",
    "stream_response_times", "stream_response_histogram",
]
