"""Tables stored as folders of part files, partitioned writes, and strict patterns."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from postlens import jobs
from postlens.functions.parse import TAG_LIST_TEXT, TIME_TEXT
from postlens.sources.sinks import write_posts_partitioned
from postlens.sources.tables import read_typed_posts


@pytest.fixture(scope="module")
def in_parts(spark, sf0001, tmp_path_factory):
    """The same tables, each as a folder of three part files."""
    folder = tmp_path_factory.mktemp("parts")
    for t in ("post_fields", "post_deltas"):
        spark.read.parquet(f"{sf0001}/{t}.parquet").repartition(3).write.parquet(f"{folder}/{t}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "job", [jobs.stream_post_counts, jobs.stream_popular_tags, jobs.stream_user_activity, jobs.stream_response_times, jobs.stream_snapshot_upsert]
)
def test_streams_read_folders_like_files(spark, sf0001, in_parts, job):
    rows = lambda folder: sorted(map(str, job(spark, folder).collect()))
    assert rows(in_parts) == rows(sf0001)


def test_files_follow_the_data_not_the_tasks(spark, sf0001, tmp_path):
    posts = read_typed_posts(spark, sf0001)
    stored = write_posts_partitioned(posts.repartition(20), f"{tmp_path}/posts")
    assert stored.count() == posts.count()
    assert len(glob.glob(f"{tmp_path}/posts/*/*/*.parquet")) == len(glob.glob(f"{tmp_path}/posts/*/*"))


def test_a_final_line_break_is_not_part_of_a_value(spark):
    row = spark.range(1).select(F.lit("2020-01-01T00:00:00\n").rlike(TIME_TEXT), F.lit("<a>\n").rlike(TAG_LIST_TEXT), F.lit("<a>").rlike(TAG_LIST_TEXT))
    assert tuple(row.first()) == (False, False, True)
