"""Alerts for unanswered questions as posts stream in, and tag totals by snapshot."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import duckdb
import pytest

from postlens import jobs
from postlens.operators import tag_totals
from postlens.streaming import alerts
from tests.conftest import assert_same, rows_of_duck, rows_of_spark

POST = "id long, post_type_id int, parent_id long, creation_date timestamp_ntz, title string"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_totals_same_as_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    assert_same(jobs.refresh_tag_totals(spark, data), tag_totals.REFRESH_TAG_TOTALS_SQL, data)


def test_totals_in_several_runs(spark, sf0001, tmp_path):
    base, deltas = jobs.read_post_fields(spark, sf0001), jobs.read_post_deltas(spark, sf0001)
    whole = rows_of_spark(tag_totals.refresh_tag_totals(base, deltas, str(tmp_path / "whole")))
    assert tag_totals.refresh_tag_totals(base, deltas.where("false"), str(tmp_path / "parts")).collect() == []
    for day in ("2025-03-31", "2025-06-30", "2025-06-30", "2025-12-31"):
        parts = tag_totals.refresh_tag_totals(base, deltas.where(f"SnapshotDate <= '{day}'"), str(tmp_path / "parts"))
    assert sorted(rows_of_spark(parts)) == sorted(whole)


def test_alerts_same_as_sql_however_posts_arrive(spark, tmp_path):
    # Made up for the test: answers in time, late, before their question or to none; copies with other times and titles.
    draw, start, rows = random.Random(8), datetime(2024, 3, 1), []
    for i in range(150):
        asked = start + timedelta(hours=draw.randrange(400), milliseconds=draw.randrange(5))
        rows.append((i, 1, None, asked, draw.choice([None, f"title {i}"])))
        if draw.random() < 0.2:
            rows.append((i, 1, None, asked - timedelta(hours=draw.randrange(30)), f"other title {i}"))
        for _ in range(draw.choice([0, 0, 1, 2])):
            gap = draw.choice([timedelta(0), timedelta(days=1), timedelta(days=1, milliseconds=1), timedelta(hours=draw.randrange(-20, 60))])
            rows.append((1000 + len(rows), 2, i, asked + gap, None))
    rows += [(5000, 4, None, start + timedelta(hours=410), None), (5001, 1, None, None, "undated"), (None, 1, None, start, "no id"), (5002, 2, None, start, None)]
    draw.shuffle(rows)
    con = duckdb.connect()
    con.register("posts", spark.createDataFrame(rows, POST).toArrow())
    want = sorted(rows_of_duck(con, alerts.STREAM_UNANSWERED_ALERTS_SQL))

    land, out = str(tmp_path / "land"), str(tmp_path / "out")
    for i in range(3):  # each call is a restart that finds one more file
        spark.createDataFrame(rows[i::3], POST).coalesce(1).write.mode("append").parquet(land)
        got = sorted(rows_of_spark(alerts.stream_unanswered_alerts(spark, land, out)))
        assert got
    assert got == want
    assert sorted(rows_of_spark(alerts.stream_unanswered_alerts(spark, land, out))) == want
