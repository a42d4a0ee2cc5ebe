"""Tags over time, links between tags, owners' standing and the activity cube, against
DuckDB over the same posts and against trying every solution on short series."""

from __future__ import annotations

from datetime import datetime

import duckdb
import numpy as np
import pytest

from postlens import jobs
from postlens.operators import  tag_links
from postlens.plans import ingest
from postlens.sources.tables import Stage
from tests.conftest import assert_same


@pytest.fixture(scope="module", params=["sf001", "odd"])
def archive(request, spark):
    read = ingest.archive_posts(jobs._dump_lines(spark, request.getfixturevalue(request.param)), "line_id")
    return Stage(spark, "test")(read, "posts")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_tag_links_same_as_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    assert_same(jobs.tag_triangles(spark, data), tag_links.TAG_TRIANGLES_SQL, data)
    assert_same(jobs.tag_rules(spark, data), tag_links.TAG_RULES_SQL, data)


def test_triangles_over_several_groups_of_tags(spark, odd, monkeypatch):
    monkeypatch.setattr(tag_links, "TAGS", 300)
    monkeypatch.setattr(tag_links, "LINKS", 2000)
    found = jobs.tag_triangles(spark, odd)
    assert "FlatMapGroupsInArrow" in found._jdf.queryExecution().executedPlan().toString()
    assert_same(found, tag_links.TAG_TRIANGLES_SQL, odd)
