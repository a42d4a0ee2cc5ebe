"""Questions with all their answers, against DuckDB over the same typed posts."""

from __future__ import annotations

import duckdb
import pytest

from postlens import jobs
from postlens.operators import versions
from postlens.plans import ingest
from tests.conftest import assert_same


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def posts(request, spark):
    return jobs._archive_posts(spark, request.getfixturevalue(request.param))


def test_rising_questions(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(jobs.rising_questions(spark, folder), versions.RISING_QUESTIONS_SQL, folder)


# Made up for the tests: a repeated id, an accepted answer with a low score, an answer without a question.
DUMP = """<?xml version="1.0" encoding="utf-8"?>
<posts>
  <row Id="1" PostTypeId="1" AcceptedAnswerId="4" Title="a &amp; b" Body="x&#xA;y" Tags="&lt;c#&gt;&lt;c&gt;" />
  <row Id="2" PostTypeId="2" ParentId="1" Score="5" />
  <row Id="3" PostTypeId="2" ParentId="1" Body="unscored" />
  <row Id="4" PostTypeId="2" ParentId="1" Score="-2" OwnerUserId="9" />
  <row Id="2" PostTypeId="2" ParentId="1" Score="50" />
  <row Id="5" PostTypeId="2" ParentId="77" Score="1" />
  <row Id="6" PostTypeId="1" Title="bad & raw" />
  <row Id="7" PostTypeId="1" ClosedDate="2024-01-02T03:04:05.678" />
</posts>"""


def test_ingest_xml(spark, tmp_path):
    (tmp_path / "posts.xml").write_text(DUMP)
    args = (spark, str(tmp_path / "posts.xml"), str(tmp_path / "posts"), str(tmp_path / "rejects"))
    stored = ingest.ingest_xml(*args)
    assert stored.count() == 7 and stored.where("parent_id = 1").count() == 4
    assert str(stored.where("id = 7").first()["closed_date"]) == "2024-01-02 03:04:05.678000"
    assert [r["line_no"] for r in spark.read.parquet(args[3]).collect()] == [9]
    with pytest.raises(Exception, match="already exists"):
        ingest.ingest_xml(*args)
    assert ingest.ingest_xml(*args, overwrite=True).count() == 7
