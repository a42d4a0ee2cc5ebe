"""Eleven hand-made dump rows with values checked by hand: ingest, then the
analyses of the original report and their literal variants."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postlens.operators import posts, tags
from postlens.plans import ingest
from postlens.schema import TEXT_COLUMNS, typed_posts_with_text
from postlens.sources.dump import parse_xml_attributes

# Made-up rows covering ties, a missing accepted answer, a same-second answer,
# a wait across the spring clock change and tags that the lossy split merges.
DUMP = """<?xml version="1.0" encoding="utf-8"?>
<posts>
  <row Id="1" PostTypeId="1" AcceptedAnswerId="2" CreationDate="2024-01-03T10:00:00.000" ViewCount="9" OwnerUserId="10" Title="A &amp; B" Tags="&lt;c#&gt;&lt;.net&gt;" AnswerCount="1" />
  <row Id="2" PostTypeId="2" CreationDate="2024-01-03T11:00:00.000" OwnerUserId="11" LastEditorUserId="99" LastEditDate="2024-02-01T00:00:00.000" />
  <row Id="3" PostTypeId="1" AcceptedAnswerId="4" CreationDate="2024-01-03T23:30:00.000" ViewCount="100" OwnerUserId="10" Title=" café " Tags="&lt;c++&gt;" AnswerCount="1" />
  <row Id="4" PostTypeId="2" CreationDate="2024-01-04T00:30:01.000" />
  <row Id="5" PostTypeId="1" AcceptedAnswerId="6" CreationDate="2024-01-04T00:00:00.100" ViewCount="100" OwnerUserId="12" Title="Same second" Tags="&lt;c#&gt;&lt;.net&gt;" AnswerCount="1" />
  <row Id="6" PostTypeId="2" CreationDate="2024-01-04T00:00:00.900" OwnerUserId="12" />
  <row Id="7" PostTypeId="1" AcceptedAnswerId="999" CreationDate="2024-01-05T00:00:00.000" OwnerUserId="13" Title="Missing answer" Tags="&lt;c&gt;" AnswerCount="1" />
  <row Id="8" PostTypeId="1" CreationDate="2024-01-05T01:00:00.000" ViewCount="20" Title="None accepted" AnswerCount="3" />
  <row Id="9" PostTypeId="5" CreationDate="2024-02-01T12:00:00.000" OwnerUserId="-1" />
  <row Id="10" PostTypeId="1" AcceptedAnswerId="11" CreationDate="2024-03-09T00:00:00.900" ViewCount="5" OwnerUserId="13" Title="Over DST" Tags="&lt;c#&gt;" AnswerCount="1" />
  <row Id="11" PostTypeId="2" CreationDate="2024-03-11T00:00:00.100" OwnerUserId="11" />
</posts>
"""


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    lines = spark.createDataFrame(
        [("small.xml", i + 1, t) for i, t in enumerate(DUMP.splitlines())], "file string, line_no long, text string"
    )
    folder = tmp_path_factory.mktemp("small")
    typed = ingest.prepare_posts(lines, str(folder / "posts"), str(folder / "rejects"))
    texts = parse_xml_attributes(lines).select(*TEXT_COLUMNS)
    return typed, typed_posts_with_text(texts)


def one(df):
    return df.collect()[0][0]


def test_counts(small):
    typed, _ = small
    assert (one(posts.question_count(typed)), one(posts.answer_count(typed))) == (6, 4)
    assert (one(posts.distinct_user_count(typed)), one(posts.answered_question_count(typed))) == (5, 5)
    assert [r[0] for r in posts.most_viewed(typed).collect()] == [3, 5, 8, 1, 10, 7]


def test_tags(small):
    typed, with_text = small
    assert tuple(tags.tag_counts(typed).collect()[0]) == (4, 7)
    assert [tuple(r) for r in tags.popular_tags(typed).collect()] == [("c#", 3), (".net", 2), ("c", 1), ("c++", 1)]
    assert [tuple(r) for r in tags.popular_tag_combinations(with_text).collect()] == [("[c]", 3), ("[c, .net]", 2), ("[]", 1)]


def test_ingest_values(small):
    typed, _ = small
    rows = {r["id"]: r for r in typed.collect()}
    assert rows[1]["title"] == "A & B" and rows[3]["title"] == " café "
    assert rows[1]["tags"] == ["c#", ".net"] and rows[8]["tags"] == []
    assert rows[2]["last_edit_date"] == dt.datetime(2024, 2, 1)
    assert rows[4]["last_edit_date"] == dt.datetime(2024, 1, 4, 0, 30, 1)
    assert typed.where(F.col("owner_user_id") == -1).count() == 1
