"""Ingest, literal ingest, subset extraction, XML export and partitioned writes."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from postlens import jobs
from postlens.plans import ingest
from postlens.schema import TEXT_COLUMNS, TYPED_POSTS_DUCKDB, typed_posts
from postlens.sources import sinks
from tests.conftest import duck, norm, rows_of_spark
from tests.test_dump import brute_records, dump_rows

import duckdb


def _texts_of(want):
    return pd.DataFrame([[w[6].get(c) for c in TEXT_COLUMNS] for w in want if w[5]], columns=TEXT_COLUMNS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_prepare_posts_matches_typed_records(spark, data_root, folder, tmp_path):
    d = f"{data_root}/{folder}"
    want = brute_records(dump_rows(spark, d))
    lines = spark.read.parquet(f"{d}/dump_lines.parquet")
    got = ingest.prepare_posts(lines, str(tmp_path / "posts"), str(tmp_path / "rejects"))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("post_fields", _texts_of(want))
    exp = con.execute(TYPED_POSTS_DUCKDB + "SELECT * EXCLUDE (last_edit_text, tags_text) FROM p").fetchall()
    key = lambda r: str(r)
    assert sorted(rows_of_spark(got), key=key) == sorted([tuple(norm(x) for x in r) for r in exp], key=key)
    rejects = spark.read.parquet(str(tmp_path / "rejects"))
    assert sorted(tuple(r) for r in rejects.collect()) == sorted((w[0], w[2], w[1], w[3]) for w in want if not w[5])
    # An existing table is never replaced unless asked.
    with pytest.raises(Exception):
        ingest.prepare_posts(lines, str(tmp_path / "posts"), str(tmp_path / "rejects2"))
    ingest.prepare_posts(lines, str(tmp_path / "posts"), str(tmp_path / "rejects"), mode="overwrite")


def test_prepare_posts_literal(spark, sf001, tmp_path):
    want = brute_records(dump_rows(spark, sf001))
    lines = spark.read.parquet(f"{sf001}/dump_lines.parquet")
    got = ingest.prepare_posts_literal(lines, str(tmp_path / "lit"))
    import re

    exp = []
    for w in want:
        if not w[5]:
            continue
        a = dict(w[6])
        if a.get("LastEditDate") is None:
            a["LastEditDate"] = a.get("CreationDate")
        a["Tags"] = "[" + ", ".join(re.findall(r"[\w.-]+", a.get("Tags", "") or "")) + "]"
        exp.append(tuple(a.get(c) for c in TEXT_COLUMNS))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(exp, key=str)


def test_extract_subset(spark, sf001, tmp_path):
    want = [w for w in brute_records(dump_rows(spark, sf001)) if w[5]]
    lines = spark.read.parquet(f"{sf001}/dump_lines.parquet")
    budget = 200_000
    got = ingest.extract_subset(lines, "line_id", str(tmp_path / "sub"), budget=budget)
    exp, before = [], 0
    for w in want:  # one file, in order
        if before > budget:
            break
        size = len(w[3].strip().encode("utf-8")) + 1
        exp.append((w[0], w[1], size, before))
        before += size
    assert sorted(map(tuple, got.collect())) == sorted(exp)
    doc_dir = tmp_path / "sub" / "document"
    parts = [p for p in os.listdir(doc_dir) if p.startswith("part-")]
    assert len(parts) == 1
    import xml.etree.ElementTree as ET

    root = ET.parse(doc_dir / parts[0]).getroot()
    assert root.tag == "posts" and len(root) == len(exp)
    # Every attribute of each kept row is kept, not only the fifteen.
    assert any("Body" in r.attrib for r in root)


def test_export_round_trip(spark, odd, tmp_path):
    raw = spark.read.parquet(f"{odd}/post_fields.parquet")
    # Made-up rows with the characters an export must carry or refuse.
    extra = spark.createDataFrame(
        [
            ("900000001", "1", None, "2024-01-01T00:00:00.000", "1", None, None, None, None,
             '  "q" & <b> \tl1\nl2\r ', None, "<c#><c++>", None, None, None),
            ("900000002", "1", None, "2024-01-01T00:00:00.000", "1", None, None, None, None,
             "bad \x01 char", None, None, None, None, None),
        ],
        ", ".join(f"{c} string" for c in TEXT_COLUMNS),
    )
    src = raw.unionByName(extra)
    got = ingest.export_posts_xml(src, str(tmp_path / "xml"), str(tmp_path / "rej"))
    good = src.where(F.col("Id") != "900000002")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, good.collect()), key=str)
    assert [r[0] for r in spark.read.parquet(str(tmp_path / "rej")).select("Id").collect()] == ["900000002"]
    import xml.etree.ElementTree as ET

    for p in os.listdir(tmp_path / "xml"):
        if p.startswith("part-"):
            ET.parse(tmp_path / "xml" / p)


def test_write_posts_partitioned(spark, odd, tmp_path):
    posts = typed_posts(spark.read.parquet(f"{odd}/post_fields.parquet"))
    out = str(tmp_path / "parts")
    got = sinks.write_posts_partitioned(posts, out)
    exp = posts.withColumn("creation_year", F.year("creation_date").cast("int"))
    assert sorted(rows_of_spark(got), key=str) == sorted(rows_of_spark(exp), key=str)
    # Rerun with one year only: other partitions stay untouched.
    one = posts.where(F.year("creation_date") == 2020)
    again = sinks.write_posts_partitioned(one, out)
    assert again.count() == exp.count()
    plan = got.where("creation_year = 2021")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "creation_year" in plan
