"""Cutting, checking and parsing the XML dump, against a sequential scan in
plain Python (the straightforward single-machine way to cut records)."""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from postlens.schema import TEXT_COLUMNS
from postlens.sources import dump


def brute_records(lines):
    """(file, seq, line_no, record, bytes, well_formed, attrs) by scanning each file's text."""
    files = {}
    for f, n, t in lines:
        files.setdefault(f, []).append((n, t))
    out = []
    for f, rows in files.items():
        text = "\n".join(t for _, t in sorted(rows))
        pos, seq = 0, 0
        while True:
            i = text.find("<row", pos)
            if i < 0:
                break
            j = text.find("/>", i + 4)
            if j < 0:
                break
            rec = text[i : j + 2]
            pos = j + 2
            seq += 1
            try:
                attrs = ET.fromstring(rec).attrib
                ok = True
            except ET.ParseError:
                attrs, ok = {}, False
            out.append((f, seq, text.count("\n", 0, i) + 1, rec, len(rec.encode("utf-8")), ok, attrs))
    return out


def dump_rows(spark, folder):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/dump_lines.parquet").select("file", "line_no", "text").collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dump_case(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    lines = spark.read.parquet(f"{folder}/dump_lines.parquet")
    return lines, brute_records(dump_rows(spark, folder))


def test_scan_matches_sequential_cut(dump_case):
    lines, want = dump_case
    got = sorted(tuple(r) for r in dump.scan_xml_records(lines).collect())
    assert got == sorted(w[:6] for w in want)


def test_attributes_match_python_parser(dump_case):
    lines, want = dump_case
    got = sorted(tuple(r) for r in dump.parse_xml_attributes(lines).collect())
    exp = sorted((w[0], w[1], *[w[6].get(c) for c in TEXT_COLUMNS]) for w in want if w[5])
    assert got == exp


def test_bad_records_and_inventory(dump_case):
    lines, want = dump_case
    got = sorted(tuple(r) for r in dump.split_bad_records(lines).collect())
    assert got == sorted((w[0], w[2], w[1], w[3]) for w in want if not w[5])
    inv = dict(dump.xml_attribute_inventory(lines).collect())
    exp = {}
    for w in want:
        if w[5]:
            for k in w[6]:
                exp[k] = exp.get(k, 0) + 1
    assert inv == exp


# Hand-made dump lines with the awkward layouts a real dump can hold; the
# values are made up for the test.
ODD_LINES = [
    "﻿<?xml version=\"1.0\" encoding=\"utf-8\"?>",
    "<posts><row Id=\"1\" Title=\" pad \"/>",
    "",
    "  <row Id=\"2\" Title=\"a /> b\" Tags=\"\"/>",
    "  <row Id=\"3\" Title=\"x & y\"/>",
    "  <row Id=\"4\" Title=\"l1&#xA;l2\"/>  <row Id=\"5\" ViewCount=\"many\" Extra=\"x\"/>",
    "  <row Id=\"6\" Title=\"spread",
    "over\" Score='3'",
    "    CommentCount=\"1\"/>",
    "  <row Id=\"7\" Title=\"ctl\x01\"/>",
    "  <row Id=\"8\"/>",
    "</posts>",
    "<row Id=\"9\" Title=\"never closed\"",
]


def test_hand_made_layouts(spark):
    rows = [("f.xml", i + 1, t) for i, t in enumerate(ODD_LINES)] + [
        ("g.xml", 1, "<posts>"), ("g.xml", 2, "<row Id=\"10\"/><row Id=\"11\"/>"), ("g.xml", 3, "</posts>"),
    ]
    lines = spark.createDataFrame(rows, "file string, line_no long, text string")
    want = brute_records(rows)
    got = sorted(tuple(r) for r in dump.scan_xml_records(lines).collect())
    assert got == sorted(w[:6] for w in want)
    parsed = {r["Id"]: r for r in dump.parse_xml_attributes(lines).collect()}
    assert parsed["1"]["Title"] == " pad "
    assert parsed["4"]["Title"] == "l1\nl2"
    assert parsed["6"]["Score"] == "3" and parsed["6"]["CommentCount"] == "1"
    assert "3" not in parsed and "7" not in parsed
    assert {"10", "11", "8", "5"} <= set(parsed)
    # A line split across many parallel blocks gives the same records.
    from postlens.operators import scan

    old = scan.DEFAULT_BLOCK
    try:
        scan.DEFAULT_BLOCK = 2
        again = sorted(tuple(r) for r in dump.scan_xml_records(lines).collect())
    finally:
        scan.DEFAULT_BLOCK = old
    assert again == got


def test_read_dump_files_numbers_lines(spark, tmp_path):
    p = tmp_path / "d"
    p.mkdir()
    body = "\n".join(f"line {i}" for i in range(1, 5001))
    (p / "a.xml").write_text(body + "\n", encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = dump.read_dump_files(spark, str(p)).select("line_no", "text").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r[0], r[1]) for r in got) == [(i, f"line {i}") for i in range(1, 5001)]


def test_unordered_lines_and_many_runs(spark, monkeypatch):
    rows = [("f.xml", i + 1, t) for i, t in enumerate(ODD_LINES)] + [("g.xml", i + 1, f'<row Id="{i}"/>') for i in range(40)]
    lines = spark.createDataFrame(rows[::-2] + rows[1::2], "file string, line_no long, text string")
    want = sorted(w[:6] for w in brute_records(rows))
    assert sorted(tuple(r) for r in dump.scan_xml_records(lines).collect()) == want
    monkeypatch.setattr(dump, "BROADCAST_ROWS", 3)
    assert sorted(tuple(r) for r in dump.scan_xml_records(lines).collect()) == want


def test_a_record_never_closed_runs_on_into_the_next(spark):
    # Made-up lines: the row after an unclosed one belongs to it, up to the first end.
    texts = ['<row Id="1"', '<row Id="2"/> <row Id="3"/><row', "<row", '  Id="4"/>', "<row/>", '<row Id="5"', "</posts>"]
    rows = [("f.xml", i + 1, t) for i, t in enumerate(texts)]
    got = dump.scan_xml_records(spark.createDataFrame(rows, "file string, line_no long, text string")).collect()
    assert sorted(tuple(r) for r in got) == sorted(w[:6] for w in brute_records(rows))
