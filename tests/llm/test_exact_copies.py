from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from postlens.llm.exact_copies import exact_copies

# Made-up texts: copies that differ in white space, block-sized repetitions, odd rows.
ROWS = [
    (1, "one two three"), (2, "one  two\tthree"), (3, "onetwothree"), (4, "one two thre"),
    (5, None), (6, ""), (7, " \n"), (8, "ab" * 40), (9, "ab" * 41), (10, "ab" * 40 + " "),
    (11, "x" * 8), (12, "x" * 16), (13, "é" * 20), (14, "é" * 19 + "e"), (15, "é" * 20),
    (16, "same"), (16, "same"), (17, " same"), (None, "same"), (None, None),
] + [(100 + i, "hot copy of one text " * 3) for i in range(50)]


def by_hand(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i is None, i or 0, i))
    out = []
    for body, members in groups.items():
        sha, best = hashlib.sha256(body.encode()).hexdigest(), min(members)
        left = 1
        for m in members:
            out.append((m[3], best[3], len(members), m == best and left == 1, sha))
            left -= m == best
    return sorted(out, key=repr)


@pytest.mark.parametrize("block_bytes", [16])
def test_equals_grouping_by_text(spark, block_bytes):
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in ROWS], "doc_id long, text string, name int, sha string").repartition(5)
    got = sorted(map(tuple, exact_copies(docs, block_bytes).collect()), key=repr)
    assert got == by_hand(ROWS)


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
