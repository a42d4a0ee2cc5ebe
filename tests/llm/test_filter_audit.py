from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from postlens.llm.filter_audit import filter_audit, positional_popcount


def test_popcount_of_each_place():
    draw = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 4, 5, 26, 27, 1000, 12345):
        words = draw.integers(0, 1 << 32, n, dtype=np.uint32)
        assert positional_popcount(words).tolist() == [int((words >> b & 1).sum()) for b in range(32)]


def rows():
    """Made-up documents that fail every mix of the filters, with odd ids and sources."""
    draw, out = random.Random(3), []
    for i in range(300):
        words = [draw.choice(["tree", "Tree", "RIVER", "sky", f"w{draw.randrange(900)}"]) for _ in range(draw.choice([3, 49, 50, 51, 80]))]
        if draw.random() < 0.5:
            words = [f"word{j}" for j in range(len(words))]
        text = draw.choice([" ", "\n", " \t"]).join(words) + draw.choice(["", "", " #", "|", " x"])
        out.append((i, text, draw.choice(["web", "books", None, ""]), "x"))
    out += [(1000 + i, out[i % 7][1], "web", "x") for i in range(120)]  # copies, a few with many
    return out + [(None, None, None, "x"), (2000, "", "web", "x"), (2001, None, "web", "x"), (5, out[5][1], "books", "x"), (None, out[5][1], "new", "x")]


def by_hand(docs, labels):
    first = {}
    for i, t, *_ in docs:
        if i is not None:
            first[t or ""] = min(i, first.get(t or "", i))
    parts = {}
    for i, t, source, *_ in docs:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        copied = t in first and (i is None or i > first[t])
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", t)) > 5 * len(t), "D": bool(re.search(r"[#$%&*|]", t)), "E": copied,
        }
        parts.setdefault(source or "", []).append(({f for f in fails if fails[f]}, labels.get(i, (0, 0))))
    out = []
    for part, each in parts.items():
        total, mine = dict.fromkeys("ABCDE", 0), []
        for order in map("".join, permutations("ABCDE")):
            left = each
            for step, f in enumerate(order, 1):
                gone = [x for x in left if f in x[0]]
                left = [x for x in left if f not in x[0]]
                total[f] += len(gone)
                fail = sum(f in x[0] for x in each)
                mine.append([part, order, step, len(left), len(gone), fail - len(gone), sum(x[0] == {f} for x in each),
                             sum(x[1][0] for x in gone), sum(x[1][1] for x in gone)])
        out += [(*x, total[x[1][x[2] - 1]]) for x in mine]
    return sorted(out)


def test_equals_applying_every_order(spark):
    docs = rows()
    labels = [(i, i % 3 == 0, i % 5 == 0) for i in range(0, 1100, 2)]
    table = spark.createDataFrame([(i, int(q), int(t), "y") for i, q, t in labels] + [(None, 1, 1, "y"), (7, None, None, "y"), (4, 0, 0, "y")],
                                  "doc_id long, quality int, toxic int, text string")
    got = filter_audit(spark.createDataFrame(docs, "doc_id long, text string, source string, part string").repartition(4), table)
    assert sorted(map(tuple, got.collect())) == by_hand(docs, {i: (q, t) for i, q, t in labels})


def test_other_filters_and_empty_table(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(1, "a b", "s"), (2, "a", "s")], "doc_id long, text string, source string")
    got = filter_audit(docs, labels, {"X": F.col("text") == "a", "Y": F.col("text").contains("a")}, copies=None)
    assert {(r.filter_order, r.step, r.kept, r.removed, r.redundant, r.unique_fails, r.shapley) for r in got.collect()} == {
        ("XY", 1, 1, 1, 0, 0, 1), ("XY", 2, 0, 1, 1, 1, 3), ("YX", 1, 0, 2, 0, 1, 3), ("YX", 2, 0, 0, 1, 0, 1)}
    assert filter_audit(docs.where("false"), labels).collect() == []
