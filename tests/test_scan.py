"""Block-wise scans and exact medians against plain Python, with tiny blocks
so every row's answer combines many blocks."""

from __future__ import annotations

import random
import statistics

from postlens.operators.scan import exact_median, prefix_scans


def _rows(seed=3, n=400):
    rnd = random.Random(seed)
    # Group keys include null; orders repeat within a group.
    return [(rnd.choice(["a", "b", None]), rnd.randrange(0, 60), rnd.choice([None, rnd.randrange(-50, 50)])) for _ in range(n)]


def test_prefix_scans_match_python(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = prefix_scans(df, "o", [("v", "max", "mx"), ("v", "sum", "sm"), ("v", "last", "ls")], partition=["g"], block=7)
    want = set()
    for g, o, v in rows:
        before = [(o2, v2) for g2, o2, v2 in rows if g2 == g and o2 < o]
        vals = [v2 for _, v2 in before if v2 is not None]
        mx = max(vals) if vals else None
        sm = sum(vals) if vals else None
        nonnull = [(o2, v2) for o2, v2 in before if v2 is not None]
        last_o = max((o2 for o2, _ in nonnull), default=None)
        ls = {v2 for o2, v2 in nonnull if o2 == last_o}
        want.add((g, o, v, mx, sm, frozenset(ls)))
    got_rows = set()
    for r in got.collect():
        got_rows.add((r["g"], r["o"], r["v"], r["mx"], r["sm"], frozenset([r["ls"]] if r["ls"] is not None else [])))
    # 'last' may pick any value at the latest smaller order; require membership.
    for g, o, v, mx, sm, ls in got_rows:
        match = [w for w in want if w[:5] == (g, o, v, mx, sm)]
        assert match, (g, o, v, mx, sm)
        assert ls <= match[0][5] or not match[0][5]


def test_exact_median_matches_python(spark):
    import postlens.operators.scan as scan

    rows = [(g, o) for g, o, _ in _rows(seed=5, n=301)]
    df = spark.createDataFrame(rows, "g string, o long")
    old = scan.DEFAULT_BLOCK
    try:
        scan.DEFAULT_BLOCK = 4
        got = {r[0]: r[1] for r in exact_median(df, ["g"], "o", "m").collect()}
    finally:
        scan.DEFAULT_BLOCK = old
    want = {}
    for g in {r[0] for r in rows}:
        want[g] = float(statistics.median([o for g2, o in rows if g2 == g]))
    assert got == want
