"""Graph analyses against direct computations in plain Python / numpy."""

from __future__ import annotations

import numpy as np

from postlens import jobs
from postlens.operators import tags
from tests.conftest import duck, rows_of_duck


def _pagerank(nodes, edges, d=0.85, iters=2000):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[idx[s], idx[t]] += w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        dangling = r[out == 0].sum()
        flow = (r[out > 0] / out[out > 0]) @ m[out > 0]
        r = (1 - d) / n + d * (flow + dangling / n)
    return dict(zip(nodes, r))


def test_tag_components(spark, odd):
    con = duck(odd)
    lists = rows_of_duck(con, tags.TAG_COUNTS_SQL.split("\n, u AS")[0] + " SELECT list_distinct(tags) FROM p WHERE post_type_id = 1")
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (ts,) in lists:
        for t in ts:
            parent.setdefault(t, t)
        for a in ts[1:]:
            ra, rb = find(ts[0]), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for t in parent:
        groups.setdefault(find(t), []).append(t)
    want = sorted((t, min(g), len(g)) for g in groups.values() for t in g)
    got = sorted(tuple(r) for r in jobs.tag_graph_components(spark, odd).collect())
    assert got == want


def test_tag_rank(spark, odd):
    con = duck(odd)
    pairs = rows_of_duck(con, tags.TAG_COOCCURRENCE_SQL)
    nodes = sorted({r[0] for r in rows_of_duck(con, tags.POPULAR_TAGS_SQL.replace("ORDER BY 2 DESC, tag LIMIT 10", ""))})
    edges = [(a, b, c) for a, b, c in pairs] + [(b, a, c) for a, b, c in pairs]
    want = _pagerank(nodes, edges)
    got = dict(jobs.tag_rank(spark, odd).collect())
    assert got.keys() == want.keys()
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9
