from __future__ import annotations

import numpy as np

from postlens.llm.neighbours import nearest_neighbours

EVERY_FIFTH = "vec_id % 5 = 0"


def by_hand(rows, k):
    ids, vectors = [i for i, _ in rows], np.array([v for _, v in rows], dtype=np.float64)
    out = {}
    for i, v in zip(ids, vectors):
        if i % 5 == 0:
            scores = (vectors * v).sum(axis=1)
            out[i] = [(j, s) for s, j in sorted((-s, j) for j, s in zip(ids, scores) if j != i)[:k]]
    return out


def answers(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, -r.score))
        assert r.rank == len(out[r.query_id])
    return out


def same(got, want):
    assert got.keys() == want.keys()
    for q in want:
        assert [i for i, _ in got[q]] == [i for i, _ in want[q]], q
        assert np.allclose([s for _, s in got[q]], [s for _, s in want[q]], rtol=1e-12)


def test_small_tables_are_searched_exactly(spark):
    # Made-up vectors of unlike length, with a large group of equal ones and rows that take no part.
    draw = np.random.default_rng(2)
    rows = [(i, (draw.normal(size=6) * draw.choice([0.01, 1, 50])).astype(np.float32).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[3][1]) for i in range(90)]
    nan, inf = float("nan"), float("inf")
    odd = [(2000, None), (2005, [0.0] * 6), (2010, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2015, [nan] * 6), (2020, [inf] * 6), (2025, [1.0]), (None, rows[0][1]), (2030, [])]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows + odd], "vec_id long, embedding array<float>, rank int, query string").repartition(5)
    same(answers(nearest_neighbours(table, EVERY_FIFTH, k=20, block=100)), by_hand(rows, 20))


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 1.0]), (1, [2.0, 1.0]), (2, [2.0, 0.0])], "vec_id long, embedding array<double>")
    same(answers(nearest_neighbours(table, EVERY_FIFTH)), {0: [(1, -2.0), (2, -2.0)]})
    assert nearest_neighbours(table.where("vec_id = 0"), EVERY_FIFTH).collect() == []
    assert nearest_neighbours(table.where("false"), EVERY_FIFTH).collect() == []


def test_recall(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    got, want = answers(nearest_neighbours(table, EVERY_FIFTH, k=20, share=0.15, least=1)), by_hand(rows, 20)
    found = [len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]
    assert np.mean(found) >= 0.9
