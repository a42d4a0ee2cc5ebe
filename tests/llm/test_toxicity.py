from __future__ import annotations

import random
import zlib

import numpy as np

from postlens.llm.toxicity import Network, toxicity


def test_gradient_equals_differences():
    rnd = np.random.default_rng(0)
    network, x = Network(1), rnd.normal(size=(5, 3, 2)).astype(np.float32)
    there = np.array([[1, 1, 1], [1, 1, 1], [1, 1, 0], [1, 0, 0], [1, 0, 0]], bool)
    y = np.array([1, 0, 1], np.float32)
    loss = lambda: np.mean(np.log1p(np.exp(-network.forward(x, there).astype(float) * (2 * y - 1))))
    for k, g in network.gradient(x, there, y).items():
        at = tuple(rnd.integers(n) for n in g.shape)
        old = network.p[k][at]
        network.p[k][at] = old + 1e-2
        up = loss()
        network.p[k][at] = old - 1e-2
        down = loss()
        network.p[k][at] = old
        assert abs((up - down) / 2e-2 - g[at]) < 1e-3


def made_up_rows(n, seed=3):
    """Invented texts; the toxic ones hold a few inflected forms of two invented insults."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("aeioubdklmnrst") for _ in range(rnd.randint(2, 8)))
    common = [word() for _ in range(400)]
    rows = []
    for i in range(n):
        toxic = int(rnd.random() < 0.3)
        text = [rnd.choice(common) for _ in range(rnd.choice([3, 30, 200]))]
        for _ in range(toxic * rnd.randint(1, 4)):
            text.insert(rnd.randrange(len(text)), rnd.choice(["zorgle", "Zorgle!", "vexigar", "vexigarst", "vexigarno."]))
        rows.append((i, " ".join(text), toxic))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = made_up_rows(1500)
    docs = [(i, t, "x") for i, t, _ in rows] + [(None, "words", "x"), (-1, None, "x"), (-2, "", "x"), (-3, " \n", "x"), (-4, "long " * 60_000, "x")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(3)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (5, None), (-1, 1)], "doc_id long, toxic int")
    got = toxicity(docs, labels).collect()
    assert len(got) == len(rows) + 5 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    of = {r.doc_id: r for r in got}
    assert all(of[i].held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i in of if i is not None)
    assert of[-1].score == of[-2].score == of[-3].score == 0 and of[-4].predicted == 0
    right = [of[i].predicted == y for i, _, y in rows if of[i].held_out]
    assert sum(right) / len(right) > 0.97


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in toxicity(docs, none).collect()] == [0, 0]
    assert toxicity(docs.limit(0), none).collect() == []
