from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa

from postlens.llm import repeats
from postlens.llm.repeats import multikey_order, repeated_passages


def by_hand(rows):
    seen, out = set(), []
    for i, t in sorted(rows):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            s = data[p : p + 100]
            if s in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(s)
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((i, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def made_up():
    """Invented texts that share passages, lines and whole bodies, some with edits."""
    rnd = random.Random(4)
    text = lambda n: "".join(rnd.choice("abcdé ") for _ in range(n))
    shared = [text(n) for n in (90, 99, 100, 101, 130, 400, 900)]
    texts = [None, "", "a" * 99, "a" * 100, "a" * 101, "b" * 500, "ab" * 300]
    for _ in range(60):
        t = "".join(rnd.choice([text(rnd.randint(0, 150)), rnd.choice(shared), rnd.choice(shared)]) for _ in range(rnd.randint(1, 6)))
        if rnd.random() < 0.4 and t:
            k = rnd.randrange(len(t))
            t = t[:k] + "X" + t[k + 1 :]
        texts += [t] * rnd.choice([1, 1, 1, 2])
    rnd.shuffle(texts)
    return list(enumerate(texts, -5))


def test_equals_every_string_compared(spark):
    rows = made_up()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, doc int").repartition(5)
    assert sorted(map(tuple, repeated_passages(docs).collect())) == by_hand(rows)


def test_equals_every_string_compared_for_frequent_grams(spark, monkeypatch):
    monkeypatch.setattr(repeats, "TOGETHER", 3)
    rows = made_up()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert sorted(map(tuple, repeated_passages(docs).collect())) == by_hand(rows)


def test_surroundings_of_a_gram_are_compared_in_one_place():
    """Runs of repeated stretches come back as one row each, also where a gram's rows lie in two batches."""
    a = bytes(range(140))
    rows = [(1, 1, 10, a), (1, 2, 0, b"x" + a[:120]), (1, 3, 5, a[20:]), (2, 4, 0, b"y" * 100)]
    names = ["gram", "doc", "at", "around"]
    batch = pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows])
    batch = batch.set_column(2, "at", batch.column("at").cast(pa.int32()))
    got = [tuple(r.values()) for out in repeats._later_runs(iter([batch.slice(0, 2), batch.slice(2)])) for r in out.to_pylist()]
    assert got == [(2, 1, 121), (3, 5, 125)]


def test_odd_rows(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    rows = [(1, "x1y2" * 30), (1, "x1y2" * 30), (1, "other"), (None, "q" * 150)]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in got) == [(0, 150, 149), (1, 5, 0), (1, 120, 116), (1, 120, 116)]


def test_multikey_order():
    rnd = np.random.default_rng(0)
    keys = [rnd.integers(0, 4, 500) for _ in range(5)]
    assert np.array_equal(np.stack(keys)[:, multikey_order(keys)], np.stack(keys)[:, np.lexsort(keys[::-1])])
