from __future__ import annotations

import random
import re

import numpy as np

from postlens.llm.decontamination import Passages, benchmark_matches, without_benchmark


def letters(t):
    return re.sub(rb"[^a-z0-9\x80-\xff]", b"", (t or "").encode().lower())


def fewest_edits(passage, text):
    """Fewest edits between the passage and any part of the text, cell by cell."""
    d = [0] * (len(text) + 1)
    for i, c in enumerate(passage, 1):
        new = [i]
        for j, x in enumerate(text, 1):
            new.append(min(d[j - 1] + (c != x), d[j] + 1, new[-1] + 1))
        d = new
    return min(d)


def made_up():
    """Invented passages, and texts that hold them whole, edited a little or a lot, or not at all."""
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdeéf") for _ in range(rnd.randint(2, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    items = [text(n) for n in (3, 6, 9, 12, 15, 25, 40)] + ["short", None]
    docs = [None, "", "tiny"]
    for t in items[:7] * 6:
        t = list(t)
        for _ in range(rnd.choice([0, 0, 1, 3, 8, 20])):
            k = rnd.randrange(len(t))
            t[k : k + 1] = rnd.choice([[], [rnd.choice("xyz")], [t[k], rnd.choice("xyz")]])
        docs.append(f"{text(rnd.choice([0, 9]))}. {''.join(t).title()}! {text(rnd.choice([0, 9]))}")
    return items, docs


def test_equals_full_alignment(spark):
    items, texts = made_up()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, edits int").repartition(3)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in benchmark_matches(docs, bench).collect()}
    want = {}
    for item, passage in enumerate(map(letters, items)):
        for i, t in enumerate(texts):
            if len(passage) >= 9 and (e := fewest_edits(passage, letters(t))) <= len(passage) // 10:
                want[i, item] = e
    assert {k: r.edits for k, r in got.items()} == want and len(want) > 10
    for (i, item), r in got.items():
        part = letters(texts[i].encode()[r.start : r.end].decode(errors="ignore"))
        assert abs(len(part) - len(letters(items[item]))) <= r.edits + 2
        assert fewest_edits(part, letters(items[item])) <= r.edits + 2
    clean = {r.doc_id for r in without_benchmark(docs, bench).collect()}
    assert clean == set(range(len(texts))) - {i for i, _ in want}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text"), (None, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_matches(docs, none).collect() == [] and without_benchmark(docs, none).count() == 2
    assert np.array_equal(Passages([], [], 0.1, 9).grams, np.zeros(0, np.uint64))


def test_short_passage_with_all_its_edits():
    passage = "the quick brown fox jumps over the lazy dog and runs away from the old farm house"
    assert len(letters(passage)) == 65  # so 6 edits, which leave only 3 of the long q-grams
    for q in (9, 5):
        index = Passages([1], [passage], 0.1, q)
        assert index.ids == ([1] if q == 5 else [])
    text = list(passage)
    for i in (4, 16, 27, 40, 52, 66):
        text[i] = "#" if text[i] == " " else "q"
    data = np.frombuffer("".join(text).encode(), np.uint8)
    assert [x[:2] for x in index.find(data, np.array([0, len(data)]))] == [(0, 0)]
