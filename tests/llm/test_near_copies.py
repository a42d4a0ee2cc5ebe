from __future__ import annotations

import random
import re

import numpy as np

from postlens.llm import near_copies as module
from postlens.llm.near_copies import near_copies
from postlens.llm.runs import repeated


def shingle_set(text, k):
    w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} - {()}


def by_hand(rows, k, percent):
    sets = [shingle_set(t, k) for _, t in rows]
    comp = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and comp[i] != comp[j]:
                comp = [comp[i] if c == comp[j] else c for c in comp]
    first = {c: min(rows[i][0] for i in range(len(rows)) if comp[i] == c) for c in set(comp)}
    return sorted((rows[i][0], len(s), first[comp[i]]) for i, s in enumerate(sets))


def made_up_rows(seed):
    """Invented texts: chains of small edits, short texts, a line that many share, odd rows."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdefghÉ") for _ in range(rnd.randint(2, 5)))
    common = " ".join(word() for _ in range(12))
    texts = [None, "", " \t\n", "One", "one", "one two", "ONE  two", "one two three", "One two\x0bthree", "\x00 \x1c"]
    for _ in range(40):
        base = [word() for _ in range(rnd.choice([2, 5, 20, 60, 130, 300]))]
        for _ in range(rnd.choice([1, 1, 3, 8])):
            texts.append(" ".join(base) + (f"\n{common}" if rnd.random() < 0.5 else ""))
            base = list(base)
            for _ in range(rnd.randint(0, max(1, len(base) // 60))):
                base[rnd.randrange(len(base))] = word()
    rnd.shuffle(texts)
    return list(enumerate(texts, 10))


def test_equals_all_pairs(spark):
    rows = made_up_rows(1)
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, n int, class int").repartition(4)
    got = near_copies(docs, 3, 90).collect()
    assert sorted(map(tuple, got)) == by_hand(rows, 3, 90)


def test_empty_table_and_repeated_ids(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "x y z"), (None, "a b c d e f"), (None, None)]
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got), key=repr) == sorted([(1, 2, 1), (1, 2, 1), (1, 1, 1), (None, 2, 1), (None, 0, None)], key=repr)


def test_large_groups_equal_all_pairs(spark, monkeypatch):
    # With no pairs listed at once, groups are gathered around central members.
    monkeypatch.setattr(module, "LISTED_PAIRS", -10**9)
    rnd = random.Random(9)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(5))  # made-up words
    rows = []
    for size in (260, 120, 3):
        base = [word() for _ in range(100)]
        for _ in range(size):
            copy = list(base)
            for _ in range(rnd.choice([0, 1, 2, 3])):  # some stay linked, some only by way of others, some not
                copy[rnd.randrange(100)] = word()
            rows.append((len(rows), " ".join(copy)))
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 3, 90).collect()
    assert sorted(map(tuple, got)) == by_hand(rows, 3, 90)


def test_elements_are_sorted_part_by_part(spark, monkeypatch):
    # Sorted all at once, they would all lie in shuffle files together.
    sizes = []

    def counted(entries, *args, **named):
        sizes.append(entries.count())
        return repeated(entries, *args, **named)

    monkeypatch.setattr(module, "repeated", counted)
    near_copies(spark.createDataFrame(made_up_rows(2), "doc_id long, text string").repartition(4), 3, 90)
    assert max(sizes) < 0.4 * sum(sizes)


def test_unrelated_sets_with_common_shingles_share_few_elements():
    # Made-up sets of 300 shingles, a fifth of them from 2,000 common ones: nearly all pairs share some.
    rnd = np.random.default_rng(5)
    common = rnd.integers(0, 2**64, 2000, np.uint64)
    sets = [np.unique(np.concatenate([rnd.choice(common, 60, False), rnd.integers(0, 2**64, 240, np.uint64)])) for _ in range(200)]
    elements = [{(kind, y) for kind, _, ys in module._elements(x, 90) for y in ys.tolist()} for x in sets]
    pairs = [(a, b) for a in range(200) for b in range(a)]
    assert sum(bool(np.isin(sets[a], sets[b]).any()) for a, b in pairs) > 0.7 * len(pairs)
    assert sum(bool(elements[a] & elements[b]) for a, b in pairs) < 0.01 * len(pairs)


def test_similar_sets_lack_no_more_elements_than_stated():
    rnd = np.random.default_rng(6)
    for percent in (50, 80, 90, 97):
        for n in [*range(1, 40), 63, 64, 65, 127, 128, 250, 511, 512, 700]:
            x = np.unique(rnd.integers(0, 2**64, n, np.uint64))
            gone = rnd.integers(0, n * (100 - percent) // 100 + 1)
            new = (100 * (n - gone) - percent * n) // percent  # as many more as keep the sets similar
            y = np.unique(np.concatenate([rnd.permutation(x)[gone:], rnd.integers(0, 2**64, new, np.uint64)]))
            a, b = ({kind: (most, set(e.tolist())) for kind, most, e in module._elements(s, percent)} for s in (x, y))
            both = a.keys() & b.keys()
            assert any(a[kind][1] & b[kind][1] for kind in both)
            for kind in both:
                assert len(a[kind][1] - b[kind][1]) <= a[kind][0] and len(b[kind][1] - a[kind][1]) <= b[kind][0]
