from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from postlens.llm import shards
from postlens.llm.licenses import NOTICES, license_notices
from postlens.llm.line_overlap import common_blocks, overlapping_lines, without_lines
from postlens.llm.runs import Saved
from postlens.llm.shards import permuted, read_from, training_shards
from postlens.llm.tokens import tokenizer_model


def test_blocks_are_common_and_in_order():
    rnd = random.Random(1)
    for _ in range(300):
        a, b = ([rnd.randrange(12) for _ in range(rnd.randint(0, 15))] for _ in range(2))
        at = (0, 0)
        for i, j, n in common_blocks(a, b):
            assert i >= at[0] and j >= at[1] and a[i : i + n] == b[j : j + n]
            at = (i + n, j + n)
    assert common_blocks([1, 2, 3, 9, 4, 5], [0, 1, 2, 3, 4, 5]) == [(0, 1, 3), (4, 4, 2)]
    assert common_blocks([1, 2], [1, 2]) == [(0, 0, 2)] and common_blocks([], [1]) == []


def test_lines_leave_the_later_document(spark):
    line = lambda k: f"made-up line number {k} with some more words in it"
    text = lambda *k: "\n".join(map(line, k))
    rows = [(1, text(1, 2, 3, 4)), (2, text(9, 2, 3, 8) + " "), (3, text(5, 6)), (4, "short\n" + text(5)), (5, "short"), (6, None), (7, ""),
            (8, text(3, 2)), (9, text(6, 1)), (None, text(1, 2))] + [(100 + i, text(1, 2, 3, 4)) for i in range(30)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_lines int").repartition(4)
    overlap = overlapping_lines(docs)
    got = {r.doc_id: (r.n_lines, r.removed, r.partners) for r in overlap.collect()}
    assert got[1] == (4, [], []) and got[2] == (4, [1, 2], [1]) and got[4] == (2, [], []) and got[6] == got[7] == (0, [], [])
    assert all(got[100 + i] == (4, [0, 1, 2, 3], [1]) for i in range(30)) and got[None] == (2, [0, 1], [1])
    texts = {r.doc_id: r.text for r in without_lines(docs.selectExpr("*", "'x' as removed"), overlap).collect()}
    assert len(texts) == len(rows) and texts[2] == text(9, 8) + " " and texts[100] == "" and texts[6] is None
    assert overlapping_lines(docs.limit(0)).collect() == []


def test_blocks_are_found_behind_lines_that_stand_alone_earlier(spark):
    a, b, x, y, z = (c * 40 for c in "abxyz")
    rows = [(1, [a, x]), (2, [b, y]), (3, [a, b]), (4, [a, b]), (5, [z, b, a, b, "end"]), (6, [a, b, "end", z, a, "", b])]
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in rows], "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.removed, r.partners) for r in overlapping_lines(docs).collect()}
    assert got == {1: ([], []), 2: ([], []), 3: ([], []), 4: ([0, 1], [3]), 5: ([2, 3], [3]), 6: ([0, 1, 2], [5, 3])}


def test_rows_that_share_an_id_keep_their_own_lines(spark):
    a, b, c, d, e = (x * 70 for x in "abcde")
    rows = [(1, [a]), (2, [a, b]), (2, [c, d, a]), (2, [c, d, a]), (None, [d, e]), (None, ["", b]), (None, [e])]
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in rows], "doc_id long, text string").repartition(3)
    overlap = overlapping_lines(docs)
    assert overlap.count() == len(rows)
    left = sorted(r.text for r in without_lines(docs, overlap).collect())
    assert left == sorted([a, b, f"{c}\n{d}", f"{c}\n{d}", e, "", ""])


def test_every_line_of_a_shared_block_goes(spark):
    rnd = random.Random(3)
    texts = [[rnd.choice("abcd") * rnd.choice([0, 5, 20, 35]) for _ in range(rnd.randint(1, 14))] for _ in range(60)]
    blocks = lambda t: {tuple(t[i:j]) for i in range(len(t)) for j in range(i + 1, len(t) + 1) if sum(map(len, t[i:j])) >= 60}
    earlier, want = set(), {}
    for k, t in enumerate(texts):
        want[k] = sorted({n for i in range(len(t)) for j in range(i + 1, len(t) + 1) if tuple(t[i:j]) in earlier for n in range(i, j)})
        earlier |= blocks(t)
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    assert {r.doc_id: r.removed for r in overlapping_lines(docs).collect()} == want


def test_notices_are_found(spark):
    rnd = random.Random(6)
    filler = lambda n: " ".join(rnd.choice(["under", "the", "license", "of", "version", "word", "free"]) for _ in range(n))
    rows, want = [(0, None), (1, ""), (2, "Released under"), (3, filler(500))], set()
    for name, texts in NOTICES.items():
        for t in texts:
            rows.append((len(rows), f"{filler(rnd.randint(0, 40))}\n{t.upper()}\n{filler(rnd.randint(0, 40))}"))
            want.add((rows[-1][0], name))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, license string").repartition(3)
    found = license_notices(docs).collect()
    assert want <= {(r.doc_id, r.license) for r in found} and all(r.doc_id > 3 for r in found)
    assert license_notices(docs.limit(0)).collect() == []


def test_related_licences_are_told_apart(spark):
    gnu = "This program is free software: you can redistribute it\n# and/or modify it under the terms of the GNU {} as published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version."
    rows = {
        "Released under the MIT License, see LICENSE": {"MIT"},
        "(Released under the \u201cMIT License\u201d)": {"MIT"},
        gnu.format("General Public License", 3): {"GPL-3.0"},
        gnu.format("General Public License", 2): {"GPL-2.0"},
        gnu.format("Affero General Public License", 3): {"AGPL-3.0"},
        gnu.format("Lesser General Public License", 3) + "\n\n" + gnu.format("General Public License", 3): {"GPL-3.0", "LGPL-3.0"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": {"CC-BY-SA-4.0"},
        NOTICES["BSD-2-Clause"][0]: {"BSD-2-Clause"},
        NOTICES["BSD-3-Clause"][1]: {"BSD-3-Clause"},
        "the terms of the license are free": set(),
    }
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(2)
    found = {(r.doc_id, r.license) for r in license_notices(docs).collect()}
    assert found == {(i, name) for i, names in enumerate(rows.values()) for name in names}


def test_order_is_a_permutation():
    for n in (1, 2, 3, 5, 64, 1000, 4097):
        got = permuted(np.arange(n), n, 7)
        assert sorted(got) == list(range(n))
    assert (permuted(np.arange(1000), 1000, 7) != permuted(np.arange(1000), 1000, 8)).mean() > 0.9


def test_shards_hold_every_token(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(i, "made up words " * (i % 40)) for i in range(60)] + [(None, "no id"), (70, None), (70, "again")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, slot int").repartition(3)
    index = training_shards(docs, tokenizer_model(path), length=16, shard_bytes=1000)
    found, sequences = index.orderBy("slot").collect(), list(read_from(index, 0, "<u2", 16))
    assert [r.slot for r in found] == list(range(len(sequences)))
    plain = Tokenizer.from_file(path)
    want = np.concatenate([[*plain.encode(t or "", add_special_tokens=False).ids, 0] for _, t in rows])
    got = np.concatenate([s[: r.n_tokens] for r, s in zip(found, sequences)])
    assert sorted(got) == sorted(want) and {i for r in found for i in r.doc_ids} == {i for i, _ in rows}
    again = list(read_from(index, 17, "<u2", 16))
    assert all(np.array_equal(a, b) for a, b in zip(again, sequences[17:])) and len(again) == len(sequences) - 17
    assert training_shards(docs.limit(0), tokenizer_model(path)).collect() == []


def test_shards_are_written_part_by_part(spark, monkeypatch):
    # Written all at once, all sequences would lie in shuffle files together.
    written = {}

    class Counted(Saved):
        def __call__(self, df, name):
            table = super().__call__(df, name)
            written[name] = table.count()
            return table

    monkeypatch.setattr(shards, "Saved", Counted)
    docs = spark.createDataFrame([(i, "made up words " * (i % 40)) for i in range(200)], "doc_id long, text string").repartition(3)
    training_shards(docs, tokenizer_model(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), length=16, shard_bytes=1000)
    n = written.pop("sequences")
    assert sum(written.values()) == n and max(written.values()) < 0.4 * n
