from __future__ import annotations

import os
import random
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from postlens.llm.packing import pack, packed
from postlens.llm.tokens import Encoder, tokenizer_model


def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# Made-up texts with every kind of white space, other scripts and a special token's text.
TEXTS = [
    "", " ", "  ", "a", " a", "a ", "a  b", "a \n b", "a\n\nb c", "It's 12,345.67 now!  ok", "é  x 　 y", "<|endoftext|> z",
    "tab\tand  two", "日本語 の テキスト", "x" * 50, "the same words the same words", "\x00 \x1c end ",
    ". a", "a. b, c.d", "a., b", "a _. b", "... , x", "é. 1, 2. \x02. z", "a.\nb, \nc.",
]


def test_ids_equal_whole_text_encoding():
    encode = Encoder(tokenizer_model(model_path()))
    plain = Tokenizer.from_file(model_path())
    for t, ids in zip(TEXTS * 2, encode(TEXTS * 2)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(t, add_special_tokens=False).ids, repr(t)


def test_ids_of_random_texts():
    rnd = random.Random(3)
    parts = [" ", " ", " ", "\n", "\t", ".", ",", "a", "is", "don't", "_", "é", "7", "<|endoftext|>", "\r", "\x1c", "中", "!", "½", "\u0301"]
    texts = ["".join(rnd.choices(parts, k=rnd.randrange(14))) for _ in range(20_000)]  # made up for the test
    plain = Tokenizer.from_file(model_path())
    for t, ids in zip(texts, Encoder(tokenizer_model(model_path()))(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(t, add_special_tokens=False).ids, repr(t)


def test_memory_does_not_grow_with_the_texts():
    encode = Encoder(tokenizer_model(model_path()))
    rnd = random.Random(5)
    tracemalloc.start()
    for _ in range(100):
        list(encode([" ".join(f"{rnd.getrandbits(40):x}" for _ in range(500))]))  # made-up words, all different
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 1_000_000


def test_long_gaps():
    plain = Tokenizer.from_file(model_path())
    text = "a" + "\n" * 2_000_000 + "b"
    (ids,) = Encoder(tokenizer_model(model_path()))([text])
    assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packing_is_tight():
    rnd = random.Random(2)
    counts = defaultdict(int)
    for _ in range(50_000):
        counts[min(2048, int(rnd.lognormvariate(5.7, 1.1)) + 1)] += 1
    rows = pack(counts, 2048)
    sequences = max(r[2] + r[4] for r in rows)
    least = -(-sum(k * c for k, c in counts.items()) // 2048)
    assert sequences <= 1.005 * least + 1
    placed = defaultdict(int)
    for length, _, _, _, n in rows:
        placed[length] += n
    assert placed == counts


def test_every_piece_has_its_place(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS * 3)] + [(500, None), (501, "word " * 300), (502, "so " * 64), (502, "again"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, length int").repartition(3)
    got = packed(docs, tokenizer_model(model_path()), room=64).collect()
    plain = Tokenizer.from_file(model_path())
    want = []
    for i, t in rows:
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 0]
        first = len(ids) % 64 or 64
        cuts = [0, *range(first, len(ids) + 1, 64)]
        for p, (a, b) in enumerate(zip(cuts, cuts[1:])):
            want.append((i, p, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())))
    assert sorted((tuple(r)[:5] for r in got), key=repr) == sorted(want, key=repr)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64


def test_empty_table(spark):
    assert packed(spark.createDataFrame([], "doc_id long, text string"), tokenizer_model(model_path())).collect() == []
