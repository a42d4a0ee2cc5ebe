from __future__ import annotations

import hashlib
import re

import pytest
import zstandard as zstd

from postlens.llm.middle import fill_in_middle, framed, original, with_digests

# Made-up texts: frames of a few bytes, so that lines, characters and markers cross them.
TEXTS = [
    None, "", "\n", "\n\n\n", "one line", "one line\n", "a\nb\nc", "a\nb\nc\n", "é ü 漢字 🎉\n" * 9 + "end",
    "with <P> inside\nx\n", "<S", "<M>", "x" * 500, "x" * 500 + "\n" + "y" * 300, "\r\n\r\n", " \x0b\n\x0c", "same\ntext\n", "same\ntext\n",
]
ROWS = [(i, t) for i, t in enumerate(TEXTS * 6)] + [(None, "a\nb\nc"), (3, "again\n" * 40)]


def by_hand(doc_id, text, percent, suffix_first):
    text = text or ""
    h = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(h[i : i + 8], 16) for i in (0, 8, 16, 24))
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    if not text or re.search("<[PSM]>", text) or three % 100 >= percent:
        return doc_id, len(units), "plain", None, None, sha(text), sha(text)
    i, j = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    p, m, s = "".join(units[:i]), "".join(units[i:j]), "".join(units[j:])
    form = "spm" if four % 100 < suffix_first else "psm"
    out = f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}"
    return doc_id, len(units), form, len(p), len(m), sha(out), sha(text)


@pytest.mark.parametrize("frame_bytes, percent, suffix_first", [(7, 100, 50), (64, 40, 10), (1 << 16, 100, 100)])
def test_equals_cutting_by_hand(spark, frame_bytes, percent, suffix_first):
    docs = spark.createDataFrame([(i, t, "x") for i, t in ROWS], "doc_id long, text string, frames string").repartition(3)
    out = with_digests(fill_in_middle(docs, percent=percent, suffix_first=suffix_first, frame_bytes=frame_bytes))
    want = [by_hand(i, t, percent, suffix_first) for i, t in ROWS]
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(want, key=repr)


def test_output_is_one_readable_stream(spark):
    text = "".join(f"line {i}\n" for i in range(3000))
    row = fill_in_middle(spark.createDataFrame([(5, text)], "doc_id long, text string"), frame_bytes=1000).first()
    with zstd.ZstdDecompressor().stream_reader(b"".join(row.frames), read_across_frames=True) as r:
        new = r.read().decode()
    assert len(new) == len(text) + 9 and new != text
    assert b"".join(original(row.frames, row.form)).decode() == text
    # Only cut frames are compressed anew.
    assert len(set(framed(text.encode(), 1000)[0]) - set(row.frames)) <= 2


def test_empty_table(spark):
    assert with_digests(fill_in_middle(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
