"""Benchmark passages in documents, found in spite of small edits.

Texts are compared by their letters and digits alone. A passage of m characters
with at most e edits keeps at least m - q + 1 - q * e of its q-grams, on
diagonals (text position minus passage position) that lie at most e apart. So
shared q-grams are counted in overlapping bands of diagonals, and only regions
that reach the bound are aligned with the passage, within their band.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.shingles import _power, mix, pieces

GRAMS = 9, 5  # q; the shorter ones are for short passages, of which edits leave too few long ones
LEAST_SHARED = 8  # long q-grams that must be left
LEAST_LETTERS = 9  # of a passage
BLOCK_BYTES = 8 << 20  # passages are sent to the tasks in blocks of about this size

_KEPT = np.zeros(256, bool)
_KEPT[48:58] = _KEPT[65:91] = _KEPT[97:123] = _KEPT[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


def _letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(letters and digits, lower-cased; where each stood; offsets of the texts among them)."""
    kept = np.flatnonzero(_KEPT[data])
    return _LOWER[data[kept]], kept, np.searchsorted(kept, offsets)


def _grams(letters: np.ndarray, q: int) -> np.ndarray:
    n = len(letters)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUE[letters] * _power(n, False), out=total[1:])
    return mix((total[q:] - total[:-q]) * _power(n, True)[: n - q + 1]) if n >= q else np.zeros(0, np.uint64)


def edits(passage: np.ndarray, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each region (row) the fewest edits that turn ``passage`` into a part of it, and where
    that part ends. The part starts in the first columns, as many as the region is longer."""
    width = regions.shape[1] - len(passage)
    steps = np.arange(width + 1)
    d = np.zeros((len(regions), width + 1), np.int32)
    for i, c in enumerate(passage):
        new = d + (regions[:, i : i + width + 1] != c)
        np.minimum(new[:, :-1], d[:, 1:] + 1, out=new[:, :-1])
        d = np.minimum.accumulate(new - steps, axis=1) + steps
    best = d.argmin(1)
    return d[np.arange(len(d)), best], best + len(passage)


class Passages:
    """An index of the q-grams of those passages of a block that need this ``q``."""

    def __init__(self, ids: list, texts: list[str | None], most_edits: float, q: int):
        self.q = q
        self.ids, self.letters, self.budget, self.least = [], [], [], []
        for i, t in zip(ids, texts):
            data = np.frombuffer((t or "").encode(), np.uint8)
            letters, *_ = _letters(data, np.array([0, len(data)]))
            m, e = len(letters), int(len(letters) * most_edits)
            left = {k: m - k + 1 - k * e for k in GRAMS}
            if m >= LEAST_LETTERS and q == next((k for k in GRAMS if left[k] >= LEAST_SHARED), GRAMS[-1]):
                # With very many edits allowed not even one q-gram is certain, and one is asked for.
                self.ids.append(i), self.letters.append(letters), self.budget.append(e), self.least.append(max(1, left[q]))
        grams = [_grams(x, q) for x in self.letters]
        flat = np.concatenate([np.zeros(0, np.uint64), *grams])
        owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.zeros(0, int), *(np.arange(len(g)) for g in grams)])
        order = np.argsort(flat, kind="stable")
        self.owner, self.place = owner[order], place[order]
        self.grams, self.first = np.unique(flat[order], return_index=True)
        self.first = np.append(self.first, len(flat))
        self.seen = np.zeros(1 << 22, bool)
        self.seen[(self.grams >> np.uint64(42)).astype(np.int64)] = True
        self.budget, self.least = np.array(self.budget, int), np.array(self.least, int)

    def find(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, passage, edits, start, end) of the matches, in bytes of the text."""
        letters, kept, bounds = _letters(data, offsets)
        grams = _grams(letters, self.q)
        at = np.flatnonzero(self.seen[(grams >> np.uint64(42)).astype(np.int64)])
        which = np.minimum(np.searchsorted(self.grams, grams[at]), max(len(self.grams) - 1, 0))
        same = self.grams[which] == grams[at] if len(self.grams) else np.zeros(0, bool)
        at, which = at[same], which[same]
        text = np.searchsorted(bounds, at, "right") - 1
        inside = at + self.q <= bounds[text + 1]
        at, which, text = at[inside], which[inside], text[inside]
        if not len(at):
            return
        times = self.first[which + 1] - self.first[which]
        entry = np.repeat(self.first[which] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, text = self.owner[entry], np.repeat(text, times)
        diagonal = np.repeat(at, times) - self.place[entry] + (1 << 20)
        # Bands are two budgets wide and start every budget, so each match lies within one.
        band = diagonal // (self.budget[item] + 1)
        rows = np.stack([np.tile(text, 2), np.tile(item, 2), np.concatenate([band, band - 1])])
        order = np.lexsort(rows[::-1])
        rows = rows[:, order]
        starts = np.flatnonzero(np.concatenate(([True], (rows[:, 1:] != rows[:, :-1]).any(0))))
        count = np.diff(np.append(starts, rows.shape[1]))
        text, item, band = rows[:, starts[count >= self.least[rows[1, starts]]]]
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for i in np.unique(item):
            own, e, passage = item == i, int(self.budget[i]), self.letters[i]
            begin = band[own] * (e + 1) - (1 << 20) - e
            column = begin[:, None] + np.arange(len(passage) + 4 * e + 2)
            t = text[own]
            there = (column >= bounds[t][:, None]) & (column < bounds[t + 1][:, None])
            for some in range(0, len(t), 1024):
                part = slice(some, some + 1024)
                region = np.where(there[part], letters[np.clip(column[part], 0, len(letters) - 1)], 0)
                cost, end = edits(passage, region)
                for j in np.flatnonzero(cost <= e):
                    # The same alignment backwards from the end tells where the match starts.
                    back = np.zeros((1, len(passage) + e), np.uint8)
                    tail = region[j, max(0, end[j] - back.shape[1]) : end[j]][::-1]
                    back[0, : len(tail)] = tail
                    length = self._length(passage[::-1], back)
                    stop = int(begin[some + j] + end[j])
                    found = (int(cost[j]), int(kept[max(stop - length, bounds[t[some + j]])]), int(kept[stop - 1]) + 1)
                    key = (int(t[some + j]), int(i))
                    best[key] = min(best.get(key, found), found)
        for (t, i), (cost, start, stop) in sorted(best.items()):
            yield t, i, cost, start - int(offsets[t]), stop - int(offsets[t])

    @staticmethod
    def _length(passage: np.ndarray, region: np.ndarray) -> int:
        """How much of ``region``, from its start, ``passage`` aligns with at the fewest edits."""
        d = np.arange(region.shape[1] + 1)
        steps = d.copy()
        for i, c in enumerate(passage, 1):
            new = np.concatenate(([i], np.minimum(d[:-1] + (region[0] != c), d[1:] + 1)))
            d = np.minimum.accumulate(new - steps) + steps
        return int(d.argmin())


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, most_edits: float = 0.1) -> DataFrame:
    """Documents that hold a benchmark passage with at most ``most_edits`` edits per character.

    One row per document row and passage: ``doc_id``, ``item_id``, ``edits``, and the
    best match's ``start`` and ``end`` in bytes of the text. Punctuation, white space
    and the case of A-Z are ignored. Null or empty texts match nothing, nor do
    passages of fewer than 9 letters and digits. Repeated rows are all reported.
    """
    spark = documents.sparkSession
    id_type, item_type = (t.schema[c].dataType.simpleString() for t, c in ((documents, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {id_type}, item_id {item_type}, edits int, start long, end long"

    def matches(ids: list, texts: list) -> DataFrame:
        sent = spark.sparkContext.broadcast([p for q in GRAMS if (p := Passages(ids, texts, most_edits, q)).ids])

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(at + t, index.ids[i], *x) for at, data, offsets in pieces(batch.column("text")) for index in sent.value for t, i, *x in index.find(data, offsets)]
                row, item, cost, start, end = zip(*rows) if rows else [()] * 5
                ids = pa.array(item, out[1].type)
                cols = [batch.column("doc_id").take(pa.array(row, pa.int64())), ids, pa.array(cost, pa.int32()), pa.array(start, pa.int64()), pa.array(end, pa.int64())]
                yield pa.RecordBatch.from_arrays(cols, names=["doc_id", "item_id", "edits", "start", "end"])

        return documents.select("doc_id", "text").mapInArrow(find, schema)

    out = [None, pa.field("item_id", {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[item_type])]
    found, ids, texts, size = [], [], [], 0
    for r in benchmark.select("item_id", "text").toLocalIterator():
        ids.append(r["item_id"]), texts.append(r["text"])
        size += len(r["text"] or "")
        if size > BLOCK_BYTES:
            found.append(matches(ids, texts))
            ids, texts, size = [], [], 0
    if ids or not found:
        found.append(matches(ids, texts))
    return reduce(DataFrame.unionByName, found)


def without_benchmark(documents: DataFrame, benchmark: DataFrame, most_edits: float = 0.1, key: str = "doc_id") -> DataFrame:
    """``documents`` without those that hold a benchmark passage. Rows are told apart by
    the column ``key``; those where it is null stay."""
    found = benchmark_matches(documents.select(F.col(key).alias("doc_id"), "text"), benchmark, most_edits)
    return documents.join(found.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti")
