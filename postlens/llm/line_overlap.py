"""Blocks of lines that a document shares with an earlier one.

Neighbouring lines form runs just long enough to count as a copy, one from each
line onwards and one back from it; every shared block is made up of such runs.
Each repeated run leads from a document to the first one that has it, so pairs
grow with the lines, and no block is lost because its lines also stand
alone elsewhere. Pairs are aligned by patience diff: lines that occur once on both
sides are matched in their longest common order, matches grow over equal
neighbours, and the gaps between them are treated alike. Blocks found this way are
deleted from the later document, and so are shared runs that an alignment leaves
out because they moved or their lines repeat.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.runs import Saved, repeated
from postlens.llm.shingles import _power, mix

LEAST_BYTES = 60  # shorter blocks stay: they say too little to be a copy


def _in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs`` (ascending by the first) that also ascends by the second."""
    ends, last, before = [], [], []
    for n, (_, j) in enumerate(pairs):
        k = bisect_left(ends, j)
        before.append(last[k - 1] if k else -1)
        ends[k : k + 1], last[k : k + 1] = [j], [n]
    out, n = [], last[-1] if last else -1
    while n >= 0:
        out.append(pairs[n])
        n = before[n]
    return out[::-1]


def common_blocks(a: list[int], b: list[int]) -> list[tuple[int, int, int]]:
    """(start in a, start in b, lines) of the blocks that a patience diff aligns."""
    blocks, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        begin = (a0, b0)
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            a0, b0 = a0 + 1, b0 + 1
        if a0 > begin[0]:
            blocks.append((*begin, a0 - begin[0]))
        end = a1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
        if a1 < end:
            blocks.append((a1, b1, end - a1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {x: j for j, x in enumerate(b[b0:b1], b0) if in_b[x] == 1}
        anchors = _in_order([(i, place[x]) for i, x in enumerate(a[a0:a1], a0) if in_a[x] == 1 and x in place])
        if anchors:  # each stretch from one anchor to the next starts with equal lines
            starts = [(a0, b0), *anchors, (a1, b1)]
            todo += [(i, k, j, m) for (i, j), (k, m) in zip(starts, starts[1:]) if i < k and j < m]
    merged: list[list[int]] = []
    for i, j, n in sorted(blocks):
        if merged and merged[-1][0] + merged[-1][2] == i and merged[-1][1] + merged[-1][2] == j:
            merged[-1][2] += n
        else:
            merged.append([i, j, n])
    return [tuple(x) for x in merged]


def _lines(text: str | None) -> list[str]:
    return text.split("\n") if text else []


def line_runs(lines: np.ndarray, sizes: np.ndarray, offsets: np.ndarray, least_bytes: int) -> tuple[np.ndarray, ...]:
    """(document, first line, end, hash) of the shortest runs of ``least_bytes`` or more
    that start or end at each line. Document i has lines offsets[i] to offsets[i + 1]."""
    n = len(lines)
    before = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    at, doc = np.arange(n), np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    onwards = np.searchsorted(before, before[:-1] + least_bytes, "left")
    back = np.searchsorted(before, before[1:] - least_bytes, "right") - 1
    a, b = onwards <= offsets[doc + 1], back >= offsets[doc]
    b[b] = onwards[back[b]] != at[b] + 1  # the same run as the one onwards from its first line
    doc, start, end = (np.concatenate(x) for x in ((doc[a], doc[b]), (at[a], back[b]), (onwards[a], at[b] + 1)))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(lines.view(np.uint64)) * _power(n, False), out=total[1:])
    hashes = mix((total[end] - total[start]) * _power(n, True)[start] + (end - start).astype(np.uint64))
    return doc, start - offsets[doc], end - offsets[doc], hashes.view(np.int64)


def _text_hash() -> F.Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def overlapping_lines(documents: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Which lines of each document repeat an earlier document's, in blocks of ``least_bytes`` or more.

    One row per row of ``documents``: ``doc_id``, ``text_hash``, ``n_lines``, ``removed``
    (line numbers from 0) and ``partners`` (the first documents that hold its repeated
    runs, those with the rarest run first). Lines are compared without outer white
    space. Null and empty texts have no lines. Rows that share an id are ordered by ``text_hash``; rows that
    repeat both count as one document. A null ``doc_id`` comes after all others.
    """
    saved = Saved(documents.sparkSession, "line-overlap")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    key_type = f"struct<unnamed:boolean,doc_id:{id_type},text_hash:bigint>"

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_lines(t) for t in batch.column("text").to_pylist()]
            flat = pa.array([x.strip() for t in texts for x in t], pa.string())
            ends = pa.array(np.cumsum([0, *map(len, texts)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.ListArray.from_arrays(ends, flat)], names=["doc", "l"])

    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", _text_hash().alias("text_hash"))
    rows = documents.select(key.alias("doc"), "text").mapInArrow(split, f"doc {key_type}, l array<string>")
    rows = saved(rows.select("doc", F.transform("l", lambda x: F.xxhash64(x)).alias("lines"), F.transform("l", lambda x: F.octet_length(x)).alias("sizes")), "rows")
    lines = saved(rows.groupBy("doc").agg(F.first(F.struct("lines", "sizes")).alias("x")).select("doc", "x.*"), "lines")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, sizes = batch.column("lines"), batch.column("sizes").flatten().to_numpy()
            ends = np.concatenate(([0], np.cumsum(x.value_lengths().to_numpy(), dtype=np.int64)))
            row, start, end, run = line_runs(x.flatten().to_numpy(), sizes, ends, least_bytes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(run), batch.column("doc").take(pa.array(row)), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))],
                names=["run", "doc", "start", "end"],
            )

    each = lines.where(F.size("lines") > 0).mapInArrow(runs, f"run long, doc {key_type}, start int, end int")
    each = saved(repeated(each, ["run"], ["doc", "start"]), "shared")
    first = each.groupBy("run").agg(F.min("doc").alias("earlier"), F.count(F.lit(1)).alias("holders")).where("holders > 1")
    pairs = each.join(first, "run").where("doc > earlier").groupBy("doc", "earlier").agg(  # a document's own runs
        F.min("holders").alias("holders"), F.collect_list(F.struct("start", "end")).alias("runs")
    )
    own = lines.select(F.col("doc").alias("earlier"), F.col("lines").alias("before"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for a, b, sizes, known in zip(*(batch.column(c).to_pylist() for c in ("lines", "before", "sizes", "runs"))):
                blocks = [(i, i + n) for i, _, n in common_blocks(a, b) if sum(sizes[i : i + n]) >= least_bytes]
                blocks += [(x["start"], x["end"]) for x in known]
                out.append(sorted({k for i, end in blocks for k in range(i, end)}))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("earlier"), batch.column("holders"), pa.array(out, pa.list_(pa.int32()))],
                names=["doc", "earlier", "holders", "removed"],
            )

    aligned = pairs.join(lines, "doc").join(own, "earlier").select("doc", "earlier", "holders", "runs", "lines", "sizes", "before").mapInArrow(
        align, f"doc {key_type}, earlier {key_type}, holders long, removed array<int>"
    )
    found = aligned.where(F.size("removed") > 0).groupBy("doc").agg(  # a document's own partners, at most two per line
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("removed")))).alias("removed"),
        F.transform(F.array_sort(F.collect_list(F.struct("holders", "earlier"))), lambda x: x["earlier"]["doc_id"]).alias("partners"),
    )
    return rows.select("doc", F.size("lines").alias("n_lines")).join(found, "doc", "left").select(
        "doc.doc_id", "doc.text_hash", "n_lines", F.coalesce("removed", F.array().cast("array<int>")).alias("removed"),
        F.coalesce("partners", F.array().cast(f"array<{id_type}>")).alias("partners"),
    )


def without_lines(documents: DataFrame, overlap: DataFrame) -> DataFrame:
    """``documents`` with the lines that ``overlapping_lines`` found taken out of their texts."""
    kept = F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("_removed", i))
    found = overlap.where(F.size("removed") > 0).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("removed").alias("_removed")).distinct()
    rows = documents.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (_text_hash() == F.col("_hash")), "left")
    return rows.withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))).select(documents.columns)
