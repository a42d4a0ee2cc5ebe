"""Repeated passages by a distributed, sparse suffix array.

Suffixes are taken where the text itself chooses: in every stretch of ``LENGTH``
bytes, at the run of ``GRAM`` bytes with the lowest hash. Equal stretches choose
equal places, so only one suffix in some forty has to be sorted. Sampled
splitters range-partition the suffixes by their leading bytes; each bucket is
sorted by multikey quicksort, and neighbours are compared.

A suffix whose whole surroundings already occurred earlier is a repetition as it
stands. Where surroundings differ (at the ends of passages and around edits, and
wherever a run of equal suffixes may go on in the next bucket), each single
stretch there is compared, which settles the result to the byte. Equal stretches
choose equal grams, so the surroundings of each gram are sent to one place and
their stretches compared there. Only those of very frequent grams are sent one by
one, so that no task gets more than its share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.runs import Saved, repeated
from postlens.llm.shingles import _numbers, _power, mix, pieces

LENGTH, GRAM = 100, 24
_REACH = LENGTH - GRAM + 1  # places of a gram within a stretch
TOGETHER = 20_000  # the stretches of a gram with more surroundings are compared over many tasks
_PIECE = 1 << 17  # bytes of text hashed at a time: the arrays over them stay in the processor's cache
_BYTE = _numbers(256, 9)
_PLACE = np.uint64((1 << 28) - 1)  # low bits that hold a position while hashes are compared


class Hashes:
    """Hashes of all strings in some bytes."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * _power(len(data), False), out=self.total[1:])

    def hash(self, at: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mix((self.total[at + length] - self.total[at]) * _power(len(self.data) + 1, True)[at] + np.asarray(length).astype(np.uint64))


class Text(Hashes):
    """Hashes of a piece of texts, and the suffix that each stretch chooses."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        super().__init__(data)
        n, self.offsets = len(data), offsets
        self.starts = self.chosen = np.zeros(0, np.int64)
        if n < LENGTH:
            return
        lowest = (self.hash(np.arange(n - GRAM + 1), GRAM) & ~_PLACE) | np.arange(n - GRAM + 1, dtype=np.uint64)
        width = 1
        while width * 2 <= _REACH:
            lowest = np.minimum(lowest[:-width], lowest[width:])
            width *= 2
        lowest = np.minimum(lowest[: len(lowest) - _REACH + width], lowest[_REACH - width :])
        within = np.zeros(n + 1, np.int8)  # stretches that end in the text they start in
        long_ = np.diff(offsets) >= LENGTH
        within[offsets[:-1][long_]] += 1
        within[offsets[1:][long_] - LENGTH + 1] -= 1
        self.starts = np.flatnonzero(np.cumsum(within[:-1], dtype=np.int8))
        self.chosen = (lowest[self.starts] & _PLACE).astype(np.int64)

    def suffixes(self) -> tuple[np.ndarray, ...]:
        """(text, position, leading bytes, gram, surroundings) of each chosen suffix."""
        at = self.chosen[np.concatenate(([True], self.chosen[1:] != self.chosen[:-1]))] if len(self.chosen) else self.chosen
        text = np.searchsorted(self.offsets, at, "right") - 1
        lead = np.zeros(len(at), np.uint64)
        for i in range(8):
            lead = lead << np.uint64(8) | self.data[at + i]
        left = np.maximum(at - _REACH + 1, self.offsets[text])
        around = self.hash(left, np.minimum(at + LENGTH, self.offsets[text + 1]) - left) + mix((at - left).astype(np.uint64))
        signed = lambda x: x.view(np.int64)
        return text, at - self.offsets[text], signed(lead ^ np.uint64(1 << 63)), signed(self.hash(at, GRAM)), signed(around)


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """Rows in order of several keys: sort by one, then only runs of equal rows by the next."""
    order = np.argsort(keys[0], kind="stable")
    new = np.concatenate(([True], keys[0][order][1:] != keys[0][order][:-1])) if len(order) else np.zeros(0, bool)
    for key in keys[1:]:
        open_ = ~new
        open_[:-1] |= ~new[1:]
        at = np.flatnonzero(open_)
        if not len(at):
            break
        run, rows = np.cumsum(new)[at], order[at]
        rows = rows[np.lexsort((key[rows], run))]
        order[at] = rows
        new[at[1:]] |= (key[rows][1:] != key[rows][:-1]) | (at[1:] != at[:-1] + 1)
    return order


def _sorted_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes of a bucket that repeat their surroundings (copy) or need a closer look."""
    batches = list(batches)  # one range partition
    if not batches:
        return
    rows = pa.Table.from_batches(batches)
    lead, gram, around, doc, at = (rows.column(c).to_numpy() for c in ("lead", "gram", "around", "doc", "at"))
    order = multikey_order([lead, gram, around, doc, at])
    differs = lambda *keys: np.concatenate(([True], np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])))
    new_gram = differs(lead, gram)
    new_around = new_gram | differs(around)
    run = np.cumsum(new_gram) - 1
    kinds = np.bincount(run, new_around)
    kinds[[0, -1]] = 2  # these may go on in another bucket
    look = new_around & (kinds[run] > 1)
    stay = ~new_around | look
    yield pa.RecordBatch.from_arrays([pa.array(doc[order][stay]), pa.array(at[order][stay]), pa.array(~look[stay])], names=["doc", "at", "copy"])


def _stretches(around: pa.Array) -> tuple[np.ndarray, ...]:
    """(row, place in it, hash, second hash) of each stretch in a column of surroundings."""
    offsets = np.frombuffer(around.buffers()[1], np.int32)[around.offset : around.offset + len(around) + 1].astype(np.int64)
    text = Hashes(np.frombuffer(around.buffers()[2], np.uint8)[offsets[0] : offsets[-1]])
    n = np.diff(offsets) - LENGTH + 1
    row = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    at = offsets[row] - offsets[0] + place
    ends = text.hash(at, GRAM) ^ (text.hash(at + LENGTH - GRAM, GRAM) << np.uint64(1))
    return row, place, text.hash(at, LENGTH).view(np.int64), (ends >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _whole_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in order of ``gram``, cut only where it changes."""
    held = None
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            gram = held.column("gram").to_numpy()
            cut = int(np.searchsorted(gram, gram[-1]))
            if cut:
                yield held.slice(0, cut)
                held = held.slice(cut)
    if held is not None:
        yield held


def _later_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes (from, to) of runs of stretches that occurred earlier, from surroundings in order of gram, doc and at."""
    for rows in _whole_grams(batches):
        row, place, *keys = _stretches(rows.column("around").combine_chunks())
        order = multikey_order(keys)  # equal stretches stay in order, so the first one is the earliest
        later = np.zeros(len(row) + 2, bool)
        later[1 + order[1:]] = np.logical_and.reduce([k[order][1:] == k[order][:-1] for k in keys])
        other = np.concatenate(([True], row[1:] != row[:-1], [True]))
        first = np.flatnonzero(later[1:-1] & (~later[:-2] | other[:-1]))
        last = np.flatnonzero(later[1:-1] & (~later[2:] | other[1:]))
        at = rows.column("at").to_numpy()[row[first]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows.column("doc").to_numpy()[row[first]]), pa.array((at + place[first]).astype(np.int32)), pa.array((at + place[last] + LENGTH).astype(np.int32))],
            names=["doc", "from", "to"],
        )


def _single_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, 1000):
            rows = batch.slice(i, 1000)
            row, place, s, ends = _stretches(rows.column("around"))
            at = (rows.column("at").to_numpy()[row] + place).astype(np.int32)
            yield pa.RecordBatch.from_arrays([rows.column("doc").take(pa.array(row)), *map(pa.array, (at, s, ends))], names=["doc", "at", "s", "ends"])


def _later(around: DataFrame, saved: Saved) -> DataFrame:
    """(doc, from, to): bytes of stretches that occurred earlier, from surroundings (gram, doc, at, around)."""
    frequent = saved(around.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > TOGETHER).select("gram"), "frequent")
    alone = frequent.isEmpty()
    rest = around if alone else around.join(frequent, "gram", "left_anti")
    later = rest.repartition("gram").sortWithinPartitions("gram", "doc", "at").mapInArrow(_later_runs, "doc long, from int, to int")
    if alone:
        return later
    single = around.join(frequent, "gram", "left_semi").select("doc", "at", "around").mapInArrow(_single_stretches, "doc long, at int, s long, ends int")
    single = saved(repeated(single, ["s", "ends"], ["doc", "at"]), "stretches")
    earliest = single.groupBy("s", "ends").agg(F.min(F.struct("doc", "at")).alias("e"), F.count(F.lit(1)).alias("n")).where("n > 1")
    single = single.join(earliest, ["s", "ends"]).where("doc <> e.doc or at <> e.at")
    return later.unionByName(single.select("doc", F.col("at").alias("from"), (F.col("at") + LENGTH).alias("to")))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """What is left of each text without the passages that occur earlier.

    Texts are UTF-8 bytes. A byte goes if a string of 100 bytes covers it that also
    starts earlier: in a document with a smaller ``doc_id``, or earlier in the same one.
    Overlaps count, and strings are judged on the input.

    One row per row of ``documents`` (``doc_id`` long, ``text``): ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs) and ``kept_sha256``. A null text is
    empty. A null ``doc_id`` comes before all others. Rows that share an id
    are ordered by a hash of their text; rows that repeat both count as one document.
    """
    saved = Saved(documents.sparkSession, "repeats")
    text = F.coalesce("text", F.lit(""))
    docs = documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("h"))
    # Ids and text hashes take one sortable column while each id is there once; a null id sorts first.
    lowest = -(1 << 63)
    unique = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty()
    if unique:
        docs = docs.select(F.coalesce("doc_id", F.lit(lowest)).alias("doc"), "doc_id", "text")
    else:
        order = saved(docs.select("doc_id", "h").distinct().repartitionByRange("doc_id", "h").sortWithinPartitions("doc_id", "h")
                      .select("doc_id", "h", F.monotonically_increasing_id().alias("doc")), "order")
        same = docs["doc_id"].eqNullSafe(order["doc_id"]) & (docs["h"] == order["h"])
        docs = docs.join(order, same).select("doc", docs["doc_id"], "text")
    once = docs.select("doc", "text") if unique else docs.select("doc", "text").dropDuplicates(["doc"])

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in pieces(batch.column("text"), _PIECE):
                row, at, *keys = Text(data, offsets).suffixes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(row + first)), pa.array(at.astype(np.int32)), *map(pa.array, keys)],
                    names=["doc", "at", "lead", "gram", "around"],
                )

    # Written first: splitters are sampled in a pass of their own, which would hash all texts once more.
    chosen = saved(once.mapInArrow(suffixes, "doc long, at int, lead long, gram long, around long"), "chosen")
    found = saved(chosen.repartitionByRange("lead", "gram", "around", "doc", "at").mapInArrow(_sorted_bucket, "doc long, at int, copy boolean"), "suffixes")
    saved.drop("chosen")
    places = found.groupBy("doc").agg(  # a document's own places
        F.collect_list(F.when(F.col("copy"), F.col("at"))).alias("copies"), F.collect_list(F.when(~F.col("copy"), F.col("at"))).alias("look")
    )
    suspects = saved(once.join(places, "doc"), "suspects")

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            look = batch.column("look")
            for first, data, offsets in pieces(batch.column("text"), _PIECE):
                t = Text(data, offsets)
                own = look.slice(first, len(offsets) - 1)
                marked = np.zeros(len(data) + 1, bool)
                marked[own.flatten().to_numpy() + np.repeat(offsets[:-1], own.value_lengths().to_numpy())] = True
                # A stretch within surroundings that are a copy was settled with them.
                copies = batch.column("copies").slice(first, len(offsets) - 1)
                text = np.repeat(offsets[:-1], copies.value_lengths().to_numpy())
                c, known = copies.flatten().to_numpy() + text, np.zeros(len(data) + 2, np.int32)
                np.add.at(known, np.maximum(c - _REACH + 1, text), 1)
                np.add.at(known, c + 1, -1)
                open_ = (marked[t.chosen]) & (np.cumsum(known)[t.starts] == 0)
                starts, chosen = t.starts[open_], t.chosen[open_]
                if not len(starts):
                    continue
                # Stretches that choose the same suffix follow each other.
                change = np.flatnonzero(chosen[1:] != chosen[:-1])
                at, to = starts[np.concatenate(([0], change + 1))], starts[np.concatenate((change, [-1]))] + LENGTH
                ends = np.concatenate(([0], np.cumsum(to - at)))
                around = data[np.arange(ends[-1]) + np.repeat(at - ends[:-1], to - at)]
                row = np.searchsorted(offsets, at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(t.hash(chosen[np.concatenate(([0], change + 1))], GRAM).view(np.int64)), batch.column("doc").take(pa.array(row + first)),
                     pa.array((at - offsets[row]).astype(np.int32)),
                     pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(around)])],
                    names=["gram", "doc", "at", "around"],
                )

    around = suspects.where(F.size("look") > 0).select("doc", "text", "copies", "look")
    around = saved(around.mapInArrow(surroundings, "gram long, doc long, at int, around binary"), "surroundings")
    later = _later(around, saved).groupBy("doc").agg(F.collect_list("from").alias("from"), F.collect_list("to").alias("to"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            texts, lists = batch.column("text").to_pylist(), [batch.column(c) for c in ("copies", "from", "to")]
            for i, t in enumerate(texts):
                data = np.frombuffer(t.encode(), np.uint8)
                copies, begin, end = (np.array(x[i].as_py() or [], np.int64) for x in lists)
                change = np.zeros(len(data) + 1, np.int32)
                np.add.at(change, np.concatenate([np.maximum(copies - _REACH + 1, 0), begin]), 1)
                np.add.at(change, np.concatenate([np.minimum(copies + LENGTH, len(data)), end]), -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = int((gone & ~np.concatenate(([False], gone[:-1]))).sum())
                out.append((int(gone.sum()), spans, hashlib.sha256(data[~gone].tobytes()).hexdigest()))
            cols = zip(*out) if out else [()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), *(pa.array(c, k) for c, k in zip(cols, (pa.int64(), pa.int64(), pa.string())))], names=["doc", "n_removed", "n_spans", "sha"]
            )

    marked = suspects.join(later, "doc", "left").where(F.col("from").isNotNull() | (F.size("copies") > 0)).select("doc", "text", "copies", "from", "to")
    removed = marked.mapInArrow(cut, "doc long, n_removed long, n_spans long, sha string")
    whole = docs.select("doc", "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2(F.col("text").cast("binary"), 256).alias("whole"))
    return whole.join(removed, "doc", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"), F.coalesce("sha", "whole").alias("kept_sha256"),
    )
