"""Packing of documents into sequences of fixed length, with little padding.

Only the histogram of lengths matters for a packing, and it has one count per
possible length however many documents there are. A linear program over
*configurations* (which lengths share a sequence) is solved on it: multiplicative
weights price lengths that are still poorly covered, and a knapsack dynamic
program finds the best configuration at these prices. The rounded solution is
filled up by best fit. Every document then looks up its place from its length
and its rank among documents of that length.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.llm.runs import Saved
from postlens.llm.tokens import encoder

_CLASSES = 128  # lengths are rounded up to so many sizes while configurations are sought
_STEPS = 800
_RATE = 2.0
_TEXTS = 500  # of a batch, so many texts are held as Python strings at a time


def _best_configuration(price: np.ndarray) -> Counter:
    """Sizes (1 to n) of greatest total price that fit n together: an unbounded knapsack."""
    n = len(price) - 1
    value, last = np.zeros(n + 1), np.zeros(n + 1, int)
    for room in range(1, n + 1):
        worth = price[1 : room + 1] + value[room - 1 :: -1]
        last[room] = worth.argmax() + 1
        value[room] = worth[last[room] - 1]
    out, room = Counter(), n
    while room:
        if price[last[room]] > 0:
            out[int(last[room])] += 1
        room -= last[room]
    return out


def configurations(demand: np.ndarray) -> list[tuple[Counter, float]]:
    """A near-optimal fractional covering of ``demand`` (index: size) by configurations."""
    n = len(demand) - 1
    sizes, there = np.arange(n + 1), demand > 0
    covered, amount = np.zeros(n + 1), defaultdict(float)
    for _ in range(_STEPS if there.any() else 0):
        config = _best_configuration(np.where(there, sizes / n * np.exp(-_RATE * covered), 0))
        times = min(demand[s] / c for s, c in config.items()) / 4
        amount[tuple(sorted(config.items()))] += times
        for s, c in config.items():
            covered[s] += c * times / demand[s]
    scale = 1 / max(1.0, covered.max())  # no size is used more often than it occurs
    return [(Counter(dict(c)), x * scale) for c, x in amount.items()]


Packing = list[tuple[int, int, int, int, int]]


def sequences(packing: Packing) -> int:
    return max((first + n for _, _, first, _, n in packing), default=0)


def pack(counts: dict[int, int], room: int) -> Packing:
    """A packing of ``counts`` (length: how many) into sequences of ``room`` tokens.

    Rows (length, first rank, first sequence, offset, how many): the documents of
    this length from this rank on lie at this offset of consecutive sequences.

    Rounding the program may cost a sequence that best fit alone would save, and the
    other way round, so the tighter of both packings counts.
    """
    left = np.zeros(room + 1, np.int64)
    for length, c in counts.items():
        left[length] = c
    unit = math.ceil(room / _CLASSES)
    demand = np.zeros(room // unit + 1)
    for length in range(1, room):
        if -(-length // unit) < len(demand):
            demand[-(-length // unit)] += left[length]
    return min((_filled(left.copy(), room, unit, c) for c in (configurations(demand), [])), key=sequences)


def _filled(left: np.ndarray, room: int, unit: int, planned: list[tuple[Counter, float]]) -> Packing:
    """The ``planned`` configurations as often as they can be filled exactly, and best fit for the rest."""
    open_: list[list[list]] = [[] for _ in range(room + 1)]  # by free tokens: [how many sequences, (length, offset)...]

    for config, times in planned:
        times = int(times)
        while times > 0:
            use, full = Counter(), True
            for size, c in config.items():
                for length in range(min(size * unit, room), (size - 1) * unit, -1):
                    take = min(c, int(left[length]))
                    use[length] += take
                    c -= take
                    if not c:
                        break
                full &= not c
            use = +use
            gap = room - sum(x * c for x, c in use.items())
            longer = next((x for x in use if gap and left[x + gap] > use[x + gap]), None)
            if longer:  # lengths were rounded up: one of them can take up what that left free
                use[longer] -= 1
                use[longer + gap] += 1
                use = +use
            if not full or gap and not longer:
                break  # best fit does the rest
            now = min(times, *(int(left[x]) // c for x, c in use.items()))
            items, offset = [], 0
            for length, c in use.items():
                left[length] -= now * c
                for _ in range(c):
                    items.append((length, offset))
                    offset += length
            open_[room - offset].append([now, items])
            times -= now

    for length in range(room, 0, -1):
        free = length
        while left[length]:
            while free <= room and not open_[free]:
                free += 1
            if free > room:  # nothing fits: open new sequences, each with as many as it holds
                each = min(room // length, int(left[length]))
                now = int(left[length]) // each
                open_[room - each * length].append([now, [(length, i * length) for i in range(each)]])
                left[length] -= now * each
                free = length
                continue
            number, items = open_[free].pop()
            each = min(free // length, int(left[length]))
            now = min(number, int(left[length]) // each)
            if now < number:
                open_[free].append([number - now, items])
            open_[free - each * length].append([now, items + [(length, room - free + i * length) for i in range(each)]])
            left[length] -= now * each

    rows, rank, sequence = [], Counter(), 0
    for number, items in (g for groups in open_ for g in groups):
        for length, offset in items:
            rows.append((length, rank[length], sequence, offset, number))
            rank[length] += number
        sequence += number
    return rows


def _pieces(documents: DataFrame, model: str, room: int) -> DataFrame:
    made = T.StructType.fromDDL("piece int, start long, length long, ids_crc32 long, _task int, _rank long")
    schema = T.StructType([documents.schema["doc_id"], *made])
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, ranks, task = encoder(sent.value), Counter(), TaskContext.get().partitionId()
        types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        for batch in (b.slice(at, _TEXTS) for b in batches for at in range(0, b.num_rows, _TEXTS)):
            rows = []
            for row, ids in enumerate(encode(batch.column("text").to_pylist())):
                ids += bytes(4)
                n, at, piece = len(ids) // 4, 0, 0
                while at < n:
                    length = (n - at) % room or room
                    rows.append((row, piece, at, length, zlib.crc32(ids[4 * at : 4 * (at + length)]), task, ranks[length]))
                    ranks[length] += 1
                    at, piece = at + length, piece + 1
            row, *cols = zip(*rows)  # each text has a piece at least
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), *map(pa.array, cols, types)], names=schema.names)

    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def packed(documents: DataFrame, model: str, room: int = 2048) -> DataFrame:
    """Where each document lies when all are packed into sequences of ``room`` tokens.

    ``model`` is the content of a tokenizer file. A document is its token ids, then
    id 0; a null or empty text is id 0 alone. Only documents longer than ``room``
    are cut, into full sequences after a first piece of what is left over.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    unsigned 32-bit numbers), ``sequence_id`` and ``offset`` in it. Sequences have
    no gaps. Each row of ``documents`` is packed, whatever its id; null ids stay null.
    """
    saved = Saved(documents.sparkSession, "packing")
    pieces = saved(_pieces(documents, model, room), "pieces")
    by_task = pieces.groupBy("_task", "length").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = by_task.select("_task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    # At most one count per length from 1 to room.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = np.array(sorted(pack(counts, room)), np.int64).reshape(-1, 5)
    sent = documents.sparkSession.sparkContext.broadcast(plan)
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = T.StructType([*(pieces.schema[c] for c in names), *T.StructType.fromDDL("sequence_id long, offset long")])

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plan = sent.value
        key = plan[:, 0] << 44 | plan[:, 1]
        for frame in frames:
            rank = (frame["_rank"] + frame["_before"]).to_numpy()
            at = np.searchsorted(key, frame["length"].to_numpy() << 44 | rank, "right") - 1
            yield frame[names].assign(sequence_id=plan[at, 2] + rank - plan[at, 1], offset=plan[at, 3])

    return pieces.join(by_task, ["_task", "length"]).mapInPandas(place, schema)
