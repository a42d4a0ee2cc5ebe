"""Token shards in training order.

Documents become sequences of fixed length, and a keyed permutation gives each
sequence its place in the training order. It is a Feistel network over the next
power of four; numbers outside the range are permuted again until they fall into
it (cycle walking). So the order needs no shuffled list, and a sequence's place can
be computed from its number and the key alone. Shards hold fixed-size records in
that order: a reader starts or resumes at any place by seeking.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.runs import Saved
from postlens.llm.shingles import mix
from postlens.llm.tokens import encoder

PASSES = 4  # shards are written in so many passes, so that only a part of all sequences is on its way at a time
_ROUNDS = 6


def permuted(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """A permutation of 0 ... n-1 that ``key`` selects, applied to ``numbers``."""
    half = np.uint64(max(1, -(-(n - 1).bit_length() // 2)))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, _ROUNDS + 1, dtype=np.uint64) + np.uint64(key))
    out, walking = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(walking):
        x = out[walking]
        left, right = x >> half, x & low
        for k in keys:
            left, right = right, left ^ (mix(right + k) & low)
        out[walking] = left << half | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def id_type(model: str) -> str:
    """How shards write an id: little-endian, unsigned, 16 bits if the vocabulary allows."""
    return "<u2" if encoder(model).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


def training_shards(documents: DataFrame, model: str, length: int = 2048, key: int = 1, shard_bytes: int = 32 << 20) -> DataFrame:
    """Write ``documents`` as token shards in a random but reproducible order.

    ``model`` is the content of a tokenizer file. Each document is its ids, then id 0;
    documents follow each other within a task's rows, cut every ``length`` ids, and
    the last sequence of a task is filled up with id 0. ``id_type`` tells how ids are written.

    One row per sequence: ``slot`` (its place, 0 to the number of sequences - 1),
    ``shard`` (file), ``offset`` (byte in it), ``n_tokens`` (without filling), ``ids_crc32``
    and ``doc_ids``. Null and empty texts are id 0 alone; every row counts, whatever its id.
    """
    spark = documents.sparkSession
    saved = Saved(spark, "shards")
    sent = spark.sparkContext.broadcast(model)
    doc_type = documents.schema["doc_id"].dataType.simpleString()
    kind = id_type(model)
    stride = np.dtype(kind).itemsize * length

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, task, number = encoder(sent.value), TaskContext.get().partitionId(), 0
        left, owners = bytearray(), []  # owners: (id, byte at which its ids end)
        for frame in frames:
            out = []
            for i, ids in zip(frame["doc_id"].array, encode(frame["text"].tolist())):
                left += np.frombuffer(ids + bytes(4), "<u4").astype(kind).tobytes()
                owners.append((None if pd.isna(i) else i, len(left)))
                at = 0
                while len(left) - at >= stride:
                    out.append((task, number, length, bytes(left[at : at + stride]), [d for d, end in owners if end > at and (end <= at + stride or d == owners[-1][0])]))
                    at, number = at + stride, number + 1
                del left[:at]
                owners = [(d, end - at) for d, end in owners if end > at]
            yield pd.DataFrame(out, columns=["task", "number", "n_tokens", "ids", "doc_ids"])
        if left:
            last = (task, number, len(left) * length // stride, bytes(left).ljust(stride, b"\0"), [d for d, _ in owners])
            yield pd.DataFrame([last], columns=["task", "number", "n_tokens", "ids", "doc_ids"])

    rows = saved(documents.select("doc_id", "text").mapInPandas(cut, f"task int, number long, n_tokens int, ids binary, doc_ids array<{doc_type}>"), "sequences")
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = rows.groupBy("task").agg(F.count(F.lit(1)).alias("n"))  # one row per task
    n = tasks.agg(F.sum("n")).first()[0] or 0
    tasks = tasks.select("task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    slot = F.pandas_udf(lambda x: pd.Series(permuted(x.to_numpy(), n, key)), "long")
    per_shard = max(1, shard_bytes // stride)
    folder = f"{saved.folder}/tokens"
    where, name = fs.FileSystem.from_uri(folder)
    where.create_dir(name)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt, open_, path, shard = TaskContext.get().taskAttemptId(), None, "", -1
        for batch in batches:
            shards, offsets = [], []
            slots, ids = batch.column("slot").to_numpy(), batch.column("ids").to_pylist()
            for s, data in zip(slots.tolist(), ids):
                if s // per_shard != shard:
                    if open_:
                        open_.close()
                    shard = s // per_shard
                    # A repeated attempt writes another file; the result names those of finished tasks.
                    path = f"{folder}/{shard:08}-{attempt}.ids"
                    where, name = fs.FileSystem.from_uri(path)
                    open_ = where.open_output_stream(name)
                open_.write(data)
                shards.append(path), offsets.append(s % per_shard * stride)
            crc = pa.array([zlib.crc32(x) for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("slot"), pa.array(shards, pa.string()), pa.array(offsets, pa.int64()), batch.column("n_tokens"), crc, batch.column("doc_ids")],
                names=["slot", "shard", "offset", "n_tokens", "ids_crc32", "doc_ids"],
            )
        if open_:
            open_.close()

    placed = rows.join(F.broadcast(tasks), "task").select(slot(F.col("before") + F.col("number")).alias("slot"), "n_tokens", "ids", "doc_ids")
    schema = f"slot long, shard string, offset long, n_tokens int, ids_crc32 long, doc_ids array<{doc_type}>"
    shards = max(1, -(-n // per_shard))
    at_once, index = -(-shards // PASSES), []
    for first in range(0, shards, at_once):
        start = first * per_shard
        part = placed.where(F.col("slot").between(start, start + at_once * per_shard - 1))
        ordered = part.repartitionById(at_once, F.expr(f"int((slot - {start}) div {per_shard})")).sortWithinPartitions("slot")
        index.append(saved(ordered.mapInArrow(write, schema), f"index-{first}"))
    return reduce(DataFrame.unionByName, index)


def read_from(index: DataFrame, slot: int, kind: str, length: int = 2048) -> Iterator[np.ndarray]:
    """The sequences from place ``slot`` on, in training order, read shard by shard; ``kind`` as of ``id_type``."""
    shards = index.where(F.col("slot") >= slot).groupBy("shard").agg(F.min("slot").alias("slot"), F.min("offset").alias("offset")).orderBy("slot")
    for r in shards.toLocalIterator():
        where, name = fs.FileSystem.from_uri(r["shard"])
        with where.open_input_file(name) as file:
            file.seek(r["offset"])
            while data := file.read(np.dtype(kind).itemsize * length):
                yield np.frombuffer(data, kind)
