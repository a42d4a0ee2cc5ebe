"""Equal rows found by sorting, without ever putting one value's rows in one task.

Rows are range-partitioned and sorted by a value *and* a tie-breaker, so a
value that a third of all rows share spreads over many tasks. Each task sees
its rows in order and compares neighbours; what only the next or previous task
could tell is settled from the first and last row of each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.workspace import run_folder


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Saved:
    """Tables written under one fresh folder of the shared workspace and read
    back: lineage ends there, and a lost executor costs one table at most.

    The shuffle files behind a table go as soon as it is written. Otherwise those of
    all steps would stay on disk until the driver happens to collect its garbage."""

    def __init__(self, spark, name: str):
        self.spark = spark
        self.folder = run_folder(spark, name)

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        path, before = f"{self.folder}/{name}", self.spark.conf.get(_CLEANUP, "false")
        self.spark.conf.set(_CLEANUP, "true")
        try:
            df.write.parquet(path, compression="zstd")
        finally:
            self.spark.conf.set(_CLEANUP, before)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table written here, once no later step reads it."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def in_order(df: DataFrame, keys: list[str], ties: list[str]) -> DataFrame:
    """``df`` range-partitioned and sorted by ``keys``, then ``ties``."""
    return df.repartitionByRange(*keys, *ties).sortWithinPartitions(*keys, *ties)


def _changes(batch: pa.RecordBatch, keys: list[str], last: list | None) -> np.ndarray:
    """Per row: does its key differ from the row before it?"""
    n = batch.num_rows
    new = np.zeros(n, bool)
    for i, k in enumerate(keys):
        col = batch.column(k)
        if n > 1:
            new[1:] |= pc.not_equal(col.slice(1), col.slice(0, n - 1)).to_numpy(zero_copy_only=False)
        new[0] |= last is None or col[0].as_py() != last[i]
    return new


def _last(batch: pa.RecordBatch, keys: list[str]) -> list:
    return [batch.column(k)[batch.num_rows - 1].as_py() for k in keys]


def _once(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.RecordBatch]:
    """Of rows in order, the first of those that are equal in ``columns``."""
    last = None
    for batch in batches:
        if batch.num_rows:
            new = _changes(batch, columns, last)
            last = _last(batch, columns)
            yield batch.filter(pa.array(new))


def repeated(df: DataFrame, keys: list[str], ties: list[str], once: bool = False) -> DataFrame:
    """The rows whose ``keys`` (never null) another row shares. With ``once``, rows
    that are equal in ``ties`` (never null) as well count as one.

    The first and last row of each task are kept as well, since their equals
    may lie in the next task; count the survivors where that matters.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row so far, kept back until its successor is known
        held_new = True
        first = True
        for batch in _once(batches, [*keys, *ties]) if once else batches:
            if not batch.num_rows:
                continue
            new = _changes(batch, keys, held and _last(held, keys))
            if held is not None and not (held_new and new[0]):
                yield held
            alone = new.copy()
            alone[:-1] &= new[1:]
            stay = ~alone
            if first:
                stay[0] = True
            stay[-1] = False
            if first and batch.num_rows == 1:
                new[0] = False  # the task's first row always stays
            first = False
            held, held_new = batch.slice(batch.num_rows - 1), bool(new[-1])
            if stay.any():
                yield batch.filter(pa.array(stay))
        if held is not None:
            yield held

    return in_order(df, keys, ties).mapInArrow(keep, df.schema)


def named(df: DataFrame, key: str, ties: list[str], saved: Saved, step: str) -> DataFrame:
    """``df`` with ``key`` (binary, never null) replaced by ``name``: a long that
    equal keys share and different keys never do, ascending in key order."""
    rest = [f for f in df.schema.fields if f.name != key]
    schema = T.StructType(
        [*rest, T.StructField("_run", T.LongType()), T.StructField("_task", T.IntegerType()), T.StructField("_edge", T.BinaryType())]
    )

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, run, last, held = TaskContext.get().partitionId(), -1, None, None

        def out(batch, runs, edge):
            cols = [batch.column(f.name) for f in rest]
            cols += [pa.array(runs, pa.int64()), pa.array(np.full(len(runs), task, np.int32)), pa.array(edge, pa.binary())]
            return pa.RecordBatch.from_arrays(cols, names=schema.names)

        for batch in batches:
            if not batch.num_rows:
                continue
            if held is not None:
                yield out(*held)
            runs = run + np.cumsum(_changes(batch, [key], last))
            edge = [None] * batch.num_rows
            if last is None:
                edge[0] = batch.column(key)[0].as_py()
            run, last, held = int(runs[-1]), _last(batch, [key]), (batch, runs, edge)
        if held is not None:
            held[2][-1] = last[0]
            yield out(*held)

    rows = saved(in_order(df, [key], ties).mapInArrow(number, schema), step)
    # One row per task: where its runs start, one less if its first run goes on from the task before.
    tasks = (
        rows.where("_edge is not null").groupBy("_task")
        .agg(F.min_by("_edge", "_run").alias("first"), F.max_by("_edge", "_run").alias("last"), (F.max("_run") + 1).alias("n"))
    )
    by_task = Window.orderBy("_task")
    goes_on = F.coalesce(F.col("first") == F.lag("last").over(by_task), F.lit(False)).cast("long")
    tasks = tasks.withColumn("goes_on", goes_on).select(
        "_task", (F.sum(F.col("n") - F.col("goes_on")).over(by_task) - F.col("n")).alias("_start")
    )
    return rows.join(F.broadcast(tasks), "_task").select(*[f.name for f in rest], (F.col("_start") + F.col("_run")).alias("name"))
