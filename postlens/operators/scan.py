"""Ordered scans and exact medians that stay parallel on skewed data.

A running aggregate "over all rows before this one" is naturally a window
with no partition, which Spark runs in a single task. :func:`prefix_before`
splits the order into fixed-width blocks instead: each block is summarised
by an ordinary grouped aggregate, the (small) table of block summaries is
scanned, and each row then needs only a window inside its own block. The
work is spread over all blocks however long the sequence is.

:func:`exact_median` gets the exact middle value per group from the counts
of distinct values, so no group's values are ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def prefix_before(
    df: DataFrame,
    order: str,
    value: str,
    how: str,
    out: str,
    partition: Sequence[str] = (),
    block: int | None = None,
) -> DataFrame:
    """Add ``out``: the ``how`` aggregate of ``value`` over the rows whose
    ``order`` is strictly smaller, within the same ``partition`` values.

    ``how`` is ``"max"``, ``"sum"`` (null when nothing precedes) or
    ``"last"`` (the non-null value with the largest smaller order).
    ``order`` must be an integral column; ``block`` is the width of the
    order ranges scanned independently (``DEFAULT_BLOCK`` when not given).
    """
    return prefix_scans(df, order, [(value, how, out)], partition, block)


def prefix_scans(
    df: DataFrame,
    order: str,
    specs: Sequence[tuple[str, str, str]],
    partition: Sequence[str] = (),
    block: int | None = None,
    null_safe: bool = True,
) -> DataFrame:
    """Several :func:`prefix_before` scans over the same order in one pass:
    one grouped summary per block, one scan of the block table, one join
    and one window per block. ``specs`` holds (value, how, out) triples.

    A ``_blk`` column already in ``df`` (``order div block``) is reused and
    kept, so consecutive scans share one partitioning. With
    ``null_safe=False`` the partition keys must never be null; the block
    join is then a plain equi-join that keeps the existing partitioning."""
    for _, how, _ in specs:
        if how not in ("max", "sum", "last"):
            raise ValueError(f"unsupported scan: {how}")
    keys = list(partition)
    o = F.col(order)
    width = int(block or DEFAULT_BLOCK)
    d = df if "_blk" in df.columns else df.withColumn("_blk", F.expr(f"`{order}` div {width}"))

    summaries = []
    for i, (value, how, _) in enumerate(specs):
        v = F.col(value)
        if how == "max":
            summaries.append(F.max(v).alias(f"_bs{i}"))
        elif how == "sum":
            summaries.append(F.sum(v).alias(f"_bs{i}"))
        else:
            summaries.append(F.max_by(v, F.when(v.isNotNull(), o)).alias(f"_bs{i}"))
    blocks = d.groupBy(*keys, "_blk").agg(*summaries)
    before_blocks = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        *keys, "_blk",
        *[_scan(F.col(f"_bs{i}"), how, before_blocks).alias(f"_bp{i}") for i, (_, how, _) in enumerate(specs)],
    )

    before_rows = (
        Window.partitionBy(*keys, "_blk").orderBy(o).rangeBetween(Window.unboundedPreceding, -1)
    )
    if null_safe:
        joined = _join_null_safe(d, blocks, [*keys, "_blk"])
    else:
        joined = d.join(blocks, [*keys, "_blk"], "left")
    outs = []
    for i, (value, how, out) in enumerate(specs):
        within, bp = _scan(F.col(value), how, before_rows), F.col(f"_bp{i}")
        if how == "max":
            combined = F.greatest(within, bp)
        elif how == "sum":
            combined = F.when(within.isNull() & bp.isNull(), F.lit(None)).otherwise(
                F.coalesce(within, F.lit(0)) + F.coalesce(bp, F.lit(0))
            )
        else:
            combined = F.coalesce(within, bp)
        outs.append(combined.alias(out))
    return joined.select(*df.columns, *outs)


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys`` where null keys match each other."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def _scan(v: Column, how: str, w: Window) -> Column:
    if how == "max":
        return F.max(v).over(w)
    if how == "sum":
        return F.sum(v).over(w)
    return F.last(v, ignorenulls=True).over(w)


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Per group of ``keys``: the middle of the sorted non-null ``value``s,
    the mean of the two middle ones for an even count, as a double.

    Works on (group, value, count) triples: a block-wise running count over
    each group's distinct values (:func:`prefix_scans`, so a huge group is
    spread over many tasks) locates the middle positions. ``value`` must be
    integral. Groups without values give no row.
    """
    keys = list(keys)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, F.col(value).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    before = prefix_scans(counts, "_v", [("_c", "sum", "_lo")], partition=keys)
    totals = counts.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    cum = _join_null_safe(before, totals, keys)
    first = F.coalesce(F.col("_lo"), F.lit(0)) + 1
    last = first + F.col("_c") - 1
    lo_pos = F.expr("(_n + 1) div 2")
    hi_pos = F.expr("_n div 2 + 1")
    covers_lo = (first <= lo_pos) & (lo_pos <= last)
    covers_hi = (first <= hi_pos) & (hi_pos <= last)
    picked = cum.where(covers_lo | covers_hi)
    return picked.groupBy(*keys).agg(
        (
            (F.max(F.when(covers_lo, F.col("_v"))).cast("double")
             + F.max(F.when(covers_hi, F.col("_v"))).cast("double")) / 2.0
        ).alias(out)
    )
