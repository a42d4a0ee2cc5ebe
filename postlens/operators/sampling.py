"""Reproducible samples of stored posts, uniform or per post type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.schema import TEXT_COLUMNS


def _draw(seed: int) -> Column:
    """A uniform number in [0, 1) per stored row, from the seed, the row's file
    and its place there, so it doesn't depend on how Spark splits the files."""
    h = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return F.pmod(h, F.lit(1 << 53)) / F.lit(float(1 << 53))


def sample_posts(raw: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Each row of a stored Parquet table kept independently with probability
    ``fraction``, without a shuffle; the same seed and table give the same rows."""
    return raw.where(_draw(seed) < fraction).select(*TEXT_COLUMNS)


def stratified_sample(
    raw: DataFrame, per_stratum: int = 1000, stratum: str = "PostTypeId", seed: int = 7
) -> DataFrame:
    """Exactly min(per_stratum, size) rows of every stratum, uniformly
    without replacement; repeated rows are separate rows.

    Every row draws a uniform key; a stratum keeps its ``per_stratum``
    smallest keys. To avoid ranking a whole (possibly huge) stratum in one
    task, rows are first thinned with a per-stratum Bernoulli rate chosen so
    that at least ``per_stratum`` rows survive with overwhelming probability;
    the rare stratum that comes up short is redone from all its rows, so the
    result is exact either way. Only these candidates are shuffled: the rates, one
    row per stratum, are sent to where the table is read.
    """
    keyed = raw.select(*TEXT_COLUMNS, F.col(stratum).alias("_s"), _draw(seed).alias("_u"))
    sizes = keyed.groupBy("_s").agg(F.count(F.lit(1)).alias("_size"))
    # Expected survivors k + 8 sqrt(k) + 32: a shortfall is an 8-sigma event.
    want = per_stratum + 8.0 * per_stratum ** 0.5 + 32.0
    rated = sizes.select(
        F.col("_s").alias("_rs"), "_size", F.least(F.lit(1.0), F.lit(want) / F.col("_size")).alias("_rate")
    )
    joined = keyed.join(F.broadcast(rated), keyed["_s"].eqNullSafe(rated["_rs"]), "inner")
    thinned = joined.where(F.col("_u") < F.col("_rate"))
    survivors = thinned.groupBy(F.col("_s").alias("_vs")).agg(F.count(F.lit(1)).alias("_got"))
    short = (
        rated.join(F.broadcast(survivors), rated["_rs"].eqNullSafe(survivors["_vs"]), "left")
        .where(F.coalesce(F.col("_got"), F.lit(0)) < F.least(F.col("_size"), F.lit(per_stratum)))
        .select(F.col("_rs").alias("_short"))
    )
    redo = joined.join(F.broadcast(short), joined["_s"].eqNullSafe(short["_short"]), "left_semi")
    kept = thinned.join(F.broadcast(short), thinned["_s"].eqNullSafe(short["_short"]), "left_anti")
    candidates = kept.unionByName(redo)
    rank = F.row_number().over(Window.partitionBy("_s").orderBy("_u"))
    return candidates.withColumn("_r", rank).where(F.col("_r") <= per_stratum).select(*TEXT_COLUMNS)
