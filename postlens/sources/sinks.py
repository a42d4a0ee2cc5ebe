"""Writers for the typed posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.schema import TYPED_COLUMNS

PARTITION_COLUMNS = ("post_type_id", "creation_year")


def write_posts(posts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the typed posts as Parquet; by default never replaces a table."""
    posts.write.mode(mode).parquet(path)


def read_posts(spark, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_posts_partitioned(posts: DataFrame, path: str) -> DataFrame:
    """Store typed posts partitioned by post type and creation year, so
    queries filtering on either read only matching folders.

    A rerun replaces only the partitions its input touches (dynamic partition
    overwrite); other partitions stay. Rows are rebalanced by
    partition before the write, so the number of files follows the size of the
    data; adaptive execution splits a huge partition over many tasks. Returns the stored table with its columns in schema order.
    """
    with_year = posts.withColumn("creation_year", F.year("creation_date").cast("int"))
    with_year = with_year.hint("rebalance", *[F.col(c) for c in PARTITION_COLUMNS])
    (
        with_year.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )
    stored = posts.sparkSession.read.parquet(path)
    return stored.select(
        *[F.col(c).cast("int") if c == "post_type_id" else F.col(c) for c in TYPED_COLUMNS],
        F.col("creation_year").cast("int"),
    )
