"""Readers for the stored tables of a post archive.

A data folder holds one Parquet dataset per table: ``post_fields`` (posts as
fifteen text attributes), ``post_deltas`` (later snapshot exports, plus
``SnapshotDate``) and ``dump_lines`` (the raw XML dump, one row per line).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from postlens.schema import typed_posts, typed_posts_with_text
from postlens.workspace import run_folder


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored_table(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where none was finished yet. Other errors are raised."""
    try:
        table = spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return None if table.isEmpty() else table


def read_post_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_fields")


def read_post_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_deltas")


def read_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dump_lines")


def read_typed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed posts table, parsed from ``post_fields`` on the fly."""
    return typed_posts(read_post_fields(spark, data_dir))


def read_typed_posts_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_posts_with_text(read_post_fields(spark, data_dir))


class Stage:
    """Intermediate tables of one job, each written once under a fresh folder of the
    shared workspace and read back, so that later steps don't compute it again."""

    def __init__(self, spark: SparkSession, name: str):
        self.folder = run_folder(spark, name)

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
