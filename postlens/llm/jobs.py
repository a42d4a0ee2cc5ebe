"""Each corpus operation bound to a data folder: ``job(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from postlens.llm import archives, decontamination, filter_audit
from postlens.llm import exact_copies as copies
from postlens.llm import licenses, line_overlap, middle
from postlens.llm import near_copies as near
from postlens.llm import neighbours, packing, repeats, shards
from postlens.llm import toxicity as toxic
from postlens.llm.tokens import tokenizer_model


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return tokenizer_model(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word shingles."""
    return near.near_copies(_table(spark, data_dir, "documents"), k=3, percent=90)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in training sequences of 2048 tokens."""
    return packing.packed(_table(spark, data_dir, "documents"), _tokenizer(), room=2048)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which of each group stays."""
    return copies.exact_copies(_table(spark, data_dir, "documents"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, learned from the labelled ones."""
    return toxic.toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, edited ones included."""
    return decontamination.benchmark_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token shards in training order, with where each sequence lies."""
    return shards.training_shards(_table(spark, data_dir, "documents"), _tokenizer())


def overlapping_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lines of each document repeat an earlier document's, in order."""
    return line_overlap.overlapping_lines(_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which licence notices."""
    return licenses.license_notices(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that occur earlier."""
    return repeats.repeated_passages(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All web pages written as WARC archives and read back."""
    return archives.archived(_table(spark, data_dir, "pages"))


def middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text with its middle moved to the end, as digests of the new and the rebuilt text."""
    return middle.with_digests(middle.fill_in_middle(_table(spark, data_dir, "documents")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector, by id."""
    return neighbours.nearest_neighbours(_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0", k=20)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove in each of their 120 orders, by source."""
    return filter_audit.filter_audit(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
