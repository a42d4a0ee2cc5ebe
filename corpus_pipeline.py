"""Raw documents to packed training sequences, stage by stage.

Each stage works on what the one before it kept. Its result is written to the
shared folder that ``spark.checkpoint.dir`` names and read again, so a lost
executor costs one stage at most. All stages but the last return documents.

The first stage gives each row a key in a last column, by which the others tell rows
apart: ids may be missing or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import decontamination, exact_copies, near_copies, packing, toxicity
from postlens.llm.runs import Saved
from postlens.llm.tokens import tokenizer_model


def _by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with an id of its own for each row, in order of the given ids, missing ones last."""
    return docs.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(docs.columns[-1]).alias("row_key")).alias("doc_id"), "text")


def _keep(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents that ``rows`` names by the ids of ``_by_row``."""
    key = docs.columns[-1]
    return docs.join(rows.select(F.col("doc_id.row_key").alias(key)), key, "left_semi").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't flag, each with its key."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    # Other columns travel under plain names, so that none clashes with those of the scores.
    short = {c: c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)}
    scored = toxicity.toxicity(docs.withColumnsRenamed(short), labels, also=[x for x in short.values() if x != "doc_id"])
    key = "row_key"
    while key in map(str.lower, docs.columns):
        key += "_"
    return scored.where("predicted = 0").select(*[F.col(x).alias(c) for c, x in short.items()], F.monotonically_increasing_id().alias(key))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose texts are equal but for white space."""
    return _keep(docs, exact_copies.exact_copies(_by_row(docs)).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    groups = near_copies.near_copies(_by_row(docs), k=5, percent=80)
    return _keep(docs, groups.where("doc_id.row_key = component_id.row_key"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.without_benchmark(docs, benchmark, key=docs.columns[-1]).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document lies in training sequences of 2048 tokens."""
    model = tokenizer_model(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.packed(docs, model, room=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the packed pieces."""
    saved, docs = Saved(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, sf_dir), f"stage-{i + 1}")
    return docs
