"""Ingest and export: dump to Parquet, size-bounded subsets, XML export.

All of them are ordinary Spark jobs: the dump is read as lines, cut into
records in parallel (:mod:`postlens.sources.dump`), parsed once with
``from_xml`` and written with the DataFrame writer. Nothing passes through
the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.parse import bracket_list, tag_words
from postlens.operators.scan import prefix_before
from postlens.schema import ARCHIVE_TEXT_COLUMNS, TEXT_COLUMNS, typed_archive_posts, typed_posts
from postlens.sources.dump import (
    cut_records, has_xml_forbidden_chars, parse_records, read_dump_files, row_element,
)
from postlens.sources.tables import Stage

XML_DECLARATION = '<?xml version="1.0" encoding="utf-8"?>'
SUBSET_BUDGET = 10_000_000


def parsed_records(lines: DataFrame, order: str | None = None) -> DataFrame:
    """Records of the dump with their fifteen attributes and well-formedness."""
    return parse_records(cut_records(lines, order))


def prepare_posts(
    lines: DataFrame, out_path: str, reject_path: str, mode: str = "errorifexists",
    typed: Callable[[DataFrame], DataFrame] = typed_posts,
) -> DataFrame:
    """Convert dump lines into the typed posts table (Parquet at ``out_path``)
    and write malformed records with file, line and position to
    ``reject_path``. With the default mode an existing table is never
    replaced; pass ``mode="overwrite"`` to replace it. ``typed`` turns the
    fifteen texts into the stored columns. Returns the table."""
    recs = parsed_records(lines).persist()
    try:
        typed(recs.where("well_formed").select(*TEXT_COLUMNS)).write.mode(mode).parquet(out_path)
        recs.where(~F.col("well_formed")).select("file", "line_no", "seq", "record").write.mode(mode).parquet(
            reject_path
        )
    finally:
        recs.unpersist()
    spark = lines.sparkSession
    return spark.read.parquet(out_path)


def ingest_xml(
    spark: SparkSession, path: str, out_path: str, reject_path: str, overwrite: bool = False
) -> DataFrame:
    """Load the XML dump file, or folder of files, at ``path`` into a typed posts
    table at ``out_path`` that keeps parents, bodies and all other known attributes.

    Malformed records go to ``reject_path`` with their file and line. An existing
    table is only replaced with ``overwrite``. Returns the stored table.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    records = cut_records(read_dump_files(spark, path))
    good = parse_records(records, ARCHIVE_TEXT_COLUMNS).where("well_formed")
    typed_archive_posts(good).write.mode(mode).parquet(out_path)
    bad = parse_records(records, []).where("not well_formed")
    bad.select("file", "line_no", "seq", "record").write.mode(mode).parquet(reject_path)
    return spark.read.parquet(out_path)


def archive_posts(lines: DataFrame, order: str | None = None) -> DataFrame:
    """Typed posts with all attributes, of each well-formed record of dump lines;
    with ``order`` (see :func:`cut_records`) also their ``dump_pos``."""
    good = parse_records(cut_records(lines, order), ARCHIVE_TEXT_COLUMNS).where("well_formed")
    return typed_archive_posts(good, *(["dump_pos"] if order else []))


def literal_posts(records: DataFrame) -> DataFrame:
    """The fifteen texts as the original ingest stored them: a missing
    LastEditDate takes the CreationDate text, and Tags becomes its lossy
    words rendered '[a, b]'."""
    cols = []
    for c in TEXT_COLUMNS:
        if c == "LastEditDate":
            cols.append(F.coalesce(F.col(c), F.col("CreationDate")).alias(c))
        elif c == "Tags":
            cols.append(bracket_list(tag_words(F.col(c))).alias(c))
        else:
            cols.append(F.col(c))
    return records.select(*cols)


def prepare_posts_literal(lines: DataFrame, out_path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the literal text table for well-formed records; returns it."""
    literal_posts(parsed_records(lines).where("well_formed")).write.mode(mode).parquet(out_path)
    return lines.sparkSession.read.parquet(out_path)


def subset_plan(lines: DataFrame, order: str, budget: int = SUBSET_BUDGET) -> DataFrame:
    """Well-formed records in dump order with their size and the sizes of
    the kept records before them; a record is kept while the bytes before it
    are at most ``budget``, so the record crossing the budget is kept too.

    (file, seq, bytes, before, record, dump_pos); ``order`` orders all lines
    of the dump.
    """
    good = parsed_records(lines, order).where("well_formed").select(
        "file", "seq", "record", "dump_pos",
        (F.octet_length(F.trim(F.col("record"), F.lit(" \t\r\n"))) + 1).cast("bigint").alias("bytes"),
    )
    # Positions and sizes decide; then only the text of what is kept is read again.
    sizes = Stage(lines.sparkSession, "subset_plan")(good.select("dump_pos", "bytes"), "sizes")
    before = prefix_before(sizes, "dump_pos", "bytes", "sum", "before").select(
        "dump_pos", F.coalesce(F.col("before"), F.lit(0)).cast("bigint").alias("before")
    ).where(F.col("before") <= budget)
    last = before.agg(F.max("dump_pos")).first()[0]
    return good.where(F.col("dump_pos") <= F.lit(last).cast("bigint")).join(before, "dump_pos").select(
        "file", "seq", "bytes", "before", "record", "dump_pos"
    )


def write_subset_xml(kept: DataFrame, path: str) -> None:
    """Write kept records as one XML document, replacing earlier output.

    The subset is bounded by its byte budget, so gathering it into the one
    task that writes the single document is bounded too.
    """
    spark = kept.sparkSession
    head = spark.createDataFrame([(-2, XML_DECLARATION), (-1, "<posts>")], "dump_pos long, value string")
    tail = spark.createDataFrame([(1 << 62, "</posts>")], "dump_pos long, value string")
    body = kept.select("dump_pos", F.concat(F.lit("  "), F.trim(F.col("record"), F.lit(" \t\r\n"))).alias("value"))
    doc = head.unionByName(body).unionByName(tail).repartition(1).sortWithinPartitions("dump_pos")
    doc.select("value").write.mode("overwrite").text(path)


def extract_subset(lines: DataFrame, order: str, out_path: str, budget: int = SUBSET_BUDGET) -> DataFrame:
    """Cut a size-bounded prefix of the dump and write it as an XML dump.

    Writes ``{out_path}/manifest`` (the kept records, Parquet) and
    ``{out_path}/document`` (the XML document), replacing earlier output;
    returns (file, seq, bytes, before) of the kept records. The kept set is
    bounded by the budget, so it is materialised once and both outputs and
    the result read from it.
    """
    spark = lines.sparkSession
    subset_plan(lines, order, budget).write.mode("overwrite").parquet(f"{out_path}/manifest")
    kept = spark.read.parquet(f"{out_path}/manifest")
    write_subset_xml(kept, f"{out_path}/document")
    return kept.select("file", "seq", "bytes", "before")


def _documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    # Wraps each partition's rows into one complete document.
    yield pd.DataFrame({"value": [XML_DECLARATION, "<posts>"]})
    for b in batches:
        yield b[["value"]]
    yield pd.DataFrame({"value": ["</posts>"]})


def export_posts_xml(raw: DataFrame, path: str, reject_path: str | None = None) -> DataFrame:
    """Write stored posts as XML dump documents (one per output file) and
    return what was written, read back with the dump reader.

    Rows holding a character XML 1.0 cannot carry are not written; with
    ``reject_path`` they are saved there.
    """
    cols = [c for c in raw.columns if c in TEXT_COLUMNS]
    bad = F.lit(False)
    for c in cols:
        bad = bad | F.coalesce(has_xml_forbidden_chars(F.col(c)), F.lit(False))
    flagged = raw.withColumn("_bad", bad)
    if reject_path:
        flagged.where("_bad").drop("_bad").write.mode("errorifexists").parquet(reject_path)
    elements = flagged.where(~F.col("_bad")).select(row_element(cols).alias("value"))
    docs = elements.mapInPandas(_documents, "value string")
    docs.write.mode("errorifexists").text(path)
    return read_posts_xml(raw.sparkSession, path)


def read_posts_xml(spark: SparkSession, path: str) -> DataFrame:
    """The fifteen texts of every well-formed row of XML dump files."""
    return parse_records(cut_records(read_dump_files(spark, path))).where("well_formed").select(*TEXT_COLUMNS)
