"""Exact copies by deterministic block naming.

Each text, without its white space, is cut into fixed-size blocks. Sorting all
blocks gives every distinct block an integer name. Neighbouring names are then
paired, and the pairs sorted and named in turn, until one name is left for each
document. Names compare contents, not hashes, so two documents share a final
name (and block count) exactly when their texts are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.runs import Saved, named

BLOCK_BYTES = 1024
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _pair_key() -> F.Column:
    half = lambda c: F.lpad(F.hex(F.coalesce(F.col(c), F.lit(-1))), 16, "0")
    return F.concat(half("left"), half("right")).cast("binary")


def exact_copies(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Groups of documents whose texts are equal but for white space.

    One row per row of ``documents`` (``doc_id``, ``text``; other columns are
    ignored): ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    Of a group, the text with the most code points stays, then the smallest
    ``doc_id``. A null text counts as empty; all empty texts are equal. A row
    that repeats both id and text counts in ``group_size``, and only one of its
    repetitions is kept. A null ``doc_id`` comes after all others.
    """
    saved = Saved(documents.sparkSession, "exact-copies")
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = documents.select(
        "doc_id", F.length(text).cast("long").alias("chars"), F.regexp_replace(text, WHITE_SPACE, "").cast("binary").alias("body")
    ).select("doc_id", "chars", "body", F.unhex(F.sha2("body", 256)).alias("sha"))
    count = F.greatest(F.ceil(F.length("body") / block_bytes), F.lit(1)).cast("int")
    whole = ["doc_id", "chars", "sha", "n_blocks"]
    blocks = docs.withColumn("n_blocks", count).select(
        *whole, F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("place"), "body"
    ).select(*whole, "place", F.substring("body", F.col("place") * block_bytes + 1, F.lit(block_bytes)).alias("block"))

    level = named(blocks, "block", ["doc_id", "place"], saved, "blocks").withColumn("copies", F.lit(1).cast("long"))
    longest = level.agg(F.max("n_blocks")).first()[0] or 1
    done, width, step = [], 1, 0
    while True:
        # After each step a document of n blocks has ceil(n / width) names left.
        one = F.col("n_blocks") <= width
        done.append(level.where(one))
        if longest <= width:
            break
        step, width = step + 1, width * 2
        even = F.col("place") % 2 == 0
        pairs = (
            level.where(~one).groupBy(*whole, F.expr("place div 2").cast("int").alias("place"))
            .agg(F.max(F.when(even, F.col("name"))).alias("left"), F.max(F.when(~even, F.col("name"))).alias("right"),
                 F.sum(F.when(even, F.col("copies"))).alias("copies"))
            .select(*whole, "place", "copies", _pair_key().alias("pair"))
        )
        level = named(pairs, "pair", ["doc_id", "place"], saved, f"pairs-{step}")

    names = done[0]
    for more in done[1:]:
        names = names.unionByName(more)
    identity = ["n_blocks", "name"]
    # Rows that repeat id and text become one row with a count; it is unfolded at the end.
    names = names.groupBy(*identity, "doc_id", "chars", "sha").agg(F.sum("copies").alias("copies"))
    order = F.struct((-F.col("chars")).alias("less"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    groups = names.groupBy(*identity).agg(F.min(order).alias("best"), F.sum("copies").alias("group_size"))
    groups = groups.select(*identity, "group_size", F.col("best.doc_id").alias("keep_id"), (-F.col("best.less")).alias("keep_chars"))
    rows = names.join(groups, identity).select("*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("keep_chars")) & (F.col("copy") == 1)
    return rows.select("doc_id", "keep_id", "group_size", stays.alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"))
