"""Near-duplicate questions by title: MinHash locality-sensitive hashing.

A title becomes the set of its 3-word shingles (after Unicode case folding
and white-space splitting; a title of fewer than three words is one shingle).
Each title gets ``bands * rows`` MinHash values, built from built-in hash
expressions; titles that agree on all ``rows`` values of some band become
candidates through an equi-join on (band, band key), so no pair of titles
is ever enumerated blindly. Every candidate is then checked with its exact
Jaccard similarity, so the output never holds a pair below the threshold.

With 20 bands of 5 rows, a pair at Jaccard 0.8 becomes a candidate with
probability 1 - (1 - 0.8^5)^20 > 0.9996, while a pair at 0.3 does with
probability under 0.05.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.posts import questions

# Separators for words: white space as Python's str.split() knows it.
WHITE_SPACE = r"[\s\x{1c}-\x{1f}\x{85}\p{Z}]+"


def _casefold(texts: pd.Series) -> pd.Series:
    return texts.str.casefold()


def fold_case(text: Column) -> Column:
    """Full Unicode case folding, so 'Straße' and 'STRASSE' agree.

    Spark's lower()/upper() map one code point at a time and keep 'ß', so
    this runs Python's casefold over Arrow batches (a vectorised UDF).
    """
    return F.pandas_udf(_casefold, "string")(text)


def title_shingles(posts: DataFrame) -> DataFrame:
    """(id, shingles): distinct shingle sets of question titles."""
    words = F.filter(F.split(F.col("_folded"), WHITE_SPACE), lambda w: w != "")
    runs = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - 2, F.lit(1))),
        lambda i: F.concat_ws(" ", F.slice(words, i, 3)),
    )
    shingles = F.when(F.size(words) < 3, F.array(F.concat_ws(" ", words))).otherwise(runs)
    return (
        questions(posts)
        .where(F.col("id").isNotNull() & F.col("title").isNotNull())
        .select("id", fold_case(F.col("title")).alias("_folded"))
        .select("id", F.array_sort(F.array_distinct(shingles)).alias("shingles"))
        .distinct()
    )


def _seeded_hash(k: int):
    # A one-argument function: transform() passes the element index to a
    # two-argument one.
    return lambda s: F.xxhash64(F.lit(k), s)


def band_keys(shingles: Column, bands: int, rows: int) -> Column:
    """One key per band: the hash of that band's ``rows`` MinHash values,
    each the minimum over the shingles of an independently seeded hash."""
    mins = [F.array_min(F.transform(shingles, _seeded_hash(k))) for k in range(bands * rows)]
    return F.array(*[F.xxhash64(F.lit(b), *mins[b * rows : (b + 1) * rows]) for b in range(bands)])


def jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def title_near_duplicates(
    posts: DataFrame, threshold: float = 0.8, bands: int = 20, rows: int = 5
) -> DataFrame:
    """(id_a, id_b, jaccard): question pairs, id_a < id_b, whose titles have
    shingle Jaccard similarity at least ``threshold`` (the best over their rows)."""
    # Equal sets are one class: it is hashed and compared once, however many questions share it.
    sets = title_shingles(posts).withColumn("set", F.md5(F.concat_ws("\n", "shingles")))
    members = sets.select("set", "id")
    classes = sets.groupBy("set").agg(F.first("shingles").alias("shingles"), F.count(F.lit(1)).alias("n"))
    hashed = F.transform("shingles", lambda s: F.xxhash64(s))
    keyed = classes.select("set", hashed.alias("h")).select("set", F.explode(band_keys(F.col("h"), bands, rows)).alias("key"))
    a, b = (keyed.select(F.col("set").alias(side), "key") for side in ("a", "b"))
    # Keys and shingles take many times the room of the titles that Spark estimates them by, so
    # it would send them to every executor through the driver. All these joins sort and merge.
    candidates = a.join(b.hint("merge"), "key").where("a < b").select("a", "b").distinct()
    of = lambda side: classes.select(F.col("set").alias(side), F.col("shingles").alias(f"s{side}"))
    similar = candidates.join(of("a").hint("merge"), "a").join(of("b").hint("merge"), "b").select("a", "b", jaccard(F.col("sa"), F.col("sb")).alias("jaccard"))
    equal = classes.where("n > 1").select(F.col("set").alias("a"), F.col("set").alias("b"), F.lit(1.0).alias("jaccard"))
    pairs = similar.where(F.col("jaccard") >= threshold).unionByName(equal)
    ids = lambda side: members.select(F.col("set").alias(side), F.col("id").alias(f"id_{side}"))
    return (
        pairs.join(ids("a").hint("merge"), "a").join(ids("b").hint("merge"), "b")
        .where("id_a < id_b or (a <> b and id_a <> id_b)")
        .groupBy(F.least("id_a", "id_b").alias("id_a"), F.greatest("id_a", "id_b").alias("id_b"))
        .agg(F.max("jaccard").alias("jaccard"))
    )
