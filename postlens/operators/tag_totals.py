"""Totals per tag that follow the archive from one snapshot export to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.posts import is_question
from postlens.operators.versions import SNAPSHOT, _COLS, _KEY_DUCKDB, _ORDER, dedupe_posts
from postlens.schema import typed_posts
from postlens.sources.tables import stored_table

_TOTALS = "snapshot_date date, tag string, questions bigint, answered bigint, views bigint"
_POSTS = "id bigint, tags array<string>, answered boolean, views bigint, newer int"


def _delivered(raw: DataFrame, newer: int) -> DataFrame:
    """What a delivery says about each post; only questions have tags."""
    tags = F.when(is_question(), F.array_distinct("tags")).otherwise(F.array().cast("array<string>"))
    return typed_posts(dedupe_posts(raw)).select(
        "id", tags.alias("tags"), F.col("accepted_answer_id").isNotNull().alias("answered"),
        F.coalesce("view_count", F.lit(0)).alias("views"), F.lit(newer).alias("newer"),
    )


def refresh_tag_totals(base: DataFrame, deltas: DataFrame, path: str) -> DataFrame:
    """Bring the table of totals at ``path`` up to date and return it: (snapshot_date, tag,
    questions, answered, views), for each snapshot and tag that a question had after it.

    ``base`` is the first delivery; each date of ``deltas`` is a further one. A snapshot is
    merged into the posts as the one before left them, which ``path`` keeps as well, so the
    archive is read only once. Snapshots already applied are skipped. One that arrives after
    a later one gets its own totals; the later ones stay as they were.
    """
    spark = base.sparkSession
    applied = stored_table(spark, f"{path}/applied", "day date")
    applied = set() if applied is None else {r["day"] for r in applied.collect()}
    for day in sorted({r[0] for r in deltas.select(SNAPSHOT).distinct().collect() if r[0]} - applied):  # one row per export
        earlier = [d for d in applied if d < day]
        before = spark.read.schema(_POSTS).parquet(f"{path}/posts/{max(earlier)}") if earlier else _delivered(base, 0)
        both = before.withColumn("newer", F.lit(0)).unionByName(_delivered(deltas.where(F.col(SNAPSHOT) == F.lit(day)), 1))
        now = both.groupBy("id").agg(F.max_by(F.struct("tags", "answered", "views"), "newer").alias("p")).select("id", "p.*", F.lit(0).alias("newer"))
        now.write.mode("overwrite").parquet(f"{path}/posts/{day}")
        now = spark.read.schema(_POSTS).parquet(f"{path}/posts/{day}")
        totals = now.select("answered", "views", F.explode("tags").alias("tag")).groupBy("tag").agg(
            F.count(F.lit(1)).alias("questions"), F.count_if("answered").alias("answered"), F.sum("views").alias("views")
        )
        totals.write.mode("overwrite").parquet(f"{path}/totals/snapshot_date={day}")
        # Only now does the snapshot count as applied; a run that stops earlier is repeated.
        spark.createDataFrame([(day,)], "day date").write.mode("append").parquet(f"{path}/applied")
        applied.add(day)
    if not applied:
        return spark.createDataFrame([], _TOTALS)
    return spark.read.schema(_TOTALS).parquet(f"{path}/totals").select("snapshot_date", "tag", "questions", "answered", "views")


# DuckDB statement over post_fields and post_deltas: every snapshot counted from the start.
REFRESH_TAG_TOTALS_SQL = f"""
WITH u AS (SELECT {_KEY_DUCKDB}, {_COLS}, DATE '0001-01-01' AS s FROM post_fields
           UNION ALL SELECT {_KEY_DUCKDB}, {_COLS}, SnapshotDate FROM post_deltas)
, d AS (SELECT DISTINCT SnapshotDate AS day FROM post_deltas)
, c AS (SELECT day, u.*, row_number() OVER (PARTITION BY day, _id ORDER BY s DESC, {_ORDER}) AS rn FROM d JOIN u ON s <= day WHERE _id IS NOT NULL)
, q AS (SELECT day, unnest(list_distinct(regexp_extract_all(coalesce(Tags, ''), '<([^<>]+)>', 1))) AS tag, AcceptedAnswerId AS a, _vc
        FROM c WHERE rn = 1 AND trim(PostTypeId) = '1')
SELECT day, tag, count(*), count(*) FILTER (TRY_CAST(trim(a) AS BIGINT) IS NOT NULL), coalesce(sum(_vc), 0)::BIGINT FROM q GROUP BY ALL
"""
