"""Post versions: de-duplication, snapshot merges, change classification
and a full version history.

The archive delivers a post more than once: as repeated rows of one export
and again in later snapshot exports. The *current* version of a post is the
one with the latest last-activity time, then the larger view count, then the
greatest row comparing the fifteen texts in column order, nulls lowest.
That rule is a single ``max`` over a struct whose fields are in exactly that
order, so it runs as a grouped aggregate with map-side partial steps, is
independent of arrival order and gives one row per id even for a hot id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.parse import int_value, time_value
from postlens.schema import TEXT_COLUMNS
from postlens.sources.tables import stored_table

SNAPSHOT = "SnapshotDate"


def row_struct() -> Column:
    """The fifteen texts as one struct, compared field by field, nulls lowest."""
    return F.struct(*[F.col(c) for c in TEXT_COLUMNS])


def version_key() -> Column:
    """Ordering of versions of one post within one delivery."""
    return F.struct(
        time_value(F.col("LastActivityDate")).alias("lad"),
        int_value(F.col("ViewCount")).alias("views"),
        row_struct().alias("row"),
    )


def _keyed(df: DataFrame, *extra: str) -> DataFrame:
    return df.select(int_value(F.col("Id")).alias("_id"), *extra, version_key().alias("_k")).where(
        F.col("_id").isNotNull()
    )


def _texts(struct_col: str) -> list[Column]:
    return [F.col(f"{struct_col}.row.{c}").alias(c) for c in TEXT_COLUMNS]


def dedupe_posts(raw: DataFrame) -> DataFrame:
    """One row per post id (integer Id), its current version, texts unchanged."""
    best = _keyed(raw).groupBy("_id").agg(F.max("_k").alias("_k"))
    return best.select(*_texts("_k"))


def latest_versions(base: DataFrame, deltas: DataFrame) -> DataFrame:
    """Snapshots merged into the de-duplicated base: per id, the row of the
    latest snapshot that delivered it (chosen within it as in
    :func:`dedupe_posts`), else the base row. Texts plus SnapshotDate (null
    for base rows). Equal to applying snapshots oldest first, in any number
    of runs and in any arrival order.
    """
    rows = _keyed(base, F.lit(None).cast("date").alias(SNAPSHOT)).unionByName(
        _keyed(deltas, SNAPSHOT)
    )
    ordered = rows.select("_id", F.struct(F.col(SNAPSHOT).alias("snap"), F.col("_k").alias("k")).alias("_o"))
    best = ordered.groupBy("_id").agg(F.max("_o").alias("_o"))
    return best.select(
        *[F.col(f"_o.k.row.{c}").alias(c) for c in TEXT_COLUMNS], F.col("_o.snap").alias(SNAPSHOT)
    )


def _deliveries(deltas: DataFrame) -> DataFrame:
    """(_id, SnapshotDate, _row): each snapshot's chosen row per id."""
    return (
        _keyed(deltas, SNAPSHOT)
        .groupBy("_id", SNAPSHOT)
        .agg(F.max("_k").alias("_k"))
        .select("_id", SNAPSHOT, F.col("_k.row").alias("_row"))
    )


def _base_rows(base: DataFrame) -> DataFrame:
    return _keyed(base).groupBy("_id").agg(F.max("_k").alias("_k")).select("_id", F.col("_k.row").alias("_row"))


def _differing(prev: str, cur: str) -> Column:
    names = [
        F.when(~F.col(f"{prev}.{c}").eqNullSafe(F.col(f"{cur}.{c}")), F.lit(c)) for c in TEXT_COLUMNS
    ]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def snapshot_changes(base: DataFrame, deltas: DataFrame) -> DataFrame:
    """(Id, SnapshotDate, change, changed) per delivered (id, snapshot).

    The previous version is the id's row in the latest earlier snapshot,
    else its base row; ``change`` is inserted, updated or unchanged, and
    ``changed`` names the differing attributes of an update.
    """
    delivered = _deliveries(deltas)
    before = Window.partitionBy("_id").orderBy(SNAPSHOT)
    with_prev = delivered.withColumn("_prev_snap", F.lag("_row").over(before))
    joined = with_prev.join(_base_rows(base).withColumnRenamed("_row", "_base"), "_id", "left")
    j = joined.withColumn("_prev", F.coalesce(F.col("_prev_snap"), F.col("_base"))).withColumn(
        "_diff", _differing("_prev", "_row")
    )
    change = (
        F.when(F.col("_prev").isNull(), F.lit("inserted"))
        .when(F.size("_diff") == 0, F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    return j.select(
        F.col("_id").alias("Id"),
        SNAPSHOT,
        change.alias("change"),
        F.when(F.col("_prev").isNull(), F.array().cast("array<string>")).otherwise(F.col("_diff")).alias("changed"),
    )


def post_history(base: DataFrame, deltas: DataFrame) -> DataFrame:
    """Every version of every post with validity dates.

    Version 1 is the base row (valid_from null) or the first delivery; each
    later snapshot adds a version only when a text differs from the previous
    one. valid_to is the next version's valid_from; is_current marks the last.
    """
    seq = _base_rows(base).select("_id", F.lit(None).cast("date").alias(SNAPSHOT), "_row").unionByName(
        _deliveries(deltas)
    )
    order = Window.partitionBy("_id").orderBy(F.asc_nulls_first(SNAPSHOT))
    marked = seq.withColumn("_before", F.lag("_row").over(order))
    kept = marked.where(F.col("_before").isNull() | (F.size(_differing("_before", "_row")) > 0))
    nxt = F.lead(SNAPSHOT).over(order)
    numbered = kept.select(
        "_id", "_row", SNAPSHOT,
        F.row_number().over(order).cast("int").alias("version"),
        nxt.alias("valid_to"),
        F.lead(F.lit(1)).over(order).isNull().alias("is_current"),
    )
    return numbered.select(
        *[F.col(f"_row.{c}").alias(c) for c in TEXT_COLUMNS],
        "version",
        F.col(SNAPSHOT).alias("valid_from"),
        "valid_to",
        "is_current",
    )


def rising_questions(base: DataFrame, deltas: DataFrame, k: int = 50) -> DataFrame:
    """Per snapshot, the ``k`` known questions that gained the most views since
    the highest count of any earlier export; ties go to the smaller id."""
    rows = base.withColumn(SNAPSHOT, F.lit(None).cast("date")).unionByName(deltas.select(*base.columns, SNAPSHOT))
    rows = rows.where(int_value(F.col("PostTypeId")) == 1).select(
        int_value(F.col("Id")).alias("id"), F.col(SNAPSHOT).alias("snapshot_date"), int_value(F.col("ViewCount")).alias("views"), "Title"
    )
    seen = rows.where("id is not null").groupBy("id", "snapshot_date").agg(F.max("views").alias("view_count"), F.max("Title").alias("title"))
    earlier = Window.partitionBy("id").orderBy(F.asc_nulls_first("snapshot_date")).rowsBetween(Window.unboundedPreceding, -1)
    gains = seen.withColumn("earlier_views", F.max("view_count").over(earlier)).withColumn("gain", F.col("view_count") - F.col("earlier_views"))
    most = Window.partitionBy("snapshot_date").orderBy(F.desc("gain"), "id")
    ranked = gains.where("snapshot_date is not null and gain > 0").withColumn("rank", F.row_number().over(most))
    return ranked.where(F.col("rank") <= k).select("snapshot_date", "rank", "id", "title", "earlier_views", "view_count", "gain")


_MERGES = "number long, snapshots array<date>"
_STORED = ", ".join(f"{c} string" for c in TEXT_COLUMNS) + f", {SNAPSHOT} date"


def _merges(spark: SparkSession, path: str) -> list[tuple[int, list]]:
    """(number, snapshots) of each finished write of the table at ``path``: a row for each export."""
    done = stored_table(spark, f"{path}/merges", _MERGES)
    return [] if done is None else sorted((r["number"], r["snapshots"]) for r in done.collect())


def _store(rows: DataFrame, path: str, number: int, snapshots: list) -> None:
    rows.write.mode("overwrite").parquet(f"{path}/posts/{number}")
    # Readers turn to the new table only now, so a write that stops earlier changes nothing.
    done = rows.sparkSession.createDataFrame([(number, snapshots)], _MERGES)
    done.coalesce(1).write.mode("append").parquet(f"{path}/merges")


def create_stored_posts(raw_posts: DataFrame, path: str) -> None:
    """Start a table of current posts at ``path`` from an export; fails if there is one."""
    if _merges(raw_posts.sparkSession, path):
        raise ValueError(f"there is a table of posts already: {path}")
    _store(dedupe_posts(raw_posts).withColumn(SNAPSHOT, F.lit(None).cast("date")), path, 0, [])


def stored_posts(spark: SparkSession, path: str) -> DataFrame:
    """The current table at ``path``: the fifteen texts and the snapshot that delivered them."""
    return spark.read.schema(_STORED).parquet(f"{path}/posts/{_merges(spark, path)[-1][0]}")


def merge_posts(deltas: DataFrame, path: str, snapshots: Sequence = ()) -> None:
    """Merge snapshot rows into the table at ``path``, whatever was merged before.

    Merging takes each post's latest version, so repeating it, or merging a snapshot in
    parts, leaves the same table. ``snapshots`` are noted as applied. The table before
    the merge stays beside the new one.
    """
    spark = deltas.sparkSession
    current = stored_posts(spark, path)
    merged = latest_versions(
        current.where(F.col(SNAPSHOT).isNull()).select(*TEXT_COLUMNS),
        current.where(F.col(SNAPSHOT).isNotNull()).unionByName(deltas.select(*TEXT_COLUMNS, SNAPSHOT)),
    )
    _store(merged, path, _merges(spark, path)[-1][0] + 1, list(snapshots))


def merge_snapshots(deltas: DataFrame, path: str) -> int:
    """Merge the snapshots of ``deltas`` not merged before; returns how many dates were new."""
    applied = {d for _, dates in _merges(deltas.sparkSession, path) for d in dates}
    new = sorted({r[0] for r in deltas.select(SNAPSHOT).distinct().collect() if r[0]} - applied)
    if new:
        merge_posts(deltas.where(F.col(SNAPSHOT).isin(new)), path, new)
    return len(new)


_KEY_DUCKDB = """
    TRY_CAST(regexp_extract(Id, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT) AS _id,
    CASE WHEN regexp_full_match(LastActivityDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{3})?')
         THEN TRY_CAST(LastActivityDate AS TIMESTAMP) END AS _lad,
    TRY_CAST(regexp_extract(ViewCount, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT) AS _vc"""
_COLS = ", ".join(TEXT_COLUMNS)
_ORDER = "_lad DESC NULLS LAST, _vc DESC NULLS LAST, " + ", ".join(f"{c} DESC NULLS LAST" for c in TEXT_COLUMNS)

DEDUPE_POSTS_SQL = f"""
WITH k AS (SELECT {_KEY_DUCKDB}, * FROM post_fields)
, r AS (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY {_ORDER}) AS rn FROM k WHERE _id IS NOT NULL)
SELECT {_COLS} FROM r WHERE rn = 1
"""
UPSERT_SNAPSHOTS_SQL = f"""
WITH u AS (
  SELECT {_KEY_DUCKDB}, {_COLS}, CAST(NULL AS DATE) AS SnapshotDate FROM post_fields
  UNION ALL
  SELECT {_KEY_DUCKDB}, {_COLS}, SnapshotDate FROM post_deltas)
, r AS (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY SnapshotDate DESC NULLS LAST, {_ORDER}) AS rn
        FROM u WHERE _id IS NOT NULL)
SELECT {_COLS}, SnapshotDate FROM r WHERE rn = 1
"""
RISING_QUESTIONS_SQL = f"""
WITH u AS (
  SELECT {_KEY_DUCKDB}, Title, PostTypeId, CAST(NULL AS DATE) AS d FROM post_fields
  UNION ALL SELECT {_KEY_DUCKDB}, Title, PostTypeId, SnapshotDate FROM post_deltas)
, s AS (SELECT _id, d, max(_vc) AS v, max(Title) AS t FROM u WHERE trim(PostTypeId) = '1' AND _id IS NOT NULL GROUP BY ALL)
, g AS (SELECT s.d, s._id, s.t, s.v, (SELECT max(e.v) FROM s e WHERE e._id = s._id AND (e.d IS NULL OR e.d < s.d)) AS e
        FROM s WHERE s.d IS NOT NULL)
SELECT d, row_number() OVER (PARTITION BY d ORDER BY v - e DESC, _id) AS r, _id, t, e, v, v - e FROM g WHERE v > e QUALIFY r <= 50
"""
