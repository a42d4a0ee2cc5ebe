"""The post data model: the fifteen dump attributes and their typed form.

A dump row carries its data in attributes. Stored exports keep them as text
(``post_fields``); every analysis works on the typed table produced by
:func:`typed_posts`, which parses each value once, leniently: text that is not
a plain integer or an ISO time becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.parse import int_value, tag_list, time_value

# The fifteen attributes kept from each dump row, in stored order, with the
# typed column name and Spark SQL type each one becomes.
FIELDS: list[tuple[str, str, str]] = [
    ("Id", "id", "bigint"),
    ("PostTypeId", "post_type_id", "int"),
    ("AcceptedAnswerId", "accepted_answer_id", "bigint"),
    ("CreationDate", "creation_date", "timestamp_ntz"),
    ("Score", "score", "int"),
    ("ViewCount", "view_count", "bigint"),
    ("OwnerUserId", "owner_user_id", "bigint"),
    ("LastEditorUserId", "last_editor_user_id", "bigint"),
    ("LastEditDate", "last_edit_date", "timestamp_ntz"),
    ("Title", "title", "string"),
    ("LastActivityDate", "last_activity_date", "timestamp_ntz"),
    ("Tags", "tags", "array<string>"),
    ("AnswerCount", "answer_count", "int"),
    ("CommentCount", "comment_count", "int"),
    ("FavoriteCount", "favorite_count", "int"),
]

TEXT_COLUMNS: list[str] = [text for text, _, _ in FIELDS]
TYPED_COLUMNS: list[str] = [name for _, name, _ in FIELDS]

TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in TEXT_COLUMNS])

# Every attribute a dump may carry, for tables that keep parents and bodies.
ARCHIVE_FIELDS: list[tuple[str, str, str]] = [
    *FIELDS[:3], ("ParentId", "parent_id", "bigint"), *FIELDS[3:6], ("Body", "body", "string"),
    FIELDS[6], ("OwnerDisplayName", "owner_display_name", "string"), FIELDS[7], FIELDS[8], FIELDS[10], FIELDS[9], *FIELDS[11:],
    ("ClosedDate", "closed_date", "timestamp_ntz"),
    ("CommunityOwnedDate", "community_owned_date", "timestamp_ntz"),
    ("ContentLicense", "content_license", "string"),
]
ARCHIVE_TEXT_COLUMNS: list[str] = [text for text, _, _ in ARCHIVE_FIELDS]

QUESTION = 1
ANSWER = 2


def typed_column(raw: DataFrame | None, text: str, name: str, type_: str) -> Column:
    """The typed expression for one stored text attribute."""
    c = F.col(text)
    if type_ in ("bigint", "int"):
        out = int_value(c, type_)
    elif type_ == "timestamp_ntz":
        out = time_value(c)
        if name == "last_edit_date":
            # A post never edited counts as last edited when it was created.
            out = F.when(c.isNull(), time_value(F.col("CreationDate"))).otherwise(out)
    elif type_ == "array<string>":
        out = tag_list(c)
    else:
        out = c
    return out.alias(name)


def typed_posts(raw: DataFrame) -> DataFrame:
    """Give stored all-text posts their typed schema, one row per input row.

    Integers take the trimmed text when it is a plain integer within range;
    times parse ``YYYY-MM-DDTHH:MM:SS[.fff]`` as UTC wall clock; ``tags`` is
    the list of texts between ``<`` and ``>`` and never null. Everything is
    a built-in expression, so Catalyst prunes the attributes a query does not
    use straight out of the Parquet scan.
    """
    return raw.select(*[typed_column(raw, t, n, ty) for t, n, ty in FIELDS])


def typed_posts_with_text(raw: DataFrame) -> DataFrame:
    """:func:`typed_posts` plus the stored LastEditDate and Tags texts
    (``last_edit_text``, ``tags_text``) for analyses that need them as written."""
    return raw.select(
        *[typed_column(raw, t, n, ty) for t, n, ty in FIELDS],
        F.col("LastEditDate").alias("last_edit_text"),
        F.col("Tags").alias("tags_text"),
    )


def typed_archive_posts(raw: DataFrame, *more: str) -> DataFrame:
    """Like :func:`typed_posts`, with all attributes a dump may carry; ``more``
    names columns to keep as they are."""
    return raw.select(*[typed_column(raw, t, n, ty) for t, n, ty in ARCHIVE_FIELDS], *more)


def posts_schema_rows(posts: DataFrame) -> DataFrame:
    """The typed table's schema as rows: position, name, type, nullable."""
    spark = posts.sparkSession
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), bool(f.nullable))
        for i, f in enumerate(posts.schema.fields)
    ]
    return spark.createDataFrame(rows, "position int, name string, type string, nullable boolean")


# DuckDB form of ``typed_posts`` over a view named post_fields; query texts
# below append their own SELECT over ``p``.
TYPED_POSTS_DUCKDB = r"""
WITH p AS (
  SELECT
    TRY_CAST(regexp_extract(Id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS id,
    TRY_CAST(regexp_extract(PostTypeId, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS post_type_id,
    TRY_CAST(regexp_extract(AcceptedAnswerId, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS accepted_answer_id,
    CASE WHEN regexp_full_match(CreationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?')
         THEN TRY_CAST(CreationDate AS TIMESTAMP) END AS creation_date,
    TRY_CAST(regexp_extract(Score, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS score,
    TRY_CAST(regexp_extract(ViewCount, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS view_count,
    TRY_CAST(regexp_extract(OwnerUserId, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS owner_user_id,
    TRY_CAST(regexp_extract(LastEditorUserId, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS last_editor_user_id,
    CASE WHEN LastEditDate IS NULL THEN
              CASE WHEN regexp_full_match(CreationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?')
                   THEN TRY_CAST(CreationDate AS TIMESTAMP) END
         WHEN regexp_full_match(LastEditDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?')
         THEN TRY_CAST(LastEditDate AS TIMESTAMP) END AS last_edit_date,
    Title AS title,
    CASE WHEN regexp_full_match(LastActivityDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?')
         THEN TRY_CAST(LastActivityDate AS TIMESTAMP) END AS last_activity_date,
    regexp_extract_all(coalesce(Tags, ''), '<([^<>]+)>', 1) AS tags,
    TRY_CAST(regexp_extract(AnswerCount, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS answer_count,
    TRY_CAST(regexp_extract(CommentCount, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS comment_count,
    TRY_CAST(regexp_extract(FavoriteCount, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS favorite_count,
    LastEditDate AS last_edit_text,
    Tags AS tags_text
  FROM post_fields
)
"""

APPLY_POST_SCHEMA_SQL = TYPED_POSTS_DUCKDB + "SELECT " + ", ".join(TYPED_COLUMNS) + " FROM p"
WRITE_POSTS_PARTITIONED_SQL = TYPED_POSTS_DUCKDB + (
    "SELECT " + ", ".join(TYPED_COLUMNS) + ", CAST(year(creation_date) AS INTEGER) AS creation_year FROM p"
)
POSTS_SCHEMA_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i + 1}, '{name}', '{type_}', {'false' if name == 'tags' else 'true'})"
    for i, (_, name, type_) in enumerate(FIELDS)
) + ") AS t(position, name, type, nullable)"
