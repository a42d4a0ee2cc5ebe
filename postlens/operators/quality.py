"""Validation of stored posts: values that fail to convert, ids delivered
more than once, and broken accepted-answer references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.parse import TAG_LIST_TEXT, epoch_seconds, int_value, time_value
from postlens.schema import FIELDS, TEXT_COLUMNS, TYPED_POSTS_DUCKDB


def _converts(text: str, type_: str):
    c = F.col(text)
    if type_ in ("bigint", "int"):
        return int_value(c, type_).isNotNull()
    if type_ == "timestamp_ntz":
        return time_value(c).isNotNull()
    if type_ == "array<string>":
        return c.rlike(TAG_LIST_TEXT)
    return F.lit(True)


def lenient_cast_failures(raw: DataFrame) -> DataFrame:
    """(column, present, bad) per stored attribute except Title, in one pass.

    ``present`` counts non-null texts, ``bad`` those that do not convert to
    the attribute's type.
    """
    checked = [(t, ty) for t, _, ty in FIELDS if t != "Title"]
    aggs = []
    for text, type_ in checked:
        aggs.append(F.count(text).alias(f"p_{text}"))
        aggs.append(F.count_if(F.col(text).isNotNull() & ~_converts(text, type_)).alias(f"b_{text}"))
    totals = raw.agg(*aggs)
    stack = ", ".join(f"'{t}', `p_{t}`, `b_{t}`" for t, _ in checked)
    return totals.select(
        F.expr(f"stack({len(checked)}, {stack}) AS (column, present, bad)")
    )


def duplicate_post_ids(raw: DataFrame) -> DataFrame:
    """(id, rows, versions): ids on two or more rows and how many distinct
    versions (all fifteen texts, nulls equal) they come in."""
    keyed = raw.select(int_value(F.col("Id")).alias("_pid"), *TEXT_COLUMNS).where(F.col("_pid").isNotNull())
    # Collapse exact copies first, so a heavily repeated row costs one row.
    versions = keyed.groupBy("_pid", *TEXT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy(F.col("_pid").alias("id"))
        .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") >= 2)
    )


def accepted_answer_issues(posts: DataFrame) -> DataFrame:
    """(id, accepted_answer_id, issue) for questions whose accepted answer is
    'missing', 'not_answer' or 'not_later' than the question.

    Targets are first summarised per id (exists, is an answer, latest answer
    second), so a question joins one summary row however often its target
    id repeats.
    """
    targets = (
        posts.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("_tid"))
        .agg(
            F.max(F.col("post_type_id") == 2).alias("_any_answer"),
            F.max(F.when(F.col("post_type_id") == 2, epoch_seconds(F.col("creation_date")))).alias("_latest"),
        )
    )
    asked = posts.where((F.col("post_type_id") == 1) & F.col("accepted_answer_id").isNotNull()).select(
        "id", "accepted_answer_id", epoch_seconds(F.col("creation_date")).alias("_asked")
    )
    joined = asked.join(targets, asked["accepted_answer_id"] == targets["_tid"], "left")
    issue = (
        F.when(F.col("_tid").isNull(), F.lit("missing"))
        .when(~F.coalesce(F.col("_any_answer"), F.lit(False)), F.lit("not_answer"))
        .when(
            F.col("_asked").isNull() | F.col("_latest").isNull() | (F.col("_latest") <= F.col("_asked")),
            F.lit("not_later"),
        )
    )
    return joined.select("id", "accepted_answer_id", issue.alias("issue")).where(
        F.col("issue").isNotNull()
    ).distinct()


def _lenient_duckdb() -> str:
    parts = []
    for text, _, type_ in FIELDS:
        if text == "Title":
            continue
        if type_ in ("bigint", "int"):
            dtype = "BIGINT" if type_ == "bigint" else "INTEGER"
            ok = f"TRY_CAST(regexp_extract({text}, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS {dtype}) IS NOT NULL"
        elif type_ == "timestamp_ntz":
            ok = (
                f"(regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{3}})?')"
                f" AND TRY_CAST({text} AS TIMESTAMP) IS NOT NULL)"
            )
        else:
            ok = f"regexp_full_match({text}, '(<[^<>]+>)*')"
        parts.append(
            f"SELECT '{text}' AS column, count({text}) AS present, "
            f"count(CASE WHEN {text} IS NOT NULL AND NOT coalesce({ok}, false) THEN 1 END) AS bad FROM post_fields"
        )
    return "\nUNION ALL\n".join(parts)


LENIENT_CAST_FAILURES_SQL = _lenient_duckdb()
DUPLICATE_POST_IDS_SQL = r"""
WITH k AS (
  SELECT TRY_CAST(regexp_extract(Id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS id, *
  FROM post_fields)
SELECT id, count(*) AS rows,
       count(DISTINCT (Id, PostTypeId, AcceptedAnswerId, CreationDate, Score, ViewCount, OwnerUserId,
                       LastEditorUserId, LastEditDate, Title, LastActivityDate, Tags, AnswerCount,
                       CommentCount, FavoriteCount)) AS versions
FROM k WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""
ACCEPTED_ANSWER_ISSUES_SQL = TYPED_POSTS_DUCKDB + """
, t AS (SELECT id AS tid, bool_or(post_type_id = 2) AS any_answer,
               max(CASE WHEN post_type_id = 2 THEN epoch_us(creation_date) // 1000000 END) AS latest
        FROM p WHERE id IS NOT NULL GROUP BY id)
, q AS (SELECT id, accepted_answer_id, epoch_us(creation_date) // 1000000 AS asked
        FROM p WHERE post_type_id = 1 AND accepted_answer_id IS NOT NULL)
, j AS (
  SELECT id, accepted_answer_id,
         CASE WHEN tid IS NULL THEN 'missing'
              WHEN NOT coalesce(any_answer, false) THEN 'not_answer'
              WHEN asked IS NULL OR latest IS NULL OR latest <= asked THEN 'not_later' END AS issue
  FROM q LEFT JOIN t ON q.accepted_answer_id = t.tid)
SELECT DISTINCT id, accepted_answer_id, issue FROM j WHERE issue IS NOT NULL
"""
