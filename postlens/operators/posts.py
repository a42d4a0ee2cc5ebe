"""Counts and listings over the typed posts table.

Questions and answers share one table and differ by ``post_type_id``. Every
function takes the typed table (:func:`postlens.schema.typed_posts`) and
returns a small result; counts are single grouped aggregates whose partial
(map-side) step absorbs hot keys such as a very active owner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.schema import ANSWER, QUESTION, TYPED_POSTS_DUCKDB


def is_question() -> Column:
    return F.col("post_type_id") == QUESTION


def is_answer() -> Column:
    return F.col("post_type_id") == ANSWER


def questions(posts: DataFrame) -> DataFrame:
    return posts.where(is_question())


def answers(posts: DataFrame) -> DataFrame:
    return posts.where(is_answer())


def question_count(posts: DataFrame) -> DataFrame:
    """(questions): number of question rows."""
    return questions(posts).agg(F.count(F.lit(1)).alias("questions"))


def answer_count(posts: DataFrame) -> DataFrame:
    """(answers): number of answer rows."""
    return answers(posts).agg(F.count(F.lit(1)).alias("answers"))


def distinct_user_count(posts: DataFrame) -> DataFrame:
    """(users): distinct owners over posts of every type; editors do not count."""
    return posts.agg(F.count_distinct("owner_user_id").alias("users"))


def answered_question_count(posts: DataFrame) -> DataFrame:
    """(answered): questions that name an accepted answer, present or not."""
    return (
        questions(posts)
        .where(F.col("accepted_answer_id").isNotNull())
        .agg(F.count(F.lit(1)).alias("answered"))
    )


def most_viewed(posts: DataFrame, k: int = 50) -> DataFrame:
    """The k most viewed questions; ties by id, unknown views last."""
    return (
        questions(posts)
        .orderBy(F.desc_nulls_last("view_count"), F.asc_nulls_last("id"))
        .limit(k)
        .select("id", "accepted_answer_id", "view_count", "title", "answer_count", "creation_date")
    )


def unanswered_most_viewed(posts: DataFrame, k: int = 50) -> DataFrame:
    """The k most viewed questions that name no accepted answer."""
    return (
        questions(posts)
        .where(F.col("accepted_answer_id").isNull())
        .orderBy(F.desc_nulls_last("view_count"), F.asc_nulls_last("id"))
        .limit(k)
        .select("id", "view_count", "answer_count", "title", "creation_date")
    )


def posts_by_type(posts: DataFrame) -> DataFrame:
    """(post_type_id, posts): rows per post type, unreadable types under null."""
    return posts.groupBy("post_type_id").agg(F.count(F.lit(1)).alias("posts"))


def question_tags(posts: DataFrame, n: int = 100) -> DataFrame:
    """Preview of the n questions with the smallest ids and their tag lists."""
    return (
        questions(posts)
        .orderBy(F.asc_nulls_last("id"))
        .limit(n)
        .select(
            "id", "post_type_id", "accepted_answer_id", "view_count", "owner_user_id",
            "creation_date", "tags", "answer_count",
        )
    )


def user_post_counts(posts: DataFrame) -> DataFrame:
    """Per owner: posts, questions, answers, first and last post time."""
    return (
        posts.where(F.col("owner_user_id").isNotNull())
        .groupBy("owner_user_id")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_if(is_question()).alias("questions"),
            F.count_if(is_answer()).alias("answers"),
            F.min("creation_date").alias("first_post"),
            F.max("creation_date").alias("last_post"),
        )
    )


def top_contributors(posts: DataFrame, k: int = 20) -> DataFrame:
    """The k owners with the most answers, ranked 1..k; ties by owner id."""
    per_owner = (
        posts.where(F.col("owner_user_id").isNotNull())
        .groupBy("owner_user_id")
        .agg(
            F.count_if(is_answer()).alias("answers"),
            F.count_if(is_question()).alias("questions"),
        )
    )
    top = per_owner.orderBy(F.desc("answers"), F.asc("owner_user_id")).limit(k)
    # The window runs over the k rows left after the top-k, not the data.
    rank = F.row_number().over(Window.orderBy(F.desc("answers"), F.asc("owner_user_id")))
    return top.select(rank.cast("int").alias("rank"), "owner_user_id", "answers", "questions")


QUESTION_COUNT_SQL = TYPED_POSTS_DUCKDB + "SELECT count(*) AS questions FROM p WHERE post_type_id = 1"
ANSWER_COUNT_SQL = TYPED_POSTS_DUCKDB + "SELECT count(*) AS answers FROM p WHERE post_type_id = 2"
DISTINCT_USER_COUNT_SQL = TYPED_POSTS_DUCKDB + "SELECT count(DISTINCT owner_user_id) AS users FROM p"
ANSWERED_QUESTION_COUNT_SQL = TYPED_POSTS_DUCKDB + (
    "SELECT count(*) AS answered FROM p WHERE post_type_id = 1 AND accepted_answer_id IS NOT NULL"
)
MOST_VIEWED_SQL = TYPED_POSTS_DUCKDB + """
SELECT id, accepted_answer_id, view_count, title, answer_count, creation_date
FROM p WHERE post_type_id = 1
ORDER BY view_count DESC NULLS LAST, id ASC NULLS LAST LIMIT 50
"""
UNANSWERED_MOST_VIEWED_SQL = TYPED_POSTS_DUCKDB + """
SELECT id, view_count, answer_count, title, creation_date
FROM p WHERE post_type_id = 1 AND accepted_answer_id IS NULL
ORDER BY view_count DESC NULLS LAST, id ASC NULLS LAST LIMIT 50
"""
POSTS_BY_TYPE_SQL = TYPED_POSTS_DUCKDB + "SELECT post_type_id, count(*) AS posts FROM p GROUP BY 1"
QUESTION_TAGS_SQL = TYPED_POSTS_DUCKDB + """
SELECT id, post_type_id, accepted_answer_id, view_count, owner_user_id, creation_date, tags, answer_count
FROM p WHERE post_type_id = 1 ORDER BY id ASC NULLS LAST LIMIT 100
"""
USER_POST_COUNTS_SQL = TYPED_POSTS_DUCKDB + """
SELECT owner_user_id, count(*) AS posts,
       count(CASE WHEN post_type_id = 1 THEN 1 END) AS questions,
       count(CASE WHEN post_type_id = 2 THEN 1 END) AS answers,
       min(creation_date) AS first_post, max(creation_date) AS last_post
FROM p WHERE owner_user_id IS NOT NULL GROUP BY 1
"""
TOP_CONTRIBUTORS_SQL = TYPED_POSTS_DUCKDB + """
, o AS (
  SELECT owner_user_id,
         count(CASE WHEN post_type_id = 2 THEN 1 END) AS answers,
         count(CASE WHEN post_type_id = 1 THEN 1 END) AS questions
  FROM p WHERE owner_user_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY answers DESC, owner_user_id) AS INTEGER) AS rank,
       owner_user_id, answers, questions
FROM o ORDER BY answers DESC, owner_user_id LIMIT 20
"""
