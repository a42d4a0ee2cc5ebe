"""Bounded-memory estimates for dashboards over very large archives.

Each uses a mergeable sketch built per task and combined across tasks, so
memory does not grow with the data: HyperLogLog++ for distinct owners, a
frequent-items sketch for popular tags, and the Greenwald-Khanna summary
behind ``percentile_approx`` for quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.parse import week_window
from postlens.operators.posts import questions


def approx_distinct_users(posts: DataFrame, rsd: float = 0.004) -> DataFrame:
    """(users): estimated distinct owners over posts of every type."""
    return posts.agg(F.approx_count_distinct("owner_user_id", rsd).alias("users"))


def approx_weekly_active_users(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(week_start, active_users): estimated distinct owners per week."""
    return (
        posts.where(F.col("owner_user_id").isNotNull() & F.col("creation_date").isNotNull())
        .groupBy(week_window(F.col("creation_date")).start.alias("week_start"))
        .agg(F.approx_count_distinct("owner_user_id", rsd).alias("active_users"))
    )


def approx_popular_tags(posts: DataFrame, k: int = 10, tracked: int = 4096) -> DataFrame:
    """(tag, estimate): the k most used question tags from a frequent-items
    sketch tracking at most ``tracked`` items per task."""
    uses = questions(posts).select(F.explode("tags").alias("tag"))
    top = uses.agg(F.expr(f"approx_top_k(tag, {int(k)}, {int(tracked)})").alias("_top"))
    return top.select(F.explode("_top").alias("_t")).select(
        F.col("_t.item").alias("tag"), F.col("_t.count").cast("bigint").alias("estimate")
    )
