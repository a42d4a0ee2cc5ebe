"""Question tags: popularity, combinations, co-usage and per-tag statistics.

Tags are kept whole and case-sensitive, so ``c``, ``c#`` and ``c++`` stay
apart; :func:`tag_words` offers the lossy word split of the original ingest,
which merges them. Tag usage is strongly skewed (one tag can sit on a large
share of questions); every per-tag count is a grouped aggregate whose
map-side partial step collapses the hot tag before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.parse import bracket_list, tag_words as tag_word_list, week_window
from postlens.operators.posts import questions
from postlens.operators.scan import exact_median
from postlens.schema import TYPED_POSTS_DUCKDB


def question_tag_uses(posts: DataFrame) -> DataFrame:
    """(tag): one row per tag list item of every question row."""
    return questions(posts).select(F.explode("tags").alias("tag"))


def tag_counts(posts: DataFrame) -> DataFrame:
    """(distinct_tags, tag_uses) over question rows."""
    return question_tag_uses(posts).agg(
        F.count_distinct("tag").alias("distinct_tags"), F.count(F.lit(1)).alias("tag_uses")
    )


def popular_tags(posts: DataFrame, k: int = 10) -> DataFrame:
    """(tag, tag_frequency): the k most used question tags, ties by tag."""
    return (
        question_tag_uses(posts)
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("tag_frequency"))
        .orderBy(F.desc("tag_frequency"), F.asc("tag"))
        .limit(k)
    )


def popular_tag_combinations(raw_tags_posts: DataFrame, k: int = 10) -> DataFrame:
    """(tag, tag_frequency): the k most frequent whole tag lists, rendered
    '[a, b]' after the lossy word split; this is what ranking "tags" over a
    table that stores each list as one string yields.

    Takes typed posts carrying ``tags_text``, the stored Tags text.
    """
    rendered = questions(raw_tags_posts).select(
        bracket_list(tag_word_list(F.col("tags_text"))).alias("tag")
    )
    return (
        rendered.groupBy("tag")
        .agg(F.count(F.lit(1)).alias("tag_frequency"))
        .orderBy(F.desc("tag_frequency"), F.asc("tag"))
        .limit(k)
    )


def tag_words(raw_tags_posts: DataFrame) -> DataFrame:
    """(id, words): each question's Tags text split into lossy words."""
    return questions(raw_tags_posts).select("id", tag_word_list(F.col("tags_text")).alias("words"))


def post_tags(posts: DataFrame) -> DataFrame:
    """(id, position, tag): the long form of question tag lists, 1-based."""
    return questions(posts).select(
        "id", F.posexplode("tags").alias("_pos", "tag")
    ).select("id", (F.col("_pos") + 1).cast("int").alias("position"), "tag")


def tag_cooccurrence(posts: DataFrame) -> DataFrame:
    """(tag_a, tag_b, questions): question rows using both tags, tag_a < tag_b.

    Pairs are formed inside one question's own (short, de-duplicated) list,
    so their number is bounded by each question's tag count.
    """
    lists = questions(posts).select(F.array_sort(F.array_distinct("tags")).alias("t"))
    pairs = lists.select(
        F.explode(
            F.flatten(
                F.transform(
                    "t",
                    lambda a, i: F.transform(
                        F.slice("t", i + 2, F.greatest(F.size("t") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy("p.tag_a", "p.tag_b").agg(F.count(F.lit(1)).alias("questions"))


def weekly_tag_trend(posts: DataFrame) -> DataFrame:
    """(week_start, tag, uses) for questions created in each week."""
    return (
        questions(posts)
        .where(F.col("creation_date").isNotNull())
        .select(week_window(F.col("creation_date")).start.alias("week_start"), F.explode("tags").alias("tag"))
        .groupBy("week_start", "tag")
        .agg(F.count(F.lit(1)).alias("uses"))
    )


def _distinct_tag_rows(posts: DataFrame, *cols: str) -> DataFrame:
    return questions(posts).select(F.explode(F.array_distinct("tags")).alias("tag"), *cols)


def tag_acceptance_rate(posts: DataFrame) -> DataFrame:
    """(tag, questions, answered, rate): share of a tag's questions naming an accepted answer."""
    return (
        _distinct_tag_rows(posts, "accepted_answer_id")
        .groupBy("tag")
        .agg(
            F.count(F.lit(1)).alias("questions"),
            F.count("accepted_answer_id").alias("answered"),
        )
        .withColumn("rate", F.col("answered") / F.col("questions"))
    )


def tag_view_stats(posts: DataFrame) -> DataFrame:
    """(tag, questions, views, mean_views, max_views) per tag."""
    return (
        _distinct_tag_rows(posts, "view_count")
        .groupBy("tag")
        .agg(
            F.count(F.lit(1)).alias("questions"),
            F.coalesce(F.sum("view_count"), F.lit(0)).cast("bigint").alias("views"),
            F.avg("view_count").alias("mean_views"),
            F.max("view_count").alias("max_views"),
        )
    )


def score_by_tag(posts: DataFrame) -> DataFrame:
    """(tag, questions, mean_score, median_score): how a tag's questions are
    received, counting each question row once per distinct tag; the median
    is exact (the mean of the two middle scores for an even count)."""
    rows = _distinct_tag_rows(posts, "score")
    stats = rows.groupBy("tag").agg(F.count(F.lit(1)).alias("questions"), F.avg("score").alias("mean_score"))
    return stats.join(exact_median(rows, ["tag"], "score", "median_score"), "tag", "left")


def tags_per_question(posts: DataFrame) -> DataFrame:
    """(tags, questions): how many question rows carry n tags."""
    return (
        questions(posts)
        .groupBy(F.size("tags").cast("int").alias("tags"))
        .agg(F.count(F.lit(1)).alias("questions"))
    )


def view_quantiles_by_tag(posts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """(tag, n, median_views): approximate median views per tag, rank error ~ n/accuracy."""
    return (
        _distinct_tag_rows(posts, "view_count")
        .where(F.col("view_count").isNotNull())
        .groupBy("tag")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("view_count", 0.5, accuracy).cast("bigint").alias("median_views"),
        )
    )


TAG_COUNTS_SQL = TYPED_POSTS_DUCKDB + """
, u AS (SELECT unnest(tags) AS tag FROM p WHERE post_type_id = 1)
SELECT count(DISTINCT tag) AS distinct_tags, count(*) AS tag_uses FROM u
"""
POPULAR_TAGS_SQL = TYPED_POSTS_DUCKDB + """
, u AS (SELECT unnest(tags) AS tag FROM p WHERE post_type_id = 1)
SELECT tag, count(*) AS tag_frequency FROM u GROUP BY tag ORDER BY 2 DESC, tag LIMIT 10
"""
POPULAR_TAG_COMBINATIONS_SQL = TYPED_POSTS_DUCKDB + """
, r AS (SELECT '[' || array_to_string(regexp_extract_all(coalesce(tags_text, ''), '[\\p{L}\\p{N}_.-]+'), ', ') || ']' AS tag
        FROM p WHERE post_type_id = 1)
SELECT tag, count(*) AS tag_frequency FROM r GROUP BY tag ORDER BY 2 DESC, tag LIMIT 10
"""
TAG_WORDS_SQL = TYPED_POSTS_DUCKDB + """
SELECT id, regexp_extract_all(coalesce(tags_text, ''), '[\\p{L}\\p{N}_.-]+') AS words FROM p WHERE post_type_id = 1
"""
POST_TAGS_SQL = TYPED_POSTS_DUCKDB + """
SELECT id, CAST(generate_subscripts(tags, 1) AS INTEGER) AS position, unnest(tags) AS tag
FROM p WHERE post_type_id = 1
"""
TAG_COOCCURRENCE_SQL = TYPED_POSTS_DUCKDB + """
, q AS (SELECT row_number() OVER () AS r, list_distinct(tags) AS t FROM p WHERE post_type_id = 1)
, u AS (SELECT r, unnest(t) AS tag FROM q)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS questions
FROM u a JOIN u b ON a.r = b.r AND a.tag < b.tag GROUP BY 1, 2
"""
WEEKLY_TAG_TREND_SQL = TYPED_POSTS_DUCKDB + """
, u AS (SELECT time_bucket(INTERVAL 7 DAY, creation_date, TIMESTAMP '1970-01-01') AS week_start, unnest(tags) AS tag
        FROM p WHERE post_type_id = 1 AND creation_date IS NOT NULL)
SELECT week_start, tag, count(*) AS uses FROM u GROUP BY 1, 2
"""
TAG_ACCEPTANCE_RATE_SQL = TYPED_POSTS_DUCKDB + """
, u AS (SELECT unnest(list_distinct(tags)) AS tag, accepted_answer_id FROM p WHERE post_type_id = 1)
SELECT tag, count(*) AS questions, count(accepted_answer_id) AS answered,
       count(accepted_answer_id) / count(*) AS rate
FROM u GROUP BY tag
"""
TAG_VIEW_STATS_SQL = TYPED_POSTS_DUCKDB + """
, u AS (SELECT unnest(list_distinct(tags)) AS tag, view_count FROM p WHERE post_type_id = 1)
SELECT tag, count(*) AS questions, CAST(coalesce(sum(view_count), 0) AS BIGINT) AS views,
       avg(view_count) AS mean_views, max(view_count) AS max_views
FROM u GROUP BY tag
"""
TAGS_PER_QUESTION_SQL = TYPED_POSTS_DUCKDB + """
SELECT CAST(len(tags) AS INTEGER) AS tags, count(*) AS questions FROM p WHERE post_type_id = 1 GROUP BY 1
"""
SCORE_BY_TAG_SQL = TYPED_POSTS_DUCKDB + """
, u AS (SELECT unnest(list_distinct(tags)) AS tag, score FROM p WHERE post_type_id = 1)
SELECT tag, count(*) AS questions, avg(score) AS mean_score, CAST(median(score) AS DOUBLE) AS median_score
FROM u GROUP BY tag
"""
