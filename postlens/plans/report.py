"""The analysis report: every analysis saved as a named output.

The typed posts table is written once as Parquet under the report folder;
each analysis then reads it back (column pruning and predicate pushdown
apply, and a lost executor recomputes from that table, not from the text).
Each result goes to ``<report>/<name>/``; the schema of the typed table
goes to ``<report>/posts_schema/``. The function returns an index of the
outputs with their row counts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators import activity, posts, response, tags
from postlens.plans.ingest import SUBSET_BUDGET, extract_subset, prepare_posts
from postlens.schema import TEXT_SCHEMA, posts_schema_rows, typed_posts, typed_posts_with_text
from postlens.sources.dump import read_dump_files

# The analyses a report holds, by output name.
REPORT: dict[str, Callable[[DataFrame], DataFrame]] = {
    "question_count": posts.question_count,
    "answer_count": posts.answer_count,
    "distinct_user_count": posts.distinct_user_count,
    "answered_question_count": posts.answered_question_count,
    "most_viewed": posts.most_viewed,
    "response_times": response.response_times,
    "response_histogram": response.response_histogram,
    "weekly_activity": activity.weekly_activity,
    "question_tags": posts.question_tags,
    "tag_counts": tags.tag_counts,
    "popular_tags": tags.popular_tags,
    "popular_tag_combinations": tags.popular_tag_combinations,
}


def analysis_report(raw: DataFrame, out_dir: str) -> DataFrame:
    """Run every analysis over stored text posts; returns (name, path, rows)."""
    table = f"{out_dir}/_posts"
    typed_posts_with_text(raw).write.mode("overwrite").parquet(table)
    return save_report(raw.sparkSession.read.parquet(table), out_dir)


def save_report(typed: DataFrame, out_dir: str) -> DataFrame:
    """Run every analysis over a stored table of :func:`typed_posts_with_text`."""
    spark = typed.sparkSession
    outputs = {}
    for name, analysis in REPORT.items():
        path = f"{out_dir}/{name}"
        analysis(typed).write.mode("overwrite").parquet(path)
        outputs[name] = path
    path = f"{out_dir}/posts_schema"
    # Parquet files read back as nullable throughout; the model says which columns never are.
    posts_schema_rows(typed_posts(spark.createDataFrame([], TEXT_SCHEMA))).write.mode("overwrite").parquet(path)
    outputs["posts_schema"] = path
    counts = [
        spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(n).alias("name"), F.lit(p).alias("path"), "rows"
        )
        for n, p in outputs.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def dump_to_report(lines: DataFrame, order: str, out_dir: str, budget: int = SUBSET_BUDGET) -> DataFrame:
    """End to end: cut a subset of the dump, ingest it to Parquet, report on that table.

    Outputs under ``out_dir``: ``subset/`` (document and manifest),
    ``posts/`` and ``rejects/`` (the typed table), ``report/``.
    """
    extract_subset(lines, order, f"{out_dir}/subset", budget)
    subset_lines = read_dump_files(lines.sparkSession, f"{out_dir}/subset/document")
    posts = prepare_posts(
        subset_lines, f"{out_dir}/posts", f"{out_dir}/rejects", mode="overwrite", typed=typed_posts_with_text
    )
    return save_report(posts, f"{out_dir}/report")
