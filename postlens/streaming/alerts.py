"""Alerts for questions that nobody answers, raised as posts stream in.

The clock is the latest creation time seen. Each question has a timer that goes off
when the clock reaches its due time; an answer written in time stops it, or takes the
alert back if it arrives late.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from postlens.functions.parse import epoch_millis
from postlens.operators.posts import is_answer, is_question
from postlens.streaming.runner import batch_writer, file_stream, latest_per_key, run_available

PATIENCE = 86_400_000  # milliseconds that a question may wait
# Spark drops rows that are older than its watermark. This far behind the clock none is.
LATEST = 12_000
BEHIND = LATEST * 86_400_000
_STATE = "asked long, title string, answers array<long>, raised boolean"
_CHANGE = "question_id long, asked long, title string, raised boolean"


def _watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Bring one question up to date and report it if its alert comes or goes."""
    asked, title, answers, raised = state.get if state.exists else (None, None, [], False)
    answers = set(answers)
    if not state.hasTimedOut:
        for rows in batches:
            own = rows[rows["kind"] == 1]
            asked = min([*own["at"].tolist(), *([] if asked is None else [asked])], default=None)
            title = max([*own["title"].dropna(), *([] if title is None else [title])], default=None)
            answers.update(rows.loc[rows["kind"] == 2, "at"].tolist())
    if asked is None and not answers:
        return  # another kind of post, which only moves the clock
    due = None if asked is None else asked + PATIENCE
    waits = due is not None and not any(asked < a <= due for a in answers)
    clock = state.getCurrentWatermarkMs() + BEHIND
    alert = waits and due <= clock
    state.update((asked, title, sorted(answers), alert))
    if waits and not alert:
        state.setTimeoutTimestamp(max(due - 1, clock + 1) - BEHIND)
    if alert or raised:
        yield pd.DataFrame({"question_id": [key[0]], "asked": [asked], "title": [title], "raised": [alert]})


def stream_unanswered_alerts(
    spark: SparkSession, source_dir: str, out_dir: str, pattern: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """(question_id, question_time, due_time, title): the alerts that stand, one for each
    question without an answer in the day after it was asked.

    ``source_dir`` receives files of typed posts with ``parent_id``, in any order. Every
    batch adds its new and withdrawn alerts under ``out_dir``. A later call with the same
    folders resumes from the stored state and timers. Of copies of a question the earliest
    time and the greatest title count.
    """
    fields = "id long, post_type_id int, parent_id long, creation_date timestamp_ntz, title string"
    kind = F.when(is_question(), 1).when(is_answer(), 2).otherwise(0)
    posts = file_stream(spark, source_dir, fields, pattern, files_per_batch).where("creation_date is not null")
    posts = posts.select(
        F.when(is_answer(), F.col("parent_id")).otherwise(F.col("id")).alias("question_id"), kind.alias("kind"), "title",
        epoch_millis(F.col("creation_date")).alias("at"),
    ).withColumn("seen", F.timestamp_millis("at")).withWatermark("seen", f"{LATEST} days")
    changes = posts.groupBy("question_id").applyInPandasWithState(_watch, _CHANGE, _STATE, "update", GroupStateTimeout.EventTimeTimeout)
    run_available(
        changes.writeStream.outputMode("update").foreachBatch(batch_writer(f"{out_dir}/alerts")), f"{out_dir}/checkpoints/alerts"
    )
    time = lambda ms: F.timestamp_add("MICROSECOND", ms % 1000 * 1000, F.timestamp_add("SECOND", F.floor(ms / 1000).cast("int"), F.lit("1970-01-01").cast("timestamp_ntz")))
    standing = latest_per_key(spark, f"{out_dir}/alerts", ["question_id"]).where("raised and question_id is not null")
    return standing.select("question_id", time(F.col("asked")).alias("question_time"), time(F.col("asked") + PATIENCE).alias("due_time"), "title")


# DuckDB statement over a view ``posts`` of typed posts: the alerts after all have arrived.
STREAM_UNANSWERED_ALERTS_SQL = """
WITH d AS (SELECT * FROM posts WHERE creation_date IS NOT NULL),
     q AS (SELECT id, min(creation_date) AS t, max(title) AS title FROM d WHERE post_type_id = 1 AND id IS NOT NULL GROUP BY id)
SELECT id, t, t + INTERVAL 1 DAY, title FROM q
WHERE t + INTERVAL 1 DAY <= (SELECT max(creation_date) FROM d)
  AND NOT EXISTS (SELECT 1 FROM d WHERE post_type_id = 2 AND parent_id = q.id AND creation_date > t AND creation_date <= t + INTERVAL 1 DAY)
"""
