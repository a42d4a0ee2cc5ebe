"""Whom to ask: users ranked by how likely they are to answer a question.

The likelihood is a mixture. Each part is the share of earlier answers that a user
gave: of all answers, of those to questions with the same tags, with the same title
words, or by the same asker. How much each part counts is learned from the answers
themselves, each left out of the shares that predict it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.posts import is_answer, is_question
from postlens.operators.search import text_words
from postlens.sources.tables import Stage

PARTS = ["tag", "word", "asker"]  # besides the share of all answers
BEST_OF_KEY = 100  # users listed for each tag, word and asker
SAMPLE = 50_000  # answers from which the parts' weights are learned
PASSES = 50


def _clues(questions: DataFrame) -> DataFrame:
    """(question_id, part, key, split): what may tell who answers, each clue once;
    the clues of a part share its weight."""
    asker = F.col("owner_user_id").cast("string")
    keys = {"tag": F.array_distinct("tags"), "word": F.array_distinct(text_words(F.col("title"))), "asker": F.array_compact(F.array(asker))}

    def listed(part: str) -> Column:
        split = 1 / F.size(keys[part])
        return F.transform(keys[part], lambda key: F.struct(F.lit(part).alias("part"), key.alias("key"), split.alias("split")))

    each = map(listed, PARTS)
    return questions.select(F.col("id").alias("question_id"), F.inline(F.concat(*each)))


def learned_weights(shares: np.ndarray) -> np.ndarray:
    """The mixture weights under which ``shares`` (a row per answer, a column per part)
    are likeliest, by expectation maximisation."""
    weights = np.full(shares.shape[1], 1 / shares.shape[1])
    shares = shares[shares.sum(axis=1) > 0]
    for _ in range(PASSES if len(shares) else 0):
        blame = shares * weights
        weights = (blame / blame.sum(axis=1, keepdims=True)).mean(axis=0)
    return weights


def _fitted(answers: DataFrame, clues: DataFrame, given: DataFrame, totals: DataFrame, users: DataFrame, n: int) -> np.ndarray:
    """Weights of the parts: first the share of all answers, then :data:`PARTS`."""
    sample = answers.orderBy(F.xxhash64("id"), "id").limit(SAMPLE)
    left_out = F.when(F.col("total") > 1, (F.col("n") - 1) / (F.col("total") - 1)).otherwise(0)
    part = lambda p: F.coalesce(F.sum(F.when(F.col("part") == p, F.col("split") * left_out)), F.lit(0.0)).alias(p)
    rows = (
        sample.join(clues, "question_id", "left").join(given, ["part", "key", "owner_user_id"], "left").join(totals, ["part", "key"], "left")
        .groupBy("id", "owner_user_id").agg(*map(part, PARTS)).join(users, "owner_user_id")
    )
    everywhere = ((F.col("answers") - 1) / max(n - 1, 1)).alias("everywhere")
    rows = rows.select(everywhere, *PARTS).toPandas()  # at most SAMPLE rows of four numbers
    return learned_weights(rows.to_numpy(dtype=float).reshape(-1, 1 + len(PARTS)))


def route_questions(posts: DataFrame, held_out: Column, stage: Stage, k: int = 10) -> DataFrame:
    """(question_id, rank, owner_user_id): for each question with an answer that
    ``held_out`` holds for, the ``k`` users most likely to answer it, judged by the
    other answers alone.

    ``posts`` also has ``parent_id`` and ``dump_pos``; of records that share an id the
    first in the dump counts. With fewer than ``k`` answering users, all are listed.
    """
    fields = F.struct("post_type_id", "parent_id", "title", "tags", "owner_user_id")
    first = posts.where("id is not null").groupBy("id").agg(F.min_by(fields, "dump_pos").alias("p")).select("id", "p.*")
    first = stage(first.where(is_question() | is_answer()).withColumn("held_out", held_out), "posts")
    clues = stage(_clues(first.where(is_question())), "clues")
    answers = first.where(is_answer() & ~F.col("held_out") & F.col("owner_user_id").isNotNull())
    answers = answers.select("id", F.col("parent_id").alias("question_id"), "owner_user_id")

    users = stage(answers.groupBy("owner_user_id").agg(F.count(F.lit(1)).alias("answers")), "users")
    n = users.agg(F.coalesce(F.sum("answers"), F.lit(0))).first()[0]
    given = stage(answers.join(clues, "question_id").groupBy("part", "key", "owner_user_id").agg(F.count(F.lit(1)).alias("n")), "given")
    totals = given.groupBy("part", "key").agg(F.sum("n").alias("total"))
    weights = _fitted(answers, clues, given, totals, users, n)

    weight = F.create_map(*[x for p, w in zip(PARTS, weights[1:]) for x in (F.lit(p), F.lit(float(w)))])
    everywhere = F.lit(float(weights[0])) * F.col("answers") / max(n, 1)
    by_count = Window.partitionBy("part", "key").orderBy(F.desc("n"), F.desc("answers"), "owner_user_id")
    known = given.join(users, "owner_user_id").withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= BEST_OF_KEY)
    known = known.join(totals, ["part", "key"]).select(
        "part", "key", "owner_user_id", everywhere.alias("everywhere"), (weight[F.col("part")] * F.col("n") / F.col("total")).alias("share")
    )
    # The k users with the most answers are candidates for every question.
    busiest = users.orderBy(F.desc("answers"), "owner_user_id").limit(k)
    busiest = busiest.select(F.struct("owner_user_id", everywhere.alias("everywhere")).alias("u")).agg(F.collect_list("u").alias("busiest"))

    asked = first.where(is_answer() & F.col("held_out")).select(F.col("parent_id").alias("question_id")).distinct()
    asked = asked.join(first.where(is_question()).select(F.col("id").alias("question_id")), "question_id")
    by_clue = asked.join(clues, "question_id").join(known, ["part", "key"]).select(
        "question_id", "owner_user_id", "everywhere", (F.col("split") * F.col("share")).alias("share")
    )
    always = asked.join(F.broadcast(busiest)).select("question_id", F.inline("busiest")).withColumn("share", F.lit(0.0))
    likely = by_clue.unionByName(always).groupBy("question_id", "owner_user_id").agg((F.sum("share") + F.max("everywhere")).alias("p"))
    order = Window.partitionBy("question_id").orderBy(F.desc("p"), "owner_user_id")
    return likely.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("question_id", "rank", "owner_user_id")
