"""Full-text search of answers: an inverted index with BM25 weights.

Every answer that shares a word with a question is scored, but no pair of the two is ever
stored. Answers are dealt into blocks; a task holds the index of one block, runs through
the questions and keeps only each one's best answers there.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.posts import is_answer, is_question
from postlens.sources.tables import Stage

WORD = r"[\p{L}\p{Nd}]+"
ANSWERS, QUERIES = 1 << 14, 1 << 17  # a task scores so many answers for so many questions, or about


def text_words(text: Column) -> Column:
    """The runs of letters and digits in a text, lower-cased; none for null."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0), F.lower)


def html_words(html: Column) -> Column:
    """Like :func:`text_words`, with tags taken as spaces."""
    return text_words(F.regexp_replace(html, "<[^>]*>", " "))


def answer_index(answers: DataFrame) -> DataFrame:
    """(word, answer_id, weight): what each word of an answer (``id``, ``body``) adds
    to its BM25 score for a question that has the word."""
    words = answers.select(F.col("id").alias("answer_id"), html_words(F.col("body")).alias("words"))
    size = words.agg(F.count(F.lit(1)).alias("answers"), F.avg(F.size("words")).alias("mean"))
    counts = words.select("answer_id", F.size("words").alias("length"), F.explode("words").alias("word"))
    counts = counts.groupBy("word", "answer_id", "length").agg(F.count(F.lit(1)).alias("f"))
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rows = counts.join(holding, "word").join(F.broadcast(size))  # one row of totals
    rarity = F.log(1 + (F.col("answers") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    damped = F.col("f") + 0.3 + 0.9 * F.col("length") / F.col("mean")
    return rows.select("word", "answer_id", (rarity * 2.2 * F.col("f") / damped).alias("weight"))


def _best(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "answer_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _best_of_block(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``k`` best answers of a block for each query, from the queries' words and the block's index."""

    def best(terms: pa.Table, index: pa.Table) -> pa.Table:
        word, answer, weight = (index.column(c).to_numpy() for c in ("held", "answer_id", "weight"))
        answers, place = np.unique(answer, return_inverse=True)
        order = np.argsort(word, kind="stable")
        words, first = np.unique(word[order], return_index=True)
        postings = {}
        for w, rows in zip(words.tolist(), np.split(order, first[1:])):
            postings[w] = place[rows], weight[rows]
            if len(rows) * 8 > len(answers):  # a frequent word is added faster to all answers
                full = np.zeros(len(answers))
                full[place[rows]] = weight[rows]
                postings[w] = slice(None), full

        query, asked = (terms.column(c).to_numpy() for c in ("query", "asked"))
        order = np.lexsort((asked, query))
        queries, first = np.unique(query[order], return_index=True)
        found = []
        for q, own in zip(queries.tolist(), np.split(asked[order], first[1:])):
            scores = np.zeros(len(answers))
            for at, add in (postings[w] for w in own.tolist() if w in postings):
                scores[at] += add
            # The k-th highest of the maxima of short stretches: at least k answers reach it.
            highest = scores[: len(scores) // 64 * 64].reshape(-1, 64).max(1)
            least = np.partition(highest, -k)[-k] if len(highest) >= k else 0.0
            hits = np.flatnonzero(scores >= least if least > 0 else scores > 0)
            hits = hits[np.lexsort((answers[hits], -scores[hits]))[:k]]
            found.append((np.full(len(hits), q), answers[hits], scores[hits]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
        return pa.table(dict(zip(("query", "answer_id", "score"), columns)))

    return best


def best_answers(queries: DataFrame, index: DataFrame, k: int, stage: Stage) -> DataFrame:
    """(query, rank, answer_id, score): the ``k`` answers that score highest for each of
    ``queries`` (``query``, ``words``, each word once)."""
    terms = queries.select("query", F.explode("words").alias("word"))
    words = stage(terms.select("word").distinct().select("word", F.monotonically_increasing_id().alias("word_id")), "words")
    blocks = lambda rows, column, size: -(-rows.agg(F.approx_count_distinct(column)).first()[0] // size) or 1
    n_answers, n_queries = blocks(index, "answer_id", ANSWERS), blocks(queries, "query", QUERIES)

    of = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    terms = terms.join(words, "word").select("query", F.col("word_id").alias("asked"), of("query", n_queries).alias("query_block"), each(n_answers).alias("answer_block"))
    index = index.join(words, "word").select("answer_id", F.col("word_id").alias("held"), "weight", of("answer_id", n_answers).alias("answer_block"), each(n_queries).alias("query_block"))
    keys = ["answer_block", "query_block"]
    found = terms.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInArrow(_best_of_block(k), "query long, answer_id long, score double")
    return _best(found, k)


def suggest_answers(posts: DataFrame, stage: Stage, k: int = 5) -> DataFrame:
    """(question_id, rank, answer_id, score): for each question that no answer names as
    its parent, the ``k`` answers to other questions whose text matches its title best.

    ``posts`` also has ``parent_id``, ``body`` and ``dump_pos``; of records that share
    an id the first in the dump counts. Only answers that share a word are listed.
    """
    fields = F.struct("post_type_id", "parent_id", "title", "body")
    first = posts.where("id is not null").groupBy("id").agg(F.min_by(fields, "dump_pos").alias("p")).select("id", "p.*")
    first = stage(first.where(is_question() | is_answer()), "posts")
    answers = first.where(is_answer())
    answered = answers.select(F.col("parent_id").alias("answered")).distinct()
    waiting = first.where(is_question()).join(answered, F.col("id") == F.col("answered"), "left_anti")
    waiting = waiting.select(F.col("id").alias("question_id"), F.array_sort(F.array_distinct(text_words(F.col("title")))).alias("words"))
    # Titles with the same words are searched once.
    queries = stage(waiting.groupBy("words").agg(F.min("question_id").alias("query")), "queries")
    best = best_answers(queries, stage(answer_index(answers), "index"), k, stage)
    return waiting.join(queries, "words").join(best, "query").select("question_id", "rank", "answer_id", "score")


# DuckDB statement over a view ``posts`` of typed posts: every answer scored in full.
SUGGEST_ANSWERS_SQL = r"""
WITH first AS (SELECT * FROM posts WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY dump_pos) = 1),
     a AS (SELECT id, list_transform(regexp_extract_all(regexp_replace(coalesce(body, ''), '<[^>]*>', ' ', 'g'), '[\p{L}\p{Nd}]+'), lambda w: lower(w)) AS words
           FROM first WHERE post_type_id = 2),
     q AS (SELECT id, unnest(list_distinct(list_transform(regexp_extract_all(coalesce(title, ''), '[\p{L}\p{Nd}]+'), lambda w: lower(w)))) AS word
           FROM first WHERE post_type_id = 1 AND id NOT IN (SELECT parent_id FROM first WHERE post_type_id = 2 AND parent_id IS NOT NULL)),
     t AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM a),
     f AS (SELECT id, word, len(any_value(words)) AS l, count(*) AS f FROM (SELECT id, words, unnest(words) AS word FROM a) GROUP BY id, word),
     d AS (SELECT word, count(*) AS n FROM f GROUP BY word),
     s AS (SELECT q.id AS question_id, f.id AS answer_id, sum(ln(1 + (t.n - d.n + 0.5) / (d.n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / mean)) AS score
           FROM q JOIN f USING (word) JOIN d USING (word), t GROUP BY ALL)
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, answer_id) AS rank, answer_id, score FROM s QUALIFY rank <= 5
"""
