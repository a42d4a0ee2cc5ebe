"""Answers found for open questions, and users for questions, over the dump's posts."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens import jobs
from postlens.operators import search
from postlens.operators.routing import learned_weights, route_questions
from postlens.operators.search import SUGGEST_ANSWERS_SQL, suggest_answers
from postlens.plans import ingest
from postlens.sources.tables import Stage
from tests.conftest import rows_of_duck

POST = "id long, post_type_id int, parent_id long, title string, body string, tags array<string>, owner_user_id long, dump_pos long"


@pytest.fixture(scope="module", params=["sf001", "odd"])
def posts(request, spark):
    read = ingest.archive_posts(jobs._dump_lines(spark, request.getfixturevalue(request.param)), "line_id")
    return Stage(spark, "test")(read, "posts")


def test_suggested_answers_are_the_best(spark, posts):
    con = duckdb.connect()
    con.register("posts", posts.toArrow())
    want = {(q, r): (a, s) for q, r, a, s in rows_of_duck(con, SUGGEST_ANSWERS_SQL)}
    got = {(r.question_id, r.rank): (r.answer_id, r.score) for r in suggest_answers(posts, Stage(spark, "test")).collect()}
    assert got.keys() == want.keys() and got
    for key, (answer, score) in got.items():
        assert score == pytest.approx(want[key][1], abs=1e-5)
        # Equal scores may change places by rounding.
        assert answer == want[key][0] or any(k[0] == key[0] and w == (answer, pytest.approx(score, abs=1e-5)) for k, w in want.items()) or key[1] == 5


def test_same_suggestions_from_many_blocks(spark, posts, monkeypatch):
    rows = lambda: sorted((r.question_id, r.rank, r.answer_id, round(r.score, 9)) for r in suggest_answers(posts, Stage(spark, "test")).collect())
    whole = rows()
    monkeypatch.setattr(search, "ANSWERS", 40)
    monkeypatch.setattr(search, "QUERIES", 30)
    assert rows() == whole and whole


def test_no_pair_of_question_and_answer_is_stored(spark):
    # Every answer shares a word with every question here, made up for the test.
    rows = [(i, 1, None, "common word", None, [], 9, i) for i in range(300)] + [(1000 + i, 2, 5000, None, f"common w{i}", [], 8, 1000 + i) for i in range(300)]
    rows = [(*r[:3], f"{r[3]} t{r[0]}", *r[4:]) if r[1] == 1 else r for r in rows]
    stored = []

    class Counted(Stage):
        def __call__(self, df, name):
            stored.append((table := super().__call__(df, name)).count())
            return table

    found = suggest_answers(spark.createDataFrame(rows, POST), Counted(spark, "test"))
    assert found.count() == 1500 and max(stored) <= 900


def test_suggestions_for_odd_posts(spark):
    # Made up for the test: an answered question, equal titles, words in tags only, no shared word, a repeated id.
    rows = [
        (1, 1, None, "How to SORT a list", None, [], 9, 0), (2, 1, None, "sort, how?", None, [], 9, 1), (3, 1, None, "How... sort", None, [], 9, 2),
        (4, 1, None, "zebra", None, [], 9, 3), (5, 1, None, None, None, [], 9, 4),
        (10, 2, 1, None, "<p class='how'>Use sort</p>", [], 8, 5), (11, 2, 1, None, "<b>how</b><i>sort</i> sort", [], 8, 6), (12, 2, 77, None, None, [], 8, 7),
        (10, 2, 2, None, "how how how sort", [], 8, 8),
    ]
    found = suggest_answers(spark.createDataFrame(rows, POST), Stage(spark, "test")).collect()
    assert {(r.question_id, r.rank, r.answer_id) for r in found} == {(q, r, a) for q in (2, 3) for r, a in ((1, 11), (2, 10))}
    assert suggest_answers(spark.createDataFrame([], POST), Stage(spark, "test")).collect() == []


def test_weights_follow_the_telling_part():
    draw = np.random.default_rng(4)
    telling = draw.choice([0.9, 0.0], 4000, p=[0.7, 0.3])
    weights = learned_weights(np.column_stack([np.full(4000, 0.05), telling, np.zeros(4000)]))
    assert weights.sum() == pytest.approx(1) and weights[1] > 0.6 and weights[2] == pytest.approx(0)
    assert learned_weights(np.zeros((0, 3))).tolist() == [1 / 3] * 3


def test_questions_go_to_those_who_know_the_tag(spark):
    # Made up for the test: each tag has three users of its own, and one busy user answers everything now and then.
    draw, rows = np.random.default_rng(5), []
    for i in range(400):
        tag = i % 8
        owner = 99 if draw.random() < 0.2 else 10 * tag + int(draw.integers(3))
        rows += [(2 * i, 1, None, f"question {i}", None, [f"t{tag}"], 500 + i, 2 * i), (2 * i + 1, 2, 2 * i, None, "", [], owner, 2 * i + 1)]
    table = spark.createDataFrame(rows, POST)
    got = route_questions(table, F.col("id") % 5 == 0, Stage(spark, "test"), k=4).collect()
    held_out = {q for i, kind, q, *_ in rows if kind == 2 and i % 5 == 0}
    chosen = {q: {r.owner_user_id for r in got if r.question_id == q} for q in held_out}
    assert {r.question_id for r in got} == held_out and len(got) == 4 * len(held_out)
    assert all(chosen[q] == {99, *(10 * (q // 2 % 8) + j for j in range(3))} for q in held_out)


def test_as_many_hits_as_the_busiest_users(spark, posts):
    ids = {r.id: r for r in posts.where("id is not null").orderBy(F.desc("dump_pos")).collect()}
    answers = [r for r in ids.values() if r.post_type_id == 2]
    held_out = [r for r in answers if r.id % 5 == 0 and r.parent_id in ids and ids[r.parent_id].post_type_id == 1]
    counts = {}
    for r in answers:
        if r.id % 5 and r.owner_user_id is not None:
            counts[r.owner_user_id] = counts.get(r.owner_user_id, 0) + 1
    busiest = set(sorted(counts, key=lambda o: (-counts[o], o))[:10])
    chosen = {}
    for r in route_questions(posts, F.col("id") % 5 == 0, Stage(spark, "test")).collect():
        chosen.setdefault(r.question_id, {})[r.rank] = r.owner_user_id
    assert chosen.keys() == {r.parent_id for r in held_out}
    assert all(len(set(c.values())) == min(10, len(counts)) and set(c) == set(range(1, len(c) + 1)) for c in chosen.values())
    hits = sum(r.owner_user_id in chosen[r.parent_id].values() for r in held_out)
    assert hits >= 0.9 * sum(r.owner_user_id in busiest for r in held_out) - 3  # a few answers of chance in so small a table


def test_no_posts_to_route(spark):
    assert route_questions(spark.createDataFrame([], POST), F.col("id") % 5 == 0, Stage(spark, "test")).collect() == []
