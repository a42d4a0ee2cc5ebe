"""Models: held-out quality at the largest test size, and output shape."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from postlens import jobs
from postlens.operators import models
from postlens.operators.models import hash_width
from postlens.schema import typed_posts


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.1"


def _held_out(spark, folder):
    return typed_posts(spark.read.parquet(f"{folder}/post_fields.parquet")).where(
        "post_type_id = 1 AND id % 5 = 0"
    )


def test_acceptance_auc(spark, sf01):
    got = jobs.acceptance_model(spark, sf01)
    held = _held_out(spark, sf01)
    assert got.count() == held.count()
    labels = held.select("id", F.col("accepted_answer_id").isNotNull().cast("double").alias("y")).dropDuplicates(["id"])
    scored = got.join(labels, "id")
    assert scored.where("probability < 0 OR probability > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="y").evaluate(scored)
    assert auc >= 0.55


def test_view_count_rmse(spark, sf01):
    got = jobs.view_count_model(spark, sf01)
    posts = typed_posts(spark.read.parquet(f"{sf01}/post_fields.parquet")).where(
        "post_type_id = 1 AND view_count IS NOT NULL"
    )
    mean = posts.where("id % 5 <> 0").agg(F.avg(F.log1p("view_count"))).collect()[0][0]
    target = posts.where("id % 5 = 0").select("id", F.log1p("view_count").alias("y")).dropDuplicates(["id"])
    assert got.count() == posts.where("id % 5 = 0").count()
    assert got.where("predicted_views < 0").count() == 0
    r = got.join(target, "id").agg(
        F.sqrt(F.avg((F.log1p("predicted_views") - F.col("y")) ** 2)),
        F.sqrt(F.avg((F.lit(mean) - F.col("y")) ** 2)),
    ).collect()[0]
    assert r[0] <= 0.95 * r[1]


@pytest.mark.parametrize("name", ["acceptance_model", "view_count_model"])
def test_training_rows_are_joined_once(spark, sf001, monkeypatch, name):
    given, fit = [], models.Pipeline.fit
    monkeypatch.setattr(models.Pipeline, "fit", lambda self, rows: given.append(rows) or fit(self, rows))
    getattr(jobs, name)(spark, sf001)
    plan = given[0]._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "title" not in given[0].columns


def test_view_model_is_fitted_in_few_partitions(spark, sf001, monkeypatch):
    given, fit = [], models.Pipeline.fit
    monkeypatch.setattr(models.Pipeline, "fit", lambda self, rows: given.append(rows) or fit(self, rows))
    small = {"spark.sql.files.maxPartitionBytes": "4096", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        jobs.view_count_model(spark, sf001)
        assert given[0].rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_tag_suggestions_and_clusters(spark, sf001):
    sugg = jobs.tag_suggestion_model(spark, sf001)
    assert sugg.where("rank < 1 OR rank > 3").count() == 0
    held = _held_out(spark, sf001)
    assert sugg.select("id").join(held.select("id"), "id", "left_anti").count() == 0
    assert held.select("id").join(sugg, "id", "left_anti").count() == 0  # every question gets suggestions
    truth = held.select("id", F.explode("tags").alias("tag")).distinct()
    hits = sugg.where("rank = 1").join(truth, ["id", "tag"]).count()
    assert hits > 0
    clusters = jobs.user_interest_clusters(spark, sf001)
    owners = typed_posts(spark.read.parquet(f"{sf001}/post_fields.parquet")).where(
        "post_type_id = 1 AND owner_user_id IS NOT NULL AND size(tags) > 0"
    ).select("owner_user_id").distinct()
    assert owners.join(clusters, "owner_user_id", "left_anti").count() == 0
    assert clusters.select("owner_user_id").distinct().count() == clusters.count()


def test_hash_width_follows_the_tags(spark):
    tags = spark.range(3000).selectExpr("array(cast(id as string)) as tags")
    assert hash_width(tags) >= 4096
    assert hash_width(tags.limit(0)) == 1024
