"""Models over the archive, trained and applied with Spark ML.

Questions whose id is divisible by 5 are held out for evaluation; the rest
train. A prediction uses only the held-out question's title, tags, creation
time and asker, plus what was learned from the training rows.

The supervised models share their features: hashed tags and first tag (so the
feature space does not grow with the vocabulary), hour and weekday of
creation, the creation time itself, title length, and target statistics
learned on training rows only, for the asker, the first tag and all tags (smoothed
towards the overall mean, so an unseen asker or tag gets the prior). All of
it runs on executors; the driver only receives the fitted coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer, OneHotEncoder, OneHotEncoderModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.posts import questions
from postlens.operators.response import accepted_pairs
from postlens.sources.tables import Stage

HOLDOUT = 5
BROADCAST_TAGS = 500_000  # statistics of at most so many tags are sent to where the questions are
SMOOTHING = 20.0


def is_holdout() -> Column:
    return F.col("id") % HOLDOUT == 0


def _question_inputs(posts: DataFrame) -> DataFrame:
    return questions(posts).where(F.col("id").isNotNull()).select(
        "id", "title", "tags", "creation_date", "owner_user_id", "accepted_answer_id", "view_count",
        F.coalesce(F.col("title"), F.lit("")).alias("_title"),
        F.coalesce(F.hour("creation_date"), F.lit(0)).alias("_hour"),
        F.coalesce(F.weekday(F.col("creation_date").cast("date")), F.lit(0)).alias("_weekday"),
        F.coalesce(F.unix_timestamp("creation_date") / F.lit(86400.0 * 365.25), F.lit(0.0)).alias("_years"),
    )


def _smoothed(sum_col: Column, n_col: Column, prior: float) -> Column:
    return (F.coalesce(sum_col, F.lit(0.0)) + F.lit(prior * SMOOTHING)) / (
        F.coalesce(n_col, F.lit(0)) + F.lit(SMOOTHING)
    )


def _with_priors(rows: DataFrame, train: DataFrame, target: str, leave_one_out: bool) -> DataFrame:
    """Add target statistics learned from training rows: the asker's
    smoothed mean target and log count, the first tag's smoothed mean, and
    the mean, max and min of the smoothed means of the question's tags.

    For the training rows themselves (``leave_one_out``) each statistic
    leaves the row's own target out, so the model cannot learn to trust a
    mean that merely repeats its label.
    """
    prior = train.agg(F.avg(target)).collect()[0][0] or 0.0
    tags = train.select(F.explode("tags").alias("tag")).agg(F.approx_count_distinct("tag")).first()[0]
    sent = F.broadcast if tags <= BROADCAST_TAGS else lambda stats: stats
    own_y = F.col(target) if leave_one_out else F.lit(0.0)
    own_n = F.lit(1) if leave_one_out else F.lit(0)
    owners = train.where(F.col("owner_user_id").isNotNull()).groupBy("owner_user_id").agg(
        F.sum(target).alias("_os"), F.count(F.lit(1)).alias("_on")
    )
    firsts = train.groupBy(F.try_element_at("tags", F.lit(1)).alias("_first")).agg(
        F.sum(target).alias("_fs"), F.count(F.lit(1)).alias("_fn")
    ).where(F.col("_first").isNotNull())
    tag_stats = train.select(F.explode(F.array_distinct("tags")).alias("tag"), target).groupBy("tag").agg(
        F.sum(target).alias("_ts"), F.count(F.lit(1)).alias("_tn")
    )
    # Equal rows share a key, and their features.
    keyed = rows.withColumn("_rk", F.xxhash64(*rows.columns)).withColumn(
        "_first", F.try_element_at("tags", F.lit(1))
    )
    tag_prior = F.when(
        F.col("_tn").isNotNull(), _smoothed(F.col("_ts") - own_y, F.col("_tn") - own_n, prior)
    ).otherwise(F.lit(prior))
    per_row = (
        keyed.select("_rk", target, F.explode_outer(F.array_distinct("tags")).alias("tag"))
        .join(sent(tag_stats), "tag", "left")
        .withColumn("_tp", tag_prior)
        .groupBy("_rk")
        .agg(F.avg("_tp").alias("_tag_mean"), F.max("_tp").alias("_tag_max"), F.min("_tp").alias("_tag_min"))
    )
    joined = keyed.join(per_row, "_rk").join(sent(firsts), "_first", "left").join(owners, "owner_user_id", "left")
    return (
        joined.withColumn(
            "_first_prior",
            F.when(F.col("_fn").isNotNull(), _smoothed(F.col("_fs") - own_y, F.col("_fn") - own_n, prior)).otherwise(
                F.lit(prior)
            ),
        )
        .withColumn("_first_tag", F.array(F.coalesce(F.col("_first"), F.lit(""))))
        .withColumn(
            "_owner_mean",
            F.when(F.col("_on").isNotNull(), _smoothed(F.col("_os") - own_y, F.col("_on") - own_n, prior)).otherwise(
                F.lit(prior)
            ),
        )
        .withColumn(
            "_owner_n",
            F.log1p((F.coalesce(F.col("_on"), F.lit(0)) - F.when(F.col("_on").isNotNull(), own_n).otherwise(0)).cast("double")),
        )
    )


NUMERIC_FEATURES = [
    "_years", "_first_prior", "_tag_mean", "_tag_max", "_tag_min", "_owner_mean", "_owner_n", "_title_len", "_n_tags",
]


def hash_width(rows: DataFrame, column: str = "tags") -> int:
    """A power of two, at least twice the number of different tags, so that few share a feature."""
    tags = rows.select(F.explode(column).alias("t")).agg(F.approx_count_distinct("t")).first()[0]
    return max(1 << 10, 1 << (2 * tags - 1).bit_length())


def _feature_stages(encoder: OneHotEncoderModel) -> list:
    return [
        HashingTF(inputCol="tags", outputCol="_tf_tags", numFeatures=1 << 10, binary=True),
        HashingTF(inputCol="_first_tag", outputCol="_tf_first", numFeatures=1 << 10, binary=True),
        encoder,
        VectorAssembler(inputCols=["_tf_tags", "_tf_first", "_oh_hour", "_oh_weekday", *NUMERIC_FEATURES], outputCol="features"),
    ]


def _prepared(posts: DataFrame, target: Column, where: Column | None = None) -> tuple[OneHotEncoderModel, DataFrame, DataFrame]:
    """The encoder of hours and weekdays, training rows and held-out rows. Only short columns
    travel with the rows, and training rows, which a fit reads several times, are joined once."""
    data = _question_inputs(posts)
    if where is not None:
        data = data.where(where)
    data = data.select(
        "id", "tags", "owner_user_id", "_hour", "_weekday", "_years", target.alias("label"),
        F.log1p(F.length("_title").cast("double")).alias("_title_len"), F.size("tags").cast("double").alias("_n_tags"),
    )
    train = data.where(~is_holdout())
    test = data.where(is_holdout())
    encoder = OneHotEncoder(inputCols=["_hour", "_weekday"], outputCols=["_oh_hour", "_oh_weekday"], handleInvalid="keep").fit(train)
    rows = _with_priors(train, train, "label", True).select("label", "tags", "_first_tag", "_hour", "_weekday", *NUMERIC_FEATURES)
    return encoder, Stage(posts.sparkSession, "model")(rows, "train"), _with_priors(test, train, "label", False)


def acceptance_model(posts: DataFrame) -> DataFrame:
    """(id, probability) for each held-out question row: the estimated
    chance that it names an accepted answer (logistic regression)."""
    encoder, train, test = _prepared(posts, F.col("accepted_answer_id").isNotNull().cast("double"))
    model = Pipeline(
        stages=_feature_stages(encoder) + [LogisticRegression(maxIter=100, regParam=0.01, elasticNetParam=0.0)]
    ).fit(train)
    return model.transform(test).select("id", vector_to_array("probability")[1].alias("probability"))


def view_count_model(posts: DataFrame) -> DataFrame:
    """(id, predicted_views) for each held-out question row with a view
    count: a linear model of log(1 + views)."""
    encoder, train, test = _prepared(
        posts, F.log1p(F.col("view_count").cast("double")), where=F.col("view_count").isNotNull()
    )
    # The fit shuffles a matrix over all pairs of features for each partition, so there are no more than cores.
    train = train.coalesce(posts.sparkSession.sparkContext.defaultParallelism)
    model = Pipeline(
        stages=_feature_stages(encoder) + [LinearRegression(maxIter=100, regParam=0.01, elasticNetParam=0.0)]
    ).fit(train)
    return model.transform(test).select("id", F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_views"))


def tag_suggestion_model(posts: DataFrame, k: int = 3, min_share: float = 0.01) -> DataFrame:
    """(id, rank, tag, score): the k best tags for each held-out question
    from its title words.

    Training rows give, per title word, the share of its questions carrying
    each tag; shares under ``min_share`` are dropped, so a word keeps at
    most 1/min_share tags however common it is. A question's score for a tag
    is the sum over its distinct words of share x idf(word). The most used tags
    get a little in every question, so none goes without suggestions. Rows that
    repeat an id and title count once.
    """
    data = _question_inputs(posts).select(
        "id", "tags",
        F.array_distinct(F.filter(F.split(F.lower("_title"), r"[^\p{L}\p{N}#+.-]+"), lambda w: w != "")).alias("words"),
    )
    train = data.where(~is_holdout())
    n_train = train.count()
    word_rows = train.select(F.explode("words").alias("word"), F.array_distinct("tags").alias("tags"))
    word_n = word_rows.groupBy("word").agg(F.count(F.lit(1)).alias("_wn"))
    pair_n = word_rows.select("word", F.explode("tags").alias("tag")).groupBy("word", "tag").agg(
        F.count(F.lit(1)).alias("_pn")
    )
    weights = (
        pair_n.join(word_n, "word")
        .select(
            "word", "tag",
            ((F.col("_pn") / F.col("_wn")) * F.log(F.lit(float(max(n_train, 1))) / F.col("_wn"))).alias("w"),
            (F.col("_pn") / F.col("_wn")).alias("_share"),
        )
        .where(F.col("_share") >= min_share)
        .drop("_share")
    )
    used = train.select(F.explode(F.array_distinct("tags")).alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    most_used = [F.struct(F.lit(r["tag"]).alias("tag"), F.lit(0.001 * r["n"] / n_train).alias("w")) for r in used.orderBy(F.desc("n"), "tag").limit(k).collect()]
    test = data.where(is_holdout()).select("id", "words").distinct().withColumn("_row", F.xxhash64("id", "words"))
    by_word = test.select("_row", "id", F.explode("words").alias("word")).join(weights, "word").select("_row", "id", "tag", "w")
    if most_used:
        by_word = by_word.unionByName(test.select("_row", "id", F.inline(F.array(*most_used))))
    scores = (
        by_word
        .groupBy("_row", "id", "tag")
        .agg(F.sum("w").alias("score"))
    )
    rank = F.row_number().over(Window.partitionBy("_row").orderBy(F.desc("score"), F.asc("tag")))
    return scores.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select("id", "rank", "tag", "score")


def user_interest_clusters(posts: DataFrame, k: int = 8, seed: int = 11) -> DataFrame:
    """(owner_user_id, cluster, tag_uses): owners clustered (k-means on
    L2-normalised tag sets) by the tags of the questions they asked and of
    the questions whose accepted answer they wrote."""
    asked = questions(posts).where(F.col("owner_user_id").isNotNull()).select("owner_user_id", "tags")
    answered = accepted_pairs(posts, extra=["tags"]).where(F.col("answer_owner").isNotNull()).select(
        F.col("answer_owner").alias("owner_user_id"), F.col("q_tags").alias("tags")
    )
    # Count (owner, tag) first: an owner's list then holds each distinct tag
    # once, bounded by the tag vocabulary however many posts the owner has.
    uses = (
        asked.unionByName(answered)
        .select("owner_user_id", F.explode("tags").alias("tag"))
        .groupBy("owner_user_id", "tag")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    profiles = uses.groupBy("owner_user_id").agg(
        F.collect_list("tag").alias("_tags"), F.sum("_n").cast("bigint").alias("tag_uses")
    )
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="_tags", outputCol="_tf", numFeatures=hash_width(profiles, "_tags"), binary=True),
            Normalizer(inputCol="_tf", outputCol="features", p=2.0),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(profiles)
    return model.transform(profiles).select("owner_user_id", F.col("cluster").cast("int"), "tag_uses")
