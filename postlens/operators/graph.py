"""Graphs over the archive: tag co-usage clusters and centrality, and the
asker-to-answerer graph of accepted answers.

The algorithms iterate DataFrame joins and aggregates until they converge.
Each round writes its result as a table in the shared checkpoint folder and
reads it back, which cuts the lineage (a lost executor costs at most one
round) and keeps every round's plan small. Per round the driver receives
one or two numbers (how much changed, the dangling rank mass).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.posts import questions
from postlens.operators.response import accepted_pairs
from postlens.operators.tags import tag_cooccurrence
from postlens.workspace import run_folder

class _Rounds:
    """Each round's table is written under a fresh run folder and read
    back: one job per round, and the next round's plan starts from a scan."""

    def __init__(self, spark, name: str):
        self.spark = spark
        self.folder = run_folder(spark, name)

    def save(self, df: DataFrame, i: int | str) -> DataFrame:
        path = f"{self.folder}/round-{i}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): each node labelled with the smallest node it can
    reach, by min-label propagation with pointer jumping (a label jumps to
    its own label's label), which needs about log(diameter) rounds.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst`` and is
    treated as undirected.
    """
    rounds = _Rounds(nodes.sparkSession, "components")
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = rounds.save(both.distinct(), "edges")
    labels = rounds.save(nodes.select("node", F.col("node").alias("label")).distinct(), 0)
    for i in count(1):
        offered = both.join(labels.select(F.col("node").alias("src"), "label"), "src").select(
            F.col("dst").alias("node"), "label"
        )
        stepped = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        hop = stepped.alias("a").join(stepped.alias("b"), F.col("a.label") == F.col("b.node"), "left").select(
            F.col("a.node").alias("node"),
            F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"),
        )
        new = rounds.save(
            hop.join(labels.select("node", F.col("label").alias("_old")), "node").select(
                "node", "label", (F.col("label") != F.col("_old")).alias("_changed")
            ),
            i,
        )
        changed = new.where("_changed").limit(1).count()
        labels = new.select("node", "label")
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))


def weighted_pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10
) -> DataFrame:
    """(node, rank): fixed point of r(i) = (1-d)/N + d (sum_j r(j) w(j,i)/W(j)
    + sum_{j dangling} r(j)/N), W(j) the out-weight of j; ranks sum to 1.

    ``edges`` has ``src``, ``dst`` and a positive weight ``w``. Iterates
    until the L1 change of the rank vector is below ``tol``.
    """
    rounds = _Rounds(nodes.sparkSession, "pagerank")
    edges = rounds.save(edges.select("src", "dst", "w"), "edges")
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_W"))
    norm = rounds.save(
        edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_W")).alias("p")), "norm"
    )
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("_out"))
    static = rounds.save(
        nodes.select("node").distinct().join(has_out, "node", "left").select(
            "node", F.coalesce("_out", F.lit(False)).alias("_out")
        ),
        "nodes",
    )
    n = static.count()
    if n == 0:
        return static.select("node", F.lit(None).cast("double").alias("rank"))
    ranks = rounds.save(static.withColumn("rank", F.lit(1.0 / n)), 0)
    dangling = ranks.where(~F.col("_out")).agg(F.sum("rank")).collect()[0][0] or 0.0
    for i in count(1):
        flow = norm.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("p")).alias("_in")
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = rounds.save(
            ranks.join(flow.withColumnRenamed("dst", "node"), "node", "left").select(
                "node", "_out",
                (F.lit(base) + damping * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank"),
                F.col("rank").alias("_prev"),
            ),
            i,
        )
        # One small aggregate per round: the change, and the dangling mass.
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("_prev"))).alias("delta"),
            F.sum(F.when(~F.col("_out"), F.col("rank"))).alias("dangling"),
        ).collect()[0]
        ranks = new.select("node", "_out", "rank")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] is not None and stats["delta"] < tol:
            break
    return ranks.select("node", "rank")


def tag_graph_components(posts: DataFrame) -> DataFrame:
    """(tag, component, size): tags grouped into connected clusters of
    co-usage; ``component`` is the smallest tag of the cluster.

    Each question links its tags to its smallest tag (a star), which keeps
    the connectivity of all its pairs with one edge per tag.
    """
    lists = questions(posts).select(F.array_sort(F.array_distinct("tags")).alias("t")).where(F.size("t") > 0)
    nodes = lists.select(F.explode("t").alias("node")).distinct()
    edges = lists.where(F.size("t") > 1).select(
        F.col("t")[0].alias("src"), F.explode(F.expr("slice(t, 2, size(t))")).alias("dst")
    ).distinct()
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("tag"), "component", "size")


def tag_rank(posts: DataFrame) -> DataFrame:
    """(tag, rank): PageRank over the co-usage graph weighted by how many
    question rows use both tags."""
    pairs = tag_cooccurrence(posts)
    edges = pairs.select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"), F.col("questions").cast("double").alias("w")).unionByName(
        pairs.select(F.col("tag_b").alias("src"), F.col("tag_a").alias("dst"), F.col("questions").cast("double").alias("w"))
    )
    nodes = questions(posts).select(F.explode("tags").alias("node")).distinct()
    return weighted_pagerank(nodes, edges).select(F.col("node").alias("tag"), "rank")


def answerer_rank(posts: DataFrame) -> DataFrame:
    """(owner_user_id, rank): PageRank over asker -> answerer edges of
    accepted answers between different owners, weighted by pair count."""
    pairs = accepted_pairs(posts).where(
        F.col("question_owner").isNotNull()
        & F.col("answer_owner").isNotNull()
        & (F.col("question_owner") != F.col("answer_owner"))
    )
    edges = pairs.groupBy(F.col("question_owner").alias("src"), F.col("answer_owner").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    return weighted_pagerank(nodes, edges).select(F.col("node").alias("owner_user_id"), "rank")
