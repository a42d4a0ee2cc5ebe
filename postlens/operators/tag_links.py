"""How tags go together: which ones imply others, and which ones link separate topics."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.posts import questions
from postlens.operators.tags import tag_cooccurrence
from postlens.schema import TYPED_POSTS_DUCKDB
from postlens.sources.tables import Stage

LINKS, TAGS = 1 << 18, 1 << 12  # a task looks for triangles among about so many links, of so many tags on each side

def tag_rules(posts: DataFrame, stage: Stage, one_in: int = 2000, confidence: float = 0.1) -> DataFrame:
    """(if_tags, then_tag, questions, confidence, lift): questions with all of ``if_tags``
    also have ``then_tag``, in at least ``confidence`` of the cases and in at least one of
    ``one_in`` tagged questions. Found as frequent item sets."""
    tagged = stage(questions(posts).where(F.size("tags") > 0).select(F.array_distinct("tags").alias("items")), "tagged")
    n = tagged.count()
    if not n:
        return posts.sparkSession.createDataFrame([], "if_tags string, then_tag string, questions bigint, confidence double, lift double")
    least = -(-n // one_in)
    # Half a question below the limit, so that rounding can't move it.
    model = FPGrowth(minSupport=(least - 0.5) / n, minConfidence=confidence - 1e-9).fit(tagged)
    named = F.array_join(F.transform(F.array_sort("antecedent"), lambda t: F.concat(F.lit("<"), t, F.lit(">"))), "")
    return model.associationRules.select(
        named.alias("if_tags"), F.col("consequent")[0].alias("then_tag"), F.round(F.col("support") * n).cast("bigint").alias("questions"),
        "confidence", "lift",
    )


def _triangle_corners(links: pa.Table) -> pa.Table:
    """(id, triangles): how many triangles of a first, a middle and a last tag each tag is in.

    ``links`` (``side``, ``low``, ``high``) lead from first to middle tags (side 0), from
    middle to last ones (1) and from first to last ones (2). A tag's links are a row of
    bits, so the tags that two tags share are counted 64 at a time.
    """
    side, low, high = (links.column(c).to_numpy() for c in ("side", "low", "high"))
    ends = [(low[side == s], high[side == s]) for s in range(3)]
    parts = [np.unique(np.concatenate(x)) for x in ((ends[0][0], ends[2][0]), (ends[0][1], ends[1][0]), (ends[1][1], ends[2][1]))]
    at = [tuple(np.searchsorted(parts[p], e) for p, e in zip(of, ends[s])) for s, of in enumerate(((0, 1), (1, 2), (0, 2)))]

    def rows(a: np.ndarray, b: np.ndarray, n_a: int, n_b: int) -> np.ndarray:
        bits = np.zeros((n_a, -(-n_b // 64) * 64), bool)
        bits[a, b] = True
        return np.packbits(bits, axis=1).view(np.uint64)

    def shared(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        step = max(1, (1 << 20) // max(1, a.shape[1]))
        counts = [np.bitwise_count(a[i[k : k + step]] & b[j[k : k + step]]).sum(1, dtype=np.int64) for k in range(0, len(i), step)]
        return np.concatenate(counts) if counts else np.zeros(0, np.int64)

    first, middle, last = map(len, parts)
    (i, j), (m, n), (u, v) = at
    over_middle = shared(rows(i, j, first, middle), rows(n, m, last, middle), u, v)
    over_last = shared(rows(u, v, first, last), rows(m, n, middle, last), i, j)
    total = [np.zeros(len(p), np.int64) for p in parts]
    for t, place, counts in ((0, u, over_middle), (2, v, over_middle), (1, j, over_last)):
        np.add.at(total[t], place, counts)
    return pa.table({"id": np.concatenate(parts), "triangles": np.concatenate(total)})


def tag_triangles(posts: DataFrame, stage: Stage) -> DataFrame:
    """(tag, neighbours, triangles, clustering): with how many tags a tag is used, how many
    pairs of these are used together too, and their share of all such pairs.

    Tags are dealt into groups. For every three groups, one task gets the links between
    them and counts the triangles with a corner in each, so a link is copied a few times
    but the many pairs of links that may form a triangle never leave their task.
    """
    used = questions(posts).select(F.explode("tags").alias("tag")).distinct()
    links = stage(tag_cooccurrence(posts).select("tag_a", "tag_b"), "links")
    ends = links.select(F.explode(F.array("tag_a", "tag_b")).alias("tag"))
    degree = ends.groupBy("tag").agg(F.count(F.lit(1)).alias("neighbours"))
    degree = stage(degree.withColumn("id", F.monotonically_increasing_id()), "degrees")

    n_links, n_tags = links.count(), degree.count()
    groups = max(1, math.ceil(math.sqrt(6 * n_links / LINKS)), math.ceil(n_tags / TAGS))
    group = F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")
    of = lambda end: degree.select(F.col("tag").alias(end), F.struct(group.alias("g"), "id").alias(f"{end}_place"))
    placed = links.join(of("tag_a"), "tag_a").join(of("tag_b"), "tag_b")
    placed = placed.select(F.least("tag_a_place", "tag_b_place").alias("l"), F.greatest("tag_a_place", "tag_b_place").alias("h"))
    # The third corner comes after, before or between the two of a link, by group, then id.
    third = lambda side, start, end, *order: F.transform(
        F.sequence(start, end), lambda k: F.struct(F.lit(side).alias("side"), *[(k if c is None else c).alias(x) for x, c in zip("abc", order)])
    )
    low, high = F.col("l.g"), F.col("h.g")
    copies = F.concat(
        third(0, high, F.lit(groups - 1), low, high, None), third(1, F.lit(0), low, None, low, high), third(2, low, high, low, None, high)
    )
    sides = placed.select(F.col("l.id").alias("low"), F.col("h.id").alias("high"), F.inline(copies))
    corners = sides.groupBy("a", "b", "c").applyInArrow(_triangle_corners, "id long, triangles long")
    triangles = corners.groupBy("id").agg(F.sum("triangles").alias("triangles")).join(degree, "id").select("tag", "triangles")
    out = used.join(degree.drop("id"), "tag", "left").join(triangles, "tag", "left").select(
        "tag", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("neighbours", "triangles")]
    )
    pairs = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return out.withColumn("clustering", F.when(F.col("neighbours") > 1, F.col("triangles") / pairs))


_TAGGED = TYPED_POSTS_DUCKDB + ", t AS (SELECT row_number() OVER () AS q, list_distinct(tags) AS tags FROM p WHERE post_type_id = 1 AND len(tags) > 0)"
# DuckDB statements over post_fields. Rules are found by counting every set of up to five tags.
TAG_RULES_SQL = _TAGGED + """
, u AS (SELECT q, list_sort(tags) AS tags, unnest(range(1, 1 << len(tags))) AS pick FROM t)
, s AS (SELECT list_filter(tags, lambda x, i: (pick >> (i - 1)) & 1 = 1) AS s, count(*) AS n FROM u GROUP BY ALL)
, r AS (SELECT list_filter(s, lambda x: x <> b) AS a, b, n FROM (SELECT s, unnest(s) AS b, n FROM s WHERE len(s) > 1))
SELECT array_to_string(list_transform(r.a, lambda x: '<' || x || '>'), '') AS if_tags, b AS then_tag, r.n, r.n / w.n, (r.n / w.n) / (o.n / (SELECT count(*) FROM t))
FROM r JOIN s w ON w.s = r.a JOIN s o ON o.s = [r.b] WHERE r.n * 2000 >= (SELECT count(*) FROM t) AND r.n * 10 >= w.n
"""
TAG_TRIANGLES_SQL = _TAGGED + """
, u AS (SELECT q, unnest(tags) AS tag FROM t)
, l AS (SELECT DISTINCT a.tag AS a, b.tag AS b FROM u a JOIN u b ON a.q = b.q AND a.tag <> b.tag)
, n AS (SELECT a AS tag, count(*) AS n FROM l GROUP BY a)
, c AS (SELECT x.a AS tag, count(*) AS c FROM l x JOIN l y ON x.a = y.a AND x.b < y.b JOIN l z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT tag, coalesce(n, 0), coalesce(c, 0), CASE WHEN n > 1 THEN coalesce(c, 0) / (n * (n - 1) / 2) END
FROM (SELECT DISTINCT tag FROM u) LEFT JOIN n USING (tag) LEFT JOIN c USING (tag)
"""
