"""Near-duplicate titles against an exact all-pairs computation (inverted
index over shingles, in plain Python)."""

from __future__ import annotations

import itertools

from postlens import jobs
from postlens.operators.similarity import title_shingles
from postlens.schema import typed_posts


def exact_pairs(spark, folder, threshold=0.8):
    posts = typed_posts(spark.read.parquet(f"{folder}/post_fields.parquet"))
    sets = [(r[0], frozenset(r[1])) for r in title_shingles(posts).collect()]
    index = {}
    for i, (_, s) in enumerate(sets):
        for sh in s:
            index.setdefault(sh, []).append(i)
    best = {}
    for members in index.values():
        for i, j in itertools.combinations(members, 2):
            (ia, sa), (ib, sb) = sets[i], sets[j]
            if ia == ib:
                continue
            key = (min(ia, ib), max(ia, ib))
            jac = len(sa & sb) / len(sa | sb)
            if jac >= threshold and jac > best.get(key, -1):
                best[key] = jac
    return best


def test_near_duplicates(spark, odd):
    want = exact_pairs(spark, odd)
    got = {(r[0], r[1]): r[2] for r in jobs.title_near_duplicates(spark, odd).collect()}
    assert all(v >= 0.8 for v in got.values())
    assert set(got) <= set(want)
    assert len(set(got) & set(want)) >= 0.95 * len(want)
    for k in got:
        assert abs(got[k] - want[k]) < 1e-12


def test_shingles_fold_case_and_short_titles(spark):
    # Made-up titles.
    rows = [("1", "1", "Straße  Guide now please"), ("2", "1", "STRASSE guide NOW please"), ("3", "1", "  Hi  ")]
    raw = spark.createDataFrame(rows, "Id string, PostTypeId string, Title string")
    from postlens.schema import TEXT_COLUMNS
    from pyspark.sql import functions as F

    full = raw.select(*[F.col(c) if c in raw.columns else F.lit(None).cast("string").alias(c) for c in TEXT_COLUMNS])
    got = dict((r[0], r[1]) for r in title_shingles(typed_posts(full)).collect())
    assert got[1] == got[2] == ["guide now please", "strasse guide now"]
    assert got[3] == ["hi"]


def test_near_duplicates_found_among_made_up_titles(spark, odd):
    # Made-up titles: 10-word variants that differ in one trailing word
    # (Jaccard 7/9 or better between close variants), an exact copy under
    # another id, and an unrelated title.
    from postlens.schema import TEXT_COLUMNS
    from pyspark.sql import functions as F

    base = "how do i merge two sorted lists in place without extra memory"
    titles = {
        "800000001": base,
        "800000002": base.upper(),
        "800000003": base + " quickly",
        "800000004": base.replace("memory", "space"),
        "800000005": "completely different words about something else entirely here",
    }
    made = spark.createDataFrame([(i, "1", t) for i, t in titles.items()], "Id string, PostTypeId string, Title string")
    made = made.select(*[F.col(c) if c in made.columns else F.lit(None).cast("string").alias(c) for c in TEXT_COLUMNS])
    raw = spark.read.parquet(f"{odd}/post_fields.parquet").unionByName(made)
    from postlens.operators.similarity import title_near_duplicates

    got = {(r[0], r[1]): r[2] for r in title_near_duplicates(typed_posts(raw)).collect()}
    words = {int(i): t.casefold().split() for i, t in titles.items()}

    def shingles(w):
        return {" ".join(w[k:k + 3]) for k in range(len(w) - 2)} if len(w) >= 3 else {" ".join(w)}

    want = {}
    ids = sorted(words)
    for x in range(len(ids)):
        for y in range(x + 1, len(ids)):
            a, b = shingles(words[ids[x]]), shingles(words[ids[y]])
            j = len(a & b) / len(a | b)
            if j >= 0.8:
                want[(ids[x], ids[y])] = j
    assert len(want) >= 3
    for k, v in want.items():
        assert k in got and abs(got[k] - v) < 1e-12
    assert not any(800000005 in k for k in got)
