"""Near copies by a Jaccard join over word shingles, with adaptive prefixes.

If two sets are similar enough, their first few elements in any fixed order must
meet; this prefix filter finds candidate pairs. Here the order puts rare
elements first, and the prefix adapts to the document: one that is ``m - 1``
elements longer must share ``m`` elements. Each document takes the ``m`` with
the lowest estimated cost, from how often its prefix elements occur. Candidates
are then verified on their whole sets, so the links are exact. Where candidates
meet, sketches of 128 bytes rule out most pairs that are not similar: each bit
tells whether an odd number of the set's shingles falls into its bin, so two
sets differ in at least as many shingles as their sketches differ in bits.

The elements are not single shingles. In a large collection most of these occur in
many unrelated documents, and pairs that share one would grow with the square
of the collection. The range of shingle hashes is cut into sections instead, and all
shingles of a set that fall into one section are one element. A shingle that only
one of two sets has changes one section, so the number of sections that differ is
bounded as well, and unrelated documents hardly ever agree in a section.

Two documents within the size ratio of each other need the same sections. Sizes are
therefore divided into bands of a factor two, and a document near the top of its
band joins the next one too. A set that fills too few sections to be sure of
a shared one also takes its single shingles, and meets others of that kind by these.

Large groups stay linear. Documents with equal sets form one class. Classes that
share elements are first compared with the most central ones; what that
links counts as one component, and only pairs across components are listed. Of
these, a pair is dropped if so many rare elements come before the shared one that
the rest of the sets can't overlap enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.llm.runs import Saved, repeated
from postlens.llm.shingles import mix, shingle_sets
from postlens.operators.graph import connected_components

MOST_SHARED = 4  # the longest prefixes ask for so many shared elements
LISTED_PAIRS = 100_000  # so many pairs are listed at once, besides eight for each prefix entry
CENTRAL = 2  # of a large group, how many members all others are compared with at a time
SKETCH_BITS = 1024  # of sets whose differences may exceed about half of this, few pairs are ruled out early
PARTS = 4  # elements are sorted in so many parts, one after another, since they take more disk than all that follows
VERIFY_COST = 2  # comparing two whole sets costs as much as reading so many prefix entries


def _signature(x: np.ndarray) -> int:
    return int(mix(x).sum(dtype=np.uint64).astype(np.int64))


def _sketch(x: np.ndarray) -> np.ndarray:
    """Of each bin: does an odd number of shingles fall into it? Packed into longs."""
    odd = np.bincount((x % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _elements(x: np.ndarray, percent: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(kind, most, elements) of a set of shingles, sorted: sets of one kind are compared by their
    elements, of which a similar set of that kind lacks ``most`` at most."""
    n, band = len(x), len(x).bit_length()
    spread = mix(x)
    while n:
        top = (1 << band) - 1  # the largest size in this band
        sections = (100 - percent) * 2 * top // (100 + percent) * 11 // 10 + 4
        enough = False
        if 2 * sections < top:
            section = (x >> np.uint64(32)) * np.uint64(sections) >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate(([True], section[1:] != section[:-1])))
            most = (100 - percent) * (n + min(top, n * 100 // percent)) // (100 + percent)
            enough = len(starts) > most
            yield 2 * band, most, mix(np.add.reduceat(spread, starts) + np.uint64(2 * band))
        if not enough:
            yield 2 * band + 1, n - (n * percent + 99) // 100, mix(spread + np.uint64(2 * band + 1))
        if n * 100 < percent * (top + 1):
            return
        band += 1


def _sets(documents: DataFrame, k: int, percent: int) -> DataFrame:
    """(doc_id, n, class, members, part_0, part_1 ...): the size and signature of each document's set, and of each kind
    of elements its name there, their number, how many a similar set may lack, and the elements, dealt over ``PARTS``
    columns by their value. A task gives them only once for equal sets."""
    schema = T.StructType([
        documents.schema["doc_id"],
        *T.StructType.fromDDL("n long, class long, members array<struct<member:long,total:int,most:int>>").fields,
        *[T.StructField(f"part_{i}", T.ArrayType(T.ArrayType(T.LongType()))) for i in range(PARTS)],
    ])

    def lists(values: pa.Array, lengths: list[int]) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32()), values)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            n, classes, kinds, members, elements = [], [], [], [], [np.zeros(0, np.uint64)]
            for x in shingle_sets(batch.column("text"), k):
                name = _signature(x)
                own = [] if name in seen else list(_elements(x, percent))
                seen.add(name)
                n.append(len(x)), classes.append(name), kinds.append(len(own))
                for kind, most, y in own:
                    members.append((name + kind * 0x9E3779B97F4A7C15, len(y), most)), elements.append(y)
            names = mix(np.array([m[0] % (1 << 64) for m in members], np.uint64)).view(np.int64)
            about = pa.StructArray.from_arrays(
                [pa.array(names), pa.array([m[1] for m in members], pa.int32()), pa.array([m[2] for m in members], pa.int32())], names=["member", "total", "most"]
            )
            cols = [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(classes, pa.int64()), lists(about, kinds)]
            elements = np.concatenate(elements)
            part, owner = elements % np.uint64(PARTS), np.repeat(np.arange(len(members)), np.array([m[1] for m in members], np.int64))
            for i in range(PARTS):
                flat = lists(pa.array(elements[part == i].view(np.int64)), np.bincount(owner[part == i], minlength=len(members)))
                cols.append(lists(flat, kinds))
            yield pa.RecordBatch.from_arrays(cols, names=schema.names)

    return documents.select("doc_id", "text").mapInArrow(read, schema)


def _whole_sets(texts: DataFrame, k: int) -> DataFrame:
    """(class, n, x, odd): all shingles of each class, their number and sketch, from rows of class and text."""
    schema = "class long, n long, x array<long>, odd array<long>"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, n, sets, odd = [], [], [], []
            for i, (x, s) in enumerate(zip(shingle_sets(batch.column("text"), k), batch.column("class").to_pylist())):
                if _signature(x) == s:  # else another text of a repeated id
                    keep.append(i), n.append(len(x)), sets.append(x.view(np.int64)), odd.append(_sketch(x))
            longs = pa.list_(pa.int64())
            cols = [batch.column("class").take(pa.array(keep, pa.int64())), pa.array(n, pa.int64()), pa.array(sets, longs), pa.array(odd, longs)]
            yield pa.RecordBatch.from_arrays(cols, names=["class", "n", "x", "odd"])

    return texts.select("class", "text").mapInArrow(read, schema)


def _prefixes(shared: DataFrame, members: DataFrame) -> DataFrame:
    """(class, n, total, key, at, least): the elements of each class's prefixes that other classes have
    too, their places among all ``total`` elements, and how many of them a similar class must share."""
    counts = shared.groupBy("key").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    lists = shared.join(counts, "key").groupBy("member").agg(  # a document's own elements, so the lists are as long as a part of its text
        F.array_sort(F.collect_list(F.struct("df", "key"))).alias("u")
    ).join(members, "member")
    # Elements that no other class has come first of all; only their number matters.
    placed = F.transform("u", lambda x, i: F.struct((F.col("total") - F.size("u") + i).cast("int").alias("at"), x["df"].alias("df"), x["key"].alias("key")))
    lists = lists.select("class", "n", "total", "most", placed.alias("t"))

    def cost(m: int) -> F.Column:
        entries = F.aggregate(F.filter("t", lambda x: x["at"] < F.col("most") + m), F.lit(0).cast("double"), lambda a, x: a + x["df"])
        return F.when((F.col("total") - F.col("most") >= m) | F.lit(m == 1), F.struct((entries * (1 + VERIFY_COST / m)).alias("cost"), F.lit(m).alias("m")))

    best = F.array_min(F.array_compact(F.array(*[cost(m) for m in range(1, MOST_SHARED + 1)])))
    return (
        lists.withColumn("least", best["m"])
        .select("class", "n", "total", "least", F.explode(F.filter("t", lambda x: x["at"] < F.col("most") + F.col("least"))).alias("x"))
        .select("class", "n", "total", "least", "x.key", "x.at")
    )


def near_copies(documents: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by shingle sets of Jaccard similarity >= ``percent`` / 100.

    One row per row of ``documents`` (``doc_id``, ``text``; other columns are
    ignored): ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    that links reach. Texts without words, null ones included, are linked with nothing. Rows that repeat an id are
    documents of their own; a null id never names a group that has another.
    Shingles and sets are compared as 64-bit hashes.
    """
    saved = Saved(documents.sparkSession, "near-copies")
    sets = saved(_sets(documents, k, percent), "sets")
    shared = []
    for i in range(PARTS):
        entries = sets.select(F.explode(F.arrays_zip(F.col("members.member").alias("member"), F.col(f"part_{i}").alias("elements"))).alias("x"))
        entries = entries.select(F.explode("x.elements").alias("key"), "x.member")
        shared.append(saved(repeated(entries, ["key"], ["member"], once=True), f"shared-{i}"))
    # Elements that no other set has are of no more use.
    sets = saved(sets.select("doc_id", "n", "class", "members"), "sizes")
    saved.drop("sets")
    members = sets.select("class", "n", F.explode("members").alias("x")).select("class", "n", "x.*").dropDuplicates(["member"])
    prefixes = saved(_prefixes(reduce(DataFrame.unionByName, shared), members), "prefixes")
    for i in range(PARTS):
        saved.drop(f"shared-{i}")
    unnamed_last = F.struct(F.col("doc_id").isNull(), "doc_id")
    classes = saved(sets.where("n > 0").groupBy("class").agg(F.min_by("doc_id", unnamed_last).alias("rep")), "names")
    wanted = prefixes.select("class").distinct()
    # Written first, so that Spark knows its size and sends texts around only if there are too many ids to broadcast.
    texts = saved(classes.join(wanted, "class", "left_semi").select("class", F.col("rep").alias("doc_id")), "wanted")
    texts = documents.select("doc_id", "text").join(texts, documents["doc_id"].eqNullSafe(texts["doc_id"]))
    whole = saved(_whole_sets(texts, k).dropDuplicates(["class"]), "whole")

    sketches = whole.select("class", "odd")
    # Of two joined entries with sides a and b: may their sets be similar?
    apart = F.aggregate(F.zip_with("odda", "oddb", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    differ = (100 - percent) * (F.col("na") + F.col("nb"))
    likely = (apart * (100 + percent) <= differ) & (100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))

    def similar(pairs: DataFrame, name: str) -> DataFrame:
        side = lambda c: whole.select(F.col("class").alias(c), F.col("x").alias(f"x{c}"))
        both = saved(pairs, f"likely-{name}").join(side("a"), "a").join(side("b"), "b")
        shared = F.size(F.array_intersect("xa", "xb"))
        return saved(both.where(100 * shared >= percent * (F.size("xa") + F.size("xb") - shared)).select("a", "b"), name)

    group = saved(wanted.withColumn("comp", F.col("class")), "groups-0")
    links = []

    def contested(name: str) -> tuple[DataFrame, bool]:
        """Elements that more than one component has, with the largest of these; are their pairs too many to list?"""
        if name == "keys":  # each class is still a component of its own
            by_comp = prefixes.select("key", F.col("class").alias("comp"), F.lit(1).cast("long").alias("c"))
        else:
            by_comp = prefixes.join(group, "class").groupBy("key", "comp").agg(F.count(F.lit(1)).alias("c"))
        keys = saved(
            by_comp.groupBy("key").agg(F.count(F.lit(1)).alias("comps"), F.max_by("comp", F.struct("c", "comp")).alias("major"),
                                       F.sum("c").alias("c"), F.max("c").alias("most")).where("comps > 1"),
            name,
        )
        c, pairs = keys.agg(F.sum("c"), F.sum((F.col("c") - F.col("most")) * F.col("c"))).first()
        return keys, (pairs or 0) > 8 * (c or 0) + LISTED_PAIRS

    keys, many = contested("keys")
    step = 0
    while many:
        step += 1
        # Too many pairs to list: compare each class with a few central ones, which have few rare elements.
        # Components only grow, so elements that one of them has to itself are settled for good.
        prefixes = saved(prefixes.join(keys.select("key"), "key", "left_semi"), f"open-{step}")
        few = prefixes.withColumn("lead", F.min("at").over(Window.partitionBy("class"))).withColumn(
            "_i", F.row_number().over(Window.partitionBy("class").orderBy(F.xxhash64("key")))
        ).where("_i <= 3")
        few = saved(few.join(group, "class").join(sketches, "class").drop("_i"), f"few-{step}")
        central = [F.lit(0) if step > 1 else F.col("lead"), F.xxhash64("class", F.lit(step))]
        hubs = few.withColumn("_i", F.row_number().over(Window.partitionBy("key").orderBy(*central))).where(f"_i <= {CENTRAL}")
        hubs = hubs.select("key", F.col("class").alias("b"), F.col("comp").alias("cb"), F.col("n").alias("nb"), F.col("odd").alias("oddb"))
        tries = few.select("key", F.col("class").alias("a"), "comp", F.col("n").alias("na"), F.col("odd").alias("odda"))
        tries = tries.join(hubs, "key").where("comp <> cb").where(likely).select("a", "b").distinct()
        found = similar(tries, f"links-{step}")
        links.append(found)
        group = saved(_gathered(group, found, step), f"groups-{step}")
        keys, many = contested(f"keys-{step}")
        if many and found.count() < 0.05 * prefixes.select("class").distinct().count():
            break  # what is left isn't one large group

    # All pairs across components: one side at least is outside the element's largest component.
    entries = prefixes.join(group, "class").join(sketches, "class").join(keys.select("key", "major"), "key")
    names = {"class": "", "comp": "c", "n": "n", "total": "t", "least": "l", "at": "i", "odd": "odd"}
    side = lambda c: [F.col(x).alias(short + c) for x, short in names.items()]
    a, b = entries.where("comp <> major").select("key", *side("a")), entries.select("key", "major", *side("b"))
    # The first shared elements (as many as are asked for) leave enough of both sets behind them.
    behind = F.least(F.col("ta") - F.col("ia"), F.col("tb") - F.col("ib")) - 1
    fits = (F.greatest("ta", "tb") - behind - F.least("la", "lb")) * (100 + percent) <= differ
    pairs = a.join(b, "key").where("ca <> cb and (cb = major or a < b)").where(fits & likely)
    pairs = pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.least("la", "lb").alias("least")).agg(F.count(F.lit(1)).alias("c"))
    found = similar(pairs.where("c >= least").select("a", "b").distinct(), "links")
    for more in links:
        found = found.unionByName(more)
    group = _merged(group, found)

    named = classes.join(group, "class", "left").withColumn("comp", F.coalesce("comp", "class"))
    first = named.groupBy("comp").agg(F.min("rep").alias("component_id"))
    of_class = named.join(first, "comp").select("class", "component_id")
    return sets.join(of_class, "class", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def _component_links(group: DataFrame, links: DataFrame) -> DataFrame:
    """(ca, cb): the different components that ``links`` (a, b) connect."""
    comp = lambda side: group.select(F.col("class").alias(side), F.col("comp").alias(f"c{side}"))
    return links.join(comp("a"), "a").join(comp("b"), "b").where("ca <> cb").select("ca", "cb").distinct()


def _gathered(group: DataFrame, links: DataFrame, step: int) -> DataFrame:
    """``group`` (class, comp) after each component joins that of a central class
    (side b of ``links``) it is linked to, and goes on with it once.

    One pass instead of a search for whole components: what it leaves apart,
    later steps or the last merge join. The order of central classes changes with
    ``step``, so two that are linked don't stay apart.
    """
    edges = _component_links(group, links)
    to = edges.select(F.col("ca").alias("comp"), F.col("cb").alias("to")).unionByName(edges.select(F.col("cb").alias("comp"), F.col("cb").alias("to")))
    to = to.groupBy("comp").agg(F.min_by("to", F.xxhash64("to", F.lit(step))).alias("to"))
    new = to.join(to.select(F.col("comp").alias("to"), F.col("to").alias("new")), "to").select("comp", "new")
    return group.join(new, "comp", "left").select("class", F.coalesce("new", "comp").alias("comp"))


def _merged(group: DataFrame, links: DataFrame) -> DataFrame:
    """``group`` (class, comp) after joining all components that ``links`` connect."""
    edges = _component_links(group, links).select(F.col("ca").alias("src"), F.col("cb").alias("dst"))
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    new = connected_components(nodes, edges).select(F.col("node").alias("comp"), F.col("component").alias("new"))
    return group.join(new, "comp", "left").select("class", F.coalesce("new", "comp").alias("comp"))
