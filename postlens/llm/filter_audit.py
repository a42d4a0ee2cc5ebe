"""How quality filters interact: what each removes in every order of applying them.

Each document becomes one word with a bit for every subset of the filters: set if the
document survives all filters of that subset. Counting the bits of all words, place by
place, gives the survivors of every subset at once, and those give what any order of
the filters keeps, removes and loses at each step.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = r"[^\x20\x09-\x0D]+"
MOST_FILTERS = 5  # their 32 subsets fill a word


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def text_filters() -> dict[str, Column]:
    """Filters that look at one text: by letter, the condition under which it fails.

    A: fewer than 50 words. B: fewer than 65 % of the words are distinct. C: more than
    5 % of the characters are capitals A to Z. D: it holds one of ``#$%&*|``.
    """
    words = F.regexp_extract_all(_text(), F.lit(WORDS), 0)
    capitals = F.length(F.regexp_replace(_text(), "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(_text()),
        "D": _text().rlike(r"[#$%&*|]"),
    }


def positional_popcount(words: np.ndarray, bits: int = 32) -> np.ndarray:
    """For each bit, in how many ``words`` it is set.

    Carry-save adders turn three words of one weight into a sum of that weight and a
    carry of twice the weight, for all bits at once, until two words a weight are left.
    """
    counts, weight, level = np.zeros(bits, np.int64), 1, words.astype(np.uint32)
    places = np.arange(bits, dtype=np.uint32)
    while len(level):
        carries = []
        while len(level) > 2:
            third = len(level) // 3
            a, b, c, rest = level[:third], level[third : 2 * third], level[2 * third : 3 * third], level[3 * third :]
            half = a ^ b
            carries.append(a & b | half & c)
            level = np.concatenate([half ^ c, rest])
        counts += weight * (level[:, None] >> places & 1).sum(axis=0, dtype=np.int64)
        level, weight = np.concatenate(carries) if carries else level[:0], weight * 2
    return counts


def surviving_subsets(n: int) -> np.ndarray:
    """The word for each set of failed filters: bit s is set if no filter of subset s failed."""
    return np.array([sum(1 << s for s in range(1 << n) if not s & failed) for failed in range(1 << n)], np.uint32)


def _first_copies(rows: DataFrame) -> DataFrame:
    """``rows`` with ``copied``: does a smaller ``doc_id`` have the same text?"""
    # Only texts that occur twice take part, so the join stays small where copies are few.
    again = rows.groupBy(F.col("sha").alias("_sha")).agg(F.count(F.lit(1)).alias("_n"), F.min("doc_id").alias("_first")).where("_n > 1")
    later = F.col("_first").isNotNull() & (F.col("doc_id").isNull() | (F.col("doc_id") > F.col("_first")))
    return rows.join(again, F.col("sha") == F.col("_sha"), "left").withColumn("copied", F.coalesce(later, F.lit(False)))


def subset_survivors(documents: DataFrame, labels: DataFrame, filters: dict[str, Column] | None = None, copies: str | None = "E") -> DataFrame:
    """(part, label, survivors): per ``source`` and for ``all`` documents, those labelled
    ``good`` and those labelled ``toxic``, how many survive each subset of the filters.

    ``survivors`` has an entry per subset, numbered by its filters' bits in the order of
    ``filters``; ``copies`` names a last filter that texts fail which a smaller
    ``doc_id`` has too.
    """
    filters = text_filters() if filters is None else filters
    names = [*filters, *([copies] if copies else [])]
    if not 0 < len(names) <= MOST_FILTERS:
        raise ValueError(f"1 to {MOST_FILTERS} filters can be compared at once")
    failed = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(filters.values())), F.lit(0))
    rows = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), failed.alias("failed"), F.unhex(F.sha2(_text(), 256)).alias("sha"))
    if copies:
        rows = _first_copies(rows).withColumn("failed", F.col("failed") + F.when(F.col("copied"), 1 << len(filters)).otherwise(0))
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("_labelled")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic")
    )
    rows = rows.join(known, F.col("doc_id") == F.col("_labelled"), "left").select(
        "part", "failed", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    )
    word, subsets = surviving_subsets(len(names)), 1 << len(names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").dictionary_encode()
            of, words = parts.indices.to_numpy(), word[batch.column("failed").to_numpy()]
            out = []
            for i, part in enumerate(parts.dictionary.to_pylist()):
                here = of == i
                for label in ("all", "good", "toxic"):
                    chosen = here if label == "all" else here & batch.column(label).to_numpy(zero_copy_only=False)
                    out.append((part, label, positional_popcount(words[chosen], subsets).tolist()))
            names = ("part", "label", "n")
            yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*out))) if out else {c: [] for c in names}, schema=schema)

    schema = pa.schema([("part", pa.string()), ("label", pa.string()), ("n", pa.list_(pa.int64()))])
    counted = rows.mapInArrow(count, "part string, label string, n array<long>")
    return counted.groupBy("part", "label").agg(F.array(*[F.sum(F.col("n")[s]) for s in range(subsets)]).alias("survivors"))


def filter_audit(documents: DataFrame, labels: DataFrame, filters: dict[str, Column] | None = None, copies: str | None = "E") -> DataFrame:
    """What each filter does at each step of every order of the filters, per ``source``.

    ``documents`` has ``doc_id``, ``text`` and ``source``, ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``; other columns are ignored. One row per ``part``,
    ``filter_order`` and ``step``: documents ``kept`` after it, ``removed`` by it,
    ``redundant`` (failing its filter, gone before), ``unique_fails`` (failing no other),
    ``good_lost`` and ``toxic_lost`` (labelled documents it removes) and ``shapley``, what
    its filter removes over all orders. Null texts and sources count as empty. A
    document whose id repeats counts each time; a null id has no labels and comes last
    among copies. A label that repeats counts if any row has it. No documents, no rows.
    """
    letters = "".join([*(text_filters() if filters is None else filters), copies or ""])
    survivors = subset_survivors(documents, labels, filters, copies).groupBy("part").pivot("label", ["all", "good", "toxic"]).agg(F.first("survivors"))
    orders = F.explode(F.lit(["".join(p) for p in permutations(letters)]))
    steps = survivors.select("*", orders.alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
    bit = lambda letter: F.pow(2, F.instr(F.lit(letters), letter) - 1).cast("int")
    before = F.aggregate(F.sequence(F.lit(1), F.col("step")), F.lit(0), lambda s, i: s + F.when(i < F.col("step"), bit(F.substring("filter_order", i, F.lit(1)))).otherwise(0))
    steps = steps.withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1))).withColumns({"own": bit(F.col("filter")), "before": before})
    left = lambda label, subset: F.element_at(label, subset + 1)
    lost = lambda label: left(label, F.col("before")) - left(label, F.col("before") + F.col("own"))
    every = F.lit((1 << len(letters)) - 1)
    rows = steps.select(
        "part", "filter_order", "step", "filter", left("all", F.col("before") + F.col("own")).alias("kept"), lost("all").alias("removed"),
        (left("all", F.lit(0)) - left("all", F.col("own"))).alias("fails"),
        (left("all", every - F.col("own")) - left("all", every)).alias("unique_fails"), lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"),
    )
    return rows.select(
        "part", "filter_order", "step", "kept", "removed", (F.col("fails") - F.col("removed")).alias("redundant"), "unique_fails",
        "good_lost", "toxic_lost", F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )
