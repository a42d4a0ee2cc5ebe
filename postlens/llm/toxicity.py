"""Toxicity scores from a small recurrent network over overlapping windows.

Each word enters the network with a word input and a character input: how much
the word itself, and how much its leading characters (4, 6 or 8 bytes), point to
toxic texts in the training sample. A bidirectional gated recurrent network
reads windows of words, attention pools its states, and the highest window score
is the document's. Training takes a bounded sample of labelled rows; inputs of a
training row come from the other folds, so the network learns how far to trust
them on texts it has never seen.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.llm.shingles import mix, pieces, words

WINDOW, STEP = 32, 24  # words per window, and from one window to the next
_UNITS, _FOLDS, _SLOTS = 8, 4, 1 << 20
_LEADING = (4, 6, 8)
_FLAGGED = 0.7


def _inputs(data: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Keys of each word: of itself and of its leading bytes (0 if it is shorter); first word of each text."""
    whole, _, first, leading = words(data, offsets, _LEADING)
    return [whole, *(np.where(h == 0, h, mix(h + np.uint64(k))) for k, h in zip(_LEADING, leading))], first


class Evidence:
    """Keys that occur in toxic texts more often than chance explains, with their weight."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray):
        order = np.argsort(weights)  # of keys that meet in a slot, the strongest stays
        self.keys = np.concatenate(([np.uint64(0)], keys[order]))
        self.weights = np.concatenate(([0], weights[order])).astype(np.float32)
        self.slots = np.zeros(_SLOTS, np.int32)
        self.slots[(self.keys[1:] % np.uint64(_SLOTS)).astype(np.int64)] = np.arange(1, len(self.keys))

    def __call__(self, keys: list[np.ndarray]) -> np.ndarray:
        """(words, 2): the word input and the character input."""
        found = []
        for k in keys:
            at = self.slots[(k % np.uint64(_SLOTS)).astype(np.int64)]
            found.append(np.where(self.keys[at] == k, self.weights[at], np.float32(0)))
        return np.stack([found[0], np.maximum.reduce(found[1:])], 1)


def _weights(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log ratio of the shares of toxic and clean texts with a key, at the cautious end of both counts."""
    least = np.maximum(toxic - 1.5 * np.sqrt(toxic), 0) + 0.5
    most = clean + 1.5 * np.sqrt(clean) + 0.5
    return np.maximum(np.log(least / (n_toxic + 1)) - np.log(most / (n_clean + 1)), 0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """A bidirectional gated recurrent network with attention pooling. Arrays are (time, window, units)."""

    def __init__(self, seed: int = 7):
        rnd = np.random.default_rng(seed)
        n, u = lambda *s: (rnd.normal(size=s) * 0.3).astype(np.float32), _UNITS
        self.p = {f"{k}{d}": v for d in "fb" for k, v in (("W", n(2, 3 * u)), ("U", n(u, 3 * u)), ("c", np.zeros(3 * u, np.float32)))}
        self.p |= {"a": n(2 * u), "o": n(2 * u), "b": np.zeros(1, np.float32)}

    def _read(self, x, there, d, keep):
        u, W, U, c = _UNITS, self.p["W" + d], self.p["U" + d], self.p["c" + d]
        drive = x @ W + c
        h = np.zeros((x.shape[1], u), np.float32)
        states, kept = np.empty((*x.shape[:2], u), np.float32), []
        for t in range(len(x)) if d == "f" else range(len(x) - 1, -1, -1):
            back = h @ U
            gates = _sigmoid(drive[t, :, : 2 * u] + back[:, : 2 * u])
            z, r = gates[:, :u], gates[:, u:]
            new = np.tanh(drive[t, :, 2 * u :] + r * back[:, 2 * u :])
            z = np.where(there[t, :, None], z, 1)  # padding leaves the state as it is
            if keep:
                kept.append((t, h, z, r, new, back[:, 2 * u :]))
            h = new + z * (h - new)
            states[t] = h
        return states, kept

    def forward(self, x: np.ndarray, there: np.ndarray, keep: bool = False):
        """Logit of each window; with ``keep``, also what the gradient needs."""
        both = [self._read(x, there, d, keep) for d in "fb"]
        h = np.concatenate([s for s, _ in both], 2)
        score = np.where(there, h @ self.p["a"], -1e9)
        share = np.exp(score - score.max(0))
        share /= share.sum(0)
        pooled = np.einsum("tb,tbu->bu", share, h)
        logit = pooled @ self.p["o"] + self.p["b"]
        return (logit, (both, h, share, pooled)) if keep else logit

    def gradient(self, x: np.ndarray, there: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        u = _UNITS
        logit, (both, h, share, pooled) = self.forward(x, there, True)
        d_logit = (_sigmoid(logit) - y) / len(y)
        g = {"o": pooled.T @ d_logit, "b": d_logit.sum(keepdims=True)}
        d_pooled = d_logit[:, None] * self.p["o"]
        d_share = np.einsum("tbu,bu->tb", h, d_pooled)
        d_score = share * (d_share - (share * d_share).sum(0))
        g["a"] = np.einsum("tb,tbu->u", d_score, h)
        d_h = share[:, :, None] * d_pooled + d_score[:, :, None] * self.p["a"]
        for d, (_, kept), own in zip("fb", both, (d_h[:, :, :u], d_h[:, :, u:])):
            W, U = np.zeros_like(self.p["W" + d]), np.zeros_like(self.p["U" + d])
            c, carry = np.zeros_like(self.p["c" + d]), 0
            for t, before, z, r, new, back in reversed(kept):
                dh = own[t] + carry
                live = there[t, :, None]
                d_new = dh * (1 - z) * (1 - new**2)
                d_z = np.where(live, dh * (before - new) * z * (1 - z), 0)
                d_r = d_new * back * r * (1 - r)
                drive = np.concatenate([d_z, d_r, d_new], 1)
                behind = np.concatenate([d_z, d_r, d_new * r], 1)
                W += x[t].T @ drive
                U += before.T @ behind
                c += drive.sum(0)
                carry = dh * z + behind @ self.p["U" + d].T
            g |= {"W" + d: W, "U" + d: U, "c" + d: c}
        return g

    def fit(self, x: np.ndarray, there: np.ndarray, y: np.ndarray, steps: int, seed: int) -> None:
        """Adam on balanced batches."""
        rnd, rows = np.random.default_rng(seed), [np.flatnonzero(y == k) for k in (0, 1)]
        m = {k: np.zeros_like(v) for k, v in self.p.items()}
        s = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            pick = np.concatenate([rnd.choice(r, 128) for r in rows])
            for k, g in self.gradient(x[:, pick], there[:, pick], y[pick].astype(np.float32)).items():
                m[k] += 0.1 * (g - m[k])
                s[k] += 0.01 * (g * g - s[k])
                rate = 0.02 / (1 - 0.9**step) * (1 - step / (steps + 1))
                self.p[k] = (self.p[k] - rate * m[k] / (np.sqrt(s[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, end of the text) of all windows of all texts that have words."""
    n = np.diff(first)
    count = np.where(n > 0, 1 + np.maximum(0, -(-(n - WINDOW) // STEP)), 0)
    text = np.repeat(np.arange(len(n)), count)
    within = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    return text, first[text] + within * STEP, first[text + 1]


def _filled(x: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = start + np.arange(WINDOW)[:, None]
    there = at < end
    return np.where(there[:, :, None], x[np.minimum(at, len(x) - 1)], 0), there


def _highest(network: Network, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each text the highest window logit (-inf without words) and that window's first word."""
    text, start, end = _windows(first)
    logit = np.concatenate([np.zeros(0), *(network.forward(*_filled(x, start[i : i + 4096], end[i : i + 4096])) for i in range(0, len(text), 4096))])
    best, where = np.full(len(first) - 1, -np.inf), first[:-1].copy()
    np.maximum.at(best, text, logit)
    top = logit == best[text]
    where[text[top]] = start[top]
    return best, where


@dataclass
class Model:
    evidence: Evidence
    network: Network | None  # none if one class is missing: then every text gets the base rate
    centre: float = 0.0
    base_rate: float = 0.0

    def scores(self, column: pa.Array) -> np.ndarray:
        """Of each text the probability-like score; 0 for texts without words."""
        out = []
        for _, data, offsets in pieces(column):
            if self.network is None:
                out.append(np.full(len(offsets) - 1, self.base_rate))
                continue
            keys, first = _inputs(data, offsets)
            best, _ = _highest(self.network, self.evidence(keys) if len(keys[0]) else np.zeros((1, 2), np.float32), first)
            out.append(_sigmoid(best - self.centre + np.log(_FLAGGED / (1 - _FLAGGED))))
        return np.concatenate(out) if out else np.zeros(0)


def train(texts: list[str | None], toxic: np.ndarray) -> Model:
    """Fit a model to labelled texts (1: toxic, 0: clean)."""
    n_toxic, n_clean = int(toxic.sum()), int((1 - toxic).sum())
    if not n_toxic or not n_clean:
        return Model(Evidence(np.zeros(0, np.uint64), np.zeros(0)), None, base_rate=float(n_toxic > 0))
    keys, first = [], [0]
    for _, data, offsets in pieces(pa.array(texts, pa.string())):
        own, at = _inputs(data, offsets)
        keys.append(np.stack(own))
        first.extend((at[1:] + first[-1]).tolist())
    keys, first = np.concatenate(keys, 1), np.array(first)
    fold = np.zeros(len(texts), int)
    for k in (0, 1):
        fold[toxic == k] = np.arange((toxic == k).sum()) % _FOLDS
    # In how many texts of each fold and label a key occurs, for keys of more than two toxic texts.
    each = [np.unique(keys[:, a:b]) for a, b in zip(first[:-1], first[1:])]
    seen, count = np.unique(np.concatenate([k for k, t in zip(each, toxic) if t]), return_counts=True)
    seen = seen[(count > 2) & (seen != 0)]
    tally = np.zeros((2, _FOLDS, len(seen) + 1))
    for k, t, f in zip(each, toxic, fold):
        at = np.minimum(np.searchsorted(seen, k), max(len(seen) - 1, 0))
        if len(seen):
            tally[t, f, at[seen[at] == k]] += 1
    tally = tally[:, :, :-1]
    sizes = np.array([[((toxic == k) & (fold == f)).sum() for f in range(_FOLDS)] for k in (0, 1)])

    def evidence(without: int | None) -> Evidence:
        use = [f for f in range(_FOLDS) if f != without]
        w = _weights(tally[1, use].sum(0), tally[0, use].sum(0), sizes[1, use].sum(), sizes[0, use].sum())
        return Evidence(seen[w > 0], w[w > 0])

    x = np.zeros((max(first[-1], 1), 2), np.float32)
    for f in range(_FOLDS):
        from_others = evidence(f)
        for i in np.flatnonzero(fold == f):
            x[first[i] : first[i + 1]] = from_others(list(keys[:, first[i] : first[i + 1]]))

    network, with_words = Network(), np.diff(first) > 0
    text, start, _ = _windows(first)
    strength = np.concatenate(([0], np.cumsum(x.sum(1, dtype=np.float64))))
    total = strength[np.minimum(start + WINDOW, first[text + 1])] - strength[start]
    where = first[:-1].copy()
    order = np.argsort(total, kind="stable")
    where[text[order]] = start[order]  # at first the window with the strongest inputs stands for its text
    if not (with_words & (toxic == 1)).any() or not (with_words & (toxic == 0)).any():
        return Model(evidence(None), None, base_rate=n_toxic / len(toxic))
    for turn in range(3):
        filled, there = _filled(x, where[with_words], first[1:][with_words])
        network.fit(filled, there, toxic[with_words], 120, turn)
        best, where = _highest(network, x, first)
    # The cut that separates the classes best lies at the score that flags a text.
    cuts = np.sort(best[with_words])
    cuts = np.unique(np.concatenate(([cuts[0] - 1], (cuts[1:] + cuts[:-1]) / 2, [cuts[-1] + 1])))
    lost = [np.searchsorted(np.sort(best[toxic == 1]), cuts) / n_toxic, 1 - np.searchsorted(np.sort(best[toxic == 0]), cuts) / n_clean]
    loss = lost[0] + 2 * lost[1]  # a clean text that is flagged weighs more
    return Model(evidence(None), network, centre=float(np.median(cuts[loss <= loss.min() + 1e-9])))


def toxicity(documents: DataFrame, labels: DataFrame, most_toxic: int = 2000, most_clean: int = 3000, also: Sequence[str] = ()) -> DataFrame:
    """Score every whole text of ``documents`` by what ``labels.toxic`` marks.

    The model is trained on at most ``most_toxic`` and ``most_clean`` labelled
    rows, chosen by a hash of their id, out of those whose ``crc32(doc_id)``
    modulo 3 is not 1; the others are held out for tests. Only the text is used.

    One row per row of ``documents``: ``doc_id``, ``held_out``, ``score`` (0 to 1)
    and ``predicted`` (1 from a score of 0.7), then the columns that ``also`` names. Texts without words, null ones
    included, score 0. A null id is not held out. If no usable row is labelled
    toxic, all texts score 0; if none is labelled clean, all score 1.
    """
    spark = documents.sparkSession
    held_out = lambda c: F.coalesce(F.crc32(c.cast("string")) % 3 == 1, F.lit(False))
    rows = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    by_hash = lambda kind, n: rows.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    sample = by_hash(1, most_toxic).unionByName(by_hash(0, most_clean)).withColumnRenamed("doc_id", "_id")
    # At most most_toxic + most_clean ids are broadcast, and as many texts gathered by the task that trains.
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).select("doc_id", "text", "toxic")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sorted((r for b in batches for r in b.to_pylist()), key=lambda r: (r["doc_id"], r["text"] or ""))
        trained = train([r["text"] for r in found], np.array([r["toxic"] for r in found], int))
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(trained)]})

    fitted = texts.repartition(1).mapInArrow(fit, "model binary").first()
    model = spark.sparkContext.broadcast(bytes(fitted[0]) if fitted else pickle.dumps(train([], np.array([], int))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = pickle.loads(model.value)
        for batch in batches:
            scores = pa.array(trained.scores(batch.column("text")), pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), scores], names=[*carried, "score"])

    carried = ["doc_id", *also]
    schema = T.StructType([*(documents.schema[c] for c in carried), T.StructField("score", T.DoubleType())])
    scored = documents.select(*dict.fromkeys([*carried, "text"])).mapInArrow(score, schema)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= _FLAGGED).cast("int").alias("predicted"), *also)
