"""Words and word shingles as 64-bit hashes, for whole Arrow columns at once.

A word is a run of bytes other than white space (0x20, 0x09 to 0x0D), with A-Z
lower-cased. Hash values depend on the words alone, never on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20  # texts are handled in pieces of about this size; a longer text is a piece of its own
_ODD = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole value (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _numbers(n: int, seed: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_ODD) + np.uint64(seed))


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = _numbers(256, 1)
_LETTER[65:91] = _LETTER[97:123]
_BY_PLACE = _numbers(64, 2) | np.uint64(1)
_BASE = 0xD1342543DE82EF95
_powers = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}


def _power(n: int, inverse: bool) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64, or those of its inverse."""
    if len(_powers[inverse]) < n:
        base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
        steps = np.full(max(n, PIECE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[inverse] = np.cumprod(steps, dtype=np.uint64)
    return _powers[inverse][:n]


def pieces(column: pa.Array, most: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of its first text, bytes, offsets) of consecutive slices of a string
    column, each of at most ``most`` bytes or one text. Null counts as empty."""
    column = pc.fill_null(column, "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def words(
    data: np.ndarray, offsets: np.ndarray, leading: tuple[int, ...] = ()
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """(hashes, byte offsets, first, starts) of all words of a piece; text i has words
    first[i] to first[i + 1]. starts: for each number in ``leading``, hashes of so
    many first bytes of each word, 0 for a shorter word."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64), [np.zeros(0, np.uint64)] * len(leading)
    space = _SPACE[data]
    breaks = np.ones(n + 1, bool)  # a word can't go on from the byte before
    breaks[1:-1] = space[:-1]
    breaks[offsets] = True
    starts = np.flatnonzero(breaks[:-1] & ~space)
    breaks[:-1] = space
    breaks[offsets] = True
    ends = np.flatnonzero(breaks[1:] & ~space) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_LETTER[data] * _power(n, False), out=total[1:])
    back = _power(n, True)[starts]
    h = (total[ends] - total[starts]) * back
    begun = [
        np.where(ends - starts >= k, (total[np.minimum(starts + k, n)] - total[starts]) * back, np.uint64(0)) for k in leading
    ]
    return mix(h + (ends - starts).astype(np.uint64)), starts, np.searchsorted(starts, offsets), begun


def shingles(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of k words; those that cross texts are to be left out."""
    if len(hashes) < k:
        return np.zeros(0, np.uint64)
    m = len(hashes) - k + 1
    total = hashes[:m] * _BY_PLACE[0]
    for i in range(1, k):
        total += hashes[i : m + i] * _BY_PLACE[i]
    return mix(total)


def shingle_sets(column: pa.Array, k: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles, sorted. A text of fewer than k words
    has its whole word sequence as one shingle; one without words has none."""
    for _, data, offsets in pieces(column):
        hashes, _, first, _ = words(data, offsets)
        runs = shingles(hashes, k)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= k:
                x = np.sort(runs[a : b - k + 1])
                yield x[np.concatenate(([True], x[1:] != x[:-1]))]
            elif b > a:
                yield mix((hashes[a:b] * _BY_PLACE[: b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
