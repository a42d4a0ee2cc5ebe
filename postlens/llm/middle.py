"""Fill-in-the-middle training texts, made from texts kept in seekable frames.

A text is stored as independent Zstandard frames, each with the number of lines and
characters before it. Two cuts at random line ends then touch at most two frames:
those are decompressed and split, all others move to their new place as they are.
An output is again a row of frames, which any Zstandard reader can read in one go.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.runs import Saved

FRAME_BYTES = 64 << 10  # of text in a frame
PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"
_STORED = (
    "doc_id long, first_cut long, second_cut long, form string, n long, ends long, "
    "frames array<binary>, lines_before array<long>, chars_before array<long>"
)
_TURNED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, frames array<binary>"


def _chars(data: bytes) -> int:
    """Code points in UTF-8: the bytes that don't continue one."""
    return int(np.count_nonzero(np.frombuffer(data, np.int8) >= -64))


def _draw(seed: int, nth: int) -> Column:
    """The nth number (32 bits) drawn for a document: the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * nth - 7, 8), 16, 10).cast("long")


def framed(text: bytes, frame_bytes: int = FRAME_BYTES) -> tuple[list[bytes], list[int], list[int], int]:
    """Frames of a text, line ends and characters before each, and all line ends."""
    pack, frames, lines, chars = zstd.ZstdCompressor().compress, [], [0], [0]
    for at in range(0, len(text), frame_bytes):
        part = text[at : at + frame_bytes]
        frames.append(pack(part))
        lines.append(lines[-1] + part.count(b"\n"))
        chars.append(chars[-1] + _chars(part))
    return frames, lines[:-1], chars[:-1], lines[-1]


def _stored(rows: DataFrame, frame_bytes: int) -> DataFrame:
    same = ["doc_id", "first_cut", "second_cut", "form", "n"]

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [framed(x.as_py(), frame_bytes) for x in batch.column("body")]
            frames, lines, chars, ends = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in same), pa.array(ends, pa.int64()), pa.array(frames, pa.list_(pa.binary())),
                 pa.array(lines, pa.list_(pa.int64())), pa.array(chars, pa.list_(pa.int64()))],
                names=[*same, "ends", "frames", "lines_before", "chars_before"],
            )

    return rows.mapInArrow(store, _STORED)


class _Text:
    """A stored text that can be cut after any of its lines."""

    def __init__(self, frames: list[bytes], lines: list[int], chars: list[int], ends: int):
        self.frames, self.lines, self.chars, self.ends = frames, lines, chars, ends

    def place(self, units: int) -> tuple[int, int, int]:
        """Where ``units`` lines end: frame, byte in it, characters before that."""
        if not units:
            return 0, 0, 0
        if units > self.ends:  # the last line has no line end
            last = len(self.frames) - 1
            data = zstd.decompress(self.frames[last])
            return last, len(data), self.chars[last] + _chars(data)
        at = bisect_left(self.lines, units) - 1  # the last frame with fewer line ends before it
        data, byte = zstd.decompress(self.frames[at]), 0
        for _ in range(units - self.lines[at]):
            byte = data.index(b"\n", byte) + 1
        return at, byte, self.chars[at] + _chars(data[:byte])

    def between(self, start: tuple[int, int, int], end: tuple[int, int, int] | None) -> list[bytes]:
        """Frames of a stretch. Whole ones are taken as they are."""
        to, stop = end[:2] if end else (len(self.frames), 0)
        out = []
        for i in range(start[0], min(to + 1, len(self.frames))):
            begin = start[1] if i == start[0] else 0
            if not begin and i != to:
                out.append(self.frames[i])
            elif part := zstd.decompress(self.frames[i])[begin : stop if i == to else None]:
                out.append(zstd.compress(part))
        return out


def fill_in_middle(documents: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Move the middle of each text to its end, so that a model learns to fill gaps.

    One row per row of ``documents`` (``doc_id`` long, ``text``; other columns are
    ignored): ``doc_id``, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars``
    and the new text as Zstandard ``frames``. ``percent`` of the documents are turned,
    ``suffix_first`` percent of these with the suffix leading (form ``spm``, else
    ``psm``). Empty texts and texts that hold a marker stay ``plain``, with null
    lengths. The cuts depend on ``seed`` and ``doc_id`` alone; a null id counts as one
    id of its own, and repeated rows give repeated results. A null text is empty. A very
    long text is held by one task as compressed frames, with one frame open at a time.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    body = text.cast("binary")
    ends = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    n = (ends + F.when((text != "") & ~text.endswith("\n"), 1).otherwise(0)).cast("long")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    plain = (text == "") | marked | (_draw(seed, 3) % 100 >= percent)
    form = F.when(plain, "plain").when(_draw(seed, 4) % 100 < suffix_first, "spm").otherwise("psm")
    one, two = (_draw(seed, i) % (F.col("n") + 1) for i in (1, 2))
    rows = documents.select("doc_id", body.alias("body"), n.alias("n"), form.alias("form")).select(
        "doc_id", "body", "n", "form", F.least(one, two).alias("first_cut"), F.greatest(one, two).alias("second_cut")
    )
    stored = Saved(documents.sparkSession, "fill-in-middle")(_stored(rows, frame_bytes), "frames")

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mark = {m: zstd.compress(m.encode()) for m in MARKS}
        for batch in batches:
            chars, out = [], []
            for x in batch.to_pylist():
                if x["form"] == "plain":
                    chars.append((None, None))
                    out.append(x["frames"])
                    continue
                text = _Text(x["frames"], x["lines_before"], x["chars_before"], x["ends"])
                start, end = text.place(x["first_cut"]), text.place(x["second_cut"])
                prefix = [mark[PREFIX], *text.between((0, 0, 0), start)]
                suffix = [mark[SUFFIX], *text.between(end, None)]
                middle = [mark[MIDDLE], *text.between(start, end)]
                chars.append((start[2], end[2] - start[2]))
                out.append([*suffix, *prefix, *middle] if x["form"] == "spm" else [*prefix, *suffix, *middle])
            lengths = [pa.array([c[i] for c in chars], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "n", "form")), *lengths, pa.array(out, pa.list_(pa.binary()))],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "frames"],
            )

    return stored.mapInArrow(turn, _TURNED)


def _marks(frames: list[bytes]) -> dict[str, int]:
    """The byte at which each marker starts, read frame by frame."""
    found, before, tail = {}, 0, b""
    for frame in frames:
        data = tail + zstd.decompress(frame)
        for m in MARKS:
            if m not in found and (at := data.find(m.encode())) >= 0:
                found[m] = before - len(tail) + at
        before += len(data) - len(tail)
        tail = data[-2:]  # a marker may cross frames
    return found


def _stretch(frames: list[bytes], sizes: list[int], start: int, end: int) -> Iterator[bytes]:
    """The bytes from ``start`` to ``end``; frames outside stay compressed."""
    before = 0
    for frame, size in zip(frames, sizes):
        if before < end and before + size > start:
            yield zstd.decompress(frame)[max(0, start - before) : end - before]
        before += size


def original(frames: list[bytes], form: str) -> Iterator[bytes]:
    """The text that an output was made from, in pieces, rebuilt from the output alone."""
    if form == "plain":
        yield from map(zstd.decompress, frames)
        return
    sizes, found = [zstd.frame_content_size(f) for f in frames], _marks(frames)
    starts = sorted(found.values()) + [sum(sizes)]
    for m in (PREFIX, MIDDLE, SUFFIX):
        yield from _stretch(frames, sizes, found[m] + len(m), starts[starts.index(found[m]) + 1])


def with_digests(turned: DataFrame) -> DataFrame:
    """Replace ``frames`` by ``output_sha256`` of the new text and ``restored_sha256``
    of the text rebuilt from it."""
    same = [c for c in turned.columns if c != "frames"]

    def hexdigest(parts: Iterator[bytes]) -> str:
        sha = hashlib.sha256()
        for p in parts:
            sha.update(p)
        return sha.hexdigest()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = list(zip(batch.column("frames").to_pylist(), batch.column("form").to_pylist()))
            new = [hexdigest(map(zstd.decompress, f)) for f, _ in pairs]
            old = [hexdigest(original(f, form)) for f, form in pairs]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in same), pa.array(new, pa.string()), pa.array(old, pa.string())],
                names=[*same, "output_sha256", "restored_sha256"],
            )

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in turned.schema if f.name != "frames")
    return turned.mapInArrow(digest, f"{kept}, output_sha256 string, restored_sha256 string")
