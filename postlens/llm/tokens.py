"""Token ids of whole texts."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

_LONG, _LONG_GAP = 100_000, re.compile(r"\s{1000}")  # the faster library fails on white space of a million characters
_loaded: dict[str, Encoder] = {}


_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"  # before byte pairs are merged


def _by_rank(spec: dict) -> tiktoken.Encoding | None:
    """The same byte-level vocabulary for the faster library, if its ids ascend in the order of the merges."""
    vocab, merges = spec["model"]["vocab"], [m.split(" ") if isinstance(m, str) else m for m in spec["model"].get("merges", [])]
    ids = [vocab["".join(m)] for m in merges]
    if any(a >= b for a, b in zip(ids, ids[1:])):
        return None
    # Byte-level vocabularies write bytes as letters: printable ones as themselves, the others from U+0100 on.
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    merged = set(ids)
    ranks = {bytes(byte[c] for c in t): i for t, i in vocab.items() if len(t) == 1 or i in merged}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


class Encoder:
    """Ids as little-endian unsigned 32-bit bytes, equal to those of
    ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level vocabulary is handed to the faster library. Texts that spell out an
    added token, and all texts under other tokenizers, go to the tokenizer itself.
    Nothing is kept from one text to the next, so memory doesn't grow with the texts.
    """

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        spec = json.loads(model)
        # Texts that spell out an added token, such as an end mark, hold its id there.
        self.added = [t["content"] for t in spec.get("added_tokens") or []]
        pre = spec.get("pre_tokenizer") or {}
        byte_level = spec.get("normalizer") is None and pre.get("type") == "ByteLevel" and not pre.get("add_prefix_space") and pre.get("use_regex", True)
        self.ranks = _by_rank(spec) if byte_level else None

    def _ids(self, text: str) -> list[int]:
        if self.ranks is None or any(x in text for x in self.added) or (len(text) > _LONG and _LONG_GAP.search(text)):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.ranks.encode_ordinary(text)

    def __call__(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text; null counts as empty."""
        return (array("I", self._ids(t or "")).tobytes() for t in texts)


def encoder(model: str) -> Encoder:
    """The encoder of a tokenizer file's content, loaded once per Python worker."""
    if model not in _loaded:
        _loaded.clear()
        _loaded[model] = Encoder(model)
    return _loaded[model]


def tokenizer_model(path: str) -> str:
    """A tokenizer file's content, read where the job starts and sent along with it."""
    return Path(path).read_text(encoding="utf-8")
