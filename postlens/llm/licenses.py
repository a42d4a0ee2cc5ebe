"""Licence notices in documents.

Every window of a text that is as long as a template gets a MinHash value per
band; a window that shares one with the template is compared with it shingle by
shingle. With one value per band, a window of similarity s is retrieved with
probability 1 - (1 - s) ** BANDS: over 0.9998 where four fifths of the template's
shingles are there. Only windows around a shingle that is some template's minimum
can share its value, so no others are looked at.

Notices of related licences differ in a word or two. Where several match the same
words, the licence that more shingles speak for is the one that is reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postlens.llm.shingles import _SPACE, _numbers, mix, pieces, shingles, words

BANDS, WORDS = 8, 3  # hash functions, and words per shingle
_SEEDS = _numbers(BANDS, 5)
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
_BSD_WARRANTY = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,"


def _gnu(name: str, version: str, dated: str, work: str = "program") -> list[str]:
    """The usual notices of a GNU licence, and the head of its text."""
    return [
        f"This work is licensed under the GNU {name}, version {version}.",
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
        f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        f"GNU {name} Version {version}, {dated}",
    ]


def _creative_commons(name: str, short: str) -> list[str]:
    return [f"This work is licensed under a Creative Commons {name} 4.0 International License.", f"Licensed under CC {short} 4.0."]


#: Usual notices by which a text states its licence, and the openings of licence texts.
NOTICES = {
    "AGPL-3.0": _gnu("Affero General Public License", "3", "19 November 2007"),
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    ],
    "BSD-2-Clause": [f"{_BSD_TERMS} {_BSD_WARRANTY}"],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        f"{_BSD_TERMS} {_BSD_NAMES} {_BSD_WARRANTY}",
    ],
    "CC-BY-4.0": _creative_commons("Attribution", "BY"),
    "CC-BY-NC-4.0": _creative_commons("Attribution-NonCommercial", "BY-NC"),
    "CC-BY-NC-ND-4.0": _creative_commons("Attribution-NonCommercial-NoDerivatives", "BY-NC-ND"),
    "CC-BY-NC-SA-4.0": _creative_commons("Attribution-NonCommercial-ShareAlike", "BY-NC-SA"),
    "CC-BY-ND-4.0": _creative_commons("Attribution-NoDerivatives", "BY-ND"),
    "CC-BY-SA-4.0": _creative_commons("Attribution-ShareAlike", "BY-SA"),
    "GPL-2.0": _gnu("General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu("General Public License", "3", "29 June 2007"),
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "February 1999", "library"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "29 June 2007"),
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity",
    ],
}


def _bare(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``data`` with blanks for punctuation at the edges of words, typographic quotes and dashes included."""
    data = data.copy()
    wide = np.flatnonzero(data[:-2] == 0xE2)
    wide = wide[(data[wide + 1] == 0x80) & (data[wide + 2] >= 0x90) & (data[wide + 2] <= 0xA7)]  # U+2010 to U+2027
    for i in range(3):
        data[wide + i] = 32
    if not len(data):
        return data
    mark, space, at = _PUNCTUATION[data], _SPACE[data], np.arange(len(data))
    start, end = np.zeros((2, len(data) + 1), bool)  # may a word start here, did one end before?
    start[offsets] = end[offsets] = True
    start[1:] |= space
    end[:-1] |= space
    latest = lambda flags: np.maximum.accumulate(np.where(flags, at, -1))
    inner = ~mark & ~space
    leading = latest(inner) < latest(start[:-1])
    trailing = (latest(inner[::-1]) < latest(end[:0:-1]))[::-1]
    data[mark & (leading | trailing)] = 32
    return data


def _runs(text: bytes) -> np.ndarray:
    offsets = np.array([0, len(text)])
    return shingles(words(_bare(np.frombuffer(text, np.uint8), offsets), offsets)[0], WORDS)


class Templates:
    def __init__(self, notices: dict[str, list[str]]):
        self.rows = [(name, _runs(t.encode())) for name, texts in notices.items() for t in texts]
        self.rows = [(name, x) for name, x in self.rows if len(x)]
        self.lowest: dict[int, list[tuple[int, np.uint64]]] = {}  # shingle: the templates and hash functions it is the minimum of
        self.leading = np.zeros(1 << 16, bool)
        for k, (_, x) in enumerate(self.rows):
            for seed in _SEEDS:
                low = x[mix(x ^ seed).argmin()]
                self.lowest.setdefault(int(low), []).append((k, seed))
                self.leading[int(low) >> 48] = True

    def find(self, data: np.ndarray, offsets: np.ndarray, least: float) -> dict[tuple[int, str], tuple[float, int]]:
        """(text, licence): (share of the template that is there, byte where it starts) of the best windows."""
        hashes, starts, first, _ = words(_bare(data, offsets), offsets)
        runs = shingles(hashes, WORDS)
        windows: dict[tuple[int, int], set[int]] = {}
        for p in np.flatnonzero(self.leading[runs >> np.uint64(48)]).tolist():
            for k, seed in self.lowest.get(int(runs[p]), ()):
                text, length = int(np.searchsorted(first, p, "right")) - 1, len(self.rows[k][1])
                begin, end = max(int(first[text]), p - length + 1), min(p + length, int(first[text + 1]) - WORDS + 1)
                if p >= end:  # the shingle goes on in the next text
                    continue
                values = mix(runs[begin:end] ^ seed)
                lower = np.flatnonzero(values < values[p - begin]) + begin
                i = int(np.searchsorted(lower, p))
                a = int(lower[i - 1]) + 1 if i else begin
                b = min(p, int(lower[i]) - length) if i < len(lower) else p
                windows.setdefault((text, k), set()).update(range(a, b + 1))
        found: dict[int, list[tuple]] = {}
        for (text, k), places in windows.items():
            name, x = self.rows[k]
            end, distinct = int(first[text + 1]) - WORDS + 1, len(np.unique(x))
            at = np.array(sorted(places), np.int64)
            if not len(at):
                continue
            there = np.flatnonzero(np.isin(runs[at[0] : min(int(at[-1]) + len(x), end)], x)) + at[0]
            left, right = np.searchsorted(there, at), np.searchsorted(there, at + len(x))
            for w in np.flatnonzero(right - left >= least * distinct).tolist():
                own = there[left[w] : right[w]]
                n = len(np.unique(runs[own]))
                if n / distinct >= least:
                    found.setdefault(text, []).append((n, n / distinct, name, int(own[0]), int(own[-1]), int(at[w])))
        best: dict[tuple[int, str], tuple[float, int]] = {}
        for text, matches in found.items():
            stand: list[tuple] = []
            for match in sorted(matches, reverse=True):
                n, _, name, a, b, _ = match
                # One that shares a third of its words with a stronger match of another licence is a likeness of that.
                if not any(m > n and other != name and 3 * (min(b, d) - max(a, c) + 1) > b - a + 1 for m, _, other, c, d, _ in stand):
                    stand.append(match)
            for _, share, name, _, _, at in sorted(stand, key=lambda m: (-m[1], m[-1])):
                best.setdefault((text, name), (share, int(starts[at] - offsets[text])))
        return best


def license_notices(documents: DataFrame, notices: dict[str, list[str]] | None = None, least: float = 0.8) -> DataFrame:
    """Documents that hold at least the share ``least`` of a licence notice's 3-word shingles.

    One row per document row and licence: ``doc_id``, ``license``, ``containment`` and
    ``start``, the byte of the text at which the best window begins. White space,
    punctuation around words and the case of A-Z don't matter. Null and short texts hold nothing. Repeated rows
    are all reported. ``notices`` maps a licence to its texts, by default ``NOTICES``.
    """
    templates = Templates(notices or NOTICES)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (at + i, name, share, start)
                for at, data, offsets in pieces(batch.column("text"))
                for (i, name), (share, start) in sorted(templates.find(data, offsets, least).items())
            ]
            row, name, share, start = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(name, pa.string()), pa.array(share, pa.float64()), pa.array(start, pa.int64())],
                names=["doc_id", "license", "containment", "start"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id {id_type}, license string, containment double, start long")
