"""Finding licence notices in documents: MinHash bands retrieve templates, shingles confirm them.

Texts are cut into windows of ``2 * STEP`` shingles that overlap by half, so every run of
``STEP`` shingles lies whole in some window. A window and a template's part that share the
smallest hash under any of ``BANDS`` permutations are a candidate. Even a part of one shingle
among a window's eight is found with probability 1 - (7/8)^64, over 99.9 %. A candidate counts
when the text there holds at least ``CONTAINED`` of the template's shingles.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.arrow import text_chunks

SHINGLE = 5
STEP = 4
BANDS = 64
CONTAINED = 0.8

#: Words of the shortest notices; those with fewer than ``SHINGLE`` are looked up as they are.
SHORTEST = 4

#: Notices by which well-known licences are applied to a work.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "under the Apache License 2.0",
        "under the Apache 2.0 License",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
        "under the MIT License",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "under the BSD License", "under the BSD 2-Clause License", "under the BSD 3-Clause License", "under a BSD-style license",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        "under the ISC License",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain", "released under the Unlicense", "licensed under the Unlicense"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
    "EPL-2.0": ["under the terms of the Eclipse Public License 2.0", "Eclipse Public License 2.0", "Eclipse Public License v. 2.0", "Eclipse Public License, version 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, version 1.0"],
    "EUPL-1.2": ["Licensed under the EUPL, Version 1.2", "European Union Public Licence 1.2", "European Union Public Licence v. 1.2"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software", "under the zlib License"],
    "Artistic-2.0": ["under the Artistic License 2.0", "under the terms of the Artistic License, version 2.0"],
    "OFL-1.1": ["This Font Software is licensed under the SIL Open Font License, Version 1.1", "SIL Open Font License 1.1"],
    "WTFPL": ["Do What The Fuck You Want To Public License"],
    "GFDL": ["under the terms of the GNU Free Documentation License", "under the GNU Free Documentation License"],
    "ODbL-1.0": ["made available under the Open Database License", "under the Open Database License"],
    "CC0-1.0": [
        "CC0 1.0 Universal", "licensed under CC0 1.0", "released under CC0 1.0", "under the CC0 license", "dedicated to the public domain under CC0", "creativecommons.org/publicdomain/zero/1.0",
        "Creative Commons Zero v1.0", "Creative Commons CC0 1.0",
    ],
}
for _short, _name, _versions in (("GPL", "GNU General", ("2", "3")), ("LGPL", "GNU Lesser General", ("2.1", "3")), ("AGPL", "GNU Affero General", ("3",))):
    for _v in _versions:
        NOTICES[f"{_short}-{_v if '.' in _v else _v + '.0'}"] = [
            f"under the terms of the {_name} Public License as published by the Free Software Foundation, either version {_v} of the License",
            f"{_name} Public License, version {_v}", f"{_name} Public License v{_v}",
            f"licensed under the {_short}v{_v}", f"released under the {_short}v{_v}", f"under the {_short}v{_v} license", f"under the {_short}-{_v} license",
        ]
for _code, _names in {
    "BY": ["Creative Commons Attribution"],
    "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivatives"],
    "BY-NC": ["Attribution-NonCommercial", "Attribution-Non-Commercial"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-Non-Commercial-Share Alike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs", "Attribution-Non-Commercial-No Derivatives"],
}.items():
    for _v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        NOTICES[f"CC-{_code}-{_v}"] = [f"CC {_code} {_v}", f"creativecommons.org/licenses/{_code}/{_v}", *(f"{n} {_v}" for n in _names)]
for _name, _texts in NOTICES.items():
    if not _name.startswith("CC-"):  # those are found by their short form
        _texts.append(f"SPDX-License-Identifier: {_name}")

_WORDS = re.compile(r"\w+")
_RANDOM = np.random.default_rng(5)
_FACTORS = _RANDOM.integers(1, 2**63, BANDS).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(words: list[str], size: int = SHINGLE) -> np.ndarray:
    """A hash of each run of ``size`` words."""
    hashes = np.fromiter((zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in words), np.uint64, len(words))
    out = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        out = (out ^ hashes[i : i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out


def _least(hashes: np.ndarray, starts: np.ndarray, factor: np.uint64) -> np.ndarray:
    return np.minimum.reduceat(hashes * factor, starts)


class Templates:
    """Notices with the band values of their parts."""

    def __init__(self, notices: dict[str, list[str]]):
        words = [(name, _WORDS.findall(text.lower())) for name, texts in notices.items() for text in texts]
        if any(len(w) < SHORTEST for _, w in words):
            raise ValueError(f"a notice needs at least {SHORTEST} words")
        self.short = {int(shingles(w, SHORTEST)[0]): name for name, w in words if len(w) < SHINGLE}
        self.short_keys = np.array(list(self.short), np.uint64)
        self.known = [(name, shingles(w)) for name, w in words if len(w) >= SHINGLE]
        if not self.known:
            self.bands = []
            return
        parts = [(i, h[at : at + STEP]) for i, (_, h) in enumerate(self.known) for at in range(0, len(h), STEP)]
        owners, joined = np.array([i for i, _ in parts]), np.concatenate([h for _, h in parts])
        starts = np.cumsum([0, *(len(h) for _, h in parts[:-1])])
        self.bands = []
        for factor in _FACTORS:
            least = _least(joined, starts, factor)
            by = np.argsort(least, kind="stable")
            self.bands.append((factor, least[by], owners[by]))

    def candidates(self, hashes: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of a window's first shingle and a template that share a band."""
        starts, out = np.arange(0, len(hashes), STEP), set()
        for factor, values, owners in self.bands:
            blocks = _least(hashes, starts, factor)
            windows = np.minimum(blocks, np.append(blocks[1:], blocks[-1:]))
            low = np.searchsorted(values, windows)
            for i in np.flatnonzero(values[np.minimum(low, len(values) - 1)] == windows):
                at = low[i]
                while at < len(values) and values[at] == windows[i]:
                    out.add((int(i) * STEP, int(owners[at])))
                    at += 1
        return out

    def short_matches(self, words: list[str]) -> dict[str, tuple[float, int]]:
        """Licences whose shortest notices stand in a text, each with its first place."""
        hashes, out = shingles(words, SHORTEST), {}
        for at in np.flatnonzero(np.isin(hashes, self.short_keys)).tolist():
            out.setdefault(self.short[int(hashes[at])], (1.0, at))
        return out

    def matches(self, hashes: np.ndarray, firsts: np.ndarray, counts: np.ndarray) -> dict[int, dict[str, tuple[float, int]]]:
        """For each text (its shingles start at ``firsts``): licences with containment and place."""
        out: dict[int, dict[str, tuple[float, int]]] = defaultdict(dict)
        for window, template in self.candidates(hashes) if len(hashes) else ():
            name, wanted = self.known[template]
            # A window may reach over several short texts; each is looked at.
            reached = np.searchsorted(firsts + counts, [window, min(window + 2 * STEP, len(hashes)) - 1], "right")
            for text in range(int(reached[0]), int(reached[1]) + 1):
                low = max(int(firsts[text]), window - len(wanted))
                near = hashes[low : min(int(firsts[text] + counts[text]), window + 2 * STEP + len(wanted))]
                share = float(np.isin(wanted, near).mean())
                if share >= CONTAINED:
                    place = low + int(np.flatnonzero(np.isin(near, wanted))[0]) - int(firsts[text])
                    best = out[text].get(name, (0.0, 0))
                    out[text][name] = max(best, (share, place), key=lambda x: (x[0], -x[1]))
        return out


def license_notices(docs: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """Licences whose notices stand in each document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns doc_id and
    licenses, an array of (license, containment, first_word) by name: the best match of each
    licence, the earliest one of equals. Documents without a notice, null and empty texts
    have an empty array. Rows are treated one by one, so repeated rows and null ids come out
    as they are, and an empty table gives no rows.
    """
    templates = Templates(notices or NOTICES)
    kind = pa.list_(pa.struct([("license", pa.string()), ("containment", pa.float64()), ("first_word", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_chunks(batch.column(1).to_pylist()):
                words = [_WORDS.findall(t.lower()) for t in texts]
                each = [shingles(w) for w in words]
                counts = np.array([len(h) for h in each])
                found = templates.matches(np.concatenate(each), np.cumsum(counts) - counts, counts)
                for i, w in enumerate(words):
                    for name, match in templates.short_matches(w).items():
                        found[i][name] = max(found[i].get(name, match), match, key=lambda x: (x[0], -x[1]))
                rows = [[{"license": n, "containment": c, "first_word": p} for n, (c, p) in sorted(found.get(i, {}).items())] for i in range(len(texts))]
                yield pa.RecordBatch.from_arrays([batch.column(0)[first : first + len(texts)], pa.array(rows, kind)], names=["doc_id", "licenses"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, licenses array<struct<license: string, containment: double, first_word: long>>")
