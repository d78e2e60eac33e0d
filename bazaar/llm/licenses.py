"""License notices in texts: winnowed fingerprints find candidates, alignment confirms them.

The templates' word sequences are hashed and winnowed (the smallest hash of each
window stays) into an inverted index. Texts are scanned for these hashes a block at
a time. A hit proposes where a template would lie in the text; a sequence alignment
within a band around that place then says how much of the template is there and where.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bazaar.llm.common import read_table
from bazaar.llm.words import Words, blocks

#: Names of licenses in notices, by SPDX identifier. Words in braces must all be there, and stand together.
NAMES = {
    "MIT": ["the {MIT} License"],
    "ISC": ["the {ISC} License"],
    "Apache-2.0": ["the {Apache License, Version 2.0}", "the {Apache License 2.0}", "the {Apache License v2.0}",
                   "the {Apache 2.0} License"],
    "BSD-2-Clause": ["the {BSD 2-Clause} License", "the {2-Clause BSD} License", "the {Simplified BSD} License"],
    "BSD-3-Clause": ["the {BSD 3-Clause} License", "the {3-Clause BSD} License", "the {New BSD} License"],
    "MPL-2.0": ["the {Mozilla Public License}, version {2.0}", "the {Mozilla Public License 2.0}"],
    "EPL-2.0": ["the {Eclipse Public License}, version {2.0}", "the {Eclipse Public License 2.0}"],
    "GFDL-1.3": ["the {GNU Free Documentation License}, version {1.3}"],
    "BSL-1.0": ["the {Boost Software License}, Version {1.0}"],
    "OFL-1.1": ["the {SIL Open Font License}, Version {1.1}"],
    "Zlib": ["the {zlib} License"],
    "0BSD": ["the {Zero-Clause BSD} License"],
    "Unlicense": ["the terms of the {Unlicense}"],
    "CC0-1.0": ["{CC0 1.0}", "the {Creative Commons Zero} v1.0 Universal license"],
}
PHRASES = ["Licensed under %s", "Released under %s", "This work is licensed under %s"]
#: Other notices as authors write them. Several forms of a license share its identifier.
NOTICE_TEXTS = [
    ("LicenseRef-All-Rights-Reserved", "{All rights reserved}."),
    ("LicenseRef-Proprietary", "{Proprietary and confidential}."),
    ("LicenseRef-Proprietary", "This software is the confidential and {proprietary information} of"),
    ("LicenseRef-Proprietary", "Unauthorized copying of this file, via any medium, is strictly {prohibited}."),
    ("LicenseRef-Proprietary", "{No part} of this publication may be reproduced, distributed, or transmitted in any form "
                               "or by any means, without the prior written permission of"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file "
                   "except in compliance with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "{Apache License Version 2.0}, January 2004"),
    # All BSD licenses start with this sentence; alone it doesn't say which one is meant.
    ("LicenseRef-BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                       "provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the "
                "{Eclipse Public License} v. {2.0}"),
    ("BSL-1.0", "Distributed under the {Boost Software License}, Version {1.0}."),
    ("Unlicense", "This is free and unencumbered software released into the {public domain}."),
]
#: Kind, identifier, version and title date of the GNU licenses.
GNU = [
    ("General", "GPL-2.0", "2", "June 1991"), ("General", "GPL-3.0", "3", "29 June 2007"),
    ("Library General", "LGPL-2.0", "2", "June 1991"), ("Lesser General", "LGPL-2.1", "2.1", "February 1999"),
    ("Lesser General", "LGPL-3.0", "3", "29 June 2007"),
    ("Affero General", "AGPL-3.0", "3", "19 November 2007"),
]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def common_templates() -> list[tuple[str, str]]:
    """(identifier, text) of notices, headers and full texts of the common licenses."""
    names = {license: list(forms) for license, forms in NAMES.items()}
    found = list(NOTICE_TEXTS)
    for kind, license, version, date in GNU:
        title, short = f"GNU {kind} Public License", license.split("-")[0]
        names[license] = [f"the {{{title}}}, version {{{version}}}", f"the {{{title} v{version}}}",
                          f"the {{{short}v{version}}}", f"the {{{license}}} license"]
        found += [
            (license, f"This program is free software: you can redistribute it and/or modify it under the terms of the "
                      f"{{{title}}} as published by the Free Software Foundation, either version {{{version}}} of the License"),
            (license, f"under the terms of version {{{version}}} of the {{{title}}}"),
            (license, f"{{{title} Version {version}}}, {date}")]
    for short, long in CREATIVE_COMMONS.items():
        for version in ("2.0", "2.5", "3.0", "4.0"):
            names[f"CC-{short}-{version}"] = [f"{{CC {short} {version}}}",
                                              f"a {{Creative Commons {long} {version}}} International License"]
    for license, forms in names.items():
        found += [(license, phrase % form) for form in forms for phrase in PHRASES]
        found.append((license, f"SPDX-License-Identifier: {{{license}}}"))
    texts = resources.files("bazaar.llm").joinpath("license_texts")
    return found + [(file.name.removesuffix(".txt"), file.read_text("utf-8"))
                    for file in sorted(texts.iterdir(), key=lambda file: file.name)]


SEQUENCE_WORDS = 3
WINDOW = 3
#: Share of a template's words that the text must have, in order.
COVERAGE = 0.8
#: Words that may be missing or extra before the template's place shifts out of the band; more in long templates.
BAND = 8
BAND_SHARE = 16
#: One in so many of a template's hashes must be in the text, near one place, before it is aligned.
VOTES_SHARE = 5

#: Everything but ASCII letters, digits and bytes of other scripts separates words.
GAPS = np.array([not (b >= 128 or chr(b).isalnum()) for b in range(256)])


def _words(text: str) -> Words:
    data = np.frombuffer(text.encode(), np.uint8)
    return Words(data, np.array([0, len(data)]), GAPS)


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash of each run of `window` hashes (the last of equals)."""
    if len(hashes) <= window:
        return np.array([len(hashes) - 1 - int(np.argmin(hashes[::-1]))]) if len(hashes) else np.zeros(0, int)
    runs = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(np.arange(len(runs)) + window - 1 - np.argmin(runs[:, ::-1], axis=1))


def align(template: np.ndarray, text: np.ndarray, shift: int, band: int = BAND) -> list[tuple[int, int]]:
    """The longest common word sequence, as (template word, text word) pairs.

    Word i of the template may only meet text words within `band` of i + shift.
    Of equally long sequences, the one with the fewest other text words in between is taken.
    """
    match, width = 1 << 20, 2 * band + 1
    at = np.arange(len(template) + width) + shift - band
    inside = (at >= 0) & (at < len(text))
    near = np.where(inside, text[np.clip(at, 0, len(text) - 1)], 0)
    # best[j]: from the current template word i and text word i + shift - band + j - 1 on.
    best, column = np.zeros(width + 2, np.int64), np.arange(1, width + 1)
    step = np.zeros((len(template), width + 2), np.int8)
    for i in range(len(template) - 1, -1, -1):
        equal = (near[i: i + width] == template[i]) & inside[i: i + width]
        skip = best[:width]
        ways = np.maximum(skip, np.where(equal, match + best[1:-1], 0))
        row = np.zeros(width + 2, np.int64)
        row[1:-1] = np.maximum.accumulate((ways - column)[::-1])[::-1] + column
        now = row[1:-1]
        step[i, 1:-1] = np.where(now == 0, 0, np.where(now == skip, 1, np.where(now == row[2:] - 1, 2, 3)))
        best = row
    pairs, i, j = [], 0, int(np.argmax(best))
    while i < len(template) and (way := step[i, j]):
        if way == 3:
            pairs.append((i, i + shift - band + j - 1))
        i, j = (i, j + 1) if way == 2 else (i + 1, j - (way == 1))
    return pairs


class TemplateIndex:
    """Winnowed word sequences of the templates, sorted by hash."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        self.words, self.needed, rows = [], [], []
        for t, (_, text) in enumerate(templates):
            words = _words(text)
            data = np.frombuffer(text.encode(), np.uint8)
            depth = np.cumsum((data == ord("{")).astype(int) - (data == ord("}")))
            self.words.append(words.hash)
            self.needed.append(np.flatnonzero(depth[words.start] > 0))
            _, at, h = words.sequences(SEQUENCE_WORDS)
            # A short notice keeps all its hashes, as one changed word breaks several.
            chosen = winnow(h, WINDOW) if len(h) > 4 * WINDOW else range(len(h))
            rows += [(int(h[i]), t, int(at[i])) for i in chosen]
        rows.sort()
        self.hashes = np.array([r[0] for r in rows], np.uint64)
        self.template, self.place = (np.array([r[k] for r in rows], np.int64) for k in (1, 2))
        lengths = np.array([len(w) for w in self.words])
        self.band = np.maximum(BAND, lengths // BAND_SHARE)
        self.votes = np.maximum(1, np.bincount(self.template, minlength=len(lengths)) // VOTES_SHARE)

    def places(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """(text, template, shift) of the places where a template may lie, those with the most hashes first."""
        unit, at, h = words.sequences(SEQUENCE_WORDS)
        low = np.searchsorted(self.hashes, h)
        hits = np.flatnonzero(self.hashes[np.minimum(low, len(self.hashes) - 1)] == h)
        count = np.searchsorted(self.hashes, h[hits], "right") - low[hits]
        entry = np.arange(count.sum()) + np.repeat(low[hits] - np.cumsum(count) + count, count)
        hits = np.repeat(hits, count)
        t, shift = self.template[entry], at[hits] - self.place[entry]
        # One number for text, template and shift, with room for each template's band.
        room = len(words.hash) + 4 * max(map(len, self.words))
        spot, votes = np.unique((unit[hits] * len(self.words) + t) * room + shift + 2 * max(map(len, self.words)),
                                return_counts=True)
        key, shift = spot // room, spot % room - 2 * max(map(len, self.words))
        t, total = key % len(self.words), np.r_[0, np.cumsum(votes)]
        near = (total[np.searchsorted(spot, spot + self.band[t], "right")]
                - total[np.searchsorted(spot, spot - self.band[t])])
        likely = np.flatnonzero(near >= self.votes[t])
        likely = likely[np.argsort(-votes[likely], kind="stable")]
        return zip((key[likely] // len(self.words)).tolist(), t[likely].tolist(), shift[likely].tolist())

    def find(self, words: Words) -> list[tuple[int, int, float, int, int, int]]:
        """(text, template, coverage, words matched, first word, last word) of each notice in a block."""
        found, tried, reach = [], {}, {}
        ends = np.cumsum(words.counts)
        for u, t, shift in self.places(words):
            template, needed, band = self.words[t], self.needed[t], int(self.band[t])
            # A long template's wide band covers the shifts around one that was tried; a found one needs no second look.
            before = tried.setdefault((u, t), [])
            if band > BAND:
                far = max(band, len(template) // 2)
                near = before[bisect_left(before, shift - far): bisect_right(before, shift + far)]
                if any(abs(shift - other) <= reach[u, t, other] for other in near):
                    continue
                insort(before, shift)
                reach[u, t, shift] = band - BAND
            # Only the text's words within the band matter.
            begin = max(int(ends[u] - words.counts[u]), shift - band)
            end = min(int(ends[u]), shift + len(template) + band)
            text = words.hash[begin:end]
            if len(needed) and not set(template[needed].tolist()) <= set(text.tolist()):
                continue
            pairs = align(template, text, shift - begin, band)
            share = len(pairs) / len(template)
            if share >= COVERAGE and self._named(dict(pairs), needed.tolist()):
                found.append((u, t, share, len(pairs), begin + pairs[0][1], begin + pairs[-1][1]))
                reach[u, t, shift] = len(template) // 2
        return self._best(found)

    @staticmethod
    def _named(place: dict[int, int], needed: list[int]) -> bool:
        """Whether the needed words are all there, neighbours among them without other words in between."""
        return (all(i in place for i in needed)
                and all(place[b] == place[a] + 1 for a, b in zip(needed, needed[1:]) if b == a + 1))

    def _best(self, found: list[tuple]) -> list[tuple]:
        """Of findings that overlap in a text, the one that fits best.

        Matched words count for it; template words that are missing and other words in
        between count against it.
        """
        def fit(f: tuple) -> int:
            return 3 * f[3] - len(self.words[f[1]]) - (f[5] - f[4] + 1)

        # Findings that are kept never overlap, so a new one can only meet its neighbours.
        kept: list[tuple] = []
        for f in sorted(found, key=lambda f: (f[0], -fit(f), -f[2], f[4], f[1])):
            at = bisect_left(kept, (f[0], f[4]), key=lambda k: (k[0], k[4]))
            if all(k[0] != f[0] or f[5] < k[4] or f[4] > k[5] for k in kept[max(at - 1, 0): at + 1]):
                kept.insert(at, f)
        return kept


NOTICES = "doc_id long, license string, coverage double, matched_words int, start long, end long, notice string"


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row for each license notice in the texts; `common_templates` are looked for if none are given.

    coverage: share of the template's words found, in order. start and end: the
    notice's place in the text in characters (code points), end exclusive; notice: that
    text. Texts that are null, empty or without a notice give no row; a repeated
    row gives its notices again. Extra columns are ignored.
    """
    index = TemplateIndex(common_templates() if templates is None else templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("doc_id"), []
            for first, _, data, offsets in blocks(batch.column("text")):
                words = Words(data, offsets, GAPS)
                notices = index.find(words)
                # Code points before each byte; those after the first of a character continue it.
                points = np.r_[0, np.cumsum((data & 0xC0) != 0x80)] if notices else None
                for u, t, share, matched, a, b in notices:
                    notice = data[words.start[a]: words.end[b]].tobytes().decode()
                    at = int(points[words.start[a]] - points[offsets[u]])
                    rows.append((ids[first + u].as_py(), index.names[t], share, matched, at, at + len(notice), notice))
            if rows:
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(names, r)) for r in rows],
                    schema=pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("coverage", pa.float64()),
                                      ("matched_words", pa.int32()), ("start", pa.int64()), ("end", pa.int64()),
                                      ("notice", pa.string())]))

    names = re.findall(r"(\w+) \w+(?:,|$)", NOTICES)
    return docs.select("doc_id", "text").mapInArrow(run, NOTICES)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return license_notices(read_table(spark, folder, "documents"))
