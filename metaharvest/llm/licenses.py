"""Find licence notices by how well licence wordings compress them.

Around each word that licences use, the surrounding words are compressed with and
without each template as a raw Zstandard dictionary. Line breaks, comment marks
and other signs between words don't count. Templates that save enough of their own
length are likely, those that save most first. A likely template is confirmed
only if its exact wording is there: the words that are missing or added are
listed, and more than a small share of them rejects the match.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (licence, wording) of notices and short licence texts.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software'),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("all-rights-reserved", "All rights reserved."),
)
_TRIGGER = re.compile(r"licen[sc]e|rights\W+reserved|public\W+domain|permission\W+(?:is|to\W+use)|redistribut", re.IGNORECASE)
_WORD = re.compile(r"\w+(?:[.-]\w+)*")
# Bytes saved for each letter of a template's words, from which it is likely.
LIKELY = 0.2
LEVEL = 19


class LicenceScanner:
    """Holds one compressor per template; made once per task."""

    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES, max_changed: float = 0.1):
        self.plain = zstandard.ZstdCompressor(level=LEVEL)
        self.max_changed = max_changed
        self.templates = []
        for name, wording in templates:
            words = _WORD.findall(wording.lower())
            plain = " ".join(words).encode()
            own = zstandard.ZstdCompressionDict(plain, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.templates.append((name, len(plain), words, zstandard.ZstdCompressor(level=LEVEL, dict_data=own)))

    def _confirm(self, block: list[str], words: list[str]) -> tuple[int, int, list[str], list[str]] | None:
        """First and last word of the wording in a block, with its missing and added words."""
        same = [m for m in SequenceMatcher(None, words, block, autojunk=False).get_matching_blocks() if m.size]
        if not same:
            return None
        first, last = same[0].b, same[-1].b + same[-1].size
        in_template = {k for m in same for k in range(m.a, m.a + m.size)}
        in_block = {k for m in same for k in range(m.b, m.b + m.size)}
        missing = [w for k, w in enumerate(words) if k not in in_template]
        added = [block[k] for k in range(first, last) if k not in in_block]
        if len(missing) + len(added) > self.max_changed * len(words):
            return None
        return first, last - 1, missing, added

    def scan(self, text: str | None) -> list[dict]:
        """The notices of a whole text in order; of overlapping ones the longest."""
        found, hits = [], list(_TRIGGER.finditer(text or ""))
        spans = [w.span() for w in _WORD.finditer(text)] if hits else []
        there = [text[a:b].lower() for a, b in spans]
        for hit in hits:
            at = bisect_right(spans, (hit.start(), len(text))) - 1
            ranked = []
            for name, length, words, compressor in self.templates:
                start = max(0, at - len(words))
                block = there[start : at + len(words) + 1]
                raw = " ".join(block).encode()
                saved = len(self.plain.compress(raw)) - len(compressor.compress(raw))
                if saved > LIKELY * length:
                    ranked.append((saved / length, saved, name, words, start, block))
            ranked.sort(key=lambda r: r[:3], reverse=True)
            for _, saved, name, words, start, block in ranked:
                if match := self._confirm(block, words):
                    first, last = spans[start + match[0]], spans[start + match[1]]
                    found.append({"licence": name, "start": first[0], "end": last[1], "saved_bytes": saved, "missing": match[2], "added": match[3]})
        kept: list[dict] = []
        for one in sorted(found, key=lambda f: (f["start"] - f["end"], len(f["missing"]) + len(f["added"]), f["start"], f["licence"])):
            if all(one["end"] <= k["start"] or k["end"] <= one["start"] for k in kept):
                kept.append(one)
        return sorted(kept, key=lambda f: f["start"])


_NOTICE = pa.struct([
    ("licence", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("saved_bytes", pa.int32()),
    ("missing", pa.list_(pa.string())), ("added", pa.list_(pa.string())),
])


def scan_licences(
    docs: DataFrame, text_col: str = "text", templates: tuple[tuple[str, str], ...] = TEMPLATES
) -> DataFrame:
    """Each row of ``docs`` (without its text) as struct ``row``, with the ``notices`` in its text.

    A notice has ``licence``, its character span ``start`` to ``end``,
    ``saved_bytes`` (by its template as dictionary) and the words ``missing``
    from and ``added`` to the template's wording. NULL and empty texts have
    no notices; every row of the input is in the result once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenceScanner(templates)
        for batch in batches:
            notices = [scanner.scan(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(notices, pa.list_(_NOTICE))], ["row", "notices"])

    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    packed = docs.select(F.struct(*others).alias("row"), F.col(f"`{text_col}`").alias("text"))
    notice = "struct<licence:string,start:int,end:int,saved_bytes:int,missing:array<string>,added:array<string>>"
    return packed.mapInArrow(run, f"row {packed.schema['row'].dataType.simpleString()}, notices array<{notice}>")
