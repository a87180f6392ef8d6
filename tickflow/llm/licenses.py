"""Finding license notices in whole texts by set containment.

Each license template is a set of words. A stretch of text matches a template
when it holds at least the template's share of those words. Templates keep
their words from the rarest in the corpus to the most frequent; a stretch that
reaches the threshold must hold one of the first few (the prefix), so only the
surroundings of prefix words are ever looked at. Surroundings with too few of the
template's words (length), or with too few of them close enough together (position), are left at once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.words import FOLDED


@dataclass(frozen=True)
class Template:
    """A notice to find. ``phrase``: its words must also stand together in this order."""

    label: str
    text: str
    share: float = 0.8
    phrase: bool = False


#: Names of licenses, matched as they stand.
PHRASES = (
    Template("gpl", "gnu general public license", 1.0, True),
    Template("apache", "apache license", 1.0, True),
    Template("cc-by", "cc by", 1.0, True),
    Template("mit", "mit license", 1.0, True),
)
#: Opening sentences of well-known license notices, then whole short licenses.
NOTICES = (
    Template("apache-2.0-notice", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    Template("apache-2.0-notice", "Licensed under the Apache License, Version 2.0."),
    Template("bsd-notice", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Template("cc-by-nc-notice", "Licensed under CC BY-NC 4.0."),
    Template("gpl-notice", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    Template("gpl-notice", "This work is licensed under the GNU General Public License, version 3."),
    Template("mit-notice", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Template("mit-notice", "Released under the MIT License."),
    Template("mpl-2.0-notice", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    Template(
        "mit-text",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), "
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
        "THE SOFTWARE IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, "
        "FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
        "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    Template(
        "isc-text",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
        "copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED AS IS AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD "
        "TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
        "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE "
        "OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ),
    Template(
        "bsd-text",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation "
        "and/or other materials provided with the distribution.",
    ),
)


def words_of(text: str | None) -> list[bytes]:
    """Runs of a-z, digits and non-ASCII characters, A-Z lower-cased; the rest separates."""
    return (text or "").encode().translate(FOLDED).replace(b"\0", b" ").split()


@dataclass
class _Ranked:
    template: Template
    words: list[bytes]
    rank: dict[bytes, int]
    needed: int
    reach: int = field(init=False)

    def __post_init__(self) -> None:
        self.reach = len(self.words)

    @property
    def prefix(self) -> list[bytes]:
        """Words that can be the rarest one of a match: enough others follow their position."""
        return [w for w, r in self.rank.items() if r <= len(self.rank) - self.needed]


def _ranked(templates: tuple[Template, ...], counts: dict[bytes, int]) -> list[_Ranked]:
    out = []
    for t in templates:
        words = words_of(t.text)
        order = sorted(set(words), key=lambda w: (counts.get(w, 0), w))
        out.append(_Ranked(t, words, {w: r for r, w in enumerate(order)}, math.ceil(t.share * len(order) - 1e-9)))
    return out


def _stretches(words: list[bytes], at: list[int], entry: _Ranked) -> Iterator[tuple[int, int]]:
    """Starts of all stretches that reach the threshold, with the number of the template's words they hold."""
    size, rank = entry.reach, entry.rank
    runs: list[list[int]] = []
    for p in at:
        if runs and p - size < runs[-1][1]:
            runs[-1][1] = p + 1
        else:
            runs.append([max(p - size + 1, 0), p + 1])
    for low, high in runs:
        own = [(i, w) for i, w in enumerate(words[low : high + size - 1], low) if w in rank]
        if len(own) < entry.needed:
            continue
        held: Counter[bytes] = Counter()
        end = 0
        for first, (start, word) in enumerate(own):
            if start >= high:
                break
            while end < len(own) and own[end][0] < start + size:
                held[own[end][1]] += 1
                end += 1
            if end - first >= entry.needed and len(held) >= entry.needed:
                yield start, len(held)
            held[word] -= 1
            if not held[word]:
                del held[word]


def matches(words: list[bytes], at: list[int], entry: _Ranked) -> Iterator[tuple[int, float]]:
    """Starts of the stretches that match, with the share of the template's words they hold.

    A stretch starts with a word of the template and is as long as the template; ``at`` are the
    places of its prefix words. From left to right, the first stretch that matches is compared with all that
    start within it: the best is given, the first among equals, and the search goes on after its end.
    A phrase gives each place where it stands.
    """
    size, rank = entry.reach, entry.rank
    if entry.template.phrase:
        rare = next(iter(rank))
        for k in sorted({p - j for p in at for j, w in enumerate(entry.words) if w == rare}):
            if k >= 0 and words[k : k + size] == entry.words:
                yield k, 1.0
        return
    free, until, best, most = 0, 0, -1, 0
    for start, held in _stretches(words, at, entry):
        if best >= 0 and start >= until:
            yield best, most / len(rank)
            free, best = best + size, -1
        if start < free:
            continue
        if best < 0:
            until, best, most = start + size, start, held
        elif held > most:
            best, most = start, held
    if best >= 0:
        yield best, most / len(rank)


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES) -> DataFrame:
    """Every place in ``text`` that matches a template: one row per document.

    Returns ``doc_id``, ``n_words`` and ``found``, an array of structs (``label``,
    ``phrase``, ``start`` in words from 0, ``share``) in the order of the places.
    Null and empty texts have no words and no places. Words are ranked by their
    count over the whole corpus; only those of the templates are counted, so
    what reaches the driver is bounded by the templates, not by the corpus.
    """
    docs = docs.select("doc_id", "text")
    known = {w for t in templates for w in words_of(t.text)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                total.update(w for w in words_of(text.as_py()) if w in known)
        yield pa.RecordBatch.from_pydict({"word": pa.array(total, pa.binary()), "n": pa.array(total.values(), pa.int64())})

    counts = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n"))
    ranked = _ranked(templates, {bytes(w): n for w, n in counts.collect()})
    starts: dict[bytes, list[int]] = {}
    for i, entry in enumerate(ranked):
        for w in entry.prefix:
            starts.setdefault(w, []).append(i)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                at: dict[int, list[int]] = {}
                if not starts.keys().isdisjoint(words):
                    for p, w in enumerate(words):
                        for i in starts.get(w, ()):
                            at.setdefault(i, []).append(p)
                hits = [
                    {"label": t.template.label, "phrase": t.template.phrase, "start": k, "share": share}
                    for i, places in at.items()
                    for t in [ranked[i]]
                    for k, share in matches(words, places, t)
                ]
                sizes.append(len(words))
                found.append(sorted(hits, key=lambda h: (h["start"], h["label"], -h["share"])))
            kind = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()), ("share", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(sizes, np.int64)), pa.array(found, kind)],
                names=["doc_id", "n_words", "found"],
            )

    schema = "n_words long, found array<struct<label:string,phrase:boolean,start:long,share:double>>"
    return docs.mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {schema}")


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: the license names and notices in its whole text, with the places of the names."""
    found = find_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
    named = F.filter("found", lambda x: x["phrase"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda x: x["start"])).alias("first_word"),
        F.array_max(F.transform(named, lambda x: x["start"])).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["share"])), F.lit(0.0)).alias("score"),
    )
