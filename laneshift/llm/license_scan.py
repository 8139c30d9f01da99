"""Find license notices in texts by an exact set-similarity join with templates.

A template matches a block of text that contains at least a given share of its
distinct words. The words of each template are ordered by how often all texts
hold them, the rarest first. A block that matches must hold one of the first
few (the prefix filter); it must be long enough (the length filter); and once
too many words of the order are missing, the rest need not be looked at (the
positional filter). Most texts hold none of the prefix words and cost one
table look-up per word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneshift.llm.rows import append_columns, raw_texts, read_documents, slices
from laneshift.llm.words import ALPHANUMERIC, Words, read_words, window_hashes

# Phrases that name a license by themselves.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Notices by which works state their license, and passages of the licenses themselves.
TEMPLATES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at. "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer",
    ),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0",),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0",),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    "mit": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software",
    ),
    "mozilla": (
        "Licensed under the Mozilla Public License, Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ),
}
# Words that tell licenses apart. Where a template has its license's word, a block must have it too.
NAMES = {"apache": "apache", "cc-by-nc": "nc", "cc-by-sa": "sa", "gpl": "gnu", "mit": "mit", "mozilla": "mozilla"}
LEAST_CONTAINED = 0.8


def _first_words(texts: list[str]) -> list[Words]:
    """The words of each text by itself."""
    return [next(read_words([t.encode()], ALPHANUMERIC)) for t in texts]


def word_frequencies(docs: DataFrame, vocabulary: np.ndarray, text: str = "text") -> dict[int, int]:
    """How often the words with these hashes occur in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                for w in read_words(raw_texts(part["text"]), ALPHANUMERIC):
                    at = np.minimum(np.searchsorted(vocabulary, w.hashes), len(vocabulary) - 1)
                    seen += np.bincount(at[vocabulary[at] == w.hashes], minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary.view(np.int64)), pa.array(seen)], names=["word", "n"])

    rows = docs.select(F.col(text).alias("text")).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"] % (1 << 64): r["n"] for r in rows.collect()}


class LicenseFinder:
    """Finds phrases, and blocks that contain enough of a template."""

    def __init__(
        self,
        phrases: Mapping[str, str],
        templates: Mapping[str, tuple[str, ...]],
        names: Mapping[str, str],
        frequency: Mapping[int, int],
        least: float,
    ):
        self.phrases: dict[int, dict[int, tuple[bytes, str]]] = {}
        for (phrase, label), words in zip(phrases.items(), _first_words(list(phrases)), strict=True):
            n = len(words.hashes)
            self.phrases.setdefault(n, {})[int(window_hashes(words.hashes, n)[0])] = (phrase.encode(), label)
        self.templates = []
        named = [(label, t) for label, texts in templates.items() for t in texts]
        for (label, _), words in zip(named, _first_words([t for _, t in named]), strict=True):
            order = sorted(set(words.hashes.tolist()), key=lambda w: (frequency.get(w, 0), w))
            name = int(_first_words([names[label]])[0].hashes[0]) if label in names else None
            name = name if name in order else None
            self.templates.append((label, name, order, math.ceil(least * len(order) - 1e-9), len(words.hashes)))
        self.vocabulary = np.unique(np.array([w for _, _, order, _, _ in self.templates for w in order], np.uint64))
        self.possible = np.zeros(1 << 16, bool)
        self.possible[(self.vocabulary & np.uint64(0xFFFF)).astype(int)] = True

    def _blocks(self, places: dict[int, np.ndarray], n: int) -> list[dict]:
        """Blocks twice as long as the template, each overlapping the next by half."""
        found = []
        for label, name, order, need, length in self.templates:
            if name is not None and name not in places:
                continue
            prefix = [places[w] for w in order[: len(order) - need + 1] if w in places]
            if not prefix:
                continue
            step = np.unique(np.concatenate(prefix) // length)
            for block in np.unique(np.concatenate([step, np.maximum(step - 1, 0)])).tolist():
                first, past = block * length, min(n, (block + 2) * length)
                if past - first < need:
                    continue
                if name is not None and not ((places[name] >= first) & (places[name] < past)).any():
                    continue
                held, hits = 0, []
                for i, w in enumerate(order):
                    if held + len(order) - i < need:
                        break
                    if w in places:
                        k = int(np.searchsorted(places[w], first))
                        if k < len(places[w]) and places[w][k] < past:
                            held += 1
                            hits.append(int(places[w][k]))
                if held >= need:
                    found.append({"label": label, "first": min(hits), "contained": held / len(order)})
        return found

    def __call__(self, texts: pa.Array) -> list[list]:
        """Per text: number of words, phrases and blocks found."""
        raw = raw_texts(texts)
        counts: list[int] = []
        phrases: list[list[dict]] = [[] for _ in raw]
        blocks: list[list[dict]] = [[] for _ in raw]
        for w in read_words(raw, ALPHANUMERIC):
            counts += w.counts().tolist()
            for n, known in self.phrases.items():
                at, found = w.windows(n)
                for k in np.flatnonzero(np.logical_or.reduce([found == np.uint64(h) for h in known])).tolist():
                    start = int(at[k])
                    phrase, label = known[int(found[k])]
                    if b" ".join(w.text[a:b] for a, b in zip(w.starts[start : start + n], w.ends[start : start + n], strict=True)) == phrase:
                        i = int(np.searchsorted(w.first, start, "right")) - 1
                        phrases[w.offset + i].append({"label": label, "first": start - int(w.first[i])})
            near = np.flatnonzero(self.possible[(w.hashes & np.uint64(0xFFFF)).astype(int)])
            near = near[np.isin(w.hashes[near], self.vocabulary)]
            bounds = np.searchsorted(near, w.first)
            for i in np.flatnonzero(np.diff(bounds)).tolist():
                own = near[bounds[i] : bounds[i + 1]]
                hashes = w.hashes[own]
                places = {int(h): own[hashes == h] - w.first[i] for h in np.unique(hashes)}
                blocks[w.offset + i] = self._blocks(places, int(w.first[i + 1] - w.first[i]))
        return [counts, phrases, blocks]


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, tuple[str, ...]] = TEMPLATES,
    names: Mapping[str, str] = NAMES,
    least: float = LEAST_CONTAINED,
    name: str = "licenses",
) -> DataFrame:
    """Add a struct column ``name`` that tells which licenses each text names.

    Its fields: ``n_words``; ``phrases``, every place where the words of a
    phrase stand one after another (label and first word); ``blocks``, blocks
    that contain at least ``least`` of a template's distinct words, and the
    license's name from ``names`` if the template has it (label, first word,
    share contained). Words are of letters, digits and non-ASCII
    characters, with A to Z in lower case.

    A null or empty text has no words and names nothing. All other columns
    stay; one called ``name`` is replaced.
    """
    docs = docs.drop(name)
    start = LicenseFinder(phrases, templates, names, {}, least)
    finder = LicenseFinder(phrases, templates, names, word_frequencies(docs, start.vocabulary, text), least)
    place = [("label", pa.string()), ("first", pa.int64())]
    types = [pa.int64(), pa.list_(pa.struct(place)), pa.list_(pa.struct([*place, ("contained", pa.float64())]))]
    fields = "_n long, _phrases array<struct<label:string,first:long>>, _blocks array<struct<label:string,first:long,contained:double>>"
    result = F.struct(F.col("_n").alias("n_words"), F.col("_phrases").alias("phrases"), F.col("_blocks").alias("blocks"))
    return append_columns(docs, text, fields, types, lambda: finder).select(*docs.columns, result.alias(name))


def license_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the license phrases it holds and the licenses that it names.

    The score is 1 if a phrase names a license, else the largest share of a
    template that a block contains."""
    found = F.col("licenses")
    places, labels = found["phrases"]["first"], found["phrases"]["label"]
    joined = lambda x: F.array_join(F.array_sort(F.array_distinct(x)), ",")
    return scan_licenses(read_documents(spark, folder).select("doc_id", "text")).select(
        "doc_id",
        found["n_words"].alias("n_words"),
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        joined(labels).alias("base_labels"),
        joined(F.concat(labels, found["blocks"]["label"])).alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce(F.array_max(found["blocks"]["contained"]), F.lit(0.0))).alias("score"),
    )
