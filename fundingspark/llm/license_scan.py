"""Licence texts and notices that documents contain."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WORD = re.compile(r"[^\W_]+")
_GRAM, _WINDOW, _BAND = 3, 3, 8

#: Words that tell one licence from another.  A passage must have the same ones as its template.
TELLING = (
    "affero agpl commercial derivatives derivs gpl gplv2 gplv3 lesser lgpl library nc nd noderivatives noderivs "
    "non noncommercial sa sharealike share zero cc0 1 2 3 4 5"
).split()
#: Words that turn a notice into its opposite when they stand right before it.
DENYING = "not never nor neither without isn wasn longer".split()
_BEFORE = 2

#: Licences by the names that notices use.
NAMES = (
    ("MIT", "the MIT License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("GPL-2.0", "the GNU General Public License, version 2"),
    ("GPL-3.0", "the GNU General Public License, version 3"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC-BY-ND-4.0", "CC BY-ND 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0"),
    ("CC-BY-4.0", "a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-ND-4.0", "a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("CC-BY-NC-4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-NC-SA-4.0", "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("CC-BY-NC-ND-4.0", "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
)
#: The notice of the GNU licences: name, title and version.
_GNU = (
    "you can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation, "
    "either version {} of the License, or (at your option) any later version."
)
_GNU_TITLES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

#: Names and the texts by which documents state them: notices, and the opening clause of full
#: licences, in their public standard wording.
TEMPLATES = (
    *((name, f"{start} under {title}.") for name, title in NAMES for start in ("Licensed", "Released", "This work is licensed")),
    *((name, _GNU.format(title, version)) for name, title, version in _GNU_TITLES),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("Apache-2.0", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
)

_FOUND = T.ArrayType(
    T.StructType(
        [
            T.StructField("license", T.StringType()),
            T.StructField("template", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("end", T.LongType()),
            T.StructField("coverage", T.DoubleType()),
        ]
    )
)
_FOUND_ARROW = pa.list_(
    pa.struct(
        [("license", pa.string()), ("template", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("coverage", pa.float64())]
    )
)


def word_codes(text: str) -> np.ndarray:
    """A checksum of each lower-case word."""
    words = _WORD.findall(text.lower())
    return np.fromiter(map(crc32, map(str.encode, words)), np.uint64, len(words))


def winnowed(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of word runs and their places: the least of each window, the last of equal ones.

    Any passage of ``_GRAM + _WINDOW - 1`` words has at least one, the same wherever it stands.
    """
    count = len(codes) - _GRAM + 1
    if count < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    grams = np.zeros(count, np.uint64)
    for i in range(_GRAM):
        grams = (grams ^ codes[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    width = min(_WINDOW, count)
    windows = np.lib.stride_tricks.sliding_window_view(grams, width)
    places = np.unique(np.arange(len(windows)) + width - 1 - windows[:, ::-1].argmin(axis=1))
    return grams[places], places


def banded_alignment(template: np.ndarray, text: np.ndarray, shift: int, band: int = _BAND) -> list[tuple[int, int]]:
    """Pairs of equal words, in order and as many as possible, near one diagonal.

    ``text[i + shift]`` is compared with ``template[i]`` and ``band`` words to either side.
    """
    width, size = 2 * band + 1, len(template)
    best = [[0] * (width + 1) for _ in range(size + 1)]
    for i in range(size - 1, -1, -1):
        for k in range(width - 1, -1, -1):
            at = i + shift + k - band
            skip = max(best[i + 1][k - 1] if k else 0, best[i][k + 1])
            same = 0 <= at < len(text) and template[i] == text[at]
            best[i][k] = max(skip, best[i + 1][k] + 1 if same else 0)
    pairs, i, k = [], 0, 0
    while i < size and k < width and best[i][k]:
        at = i + shift + k - band
        if not pairs and best[i][k] == best[i][k + 1]:
            k += 1
        elif 0 <= at < len(text) and template[i] == text[at] and best[i][k] == best[i + 1][k] + 1:
            pairs.append((i, at))
            i += 1
        elif best[i][k] == best[i][k + 1]:
            k += 1
        else:
            i, k = i + 1, k - 1
    return pairs


_TELLING, _DENYING = word_codes(" ".join(TELLING)), word_codes(" ".join(DENYING))


def states_the_same(template: np.ndarray, text: np.ndarray, pairs: list[tuple[int, int]]) -> bool:
    """Whether an aligned passage has all telling words of the template and no others, and is not denied."""
    ours, theirs = (np.array(side) for side in zip(*pairs, strict=True))
    start, end = theirs[0], theirs[-1] + 1
    extra = np.delete(text[start:end], theirs - start)
    return not (
        np.isin(np.delete(template, ours), _TELLING).any()
        or np.isin(extra, _TELLING).any()
        or np.isin(extra, _DENYING).any()
        or np.isin(text[max(start - _BEFORE, 0) : start], _DENYING).any()
    )


class LicenseIndex:
    """An inverted index from fingerprints to templates and the places they come from."""

    def __init__(self, templates: list[tuple[str, str]], min_coverage: float):
        self.names = [name for name, _ in templates]
        self.codes = [word_codes(text) for _, text in templates]
        self.min_coverage = min_coverage
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for number, codes in enumerate(self.codes):
            for gram, place in zip(*winnowed(codes), strict=True):
                self.places[int(gram)].append((number, int(place)))
        self.known = np.array(sorted(self.places), np.uint64)

    def scan(self, text: str | None) -> list[dict]:
        """The passages that state a licence, each with the template that it shares most words with."""
        codes = word_codes(text or "")
        grams, places = winnowed(codes)
        hits = np.flatnonzero(np.isin(grams, self.known)) if len(grams) else ()
        shifts = defaultdict(set)
        for hit in hits:
            for number, place in self.places[int(grams[hit])]:
                shifts[number].add(int(places[hit]) - place)
        found = []
        for number, candidates in shifts.items():
            taken = -1
            for shift in sorted(candidates):
                if shift <= taken:
                    continue
                pairs = banded_alignment(self.codes[number], codes, shift)
                coverage = len(pairs) / len(self.codes[number])
                if coverage >= self.min_coverage and states_the_same(self.codes[number], codes, pairs):
                    found.append((len(pairs), coverage, number, pairs[0][1], pairs[-1][1]))
                    taken = pairs[-1][1]
        return self._named(self._best(found), text) if found else []

    def _best(self, found: list[tuple[int, float, int, int, int]]) -> list[tuple[int, int, int, float]]:
        """Of passages that overlap, the one with most words, then coverage, then the earlier template."""
        kept: list[tuple[int, int, int, float]] = []
        for _, coverage, number, start, end in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[3])):
            at = bisect_left(kept, start, key=lambda k: k[2])
            if at == len(kept) or kept[at][1] > end:
                kept.insert(at, (number, start, end, coverage))
        return kept

    def _named(self, found: list[tuple[int, int, int, float]], text: str) -> list[dict]:
        spans = [m.span() for m in _WORD.finditer(text.lower() if len(text.lower()) == len(text) else text)]
        rows = [
            {"license": self.names[n], "template": n, "start": spans[a][0], "end": spans[b][1], "coverage": c}
            for n, a, b, c in found
        ]
        return sorted(rows, key=lambda r: (r["start"], r["end"], r["template"]))


def license_matches(
    spark: SparkSession, text: Column, templates: list[tuple[str, str]], min_coverage: float = 0.85
) -> Column:
    """The licence passages of a text column as an array of structs, in text order."""
    sent, ready = spark.sparkContext.broadcast((templates, min_coverage)), []

    @F.arrow_udf(_FOUND)
    def find(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.append(LicenseIndex(*sent.value))
        return pa.array([ready[0].scan(t.as_py()) for t in texts], _FOUND_ARROW)

    return find(text)


def scan_licenses(
    documents: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, min_coverage: float = 0.85
) -> DataFrame:
    """One row for each passage of a document that states a licence.

    Returns ``doc_id``, ``license``, ``template`` (its place in ``templates``), ``start`` and
    ``end`` in characters of the text, and ``coverage``, the share of the template's words that the
    passage has in order.  A passage names the licence whose telling words (version, "lesser",
    "noncommercial") it has; with others, or denied ("not licensed under"), it names none.  Case, punctuation and spacing do not count.  A template needs at least
    three words.  Null texts and those without a licence have no row; repeated documents have
    their rows repeatedly.
    """
    found = license_matches(documents.sparkSession, F.col("text"), list(templates), min_coverage)
    return documents.select("doc_id", F.explode(found).alias("m")).select("doc_id", "m.*")
