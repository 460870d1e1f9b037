"""Licences that differ in one word, and insults hidden in joined strings.  All texts are made up."""

import random
from functools import lru_cache

import numpy as np
import pytest

from fundingspark.llm.license_scan import TEMPLATES, LicenseIndex, banded_alignment
from fundingspark.llm.toxicity import _plain_and_disguised

GNU = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published "
    "by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
)


@pytest.fixture(scope="module")
def index():
    return LicenseIndex(list(TEMPLATES), 0.85)


@pytest.mark.parametrize(
    "text, licenses",
    [
        (GNU.format("General Public License", "2"), ["GPL-2.0"]),
        (GNU.format("General Public License", "3"), ["GPL-3.0"]),
        (GNU.format("Lesser General Public License", "2.1"), ["LGPL-2.1"]),
        (GNU.format("Affero General Public License", "3"), ["AGPL-3.0"]),
        (GNU.format("General Public License", "5"), []),
        ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        ("Licensed under CC BY 4.0.", ["CC-BY-4.0"]),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", ["CC-BY-NC-4.0"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial 3.0 International License.", []),
        ("Not licensed under the MIT License.", []),
        ("It is no longer released under the MIT License.", []),
        ("Released under the MIT License. Licensed under the Apache License, Version 2.0.", ["MIT", "Apache-2.0"]),
        ("", []),
    ],
)
def test_licences_are_told_apart(index, text, licenses):
    assert [found["license"] for found in index.scan(f"kamo ri ten. {text} Sul ba vi.")] == licenses


@pytest.mark.parametrize("number", range(len(TEMPLATES)))
def test_every_template_is_its_own_best_match(index, number):
    (found,) = index.scan(f"kamo ri {TEMPLATES[number][1]} sul ba")
    assert found["license"] == TEMPLATES[number][0] and found["coverage"] == 1


def test_alignment_is_a_longest_common_subsequence():
    rng = random.Random(3)
    for _ in range(300):
        a, b = ([rng.randrange(4) for _ in range(rng.randint(1, 7))] for _ in range(2))

        @lru_cache(None)
        def longest(i, j):
            if i == len(a) or j == len(b):
                return 0
            return longest(i + 1, j + 1) + 1 if a[i] == b[j] else max(longest(i + 1, j), longest(i, j + 1))

        pairs = banded_alignment(np.array(a), np.array(b), 0)
        assert len(pairs) == longest(0, 0) and all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))


def test_joined_and_long_strings_are_read():
    _, disguised = _plain_and_disguised("you_stup1d_bl0rkh3ad_person http://x.example/bl0rk?q=1 " + "bl0rkh3adddddd" * 5)
    assert {"stup1d", "bl0rkh3ad", "bl0rk"} <= disguised
    assert any(w.startswith("bl0rkh3addbl0rk") for w in disguised)
    _, disguised = _plain_and_disguised("9" * 1_000_000 + " 12,000.50 " + "a1" * 500_000)
    assert max(map(len, disguised)) <= 24
