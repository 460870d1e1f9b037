"""Phrases with counts as weighted acyclic automata.

While it is worked on, a set of phrases is a list of levels: the phrases of one length in order, each
with the number of the phrase one shorter, its last word and its count.  To be stored, the levels are
folded into an automaton in which all phrases with equal continuations share one state.
"""

from __future__ import annotations

from bisect import bisect_left
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Level(NamedTuple):
    """Phrases of one length; a count of 0 marks one that only leads on to longer ones."""

    parent: np.ndarray
    word: np.ndarray
    count: np.ndarray


#: Columns of a stored automaton.  State s owns the arcs from ``bounds[s]`` to ``bounds[s + 1]``; an arc
#: has a word, the count of the phrase that ends with it, and the state that follows.  The last state
#: is the first of every path, and state 0 ends all.
COLUMNS = {
    "words": pa.list_(pa.binary()),
    "arc_word": pa.list_(pa.int32()),
    "arc_count": pa.list_(pa.int64()),
    "arc_state": pa.list_(pa.int32()),
    "bounds": pa.list_(pa.int32()),
}
SCHEMA = "words array<binary>, arc_word array<int>, arc_count array<long>, arc_state array<int>, bounds array<int>"


def in_order(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The different words in byte order, and the number that each given word has there."""
    encoded = words.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    return encoded.dictionary.take(pa.array(order)), rank[encoded.indices.to_numpy()]


def count_phrases(first: np.ndarray, words: np.ndarray, stop: int, longest: int, starts: int) -> list[Level]:
    """Phrases that begin at the first ``starts`` positions, up to ``longest`` words and without ``stop``.

    Every phrase has the word of ``first`` at its position before it.
    """
    n = int(max(words.max(initial=0), first.max(initial=0))) + 1
    at = np.flatnonzero(words[:starts] != stop)
    parent, levels = np.zeros(len(at), dtype=np.int64), []
    for length in range(longest + 1):
        if length:
            on = at + length - 1 < len(words)
            at, parent = at[on], parent[on]
            on = words[at + length - 1] != stop
            at, parent = at[on], parent[on]
        last = words[at + length - 1] if length else first[at]
        keys, parent, counts = np.unique(parent * n + last, return_inverse=True, return_counts=True)
        levels.append(Level(keys // n, keys % n, counts))
    return levels


def union(many: list[list[Level]], n_words: int) -> list[Level]:
    """All phrases of several sets, whose counts add up."""
    merged, places = [], [np.zeros(1, dtype=np.int64)] * len(many)
    for level in zip(*many, strict=True):
        keys = [place[x.parent] * n_words + x.word for place, x in zip(places, level)]
        found, where = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.zeros(len(found), dtype=np.int64)
        np.add.at(counts, where, np.concatenate([x.count for x in level]))
        merged.append(Level(found // n_words, found % n_words, counts))
        places = np.split(where, np.cumsum([len(key) for key in keys])[:-1])
    return merged


def at_least(levels: list[Level], count: int) -> list[Level]:
    """Phrases with such a count, what leads on to them, and all of one word."""
    kept, used = [], np.empty(0, dtype=np.int64)
    for depth in reversed(range(len(levels))):
        level = levels[depth]
        keep = (level.count >= count) | (depth == 0)
        keep[used] = True
        number = np.cumsum(keep) - 1
        if kept:
            kept[-1] = kept[-1]._replace(parent=number[kept[-1].parent])
        kept.append(Level(level.parent[keep], level.word[keep], level.count[keep]))
        used = np.unique(level.parent[keep])
    return kept[::-1]


def first_from(levels: list[Level], words: list[bytes], start: tuple[bytes, ...]) -> list[int]:
    """For each level, the first phrase that is not before ``start``; ``words`` are in byte order."""
    firsts, parent = [], 0
    for depth, level in enumerate(levels):
        if parent is None or depth >= len(start):
            firsts.append(int(np.searchsorted(level.parent, firsts[-1])))
            continue
        low, high = np.searchsorted(level.parent, [parent, parent + 1])
        code = bisect_left(words, start[depth])
        at = int(low + np.searchsorted(level.word[low:high], code))
        same = at < high and level.word[at] == code and words[code] == start[depth]
        firsts.append(at + (same and depth + 1 < len(start)))
        parent = at if same else None
    return firsts


def between(levels: list[Level], firsts: list[int], ends: list[int]) -> list[Level]:
    """The phrases of each level from ``firsts`` up to ``ends``, with what leads on to them."""
    part: list[Level] = []
    for level, first, end in zip(levels[::-1], firsts[::-1], ends[::-1]):
        start = first
        if part and len(part[-1].parent):
            start = min(first, int(part[-1].parent[0]))
            part[-1] = part[-1]._replace(parent=part[-1].parent - start)
        count = level.count[start:end].copy()
        count[: first - start] = 0
        part.append(Level(level.parent[start:end], level.word[start:end], count))
    return part[::-1]


def fold(levels: list[Level], words: pa.Array) -> dict[str, np.ndarray | pa.Array]:
    """The automaton of a set of phrases, as values of ``COLUMNS``; it keeps only words that it uses.

    States are made from the ends of the phrases on; a state equal to an earlier one is that one.
    """
    used, codes = np.unique(np.concatenate([level.word for level in levels]), return_inverse=True)
    codes = np.split(codes, np.cumsum([len(level.word) for level in levels])[:-1])
    states, arcs, bounds = {b"": 0}, [], [0, 0]
    follows = np.zeros(len(codes[-1]), dtype=np.int64)
    for depth in reversed(range(len(levels))):
        n_before = len(codes[depth - 1]) if depth else 1
        rows = np.stack([codes[depth], levels[depth].count, follows], axis=1)
        cuts = np.searchsorted(levels[depth].parent, np.arange(n_before + 1)).tolist()
        packed, width = rows.tobytes(), rows.itemsize * 3
        follows = np.zeros(n_before, dtype=np.int64)
        for phrase, (start, end) in enumerate(zip(cuts[:-1], cuts[1:])):
            if start < end:
                own = packed[start * width : end * width]
                state = states.setdefault(own, len(bounds) - 1)
                if state == len(bounds) - 1:
                    arcs.append(own)
                    bounds.append(bounds[-1] + end - start)
                follows[phrase] = state
    word, count, state = np.frombuffer(b"".join(arcs), dtype=np.int64).reshape(-1, 3).T
    return dict(zip(COLUMNS, (words.take(pa.array(used)), word, count, state, np.array(bounds)), strict=True))


def unfold(row: dict[str, np.ndarray], depth: int) -> list[Level]:
    """The first ``depth`` levels of a stored automaton, with words by number."""
    bounds, levels = row["bounds"].astype(np.int64), []
    states = np.array([len(bounds) - 2])
    for _ in range(depth):
        counts = bounds[states + 1] - bounds[states]
        arcs = np.repeat(bounds[states] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        parent = np.repeat(np.arange(len(states)), counts)
        levels.append(Level(parent, row["arc_word"][arcs].astype(np.int64), row["arc_count"][arcs]))
        states = row["arc_state"][arcs]
    return levels


def counts_of(levels: list[Level], phrases: np.ndarray, n_words: int) -> np.ndarray:
    """The count of each phrase: the composition of a set of phrases with the counts.

    ``phrases`` has a row of word numbers each, filled up with -1; numbers that are not below
    ``n_words`` match nothing.  Absent phrases count 0.
    """
    place, counts = np.zeros(len(phrases), dtype=np.int64), np.zeros(len(phrases), dtype=np.int64)
    for level, word in zip(levels, phrases.T):
        goes_on = word >= 0
        arcs = level.parent * n_words + level.word
        wanted = np.where((place >= 0) & (word < n_words), place * n_words + word, -1)
        at = np.searchsorted(arcs, wanted)
        found = np.append(arcs, -2)[at] == wanted
        place = np.where(goes_on, np.where(found, at, -1), place)
        counts = np.where(goes_on, np.where(found, np.append(level.count, 0)[at], 0), counts)
    return counts
