"""Collocations against a count of all phrases in one place."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from fundingspark.llm import collocations, count_automaton

SCHEMA = "doc_id long, text string, lang string, phrase string, words int"


def plain(rows, min_count, top):
    small = {code: code + 32 for code in range(65, 91)}
    counts, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(small)):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for length in (1, 2, 3):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(length))))
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        covered = {q for p, a in candidates.items() if len(p) > 2 for q in (p[:2], p[1:]) if 100 * a >= 50 * count[q]}
        ranked = []
        for p, a in candidates.items():
            if p not in covered:
                score, k = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, n[lang], -score


@pytest.mark.parametrize(("shard_words", "range_bytes"), [(1_000_000, 8_000_000), (700, 2500)])
def test_collocations_match_a_plain_count(spark, monkeypatch, shard_words, range_bytes):
    monkeypatch.setattr(collocations, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(collocations, "RANGE_BYTES", range_bytes)
    rng = random.Random(6)
    words = ["the", "The", "New", "york", "é", "x\x1cy", "a", "b", "ß𝄞", "zz", "of"]
    ends = [" ", " ", "  ", "\t", ", ", ".", "\n", " "]
    text = lambda n: "".join(rng.choice(words[: rng.randint(2, 11)]) + rng.choice(ends) for _ in range(n))
    rows = [(i, text(rng.randint(0, 80)), rng.choice(["en", "de", None]), "x", 1) for i in range(150)]
    rows += [(900, None, "en", "x", 1), (901, "", "fr", "x", 1), (902, ".,;", "fr", "x", 1), (903, text(6000), "en", "x", 1)]
    rows += [rows[0]] * 12
    found = collocations.collocations(spark.createDataFrame(rows, SCHEMA), min_count=10, top=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(plain(rows, 10, 40))
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_019, 4_000_000_007, 5_000_000_029
    row = spark.sql(
        f"SELECT CAST({a} AS DECIMAL(19,0)) * CAST({a} AS DECIMAL(19,0)) * 1000000"
        f" div (CAST({left} AS DECIMAL(19,0)) * CAST({right} AS DECIMAL(19,0))) AS score"
    ).first()
    assert row.score == 10**6 * a * a // (left * right)


def test_equal_continuations_share_a_state():
    words, codes = count_automaton.in_order(pa.array([b"a", b"x", b"y", b"b", b"x", b"y", b".", b"l"], pa.binary()))
    levels = count_automaton.count_phrases(codes[7:].repeat(6), codes[:6], codes[6], 3, 6)
    stored = count_automaton.fold(levels, words)
    row = {name: value for name, value in stored.items() if name != "words"}
    listed = count_automaton.unfold(row, 4)
    used = stored["words"].to_pylist()
    all_words = words.to_pylist()
    for level, again in zip(levels, listed, strict=True):
        assert [all_words[w] for w in level.word] == [used[w] for w in again.word]
        assert level.count.tolist() == again.count.tolist() and level.parent.tolist() == again.parent.tolist()
    assert len(stored["arc_word"]) < sum(len(level.word) for level in levels)
