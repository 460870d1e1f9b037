"""Overlaps of two tokenizers against a plain walk over the tokens of whole texts."""

import hashlib
import os
from collections import Counter

import pytest

from fundingspark.llm import token_alignment


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    left = token_alignment.byte_level_tokenizer(os.path.join(folder, "byte_bpe_50k.json"))
    return left, token_alignment.piece_tokenizer(os.path.join(folder, "piece_bpe_32k.model"))


def spans(ids, tokens):
    """Start, end and id of each token, in bytes."""
    ends = [0]
    for i in ids:
        ends.append(ends[-1] + len(tokens[i]))
    return list(zip(ends, ends[1:], ids))


def plain(text, tokenizers):
    """Token counts, groups and links of one text, which is encoded as a whole."""
    sides = []
    for load, tokens in tokenizers:
        ids = load()([" " + text])[0] if text else []
        if b"".join(tokens[i] for i in ids) != (" " + text).encode() if text else True:
            return 0, 0, 0, [], ""
        sides.append(spans(ids, tokens))
    left, right = sides
    links = [(a, b) for s, e, a in left for t, f, b in right if s < f and t < e]
    groups, start = [], 0
    for cut in sorted({e for _, e, _ in left} & {e for _, e, _ in right}):
        of = lambda side: ",".join(str(i) for s, e, i in side if start <= s and e <= cut)
        groups.append(f"{of(left)}|{of(right)}")
        start = cut
    return len(left), len(right), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()


def test_alignment_matches_a_plain_walk(spark, tokenizers, odd_dir):
    stored = [r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").orderBy("doc_id").limit(60).collect()]
    made = [None, "", " ", "   ", "a ", "a  b \n", " \n x\n\n y \t", "naïve 𝄞 <|endoftext|> ▁ <0x41>", "\x00\x1c x", "don't   12345 可能性です"]
    texts = [t if t is None else t[:1500] for t in stored] + made + ["a  b \n"]
    rows = [(i, t, "x", 5) for i, t in enumerate(texts)] + [(None, "no id", "x", 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, row string, pairs int")
    worked = {i: plain(t, tokenizers) for i, t, *_ in rows}
    total = Counter(link for *_, links, _ in worked.values() for link in links)
    highest = {}
    for (_, right), n in total.items():
        highest[right] = max(n, highest.get(right, 0))
    wanted = {
        i: (a, b, groups, len(links), sum(total[x] == highest[x[1]] for x in links), sum(total[x] for x in links), digest)
        for i, (a, b, groups, links, digest) in worked.items()
    }
    assert {r.doc_id: tuple(r[1:]) for r in token_alignment.align_tokenizers(documents, *tokenizers).collect()} == wanted


def test_empty_table(spark, tokenizers):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokenizers(documents, *tokenizers).count() == 0
