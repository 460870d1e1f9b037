"""The word model of trusted text, against a plain statement of it.  All texts are made up."""

import math
import random
import time
from collections import Counter
from pathlib import Path

import pytest

from fundingspark.llm import quality_model

WORDS = "ka mo ri ten sul ba vi dor en lu pa zi Ka mo, 7".split()


def cuts(counts):
    n1, n2, n3, n4 = (sum(c == i for c in counts) or 1 for i in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    return [min(max(i - (i + 1) * y * b / a, 0.1), i - 0.1) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]


def plain_perplexities(trusted, texts):
    """Interpolated modified Kneser-Ney over neighbouring words, one share at a time."""
    split = lambda t: ["<", *(t or "").split(), ">"]
    pairs = Counter(p for t in trusted for p in zip(split(t), split(t)[1:], strict=False))
    before = Counter(w for _, w in pairs)
    pair_cuts, word_cuts = cuts(pairs.values()), cuts(before.values())
    cut = lambda c, by: by[min(c, 3) - 1] if c else 0
    unknown = sum(cut(c, word_cuts) for c in before.values()) / len(pairs) / (len(before) + 1)

    def share(v, w):
        alone = (before[w] - cut(before[w], word_cuts)) / len(pairs) + unknown
        after = [c for (a, _), c in pairs.items() if a == v]
        if not after:
            return alone
        left = sum(cut(c, pair_cuts) for c in after)
        return (pairs[v, w] - cut(pairs[v, w], pair_cuts) + left * alone) / sum(after)

    logs = [[math.log(share(v, w)) for v, w in zip(split(t), split(t)[1:], strict=False)] for t in texts]
    return [math.exp(-sum(x) / len(x)) for x in logs]


def texts_of(rng, n):
    return [" ".join(rng.choices(WORDS, range(1, len(WORDS) + 1), k=rng.randint(1, 30))) for _ in range(n)]


@pytest.mark.parametrize("share", [0.0, 0.02, 1.0])
def test_perplexity_matches_a_plain_model(spark, share):
    """Whether all, some or none of the model's entries are weighed where the text is read."""
    rng = random.Random(3)
    trusted = texts_of(rng, 60)
    model = quality_model.kneser_ney(spark.createDataFrame([(t,) for t in trusted], "text string"))
    texts = [*texts_of(rng, 20), "xq ka xq", "xq", "", None, " \n"]
    rows = [(i, None if i % 2 else "en", t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, lang string, text string")
    got = [(r.doc_id, r.lang, r.perplexity) for r in quality_model.perplexity(docs, model, share).collect()]
    assert len(got) == len(rows) + 3
    expected = plain_perplexities(trusted, texts)
    for doc_id, lang, value in got:
        assert lang == rows[doc_id][1] and value == pytest.approx(expected[doc_id], rel=1e-5)


def test_words_out_of_order_are_less_likely_and_foreign_text_is_dropped(spark):
    rng = random.Random(4)
    names = [a + b for a in "ka mo ri ten sul".split() for b in "ba vi dor en lu".split()]
    sentences = [" ".join(rng.choices(names, k=12)) for _ in range(12)]
    ordered = [" ".join(rng.choices(sentences, k=5)) for _ in range(300)]
    shuffled = [" ".join(rng.sample(t.split(), k=60)) for t in ordered[:50]]
    foreign = [" ".join("".join(rng.choices("qxwz", k=6)) for _ in range(60)) for _ in range(50)]
    rows = [(i, t, "en") for i, t in enumerate(ordered + shuffled + foreign)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.where("doc_id < 250").selectExpr("doc_id", "1 AS quality")
    kept = {r.doc_id: r.kept for r in quality_model.judge_perplexity(docs, labels).collect()}
    assert sum(kept[i] for i in range(250, 300)) >= 48
    assert not any(kept[i] for i in range(300, 400))


def test_no_exchanged_rows_stay_on_disk(spark):
    """What a step exchanged is removed when it ends, so that the disk holds one step at a time."""
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    exchanged = lambda: {f for folder in folders for f in Path(folder.getPath()).rglob("shuffle_*.data")}
    before = exchanged()
    rows = [(i, "en", t) for i, t in enumerate(texts_of(random.Random(5), 40))]
    texts = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    assert len(quality_model.perplexity(texts, quality_model.kneser_ney(texts), 0.02).collect()) == 40
    until = time.time() + 20
    while exchanged() - before and time.time() < until:
        time.sleep(0.2)
    assert not exchanged() - before
