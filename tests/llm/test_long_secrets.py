"""Secrets in very long texts, against a plain search.  All credentials here are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from fundingspark.llm import secret_scan

ALPHANUMERIC = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
FORMS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}


def bits(window):
    return math.log2(len(window)) - sum(n * math.log2(n) for n in Counter(window).values()) / len(window)


def is_allowed(string):
    parts = re.split("[/_=+-]+", string)
    plain = all(re.fullmatch("[A-Z]?[a-z]*|[A-Z]+|[0-9]{1,4}", part) for part in parts) and not parts[0][:1].isdigit()
    uuid = re.fullmatch("[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", string)
    placeholder = re.search("(?i)example|placeholder|dummy|changeme|xxxx", string)
    return plain or uuid or placeholder or not re.search("[A-Za-z]", string)


def plain_spans(text):
    for rank, (kind, form) in enumerate(FORMS.items()):
        for m in re.finditer(form, text):
            if kind != "assign" or len(m[1]) >= 6:
                yield m.start(), rank, m.end(), kind
    for m in re.finditer("[A-Za-z0-9+/_=-]{20,}", text):
        if not is_allowed(m[0]):
            limit = 3.0 if re.fullmatch("[0-9a-fA-F]+", m[0]) else 3.6
            random_at = [i for i in range(len(m[0]) - 19) if bits(m[0][i : i + 20]) >= limit - 1e-12]
            if random_at:
                yield m.start() + random_at[0], 3, m.start() + random_at[-1] + 20, "entropy"


def plain_mask(text, spans):
    done, at = [], 0
    for start, _, end, _ in spans:
        if start >= at:
            done += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join(done) + text[at:]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    of = lambda letters, n: "".join(rng.choices(letters, k=n))
    return {
        "a path of short words": "/".join(["abc"] * 6000),
        "a path of a megabyte": "/".join(["path"] * 200_000),
        "a very long random string": of(ALPHANUMERIC, 300_000),
        "very many keys": " ".join(f"token={of('abcdef0123456789', 12)}" for _ in range(20_000)),
        "strings of all kinds": " ".join(of(ALPHANUMERIC[: rng.randint(4, 62)] + "/_", rng.randint(15, 900)) for _ in range(200)),
        "random within dull": "a" * 500 + of(ALPHANUMERIC, 40) + "b" * 450 + " é𝄞 password = hunter22 x",
        "signs of four bytes": "é𝄞" * 300 + of(ALPHANUMERIC, 450) + " AKIA" + "Q7" * 9,
    }


def test_long_texts_have_the_spans_and_masks_of_a_plain_search(spark, texts):
    documents = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string").repartition(7)
    found = {r.doc_id: r.spans for r in secret_scan.secret_report(documents).collect()}
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(documents).collect()}
    wrong = []  # names only: a comparison of such long strings could not be shown
    for doc_id, (name, text) in enumerate(texts.items()):
        spans = sorted(plain_spans(text))
        if found[doc_id] != ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans):
            wrong.append(f"spans of {name}")
        if masked[doc_id] != plain_mask(text, spans):
            wrong.append(f"mask of {name}")
    assert not wrong
