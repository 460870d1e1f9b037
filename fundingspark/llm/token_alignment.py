"""How the tokens of two tokenizers lie over each other in the same texts.

Both tokenizers cut the UTF-8 bytes of a text into tokens.  The start of each token finds the token
of the other side that covers it; both directions together give all pairs that overlap.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundingspark.llm.common import broadcast_if_small
from fundingspark.session import materialize

#: Characters of text that are aligned at once, and different words whose tokens are remembered.
BATCH_CHARS, REMEMBERED = 1_000_000, 400_000
_ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pairs array<long>, times array<int>"
)
#: Neither tokenizer has a token that holds a space after another sign, so a text may be cut there.
_BEFORE_WORD = re.compile(r"(?<=\S)(?= \s*\S)")


#: What loads an encoder of lists of texts inside a task, and the bytes of each of its tokens.
Tokenizer = tuple[Callable[[], Callable[[list[str]], list[list[int]]]], list[bytes]]


def align_tokenizers(documents: DataFrame, left: Tokenizer, right: Tokenizer) -> DataFrame:
    """How the tokens of ``left`` and ``right`` overlap in each whole text.

    ``documents`` has ``doc_id`` and ``text``; a space is put before each text.  Returns ``doc_id``;
    the tokens ``n_a`` and ``n_b``; ``n_groups``, the parts between places where tokens of both
    sides end, with ``groups_sha256``, the digest of their ids as ``a1,a2|b1;a3|b2,b3``; and
    ``n_links``, the pairs of tokens that overlap.  The count of a pair of ids is how many links of
    the whole corpus join it: ``n_best`` links have the highest count of their right id, ties
    included, and ``count_sum`` adds up the counts of all links.

    Texts that are null or empty, or that a tokenizer does not give back byte by byte, have no
    tokens: zeros, and an empty digest.  Repeated rows and null ids stay rows of their own.
    """
    radix = len(right[1])
    aligned = materialize(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(_alignment(left, right), _ALIGNED)
        .withColumn("row", F.monotonically_increasing_id()),
        "aligned",
    )
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    counts = links.groupBy("link.pairs").agg(F.sum("link.times").alias("count"))
    counts = materialize(counts.withColumn("right", F.col("pairs") % radix), "pair-counts")
    highest = counts.groupBy("right").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "right").select("pairs", "count", (F.col("count") == F.col("highest")).alias("best"))
    by_row = (
        links.select("row", "link.*")
        .join(broadcast_if_small(counts, 64), "pairs")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("count")).alias("count_sum"),
        )
    )
    return aligned.join(by_row, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_best", "count_sum")),
        "groups_sha256",
    )


def byte_level_tokenizer(path: str) -> Tokenizer:
    """A byte-level tokenizer from its file; special tokens inside texts are plain text."""
    import tokenizers

    with open(path, encoding="utf-8") as file:
        definition = file.read()
    vocabulary = tokenizers.Tokenizer.from_str(definition).get_vocab(with_added_tokens=True)
    signs = _byte_signs()
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        if all(sign in signs for sign in token):
            tokens[number] = bytes(signs[sign] for sign in token)

    def load():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tokenizers

        tokenizer = tokenizers.Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        return lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    return load, tokens


def _byte_signs() -> dict[str, int]:
    """The sign that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, all other bytes for signs from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in set(printable)]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


def piece_tokenizer(path: str) -> Tokenizer:
    """A model of word pieces from its file; it puts a space before each text by itself."""
    from sentencepiece import SentencePieceProcessor

    with open(path, "rb") as file:
        definition = file.read()
    model = SentencePieceProcessor(model_proto=definition)
    pieces = [model.id_to_piece(number) for number in range(model.get_piece_size())]
    tokens = [
        bytes([int(piece[3:5], 16)]) if model.is_byte(number) else piece.replace("▁", " ").encode()
        for number, piece in enumerate(pieces)
    ]

    def load():
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=definition)
        return lambda texts: model.encode([text[1:] for text in texts], num_threads=1)

    return load, tokens


class TokenTable:
    """The tokens of words under one tokenizer, so that a repeated word is encoded once."""

    def __init__(self, load: Callable, tokens: list[bytes]):
        self.encode, self.tokens = load(), tokens
        self.lengths = np.array([len(token) for token in tokens], dtype=np.int64)
        self.ids, self.starts, self.counts, self.exact = np.empty(0, int), np.empty(0, int), np.empty(0, int), np.empty(0, bool)

    def add(self, words: list[str]) -> None:
        encoded = self.encode(words)
        exact = [b"".join([self.tokens[i] for i in ids]) == word.encode() for ids, word in zip(encoded, words)]
        counts = np.array([len(ids) for ids in encoded], dtype=np.int64)
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(counts) - counts)
        self.ids = np.append(self.ids, np.fromiter((i for ids in encoded for i in ids), np.int64, counts.sum()))
        self.counts, self.exact = np.append(self.counts, counts), np.append(self.exact, exact)

    def tokens_of(self, words: np.ndarray) -> np.ndarray:
        """The token ids of a sequence of words, given by number."""
        counts = self.counts[words]
        before = np.cumsum(counts) - counts
        return self.ids[np.repeat(self.starts[words] - before, counts) + np.arange(counts.sum())]


def _alignment(left: Tokenizer, right: Tokenizer) -> Callable:
    """A function for ``mapInArrow`` that aligns the texts of documents."""
    names = [[str(i) for i in range(len(tokens))] for _, tokens in (left, right)]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = [
            np.array([name + end for end in (inner, last) for name in side], dtype=object)
            for side, inner, last in zip(names, ",,", "|;")
        ]
        tables: list[TokenTable] = []
        numbers: dict[str, int] = {}
        for doc_ids, texts in _some_texts(batches):
            if not tables or len(numbers) > REMEMBERED:
                tables, numbers = [TokenTable(*left), TokenTable(*right)], {}
            words = [_BEFORE_WORD.split(" " + text) if text else [] for text in texts]
            new = list(dict.fromkeys(word for some in words for word in some if word not in numbers))
            numbers.update(zip(new, range(len(numbers), len(numbers) + len(new))))
            for table in tables:
                table.add(new)
            yield _aligned_texts(doc_ids, [[numbers[word] for word in some] for some in words], tables, ends)

    return aligned


def _some_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str | None]]]:
    for batch in batches:
        doc_ids, texts, size = [], [], 0
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            doc_ids.append(doc_id.as_py())
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= BATCH_CHARS:
                yield doc_ids, texts
                doc_ids, texts, size = [], [], 0
        if doc_ids:
            yield doc_ids, texts


def _aligned_texts(
    doc_ids: list[int | None], texts: list[list[int]], tables: list[TokenTable], names: list[np.ndarray]
) -> pa.RecordBatch:
    """The rows of ``_ALIGNED``; ``names`` has each side's ids as text, first inside and then at the end of a group."""
    n_ids = [len(table.tokens) for table in tables]
    texts = [np.array(text, dtype=np.int64) for text in texts]
    texts = [text if all(table.exact[text].all() for table in tables) else text[:0] for text in texts]
    words = np.concatenate([*texts, np.empty(0, np.int64)])
    word_text = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    sides = []
    for table in tables:
        ids = table.tokens_of(words)
        end = np.cumsum(table.lengths[ids])
        text = np.repeat(word_text, table.counts[words])
        sides.append(pd.DataFrame({"start": end - table.lengths[ids], "end": end, "text": text, "id": ids}))
    left, right = sides
    size = int(left["end"].iloc[-1]) if len(left) else 0

    # Starts count on from text to text, so they name the text as well, and a token finds only its own.
    spans = [side[["start", "id"]].assign(of=side["start"]) for side in sides]
    onto_right = pd.merge_asof(left[["start", "id", "text"]], spans[1], on="start", suffixes=("", "_other"))
    onto_left = pd.merge_asof(right[["start", "id", "text"]], spans[0], on="start", suffixes=("", "_other"))
    onto_left = onto_left[onto_left["of"] != onto_left["start"]]
    text = np.append(onto_right["text"], onto_left["text"])
    pair = np.append(onto_right["id"] * n_ids[1] + onto_right["id_other"], onto_left["id_other"] * n_ids[1] + onto_left["id"])
    pairs, times = np.unique(text * (n_ids[0] * n_ids[1]) + pair, return_counts=True)
    pair_text, pairs = np.divmod(pairs, n_ids[0] * n_ids[1])

    marks = np.zeros(size + 1, dtype=np.int8)
    for bit, side in enumerate(sides, 1):
        marks[side["end"]] += bit
    closes = [marks[side["end"]] == 3 for side in sides]
    group = [np.cumsum(closed) - closed for closed in closes]
    held = [np.bincount(g, minlength=int(closes[0].sum())) for g in group]
    before = [(np.cumsum(held[1]) - held[1])[group[0]], np.cumsum(held[0])[group[1]]]
    written = np.empty(len(left) + len(right), dtype=object)
    for side, n, name, closed, others in zip(sides, n_ids, names, closes, before):
        written[np.arange(len(side)) + others] = name[side["id"] + closed * n]

    count = lambda numbers: np.bincount(numbers, minlength=len(doc_ids))
    n_left, n_right = count(left["text"]), count(right["text"])
    bounds = np.append(0, np.cumsum(n_left + n_right))
    digests = [
        hashlib.sha256("".join(written[a:b])[:-1].encode()).hexdigest() if b > a else ""
        for a, b in zip(bounds[:-1], bounds[1:])
    ]
    offsets = pa.array(np.append(0, np.cumsum(count(pair_text))), pa.int32())
    return pa.RecordBatch.from_pydict(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "n_a": n_left,
            "n_b": n_right,
            "n_groups": count(left["text"][closes[0]]),
            "n_links": count(text),
            "groups_sha256": pa.array(digests, pa.string()),
            "pairs": pa.ListArray.from_arrays(offsets, pa.array(pairs)),
            "times": pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32))),
        }
    )
