"""Near-duplicate documents by SimHash fingerprints and a Gray-ordered index."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundingspark.llm.components import connected_components
from fundingspark.session import materialize

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_HASH_SEED = 42
_LEAF = 64
_BLOCKS_BEYOND = 2


def simhash(text: bytes | None, shingle_words: int = 4) -> int:
    """The 64-bit fingerprint of a text as an unsigned number; 0 for a text without words."""
    words = _WORD.findall((text or b"").lower())
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e + i for i, e in enumerate(accumulate(map(len, words)))]
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    spans = zip(starts, ends[min(shingle_words, len(words)) - 1 :], strict=False)
    hashes = np.fromiter((digest(joined[a:b], _HASH_SEED) for a, b in spans), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        part = hashes[at : at + (1 << 15)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """:func:`simhash` of a text column, as a signed long with the same bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of(text.cast("binary"))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def linked_codes(codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect exactly the codes that chains of ``max_bits`` or fewer bits connect.

    Codes are sorted by Gray rank and cut into leaves; leaves and nodes above them keep the bits
    that all their codes share.  A search adds up the differences to these shared bits and leaves
    out whole nodes beyond the limit.  Codes already reached are not compared again, so a dense
    group of copies costs about one comparison each and yields one link less than it has codes.
    """
    codes = codes[np.argsort(gray_rank(codes), kind="stable")]
    levels = []
    size = _LEAF
    while size < len(codes) * 8:
        cuts = np.arange(0, len(codes), size)
        every, some = np.bitwise_and.reduceat(codes, cuts), np.bitwise_or.reduceat(codes, cuts)
        levels.append((every, ~(every ^ some)))
        size *= 8
    unseen, rows = np.ones(len(codes), bool), np.arange(len(codes))
    left, right = [], []
    for seed in range(len(codes)):
        if not unseen[seed]:
            continue
        unseen[seed] = False
        todo = [seed]
        while todo:
            code = codes[at := todo.pop()]
            nodes = np.arange(len(levels[-1][0]))
            for depth in range(len(levels) - 1, -1, -1):
                shared, mask = levels[depth]
                nodes = nodes[np.bitwise_count((shared[nodes] ^ code) & mask[nodes]) <= max_bits]
                width = 8 if depth else _LEAF
                below = len(levels[depth - 1][0]) if depth else len(codes)
                nodes = (nodes[:, None] * width + np.arange(width)).ravel()
                nodes = nodes[nodes < below]
            nodes = nodes[unseen[nodes]]
            found = rows[nodes[np.bitwise_count(codes[nodes] ^ code) <= max_bits]]
            if len(found):
                unseen[found] = False
                todo.extend(found.tolist())
                left.append(np.full(len(found), code))
                right.append(codes[found])
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _bucket_links(max_bits: int, small: int = 8):
    """Links within runs of equal ``bucket``; a run may cross batches but not partitions."""

    def links(bucket: np.ndarray, code: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        sizes = np.diff(np.r_[starts, len(bucket)])
        tiny = np.repeat(sizes <= small, sizes)
        left, right = [], []
        for step in range(1, small):
            same = (bucket[step:] == bucket[:-step]) & tiny[step:]
            same &= np.bitwise_count(code[step:] ^ code[:-step]) <= max_bits
            left.append(code[step:][same])
            right.append(code[:-step][same])
        for at in np.flatnonzero(sizes > small):
            a, b = linked_codes(code[starts[at] : starts[at] + sizes[at]], max_bits)
            left.append(a)
            right.append(b)
        columns = [pa.array(np.concatenate(x).view(np.int64)) for x in (left, right)]
        return pa.RecordBatch.from_arrays(columns, names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.uint64)]
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket = np.concatenate([held[0], batch["bucket"].to_numpy(zero_copy_only=False)])
            code = np.concatenate([held[1], batch["code"].to_numpy(zero_copy_only=False).view(np.uint64)])
            cut = np.searchsorted(bucket, bucket[-1])
            held = [bucket[cut:], code[cut:]]
            if cut:
                yield links(bucket[:cut], code[:cut])
        if len(held[0]):
            yield links(*held)

    return run


def close_pairs(codes: DataFrame, max_bits: int = 4, split_rows: int = 8192) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``code`` values within ``max_bits`` of another.

    The 64 bits are cut into two blocks more than the bit distance: two codes within it agree on
    at least two whole blocks.  Each pair of blocks is the root of an index over the codes that
    share these bits.  A root with more than ``split_rows`` codes is dealt out by pairs of parts,
    so that no task holds more than two parts and no pair is left out.
    """
    n = max_bits + _BLOCKS_BEYOND
    cuts = [round(64 * i / n) for i in range(n + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:], strict=False)]
    roots = [x | y for x, y in combinations(masks, 2)]
    signed = [r - (1 << 64) if r >> 63 else r for r in roots]
    keyed = codes.select(
        "code",
        F.explode(
            F.array(*(F.xxhash64(F.lit(i), F.col("code").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))
        ).alias("root"),
    )
    large = (
        keyed.groupBy("root").count().where(F.col("count") > split_rows)
        .select("root", F.ceil(F.col("count") / split_rows).alias("parts"))
    )
    part = F.pmod(F.xxhash64("code"), F.col("parts"))
    dealt = keyed.join(large, "root", "left").select(
        "code",
        F.explode(
            F.when(F.col("parts").isNull(), F.array(F.col("root"))).otherwise(
                F.transform(
                    F.sequence(F.lit(0), F.col("parts") - 1),
                    lambda other: F.xxhash64("root", F.least(part, other), F.greatest(part, other)),
                )
            )
        ).alias("bucket"),
    )
    return (
        dealt.select("bucket", "code").repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(_bucket_links(max_bits), "a long, b long")
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Each document with its fingerprint and the group of near copies that it belongs to.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest ``doc_id`` that chains of fingerprints within ``max_bits`` bits reach, the document
    itself included.  Null and blank texts have fingerprint zero and are linked like any other;
    repeated rows stay repeated; rows without ``doc_id`` are returned and may connect others, but
    name no group.
    """
    prints = materialize(documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("code")), "prints")
    codes = materialize(prints.groupBy("code").agg(F.min("doc_id").alias("first_id")), "codes")
    groups = connected_components(close_pairs(codes, max_bits)).withColumnRenamed("node", "code")
    named = (
        codes.join(groups, "code", "left")
        .withColumn("component", F.coalesce("component", "code"))
    )
    named = materialize(named, "groups")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("code", "component_id")
    return prints.join(named, "code").select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id"
    )


def first_of_groups(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each group of near copies, the one with the smallest ``doc_id``.

    All columns are kept.  Of rows that repeat a ``doc_id`` one stays; rows without ``doc_id``
    cannot be named by a group and all stay.
    """
    groups = near_duplicate_groups(documents.where("doc_id is not null"), shingle_words, max_bits)
    first = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("copies"))
    first = materialize(first, "first")
    once, more = (first.where(c).select("doc_id") for c in ("copies = 1", "copies > 1"))
    repeated = documents.join(more, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    kept = documents.join(once, "doc_id", "left_semi").unionByName(repeated)
    return kept.unionByName(documents.where("doc_id is null"))
