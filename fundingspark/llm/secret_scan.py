"""Credentials in texts: known forms, and strings too random to be words."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order that breaks ties between spans with one start.
KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = (
    r"((?i:password|passwd|secret|token|api_?key))"
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = "AKIA[A-Z0-9]{16,}"
_HEX = "[0-9a-f]{24,}"
_CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"

#: Strings that look random but are not secret: numbers, plain words and paths of words, UUIDs,
#: times, and documented placeholders.  Possessive groups keep the matcher's stack flat, however many
#: words a path has.
_WORD_END = "(?![A-Za-z0-9])"
ALLOWED = (
    r"^[0-9_=+/-]+$"
    rf"|^(?:[A-Z]?[a-z]*+|[A-Z]++){_WORD_END}"
    rf"(?:[/_=+-]++(?:[A-Z]?[a-z]*+|[A-Z]++|[0-9]{{1,4}}+){_WORD_END})*+$"
    r"|^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
    r"|(?i:example|placeholder|dummy|changeme|xxxx)"
)
WINDOW = 20
#: Bits per character from which a window counts as random, for strings of hexadecimal digits in
#: either case and for all others.
HEX_BITS, TEXT_BITS = 3.0, 3.6

#: Long lists of matches, strings and texts are worked on in blocks of this many matches or
#: characters, because each step on a list or string costs as much as what lies before it.
_MATCHES, _STRING, _TEXT = 256, 200, 50_000


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def _blocks(text: Column, length: int) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{length}}}"), F.lit(0))


def _places(text: Column, pattern: str, matches: Column) -> Column:
    """Start, end and text of each match, in characters: the gaps between matches give the starts."""
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(matches))
    steps = F.zip_with(gaps, matches, lambda gap, found: F.struct(F.length(gap).alias("gap"), found.alias("found")))
    after = lambda at, x: at + x.gap + F.length(x.found)
    place = lambda at, x: F.struct((at + x.gap).alias("start"), after(at, x).alias("end"), x.found.alias("found"))

    def in_block(steps: Column, start: Column) -> Column:
        empty = F.array().cast("array<struct<start: int, end: int, found: string>>")
        add = lambda state, x: F.struct(
            after(state.at, x).alias("at"), F.concat(state.places, F.array(place(state.at, x))).alias("places")
        )
        return F.aggregate(steps, F.struct(start.alias("at"), empty.alias("places")), add, lambda state: state.places)

    def in_blocks(blocks: Column) -> Column:
        lengths = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), after))
        add = lambda starts, n: F.concat(starts, F.array(F.element_at(starts, -1) + n))
        starts = F.aggregate(lengths, F.array(F.lit(0)), add)
        return F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), in_block)

    numbers = F.sequence(F.lit(0), F.floor((F.size(matches) - 1) / _MATCHES).cast("int"))
    blocks = _let(steps, lambda all_: F.transform(numbers, lambda i: F.slice(all_, i * _MATCHES + 1, _MATCHES)))
    places = _let(blocks, in_blocks)
    return F.when(F.size(matches) > 0, F.flatten(places)).otherwise(F.array())


def _count(window: Column, char: Column) -> Column:
    return F.length(window) - F.length(F.replace(window, char, F.lit("")))


def random_part(string: Column, bits: Column, window: int = WINDOW) -> Column:
    """From the first to the last window of a string with at least so many bits per character.

    A struct of ``first`` and ``last``, exclusive, counted from 0; both are null if no window reaches
    the limit.  With c(x) the count of character x, the Shannon entropy of a window of w characters
    is log2(w) - sum(c(x) log2 c(x)) / w.  Moving on by one character changes two of the counts, so
    the sum is carried along and only these two terms are renewed.
    """
    terms = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)))
    gained = lambda count: F.get(terms, count + 1) - F.get(terms, count)

    def part_of(piece: Column, offset: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            kept = F.substring(piece, F.greatest(i - window + 1, F.lit(1)), F.least(i - 1, F.lit(window - 1)))
            entering = lambda kept: gained(_count(kept, F.substring(piece, i, F.lit(1))))
            leaving = lambda kept: gained(_count(kept, F.substring(piece, i - window, F.lit(1))))
            total = _let(kept, lambda kept: state.total + entering(kept) - F.when(i > window, leaving(kept)).otherwise(0.0))
            return _let(total, lambda total: moved(state, i, total))

        def moved(state: Column, i: Column, total: Column) -> Column:
            random = (i >= window) & (math.log2(window) - total / window >= bits)
            return F.struct(
                total.alias("total"),
                F.when(random, F.coalesce(state.first, offset + i - window)).otherwise(state.first).alias("first"),
                F.when(random, offset + i).otherwise(state["last"]).alias("last"),
            )

        none = F.lit(None).cast("int")
        start = F.struct(F.lit(0.0).alias("total"), none.alias("first"), none.alias("last"))
        return F.aggregate(F.sequence(F.lit(1), F.length(piece)), start, step)

    def overlapping(pieces: Column) -> Column:
        """The part within each piece, which begins with the end of the piece before it."""
        before = lambda i: F.when(i > 0, F.right(F.get(pieces, i - 1), F.lit(window - 1))).otherwise("")
        return F.transform(
            pieces,
            lambda piece, i: _let(
                F.concat(before(i), piece),
                lambda joined: part_of(joined, i * _STRING - F.when(i > 0, window - 1).otherwise(0)),
            ),
        )

    return _let(
        _let(_blocks(string, _STRING), overlapping),
        lambda parts: F.struct(
            F.array_min(F.transform(parts, lambda part: part.first)).alias("first"),
            F.array_max(F.transform(parts, lambda part: part["last"])).alias("last"),
        ),
    )


def _entropy_places(candidates: Column) -> Column:
    checked = F.filter(candidates, lambda c: ~c.found.rlike(ALLOWED))
    bits = lambda c: F.when(c.found.rlike("^[0-9a-fA-F]+$"), HEX_BITS).otherwise(TEXT_BITS)
    parts = F.transform(
        checked,
        lambda c: _let(
            _let(bits(c), lambda limit: random_part(c.found, limit)),
            lambda r: F.struct((c.start + r.first).alias("start"), (c.start + r["last"]).alias("end")),
        ),
    )
    return F.filter(parts, lambda p: p.start.isNotNull())


def with_secrets(documents: DataFrame, column: str = "_secrets") -> DataFrame:
    """Add the secrets of each whole ``text``, as sorted structs of start, rank, end and kind.

    ``assign`` is a name such as *password* with a value of six or more characters, ``access`` an
    access key id, ``hex`` a run of 24 or more hexadecimal digits; matches of one kind do not
    overlap.  ``entropy`` is the random part of any string of 20 or more characters that no allowed
    form covers.  Positions count characters, with the end exclusive; null and empty texts have
    none.  Any other column stays as it is.
    """
    text = F.coalesce("text", F.lit(""))
    found = documents.withColumn(
        column,
        F.struct(
            F.regexp_extract_all(text, F.lit(_ASSIGN), F.lit(0)).alias("assign"),
            F.regexp_extract_all(text, F.lit(_ASSIGN), F.lit(2)).alias("value"),
            F.regexp_extract_all(text, F.lit(_ACCESS), F.lit(0)).alias("access"),
            F.regexp_extract_all(text, F.lit(_HEX), F.lit(0)).alias("hex"),
            F.regexp_extract_all(text, F.lit(_CANDIDATE), F.lit(0)).alias("entropy"),
        ),
    )
    matches = F.col(column)
    assigned = _places(text, _ASSIGN, matches.assign)
    places = {
        "assign": F.filter(assigned, lambda p, i: F.length(F.get(matches.value, i)) >= 6),
        "access": _places(text, _ACCESS, matches.access),
        "hex": _places(text, _HEX, matches.hex),
        "entropy": _entropy_places(_places(text, _CANDIDATE, matches.entropy)),
    }
    spans = [_of_kind(places[kind], rank, kind) for rank, kind in enumerate(KINDS)]
    return found.withColumn(column, F.array_sort(F.concat(*spans)))


def _of_kind(places: Column, rank: int, kind: str) -> Column:
    named = lambda p: (p.start.alias("start"), F.lit(rank).alias("rank"), p.end.alias("end"), F.lit(kind).alias("kind"))
    return F.transform(places, lambda p: F.struct(*named(p)))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_report(documents: DataFrame) -> DataFrame:
    """The secrets of each document: counts by kind, and all spans.

    Returns ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``; ``base_sha256``, the digest of
    the spans of these three kinds; and ``spans``, all as ``kind:start:end`` joined by commas.
    Documents without secrets have an empty list and its digest.
    """
    spans = F.col("_secrets")
    count = lambda kind: F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")
    return with_secrets(documents.select("doc_id", "text")).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(_joined(F.filter(spans, lambda s: s.kind != "entropy")), 256).alias("base_sha256"),
        _joined(spans).alias("spans"),
    )


def mask_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with each secret in ``text`` replaced; overlapping ones have one mask.

    Texts without secrets and all columns but ``text`` stay as they are.
    """
    column = "_secrets"
    while column in documents.columns:
        column += "_"
    text, spans = F.col("text"), F.col(column)
    return (
        with_secrets(documents, column)
        .withColumn("text", F.when(F.size(spans) > 0, _masked(text, spans, mask)).otherwise(text))
        .drop(column)
    )


def _masked(text: Column, spans: Column, mask: str) -> Column:
    """The text block by block, with a mask in the block where a run of overlapping spans begins.

    Characters that a span covers go.  Within a block, ``at`` is how far it is done; spans are in
    order of their starts, and touching ones stay apart.
    """

    def in_block(block: Column, i: Column) -> Column:
        begin, length = i * _TEXT, F.length(block)
        own = F.filter(spans, lambda s: (s.end > begin) & (s.start < begin + length))
        until = lambda s: F.least(s.end - begin, length)

        def step(state: Column, s: Column) -> Column:
            begins = (s.start >= begin) & (s.start - begin >= state.at)
            gap = F.substring(block, state.at + 1, s.start - begin - state.at)
            return F.struct(
                F.greatest(state.at, until(s)).alias("at"),
                F.when(begins, F.concat(state.done, gap, F.lit(mask))).otherwise(state.done).alias("done"),
            )

        return F.aggregate(
            own,
            F.struct(F.lit(0).alias("at"), F.lit("").alias("done")),
            step,
            lambda state: F.concat(state.done, F.substring(block, state.at + 1, length)),
        )

    return F.array_join(F.transform(_blocks(text, _TEXT), in_block), "")
