"""Main text of web pages, with the template of each host left out."""

from __future__ import annotations

import re
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundingspark.llm.common import broadcast_if_small
from fundingspark.llm.url_filter import host_of
from fundingspark.session import materialize

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|template|iframe|svg|xmp)\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>"
    r".*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/!?a-z][^>]*+(?:>|\Z)"
    r"|(?P<text>[^<]++|<)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_NAME_WORD = re.compile(r"[a-z]+")
_NOT_SHOWN = re.compile(r"display\s*:\s*none")

#: Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; any other element begins a new block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr img".split()
)
#: Elements that end an open paragraph or item of the same kind.
_ENDS_OPEN = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
              "th": ("td", "th"), "option": ("option",)}
#: Elements whose text is never part of an article.
_CHROME_TAGS = frozenset("nav footer aside button select menu dialog head object canvas audio video".split())
#: What may stand in a head; any other element ends one that was not closed.
_HEAD_TAGS = frozenset("head title base link meta style script noscript template".split())
#: Elements that lay out a page.  A form around one holds the page and does not only ask for input.
_LAYOUT_TAGS = frozenset("article main nav header footer aside".split())
#: In place of a position: all forms are read, except for their controls.
_FORMS = -2
#: Whole names in a class, id or role that mark everything but the article.
_CHROME_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted "
    "promotion related reply replies share sharing sidebar social sponsor sponsored subscribe subscription toolbar "
    "widget complementary contentinfo search "
    "side-bar ad-banner cookie-banner cookie-notice cookie-consent main-nav site-nav main-navigation site-navigation "
    "nav-menu main-menu site-footer page-footer related-posts related-articles share-buttons social-share "
    "comments-area comment-list post-comments newsletter-signup search-form".split()
)
#: Elements that hold the whole page or its article, whatever their names.
_WHOLE = frozenset("html body main article".split())
_MAIN_NAMES = frozenset("main main-content".split())
#: How an element is left out: for its names only, or for its tag or because it is hidden.
_BY_NAME, _BY_TAG = 1, 2
#: Elements that hold running text; a shared one in an article is a shared sentence, not a template.
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre td th dd dt figcaption caption article main".split())


class Block:
    """Text between two block boundaries and where it stands in the page."""

    __slots__ = ("path", "pieces", "chrome", "article", "prose")

    def __init__(self, path: str, chrome: int, article: bool, prose: bool):
        self.path, self.chrome, self.article, self.prose = path, chrome, article, prose
        self.pieces: list[str] = []

    @property
    def text(self) -> str:
        return " ".join("".join(self.pieces).split())


def blocks(html: str | None, holders: frozenset[int] = frozenset()) -> list[Block]:
    """The blocks of a page in order.

    An element's place is its path of labels: tag names with their class, id and role words.
    Missing end tags, stray end tags and cut-off pages are read as browsers do.  Names never leave
    out the elements around the main element or the first article: when one begins inside elements
    left out by name, the page is read again with the positions of these as ``holders``.
    Forms are left out too, unless one of them holds the page.
    """
    stack = [("", "", 0, False, False, -1)]  # tag, path, chrome, article, inline, position if left out by name
    found = [Block("", 0, False, False)]
    landmarks = set()

    def begin() -> None:
        if found[-1].pieces:
            _, path, chrome, article, *_ = stack[-1]
            tag = next(s[0] for s in reversed(stack) if not s[4])
            found.append(Block(path, chrome, article, tag in _PROSE))
        else:
            _, found[-1].path, found[-1].chrome, found[-1].article, *_ = stack[-1]
            found[-1].prose = next(s[0] for s in reversed(stack) if not s[4]) in _PROSE

    def close(at: int) -> None:
        odd = any(not s[4] or s[2] != stack[at - 1][2] for s in stack[at:])
        del stack[at:]
        if odd:
            begin()

    for token in _TOKEN.finditer(html or ""):
        if text := token["text"]:
            found[-1].pieces.append(unescape(text) if "&" in text else text)
            continue
        if not (tag := token["tag"]):
            continue
        tag = tag.lower()
        inline = tag in _INLINE
        if token["close"]:
            for at in range(len(stack) - 1, 0, -1):
                if stack[at][0] == tag:
                    close(at)
                    break
                if inline and not stack[at][4]:
                    break
            continue
        if tag in _VOID:
            if tag in ("br", "hr"):
                found[-1].pieces.append(" ")
            continue
        if tag not in _HEAD_TAGS and (heads := [at for at, s in enumerate(stack[:3]) if s[0] == "head"]):
            close(heads[0])
        if tag in _LAYOUT_TAGS and _FORMS not in holders and any(s[0] == "form" for s in stack):
            return blocks(html, holders | {_FORMS})
        if not inline:
            ends = _ENDS_OPEN.get(tag, ()) + ("p",)
            for at in range(len(stack) - 1, 0, -1):
                if stack[at][0] in ends:
                    close(at)
                    if tag not in ("tr",):
                        break
                elif not stack[at][4]:
                    break
        _, path, chrome, article, *_ = stack[-1]
        attributes = token["attributes"]
        names, whole, named, hidden = [], set(), -1, False
        if attributes and not attributes.isspace():
            for name, *values in _ATTRIBUTE.findall(attributes.lower()):
                value = "".join(values)
                if name in ("class", "id", "role"):
                    names += _NAME_WORD.findall(value)
                    whole.update(word.rstrip("-0123456789") for word in value.replace("_", "-").split())
                elif name == "hidden" or (name, value) == ("aria-hidden", "true"):
                    hidden = True
                elif name == "style" and _NOT_SHOWN.search(value):
                    hidden = True
            if tag not in _WHOLE and token.start() not in holders and not _CHROME_NAMES.isdisjoint(whole):
                chrome, named = chrome or _BY_NAME, token.start()
        if tag == "form" and _FORMS not in holders:
            chrome = chrome or _BY_NAME
        if hidden or tag in _CHROME_TAGS or tag == "header" and not article:
            chrome = _BY_TAG
        landmark = tag in ("article", "main") or not inline and not _MAIN_NAMES.isdisjoint(whole)
        if landmark and chrome != _BY_TAG:
            kind = "article" if tag == "article" else "main"
            if chrome and (not landmarks or kind == "main" and kind not in landmarks):
                return blocks(html, holders | {s[5] for s in stack} | {named})
            landmarks.add(kind)
        if not inline:
            path = f"{path}/{'.'.join([tag, *names])}"
        before = stack[-1][2]
        stack.append((tag, path, chrome, article or landmark and not chrome, inline, named))
        if not inline or chrome != before:
            begin()
    return [b for b in found if b.pieces and b.text]


def slots(html: str | None) -> dict[str, int]:
    """A checksum of the text in each place of a page; the empty place stands for the whole page."""
    texts: dict[str, list[str]] = {}
    for block in blocks(html):
        texts.setdefault(block.path, []).append(block.text)
        texts.setdefault("", []).append(block.text)
    return {path: crc32("\n".join(parts).encode("utf-8", "replace")) for path, parts in texts.items()}


def main_text(html: str | None, template: frozenset[str] = frozenset()) -> str:
    """The text outside menus, forms and the like, and outside the places of the template.

    A page has its text in its article or main elements only, unless more running text stands
    outside them, as on a page that begins with a short card.  A template place inside an article
    counts only if it is not running text.
    """
    shown = [b for b in blocks(html) if not b.chrome and (b.path not in template or b.article and b.prose)]
    size = lambda article: sum(len(b.text) for b in shown if b.prose and b.article == article)
    if any(b.article for b in shown) and size(False) <= size(True):
        shown = [b for b in shown if b.article]
    return " ".join(b.text for b in shown)


@F.arrow_udf(T.MapType(T.StringType(), T.LongType()))
def _slots(html: pa.Array) -> pa.Array:
    return pa.array([list(slots(h.as_py()).items()) for h in html], pa.map_(pa.string(), pa.int64()))


@F.arrow_udf(T.StringType())
def _main_text(html: pa.Array, template: pa.Array) -> pa.Array:
    pairs = zip(html, template, strict=True)
    return pa.array([main_text(h.as_py(), frozenset(t.as_py() or ())) for h, t in pairs], pa.string())


def host_templates(pages: DataFrame, min_pages: int = 8) -> DataFrame:
    """The places of each host's pages that always hold the same text: ``host``, ``template``.

    Siblings with one label fold into one repeated slot, so labels are unique among the children
    of a node, and the simple tree matching of two pages pairs exactly the nodes with equal label
    paths.  Aligning all pages of a host is then one aggregate by host and path that starts before
    the shuffle.  A place is part of the template if at least ``min_pages`` different pages have it,
    all with the same text; copies of a page under several addresses count once.
    """
    seen = (
        pages.select(host_of(F.col("url")).alias("host"), _slots("html").alias("slots"))
        .select("host", F.col("slots")[""].alias("page"), F.explode("slots").alias("path", "checksum"))
        .groupBy("host", "path")
        .agg(
            F.approx_count_distinct("page").alias("pages"),
            F.min("checksum").alias("least"),
            F.max("checksum").alias("most"),
        )
    )
    constant = (F.col("pages") >= min_pages) & (F.col("least") == F.col("most"))
    return (
        seen.where((F.col("path") == "") | constant)
        .groupBy("host")
        .agg(
            F.collect_list(F.when(F.col("path") != "", F.col("path"))).alias("template"),
            F.max(F.when(F.col("path") == "", F.col("least") != F.col("most"))).alias("differ"),
        )
        .where(F.col("differ") & (F.size("template") > 0) & (F.col("host") != ""))
        .select("host", "template")
    )


def extract_main_text(pages: DataFrame, min_pages: int = 8) -> DataFrame:
    """The article text of each page: ``page_id``, ``url``, ``text``, ``n_chars``.

    Character references are decoded, white space within a block becomes one space, and blocks are
    joined by one space in page order.  Null, empty and textless pages have an empty text; a null
    address belongs to no host, so that page has no template.
    """
    templates = host_templates(pages, min_pages).select(F.col("host").alias("of_host"), "template")
    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("of_host"))
    return (
        rows.join(_sized(templates), "of_host", "left")
        .select("page_id", "url", _main_text("html", "template").alias("text"))
        .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
    )


def _sized(templates: DataFrame) -> DataFrame:
    templates = materialize(templates, "templates")
    widest = templates.agg(F.max(F.length(F.concat_ws("/", "template")))).first()[0] or 0
    return broadcast_if_small(templates, 100 + 2 * widest)
