"""Articles on pages of many builds.  All pages are made up for the tests."""

import pytest

from fundingspark.llm.html_extraction import extract_main_text, main_text

SCHEMA = "page_id long, url string, html string, text string, of_host int"
ARTICLE = "<article><h1>Head</h1><p>The text.</p></article>"
CARD = "<article><p>A card</p></article><div><p>The real text is longer.</p></div>"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<html><head><title>t</title><meta charset=utf-8><body><p>No end of head", "No end of head"),
        ("<head><link rel=x><div><p>Nor a body</div>", "Nor a body"),
        (f"<body><form action=/>{ARTICLE}<button>Go</button></form>", "Head The text."),
        ("<body><form><nav>Menu</nav><p>A page in a form.</p><select><option>1</select></form>", "A page in a form."),
        ("<body><p>Text</p><form><p>Your address</p><input></form>", "Text"),
        ("<article title='The hidden gem'><p>Shown</p></article>", "Shown"),
        ("<article><div class='content hidden md:block'><p>Shown</p></div></article>", "Shown"),
        ("<article><p>Shown</p><p hidden>No</p><p style='display: none'>No</p><p aria-hidden=true>No</p>", "Shown"),
        ("<article title='class=ad'><p>Shown</p></article>", "Shown"),
        (CARD, "A card The real text is longer."),
    ],
)
def test_articles_are_found(page, text):
    assert main_text(page) == text


def test_copies_of_a_page_make_no_template(spark):
    rows = [(i, f"https://one.example/{i}", "<div><p>One article.</p></div>", None, 1) for i in range(8)]
    rows += [(8, "https://one.example/other", "<div><p>Another.</p><p>More.</p></div>", None, 1)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: "One article." for i in range(8)} | {8: "Another. More."}


def test_only_the_template_tells_a_motto_from_text(spark):
    page = "<div class=top>Our motto</div><div class=text>Story {}</div>"
    rows = [(i, f"https://two.example/{i}", page.format(i), None, 1) for i in range(12)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: f"Story {i}" for i in range(12)}
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0
