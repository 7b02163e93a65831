"""Extraction of the main text from pages whose markup no training page has. All pages are made up for the test."""

from __future__ import annotations

import time

import pytest

from peerlens.llm import main_text

TEXT = [
    "The ferry to the northern islands ran again on Monday, two weeks after the storm.",
    "Its captain said that the new pier had held, though waves of nine metres broke over it.",
    "Shops on the islands had run short of bread, milk and fuel by the end of last week.",
    "A second ship will join the line in spring.",
    "It will carry cars too.",
]


def main_blocks(html: str) -> list[str]:
    model = main_text.default_model()
    blocks = main_text.blocks_of(html, model.weights)
    return [b.text for b, main in zip(blocks, model.decode(blocks)) if main]


def page(article: str, element: str = "article", after: str = "") -> str:
    top = "<header><a href='/'>Island News</a></header><nav><ul><li><a href='/a'>Sea</a></li><li><a href='/b'>Land</a></li></ul></nav>"
    return f"<html><body>{top}<{element}><h1>Ferry is back</h1>{article}</{element}>{after}<footer>© Island News. All rights reserved.</footer></body></html>"


def paragraphs(texts: list[str]) -> str:
    return "".join(f"<p>{t}</p>" for t in texts)


@pytest.mark.parametrize("element", ["article", "div"])
@pytest.mark.parametrize("name", ["ad", "adsbygoogle", "newsletter", "newsletter-signup", "cookie-banner", "sidebar", "related-posts"])
def test_a_box_inside_the_article_goes_and_the_text_after_it_stays(name, element):
    for before in range(1, 5):
        box = f"<div class='{name}'>Order our calendar now and save a third of the price.</div>"
        html = page(paragraphs(TEXT[:before]) + box + paragraphs(TEXT[before:]), element)
        assert main_blocks(html) == ["Ferry is back", *TEXT]


def test_reader_comments_and_menus_of_plain_words_go():
    comments = "<div id='disqus_thread'><p>I was on that ferry and it was a rough ride, I can tell you.</p></div>"
    assert main_blocks(page(paragraphs(TEXT), after=comments)) == ["Ferry is back", *TEXT]
    assert main_blocks(f"<body><nav>Start</nav><article>{paragraphs(TEXT)}</article></body>") == TEXT


def test_deep_nesting_loses_nothing():
    assert main_blocks("<nav>" + "<div>" * 500 + "</nav><article>" + paragraphs(TEXT) + "</article>") == TEXT
    wrappers = "".join(f"<div class='{chr(97 + i % 26)}{chr(97 + i // 26)}x'>" for i in range(600))
    assert main_blocks(wrappers + "<article>" + paragraphs(TEXT)) == TEXT


@pytest.mark.parametrize("broken", ["<a ", "<!--", "<div>", "<div class='a b'>x", "</", "<", "<td></div>", "<a b=\"", "<p =", "<script></scriptx", "&"])
def test_broken_pages_take_time_in_proportion_to_their_length(broken):
    def seconds(length: int) -> float:
        html = broken * (length // len(broken))
        began = time.process_time()
        main_text.blocks_of(html, {})
        return time.process_time() - began

    assert seconds(1_000_000) < 8 * seconds(250_000) + 0.5


def test_tags_are_read_as_browsers_do():
    html = """<p title="a > b" data-x='<p>'>1 < 2 &amp; 3<br/>x</P><p don't>four<!-- <p>no</p> -->teen<script>"</p>"</script></p><?x <p>?><p>6<p>7 <a href=x>eight"""
    assert [b.text for b in main_text.blocks_of(html)] == ["1 < 2 & 3 x", "fourteen", "?>", "6", "7 eight"]
    table = "<table><tr><td>a</div>b</td><td><div>c</td></tr></table>d"
    assert [(b.text, "in:td" in b.features) for b in main_text.blocks_of(table)] == [("a", True), ("b", True), ("c", True), ("d", False)]


def test_odd_tables(spark):
    schema = "page_id long, url string, html string, text string"
    long = "".join(f"<p>Paragraph {i} tells one more thing about the ferry, its captain and the sea.</p>" for i in range(20_000))
    rows = [(1, None, None, "x"), (1, "u", "", "x"), (2, "u", f"<article>{long}</article>", "x"), (None, "u", "<", "x")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, schema))
    assert sorted(r.text.count("\n") for r in found.collect()) == [0, 0, 0, 19_999]
    assert main_text.extract_main_text(spark.createDataFrame([], schema)).count() == 0
