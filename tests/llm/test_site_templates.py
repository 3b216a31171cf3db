"""Tests that main-text extraction recovers known articles from the pages of synthetic sites."""

import html
import re

import pytest

from tests.llm.support import (
    generate_text,
    read_recorded_table,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df
from tierlake.llm import queries
from tierlake.llm.html_tree import parse_html
from tierlake.llm.main_text import Page
from tierlake.llm.site_templates import extract_main_text

NOTICE = "We moved to a new office."


def make_non_semantic_page(page_id, article):
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    return (
        "<div class=c1><h1>Daily Site</h1><span>Home</span></div>"
        f"<div id=x{page_id}>Offer {page_id % 3}</div>"
        f"<div class=c2><div>{article}</div><p>{NOTICE}</p></div><div>Imprint &amp; terms</div>"
    )


def extract_page_texts(spark, rows):
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )
    return extract_main_text(pages_df).select("page_id", "text")


def test_learns_template_per_host(spark):
    rows = [
        (n, f"https://A.example:{n}/p", make_non_semantic_page(n, generate_text(n, 40)))
        for n in range(12)
    ]
    other_host_row = (20, "http://b.example/", f"<p>{NOTICE}</p>")
    assert_rows(
        extract_page_texts(spark, [*rows, other_host_row]),
        [*((n, generate_text(n, 40)) for n in range(12)), (20, NOTICE)],
    )


@pytest.mark.parametrize("boxes", [1, 50])
def test_removes_boilerplate_from_small_sections_of_large_site(spark, boxes):
    def make_page(seed, section):
        boilerplate = "".join(
            f"<div>Box {box} of section {section}</div>" for box in range(boxes)
        )
        return f"<article><p>{generate_text(seed, 40)}<p>Desk {section}{boilerplate}<p>{NOTICE}</article>"

    rows = [(n, f"//a.example/{n}", make_page(n, n % 12)) for n in range(300)]
    expected = [(n, f"{generate_text(n, 40)} Desk {n % 12}") for n in range(300)]
    rows += [(None, "//a.example", make_page(n, n)) for n in (0, 0, 1)] + [
        (300, "//a.example", None)
    ]
    expected += [(None, f"{generate_text(n, 40)} Desk {n}") for n in (0, 0, 1)] + [
        (300, "")
    ]
    rows += [
        (301, "//b.example", f"<p>{generate_text(0, 40)}<div>Box 0 of section 0</div>")
    ]
    expected += [(301, f"{generate_text(0, 40)} Box 0 of section 0")]
    assert_rows(extract_page_texts(spark, rows), expected)


def test_preserves_duplicate_articles_and_shared_paragraph(spark):
    texts = [[generate_text(0, 30)]] * 40 + [
        [generate_text(n, 30), *["A saying."] * (n % 2)] for n in range(1, 9)
    ]
    rows = [
        (
            n,
            "//a.example",
            f"<div>Menu</div><article><p>{'<p>'.join(blocks)}</article><!-- {n} -->",
        )
        for n, blocks in enumerate(texts)
    ]
    assert_rows(extract_page_texts(spark, rows), enumerate(map(" ".join, texts)))


def test_handles_edge_cases_and_long_or_deeply_nested_pages(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "no address", "a"),
        *[(3, "http://a.example", "<p>b")] * 2,
    ]
    rows += [
        (4, "http://a.example", f"<p>{long_text}</p>"),
        (5, None, "<div><b>" * 20_000 + "deep"),
    ]
    expected = [
        (1, ""),
        (2, ""),
        (None, "a"),
        (3, "b"),
        (3, "b"),
        (4, long_text),
        (5, "deep"),
    ]
    assert_rows(extract_page_texts(spark, rows), expected)
    assert_rows(extract_page_texts(spark, []), [])


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<title>T</title><P>a&amp;b &#233;&lt;i&gt;\n\t c<B>d</b>e<br>1 < 2",
            "a&b é<i> cde 1 < 2",
        ),
        (
            '<script>x="</p>"</script><a title="a>b">l</a><!-- <p>no</p> --> t<style>p{}',
            "l t",
        ),
        (
            "<head><meta charset=x><body><header>Site</header><p>a<p>b<footer>c</footer>",
            "a b",
        ),
        (
            "<article><header><h1>T</h1></header><p>a</p><div class=adBanner>b</div></article>c",
            "T a",
        ),
        (
            "<form><div class='has-sidebar'><article><h1>T</h1>a</article><p>b</div></form>",
            "T a",
        ),
        (
            "<main><p>a</p><section><h3>3 Comments</h3><p>b</section><form>c</form></main>",
            "a",
        ),
        (
            "<article><h1>T</h1>a</article><div id=comments><article>long reply</article></div>",
            "T a",
        ),
        (
            "<ul><li><a>x</a><li><a>y</a></ul><p>a <a>link</a></p><p hidden>b</p>",
            "a link",
        ),
        ("<div><h1>T</h1><p>the article</p></div><div>a box</div>", "T the article"),
        (
            "<div class=with-sidebar><article><h2>T</h2>text</article><div>b</div></div>",
            "T text",
        ),
        (
            "<table><tr><td><a>one</a> <a>two</a> <a>six</a><td>text <a>link</a>",
            "text link",
        ),
        pytest.param(f"&#{'9' * 5000};", "\ufffd", id="endless reference"),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></div></p><ol><li>d<li>e</ol>",
            "a b c d e",
        ),
    ],
)
def test_extracts_article_from_single_page(markup, text):
    assert Page(parse_html(markup)).article() == text


def test_query_extracts_articles_from_recorded_pages(spark, medium_dir):
    expected = []
    for page_id, url, markup in read_recorded_table(
        medium_dir, "pages", "page_id", "url", "html"
    ):
        article = re.sub(
            "<[^>]*>", " ", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = " ".join(html.unescape(article).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.html_main_text(spark, medium_dir), expected)
