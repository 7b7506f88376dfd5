"""Tests for main text extraction. The pages defined here, including the malformed ones, are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import queries
from daybook.llm.main_text import extract_main_text, extract_page_text
from daybook.llm.stages import read_table
from tests.llm.support import (
    collect_ordered_by_id,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df

BLOCKS = ["A title", generate_text(80, 1), "Short.", generate_text(60, 2), "The end."]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
LINK_LIST_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{seed}">{generate_text(6, seed)}</a></li>' for seed in range(30)
    )
    + "</ul>"
)
LINK_ROW_HTML = " | ".join(
    f'<a href="/{seed}">{generate_text(2, seed)}</a>' for seed in range(9)
)
BOILERPLATE_HTML = f"<p>{generate_text(400, 3)}</p>"
HTML_FRAGMENTS = [
    *"<>/=\"' &#;9a",
    "<p>",
    "<h1>",
    "<div>",
    "</div>",
    "<a href",
    "<!--",
    "<script>",
    "<article>",
    "<form>",
]

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINK_LIST_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f'<section id="comments"><article>{BOILERPLATE_HTML}</article></section></main><aside>{BOILERPLATE_HTML}</aside><footer>c</footer>',
    "named": f'<body class="has-sidebar"><div class="cookie-notice">{BOILERPLATE_HTML}</div><div class="post">{ARTICLE_HTML}</div>'
    f'<div class="commentList">{BOILERPLATE_HTML}</div><form><p>Sign up</p><button>Go</button></form>',
    "anonymous": f"<div>{LINK_LIST_HTML}</div><div><p>We use biscuits.</p></div><div>{ARTICLE_HTML}</div><div>{LINK_LIST_HTML}</div>"
    f"<div><p>{generate_text(12, 4)}</p></div>",
    "table": f"<table><tr><td>{LINK_LIST_HTML}</td><td>{ARTICLE_HTML}</td></tr><tr><td>All rights kept.</td></tr></table>",
    "interrupted": "<article>"
    + ARTICLE_HTML.replace("</p>", '</p><div><div class="ad">Buy</div></div>')
    + "</article>",
    "interrupted without an article": "<div>"
    + ARTICLE_HTML.replace("</p>", '</p><div class="ad"><div>Buy</div></div>'),
    "paragraphs as divs": f"<div>{LINK_LIST_HTML}</div><div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div><div>Imprint</div></div>",
    "one form": f'<form id="page"><div>{LINK_LIST_HTML}</div><div>{ARTICLE_HTML}</div></form>',
    "misleading wrapper": f'<div class="layout sidebar-left"><article>{ARTICLE_HTML}</article>'
    f'<div id="sidebar">{BOILERPLATE_HTML}</div></div>',
    "teasers": f"<article>{ARTICLE_HTML}</article><div><article><h3>More</h3><p>{generate_text(9, 5)}</p></article></div>",
    "rows of links": f"{LINK_ROW_HTML}{ARTICLE_HTML}<hr>{LINK_ROW_HTML}",
    "menus in the article": f'<article class="tag-cookies">{ARTICLE_HTML.replace("<p>The", LINK_LIST_HTML + "<p>The")}{LINK_ROW_HTML}',
    "hidden": f'<script>x = "</p><p>{generate_text(300, 6)}"</script><!-- {BOILERPLATE_HTML} --><article title="a > b">{ARTICLE_HTML}'
    f'<div hidden>{BOILERPLATE_HTML}</div><p style="display: none">x</p><svg><text>y</text></svg>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        extract_page_text(
            f"<!DOCTYPE html><html><head><title>Site</title></head>{LAYOUTS[layout]}"
        ).split("\n")
        == BLOCKS
    )


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<P> a &amp;amp; b&nbsp;&lt;p&gt;\n\t<b>bo</b>ld &#233;&#x1F600; 1 < 2 <a href=x>link</a><p>next<br>line"
    assert (
        extract_page_text(page)
        == "a &amp; b <p> bold é\U0001f600 1 < 2 link\nnext\nline"
    )


def test_keeps_link_only_paragraph_inside_article_tag():
    assert extract_page_text(
        f'<article>{ARTICLE_HTML}<p><a href="/x">Source</a></p></article>'
    ).split("\n") == [*BLOCKS, "Source"]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(max_examples=500, deadline=None)
def test_handles_malformed_html(fragments):
    assert all(
        line == " ".join(line.split())
        for line in extract_page_text("".join(fragments)).split("\n")
    )


@pytest.mark.parametrize(
    "piece", ["<div>", "</b>", "<a x='", "<!--", "<", "<script ", "&#" + "9" * 5000]
)
def test_parses_pathological_html_in_linear_time(piece):
    extract_page_text(piece * (500_000 // len(piece)))


def test_handles_edge_case_rows(spark):
    long_page = "<article>" + "".join(
        f"<p>{generate_text(50, seed)}" for seed in range(5000)
    )
    sources = [
        None,
        "",
        LINK_LIST_HTML,
        "bare text",
        "<article><p>Hi</p></article>",
        long_page,
        long_page,
    ]
    pages = create_df(
        spark,
        "page_id bigint, html string, text int",
        [(*row, 7) for row in enumerate(sources)],
    )
    result = extract_main_text(with_clashing_columns(pages))
    long_text = "\n".join(generate_text(50, seed) for seed in range(5000))
    assert collect_ordered_by_id(result, "text", "page_id") == [
        "",
        "",
        "",
        "bare text",
        "Hi",
        long_text,
        long_text,
    ]
    assert preserves_clashing_columns(result)


def test_query_extracts_article_from_each_sample_page(spark, sample_folder):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = collect_ordered_by_id(
        read_table(spark, sample_folder, "pages"), "html", "page_id"
    )
    assert collect_ordered_by_id(
        queries.main_text(spark, sample_folder), "text", "page_id"
    ) == [extract_article(page) for page in pages]
