"""Tests for main text extraction. All pages, including the malformed ones, are synthetic."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farebox.frames import create_small_dataframe
from farebox.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    extract_page_text,
    train_block_classifier,
)
from farebox.llm.min_cut import solve_min_cut

PAGES_SCHEMA = "page_id long, url string, html string"
LONG_SENTENCE = "The ferry left the harbour at dawn and nobody on board knew where it was bound that day."
MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
)

SEMANTIC_HTML = f"""<!DOCTYPE html><html><head><title>Ferry &amp; fog</title>
<style>p {{ margin: 0 }}</style><script>var end = "</p><p>code";</script></head>
<body class="has-sidebar">
<header><h1>The Daily Site</h1></header><nav><ul>{MENU_HTML}</ul></nav>
<div class="cookie-notice"><p>{LONG_SENTENCE}</p></div><!-- <p>gone</p> -->
<form id="page"><main><article class="post comments-open"><header><h1>Ferry &amp; fog</h1></header>
<p><b>{LONG_SENTENCE}<br>Second&#32;line<p title="a > b">Yes.<p hidden>Unseen</p>
<div class="ad"><p>{LONG_SENTENCE}</p></div><ul><li>un<i>bro</i>ken<li>1 < 2\t&lt;p&gt;</ul>
<p>Read <a href="/more">the log</a> too.<button>Like</button></p>
<footer>Filed under boats</footer><section id="comments"><p>{LONG_SENTENCE * 9}</p></section></article>
<aside><p>{LONG_SENTENCE}</p></aside></main></form><form><label>Your name</label></form>
<footer>&copy; The Daily Site"""
SEMANTIC_EXPECTED_TEXT = [
    *(
        "Ferry & fog",
        f"{LONG_SENTENCE} Second line",
        "Yes.",
        "unbroken",
        "1 < 2 <p>",
        "Read the log too.",
    ),
]

NON_SEMANTIC_HTML = f"""<title>Fog</title><div><ul>{MENU_HTML}</ul></div><div><div>Buy now</div></div>
<div><h2>Fog</h2><p>{LONG_SENTENCE}</p><div>Part two</div><p>{LONG_SENTENCE}</p><p>End.</p></div>
<div><div>© 2025 The Daily Site. All rights reserved.</div></div>"""
NON_SEMANTIC_EXPECTED_TEXT = ["Fog", LONG_SENTENCE, "Part two", LONG_SENTENCE, "End."]


@settings(deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_matches_brute_force(node_scores, edges):
    def cost(labels):
        cut_cost = sum(capacity for a, b, capacity in edges if labels[a] != labels[b])
        return cut_cost - sum(
            score for score, label in zip(node_scores, labels, strict=True) if label
        ), sum(labels)

    assert solve_min_cut(node_scores, edges) == list(
        min(product((0, 1), repeat=7), key=cost)
    )


@pytest.fixture(scope="module", params=["prior", "trained"])
def weights(request, spark, sample_dir):
    if request.param == "prior":
        return PRIOR_WEIGHTS
    trained_weights = train_block_classifier(
        spark.read.parquet(f"{sample_dir}/pages.parquet")
    )
    assert abs(trained_weights - PRIOR_WEIGHTS).max() > 0.01
    return trained_weights


def test_extracts_only_article_text(weights):
    assert (
        extract_page_text(SEMANTIC_HTML, weights).split("\n\n")
        == SEMANTIC_EXPECTED_TEXT
    )
    assert (
        extract_page_text(NON_SEMANTIC_HTML, weights).split("\n\n")
        == NON_SEMANTIC_EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<div id=header>{menu}</div><div>{story}</div><div class=side><p>{junk}</div>",
        "<table><tr><td>{menu}<td>{story}<td>{junk}<tr><td>&copy; Site</table>",
        "<main>{story}<section><h2>3 Comments</h2><p>{junk}</section></main>",
        "<div>{story}</div><div><article><h3><a href=x>Other</a></h3><p>Teaser.</article></div>",
        "<article>{story}</article><article><p>{junk}</article><article><p>{junk}</article>",
        "<div role=main>{story}</div><div><p>{junk}<p>{junk}</div>",
        "<div class='layout with-sidebar'><div>{story}</div><div class=sidebar>{junk}</div></div>",
        "<form>{menu}<div>{story}</div></form>",
        "<article>{story}<h2>Comments (2)</h2><p>{junk}<h3>Kim</h3><p>{junk}</article>",
        "<article>{story}<div><span>Advertisement</span><p>{junk}</div></article>",
        "<main>{story}<div aria-label=Advertisement>{junk}</div><ol class=commentlist><li>{junk}",
        "<div itemprop=articleBody>{story}</div><div><p>{junk}<p>{junk}<p>{junk}<p>{junk}</div>",
        "<article>{menu}{story}{menu}</article>",
        "<article>{story}<div><a href=a>Mail</a> | <a href=b>Print</a></div></article>",
        "<main><a href=#top>Skip to content</a>{story}<div><a href=b>Next story</a></div></main>",
        "<article>{story}<div><label>Your name</label><input></div></article>",
        "<div aria-hidden=true><article>{story}<span aria-hidden=true>#</span></article></div>",
        "<article>{story}<script src=/code/>var x = 1;</script></article>",
    ],
)
def test_extracts_article_from_common_layouts(weights, layout):
    article_html = f"<h1>Fog</h1><p>{LONG_SENTENCE * 3}</p><ul><li>Item</ul><div><p>{LONG_SENTENCE * 2}</p></div>"
    page = layout.format(
        menu=f"<ul>{MENU_HTML}</ul>",
        story=article_html,
        junk="Nice post, thanks a lot.",
    )
    assert extract_page_text(page, weights).split("\n\n") == [
        "Fog",
        LONG_SENTENCE * 3,
        "Item",
        LONG_SENTENCE * 2,
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "<article class='post tag-social category-advertising'>{story}</article>",
        "<div class='post has-comments share-enabled'>{story}</div><div id=comments><p>Nice.</div>",
        "<div class=content>{story}<h3>1 comment</h3><p>Nice.</div>",
        "<article><h2>Related posts</h2><p>Elsewhere.{story}</article>",
    ],
)
def test_article_without_h1_is_not_classified_as_boilerplate(weights, layout):
    page = f"<ul>{MENU_HTML}</ul>" + layout.format(
        story=f"<h2>Fog</h2><p>{LONG_SENTENCE}<p>{LONG_SENTENCE}</p>"
    )
    assert extract_page_text(page, weights).split("\n\n") == [
        "Fog",
        LONG_SENTENCE,
        LONG_SENTENCE,
    ]


@pytest.mark.parametrize("title", ["Social life", "The search begins", "Related work"])
def test_keeps_section_with_boilerplate_keyword_in_title(weights, title):
    section = f"<section id='{title.lower().replace(' ', '-')}'><h2>{title}</h2><p>{LONG_SENTENCE}</section>"
    page = f"<article><h1>Fog</h1><p>{LONG_SENTENCE}</p>{section}</article>"
    assert extract_page_text(page, weights).split("\n\n") == [
        "Fog",
        LONG_SENTENCE,
        title,
        LONG_SENTENCE,
    ]


def test_keeps_links_and_attributions_within_article(weights):
    page = f"""<article><h1><a href=a>Fog</a></h1><p>{LONG_SENTENCE}</p><ul><li><a href=b>The log</a></ul>
    <blockquote><p>Ahoy.</p><footer>The pilot</footer></blockquote>
    <ul><li>Rope<li><a href=c>Tar</a></ul></article>"""
    expected = ["Fog", LONG_SENTENCE, "The log", "Ahoy.", "The pilot", "Rope", "Tar"]
    assert extract_page_text(page, weights).split("\n\n") == expected


def test_cookie_recipe_is_not_classified_as_cookie_notice(weights):
    recipe = f"<div><h1>Cookies</h1><p>Bake the cookies.<p>{LONG_SENTENCE}</div>"
    page = f"<div><p>We use cookies.</div><ul>{MENU_HTML}</ul>{recipe}"
    assert extract_page_text(page, weights).split("\n\n") == [
        "Cookies",
        "Bake the cookies.",
        LONG_SENTENCE,
    ]


def test_handles_edge_case_pages(spark):
    large_page = "<article>" + f"<p>{LONG_SENTENCE}" * 20_000
    expected = {
        None: "",
        "": "",
        f"<nav><ul>{MENU_HTML}</ul></nav>": "",
        "<article><p>cut off <a href='x": "cut off",
        "<article>seen<script>never closed <p>code": "seen",
        f"<article>&#{'9' * 5000};&#x41;&amp": "�A&",
        "<main>" + "<div>" * 5000 + "deep" + "</b>" * 5000: "deep",
        large_page: "\n\n".join([LONG_SENTENCE] * 20_000),
    }
    rows = [(None if i < 2 else i // 2, None, html) for i, html in enumerate(expected)]
    pages_df = create_small_dataframe(spark, rows, PAGES_SCHEMA).withColumn(
        "text", F.lit(1)
    )
    actual = extract_main_text(pages_df, train_block_classifier(pages_df)).collect()
    assert {row.html: row.text for row in actual} == expected


def test_empty_table(spark):
    pages_df = create_small_dataframe(spark, [], PAGES_SCHEMA)
    assert extract_main_text(pages_df, train_block_classifier(pages_df)).count() == 0
