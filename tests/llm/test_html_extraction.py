import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthcast.llm import queries
from hearthcast.llm.html_extraction import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    learn_weights,
)
from tests.llm.helpers import run_duckdb_query, sort_rows, prose, collect_results, table

PAGES = "page_id long, html string, content string"
ARTICLE = [
    "Fish & chips",
    "One bold word, a link and 1 < 2.",
    "Second block.",
    "First item",
    "Second item",
    "End.",
]
HTML_WITH_BOILERPLATE = """<!DOCTYPE html><html><head><title>Title words</title><style>p > b {}</style>
<script>let end = "</p>" < 3;</script></head><body class="has-sidebar">
<header><h1>Site name</h1></header><div id="cookieNotice">We use cookies, many of them, all day long.</div>
<NAV><ul><li><a href="/a?x=1>2">Home</a><li><a href=/b>News</a></ul></NAV>
<main><article class="post tag-social"><header><h1>Fish &amp; chips</h1></header>
<p>One   <b>bo</b>ld\nword, a <a href="#">link</a><br>and&#32;1 < 2.<p>Second<!-- <p>unseen --> block.
<div class="ad-slot">Buy this now or never.</div><form><label>Your address</label><input></form>
<ul><li>First item<li>Second item</ul><p hidden>Unseen</p><p>End.</p></article>
<section class="comments"><article><p>A reader writes far more than the author ever did, and goes on and on about
it for a good many words, and then some more words after these.</p></article></section></main>
<aside><p>Other stories that you may like to read.</p></aside><footer>&copy; Someone</footer></body></html>"""


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-9, 9), max_size=25))
def test_max_subarray_matches_brute_force(scores):
    bounds = range(len(scores) + 1)
    assert sum(scores[find_max_subarray(scores)]) == max(
        sum(scores[start:stop]) for start in bounds for stop in bounds
    )


@pytest.mark.parametrize(
    "page, blocks",
    [
        (HTML_WITH_BOILERPLATE, ARTICLE),
        (
            "<form><h1>All in</h1><p>one form</p><nav>menu</nav></form>",
            ["All in", "one form"],
        ),
        ("<div>one<br> <br>two &lt;b&gt; &amp;amp;</div>", ["one", "two <b> &amp;"]),
        ("no markup at all", ["no markup at all"]),
        ("<p>cut <i>off</u></p></div><a href='never", ["cut off"]),
        ("<p>open script</p><script>words words words", ["open script"]),
        ("<nav>only a menu</nav>", []),
        ("<div>tie one</div><div>tie two</div>", ["tie one"]),
        ("<div>" * 20_000 + "deep" + "<" * 50_000, ["deep" + "<" * 50_000]),
    ],
    ids=[
        "furnished",
        "form",
        "breaks",
        "plain",
        "cut",
        "script",
        "menu",
        "tie",
        "deep",
    ],
)
def test_extracts_main_text_with_default_weights(page, blocks):
    assert TokenWeights().main_text(page) == "\n\n".join(blocks)


def test_learns_layout_from_labels_when_class_names_are_uninformative(spark):
    rng, pages = random.Random(1), []
    for page_id in range(60):
        blocks = [prose(rng, rng.randint(1, 30)) for _ in range(3)]
        article_html = "".join(f"<div class=para>{block}</div>" for block in blocks)
        page = f"<div class=x><p>{prose(rng, 40)}</div><div class=y>{article_html}</div><div class=z><p>{prose(rng, 50)}"
        pages.append((page_id, page, "\n\n".join(blocks)))
    weights = learn_weights(table(spark, pages[:40], PAGES), content_col="content")
    assert all(
        weights.main_text(page) == content != TokenWeights().main_text(page)
        for _, page, content in pages[40:]
    )
    assert all(
        (weight < 0) == feature.startswith("<")
        for feature, weight in weights.learned.items()
    )


def test_handles_edge_case_rows(spark):
    paragraphs = [prose(random.Random(seed), 20) for seed in range(15_000)]
    rows = [
        (None, "<p>no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "<article><p>" + "<p>".join(paragraphs)),
    ]
    pages_df = table(
        spark,
        [(*row, "replaced") for row in rows],
        "page_id long, html string, text string",
    )
    expected = [
        (None, "no id"),
        (1, ""),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "\n\n".join(paragraphs)),
    ]
    assert collect_results(
        extract_main_text(pages_df, learn_weights(pages_df)), "page_id", "text"
    ) == sort_rows(expected)
    empty_df = table(spark, [], PAGES)
    assert (
        collect_results(extract_main_text(empty_df, learn_weights(empty_df)), "page_id")
        == []
    )


def test_query_extracts_article_from_each_page(spark, medium_dir):
    expected = []
    for page in run_duckdb_query(medium_dir, "FROM pages ORDER BY page_id").to_pylist():
        article_html = re.sub(
            "</?b>",
            "",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        blocks = (
            html.unescape(block).split() for block in re.split("<.*?>", article_html)
        )
        text = "\n\n".join(" ".join(words) for words in blocks if words)
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert (
        sorted(map(tuple, queries.main_texts(spark, medium_dir).collect())) == expected
    )
