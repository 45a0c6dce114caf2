"""HTML extraction tests. All sites and pages are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import html
import math
import random
import re
from collections import Counter

import pytest

from recgraph.llm.html_extraction import (
    MAX_BROADCAST_NODES,
    extract_text,
    main_texts,
    build_style_trees,
)
from tests.llm.corpus import with_colliding_columns, generate_text, sample_rows
from tests.support import (
    collect_values_by_key,
    make_df,
    collect_rows,
    get_sample_data_dir,
)

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "just  text\n": "just text",
    "<p>a<b>b</b> &amp;&#x41;&lt;i&gt;<br>c<p>d": "ab &A<i> c d",
    "<title>t</title><script>'</p>x'</script><style>p{}</style><!-- <p>x -->a": "a",
    "<nav>menu</nav><footer>foot</footer>": "",
    "<div>" * 5000 + "deep": "deep",
    "<p>a</div></p><![what]>b<p title='>'>c": "a b c",
    "<article>" + "<p>long text</p>" * 20_000: " ".join(["long text"] * 20_000),
    """<header>site</header><div class="has-sidebar"><div id="x">unnamed</div><article>
    <header><h1>Title</h1></header><p>See <a href="/">this</a>.</p><div class="ad-slot">buy</div>
    <ul><li>one<li>two</ul><form><label>mail</label></form><table><tr><td>cell<td>more</table>
    <p hidden>unseen</p></article><aside>side</aside>
    <section id="comments"><article><p>first!</p></article></section></div>
    <div class="cookie-notice">accept</div>""": "Title See this. one two cell more",
}


def make_pages_df(spark, rows):
    return with_colliding_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )


def test_extracts_exact_article_text_from_sample_pages(spark):
    expected = {}
    for page_id, page in sample_rows("pages", "page_id", "html", scale="sf0.1"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        expected[page_id] = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
    result_df = main_texts(spark, get_sample_data_dir("sf0.1")).filter(
        "n_chars = length(text)"
    )
    assert collect_values_by_key(result_df, "page_id", "text") == expected


@pytest.mark.parametrize(
    "max_sent_nodes", [MAX_BROADCAST_NODES, 0], ids=["sent", "joined"]
)
def test_detects_unmarked_boilerplate_by_entropy(spark, max_sent_nodes):
    rng = random.Random(1)
    articles = [generate_text(rng, 12) for _ in range(40)]
    articles[1:6] = articles[:1] * 5
    template = """<div class="a">Welcome to our fine site</div><div class="b">Offer {}</div>
              <div class="c"><p>{}</p><p>The end.</p></div><div class="d">All rights kept</div>"""
    rows = [
        (n, f"https://one.example/{n}", template.format("AB"[n % 2], article))
        for n, article in enumerate(articles)
    ]
    rows += [
        (n, "http://copies.example/", "<div>Same story</div>")
        for n in (50, 51, 51, None)
    ]
    rows += [
        (60, "http://other.example/", '<div class="a">Welcome to our fine site</div>')
    ]
    result_df = extract_text(make_pages_df(spark, rows), max_sent_nodes=max_sent_nodes)
    assert collect_rows(result_df, "page_id", "text") == Counter(
        [(n, f"{article} The end.") for n, article in enumerate(articles)]
        + [(n, "Same story") for n in (50, 51, 51, None)]
        + [(60, "Welcome to our fine site")]
    )


def test_preserves_duplicated_article_with_unique_layout(spark):
    duplicated_page = (
        '<nav>menu</nav><div class="special"><article>Big news</article></div>'
    )
    rows = [(n, f"//site.example/news?from={n}", duplicated_page) for n in range(4)]
    rows += [
        (n, f"//site.example/{n}", f"<article>Story {n}</article>") for n in (4, 5)
    ]
    actual = collect_values_by_key(
        extract_text(make_pages_df(spark, rows)), "page_id", "text"
    )
    assert actual == dict.fromkeys(range(4), "Big news") | {4: "Story 4", 5: "Story 5"}


def test_extracts_text_from_pages_with_null_url(spark):
    result_df = extract_text(
        make_pages_df(
            spark, [(n, None, page) for n, page in enumerate(SINGLE_PAGE_CASES)]
        )
    )
    assert collect_values_by_key(result_df, "page_id", "text") == dict(
        enumerate(SINGLE_PAGE_CASES.values())
    )


def test_computes_node_importance_for_small_style_tree(spark):
    layouts = ["<div>same</div>", "<div>same</div><section>own</section>"]
    trees_df = build_style_trees(
        make_pages_df(spark, [(1, "//site.example", page) for page in layouts])
    )
    two_page_entropy = math.log(2, 3)
    shared_score = 0.9 * (1 - two_page_entropy)
    unique_score = 0.9
    root_score = 0.19 * two_page_entropy + 0.81 * (
        shared_score / 2 + (shared_score + unique_score) / 4
    )
    assert sorted(row.importance for row in trees_df.collect()) == pytest.approx(
        [shared_score, root_score, unique_score]
    )


def test_empty_table(spark):
    assert extract_text(make_pages_df(spark, [])).isEmpty()
