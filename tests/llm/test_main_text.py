"""Tests for main text extraction. All sites, articles and reader comments in this file are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from candlewake.llm.main_text import extract_main_text
from candlewake.llm.page_trees import Node, parse
from candlewake.llm.wrappers import extract_articles, match_trees
from tests.builders import create_df, collect_sorted_rows
from tests.llm.corpora import sort_rows, prose

HTML_FRAGMENTS = (
    '<p> </p> <div> </div> <li> <nav> <a <!-- <script> " = > < x &#x; <![a'.split()
)
LAYOUTS = {
    "semantic": """<html><head><title>{title}</title><script>var t = "</p>";</script></head><body><header><h1>Site</h1>
        </header><nav>{links}</nav><div class="ad">{advert}</div><main><article><header><h1>{title}</h1></header>{body}
        <aside>{advert}</aside></article><section id="comments">{comments}</section></main><footer>{advert}</footer>""",
    "named_divs": """<div class="page has-sidebar"><div id=topMenu>{links}</div><div class="post post-{number}">
        <h1>{title}</h1><div class="entry">{body}<div class="ad-slot">{advert}</div></div></div>
        <div class="reader-comments">{comments}</div><div class="cookie-notice">We use cookies.</div></div>""",
    "bare_divs": """<div><div>The Daily Example, since 1901</div><div>{links}</div></div>
        <div><div><h1>{title}</h1>{body}<p>Subscribe today and save.</p></div>
        <div><p>{advert}</p><ul>{links}</ul></div></div><div>{terms}</div>""",
    "opaque_names": """<div class="x1">{links}</div><div class="q7"><div class="k2"><h2>{title}</h2>{body}
        <div class="z9">Share this story with a friend.</div></div><div class="m4"><h3>Readers say</h3>{comments}</div>
        </div><div class="t5">{terms}</div>""",
    "titled_header": """<div id="header"><h1>The Daily Example</h1><p>{advert}</p></div><div id="c"><div
        class="entry-header"><h1>{title}</h1><p>{advert}</p></div><div class="e">{body}{notice}</div></div>
        <article><p>{advert}</p></article>""",
    "long_terms": """<div class="u"><h1>{title}</h1>{body}</div><div class="v"><p>{terms} {terms} {terms}</div>""",
    "unclosed_menu": """<NAV>{links}</li><ARTICLE CLASS="comments-open"><H1>{title}</H1>{body}</ARTICLE>""",
    "table": """<form><table><tr><td colspan=2>The Daily Example<tr><td>{links}<td><h1>{title}</h1>{body}
        <tr><td>{terms}</table></form>""",
}


def make_page(layout, page_id):
    """Return a page's HTML and its expected article text."""
    title = prose(-page_id - 1, 5)
    paragraphs = [prose(100 * page_id + i, 40) for i in range(1 + page_id % 5)]
    html = LAYOUTS[layout].format(
        number=page_id,
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        links="".join(
            f'<li><a href="/{link}">{prose(page_id + link, 4)}</a>'
            for link in range(3 + page_id % 3)
        ),
        advert=prose(7000 + page_id, 6),
        comments="".join(
            f"<div><b>guest</b><p>{prose(8000 + 9 * page_id + n, 50)}</p></div>"
            for n in range(page_id % 6)
        ),
        notice=["", '<p class="n">Now on sale.</p>', '<p class="n">Try our app.</p>'][
            page_id % 3
        ],
        terms=prose(9999, 300),
    )
    return html, "\n".join([title, *paragraphs])


def extract_from_html(*pages):
    return extract_articles([parse(html) for html in pages])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    pages, articles = zip(*(make_page(layout, page_id) for page_id in range(8)))
    assert extract_from_html(*pages) == list(articles)


@pytest.mark.parametrize("layout", ["semantic", "named_divs"])
def test_duplicate_articles_are_not_treated_as_boilerplate(layout):
    html, article = make_page(layout, 4)
    last_word = article.rpartition(" ")[2]
    near_duplicates = [
        html.replace(f"{last_word}</p>", f"{last_word} {i}</p>") for i in range(6)
    ]
    assert (
        extract_from_html(html) == [article]
        and extract_from_html(*[html] * 6) == [article] * 6
    )
    assert extract_from_html(*near_duplicates) == [f"{article} {i}" for i in range(6)]


@pytest.mark.parametrize("subheadings", [13, 400])
@pytest.mark.parametrize("long_page", [0, 5, 9])
def test_removes_boilerplate_after_long_article(long_page, subheadings):
    pages, articles = [], []
    for page_id in range(10):
        tags = ["h2", "p", *["h3", "p"] * (subheadings if page_id == long_page else 0)]
        lines = [
            prose(1000 * page_id + i, 40 if tag == "p" else 5)
            for i, tag in enumerate(tags)
        ]
        body = "".join(f"<{tag}>{line}</{tag}>" for tag, line in zip(tags, lines))
        pages.append(
            f"<div class=k2>{body}<div class=z9><p>Share this story</p></div></div>"
        )
        articles.append("\n".join(lines))
    assert extract_from_html(*pages) == articles


def reference_tree_match(template, node):
    if template.tag != node.tag or (
        template.names != node.names and template.names.isdisjoint(node.names)
    ):
        return 0, []
    current_row = [(0, [])] * (len(node.children) + 1)
    for template_child in template.children:
        previous_row, current_row = current_row, [(0, [])]
        for column, child in enumerate(node.children):
            score, pairs = reference_tree_match(template_child, child)
            candidate = previous_row[column][0] + score, previous_row[column][1] + pairs
            current_row.append(
                max(
                    previous_row[column + 1],
                    current_row[-1],
                    candidate,
                    key=lambda option: option[0],
                )
            )
    return current_row[-1][0] + 1 + (template.names == node.names), [
        (node, template),
        *current_row[-1][1],
    ]


def test_tree_matching_agrees_with_exhaustive_reference():
    rng = random.Random(1)

    def make_forest(max_width, *child_widths):
        name_sets = [
            frozenset(rng.sample("abc", rng.randint(0, 2)))
            for _ in range(rng.randint(0, max_width))
        ]
        return [
            Node(
                rng.choice(["div", "p"]),
                names,
                children=make_forest(*child_widths) if child_widths else [],
            )
            for names in name_sets
        ]

    for widths in [(90, 3, 2), (3, 3, 3), (2, 70)] * 30:
        template, node = (Node("body", children=make_forest(*widths)) for _ in range(2))
        rng_state = rng.getstate()
        for tree in (template, node):
            rng.setstate(rng_state)
            tree.children[:0] = make_forest(3, 2)
        (score, pairs), (expected_score, expected_pairs) = match_trees(
            template, node
        ), reference_tree_match(template, node)
        assert (score, dict(pairs)) == (expected_score, dict(expected_pairs))


@pytest.mark.parametrize("depth", [118, 120, 3000])
def test_extracts_article_under_deeply_nested_unclosed_elements(depth):
    pages, articles = zip(*(make_page("semantic", page_id) for page_id in range(4)))
    assert extract_from_html(*("<div>" * depth + html for html in pages)) == list(
        articles
    )


def test_deeply_nested_end_tag_closes_only_matching_element():
    nested = "<div>" * 200 + "</div>" * 200
    assert extract_from_html(f'<div class="menu">{nested}Home</div>{prose(1, 40)}') == [
        prose(1, 40)
    ]


def test_extracts_article_text_after_inline_ad():
    html = f'<div class="text">{prose(1, 90)}</div><div class="ad">Buy</div><div class="text">The end.</div>'
    assert extract_from_html(html) == [f"{prose(1, 90)}\nThe end."]


def test_empty_article_does_not_fall_back_to_other_content():
    texts = [prose(seed, 90) for seed in range(10, 18)] + [""]
    pages = [
        f'<div class="a">{text}</div><div class="b">{prose(n, 5)}</div>'
        for n, text in enumerate(texts)
    ]
    assert extract_from_html(*pages) == texts


def test_handles_block_elements_entities_and_malformed_html():
    html = """<article><h1> A &amp;amp; B </h1><!-- <p>no</p> --><p><b>un</b>broken\n\t caf&eacute; &#x1F600;<br>
        <p title="a > b">1 < 2 <a href=x>link</a></i><span hidden>no</span></p>loose<ul><li>one<li>two</ul><style>p{}"""
    assert extract_from_html(html) == [
        "A &amp; B\nunbroken café 😀\n1 < 2 link\nloose\none\ntwo"
    ]
    assert extract_from_html("a&#" + "9" * 5000) == ["a\ufffd"]


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS)), max_size=4))
def test_arbitrary_markup_returns_one_result_per_page(pages):
    assert len(extract_from_html(*map("".join, pages))) == len(pages)


def test_extracts_every_article_with_skewed_host_and_edge_case_rows(spark):
    rows = [
        (n, f"https://hot.example.org/{n}", *make_page("bare_divs", n))
        for n in range(200)
    ]
    rows += [
        (200 + n, f"HTTP://me@Small.example.org:8{n}/?x", *make_page("opaque_names", n))
        for n in range(5)
    ]
    lines = [prose(seed, 5) for seed in range(20_000)]
    long_html = "".join(
        f"<h2>{heading}</h2><p>{line}</p>"
        for heading, line in zip(lines[::2], lines[1::2])
    )
    rows += [
        (300 + n, "long.example.org", long_html, "\n".join(lines)) for n in range(2)
    ]
    rows += [
        (None, None, None, ""),
        (400, "", "", ""),
        (401, "deep.example.org", "<div>" * 5000 + "x", "x"),
        rows[0],
    ]
    pages = create_df(spark, "page_id long, url string, html string, text string", rows)
    pages = pages.withColumns(
        {name: lit("extra") for name in ("text", "host", "part", "parts")}
    )
    result_df = extract_main_text(pages, cohort_pages=16)
    assert collect_sorted_rows(result_df) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in rows
    )
    assert extract_main_text(pages.limit(0)).isEmpty()
