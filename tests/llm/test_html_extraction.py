"""Tests for HTML main-text extraction. All pages are synthetic."""

from itertools import product

import numpy as np
import pytest

from tests.comparison import sorted_rows, create_df
from tests.llm.corpora import (
    PAGE_SCHEMA,
    create_df_with_extra_columns,
    sort_rows,
    generate_text,
)
from tillhouse.llm.html_extraction import (
    PRIOR_MODEL,
    extract_main_text,
    label_by_markup,
    sample_pages,
    train_extractor,
)
from tillhouse.llm.html_tree import parse_pages
from tillhouse.llm.tree_crf import TreeCrf, Forest

MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
COMMENTS_HTML = f"<p>{generate_text(1, 300)}</p><p>{generate_text(2, 300)}</p>"

PLAIN_LAYOUT = (
    f'<nav>{MENU}</nav><div class="ad">Buy it.</div><article>%s</article><footer>Bye'
)
OTHER_LAYOUTS = [
    f"""<header><h1>The site</h1>{MENU}</header><div id="cookieNotice">We use cookies.</div>
    <main><article>%s<div class="share-bar">Share</div><footer>Filed under</footer></article>
    <section id="comments"><article>{COMMENTS_HTML}</article></section></main><aside>{COMMENTS_HTML}</aside>""",
    f"""<div class="sidebar-layout"><div class="post-body">%s<div class="advert">Buy it.</div></div>
    <div class="sidebar">{MENU}</div></div><form><label>Your name</label><input></form>""",
    f'<form id="page"><div role="navigation">{MENU}</div><div role="main">%s</div></form>',
    f"<div>{MENU}</div><div>%s</div><div><a href=/about>About</a> <a href=/jobs>Jobs</a></div>",
    f"<table><tr><td>{MENU}<td>%s<tr><td><a href=/>Home</a></table>",
    f"<div>{generate_text(3, 400)}</div><article><p hidden>Hidden<div style='display: none'>No</div>%s",
    "%s",
]


def make_article(seed):
    """Return an article's HTML and expected text, including easily missed short and linked blocks."""
    title = generate_text(seed, 5)
    first = generate_text(seed + 1, 60)
    second = generate_text(seed + 2, 40)
    markup = f"""<h1>{title}</h1><p>{first}<p>Yes.<h2 id="related-work">More</h2>
        <ul><li>One<li>Two</ul><p>{second} <a href="/x">a link</a></p>"""
    return markup, "\n\n".join(
        [title, first, "Yes.", "More", "One", "Two", f"{second} a link"]
    )


def extract(spark, model, pages):
    rows = [(n, None, page) for n, page in enumerate(pages)]
    return [
        text
        for *_, text in sorted_rows(
            extract_main_text(
                create_df_with_extra_columns(spark, rows, PAGE_SCHEMA), model
            )
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, None, PLAIN_LAYOUT % make_article(n)[0]) for n in range(30)] + [
        (30, None, None)
    ]
    return train_extractor(
        label_by_markup(create_df_with_extra_columns(spark, rows, PAGE_SCHEMA))
    )


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>a<b>b</b> c<br>d\n\t e&nbsp;</p>f<hr>g", ["ab c d e", "f", "g"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute; &xyz; 1 < 2",
            ["<p> &amp; ééé &xyz; 1 < 2"],
        ),
        (
            "<title>t</title><SCRIPT>a = '</p>'</SCRIPT ><style>p{}</style>x<!-- <p>y -->z",
            ["xz"],
        ),
        ("""<p title="a > b" data-x='"'>x</i></div><?xml y?><![if z]>""", ["x"]),
        ("x<script>never closed", ["x"]),
        ("x<p title='never closed", ["x"]),
        (f"&#{'9' * 5000};", ["�"]),
    ],
    ids=[
        "blocks",
        "references",
        "unrendered",
        "tags",
        "open script",
        "open tag",
        "long number",
    ],
)
def test_parses_malformed_html_into_clean_blocks(page, blocks):
    assert parse_pages([page]).blocks == blocks


@pytest.mark.parametrize(
    "interruption",
    [
        "<span hidden>x<span>y</span>z</span>",
        "<b style='display: none'>x</b>",
        "<svg><text>x</text></svg>",
        "<svg/><img hidden>",
        "<button><svg></svg>Copy</button>",
    ],
)
def test_skips_widgets_and_hidden_text_without_splitting_blocks(interruption):
    page = f"<p>a {interruption} b<p>c <button>never closed<p>d"
    assert parse_pages([page]).blocks == ["a b", "c", "d"]


def test_implicitly_closes_paragraphs_and_list_items():
    parents = parse_pages(["<p>a<p>b<ul><li><p>c<li>d"]).parent
    assert parents.tolist() == [-1, 0, 1, 0, 3, 0, 5, 6, 7, 5, 9]


def test_sum_product_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    parent = np.array([-1, 0, 0, 1, 1, -1, 5])
    depth = np.array([0, 1, 1, 2, 2, 0, 1])
    features = rng.normal(size=(7, 4))
    crf = TreeCrf(rng.normal(size=(4, 3)), rng.normal(size=(3, 3)))
    children = np.flatnonzero(parent >= 0)
    unary = features @ crf.weights
    node_beliefs = np.zeros((7, 3))
    edge_beliefs = np.zeros((3, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        edges = states[parent[children]], states[children]
        weight = np.exp(unary[range(7), states].sum() + crf.transitions[edges].sum())
        node_beliefs[range(7), states] += weight
        np.add.at(edge_beliefs, edges, weight)
    for actual, expected in zip(
        crf.marginals(Forest(parent, depth), features), (node_beliefs, edge_beliefs)
    ):
        np.testing.assert_allclose(actual, expected / node_beliefs[0].sum())


def test_extracts_exact_article_from_unseen_layouts(spark, model):
    markup, text = make_article(100)
    layouts = [PLAIN_LAYOUT, *OTHER_LAYOUTS]
    assert extract(spark, model, [layout % markup for layout in layouts]) == [
        text
    ] * len(layouts)


def test_extracts_short_and_sectioned_articles_without_markup_hints(spark, model):
    first, second, third = (generate_text(seed, 40) for seed in range(3))
    articles = {
        f"<p>{first}</p>": first,
        f"<section><p>{first}<p>{second}</section><section><h2>Next</h2><p>{third}</section>": (
            f"{first}\n\n{second}\n\nNext\n\n{third}"
        ),
    }
    layout = f'<div class="has-sidebar"><div>{MENU}</div><div>%s</div></div><div>{MENU}</div>'
    assert extract(spark, model, [layout % markup for markup in articles]) == [
        *articles.values()
    ]


def test_removes_copyright_notice_unless_part_of_article(spark, model):
    markup, text = make_article(100)
    notice = "© 2025 Example Press. All rights reserved."
    sentence = "Copyright lasts seventy years."
    pages = {
        f"<div>{MENU}</div>{markup}<div>{notice}</div>": text,
        f"<div>{markup}<p>Copyright (c) 2025 Example Press</p></div>": text,
        f"<div>{markup}<p>{sentence}</p></div>": f"{text}\n\n{sentence}",
        f"<article>{markup}<p>{notice}</p></article>": f"{text}\n\n{notice}",
    }
    assert extract(spark, model, [*pages]) == [*pages.values()]


def test_removes_comments_ads_and_teasers_even_without_class_hints(spark, model):
    teaser = f"<article><h3><a href=/next>Next</a></h3><p>{generate_text(4, 12)}</p></article>"
    layouts = [
        f"<div>{MENU}</div><div>%s</div><div><h3>3 Comments</h3>{COMMENTS_HTML}</div>",
        f"<main>%s<section><h2>Kommentare (2)</h2>{COMMENTS_HTML}</section></main>",
        f"<article>%s<div><b>Advertisement</b></div><div><h3>Related</h3>{MENU}</div></article>",
        f"<article>%s<div aria-hidden=true>Again</div></article><div>{teaser}{teaser}</div>",
        f'<article class="post comments-open">%s</article><div class="comments">{COMMENTS_HTML}</div>',
        f'<div class="sidebar-wrap"><main>%s</main></div><div class="comments">{COMMENTS_HTML}</div>',
    ]
    markup, text = make_article(100)
    assert extract(spark, model, [layout % markup for layout in layouts]) == [
        text
    ] * len(layouts)


def test_keeps_adjacent_titles_and_body_headings(spark, model):
    first = generate_text(0, 50)
    second = generate_text(1, 50)
    body = f"<p>{first}<h2><a href='#more'>More</a></h2><p>{second}<h2>Responses</h2><p>None.</p>"
    pages = [
        f"<div>{MENU}</div><div><header><h1>Title</h1></header>{body}</div>",
        f'<div>{MENU}</div><div><h1>Title</h1><div class="entry-content">{body}</div></div>',
        f"<h1>The site</h1><main><h1>Title</h1><article>{body}</article></main>",
    ]
    text = "\n\n".join(["Title", first, "More", second, "Responses", "None."])
    assert extract(spark, model, pages) == [text] * len(pages)


def test_training_labels_override_prior(spark):
    def make_link_list_page(seed):
        titles = [generate_text(seed + n, 8) for n in range(5)]
        items = "".join(
            f"<li><a href=/{n}>{title}</a>" for n, title in enumerate(titles)
        )
        return f"<ul>{items}</ul><div>{COMMENTS_HTML}</div>", "\n\n".join(titles)

    labelled_df = create_df(
        spark, "html string, text string", map(make_link_list_page, range(10, 200, 10))
    )
    page, text = make_link_list_page(500)
    assert extract(spark, train_extractor(labelled_df, pull=0.01), [page]) == [text]
    assert extract(spark, PRIOR_MODEL, [page]) != [text]


def test_returns_one_row_per_edge_case_page(spark, model):
    paragraphs = [generate_text(n, 9) for n in range(5000)]
    cases = [
        (None, None, None, ""),
        *[(1, "http://example.com/", "", "")] * 2,
        (2, "", f"<nav>{MENU}</nav>", ""),
        (3, "", "<article>" + "<div>" * 3000 + "deep", "deep"),
        (4, "", "﻿" + PLAIN_LAYOUT % "<p>".join(paragraphs), "\n\n".join(paragraphs)),
    ]
    result_df = extract_main_text(
        create_df_with_extra_columns(spark, cases, PAGE_SCHEMA), model
    )
    assert sorted_rows(result_df) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_sample_respects_page_count_and_size_limits(spark):
    pages_df = create_df_with_extra_columns(
        spark, [(n, None, "x" * n) for n in range(200)], PAGE_SCHEMA
    )
    sample = sorted_rows(
        sample_pages(pages_df, max_pages=10, max_page_bytes=150), "page_id"
    )
    assert len(sample) == 10 and max(sample) <= (150,)
