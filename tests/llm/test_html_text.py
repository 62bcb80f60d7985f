"""Tests for article text extraction from synthetic HTML pages."""

import html
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollbook.llm import html_text
from rollbook.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    main_text,
    page_texts,
    smoothed,
)
from tests.llm.samples import generate_text, table, with_clashing_columns

ONE, TWO, NOISE = (" ".join(generate_text(seed, 60).split()) for seed in range(3))
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}<p>Short.</p><p>{TWO}</p><p>End."
ARTICLE_TEXT = f"Title {ONE} Short. {TWO} End."
LINKS_HTML = "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(8))


@pytest.mark.parametrize(
    "page",
    [
        f"<title>x</title><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{NOISE}</footer>",
        f"<div><ul>{LINKS_HTML}</ul></div><div>Buy now</div><div>{ARTICLE_HTML}</div><div>(c) Us</div>",
        f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>All rights reserved</table>",
        f'<div id="main">{ARTICLE_HTML}<div class="userComments"><p>{NOISE * 9}</div></div>',
        f'<div class="cookie-notice">{NOISE}</div><main>{ARTICLE_HTML}<aside>{NOISE}</aside></main>',
        f'<body class="menu-open"><div class="has-sidebar">{ARTICLE_HTML}<form>{NOISE}</form></div>',
        f"<form><header>Site</header><div>{ARTICLE_HTML}</div><footer>{NOISE}</footer></form>",
        f'<div>{ARTICLE_HTML}<script>"</p>"</script><!-- x --><p hidden>x<p style="display: none">x</div>',
        f"<article><header><h1>Title</h1></header><div>{ARTICLE_HTML[14:]}</div>{LINKS_HTML}</article>",
        f"<div>Site</div><div><h1>Title</h1><div>{ARTICLE_HTML[14:]}</div></div>",
        f"<div>{ARTICLE_HTML}</div><div>" + f"<div><div>Ann</div><p>{NOISE}</div>" * 9,
        f'<p>Skip</p><div class="layout sidebar-left"><div>{ARTICLE_HTML}</div><nav>{NOISE}</nav></div>',
        f"<div>Site</div><div><section>{ARTICLE_HTML.replace('<p>Short', '</section><section><p>Short')}",
        f"<div>We use cookies</div>{ARTICLE_HTML}<div>All rights reserved</div>",
    ],
    ids=range(14),
)
def test_extracts_article_across_layouts(page):
    assert main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a&amp;b\n\t&#233;&nbsp;<b>c</b>d<br>e </p>", "a&b é cd e"),
        ('<p>See <a href="x">this page</a> too.', "See this page too."),
        ("plain < text", "plain < text"),
        (f"<nav>{LINKS_HTML}</nav><footer>{NOISE}</footer>", ""),
        ("<div>" * 5000 + "deep", "deep"),
        ("<![odd]><![ ><p>a<div/>b", "a b"),
        ("<p>a&#" + "9" * 5000 + ";b", "a\ufffdb"),
        ("<p>cut off" + "<a " * 50_000, "cut off"),
    ],
    ids=range(8),
)
def test_small_pages(page, text):
    assert main_text(page) == text


BODY_HTML = f"<p>{ONE}</p><p>{TWO}</p>"
CITATION = "A. Writer, On the reading of pages, Journal of Examples 12, 1999"


@pytest.mark.parametrize(
    "article",
    [
        f'<article class="post comments-open"><h2>Title</h2>{BODY_HTML}</article>',
        f'<div class="comments-open"><h2>Title</h2>{BODY_HTML}</div>',
        f'<article>{BODY_HTML}<section id="discussion"><h2>Discussion</h2><p>So.</section></article>',
        f'<div>{BODY_HTML}<section id="related-work"><h2>Related work</h2><p>None.</p></section></div>',
        f'<article>{BODY_HTML}<section class="related-work"><h2>Past</h2><p>{ONE}</section></article>',
        f'<div>{BODY_HTML}<h2 id="side-effects">Side effects</h2>{BODY_HTML}</div>',
        f'<div>{BODY_HTML}<pre><code>x = 1 <span class="comment"># one</span></code></pre></div>',
        f'<div class="lead"><h1>Title</h1><p>A lead.</p></div><div class="rest">{BODY_HTML}</div>',
        f'<div class="lead"><h2>Title</h2><p>{ONE}</p></div><div class="rest"><p>{TWO}</p></div>',
        f"<div>{BODY_HTML}<table>{'<tr><td>a</td><td>1</td></tr>' * 9}</table></div>",
        f'<div>{BODY_HTML}<p><a href="/x">{CITATION}</a></p></div>',
    ],
    ids=range(11),
)
def test_preserves_article_content_that_resembles_boilerplate(article):
    page = f"<ul>{LINKS_HTML}</ul>{article}<div>All rights reserved</div>"
    assert main_text(page) == " ".join(re.sub("<[^>]*>", " ", article).split())


@pytest.mark.parametrize(
    "box",
    [
        f'<div class="ad">{NOISE}</div>',
        '<p class="share">Share this</p>',
        f"<ul>{LINKS_HTML}</ul>",
    ],
)
def test_removes_boilerplate_between_paragraphs(box):
    assert main_text(f"<div><p>{ONE}</p>{box}<p>{TWO}</p></div>") == f"{ONE} {TWO}"


def bare_page(seed):
    """Return a page of divs with no id or class attributes, and its expected article text."""
    rng = random.Random(seed)

    def generate_line(min_words, max_words):
        return " ".join(
            generate_text(rng.random(), rng.randint(min_words, max_words)).split()
        )

    def generate_boilerplate():
        return [
            f"<b>{generate_line(1, 2)}</b> <i>{generate_line(1, 3)}</i>"
            for _ in range(rng.randint(3, 8))
        ]

    article = [generate_line(30, 90)]
    for _ in range(rng.randint(2, 6)):
        article += [generate_line(1, 2), generate_line(30, 90), generate_line(30, 90)]
    lines = [
        *generate_boilerplate(),
        *article,
        *generate_boilerplate(),
        generate_line(8, 40),
        *generate_boilerplate(),
    ]
    return "".join(f"<div>{line}</div>" for line in lines), " ".join(article)


@pytest.mark.parametrize(
    ("switched_off", "share_right"),
    [
        ({}, 1),
        ({"smoothed": lambda values, _: values}, 0),
        ({"cluster_threshold": lambda _: 0.0}, 0),
    ],
)
def test_bare_pages_need_both_smoothing_and_clustering(
    monkeypatch, switched_off, share_right
):
    for name, stub in switched_off.items():
        monkeypatch.setattr(html_text, name, stub)
    is_correct = [main_text(page) == text for page, text in map(bare_page, range(100))]
    assert np.mean(is_correct) == pytest.approx(share_right, abs=0.03)


def test_smoothing_and_clustering_match_reference():
    values = np.random.default_rng(1).exponential(5, 40)
    kernel = {offset: np.exp(-(offset**2) / 8) for offset in range(-6, 7)}
    sums = [sum(kernel.get(i - j, 0) * values[j] for j in range(40)) for i in range(40)]
    assert smoothed(values, 2.0) == pytest.approx(np.divide(sums, sum(kernel.values())))
    upper_cluster = [value for value in values if value >= cluster_threshold(values)]
    assert upper_cluster == [
        value for value in values if abs(value - np.mean(upper_cluster)) <= value
    ]


def test_smoothing_and_clustering_select_plateau_including_dip_and_edges():
    scores = smoothed(np.array([0, 1, 0, 0, 20, 2, 20, 20, 0, 0, 1.0]), 1.0)
    assert np.flatnonzero(scores >= cluster_threshold(scores)).tolist() == [
        3,
        4,
        5,
        6,
        7,
        8,
    ]


_TAGS = "p div li td tr b a nav script head body article br svg".split()


@given(
    st.lists(
        st.sampled_from(
            [*map("<{}>".format, _TAGS), *map("</{}>".format, _TAGS), *"x <&", "<!["]
        )
    )
)
def test_malformed_html_yields_normalized_whitespace(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_articles_from_sample_data(spark, sample):
    pages = pq.read_table(f"{sample}/pages.parquet").to_pydict()
    articles = (
        re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        for page in pages["html"]
    )
    texts = [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for article in articles
    ]
    expected = zip(pages["page_id"], pages["url"], texts, map(len, texts))
    assert sorted(page_texts(spark, sample).collect()) == sorted(expected)


def test_edge_case_rows_and_empty_table(spark):
    rows = [
        (None, None, None),
        (1, "u", ""),
        *[(2, None, "😀")] * 2,
        (3, "u", "<p>ab" * 50_000),
    ]
    pages_df = with_clashing_columns(
        table(spark, rows, "page_id bigint, url string, html string")
    )
    result = (
        extract_main_text(pages_df.withColumn("text", pages_df.url))
        .orderBy("page_id")
        .collect()
    )
    assert [row.n_chars for row in result] == [0, 0, 1, 1, 149_999] and result[
        0
    ].text == ""
    assert extract_main_text(pages_df.limit(0)).collect() == []
