"""Test article extraction across page layouts. The pages, comments and malformed HTML are synthetic."""

from __future__ import annotations

import html
import re
import time
from random import Random

import pytest

from shelfscope.llm.html_extraction import extract_main_text, extract_page_text
from shelfscope.llm.queries import page_texts
from tests.llm.corpus import stored, with_clashing_columns
from tests.support import rows, sorted_rows

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town was cut off. Boats went out at six."
SECOND_PARAGRAPH = "Nobody was hurt, the mayor said; the bridge, however, will stay closed until next spring."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><h2>Damage</h2><ul><li>Two mills</li></ul><p>{SECOND_PARAGRAPH}</p><p>So.</p>"
EXPECTED_TEXT = f"Flood {FIRST_PARAGRAPH} Damage Two mills {SECOND_PARAGRAPH} So."
COMMENT_TEXT = "Well, I lived there for years, and honestly, it was never this bad. Stay safe, everyone!"
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another story, number {n}.</a></li>' for n in range(12)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Daily</h1><p>{COMMENT_TEXT}</p></header><nav><ul>{LINKS_HTML}</ul></nav>
        <main><article><header><h1>Flood</h1><p>By A. Writer</p></header>{ARTICLE_HTML}
        <aside>{COMMENT_TEXT}</aside><footer>Filed under: news.</footer></article>
        <section id="comments">{f"<article><p>{COMMENT_TEXT * 3}</p></article>" * 9}</section></main>""",
    "named": f"""<body class="has-sidebar nav-open"><div class="cookie-banner"><p>{COMMENT_TEXT}</p></div>
        <div class="content-sidebar-wrap"><div class="post tag-social"><h1>Flood</h1>
        <div class="entry-content">{ARTICLE_HTML}<div class="ad_slot1">{COMMENT_TEXT}</div></div></div>
        <div id="sidebar"><p>{COMMENT_TEXT}</p></div></div>""",
    "unnamed": f"""<div class="k1"><ul>{LINKS_HTML}</ul></div><div class="q">We use cookies.</div>
        <div class="zx"><h1>Flood</h1>{ARTICLE_HTML}</div>
        <div class="w">{f"<div><b>Sam</b><p>{COMMENT_TEXT * 2}</p></div>" * 20}</div>
        <div class="e">All rights reserved.</div>""",
    "classless": f"""<div><p>We use cookies.</p></div><div><h1>Flood</h1>{ARTICLE_HTML}</div>
        <div><ul>{LINKS_HTML}</ul><p>{COMMENT_TEXT}</p></div><div><p>All rights reserved.</p></div>""",
    "split": f"""<div><h1>Flood</h1><div class="a"><p>{FIRST_PARAGRAPH}</p></div><div class="ad">{COMMENT_TEXT}</div>
        <div class="b"><h2>Damage</h2><p>Two mills</p><p>{SECOND_PARAGRAPH}</p><p>So.</p></div>
        <div class="c"><p>More news.</p><ul>{LINKS_HTML}</ul></div></div>""",
    "discussed": f"<main><h1>Flood</h1>{ARTICLE_HTML}<div>{f'<div><p>{COMMENT_TEXT}</p></div>' * 5}</div></main>",
    "table": f"""<table><tr><td><ul>{LINKS_HTML}</ul><td><h1>Flood</h1>{ARTICLE_HTML}<td>Buy now, pay later!
        <tr><td>Imprint.</table>""",
    "form": f"""<form><div class="menu"><ul>{LINKS_HTML}</ul></div><div><h1>Flood</h1>{ARTICLE_HTML}</div>
        <button>Send</button></form><form><p>{COMMENT_TEXT}</p><textarea><p>x</textarea></form>""",
    "unclosed": f"""<nav><ul>{LINKS_HTML}</ul></nav><article><h1><a href="/">Flood</a></h1>
        {re.sub("</p>|</li>", "", ARTICLE_HTML).replace("<p>", "<P><b>")}<br></article><footer>{COMMENT_TEXT}""",
    "breaks": f"""<div><ul>{LINKS_HTML}</ul></div><h1>Flood</h1>
        <div>{FIRST_PARAGRAPH}<br><br>Damage<br>Two mills<br/>{SECOND_PARAGRAPH}<hr>So.</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<!DOCTYPE html><html><head><title>Daily</title></head>"
    assert extract_page_text(head + LAYOUTS[layout]) == EXPECTED_TEXT


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>A&amp;B &lt;p&gt; &#233;&#xE9;&nbsp; \n&amp;lt;", "A&B <p> éé &lt;"),
        (
            "<p>un<b>bro</b>ken, <a href=x title='a>b'>linked</a> text</p>",
            "unbroken, linked text",
        ),
        ("<p>1 < 2 <3</p>", "1 < 2 <3"),
        (
            '<script>a="</p><p>x"</script><style>p{}</style><!-- <p>y --><p>Kept.',
            "Kept.",
        ),
        (
            '<p>Kept.<span hidden>x</span></p><p style="display: none">Not this.</p>',
            "Kept.",
        ),
        ("<p>Kept.<svg/> Too.<svg><text>x</text></svg></p>", "Kept. Too."),
        (
            f'<div class="ad">{COMMENT_TEXT}</div><article><h1>Hi</h1><p>Hi</article>',
            "Hi Hi",
        ),
        (f"<nav>{LINKS_HTML}</nav><footer>{COMMENT_TEXT}</footer>", ""),
        (f"<ul>{LINKS_HTML}</ul>", ""),
        ("just text", "just text"),
        ('<p>Cut off <a href="/x', "Cut off"),
        ("</div></p><p>Stray ends.</b></body>", "Stray ends."),
    ],
)
def test_handles_markup_edge_cases(page, expected):
    assert extract_page_text(page) == expected


@pytest.mark.parametrize(
    "piece", ["<div>a. ", "<b>", "</b>", "<a ", "<!--", '<i x="', "<", "&#1", "1"]
)
def test_pathological_markup_parses_in_linear_time(piece):
    start_time = time.process_time()
    extract_page_text("&#" + piece * 50_000)
    assert time.process_time() - start_time < 20


def test_random_markup_preserves_word_order_without_duplicates():
    rng = Random(19)
    tags = "div p h1 h2 li ul td tr table a b svg form article main header nav body section".split()
    attributes = ["", "", ' class="post"', ' class="ad"', ' href="/"', " hidden", "/"]
    for _ in range(3000):
        fragments = (
            rng.choice(
                [f"<{tag}{rng.choice(attributes)}>", f"</{tag}>", f" {position} "]
            )
            for position, tag in enumerate(rng.choices(tags, k=40))
        )
        positions = [
            int(word) for word in extract_page_text("".join(fragments)).split()
        ]
        assert positions == sorted(set(positions))


def test_handles_edge_case_rows(spark):
    long_page = "<article>" + f"<p>{FIRST_PARAGRAPH}</p>" * 20_000
    pages = [
        (1, None),
        (2, ""),
        (None, "<p>A."),
        (3, "<p>B."),
        (3, "<p>B."),
        (4, long_page),
    ]
    pages_df = spark.createDataFrame(
        [(*page, "old") for page in pages], "id int, html string, text string"
    )
    actual = rows(
        extract_main_text(with_clashing_columns(pages_df)).select("text", "row")
    )
    assert actual == [
        (text, "kept")
        for text in ("", "", "A.", "B.", "B.", " ".join([FIRST_PARAGRAPH] * 20_000))
    ]
    assert rows(extract_main_text(pages_df.filter("id > 9"))) == []


def test_sample_page_text_matches_article_element(spark, sample):
    expected = []
    for page_id, url, page in sorted_rows(stored(sample, "pages")):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert sorted_rows(page_texts(spark, sample)) == expected
