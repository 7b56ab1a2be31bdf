"""Tests for main text extraction across HTML layouts. The pages are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from askledger.llm import queries
from askledger.llm.html_extraction import (
    extract_main_text,
    high_cluster_mask,
    main_text,
    smooth,
)
from tests.llm.corpus import (
    assert_input_columns_preserved,
    collect_by_id,
    collect_rows,
    with_conflicting_columns,
)

LONG_PARAGRAPH = (
    "The river rose through the night and by morning had reached the old mill. " * 4
).strip()
ARTICLE_BLOCKS = ["Flood", LONG_PARAGRAPH, "It fell.", LONG_PARAGRAPH, "The end."]
ARTICLE_HTML = f"<h1>{ARTICLE_BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in ARTICLE_BLOCKS[1:]
)
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
COMMENT_HTML = f"<p>I disagree. {LONG_PARAGRAPH * 5}</p>"
HEADLINE = ARTICLE_HTML[: ARTICLE_HTML.index("<p>")]
BODY = ARTICLE_HTML[ARTICLE_HTML.index("<p>") :]
H2_ARTICLE_HTML = ARTICLE_HTML.replace("h1>", "h2>")

LAYOUTS = {
    "semantic": f"<header>Daily</header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside>{LONG_PARAGRAPH}</aside></main><footer>{LONG_PARAGRAPH}</footer>",
    "named": f'<div id="cookieBanner">{LONG_PARAGRAPH}</div><div class="post has-sidebar">{ARTICLE_HTML}</div>'
    f'<div class="user-comments">{COMMENT_HTML}</div>',
    "unnamed": f"<div>{NAV_LINKS_HTML}</div><div><div>Buy now</div><div>{ARTICLE_HTML}</div>{NAV_LINKS_HTML}</div>"
    "<div><b>©</b> <i>Daily</i></div>",
    "meaningless names": f'<div class="x1"><p>{LONG_PARAGRAPH}<p>Agree</div><div class="x2">{ARTICLE_HTML}</div>'
    + f'<div class="x3"><b>Reader</b><p>{LONG_PARAGRAPH}</div>' * 4,
    "sections": "<main>"
    + re.sub(
        f"<p>{LONG_PARAGRAPH}</p><p>.*?</p>", r"<section>\g<0></section>", ARTICLE_HTML
    )
    + "<div><p>More<p>Even more</div></main><p>Imprint",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>Weather<tr><td>Imprint</table>",
    "interrupted": "<article>"
    + ARTICLE_HTML.replace(
        "<p>It", '<div class="ad">Buy</div><form>Mail<input></form><p>It'
    )
    + f'<section id="comments"><article>{COMMENT_HTML}</article></section></article>',
    "own header": "<article>"
    + re.sub("<h1>.*</h1>", r"<header>\g<0>Share</header>", ARTICLE_HTML),
    "wrapped": f'<form><div class="sidebar-layout"><nav>Home</nav><div>{ARTICLE_HTML}</div></div></form>',
    "unclosed": f"<title>Flood</title><div>{NAV_LINKS_HTML}</div><article>{ARTICLE_HTML.replace('</p>', '<b>')}",
    "bare": ARTICLE_HTML + NAV_LINKS_HTML,
    "body in two parts": f'{NAV_LINKS_HTML}<div>{HEADLINE}<div class="lead">'
    + BODY.replace("fell.</p>", 'fell.</p></div><div class="ad">Buy</div><div>')
    + f"</div><div><b>Reader</b><p>{LONG_PARAGRAPH}</div></div>",
    "site name as headline": f"<div><h1>Daily</h1>{NAV_LINKS_HTML}</div><p>Log in<div>{H2_ARTICLE_HTML}</div>",
    "wrapped without headline": f"<form><div>{NAV_LINKS_HTML}</div><div>{H2_ARTICLE_HTML}</div></form>",
    "named by its state": f'<article class="comments-open">{ARTICLE_HTML}</article><div>{COMMENT_HTML * 2}</div>',
    "comments by their heading": f"<article>{ARTICLE_HTML}<section><h3>2 Comments</h3>{COMMENT_HTML * 2}",
    "unnamed links": f"<article>{ARTICLE_HTML}<div><h3>Read on</h3>{NAV_LINKS_HTML}</div></article>",
    "inline advert": "<article>"
    + ARTICLE_HTML.replace("It fell", 'It <span class="ad">Buy</span>fell'),
    "header of a post": f'<div><div class="entry-header">{HEADLINE}</div><div>{BODY}</div></div>',
    "header of main": f"<header><h1>Daily</h1></header><main><header>{HEADLINE}</header>{BODY}",
    "open anchor": f'<div><a name="top">{ARTICLE_HTML}</div>',
    "heading with an id": ARTICLE_HTML.replace(
        "<p>It fell.</p>", '<h2 id="social">It fell.</h2>'
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]).split("\n\n") == ARTICLE_BLOCKS


@pytest.mark.parametrize(
    "page", ["{}", "<div>{}</div>", NAV_LINKS_HTML + "<div>{}</div><p>Imprint"]
)
@pytest.mark.parametrize(
    "section",
    [
        "<div><h2>{}</h2>{}</div>",
        "<div><ul><li>{}</ul>{}</div>",
        "<div><h2>{}</h2><div>{}</div></div>",
    ],
)
def test_keeps_all_sections_without_article_element(page, section):
    sections = [section.format(name, f"<p>{LONG_PARAGRAPH}</p>" * 2) for name in "ABC"]
    body = HEADLINE + f'<div class="ad">{LONG_PARAGRAPH}</div>'.join(sections)
    body += f"<div><h3>Comments</h3>{COMMENT_HTML}</div><div><b>Reader</b><p>{LONG_PARAGRAPH}</div>"
    expected = [
        "Flood",
        *(block for name in "ABC" for block in (name, LONG_PARAGRAPH, LONG_PARAGRAPH)),
    ]
    assert main_text(page.format(body)).split("\n\n") == expected


def test_prefers_short_article_over_long_comments():
    page = f"<article>{HEADLINE}<p>It fell.</article><div><b>Reader</b>{COMMENT_HTML}</div>"
    assert main_text(page) == "Flood\n\nIt fell."


def test_decodes_entities_normalizes_whitespace_and_skips_hidden_content():
    page = """<style>p{}</style><article><p> Fish\n &amp;\tchi<b>ps</b>&nbsp;&#x1F600; &lt;p&gt;
        <script>say("</p>")</script><!-- no --><span hidden>no</span> a<br>b<br> <br>c
        <ul><li><a href="/">a link</a></ul><![odd]>
        <div style="display: none"><p>no</div></article>"""
    assert main_text(page) == "Fish & chips 😀 <p> a b\n\nc\n\na link"


def test_smoothing_keeps_short_line_between_content_lines():
    ratios = np.array([0, 1, 0, 0, 0, 90, 90, 2, 90, 90, 0, 0, 0, 1, 0], float)
    assert np.flatnonzero(high_cluster_mask(ratios)).tolist() == [5, 6, 8, 9]
    assert np.flatnonzero(high_cluster_mask(smooth(ratios, 1))).tolist() == [
        5,
        6,
        7,
        8,
        9,
    ]


@given(
    st.lists(
        st.sampled_from("< > </ <! <![ & # x p div a li br script hidden = ' /".split())
    )
)
def test_malformed_html_does_not_raise(fragments):
    text = main_text(" ".join(fragments)) + main_text("".join(fragments))
    assert text == text.strip()


def test_handles_edge_case_rows_long_pages_and_conflicting_columns(spark):
    long_page = "<div>" * 5000 + f"<p>{LONG_PARAGRAPH}" * 5000
    pages = [
        (None, None),
        (1, ""),
        (2, NAV_LINKS_HTML),
        (3, "é😀"),
        (3, "é😀"),
        (4, long_page),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(pages, "page_id long, html string")
    )
    rows = collect_rows(extract_main_text(df))
    assert [row["text"] for row in rows] == [
        "",
        "",
        "",
        "é😀",
        "é😀",
        "\n\n".join([LONG_PARAGRAPH] * 5000),
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
    assert_input_columns_preserved(rows[0])
    assert extract_main_text(df.limit(0)).isEmpty()


def test_page_texts_report_on_snapshot(spark, snapshot):
    report = collect_by_id(queries.page_texts(spark, snapshot), "page_id")
    for page in queries.read_table(spark, snapshot, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = [re.sub("<[^>]*>", "", block) for block in re.split("<p>", article)]
        expected = [" ".join(html.unescape(block).split()) for block in blocks]
        assert report[page.page_id]["text"] == "\n\n".join(filter(None, expected))
