"""Test main-text extraction on synthetic pages with various layouts and on the sample pages."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from regionrisk.llm import queries
from regionrisk.llm.html_extraction import (
    extract_main_text,
    gaussian_smooth,
    extract_page_text,
    two_means_threshold,
)
from tests.llm.corpora import sort_rows, make_prose
from tests.support import make_df, read_raw_rows

ARTICLE_BLOCKS = [
    "A title",
    make_prose(1, 60),
    "Short.",
    "A heading",
    make_prose(2, 40),
    "First item",
    "Second item",
    "The end.",
]
ARTICLE_HTML = "<h1>{}</h1><p>{}</p><p>{}<h2>{}</h2><p>{}</p><ul><li>{}<li>{}</ul><p>{}</p>".format(
    *ARTICLE_BLOCKS
)
LINKS_HTML = "<ul>" + '<li><a href="/x">Some other page</a></li>' * 8 + "</ul>"
UNRELATED_HTML = f"<p>{make_prose(3, 90)}</p>"

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside>{UNRELATED_HTML}</aside></main><footer>{UNRELATED_HTML}</footer>",
    "class names": f'<div id="header"><h1>Site</h1></div><div class="cookieNotice">{UNRELATED_HTML}</div>'
    f'<div class="post">{ARTICLE_HTML}'
    f'</div><div id="comments"><h3>Readers</h3>{UNRELATED_HTML * 4}</div><div class="site-footer">{UNRELATED_HTML}</div>',
    "no hints at all": f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><div>Imprint</div>{LINKS_HTML}</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "straight in the body": f"{LINKS_HTML}{ARTICLE_HTML}{LINKS_HTML}<div>Imprint</div>",
    "inside one form": f'<form><div class="page has-sidebar"><div>{ARTICLE_HTML}</div>'
    f'<div class="sidebar">{LINKS_HTML}</div></div></form>',
    "frame around a short main part": f'<div class="content-sidebar-wrap"><main>{ARTICLE_HTML}</main></div>'
    f'<div id="comments">{UNRELATED_HTML * 6}</div>',
    "classes that name a topic or a state": '<div class="page has-sidebar">'
    f'<article class="post category-social tag-cookies">{ARTICLE_HTML}</article></div><div id="comments">{UNRELATED_HTML * 6}</div>',
    "furniture within the article": "<article>"
    + ARTICLE_HTML.replace(
        "<h2>",
        '<div class="ad">Buy now</div><form><label>Mail</label><button>Go</button></form><h2>',
    )
    + f'<section class="comments"><article>{UNRELATED_HTML * 3}</article></section><footer>Tags</footer></article>',
    "title in the article's header": "<article>"
    + ARTICLE_HTML.replace(
        "<h1>A title</h1>", "<header><h1>A title</h1><div>Monday</div></header>"
    )
    + "</article>",
    "title beside the text": "<div><div>"
    + ARTICLE_HTML.replace("</h1>", '</h1></div><div class="body">')
    + f"</div>{LINKS_HTML}",
    "split by an advert": '<div class="part">'
    + ARTICLE_HTML.replace(
        "<h2>", '</div><div class="ad">Buy now</div><div class="part"><h2>'
    )
    + "</div>",
    "lead and body": '<div class="lead">'
    + ARTICLE_HTML.replace("<h2>", '</div><div class="body"><h2>')
    + f"</div>{LINKS_HTML}",
    "unmarked comments": f"<div>{ARTICLE_HTML}</div><div>"
    + f"<div><b>A reader</b><p>{make_prose(4, 30)}</p></div>" * 5
    + "</div>",
    "longer unmarked comments": f"<div>{ARTICLE_HTML}</div><table><tr><td>{f'<p>{make_prose(4, 50)}</p>' * 4}</table>",
    "long unmarked notice": f"<div>{make_prose(4, 900)}</div><article>{ARTICLE_HTML}</article>",
    "unmarked sibling": f"<div>{UNRELATED_HTML}<p>Accept</p></div><div>{ARTICLE_HTML}</div>",
    "hidden parts": f'<article>{ARTICLE_HTML}<p hidden>No</p><div style="display: none">{UNRELATED_HTML}</div><noscript>No</noscript>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article(layout):
    head = '<head><title>Tab</title><style>p{color:red}</style><script>let end = "</p>";</script></head>'
    assert (
        extract_page_text(
            f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>"
        ).split("\n")
        == ARTICLE_BLOCKS
    )


def test_keeps_nested_sections_and_heading_between_them():
    blocks = [
        "A title",
        make_prose(1, 50),
        make_prose(2, 50),
        "A heading",
        make_prose(3, 50),
        make_prose(4, 50),
    ]
    lead = '<div class="lead"><h1>{}</h1><p>{}<p>{}</div>'
    body = '<section class="body"><p>{}<p>{}</section>'
    article_html = f"<div>{lead}</div><h2>{{}}</h2><div>{body}</div>".format(*blocks)
    assert (
        extract_page_text(
            f'<body>{article_html}{LINKS_HTML}<div class="legal"><p>Imprint{UNRELATED_HTML}</div></body>'
        ).split("\n")
        == blocks
    )


def test_keeps_lead_before_longer_body():
    blocks = ["A title", *(make_prose(seed, 50) for seed in range(5))]
    article_html = '<h1>{}</h1><div class="lead"><p>{}<p>{}</div><div class="body"><p>{}<p>{}<p>{}</div>'.format(
        *blocks
    )
    assert (
        extract_page_text(
            f'<body><div class="top">{UNRELATED_HTML}<p>Accept</div>{article_html}{LINKS_HTML}</body>'
        ).split("\n")
        == blocks
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a &amp;\n\t b&#233;&#x1F600; &lt;i&gt; </p>", "a & bé😀 <i>"),
        (
            '<p>un<b>bro</b>ken, with <a href="/">a link</a> in <!-- no --> it</p>',
            "unbroken, with a link in it",
        ),
        ("<article><p><b>left open<br><p>second</article>", "left open\nsecond"),
        ("no markup", "no markup"),
        ("<p>before<![odd section]> after</p>", "before after"),
        ("<p>x&#" + "9" * 5_000 + ";</p>", "x\ufffd"),
        (f"<nav>{LINKS_HTML}</nav><footer>Only furniture</footer>", ""),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
        ("<p>cut off &amp" + "<a " * 30_000, "cut off &"),
    ],
    ids=range(9),
)
def test_decodes_entities_and_handles_malformed_markup(markup, text):
    assert extract_page_text(markup) == text


@given(
    st.lists(
        st.sampled_from(
            [*"<>&/ x", "<a href>", *"<p> </p> <div> </div> <li> <td> <h1> <!".split()]
        )
    )
)
def test_any_markup_yields_trimmed_nonempty_lines(fragments):
    assert all(
        line and line == line.strip()
        for line in extract_page_text("".join(fragments)).splitlines()
    )


def test_smoothing_preserves_constant_and_spreads_peak():
    assert gaussian_smooth(np.full(3, 5.0), 2) == pytest.approx([5, 5, 5])
    smoothed = gaussian_smooth(np.eye(21)[10], 1)
    assert smoothed[9] == pytest.approx(smoothed[10] * np.exp(-0.5))


def test_threshold_separates_high_ratios():
    assert two_means_threshold(np.array([0, 2, 90, 1, 120, 80, 3])) == 80


def test_handles_edge_case_rows(spark):
    long_text = make_prose(5, 50_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a</p>"),
        (3, "<p>b</p>"),
        (3, "<p>b</p>"),
        (4, f"<p>{long_text}</p>"),
    ]
    schema = {"page_id": "bigint", "html": "string", "TEXT": "string"}
    pages_df = make_df(
        spark,
        schema,
        [
            {"page_id": page_id, "html": markup, "TEXT": "old"}
            for page_id, markup in rows
        ],
    )
    expected = [(1, ""), (2, ""), (None, "a"), (3, "b"), (3, "b"), (4, long_text)]
    assert sort_rows(
        extract_main_text(pages_df).select("page_id", "text").collect()
    ) == sort_rows(expected)
    assert extract_main_text(make_df(spark, schema, [])).collect() == []


def test_extracts_article_elements_from_sample_pages(spark, medium_folder):
    def extract_article_text(markup):
        blocks = re.split(
            r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", markup)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (
            page["page_id"],
            page["url"],
            extract_article_text(page["html"]),
            len(extract_article_text(page["html"])),
        )
        for page in read_raw_rows(medium_folder, "pages")
    ]
    assert sorted(queries.main_texts(spark, medium_folder).collect()) == sorted(
        expected
    )
