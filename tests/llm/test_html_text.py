"""Test main text extraction from HTML. All pages are synthetic, and some are deliberately malformed."""

import html
import re

import pytest

from tallyhouse.llm.html_text import (
    find_dense_ranges,
    extract_main_text,
    extract_page_text,
)
from tallyhouse.llm.queries import page_articles
from tests.llm.corpus import sample_rows, with_conflicting_columns
from tests.samples import make_frame

FIRST_PARAGRAPH = (
    "The harbour reopened on Monday after the storm, and the ships left at dawn. " * 2
    + "Good."
)
SECOND_PARAGRAPH = "Repairs to the northern pier will take until spring, the harbour master said today."
BODY = f"<h1>Harbour</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = "\n\n".join(["Harbour", FIRST_PARAGRAPH, "Yes.", SECOND_PARAGRAPH])
LINKS = "".join(f'<li><a href="/{n}">Section number {n}</a></li>' for n in range(30))
COMMENT_TEXT = "I have a long opinion about this, which goes on and on and on. " * 6


def extract_text(page):
    return extract_page_text(page, window=3, surge=120)


@pytest.mark.parametrize(
    "page",
    [
        pytest.param(
            f"<header>Daily</header><nav>{LINKS}</nav>"
            f"<article>{BODY}<footer>Tags</footer></article><aside>{COMMENT_TEXT}</aside>"
            f'<section id="comments"><article>{COMMENT_TEXT}</article></section>',
            id="semantic tags",
        ),
        pytest.param(
            f"<main><article>{BODY}</article><p>{COMMENT_TEXT}</main>",
            id="article in main",
        ),
        pytest.param(
            f'<body class="has-sidebar"><div class="cookie-notice">{COMMENT_TEXT}</div>'
            f'<div class="post with-comments">{BODY}</div><div class="commentList">{COMMENT_TEXT}</div>',
            id="class names",
        ),
        pytest.param(
            f"<div><div>Daily News</div></div><div><ul>{LINKS}</ul></div>"
            f"<div><div>{BODY}</div></div>"
            f'<div><a href="/">Home</a> | <a href="/a">About</a></div><div><div>© 2020</div></div>',
            id="density alone",
        ),
        pytest.param(
            f"<div>Daily News</div><div>{BODY}</div><div>Imprint and contact</div>",
            id="density alone in flat markup",
        ),
        pytest.param(
            f"<div><div>{BODY}</div></div><div><div><p>{COMMENT_TEXT[:121]}</p></div></div>",
            id="a lighter passage elsewhere",
        ),
        pytest.param(
            f'<form><main><h1>Harbour</h1><div class="ad"><div>{COMMENT_TEXT}</div></div><p>{FIRST_PARAGRAPH}'
            f'<p hidden>No.<p>Yes.<form>{COMMENT_TEXT}</form><script>"</p>"</script>'
            f"<p>{SECOND_PARAGRAPH}</main></form>",
            id="furniture inside the article",
        ),
    ],
)
def test_extracts_article_without_boilerplate(page):
    assert (
        extract_text("<html><head><title>Title</title><style>p{}</style></head>" + page)
        == ARTICLE
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>&amp;amp; ch<b>ip</b>s&nbsp;&#8364;5\n\t&lt;b&gt; AT&T",
            "&amp; chips €5 <b> AT&T",
        ),
        ("<p>one<br>two<br> <br>three<!-- <p>not this -->", "one two\n\nthree"),
        ('<p title="a>b">1 < 2</i></div><![odd[x]]> and <a href="', "1 < 2\n\nand"),
        (
            "<article><h1><a href=x>Linked</a></h1><ul><li>a<li>b</ul>",
            "Linked\n\na\n\nb",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<ul>{LINKS}</ul>", ""),
        ("no markup", "no markup"),
    ],
    ids=["references", "breaks", "broken", "lists", "deep", "only links", "plain"],
)
def test_markup_is_stripped(page, text):
    assert extract_text(page) == text


def test_extraction_continues_after_unmarked_ad():
    page = (
        "<div>"
        + f"<p>{FIRST_PARAGRAPH}" * 5
        + "<div><a href=/buy>Buy now</a></div><p>The end.</div>"
    )
    assert extract_text(page) == "\n\n".join([*[FIRST_PARAGRAPH] * 5, "The end."])


def test_dense_ranges_span_from_density_rise_to_next_drop():
    weights = [9, 0, 0, 0, 20, 90, 0, 0, 30, 0, 0, 0, 40, 0, 0, 0, 100]
    assert list(find_dense_ranges(weights, 3, 100)) == [slice(4, 9), slice(16, 17)]
    assert list(find_dense_ranges([5, 0, 0, 0, 5], 3, 100)) == [
        slice(0, 1),
        slice(4, 5),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>🎁"),
        (None, "<p>🎁"),
        (3, "<p>long one" * 50_000),
    ]
    pages = make_frame(spark, rows, "page_id long, html string")
    pages = with_conflicting_columns(pages, "text", "n_chars")
    result = extract_main_text(pages).collect()
    assert [row.text for row in result] == [
        "",
        "",
        "🎁",
        "🎁",
        "\n\n".join(["long one"] * 50_000),
    ]
    assert all(row.n_chars == len(row.text) for row in result)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_extracts_full_articles_from_sample_pages(spark, sample_dir):
    expected = {}
    for page in sample_rows(sample_dir("sf0.01"), "pages"):
        blocks = re.split(
            "<[^>]+>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        texts = (" ".join(html.unescape(block).split()) for block in blocks)
        expected[page["page_id"]] = "\n\n".join(filter(None, texts))
    result = page_articles(spark, sample_dir("sf0.01")).select("page_id", "text")
    assert dict(result.collect()) == expected
