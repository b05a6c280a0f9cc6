"""Tests for main text extraction on known page layouts. All pages are synthetic."""

import html
import re

import pytest

from tests.llm.corpus import pages, get_physical_plan, with_conflicting_columns
from tests.samples import count_values, records
from trailhouse.llm import runs
from trailhouse.llm.main_text import extract_main_text, extract_article_text

PARAGRAPH_1 = "The harbour opened in spring, after years of delay, and the first ships came at dawn."
PARAGRAPH_2 = "Traders, pilots and fishermen watched from the quay, some of them for hours on end."
PARAGRAPH_3 = "By evening, when the tide turned, the town had sold out of bread, rope and postcards."
UNRELATED_PARAGRAPH = "Unrelated words, with many commas, go on, and on, and on, for a good while, as they do."
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another story, number {n}, to read</a>' for n in range(9)
)
ARTICLE_HTML = f"<p>{PARAGRAPH_1}</p><p>{PARAGRAPH_2}</p><p>{PARAGRAPH_3}</p>"

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}"
    f"</article><aside><p>{UNRELATED_PARAGRAPH}</aside></main><footer>{UNRELATED_PARAGRAPH}</footer>",
    "named boxes": f'<div id="cookieNotice"><p>{UNRELATED_PARAGRAPH}</div><div class="content has-sidebar">'
    f"{ARTICLE_HTML}</div><div class=sidebar><p>{UNRELATED_PARAGRAPH}</div><div class='site-footer'>{UNRELATED_PARAGRAPH}</div>",
    "no hints": f"<div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>All prices include tax.</div>",
    "table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{PARAGRAPH_1}<br><br>{PARAGRAPH_2}<br> <br>{PARAGRAPH_3}"
    "<tr><td>Imprint",
    "longer comments": f'<div class="post">{ARTICLE_HTML}</div><section id="comments">'
    + f"<article><p>{UNRELATED_PARAGRAPH}<p>{UNRELATED_PARAGRAPH}</article>" * 20,
    "clutter inside": f'<article><p>{PARAGRAPH_1}</p><div class="ad-slot">{UNRELATED_PARAGRAPH}</div><p>{PARAGRAPH_2}<ul>{LINKS_HTML}'
    f"</ul><form><p>{UNRELATED_PARAGRAPH}<input></form><p hidden>{UNRELATED_PARAGRAPH}<p style='display: none'>{UNRELATED_PARAGRAPH}"
    f"<p>{PARAGRAPH_3}</p><div class=comments>{UNRELATED_PARAGRAPH}</div></article>",
    "split by an advert": f"<div class=part><p>{PARAGRAPH_1}<p>{PARAGRAPH_2}</div><div class=promo>{UNRELATED_PARAGRAPH}</div>"
    f"<div class=part><p>{PARAGRAPH_3}</div><div>Imprint</div>",
    "loose paragraph": f"<div><p>{PARAGRAPH_1}</p><div><p>{PARAGRAPH_2}<p>{PARAGRAPH_3}</div><div><a>Home</a></div>",
    "sections": f"<article><section><p>{PARAGRAPH_1}<p>{PARAGRAPH_2}</section><section><div><p>{PARAGRAPH_3}</article>",
    "bare sections": f"<section><p>{PARAGRAPH_1}<p>{PARAGRAPH_2}</section><section><p>{PARAGRAPH_3}</section><div>Legal",
    "boxes as paragraphs": f"<ul>{LINKS_HTML}</ul><div><div>{PARAGRAPH_1}</div><div>{PARAGRAPH_2}</div><div>{PARAGRAPH_3}",
    "code and comments": f"<title>{UNRELATED_PARAGRAPH}</title><style>p>a{{}}</style><SCRIPT>s='<p>{UNRELATED_PARAGRAPH}</p>'"
    f'</SCRIPT><!-- <p>{UNRELATED_PARAGRAPH}</p> --><div title="a > b">{ARTICLE_HTML}<noscript>{UNRELATED_PARAGRAPH}</noscript></div>',
    "unclosed tags": f"<div><p><b>{PARAGRAPH_1}<br><p><i>{PARAGRAPH_2}</b></span><p>{PARAGRAPH_3}<!-- {UNRELATED_PARAGRAPH}",
    "wrapper named for both columns": "<div class=content-sidebar-wrap><div class=entry>"
    f"{ARTICLE_HTML}</div><div class=sidebar><p>{UNRELATED_PARAGRAPH}</div></div><div>Imprint</div>",
    "wrapper named for what it has": f"<div class=page-with-sidebar><div>{ARTICLE_HTML}</div>"
    f"<div class=sidebar><p>{UNRELATED_PARAGRAPH}</div></div>",
    "article in a widget": f"<div id=main><div class='widget Blog'><div class=post-body>{ARTICLE_HTML}"
    f"</div><div class=comments>{f'<p>{UNRELATED_PARAGRAPH}' * 9}</div></div><div class=widget>{UNRELATED_PARAGRAPH}</div>",
    "teasers in a longer sidebar": f"<div>{ARTICLE_HTML}</div><div class=sidebar>"
    + f"<article><p>{UNRELATED_PARAGRAPH}</article>" * 20,
    "comments known by their heading": f"<div>{ARTICLE_HTML}</div><div><h3>20 <b>Comments</b></h3>"
    + f"<div><p>{UNRELATED_PARAGRAPH}</div>" * 20,
    "comments in other words": f"<div>{ARTICLE_HTML}</div><div id=kommentare>{f'<p>{UNRELATED_PARAGRAPH}' * 9}</div>"
    + f"<div itemprop=comment><p>{UNRELATED_PARAGRAPH}<p>{UNRELATED_PARAGRAPH}</div>"
    * 3,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        extract_article_text(LAYOUTS[layout])
        == f"{PARAGRAPH_1}\n\n{PARAGRAPH_2}\n\n{PARAGRAPH_3}"
    )


def test_preserves_headings_lists_quotes_and_short_lines():
    page = f"<form><nav>{LINKS_HTML}</nav><h1>Harbour</h1><div><p>{PARAGRAPH_1}<h2 id=comments>Views</h2>"
    page += f"<ul><li>Rope<li>Bread</ul><blockquote><p>{PARAGRAPH_2}</blockquote><p><a href=/>Yes.</a>"
    assert extract_article_text(page).split("\n\n") == [
        "Harbour",
        PARAGRAPH_1,
        "Views",
        "Rope",
        "Bread",
        PARAGRAPH_2,
        "Yes.",
    ]


def test_extracts_article_wrapped_in_boilerplate_markup():
    comments = f"<div class=comments>{f'<p>{UNRELATED_PARAGRAPH}' * 20}</div>"
    page = f"<article class='social-media'><h1>T</h1><p>{PARAGRAPH_1}<span class=ad>Buy</span></article>"
    assert extract_article_text(page + comments) == f"T\n\n{PARAGRAPH_1}"
    form_page = f"<form><div id=header>{UNRELATED_PARAGRAPH}</div><div>{ARTICLE_HTML * 3}</div></form>"
    assert extract_article_text(form_page) == "\n\n".join(
        [PARAGRAPH_1, PARAGRAPH_2, PARAGRAPH_3] * 3
    )


def test_preserves_article_containing_comments_heading():
    expected = f"{PARAGRAPH_1}\n\nComments\n\n{PARAGRAPH_2}"
    assert (
        extract_article_text(
            f"<article><p>{PARAGRAPH_1}<section><h2>Comments</h2><p>{PARAGRAPH_2}"
        )
        == expected
    )
    assert (
        extract_article_text(
            f"<div>{PARAGRAPH_1}<h2>Comments</h2><p>{PARAGRAPH_2}</div>"
        )
        == expected
    )
    assert (
        extract_article_text(f"<div><h2>Comments</h2><p>{PARAGRAPH_2}</div>")
        == f"Comments\n\n{PARAGRAPH_2}"
    )


def test_prefers_short_article_over_sidebar_teasers():
    teasers = f"<div class=sidebar>{f'<div class=post><p>{UNRELATED_PARAGRAPH}</div>' * 9}</div>"
    assert (
        extract_article_text(f"<article><p>Closed today.</article>{teasers}")
        == "Closed today."
    )


def test_decodes_entities_once_and_collapses_whitespace():
    page = "<p> a &amp;lt; b\n\t&#233;&#x1D4B3; &lt;p&gt; 1 < 2 in<b>side</b><br>next&nbsp; </p>"
    assert extract_article_text(page) == "a &lt; b é𝒳 <p> 1 < 2 inside next"


def test_returns_empty_text_for_page_without_article():
    assert (
        extract_article_text(
            f"<div><ul>{LINKS_HTML}</ul></div><footer>{UNRELATED_PARAGRAPH}</footer>"
        )
        == ""
    )
    assert (
        extract_article_text(
            f"<div class=sidebar><div class=widget-content><p>{UNRELATED_PARAGRAPH}<p>{UNRELATED_PARAGRAPH}"
        )
        == ""
    )
    assert (
        extract_article_text(
            f"<div id=comments><article><p>{UNRELATED_PARAGRAPH}<p>{UNRELATED_PARAGRAPH}"
        )
        == ""
    )


@pytest.mark.parametrize(
    "junk", ["<div>", "<b>", "</p>", "<!--", "<a href='", "<script ", "<![x "]
)
def test_parses_pathological_markup_in_linear_time(junk):
    assert extract_article_text(f"<p>{PARAGRAPH_1}</p>{junk * 100_000}") == PARAGRAPH_1


def test_oversized_numeric_entity_decodes_to_replacement_character():
    assert extract_article_text(f"<p>a &#{'9' * 5000}; b") == "a � b"


def test_html_extraction_run_returns_article_for_each_page(spark, typical):
    rows_by_id = {
        row["page_id"]: row for row in records(runs.html_extraction(spark, typical))
    }
    for page in records(runs.read_table(spark, typical, "pages")):
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        assert [*rows_by_id[page["page_id"]].values()] == [
            page["page_id"],
            page["url"],
            text,
            len(text),
        ]


def test_extracts_edge_case_rows_without_shuffle(spark):
    rows = (1, None, None), (None, "u", ""), (2, "u", "plain"), (2, "u", "plain")
    extracted = extract_main_text(
        with_conflicting_columns(pages(spark, *rows, (3, "u", ARTICLE_HTML * 9000)))
    )
    assert "Exchange" not in get_physical_plan(extracted)
    long_text = "\n\n".join([PARAGRAPH_1, PARAGRAPH_2, PARAGRAPH_3] * 9000)
    actual = count_values(extracted, "page_id", "text")
    assert actual == {(1, ""): 1, (None, ""): 1, (2, "plain"): 2, (3, long_text): 1}
