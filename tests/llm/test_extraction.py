"""Tests for main text extraction on unseen layouts and malformed HTML."""

import html
import re

import pytest

from sluicebox.llm.extraction.blocks import Page
from sluicebox.llm.extraction.examples import generate_labelled_pages
from sluicebox.llm.extraction.main_text import (
    default_model,
    extract_main_text,
    fit_model,
    main_text,
)
from sluicebox.llm.jobs import page_main_texts
from tests.compare import get_physical_plan, collect_rows
from tests.llm.documents import to_multiset, read_stored_rows, with_conflicting_columns

FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower meadows were under water."
SECOND_PARAGRAPH = (
    "Nobody in the village could remember a spring like it, though many had been wet."
)
ARTICLE_HTML = (
    f"<h1>High water</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
)
NAV_LINKS_HTML = (
    '<a href="/">Home</a> <a href="/news">News</a> <a href="/about">About</a>'
)
COMMENT_HTML = (
    "<p>I was there, and it was far worse than this report makes it sound, believe me.</p>"
    * 4
)

LAYOUTS = {
    "semantic": f"""<header><h1>The Post</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}
        <footer>Filed under weather</footer></article><section id="comments"><article>{COMMENT_HTML}
        </article></section></main><aside>{COMMENT_HTML}</aside><footer>Imprint</footer>""",
    "class names": f"""<div id="cookieNotice"><p>This site stores small files.</p></div>
        <div class="main-menu">{NAV_LINKS_HTML}</div><div class="post-body">{ARTICLE_HTML}<div class="ad-slot">Buy
        boots.</div></div><div class="comment-list"><div class="content">{COMMENT_HTML}</div></div>""",
    "no names": f"""<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div><ul><li>{NAV_LINKS_HTML}</ul></div></div>
        <div>&copy; 2020 The Post</div>""",
    "table": f"""<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>&copy; The Post</table>""",
    "wrapped in a form": f"""<form><div class="layout has-sidebar"><nav>{NAV_LINKS_HTML}</nav>
        <div id="content">{ARTICLE_HTML}</div></div></form>""",
    "inserts": f"""<article><header><h1>High water</h1></header><p>{FIRST_PARAGRAPH}<aside>Read on</aside>
        <p>Yes.<form><p>Get our letter.</p><input></form><p>{SECOND_PARAGRAPH}</article>""",
    "unnamed parts in main": f"""<main><div class="x1">{ARTICLE_HTML}</div><section class="x2"><div><a
        href="/u">Kim</a> <p>It was far worse than that.</p></div></section></main>""",
    "teasers as articles": f"""<div class="story">{ARTICLE_HTML}</div><div><article><h3><a href="/b">Snow
        in May</a></h3><p>The passes are closed again.</p></article></div>""",
    "bare": ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layout(layout):
    assert (
        main_text(LAYOUTS[layout], default_model())
        == f"High water\n{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d&nbsp;&amp;lt; &#x1F600;<p>e<br>f",
            ["a bc d &lt; 😀", "e", "f"],
        ),
        (
            '<script>x = "</p><p>no"</SCRIPT><!-- <p>no --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        ("<head><title>no</title><style>no</style><body>yes</div></i>!", ["yes!"]),
        (
            "<p>a<span hidden><span>no</span>no</span>b<svg><g/><text>no</text></svg>c",
            ["abc"],
        ),
        (
            '<div style="display: none">no</div><p class="hidden-xs">a<!-- never closed',
            ["a"],
        ),
        ("<p>a<script>never closed<p>b", ["a"]),
        ("&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";", ["A�"]),
    ],
)
def test_parses_markup_into_blocks(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "</p>", "<", "<a b='", "<!--x>", "<script "]
)
def test_parses_pathological_markup_in_linear_time(unit):
    assert main_text(
        f"<p>{FIRST_PARAGRAPH}</p>" + unit * 50_000, default_model()
    ).startswith(FIRST_PARAGRAPH)


def test_precision_and_recall_on_held_out_layouts():
    actual, expected = set(), set()
    for page_index, (markup, text) in enumerate(generate_labelled_pages(300, seed=1)):
        actual |= {
            (page_index, line)
            for line in main_text(markup, default_model()).split("\n")
        }
        expected |= {(page_index, line) for line in text.split("\n")}
    assert len(actual & expected) > 0.98 * max(len(actual), len(expected))


def test_fits_model_on_custom_labels(spark):
    rows = [
        (f"<article>no {n}</article><aside>yes {n}</aside>", f"yes {n}")
        for n in range(30)
    ]
    model = fit_model(
        spark.createDataFrame([*rows, (None, None)], "html string, text string")
    )
    assert main_text("<article>one</article><aside>two</aside>", model) == "two"


def test_extracts_edge_case_pages_without_shuffle(spark):
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}' * 9000}"
    long_text = "\n".join([FIRST_PARAGRAPH] * 9000)
    cases = [
        (None, None, None, ""),
        (1, "u", "", ""),
        (2, "u", f"<nav>{NAV_LINKS_HTML}</nav>", ""),
    ]
    cases += [(3, None, FIRST_PARAGRAPH, FIRST_PARAGRAPH)] * 2 + [
        (4, "u", long_page, long_text)
    ]
    pages = spark.createDataFrame(
        cases, "page_id long, url string, html string, text string"
    )
    extracted = extract_main_text(with_conflicting_columns(pages))
    assert to_multiset(collect_rows(extracted)) == to_multiset(
        collect_rows(pages.drop("html"))
    )
    assert "Exchange" not in get_physical_plan(extracted)
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_job_extracts_article_text_from_every_page(spark, sample_dir):
    expected = []
    for row in read_stored_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert to_multiset(collect_rows(page_main_texts(spark, sample_dir))) == to_multiset(
        expected
    )
