"""Tests for main text extraction from synthetic HTML pages."""

import html
import re

import pytest

from tests.llm.support import run_text_sql, with_conflicting_columns
from tests.support import assert_same_rows, to_tuples
from varietal.llm import html_extraction, queries
from varietal.llm.html_blocks import parse_blocks
from varietal.sources.tables import create_local_table

PROSE = " ".join(
    ["The river was high in the spring and it ran over the banks of the town."] * 3
)
SHORT_PROSE = PROSE[:143]
FINNISH = " ".join(["Joki tulvi keväällä kaupungin rantojen yli."] * 8)
KEYWORDS = "cheap shoes " * 10 + "sale"
LINKS = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (f"{LINKS}<p>{PROSE}<p>Short.<p>{PROSE}{LINKS}", f"{PROSE} Short. {PROSE}"),
        (
            f"{LINKS}<p>Log in{LINKS}<div><p>{PROSE}<p>The end.</div><p>Print",
            f"{PROSE} The end.",
        ),
        (
            f"{LINKS}<h1>Title</h1><div><p>{PROSE}</div><p>{KEYWORDS}<p>© Us",
            f"Title {PROSE}",
        ),
        (f"<p>{PROSE}<article><p>{KEYWORDS}{LINKS}</article>", PROSE),
        (
            f"<div><p>{PROSE}<p>End.</div><article><p>Read on{LINKS}</article>",
            f"{PROSE} End.",
        ),
        (
            f"<div><p>{SHORT_PROSE}</div><article>Teaser</article>",
            f"{SHORT_PROSE} Teaser",
        ),
        (f"<h1>Title</h1><main><p>{PROSE}</main><p>{PROSE}", f"Title {PROSE} {PROSE}"),
        (f"<p>Log in<article><p>{PROSE}</article><p>{KEYWORDS}", PROSE),
        ("<p>Log in<article><p>Brief.</article><p>Print", "Brief."),
        (f"{LINKS}<article><p>{FINNISH}</article>{LINKS}", FINNISH),
        (f"<article><p>{FINNISH}{LINKS}</article><p>{PROSE}", f"{FINNISH} {PROSE}"),
        (
            "<header>Site</header><article><header><h1>A</h1></header>b<footer>c</footer>",
            "A b",
        ),
        (
            f"<article>a<div class='inline-ad'>{PROSE}</div>b<aside>c</aside></article>",
            "a b",
        ),
        (
            f"<p>{PROSE}<div id='userComments'><article><p>{PROSE}</article></div>",
            PROSE,
        ),
        (
            "<body class='sidebar'><div class='has-sidebar'>a</div><p class='cookie'>b<p>c",
            "a c",
        ),
        ("<form><main>kept<button>Send</button></main>gone</form>", "kept"),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- c --><p hidden>h",
            "",
        ),
        ("<p>un<b>bro</i>ken<br>a\n\t b", "unbroken a b"),
        ("&amp;lt; &#233;&eacute; 1 < 2", "&lt; éé 1 < 2"),
        ("<![odd]>text</div></p>", "text"),
    ],
)
def test_selects_content_blocks_by_rules_and_context(page, expected):
    blocks = html_extraction.select_content_blocks(
        parse_blocks(page), html_extraction.BlockThresholds()
    )
    assert " ".join(block.text for block in blocks) == expected


def test_handles_edge_cases_and_very_long_pages(spark):
    long_page = "<div>" * 5000 + f"<p>{PROSE}" * 5000
    rows = [(1, None), (None, ""), (2, "plain"), (2, "plain"), (3, long_page)]
    pages = with_conflicting_columns(
        create_local_table(spark, rows, "page_id long, html string"), "text"
    )
    extracted = pages.select("page_id", html_extraction.extract_main_text())
    expected = [
        (1, ""),
        (None, ""),
        (2, "plain"),
        (2, "plain"),
        (3, " ".join([PROSE] * 5000)),
    ]
    assert_same_rows(extracted, expected)
    assert (
        pages.filter("page_id > 9")
        .select(html_extraction.extract_main_text())
        .collect()
        == []
    )


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = to_tuples(run_text_sql(sample_dir, "FROM pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)
