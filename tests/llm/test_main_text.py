import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import prose, table
from tests.support import assert_rows_equal
from vigilake.llm import queries
from vigilake.llm.main_text import (
    find_max_subarray,
    extract_main_text,
    fit_content_probabilities,
    extract_page_text,
)

PAGES_SCHEMA = "page_id long, html string"
# Synthetic pages: the same article in several layouts.
FIRST, SECOND, OTHER = (
    " ".join(prose(seed, n_words).split()) for seed, n_words in enumerate((60, 40, 30))
)
BODY = f"<p>{FIRST}</p><ul><li>One<li>Two <a href=x>link</a>ed</ul><p>{SECOND}<p>End."
ARTICLE = f"Title\n{FIRST}\nOne\nTwo linked\n{SECOND}\nEnd."
LINKS = "<ul>" + "<li><a href=/>Another story</a></li>" * 5 + "</ul>"
LAYOUTS = [
    f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article><h1>Title</h1>{BODY}</article><aside>{OTHER}</aside>",
    f"<main><article><header><h1>Title</h1><p>By someone</header>{BODY}<footer>Tags</footer></article>"
    f"<section id=comments><article><p>{OTHER * 9}</article></section></main>",
    f"<article><h1>Title</h1><div class='ad-slot'>{OTHER}</div>{BODY}<form><p>Sign up<input></form>{LINKS}</article>"
    f"<div><p>{OTHER * 2}</div>",
    f"<div class=topMenu>{LINKS}</div><div class='page has-sidebar'><div class=post><h1>Title</h1>{BODY}</div>"
    f"<div class=sidebar><p>{OTHER}</div></div><div class=cookie-notice>{OTHER}</div>",
    f"<div class=a>{LINKS}</div><div class=b><h1>Title</h1><div class=c>{BODY}</div></div>"
    f"<div class=d><div><b>reader</b><p>{OTHER}</div><div><b>reader</b><p>{OTHER}</div></div><div>Imprint</div>",
    f"<table><tr><td>{LINKS}<td><h1>Title</h1>{BODY}<td>Weather today<tr><td>Imprint</table>",
    f"<form><div role=main><h1>Title</h1><p hidden>{OTHER}</p>{BODY}</div></form>",
    "<div><a href=/>Home</a> | <a href=/>News</a></div>"
    f"<div><h1>Title</h1>{BODY.replace('<ul>', '<aside>Buy</aside><ul>')}</div>",
    f"<div class=sidebar-layout><div class=sidebar><p>{OTHER}</div><div><h1>Title</h1>{BODY}</div></div>",
    f"<div><h1>Site</h1></div><div>{LINKS}</div><div><h1>Title</h1><div><p>{FIRST}</p></div><div>One</div>"
    f"<div>Two linked</div><div class=ad>{OTHER}</div><div><p>{SECOND}</p></div><div>End.</div></div><p>Imprint",
    f"<div id=a><h1>Title</h1>{BODY}</div><div id=b>"
    + f"<div><p>{OTHER}</div>" * 8
    + "</div>",
]
FRAGMENTS = "<p>|</p>|<li>|<td>|<tr>|<a href=x>|</a>|<article>|</article>|<h1>|<nav>|<main>|<b| w |'|>|<".split(
    "|"
)


@pytest.fixture(scope="module")
def shares(spark, corpus_dir):
    pages = queries.read_corpus_table(spark, str(corpus_dir), "pages").select(
        "page_id", "html"
    )
    return fit_content_probabilities(
        pages.union(table(spark, enumerate(LAYOUTS * 5, -99), PAGES_SCHEMA))
    )


def test_query_extracts_article_from_every_sample_page(spark, corpus_dir):
    expected = []
    for page in pq.read_table(corpus_dir / "pages.parquet").to_pylist():
        article = (
            (page["html"] or "").partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<[^>]*>", article)
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(queries.page_texts(spark, str(corpus_dir)), expected)


@pytest.mark.parametrize("layout", range(len(LAYOUTS)))
def test_extracts_article_from_each_layout(shares, layout):
    assert extract_page_text(LAYOUTS[layout], shares) == ARTICLE


def test_content_probabilities_generalize_to_unseen_layouts(spark, corpus_dir):
    probabilities = fit_content_probabilities(
        queries.read_corpus_table(spark, str(corpus_dir), "pages")
    )
    assert [extract_page_text(layout, probabilities) for layout in LAYOUTS] == [
        ARTICLE
    ] * len(LAYOUTS)


def test_prefers_short_article_over_surrounding_text_and_ignores_link_lists(shares):
    assert (
        extract_page_text(f"<div><p>{OTHER}</div><article><p>So.</article>", shares)
        == "So."
    )
    assert (
        extract_page_text(f"<div>{LINKS}</div><footer>{OTHER}</footer>", shares) == ""
    )


def test_keeps_content_in_page_wrapper_form_but_drops_input_form(shares):
    for article_html in (
        f"<article><h2>Title</h2>{BODY}</article>",
        f"<div><h2>Title</h2>{BODY}</div>",
    ):
        assert (
            extract_page_text(
                f"<form><nav>{LINKS}</nav>{article_html}<footer>{OTHER}</footer></form>",
                shares,
            )
            == ARTICLE
        )
    assert (
        extract_page_text(
            f"<nav>{LINKS}</nav><form><p>{FIRST}<p>{SECOND}<input></form>", shares
        )
        == ""
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a &amp;lt; b&nbsp;&#233;&#x41; &copy 1 < 2 &unknown;",
            "a &lt; b éA © 1 < 2 &unknown;",
        ),
        ("<P title='a > b'>un<B>bro</B>ken\n\t word<BR>next", "unbroken word\nnext"),
        (
            "<p>a<script>x = '</p><p>no'</script><style>p {}</style><!-- <p>no -->b",
            "ab",
        ),
        ("<table><tr><th>a<td>b</table><pre>c\n d</pre>", "a\nb\nc d"),
        (
            "<pre><code>x = 1 <span class='token comment'># why</span></code></pre><p class=comment>no",
            "x = 1 # why",
        ),
        (
            "<table><tr class=header><th class=col-header>a<tr><td>b<tr class=ad><td>no</table>",
            "a\nb",
        ),
        ("<p>kept</span></div><script>never closed", "kept"),
        pytest.param("<p>a &#" + "9" * 5000 + ";", "a \ufffd", id="endless reference"),
    ],
)
def test_parses_markup_inside_article(shares, markup, text):
    assert extract_page_text(f"<article>{markup}", shares) == text


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    ]
    assert sum(scores[find_max_subarray(scores)]) == max(sums)


def test_max_subarray_returns_first_on_tie():
    assert find_max_subarray([0, 2, 0, -9, 2]) == slice(1, 2)


@settings(deadline=None, max_examples=300)
@given(parts=st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_yields_trimmed_blocks(shares, parts):
    text = extract_page_text("".join(parts), shares)
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_manual_labels_determine_content_boundaries(spark):
    page = f"<div><div><p>{FIRST}</div></div><div><div><p>{OTHER}</div></div>"
    for ground_truth in (FIRST, f"{FIRST}\n{OTHER}"):
        labelled = table(
            spark,
            [(i, page, ground_truth) for i in range(20)],
            f"{PAGES_SCHEMA}, known string",
        )
        assert (
            extract_page_text(page, fit_content_probabilities(labelled, "known"))
            == ground_truth
        )


def test_handles_null_duplicate_deeply_nested_and_long_pages(spark, shares):
    nested_html = "<div><b>" * 20_000 + "deep"
    long_html = "<article>" + "<p><b>word<br>" * 50_000
    rows = [
        (None, None, ""),
        (1, "", ""),
        (2, "plain", "plain"),
        (2, "plain", "plain"),
        (3, nested_html, "deep"),
    ]
    rows.append((4, long_html, "\n".join(["word"] * 50_000)))
    pages = table(
        spark,
        [(page_id, markup, "own") for page_id, markup, _ in rows],
        f"{PAGES_SCHEMA}, text string",
    )
    assert_rows_equal(extract_main_text(pages, fit_content_probabilities(pages)), rows)


def test_empty_table(spark):
    pages = table(spark, [], PAGES_SCHEMA)
    assert (
        fit_content_probabilities(pages) == {}
        and extract_main_text(pages, {}).count() == 0
    )
