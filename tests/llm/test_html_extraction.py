"""Tests for main text extraction by page diffing, on sites with and without semantic markup."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtside.llm.html_extraction import extract_main_text
from courtside.llm.html_lines import page_lines
from courtside.llm.page_diff import find_longest_common_subsequence, remove_shared_lines
from courtside.llm.queries import page_main_text
from tests.llm.support import (
    LONG_TEXT,
    PAGES_SCHEMA,
    random_text,
    read_sample_rows,
    with_colliding_columns,
)
from tests.support import make_dataframe, values

HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <tr> <svg> <![x <!-- <a href=x> < &#xD800; & x".split()


def run_extraction(spark, pages, range_count=None):
    return values(
        extract_main_text(
            with_colliding_columns(make_dataframe(spark, PAGES_SCHEMA, pages)),
            range_count,
        ),
        "page_id",
        "blocks",
    )


def own(page, *neighbors):
    return remove_shared_lines(page_lines(page), list(map(page_lines, neighbors)))[0]


def plain_page(*lines):
    return "".join(f"<p>{line}</p>" for line in lines)


@given(
    st.lists(st.integers(0, 3), max_size=60),
    st.lists(st.integers(0, 4), max_size=90),
    st.sampled_from([1, 10**6]),
)
def test_alignment_is_longest_common_subsequence(left, right, max_table_bits):
    lengths = [0] * (len(right) + 1)
    for left_item in left:
        previous = lengths[:]
        for column, right_item in enumerate(right, 1):
            lengths[column] = (
                previous[column - 1] + 1
                if left_item == right_item
                else max(previous[column], lengths[column - 1])
            )
    positions = find_longest_common_subsequence(left, right, max_table_bits)
    remaining = iter(right)
    assert positions == sorted(set(positions))
    assert len(positions) == lengths[-1]
    assert all(left[position] in remaining for position in positions)


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parser_handles_malformed_markup(fragments):
    assert all(text == text.strip() != "" for text in own("".join(fragments)))


@pytest.mark.parametrize("range_count", [1, 7, 40])
def test_removes_section_templates_regardless_of_range_boundaries(spark, range_count):
    sections = ["a.test/news", "a.test/shop", "b.test/news"]
    pages = [
        (
            n,
            f"http://{sections[n % 3]}/{n}?x",
            plain_page(f"In {sections[n % 3]}", f"Story {n}", f"Bye {n % 3}"),
        )
        for n in range(30)
    ]
    pages.append((30, "http://c.test/", plain_page("In b.test/news", "Alone")))
    expected = [(n, [f"Story {n}"]) for n in range(30)] + [
        (30, ["In b.test/news", "Alone"])
    ]
    assert run_extraction(spark, pages, range_count) == expected


def test_removes_shared_lines_only_when_aligned():
    assert own(
        plain_page("A", "B", "own", "A", "C"), plain_page("A", "B", "other", "C")
    ) == ["own", "A"]


def test_removes_non_semantic_template_with_varying_links_and_dates():
    def make_page(n):
        return (
            f"<div class=k1><div>The Daily Test</div><ul><li><a href=/{n}>{random_text(n, 2)}</a></ul></div>"
            f"<div class=k2><h1>Title {n}</h1><div class=k3>Posted {n} May</div><p>{random_text(n, 40)}<p>End {n}."
            f"<div class=k4>Tell a friend</div></div><div class=k5><p>{random_text(-n - 9, 12)}</p></div>"
        )

    assert own(make_page(1), make_page(2)) == ["Title 1", random_text(1, 40), "End 1."]


def test_removes_marked_boilerplate_without_neighbor():
    page = """<html><head><title>T</title><style>p{}</style><script>a="</p>"</script></head><body class="has-sidebar">
        <form><header><h1>Site</h1></header><nav><a href="/">Home</a></nav><div id="cookieBar">Cookies</div>
        <main><article class="post has-comments"><header><h1>Caf&eacute;  &amp;
        bar</h1></header><p>One <b>bo</b>ld<br>two&#33;<p hidden>no</p><div class="ad-slot">Buy</div><!-- no -->
        <ul><li>x<li><a href="/y">y</a></ul><table><tr><td>1<td>2</table><p>and a paragraph that is most of this page
        <section class="comments"><article><p>First!</p></article></section></article></main>
        <aside>More</aside><footer>&copy;</footer></form>"""
    last_paragraph = "and a paragraph that is most of this page"
    assert own(page) == [
        "Café & bar",
        "One bold",
        "two!",
        "x",
        "y",
        "1",
        "2",
        last_paragraph,
    ]


def test_article_element_keeps_shared_prose_but_drops_shared_widgets():
    page = "<article><p>Own text {0}<p>Quoted.<table><td>Yes</table><div>Print this</div><div><p>Join us<p><a href>{0}"
    assert own(page.format("a"), page.format("b")) == ["Own text a", "Quoted.", "Yes"]


def test_prefers_short_article_over_unmarked_comments():
    page = f"<div class=a><h1>Title</h1><p>{random_text(1, 20)}</div><div class=b><p>{random_text(2, 30)}<p>{random_text(3, 30)}</div>"
    assert own(page) == ["Title", random_text(1, 20)]


def test_hidden_content_ends_with_enclosing_block():
    assert own(
        "<p>a<button>b</p><p>c<span style='display: none'>d<span>e</span>f</span>g"
    ) == ["a", "cg"]


@pytest.mark.parametrize(
    "ending", ['<a href="x', "</p", "<!-- " * 100_000, "<script>x"], ids=len
)
def test_truncated_page_does_not_leak_markup(ending):
    assert own(f"<p>a < b{ending}") == ["a < b"]


def test_skips_duplicate_neighbor():
    page = plain_page("Menu", "Story")
    assert own(page, page, plain_page("Menu", "Other")) == ["Story"]
    assert own(page, page) == ["Menu", "Story"]


def test_edge_case_rows(spark):
    duplicate_row = (3, "http://a.test/3", plain_page("Twice"))
    shared_lines = LONG_TEXT.split()[:20_000]
    pages = [
        (1, "http://a.test/1", None),
        (2, None, "bare"),
        duplicate_row,
        duplicate_row,
        (None, "no scheme", "bare"),
    ]
    pages += [
        (4, "x://", ""),
        (5, "http://b.test/1", "<div>" * 5000 + plain_page(*shared_lines, LONG_TEXT)),
    ]
    pages += [(6, "http://B.test/2", plain_page(*shared_lines, "x"))]
    assert run_extraction(spark, pages) == [
        (None, ["bare"]),
        (1, []),
        (2, ["bare"]),
        *[(3, ["Twice"])] * 2,
        (4, []),
        (5, [LONG_TEXT]),
        (6, ["x"]),
    ]
    assert run_extraction(spark, []) == []


def test_skewed_host_is_spread_across_partitions(spark):
    pages = spark.range(4000).selectExpr(
        "id AS page_id", "'http://a.test/' || id AS url", "'Menu<p>' || id AS html"
    )
    partition_counts = (
        extract_main_text(pages, 8)
        .groupBy(F.spark_partition_id())
        .agg(F.sum("n_shared").alias("pages"))
    )
    sizes = [size for (size,) in values(partition_counts, "pages")]
    assert sum(sizes) == 4000
    assert max(sizes) < 800


def test_extracts_exact_article_text_from_sample_pages(spark, small_dir):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_sample_rows(small_dir, "pages", *PAGES_SCHEMA)
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert values(page_main_text(spark, small_dir)) == sorted(expected)
