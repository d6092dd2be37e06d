"""Tests for HTML-to-text rendering, using synthetic pages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from gridlens.llm import jobs
from gridlens.llm.html_text import extract_text, render
from tests.llm.support import table_rows, make_long_text
from tests.support import make_dataframe, collect_sorted_rows, get_sample_dir

LAYOUTS = {
    "blocks": (
        "<h1>A</h1><div>b</div><div>c<br>d</div><p>e <b> f</b>g\n h</p>",
        "A\n\nb\nc\nd\n\ne fg h",
    ),
    "implied paragraph ends": (
        "<p><b>one<p>two<div>three</div></p>four",
        "one\n\ntwo\n\nthree\n\nfour",
    ),
    "nested lists": (
        "<ul><li>a<ol start=9><li>b<br>c<li>d<li value=2>e</ol><li>f</ul>g",
        "* a\n  9. b\n     c\n  10. d\n  2. e\n* f\n\ng",
    ),
    "counting down": (
        "<ol reversed><li>a<li hidden>no<li>b</ol><ol reversed start=0><li>c",
        "2. a\n1. b\n\n0. c",
    ),
    "letters": (
        "<ol type=a start=0><li>w<li>x<li value=26>y<li type=A>z</ol>",
        "0. w\na. x\nz. y\nAA. z",
    ),
    "Roman numerals": (
        "<ol type=I start=1994><li>x<li type=i value=4>y<li value=4000>z",
        "MCMXCIV. x\niv. y\n4000. z",
    ),
    "cells after many open tags": (
        "<font>" * 120 + "<table><tr><td>a<td>b<tr><td>ccc<td>d",
        "a    b\nccc  d",
    ),
    "numbers after many open tags": ("<font>" * 120 + "<ol><li>a<li>b", "1. a\n2. b"),
    "a very wide cell": (
        f"<table><tr><td>{'x' * 300}<td>a<tr><td>y<td>b",
        f"{'x' * 300}  a\n{'y':300}  b",
    ),
    "very many columns": (
        f"<table><tr>{'<td>abc' * 70}<tr>{'<td>d' * 70}",
        f"{'abc  ' * 69}abc\n{'d    ' * 69}d",
    ),
    "definitions": (
        "<dl><dt>term<dd>meaning<dt>other</dl><blockquote>q</blockquote>",
        "term\n  meaning\nother\n\n  q",
    ),
    "preformatted": ("a<pre>\n  x  <i>y</i>\n\n z</pre>b", "a\n\n  x  y\n\n z\n\nb"),
    "implied rows and cells": (
        "<table><caption>Sizes<th>Name<th>n<tbody><tr><td>a<td>10<tr><td>longer one<td>2</table>",
        "Sizes\nName        n\na           10\nlonger one  2",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>a wide cell<td>b<tr><td>c<td>d<br>e<td>f</table>",
        "a  a wide cell  b\n   c  d         f\n      e",
    ),
    "wide letters": (
        "<table><tr><td>漢字<td>a<tr><td>ab<td>b</table>",
        "漢字  a\nab    b",
    ),
    "nested tables": (
        "<table><td>a<td><table><td>b<td>c</table><td>d</table>",
        "a  b  c  d",
    ),
    "stray text in a table": (
        "<table>stray<tr><td>cell</td></tr></table>",
        "stray\ncell",
    ),
    "misnested tags": ("<b>a<p>b</b>c</p></span></table>d", "a\n\nbc\n\nd"),
    "references": (
        "&copy; a&nbsp;&nbsp;b &lt;p&gt; &#x41;&amp 1 < 2",
        "© a  b <p> A& 1 < 2",
    ),
    "brackets in attributes": ("<a title='x > y' href=\"/a>b\">link</a>", "link"),
    "cut off": ("<p>text<a href='x", "text"),
}
VISIBLE_TAGS = (
    "p div b a li ul ol dd pre br h1 table tbody tr td caption form option".split()
)
HIDDEN = [
    "<head><title>no</title><meta charset=utf-8></head>",
    '<script>var no = "</p><p>no";</script>',
    "<!-- <p>no --><!DOCTYPE no><?no?>",
    "<template><table><td>no</template>",
    "<div hidden><p>no<div>no</div></div>",
    "<SPAN STYLE='color: red; DISPLAY : none'>no</SPAN>",
    "<p hidden>no<p>",
    "<span style='visibility:hidden'>no <b>no</b></span>",
    "<dialog>no</dialog><details>no<p>no</details>",
    "<style>/* } */ .ad, #x { display: none }</style><i class='a ad'>no</i><i id=x>no</i>",
    "<svg><title/><desc>no</desc></svg>",
    "<div>" * 120 + "<div hidden><b>no</b>no</div>",
    "<style>div.ad { display: none }</style><div class=ad>no</div><p class=ad>",
    "<style>nav a, body.home > i { display: none }</style><body class=home><nav><b><a>no</a></b></nav><i>no</i><a><i>",
    "<p class=late>no</p><style>.late { display: none }</style>",
    "<style>b { display: none ! important }</style><b style='display: inline'>no</b>",
    "<style>[role='ad'], [id^=top] { display: none }</style><i role=ad>no</i><i id=top1>no</i><i id=stop>",
    "<style>i:nth-child(-n + 2), b:not(.on) { display: none }</style><p><i>no</i><i>no</i><b>no</b><i><b class=on>",
    "<style>@media screen and (min-width: 48em) { .md\\:hide { display: none } }</style><i class=md:hide>no</i>",
]
SHOWN = [
    ".tab { display: none } .tab.active { display: block }",
    ".tab.active { display: block } .tab { display: none }",
    ".tab { display: none } .active { display: block }",
    ".tab { display: block !important } #only { display: none }",
    ".tab:hover, .tab::before, .tab:nth-child(even), div > div, .tab, { display: none }",
    ".tab:hover, .tab::before, .tab:nth-child(even), div > div, div:unheard-of { display: none }",
    ".tab { display: none } .tab:first-of-type { display: block }",
    ".tab { display: none } @media (min-width: 768px) { .tab { display: block } }",
    "@media (max-width: 600px), print, not screen, (hover: none) { .tab { display: none } }",
    "html, body { display: none; visibility: hidden }",
]


@pytest.mark.parametrize("name", LAYOUTS)
def test_layout(name):
    html, expected = LAYOUTS[name]
    assert render(html) == expected


@pytest.mark.parametrize("html", HIDDEN)
def test_omits_hidden_content(html):
    assert render(f"{html}yes") == "yes"


@pytest.mark.parametrize("sheet", SHOWN)
def test_overridden_or_inapplicable_css_rules_do_not_hide_content(sheet):
    assert (
        render(f"<div class='tab active' id=only>yes</div><style>{sheet}</style>")
        == "yes"
    )


def test_preserves_content_with_visibility_overrides():
    html = """<style>@media print { nav { display: none } } b { display: none }</style>
        <nav>a</nav><p style="visibility: hidden">no<i style="visibility: visible">b</i></p>
        <details><summary>c</summary>no</details><b style="display: inline">d</b>"""
    assert render(html).split() == list("abcd")


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "<ul><li>", "<table><td>", "<td colspan=999999999>", "<a b='>'>"],
)
def test_preserves_all_text_in_deeply_nested_and_long_pages(opening):
    assert render("<table>" + f"{opening}word " * 3000).count("word") == 3000


@pytest.mark.parametrize(
    ("opening", "closing"),
    [("<div>", ""), ("<b><div>", "</b>"), ("<p><table><td>", "")],
)
def test_deep_nesting_avoids_stack_overflow_and_quadratic_time(opening, closing):
    style = "<style>div div i { display: none }</style>"
    assert (
        render(style + f"{opening}word " * 50_000 + closing * 50_000).split()
        == ["word"] * 50_000
    )


def test_max_indent_limits_padding_without_losing_text():
    html = (
        "<blockquote>a" * 4
        + "</blockquote>" * 4
        + "<table><tr><td>a wide cell<td>b<tr><td>c<td>d"
    )
    assert (
        render(html, max_indent=5)
        == "  a\n\n    a\n\n     a\n\n     a\n\na wide cell  b\nc    d"
    )


def test_replaces_out_of_range_character_reference():
    assert render(f"a&#{'9' * 5000};b") == "a\N{REPLACEMENT CHARACTER}b"


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(VISIBLE_TAGS)), st.data())
def test_preserves_all_words_for_any_sequence_of_visible_tags(tags, data):
    html = "".join(
        f"<{data.draw(st.sampled_from(['', '/']))}{tag}> w{n} "
        for n, tag in enumerate(tags)
    )
    assert sorted(word for word in render(html).split() if word[0] == "w") == sorted(
        f"w{n}" for n in range(len(tags))
    )


def test_extract_text_preserves_edge_case_rows(spark):
    rows = [(1, None, "old"), (None, "", "old"), *[(2, "<p>é", "old")] * 2]
    pages = make_dataframe(spark, rows, "id int, html string, text string")
    assert collect_sorted_rows(extract_text(pages)) == [
        (None, ""),
        (1, ""),
        (2, "é"),
        (2, "é"),
    ]
    assert collect_sorted_rows(extract_text(pages.limit(0))) == []
    text = make_long_text(seed=1)
    assert collect_sorted_rows(
        extract_text(
            make_dataframe(spark, [(text.replace("w11", "<b>w11"),)], "html string")
        )
    ) == [(text,)]
    # Deliberately corrupted UTF-8.
    assert collect_sorted_rows(
        extract_text(spark.range(1).select(lit(b"a\xff").cast("string").alias("html")))
    ) == [("a�",)]


def test_job_strips_markup_and_scripts_from_sample_pages(spark):
    data_dir = get_sample_dir("sf0.001")
    pages = jobs.page_texts(spark, data_dir).collect()
    assert len(pages) == len(table_rows(data_dir, "pages"))
    assert all(
        page.text.startswith("* ")
        and "track(" not in page.text
        and "<p>" not in page.text
        for page in pages
    )
