import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from scanmill.llm import queries
from scanmill.llm.html_text import extract_text, render
from tests.llm.texts import make_df, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, html string"

# The markup is synthetic, and much of it is intentionally malformed.
CASES = {
    "blocks": (
        "<h1>Top</h1><p>one\n  two<p>three<div>a</div><div>b</div>",
        "Top\n\none two\n\nthree\n\na\nb",
    ),
    "inline": ("un<b>bro</b>ken <i> spaced </i> out", "unbroken spaced out"),
    "breaks": ("a<br>b<br/><br>c</br>d<br><p>e", "a\nb\n\nc\nd\n\ne"),
    "references": (
        "&lt;b&gt; &amp;amp; &copy 1 < 2 &#x41;&#0066; &#" + "9" * 5000,
        "<b> &amp; © 1 < 2 AB \ufffd",
    ),
    "head": (
        "<!DOCTYPE html><head><title>T</title><style>p{}</style><meta charset=x>text",
        "text",
    ),
    "script": (
        'a<script>if (1<2) write("</p><p>")</SCRIPT >b<!-- <p> -->c<!-- open',
        "abc",
    ),
    "attributes": (
        "<a title='x > y' href=/a/>link</a> <img alt=\"it's\"> end<a href=\"open",
        "link end",
    ),
    "hidden": (
        'a<p hidden>x<p style="DISPLAY: none !important">y<p class=hidden>b',
        "a\n\nb",
    ),
    "visibility": (
        '<div style="visibility:hidden">x<b style="visibility: visible">seen</b></div>',
        "seen",
    ),
    "closed": (
        "<dialog>x</dialog><dialog open>a</dialog><template><p>y</template><noscript>z</noscript>",
        "a",
    ),
    "display": (
        'a<span style="display:block">b</span><div style="display:inline">c</div>d',
        "a\nb\ncd",
    ),
    "svg": ("a<svg><title/><desc>x</desc><path/></svg>b", "ab"),
    "misnested": ("<b><p>one</b> two</p>three</p>four", "one two\n\nthree\n\nfour"),
    "list": (
        "<ul><li>a<li>b<ul><li>c<br>d</ul><li hidden>x<li>e</ul>after",
        "* a\n* b\n  * c\n    d\n* e\n\nafter",
    ),
    "numbers": (
        "<ol start=9><li>a<li>b<br>c<li value=3>d</ol>",
        "9. a\n10. b\n    c\n3. d",
    ),
    "terms": (
        "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said</blockquote>",
        "term\n  meaning\nnext\n\n  said",
    ),
    "pre": ("<pre>\nif x:\n    <b>y</b>  = 1\n\nz</pre>", "if x:\n    y  = 1\n\nz"),
    "table": (
        "<table><th>Name<th>N<tr><td>Al<td>1000<tr><td><td>7</table>",
        "Name  N\nAl    1000\n      7",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide one<td>z<tr><td>b<td>c<td>y</table>",
        "a  wide one  z\n   b  c      y",
    ),
    "tall cells": (
        "<table><caption>Cap</caption>stray<tr><td>a<br>bbb<td>c</table>",
        "Cap\nstray\na    c\nbbb",
    ),
    "wide letters": (
        "<table><tr><td>漢字<td>x<tr><td>a<td>y</table>",
        "漢字  x\na     y",
    ),
    "nested tables": (
        "<table><td><table><td>a<td>b</table><td>c</table><td>d",
        "a  b  c\n\nd",
    ),
}


@pytest.mark.parametrize("html, text", CASES.values(), ids=CASES)
def test_layout(html, text):
    assert render(html) == text


CSS_CASES = {
    "class and id": (
        ".ad, #top {display: none}",
        '<p class="big ad">x<p id=top>y<p class=Ad>a<p class=adx>b',
        "a b",
    ),
    "compound": (
        "P.a.b{display:none}",
        '<p class="b a">x<p class=a>a<div class="a b">b</div>',
        "a b",
    ),
    "descendant": ("nav b{display:none}", "<nav><p>a <b>x</b></nav><b>b</b>", "a b"),
    "child": ("div > b{display:none}", "<div><b>x</b><p><b>a</b></div>", "a"),
    "implied tags": ("html > .home p{display:none}", "<body class=home><p>x</p>a", "a"),
    "attributes": (
        'p{display:block} [hidden],[role="ad"]{display:none}',
        "<p hidden>x<p role=ad>y<p role=b>a",
        "a",
    ),
    "specificity": (
        "#a{display:block} .b{display:none} p{display:block}",
        "<p id=a class=b>a<p class=b>x",
        "a",
    ),
    "order": (
        ".a{display:none} .b{display:block} .c{display:none}",
        '<p class="a b">a<p class="b c">x',
        "a",
    ),
    "inline wins": ("p{display:none}", '<p style="display:block">a<p>x', "a"),
    "important": (
        "p{display:none!important}",
        '<p style="display:block">x<p style="display:block !important">a',
        "a",
    ),
    "inherited": (
        ".a{visibility:hidden} b{visibility:visible}",
        "<p class=a>x<b>a</b>",
        "a",
    ),
    "media": (
        "@media print{p{display:none}} @media screen{b{display:none}}",
        "<p>a<b>x</b>",
        "a",
    ),
    "doubt hides nothing": (
        "@media (max-width:9px){p{display:none}} p:not(.a,p),b+p{display:none}",
        "<p>a",
        "a",
    ),
    "doubt shows": (
        "b{display:none} b:first-child{display:block}",
        "<p><b>a</b>b",
        "ab",
    ),
    "untouched page": (
        "ul ul{display:none} li:hover ul,ul ul::after{display:block}",
        "<ul><li>a<ul><li>x",
        "* a",
    ),
    "menu": ("li{display:inline}", "<ul><li>a</li><li>b</li></ul>", "a b"),
    "whole page": ("html,body{display:none}", "a", "a"),
    "broken": (
        '}/* p{display:none} */@import "x";i{content:"}"}{display:none}b{display:none',
        "<p>a<b>x</b>",
        "a",
    ),
}


@pytest.mark.parametrize("css, html, words", CSS_CASES.values(), ids=CSS_CASES)
def test_stylesheets_control_visibility_regardless_of_position(css, html, words):
    assert render(f"<style>{css}</style>{html}").split() == words.split()
    assert render(f"{html}<style>{css}</style>").split() == words.split()


@pytest.mark.parametrize(
    "holder",
    ["<style media=print>{}</style>", "<template><style>{}</style></template>"],
)
def test_ignores_inactive_stylesheets(holder):
    assert render(holder.format("p{display:none}") + "<p>a") == "a"


@given(
    st.lists(
        st.sampled_from([*"{}[]():;,>+*.#@\\\"'= p", "display:none", "@media", "/*"]),
        max_size=30,
    )
)
def test_arbitrary_css_never_hides_top_level_text(css_tokens):
    assert render(f"<style>{''.join(css_tokens)}</style>a<p>b").split() in (
        ["a"],
        ["a", "b"],
    )


def test_handles_many_css_rules_on_deeply_nested_elements():
    css = "".join(f"div div .c{i}{{display:none}}" for i in range(0, 10_000, 2))
    html = "<div>" * 500 + "".join(f"<b class=c{i}>{i} </b>" for i in range(10_000))
    assert render(f"<style>{css}</style>{html}").split() == list(
        map(str, range(1, 10_000, 2))
    )


TAGS = "p div b a ul ol li table tr td th tbody caption pre h1 dl dd br select option blockquote button".split()


@given(
    st.lists(st.tuples(st.sampled_from(["", "/"]), st.sampled_from(TAGS)), max_size=60)
)
def test_malformed_html_never_drops_or_duplicates_words(tags):
    html = "".join(f"<{slash}{tag}> w{i} " for i, (slash, tag) in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", render(html)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<div>w ",
        "<ul><li>w ",
        "<table><td>w ",
        "<b>w </i>",
        "<td colspan=999 rowspan=999>w <tr>",
        "w <",
    ],
)
def test_output_size_is_bounded_for_pathological_html(piece):
    text = render("<table>" + f"{piece} " * 5000)
    assert text.count("w") == 5000 and len(text) < 1000 * 5000


def test_handles_nulls_duplicates_long_pages_and_conflicting_columns(spark):
    page = "<title> A &amp;\nB </title><p>body"
    rows = [(1, None), (2, ""), (3, page), (3, page), (None, "<p>w" * 100_000)]
    actual = (
        extract_text(
            with_conflicting_columns(make_df(spark, rows, PAGE_SCHEMA), "text", "Title")
        )
        .select("title", "text")
        .collect()
    )
    assert actual == [
        (None, None),
        (None, ""),
        ("A & B", "body"),
        ("A & B", "body"),
        (None, "\n\n".join("w" * 100_000)),
    ]


def test_empty_input(spark):
    assert extract_text(make_df(spark, [], PAGE_SCHEMA)).collect() == []


def test_sample_pages_keep_menu_heading_and_footer_and_drop_scripts_and_styles(
    spark, corpus_dir
):
    for page in queries.page_texts(spark, corpus_dir).collect():
        assert (
            page.text.startswith("* ")
            and f"\n\n{page.title}\n\n" in page.text
            and "©" in page.text
        )
        assert "track(" not in page.text and "margin:0" not in page.text
