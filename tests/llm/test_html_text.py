import re
import sys
from html import unescape
from itertools import zip_longest

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citymart.llm import html_layout
from citymart.llm.html_text import extract_text, page_texts, render
from citymart.llm.html_tree import parse_html
from tests.llm.texts import add_conflicting_columns
from tests.support import multiset, create_df, rows

# All pages are synthetic, and some are deliberately malformed.
CASES = {
    "blocks": (
        "<h1>Title</h1>loose<div>one</div><div>two</div><p>a\n  b<p>c",
        "Title\n\nloose\none\ntwo\n\na b\n\nc",
    ),
    "inline": (
        "a<b>b </b> <i> c</i>&amp;&nbsp;&#233;&lt;p&gt; 1 < 2",
        "ab c& é<p> 1 < 2",
    ),
    "breaks": (
        "<p><b>a<br>b<br><br>c<br><p>d</br>e</p></p>f",
        "a\nb\n\nc\n\nd\ne\n\nf",
    ),
    "preformatted": ("x<pre>\n a  b\n\n  <b>c</b></pre>y", "x\n\n a  b\n\n  c\n\ny"),
    "raw text": (
        "<script>'</p><p>no'</script><style>p{}</style><!-- <p>no -->yes<textarea><b></textarea>",
        "yes<b>",
    ),
    "implied head": ("<head><title>no</title><meta a=b><p>yes", "yes"),
    "hidden": (
        'a<p hidden>no<p style="color:red; DISPLAY: none">no</p><template><p>no</template>b',
        "ab",
    ),
    "visibility": (
        '<div style="visibility:hidden">no<b style="visibility:visible">yes</b></div>',
        "yes",
    ),
    "display": (
        'a<span style="display:block">b</span><div style="display:inline">c</div>d',
        "a\nb\ncd",
    ),
    "details": (
        "<details><summary>a</summary>no</details><details open><summary>b</summary>c</details>",
        "a\nb\nc",
    ),
    "attributes": (
        """<a title="x>y" href=a'b>c</a><svg><path/><title>no</title></svg>d""",
        "cd",
    ),
    "lists": (
        "<ul><li>a<ol start=9><li>b<br>c<li hidden>no<li>d</ol><li>e</ul>f",
        "* a\n  9. b\n     c\n  10. d\n* e\n\nf",
    ),
    "numbering": (
        "<ol reversed><li>a<li>b</ol><ol><li value=5>c<li>d</ol>",
        "2. a\n1. b\n\n5. c\n6. d",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c<dd>d</dl><blockquote><p>e<p>f</blockquote>",
        "a\n  b\nc\n  d\n\n  e\n\n  f",
    ),
    "table": (
        "<table><caption>T<tr><th>name<th>n<tr><td>漢字<td>10<tr><td><td>2</table>",
        "T\nname  n\n漢字  10\n      2",
    ),
    "spans": (
        "<table><td colspan=2>wide cell<td>c<tr><td rowspan=2>a<td>b<br>bb<td>d<tr><td>e</table>",
        "wide cell  c\na  b       d\n   bb\n   e",
    ),
    "nested table": (
        "<table>loose<td>a<td><table><td>b<td>c<tr><td>dd<td>e</table></table>",
        "loose\na  b   c\n   dd  e",
    ),
    "style sheet": (
        "<style>/* i{display:none} */ .ad, #x{color:red;display:none} span.b{display:block}</style>"
        "<div class='top ad'>no</div><i>a</i><b id=x>no</b><span class=b>b</span><b class=b>c</b>",
        "a\nb\nc",
    ),
    "cascade": (
        "<style>#a{display:inline} i.n{display:none} .n{display:inline} u{display:inline} u{display:none}"
        "b{display:none !important}</style><i class=n id=a>a</i><i class=n>no</i><u>no</u>"
        "<u style='display:inline'>b</u><b style='display:inline'>no</b>",
        "ab",
    ),
    "combinators": (
        "<style>body nav b, div > span i{display:none}</style><nav><u><b>no</b></u></nav><b>a</b>"
        "<div><span><span><i>no</i></span></span><u><span><i>b</i></span></u></div>",
        "a\nb",
    ),
    "conditional rules": (
        "<style media=print>b{display:none}</style><style>@import 'x'; u{display:none} body{display:none}"
        "@media print{b{display:none}} @media screen{i{display:none}} b:hover, :not(p, b, a){display:none}</style>"
        "<b>yes</b><i>no</i><u>no</u>",
        "yes",
    ),
    "list styles": (
        "<ol type=a start=26><li>a<li>b</ol><ol style='list-style-type:upper-roman' start=14><li>c</ol>"
        "<ol type=i start=0><li>d</ol><ul style='list-style:none'><li>e</ul>",
        "z. a\naa. b\n\nXIV. c\n\n0. d\n\ne",
    ),
    "aligned cells": (
        "<style>.n{text-align:right}</style><table><td>item<td>price<td>stock<tr><td>a<td class=n>7"
        "<td align=center>x</table>",
        "item  price  stock\na         7    x",
    ),
    "controls": (
        "a<input value='R&amp;D'><input type=hidden value=no><input type=SUBMIT value=Go>",
        "a R&D Go",
    ),
    "stray tags": ("</div><td>a</li></b><div><b>b</div>c</b></body>d<p", "a\nb\ncd"),
    "foreign content": (
        "a<svg><title/></svg><p>b<math><style/></math><svg><script><![CDATA[1>0<p>no]]></script><defs><p>c",
        "a\n\nb\n\nc",
    ),
    "misnested end": ('<a style="display:none"><div>no</a></div><p>a</p>', "a"),
    "misnested blocks": (
        "<b hidden><i><span hidden><div>no<p>no</b>a</i>b</div>c<b>d<p>e</b>f",
        "ab\n\ncd\n\nef",
    ),
    "shown though hidden": (
        "<style>div,video{display:block} [hidden],[role='x']{display:none}</style><div hidden>no</div><video>no</video>"
        '<i role=x>no</i><p hidden style="display:block">a',
        "a",
    ),
    "inline table": (
        '<table style="display:inline-table"><td>1<td>34<tr><td>56<td>78</table>',
        "1   34\n56  78",
    ),
    "styled table": (
        "<style>p{display:table-row} b{display:table-cell}</style><p><b>1</b> <b>34</b></p> <p><b>56</b>78</p>",
        "1   34\n56  78",
    ),
    "row groups": (
        "<table><tfoot><td>d<tbody><td rowspan=0>b<tr><td>c<thead><td rowspan=9>a",
        "a\nb\n   c\nd",
    ),
    "long span": (
        "<table><td rowspan=70>a" + "<td>b<tr>" * 71,
        "a  b" + "\n   b" * 69 + "\nb",
    ),
    "wide span": (
        "<table><td colspan=999999999>a<td>b<tr><td>c<td colspan=999999998>d<td>e",
        "a     b\nc  d  e",
    ),
    "wide cell": (
        f"<table><td>{'a' * 900}<td>b<tr><td>c<td>d",
        f"{'a' * 900}  b\n{'c':900}  d",
    ),
    "unclosed comment": ("a<!-- b", "a"),
    "huge reference": ("&#" + "9" * 5000 + ";", "\ufffd"),
}


@pytest.mark.parametrize("case", CASES)
def test_layout(case):
    html, expected = CASES[case]
    assert render(parse_html(html)) == expected


@pytest.mark.parametrize("depth", [10, 5000])
def test_rendering_is_independent_of_nesting_depth(depth):
    for html, expected in (
        CASES[case] for case in ("hidden", "spans", "lists", "misnested end", "cascade")
    ):
        assert render(parse_html("<div>" * depth + html)) == expected


@pytest.mark.parametrize(
    "page",
    [
        lambda n: "<i><b>x" * n
        + "<style>"
        + "".join(f".c{k} b, i .c{k}{{display:none}}" for k in range(n)),
        lambda n: "<b>" * n + "<div>x" * n + "</u></b></li>" * n,
        lambda n: "<ul><li>x<table><td>y" * n,
        lambda n: "<table>" + "<td rowspan=0>" * n + "<tr><td>x" * n,
    ],
)
def test_call_count_scales_linearly_with_page_size(page):
    def count_profile_events(n: int) -> int:
        events = []
        sys.setprofile(lambda *_: events.append(None))
        try:
            render(parse_html(page(n)))
        finally:
            sys.setprofile(None)
        return len(events)

    assert count_profile_events(800) < 4.2 * count_profile_events(200)


def trees(children):
    """Return a strategy for non-leaf nodes: (kind, subtrees), or ("table", rows of subtrees). Leaves are words."""
    blocks = st.tuples(
        st.sampled_from(["div", "blockquote", "hidden", "styled"]),
        st.lists(children, max_size=3),
    )
    return blocks | st.tuples(
        st.just("table"), st.lists(st.lists(children, max_size=3), max_size=3)
    )


def markup(tree) -> str:
    if isinstance(tree, str):
        return f"<div>{tree}</div>"
    kind, children = tree
    if kind == "table":
        table_rows = (
            "<tr>" + "".join(f"<td>{markup(cell)}" for cell in row) for row in children
        )
        return f"<table>{''.join(table_rows)}</table>"
    start_tag = {"hidden": "div hidden", "styled": "div class=off"}.get(kind, kind)
    return f"<{start_tag}>{''.join(map(markup, children))}</{start_tag.split()[0]}>"


def reference_text_lines(tree) -> list[str]:
    """Render the tree recursively, padding table cells to align them, and return the non-blank lines."""
    if isinstance(tree, str):
        return [tree]
    kind, children = tree
    if kind != "table":
        indent = {"div": "", "blockquote": "  "}.get(kind)
        return (
            []
            if indent is None
            else [
                indent + line
                for child in children
                for line in reference_text_lines(child)
            ]
        )
    rows = [[reference_text_lines(cell) for cell in row] for row in children]
    columns = zip_longest(*rows, fillvalue=[])
    widths = [
        max((len(line) + 2 for cell in column for line in cell), default=0)
        for column in columns
    ]
    return [
        "".join(map(str.ljust, line, widths)).rstrip()
        for row in rows
        for line in zip_longest(*row, fillvalue="")
    ]


@settings(deadline=None, max_examples=400)
@given(st.recursive(st.text("ab", min_size=1, max_size=4), trees, max_leaves=25))
def test_random_trees_match_reference_renderer(tree):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("citymart.llm.html_text.SPACED", ())
        assert render(
            parse_html(f"<style>.off{{display:none}}</style>{markup(tree)}")
        ) == "\n".join(reference_text_lines(tree))


def test_preserves_text_when_alignment_exceeds_max_padding(monkeypatch):
    monkeypatch.setattr(html_layout, "MAX_PADDING", 100)
    assert render(parse_html(CASES["wide cell"][0])) == f"{'a' * 900}  b\nc  d"


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.from_regex(
            r"</?(p|b|a|li|ol|dd|h1|br|pre|div|table|tr|td|tbody|caption)>|x",
            fullmatch=True,
        )
    )
)
def test_arbitrary_nesting_of_visible_elements_preserves_text(tokens):
    assert render(parse_html("".join(tokens))).count("x") == tokens.count("x")


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"{}>,;*.#([)] p",
                "@media screen",
                "/*",
                "*/",
                "display:block",
                "!important",
            ]
        )
    )
)
def test_malformed_stylesheet_preserves_text(tokens):
    assert render(parse_html(f"<style>{''.join(tokens)}</style><p class=p>x")) == "x"


@pytest.mark.parametrize("tag", ["<div>", "<ul><li>", "<table><td>", "<blockquote>"])
def test_deep_nesting_preserves_text(tag):
    assert render(parse_html(f"{tag}x" * 2000)).count("x") == 2000


def test_page_texts_preserves_visible_words_in_order(spark, given):
    texts = dict(rows(page_texts(spark, given), "page_id", "text").keys())
    for page in pq.read_table(f"{given}/pages.parquet").to_pylist():
        body = page["html"].partition("<body>")[2].replace("<li>", " * ")
        assert (
            texts[page["page_id"]].split()
            == unescape(re.sub(r"<[^>]*>", " ", body)).split()
        )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    records = [
        (1, None),
        (2, ""),
        (None, "<title> a\nb </title>c"),
        (3, "d"),
        (3, "d"),
        (4, "<p>word" * 100_000),
    ]
    pages = add_conflicting_columns(
        create_df(spark, "page_id long, html string", records), "text", "title"
    )
    result = extract_text(pages)
    assert result.columns == ["page_id", "html", "a.b", "title", "text"]
    assert rows(result, "page_id", "title", "text") == multiset(
        (1, None, None),
        (2, None, ""),
        (None, "a b", "c"),
        (3, None, "d"),
        (3, None, "d"),
        (4, None, "\n\n".join(["word"] * 100_000)),
    )
    assert extract_text(pages.limit(0)).isEmpty()
