import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.html_text import render_page, extract_visible_text
from orderloom.llm.queries import page_texts, read_table
from tests.llm.support import EDGE_CASE_CORPUS, create_dirty_docs_df

LAYOUT_CASES = {
    "<h1>Title</h1><p>one\n  two<p>th<b>ree</b> <i> four</i>": "Title\n\none two\n\nthree four",
    "<div>a</div><div><div>b</div></div>c<br>d<br><br>e": "a\nb\nc\nd\n\ne",
    "<p>a<div>b</div>c</p>d": "a\n\nb\nc\n\nd",
    "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li>e": "- a\n  9. b\n     c\n  10. d\n- e",
    "a<ul><li>b</ul>c": "a\n\n- b\n\nc",
    "<ol reversed><li>a<li>b<li value=7>c</ol>": "3. a\n2. b\n7. c",
    "<dl><dt>term<dd>meaning<dt>next</dl>": "term\n  meaning\nnext",
    "a<blockquote><p>b<p>c</blockquote>": "a\n\n  b\n\n  c",
    "a<pre>\n  x  y\n\n<b>z</b>\n\nw</pre>": "a\n\n  x  y\n\nz\n\nw",
    "a<span style='display: block'>b</span><div style=display:inline>c</div>d": "a\nb\ncd",
    "&lt;p&gt; &amp;amp; &copy 1&nbsp;&nbsp;2 &#233; a < b": "<p> &amp; © 1  2 é a < b",
    "<table><tr><th>item<th>n<tr><td>kettle<td>12</table>": "item    n\nkettle  12",
    "<table><td>日本<td>x<tr><td>a<td>y": "日本  x\na     y",
    "<table><tr><td colspan=2>all wide<td>c<tr><td>a<td>b<td>d": "all wide  c\na  b      d",
    "<table><tr><td rowspan=2>left<td>a<tr><td>b<br>c": "left  a\n      b\n      c",
    "<table>stray<caption>cap</caption><tr><td>a<td><table><td>b<td>c": "stray\ncap\na  b  c",
    "<div><table><td>a</div>b</table>c": "ab\n\nc",
    "<td>a</td><tr>b": "ab",
}
NON_RENDERED_HTML = [
    "<head><title>x</title><style>p {margin: 0}</style></head>",
    "<script>var x = '</p><p>x';</SCRIPT >",
    "<!-- <p>x</p> --><!DOCTYPE x><?x?>",
    "<span hidden>x<b>x</b></span>",
    "<span title='>' style='color: red; DISPLAY : none'>x</span>",
    "<template><table><td>x</template><noscript><p>x</noscript>",
    "<style>.ad, #top {display: none}</style><i class='big ad'>x</i><i id=top>x</i>",
    "<dialog>x</dialog><svg><title>x</title><style/></svg>",
    "<b hidden><p>x</b></p>",
]
UNCLOSED_HTML = [
    "<div>x ",
    "<table><td>x ",
    "<ul><li>x ",
    "<b>x </i>",
    "x <!--",
    "x <a b='",
]
TAGS = (
    "p div li ul ol td tr table tbody caption b a pre br h1 dd option span body".split()
)
TAG_STRATEGY = st.sampled_from(
    [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
)


@pytest.mark.parametrize(("markup", "text"), LAYOUT_CASES.items())
def test_layout(markup, text):
    assert render_page(markup)[1] == text


@pytest.mark.parametrize("hidden", NON_RENDERED_HTML)
def test_omits_hidden_content(hidden):
    assert render_page(f"a{hidden}b")[1] == "ab"


@pytest.mark.parametrize(
    ("sheet", "attributes", "shown"),
    [
        ("p.a {display: none}", "class=a", False),
        ("div.a {display: none}", "class=a", True),
        ("p#top {display: none} #top {display: block}", "id=top", False),
        (".a {display: block} .b {display: none}", "class='b a'", False),
        (".b {display: none}</style><style>.a {display: block}", "class='a b'", True),
        (
            ".a {display: none !important} .a {display: block}",
            "class=a style=display:block",
            False,
        ),
        (
            ".a {display: none !important}",
            "class=a style=display:block!important",
            True,
        ),
        ("p {display: block}", "hidden", False),
    ],
)
def test_css_cascade_respects_importance_specificity_and_order(
    sheet, attributes, shown
):
    assert render_page(f"<style>{sheet}</style><p {attributes}>x")[1] == "x" * shown


def test_preserves_visible_text_in_visibility_edge_cases():
    markup = """<style>@media print {.a {display: none}}</style><p class=a aria-hidden=true>one
        <p hidden>x<p style=visibility:hidden>x<b style=visibility:visible>two</b>
        <details><summary>three</summary>x</details><details open>four</details><a href="cut"""
    assert render_page(markup)[1].split() == ["one", "two", "three", "four"]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TAG_STRATEGY, max_size=40))
def test_preserves_all_text_in_malformed_html(tags):
    markup = "".join(f"{tag} w{i} " for i, tag in enumerate(tags))
    word_indices = re.findall(r"w(\d+)", render_page(markup)[1])
    assert sorted(map(int, word_indices)) == list(range(len(tags)))


@pytest.mark.parametrize(
    "piece", [*UNCLOSED_HTML, "x &#" + "9" * 5_000], ids=lambda piece: piece[:12]
)
def test_renders_pathological_html_in_linear_time(piece):
    n_copies = 100_000 // len(piece)
    start_time = time.process_time()
    _, text = render_page(piece * n_copies)
    assert time.process_time() - start_time < 5
    assert text.count("x") == n_copies or piece.startswith("x <")


def test_report_contains_title_and_full_text_of_every_page(spark, sample_data):
    actual = {row.page_id: row for row in page_texts(spark, sample_data).collect()}
    pages = read_table(spark, sample_data, "pages").collect()
    assert len(actual) == len(pages)
    for page in pages:
        head, _, body = page.html.partition("<body>")
        title = html.unescape(re.search("<title>(.*?)</title>", head, re.DOTALL)[1])
        assert actual[page.page_id].title == " ".join(title.split())
        words = re.sub("(?m)^- ", "", actual[page.page_id].text).split()
        assert words == html.unescape(re.sub("<[^>]*>", " ", body)).split()


def test_handles_edge_case_rows(spark):
    docs_df = create_dirty_docs_df(spark, EDGE_CASE_CORPUS)
    rows = docs_df.select("text", extract_visible_text("text")).collect()
    assert len(rows) == docs_df.count()
    assert all(page == render_page(markup or "") for markup, page in rows)
    assert render_page("") == (None, "")
    assert docs_df.limit(0).select(extract_visible_text("text")).collect() == []
    invalid_utf8_df = spark.sql("SELECT CAST(x'61ff' AS string) AS html")
    assert invalid_utf8_df.select(extract_visible_text("html")["text"]).collect() == [
        ("a\ufffd",)
    ]
