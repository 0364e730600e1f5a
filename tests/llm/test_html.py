"""Tests for HTML parsing, template inference and main text extraction, using synthetic pages."""

import json
import re
import time
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import prose, stored, table
from tillwise.llm import queries
from tillwise.llm.html_slots import Template, TokenClasses, extract_main_text
from tillwise.llm.html_templates import infer_templates, extract_text

LINKS = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in prose("menu", 5).split()
)

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    '<p>a <a class="sponsored" href=x>buy<a href=y>b</a> c': "a b c",
    "just  text\n": "just text",
    "<p>a<b>b</b> c<br>d<p>e &amp;&nbsp;&#x1F600; &lt;p&gt; 1 < 2": "ab c d e & 😀 <p> 1 < 2",
    '<title>t</title><SCRIPT>x = "</p>"</SCRIPT ><style>p{}</style>'
    '<!-- <p>c --><p title="a>b">kept<script>cut off': "kept",
    "<nav>n</nav><header><h1>site</h1></header><aside>a</aside><form>f</form><footer>f</footer>": "",
    "<div>noise</div><article><header><h1>T</h1></header>"
    "<ul><li>a<li>b</ul><table><tr><td>1<td>2</table></article>": "T a b 1 2",
    '<main><p>a <span class="ad">x<span>y</span>z</span>b<button>go</button>'
    '<div class="userComments"><p>no</div><p>c': "a b c",
    '<div class="has-sidebar"><p>a</p><p hidden>h</p>'
    '<p style="display: none">h</p><div role="dialog">d</div></div>': "a",
    '<form><div class="content-sidebar"><h1>Title</h1><p>body text</p>'
    '<div id="sidebar">s</div></div></form>': "Title body text",
    f"<div><ul>{LINKS}</ul></div><div><h1>T</h1></div>"
    "<div><p>first <a href=x>link</a><p>second</div>": "T first link second",
    f"<div><section><h2>a</h2><p>{prose(1)}</section><section><p>b</section></div>": f"a {prose(1)} b",
    "<article><h1>T</h1><p>a<div><h3>2 Comments</h3><p>no</div><div><h3>Comments on b</h3></div>": "T a Comments on b",
    f"<div><h1>T</h1><p>{prose(2, 30)}</div><div><p>{prose(1)}</div>": f"T {prose(2, 30)} {prose(1)}",
    f"<div><p>intro</p><div class=quote><p>{prose(1)}</p></div></div>": f"intro {prose(1)}",
}

MISLEADING_MARKUP_CASES = {
    '<article class="post comments-open"><h2>T</h2><p>a</article>': "T a",
    '<div class="content ad-free"><h2>T</h2><p>a <span class="search-highlight">b</span></div>': "T a b",
    '<pre><span class="token comment"># note</span> x = 1<span hidden>h</span></pre>': "# note x = 1",
    '<h2 id="search">Search</h2><p>a<h2 id="related-work">Related work</h2><p>b': "Search a Related work b",
    '<form><div class="menu">m</div><div id="content"><h2>T</h2><p>body text</div></form>': "T body text",
    '<div class="page sidebar-left"><article><p>body text</article><div class="sidebar">s</div></div>': "body text",
    f'<article><p>a</article><div class="sidebar"><article><p>{prose(1)}</article></div>': "a",
    f'<section id="comments"><article><p>{prose(1)}</article></section>': "",
    f'<div class="cookie-notice"><div class="content">{prose(1)}</div></div>': "",
    f"<aside><article><p>{prose(1)}</article></aside>": "",
    "<article><h1>T</h1><p>a<h2>Related posts</h2><p>r<h2>Comments</h2><h4>Kim</h4><p>no</article>": "T a",
    "<article><h1>T</h1><p>a<h2>Comments</h2><p>b<h2>Strings</h2><p>c</article>": "T a Comments b Strings c",
    "<p>site<h3>Recent posts</h3><p>r</p><article><h2>T</h2><p>body text</article>": "T body text",
    "<h1>Comments</h1><p>a</br>b": "Comments a b",
}


def unmarked_page(number: int) -> tuple[str, str]:
    """Return a page without semantic markup and its article text. On every fifth page, the comments are longer than the article."""
    paragraphs = [
        prose((number, i), 5 if number % 5 == 0 else 90) for i in range(1 + number % 4)
    ]
    if number % 3 == 0:
        paragraphs.append(prose("a passage that many articles quote", 30))
    comments = "".join(
        f"<p>{prose((number, 'comment', i), 20)}</p>"
        for i in range(4 if number % 5 == 0 else 1)
    )
    ad_html = (
        f'<div class="k7"><p>{prose("an offer on some pages", 40)}</p></div>'
        if number % 2
        else ""
    )
    html = (
        f'<body><div class="k1">{prose("a long notice", 400)}</div><div class="k2"><div class="k3">'
        f"<h2>Summary</h2><p>{'<p>'.join(paragraphs)}{ad_html}<p>Thank you for reading.</p></div>"
        f'<div class="k4">{comments}</div></div><div class="k5">{prose((number, "teaser"), 12)}</div>'
    )
    return html, " ".join(["Summary", *paragraphs])


def other_layout(number: int) -> tuple[str, str]:
    text = prose((number, "report"), 50)
    return (
        f"<table><tr><td>{prose('imprint', 200)}</td><td><p>{text}</p></td></tr></table>",
        text,
    )


def extract_without_template(html: str | None) -> str:
    return extract_main_text(html, Template([]))[0]


def make_host_pages(spark, pages: list[tuple[str, str]]):
    rows = [
        (f"http://hot.example/{number}", *page) for number, page in enumerate(pages)
    ]
    return table(spark, rows, url="string", html="string", article="string")


def test_extracts_text_without_template():
    assert {
        html: extract_without_template(html) for html in SINGLE_PAGE_CASES
    } == SINGLE_PAGE_CASES


def test_handles_misleading_attributes_and_headings():
    assert {
        html: extract_without_template(html) for html in MISLEADING_MARKUP_CASES
    } == MISLEADING_MARKUP_CASES


@pytest.mark.parametrize(
    "piece", '<div> <p><b> </div>x < <!-- <a/href=" <script/ <svg><p> &# 9'.split()
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    extract_without_template("&#" + piece * 50_000 + "end")
    assert time.process_time() - start_time < 10


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.from_regex(
            r"</?(div|p|h1|li|td|a href=x|svg|nav|form|article|span hidden)>|\w |<",
            fullmatch=True,
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(parts):
    text = extract_without_template("".join(parts))
    assert text == " ".join(text.split())


def test_token_classes_must_be_ordered_and_nested():
    tokens = [1, 3, 99, 4, 3, 99, 4, 5, 6, 6, 5, 7, 2, 8]
    matches = TokenClasses([[1, 2], [3, 4], [5, 6], [7, 8]]).arrange(
        tokens, [10 * (token == 99) for token in tokens]
    )
    assert {class_id: match.valid for class_id, match in matches.items()} == {
        1: True,
        3: True,
        5: False,
        7: False,
    }
    assert [
        (match.parent, match.order, match.occurs, match.slots)
        for match in (matches[1], matches[3])
    ] == [
        (None, [1, 2], 1, [20, 0]),
        (1, [3, 4], 2, [20, 0]),
    ]


@pytest.mark.parametrize("plan", ["spark", "nothing_broadcast"])
def test_templates_extract_articles_missed_by_single_page_heuristics(
    spark, request, plan
):
    request.getfixturevalue(plan)
    rows = [
        (f"http://big.example/{number}", *unmarked_page(number)) for number in range(30)
    ]
    rows += [
        (f"http://BIG.example/r{number}", *other_layout(number)) for number in range(8)
    ]
    assert not any(
        extract_without_template(html) == article for _, html, article in rows
    )

    shared_article = prose("story")
    long_text = prose("long", 300_000)
    rows += [rows[1]] * 40
    rows += [
        (
            "http://copies.example/",
            f"<div>{n}</div><article><p>{shared_article}</article>",
            shared_article,
        )
        for n in range(5)
    ]
    rows += [
        ("http://big.example/odd", "<p>not found", "not found"),
        ("http://big.example/", None, ""),
    ]
    rows += [
        (None, "<p>a", "a"),
        ("http://single.example/", f"<nav>n</nav><p>{long_text}", long_text),
    ]
    pages_df = table(spark, rows, url="string", html="string", template="string")
    pages_df = pages_df.withColumn("text", F.lit(0)).repartition(4)

    templates_df = infer_templates(pages_df)
    token_classes = [
        (row.host, json.loads(row.definition)) for row in templates_df.collect()
    ]
    assert {host for host, _ in token_classes} == {"big.example", "copies.example"}
    assert (
        sum(
            "parent" not in definition
            for host, definition in token_classes
            if host == "big.example"
        )
        == 1
    )
    extracted = extract_text(pages_df, templates_df).collect()
    assert len(extracted) == len(rows)
    assert [row.url for row in extracted if row.text != row.template] == []


@pytest.mark.parametrize("plan", ["spark", "nothing_broadcast"])
def test_infers_templates_for_rare_layouts_on_high_volume_host(spark, request, plan):
    def make_page_with_boilerplate(number: int) -> tuple[str, str]:
        text = prose((number, "note"), 30)
        return (
            f'<div class="q1"><p>{prose("terms", 200)}</p></div><div class="q2"><p>{text}</p></div>',
            text,
        )

    request.getfixturevalue(plan)
    rare_layout_pages = [
        *map(unmarked_page, range(30)),
        *map(make_page_with_boilerplate, range(3)),
    ]
    assert not any(
        extract_without_template(html) == article for html, article in rare_layout_pages
    )
    pages_df = make_host_pages(
        spark, [*rare_layout_pages, *map(other_layout, range(2967))]
    )
    extracted = extract_text(pages_df, infer_templates(pages_df)).collect()
    assert len(extracted) == 3000
    assert sum(row.text != row.article for row in extracted) == 0


def test_templates_preserve_duplicate_articles_and_handle_unseen_layouts(spark):
    def wrap_in_layout(number: int, inner_html: str) -> str:
        notice = prose("a long notice", 400)
        comment = prose((number, "comment"), 20)
        return f'<div class="k1">{notice}</div><div class="k2">{inner_html}</div><div class="k3"><p>{comment}</p></div>'

    shared_article = prose("story", 90)
    rows = [
        (wrap_in_layout(n, f"<p>{prose(n, 90)}</p>"), prose(n, 90)) for n in range(100)
    ]
    rows += [
        (wrap_in_layout(n, f'<p id="flood">{shared_article}</p>'), shared_article)
        for n in range(3)
    ]
    rows += [
        (
            wrap_in_layout(n, f'<div id="storm"><p>Day {n}<p>{shared_article}</div>'),
            f"Day {n} {shared_article}",
        )
        for n in range(3)
    ]
    unseen_page = (
        wrap_in_layout(200, f"<blockquote>{shared_article}</blockquote>"),
        shared_article,
    )
    templates_df = infer_templates(make_host_pages(spark, rows))
    extracted = extract_text(
        make_host_pages(spark, [*rows, unseen_page]), templates_df
    ).collect()
    assert [row.url for row in extracted if row.text != row.article] == []


def test_job_extracts_article_from_every_page(spark, large_data):
    def extract_expected_text(html: str) -> str:
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        return " ".join(unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    extracted = queries.page_texts(spark, large_data).collect()
    assert {row.page_id: row.text for row in extracted} == {
        page["page_id"]: extract_expected_text(page["html"])
        for page in stored(large_data, "pages")
    }
    assert all(
        row.n_chars == len(row.text) and row.template_tokens > 10 for row in extracted
    )
