from __future__ import annotations

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from perkmill.llm.main_text import extract_main_text, find_consensus_paths
from perkmill.llm.page_tree import Page
from tests.llm.corpus import (
    assert_columns_preserved,
    generate_text,
    with_clashing_columns,
)
from tests.support import values

PAGE_SCHEMA = "page_id bigint, url string, html string"
FRAGMENTS = "< > / = ' x &#0; <p> </p> <li> <td> <tr> <div> </div> <a".split()
LONG_TEXT = generate_text(0, 60)


def main_text(html: str) -> str:
    page = Page(html)
    return page.text(page.best())


def test_removes_boilerplate_around_article():
    html = f"""<!DOCTYPE html><html><head><title>Title</title><style>p {{}}</style></head>
        <body class="has-sidebar"><header>Site</header><div id="cookieNotice">We use cookies</div>
        <ul><li><a href=/a>One</a><li><a href=/b>Two</a><li><a href=/c>Three</a></ul>
        <ARTICLE class="post tag-social"><h1>Fish &amp; chips</h1><!-- <p>hidden</p> -->
        <p title="a > b">First\n  <b>bo</b>ld&nbsp;line, 1 < 2 &#x1F600; &amp;lt;<p>Open<br>next
        <script>var end = "</p>";</script><div class="ad-slot">Buy</div><form>Sign up</form>
        <h2 id="related-work">Related <a href="/w">work</a></h2><ol><li>x<li>y</ol>
        <p hidden>No</p><section id="comments"><article>{LONG_TEXT}</article></section></ARTICLE>
        <aside>{LONG_TEXT}</aside><footer>&copy; Site</footer>"""
    expected_blocks = [
        "Fish & chips",
        "First bold line, 1 < 2 😀 &lt;",
        "Open\nnext",
        "Related work\nx\ny",
    ]
    assert main_text(html) == "\n".join(expected_blocks)


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("just text", "just text"),
        ("<p>cut <a href='", "cut"),
        ("</div><p>a</span>b<!-- never closed <p>c", "ab"),
        ("<nav>Menu</nav><div class=ad>Buy</div><article></article>", ""),
        (
            f"<form><nav>Menu</nav><div><h1>T</h1>{LONG_TEXT}</div></form>",
            f"T\n{LONG_TEXT}",
        ),
        (
            "<div class=content-sidebar-wrap><main>a</main><aside>long side</aside></div>",
            "a",
        ),
        (
            f"<article><h1>T</h1><div class=body><p>{LONG_TEXT}</div></article>",
            f"T\n{LONG_TEXT}",
        ),
        (
            f"<div class=x><h1>T</h1><div class=a>a</div><div class=b>{LONG_TEXT}",
            f"T\na\n{LONG_TEXT}",
        ),
        (
            f"<div class=part>a</div><div class=part>{LONG_TEXT}</div><div class=x>b</div>",
            f"a\n{LONG_TEXT}",
        ),
        (
            f"<table><tr><td class=left>side<td class=right>{LONG_TEXT}</table>",
            LONG_TEXT,
        ),
    ],
)
def test_unusual_layouts(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<div><font size=2><article><p>{}</font> on<p>last</article></div>",
            "{} on\nlast",
        ),
        ("<article><header><h1><b>T</b></h1>by me</header><p>{}</article>", "T\n{}"),
        (
            "<article><p>{}<pre><code>x <span class='token comment'># y</span>",
            "{}\nx # y",
        ),
        ("<article><h2 class=section-header>Part</h2><p>{}</article>", "Part\n{}"),
        (
            "<article><p>{}<table><thead><tr class=header><th>A</thead><tr><td>1",
            "{}\nA\n1",
        ),
        (
            "<article><p>{} <small class=ad>Buy</small><code>x<div class=ad>Buy</div>",
            "{} x",
        ),
        ("<article><p>{}</p><article><header><h1>Teaser</h1></header></article>", "{}"),
    ],
)
def test_distinguishes_article_content_from_similar_boilerplate(html, text):
    assert main_text(html.format(LONG_TEXT)) == text.format(LONG_TEXT)


@pytest.mark.parametrize(
    "layout, part, title",
    [
        (
            "<article><h1>T</h1>{}</article>",
            "<div class=row><div class=text>{1}</div></div>",
            "T",
        ),
        ("<article><h1>T</h1>{}</article>", "<div><div><p>{1}</div></div>", "T"),
        ("<div>{}</div>", "<div class=row><div class=text>{1}</div></div>", None),
        ("<div>{}</div>", "<div id=part-{0}>{1}</div>", None),
        ("<div class=post>{}</div>", "<div><p>{1}</div>", None),
    ],
)
def test_extracts_full_article_across_containers_in_order(layout, part, title):
    texts = [generate_text(1, 55), generate_text(2, 65), generate_text(3, 50)]
    article_html = "<div class=ad>Buy</div>".join(
        part.format(*item) for item in enumerate(texts)
    )
    html = f"{layout.format(article_html)}<div class=side>Elsewhere</div>"
    assert main_text(html) == "\n".join(filter(None, [title, *texts]))


def test_unclosed_formatting_tag_does_not_change_best_path():
    closed, unclosed = (
        Page(f"<b>Site{end_tag}<div class=a>{LONG_TEXT}</div>").best()
        for end_tag in ("</b>", "")
    )
    assert (unclosed.path, unclosed.readable_path()) == (closed.path, "body > div.a")


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=w><div class=x>{0}</div><div class=y>"
        + "<div class=z><p>{1}</div>" * 9,
        "<div>{2}</div><div>{0}</div><div>{1}</div>",
        "<table><tr><td>{2}<td>{0}<tr><td colspan=2>{1}</table>",
        "<section class=top>{1}</section><section class=story>{0}</section>",
        "<div class='page sidebar-left'><nav>{2}</nav><div class=x>{0}</div><aside>{1}</aside>",
        "<article>{0}<section>\n<h3>2 Comments</h3><p>{1}</section><article>{1}</article>",
        "<div class=sidebar-wrap><article class=ad-free>{0}</article></div><div id=replies>{0}",
        "<nav>{2}</nav>{0}<footer>{1}</footer>",
    ],
)
def test_finds_article_without_descriptive_class_names(layout):
    links = "<a href=/>link</a>" * 5
    assert (
        main_text(layout.format(f"<p>{LONG_TEXT}</p>" * 2, generate_text(1, 25), links))
        == f"{LONG_TEXT}\n{LONG_TEXT}"
    )


@pytest.mark.parametrize(
    "unit",
    ["<a ", "<div>", "<div><h2>", "<!--", '<p a="', "</b>", "<script", "&#11", "1"],
)
def test_parses_pathological_markup_in_linear_time(unit):
    start_time = time.process_time()
    main_text("&#" + unit * 50_000)
    assert time.process_time() - start_time < 2


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_nonempty_lines(fragments):
    assert all(
        line and line == line.strip()
        for line in main_text("".join(fragments)).splitlines()
    )


def test_host_consensus_overrides_longer_sidebar(spark, as_on_a_cluster):
    def make_page_row(i: int, article: str) -> tuple:
        html = f'<div class="left n{i}"><p>{article}</div><div class=right><p>{generate_text(i, 30)}</div>'
        return i, f"https://{'WWW.' * (i % 2)}blog.example:80/{i}", html

    articles = [*(generate_text(10 + i, 90) for i in range(8)), "Short.", ""]
    rows = [make_page_row(i, article) for i, article in enumerate(articles)]
    pages_df = spark.createDataFrame(
        [*rows, (10, "http://blog.example/", "<main>Else</main>")], PAGE_SCHEMA
    )
    assert main_text(rows[8][2]) != "Short."
    top_paths = values(
        find_consensus_paths(pages_df).filter("rank = 1"),
        "host",
        "readable_path",
        "n_votes",
    )
    assert top_paths == [("blog.example", "body > div.left.n*", 8)]
    expected = [
        *((i, text, True) for i, text in enumerate(articles)),
        (10, "Else", False),
    ]
    assert (
        values(extract_main_text(pages_df), "page_id", "text", "by_consensus")
        == expected
    )


def test_preserves_columns_for_edge_case_rows(spark):
    long_text = generate_text(1, 50_000)
    rows = [
        (1, None, f"<p>{long_text}"),
        (2, "no url", None),
        (None, "", ""),
        *[(3, "//a", "x")] * 2,
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA)
    ).selectExpr("*", "1 as text")
    result_df = extract_main_text(pages_df)
    assert values(result_df, "page_id", "text") == [
        (None, ""),
        (1, long_text),
        (2, ""),
        (3, "x"),
        (3, "x"),
    ]
    assert_columns_preserved(result_df)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(spark.createDataFrame([], PAGE_SCHEMA)).collect() == []
