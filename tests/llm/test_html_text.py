"""Test main text extraction on synthetic HTML pages in several layouts, some deliberately malformed."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import with_conflicting_columns
from tillhouse.llm.html_text import extract_main_text, main_text
from tillhouse.llm.queries import page_texts

FIRST_PARAGRAPH = (
    "Otters hold hands while they sleep, which keeps them together, even in a current."
)
SECOND_PARAGRAPH = (
    "They also keep a favourite stone, tucked under one arm, for opening shells."
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = f"Otters\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
COMMENTS_HTML = (
    "<p>Well, I think, frankly, that this is, in short, the longest remark on the page, by far.</p>"
    * 5
)
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another story, and a long, long, long title {n}</a>'
    for n in range(20)
)
HTML_FRAGMENTS = [
    *"<>/='\" a&#1;",
    *"<p> </p> <li> <td> <a <nav> </div> <script> <h1> <main>".split(),
]

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav><ul>{LINKS_HTML}</ul></nav><main><article><h1>Otters</h1>{BODY}
        </article><aside>{COMMENTS_HTML}</aside></main><footer>{COMMENTS_HTML}</footer>""",
    "named boxes": f"""<div id=cookieNotice>{COMMENTS_HTML}</div><div class="page has-sidebar"><div class=post><h2>Otters</h2>
        {BODY}</div><div class="left sidebar">{COMMENTS_HTML}</div><div id="comments">{COMMENTS_HTML}</div></div>""",
    "nameless boxes": f"<div><ul>{LINKS_HTML}</ul></div><div><h1>Otters</h1>{BODY}</div><div>All rights reserved</div>",
    "furniture inside": f"""<article><header><h1>Otters</h1></header><div class=ad>Buy, buy, buy</div><p>{FIRST_PARAGRAPH}</p>
        <form><p>Sign up, today</p></form><p hidden>x</p><script>w("</p><p>y")</script><style>p{{}}</style>
        <!-- <p>z --><p>{SECOND_PARAGRAPH}</p><ul>{LINKS_HTML}</ul><section class=comments><article>{COMMENTS_HTML}</article></section>""",
    "split in siblings": f"<div><h1>Otters</h1><div><p>{FIRST_PARAGRAPH}</div><div><p>{SECOND_PARAGRAPH}</div><ul>{LINKS_HTML}</ul></div>",
    "sections": f"<article><h1>Otters</h1><section><div>{BODY}</div></section></article>",
    "table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td><h1>Otters</h1>{BODY}<tr><td><a href=/>Home</a></table>",
    "wrapped in a form": f"<form><nav>Home</nav><div><h1>Otters</h1>{BODY}</div></form>",
    "misleading names": f"<div class=sidebar-left><article class='post comments-open'><h1>Otters</h1>{BODY}</div>",
    "nothing closed": f"""<BODY><NAV><a href=/>Home</NAV></span><ARTICLE><H1>Otters</H2>
        <P title='a>b'><b>{FIRST_PARAGRAPH}<P>{SECOND_PARAGRAPH}""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        main_text(
            f"<!DOCTYPE html><html><head><title>A title, too</title></head>{LAYOUTS[layout]}"
        )
        == ARTICLE
    )


def test_handles_block_elements_entities_and_whitespace():
    page = """<article><p> a&amp;lt;b &#233;&#x1F600;\n\t1 < 2 in<i>line</i><br>next </p><p> </p>bare<ul><li>x<li>y</ul>
        <blockquote><p>See <a href=/>this</a></blockquote><pre>k  =\n1</pre></article>"""
    assert main_text(page).split("\n\n") == [
        "a&lt;b é😀 1 < 2 inline next",
        "bare",
        "x",
        "y",
        "See this",
        "k = 1",
    ]


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<b>", "</i>", "<a href=x", "<a x='", "<!--", "<![x", "&#9", "<", "<h1>"],
)
def test_pathological_html_does_not_hang(piece):
    assert main_text(
        f"<article><p>{FIRST_PARAGRAPH}</p></article>" + piece * 50_000 + "9" * 5000
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_arbitrary_markup(fragments):
    assert "\n\n\n" not in main_text("".join(fragments))


def test_handles_null_empty_duplicate_and_large_pages(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<nav>Menu</nav>"),
        (4, "plain"),
        (4, "plain"),
        (5, f"<p>{FIRST_PARAGRAPH}" * 20_000),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string")
    )
    actual = sorted(extract_main_text(pages).select("page_id", "text", "row").collect())
    assert [row.text for row in actual] == [
        "",
        "",
        "",
        "plain",
        "plain",
        "\n\n".join([FIRST_PARAGRAPH] * 20_000),
    ]


def test_extracts_article_text_from_sample_pages(spark, sample_folder):
    def extract_article(page):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = spark.read.parquet(f"{sample_folder}/pages.parquet").collect()
    expected = [
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        )
        for page in pages
    ]
    assert sorted(page_texts(spark, sample_folder).collect()) == sorted(expected)
