"""Tests for HTML main text extraction. All pages defined here are synthetic."""

import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shoptrail.llm import queries
from shoptrail.llm.html_text import extract_main_text, extract_page_text
from shoptrail.operators.lookup import create_dataframe
from tests.helpers import collect_dicts, to_sorted_tuples

FIRST_PARAGRAPH = (
    "The river rose in the night, and by morning it had covered all of the lower meadows. "
    * 3
    + "Nobody was hurt."
)
SECOND_PARAGRAPH = (
    "It is not the first time that the town has had to deal with a flood of this size. "
    * 3
    + "Repairs go on."
)
BOILERPLATE_TEXT = (
    "I read this with a lot of interest, and I think that it is one of the best of the year. "
    * 4
)
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a><li><a href='/about'>About us</a></ul>"
ARTICLE_HTML = f"<h1>Flood</h1><p>Monday.</p><p>{FIRST_PARAGRAPH}</p><h2>Earlier</h2><p>Yes.</p><p>{SECOND_PARAGRAPH}</p><ul><li>Sand</ul><p>End."
TEXT = "\n".join(
    [
        "Flood",
        "Monday.",
        FIRST_PARAGRAPH,
        "Earlier",
        "Yes.",
        SECOND_PARAGRAPH,
        "Sand",
        "End.",
    ]
)

LAYOUTS = {
    "semantic": f"""<header><h1>Gazette</h1></header><nav>{MENU_HTML}</nav><div>{BOILERPLATE_TEXT}</div><main><article>{ARTICLE_HTML}
        <footer>Filed under weather</footer></article><section id=comments><article><p>{BOILERPLATE_TEXT}</article></section>
        </main><aside><article><h2>Teaser</h2><p>{BOILERPLATE_TEXT}</article></aside><footer><p>{BOILERPLATE_TEXT}</footer>""",
    "named divisions": f"""<div class="page has-sidebar"><div id="siteHeader">{MENU_HTML}</div>
        <div class="cookie-bar">{BOILERPLATE_TEXT}</div><div class="post">{ARTICLE_HTML}</div>
        <div class="comment-list"><p>{BOILERPLATE_TEXT}</div><div role=complementary>{BOILERPLATE_TEXT}""",
    "bare divisions": f"<div>Gazette</div><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div><p>© Gazette</div>",
    "unnamed notice and comments": f"<div><p>{BOILERPLATE_TEXT}</div><div>{ARTICLE_HTML}</div><div><article>Well said.</article></div>",
    "nested comments": f"<article>{ARTICLE_HTML}<section><article><p>{BOILERPLATE_TEXT}</article></section></article>",
    "headline apart": "<div>"
    + ARTICLE_HTML.replace("</h1>", "</h1></div><div>")
    + "</div><div>© Gazette</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>Weather: wet<tr><td>All rights reserved</table>",
    "flat": f"{MENU_HTML}{ARTICLE_HTML}<h3>More</h3>{MENU_HTML}<div>© Gazette</div>",
    "wrapped in a form": f"<form><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div class=footer>{BOILERPLATE_TEXT}</div></form>",
    "misnamed wrapper": f"<div class=sidebar-layout><main>{ARTICLE_HTML}</main><div class=sidebar>{BOILERPLATE_TEXT}</div></div>",
    "furniture in the article": "<article>"
    + ARTICLE_HTML.replace(
        "<h1>Flood</h1>", "<header><h1>Flood</h1><p>By our staff</p></header>"
    ).replace(
        "<p>Yes.</p>",
        f"""<div class=ad>{BOILERPLATE_TEXT}</div><p>Yes.<span class=share>Share</span></p><ins class=adsbygoogle>Buy</ins>
        <p hidden>{BOILERPLATE_TEXT}</p><div style="display: none">{BOILERPLATE_TEXT}</div><form><label>Mail</label><button>Go</button></form>
        <script>document.write("</p><p>{BOILERPLATE_TEXT}")</script><style>p > a {{}}</style><!-- <p>{BOILERPLATE_TEXT} -->""",
    )
    + f"<h3>Read next</h3>{MENU_HTML}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_page_text(
            f"<!DOCTYPE html><html><head><title>Flood</title></head><body>{LAYOUTS[layout]}"
        )
        == TEXT
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a&amp;b\n\t&lt;p&gt;&nbsp;&#x1F642;&eacute;&amp;lt; 1 < 2 </p>",
            "a&b <p> 🙂é&lt; 1 < 2",
        ),
        (
            "<article><P>un<b>bro</b>ken<BR>line<br> <br/>next<p title='a>b'>last",
            "unbroken line\nnext\nlast",
        ),
        (
            "<article><p>See <a href=x>this</a> for more.<p><b>open<br><p>tags",
            "See this for more.\nopen\ntags",
        ),
        (
            f"<div>{MENU_HTML}</div><div><p>{'汉字' * 80}<p>完</div><div>版权</div>",
            f"{'汉字' * 80}\n完",
        ),
        (f"<nav>{MENU_HTML}</nav><footer>{BOILERPLATE_TEXT}</footer>", ""),
        ("<p>cut off <a hre", "cut off"),
        ("<p>kept<script>never closed", "kept"),
        (
            "<a name=top><article><div class='ad'/><p>One <a href=/x/>link</a> in it.<p>Two",
            "One link in it.\nTwo",
        ),
        ("plain text", "plain text"),
        (f"<p>&#{'9' * 5000};", "\ufffd"),
    ],
    ids=range(10),
)
def test_handles_markup_entities_and_whitespace(page, text):
    assert extract_page_text(page) == text


def test_short_blocks_inherit_label_from_nearest_classified_neighbours():
    def build_page(before: str, after: str) -> str:
        return f"<div><p>{FIRST_PARAGRAPH}</div><div>{before}</div><section>Short.</section><div>{after}</div>"

    assert "Short." in extract_page_text(build_page("", f"<p>{SECOND_PARAGRAPH}"))
    assert "Short." not in extract_page_text(build_page(MENU_HTML, MENU_HTML))
    assert "Short." not in extract_page_text(build_page("", MENU_HTML))


def test_drops_long_block_without_stop_words():
    assert (
        extract_page_text(
            f"<div><p>{FIRST_PARAGRAPH}</div><section>{'cheap flights hotels ' * 30}</section>"
        )
        == FIRST_PARAGRAPH
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        "<div>",
        "<b>x",
        "</i>",
        '<p a="',
        "<!--",
        "<script ",
        "&",
        "<p>x",
        "<h1>",
    ],
)
def test_parses_malformed_markup_in_linear_time(piece):
    start_time = time.process_time()
    extract_page_text(piece * 50_000)
    assert time.process_time() - start_time < 5


@given(
    st.lists(
        st.sampled_from(
            re.findall(r"<[^>]*>|[^<]{1,30}", "".join(LAYOUTS.values()))
            + list("<>&\"'/")
        )
    )
)
def test_arbitrary_markup_produces_trimmed_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_page_texts_recovers_source_documents(spark, data_dir, documents):
    texts_by_id = {row["doc_id"]: row["text"] for row in documents}
    for row in collect_dicts(queries.page_texts(spark, data_dir)):
        _heading, *paragraphs = row["text"].split("\n")
        lines = texts_by_id[int(re.search(r"/(\d+)", row["url"])[1])].split("\n")
        assert paragraphs == [" ".join(line.split()) for line in lines if line.strip()]
        assert row["n_chars"] == len(row["text"])


def test_handles_edge_cases_conflicting_columns_and_empty_input(spark):
    pages = [None, "", "<p>🙂", "<p>🙂", f"<article>{f'<p>{FIRST_PARAGRAPH}' * 10_000}"]
    pages_df = create_dataframe(
        spark, [(page,) for page in pages], "html string"
    ).withColumn("TEXT", lit(1))
    long_text = "\n".join([FIRST_PARAGRAPH] * 10_000)
    expected = [("", 0), ("", 0), ("🙂", 1), ("🙂", 1), (long_text, len(long_text))]
    assert to_sorted_tuples(
        extract_main_text(pages_df).drop("html")
    ) == to_sorted_tuples(expected)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "names", ["content-sidebar-wrap", "page nav-open", "widget Blog", "post ad-free"]
)
@pytest.mark.parametrize(
    "layout",
    ["<h1>Tides</h1>{}", "<article><header><h1>Tides</h1>By me</header>{}</article>"],
)
def test_extracts_article_from_wrapper_with_boilerplate_class_name(names, layout):
    prose = " ".join(
        ["The tide is at its highest when the moon and the sun are in a line."] * 4
    )
    article = layout.format(f"<p>{prose}</p>")
    sidebar = f'<div class="sidebar"><p>{prose} Or not.</p></div>'
    assert (
        extract_page_text(f'<div class="{names}">{article}{sidebar}</div>')
        == f"Tides\n{prose}"
    )
    assert (
        extract_page_text(f'<div class="{names}">{article}</div><p>{prose} {prose}</p>')
        == f"{prose} {prose}"
    )


def test_keeps_code_comments_and_drops_reader_comments():
    code_block = (
        '<pre><code>x = 1 <span class="token comment"># a start</span></code></pre>'
    )
    page = f'<article>{code_block}<p>Done.<span class="comment-count">3 comments</span></p></article>'
    assert extract_page_text(page) == "x = 1 # a start\nDone."
