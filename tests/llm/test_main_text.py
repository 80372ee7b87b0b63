import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marginbook.llm.main_text import extract_main_text, main_text
from marginbook.llm.queries import page_texts
from tests.llm.support import (
    preserves_extra_columns,
    count_shuffles,
    table,
    with_conflicting_columns,
)

# All pages are synthetic.
FIRST_PARAGRAPH = "The harbour froze in a single night, and by morning the ferries stood still. Nobody had seen that before."
SECOND_PARAGRAPH = "Children walked out to the buoys, while the pilots, having nothing to do, drank tea. It thawed on Friday."
ARTICLE_HTML = f"<h1>Ice</h1><p>{FIRST_PARAGRAPH}</p><h2>Later</h2><p>{SECOND_PARAGRAPH}</p><p>So it went</p><ul><li>cold</li><li>wet</li></ul>"
EXPECTED = f"Ice\n{FIRST_PARAGRAPH}\nLater\n{SECOND_PARAGRAPH}\nSo it went\ncold\nwet"
LINKS_HTML = (
    "<ul>"
    + "<li><a href='/x'>Another story, also long enough to look like one.</a></li>" * 9
    + "</ul>"
)
COMMENT_HTML = (
    "<p>I was there, and it was colder than this says. Much colder, in fact!</p>"
)
HTML_FRAGMENTS = (
    "< > </ <!-- = ' x. & <p> </p> <div> </div> <li> <td> <h1> </html> <svg> <a".split()
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}
        <aside>{COMMENT_HTML}</aside><footer>Filed under ice.</footer></article>
        <section id=comments>{f"<article>{COMMENT_HTML * 5}</article>" * 9}</section></main><footer>{COMMENT_HTML}</footer>""",
    "named boxes": f"""<div class="cookie-notice">{COMMENT_HTML}</div><div class="page has-sidebar"><div class=post>{ARTICLE_HTML}
        <div class=adSlot>Buy skates, today.</div><form><p>Your address, please.</p></form></div>
        <div id=sidebar>{COMMENT_HTML * 9}</div></div>""",
    "meaningless names": f"""<div class=c1>{LINKS_HTML}</div><div class=c2><div class=c3>{ARTICLE_HTML}
        <div class=c7>Buy skates, today.</div></div><div class=c4>{COMMENT_HTML * 2}</div></div>
        <div class=c5>{f"<div class=c6><b>Kim</b>{COMMENT_HTML}</div>" * 30}</div><div class=c8>Imprint, at last.</div>""",
    "no names": f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div><h3>About</h3>{COMMENT_HTML}</div></div><div>Imprint.</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td><h3>About</h3>{COMMENT_HTML}<tr><td>Imprint, and so on.</table>",
    "one big form": f"<form><div class=menu>{COMMENT_HTML}</div><div class=content>{ARTICLE_HTML}</div></form>",
    "wrapped parts": f"""<article><header><h1><a href=/>Ice</a></h1></header><div class=lead><p>{FIRST_PARAGRAPH}</p></div>
        <section><h2>Later</h2><div class=x><p>{SECOND_PARAGRAPH}</p></div><div>So it went</div></section>
        <table><tr><td>cold<td>wet</table></article><p>Imprint.</p>""",
    "line breaks": f"""<div class=c1>{LINKS_HTML}</div><div class=c2><h1>Ice</h1><div class=c3>{FIRST_PARAGRAPH}<br><br>Later<br>
        {SECOND_PARAGRAPH}<br>So it went<ol><li>cold<li>wet</ol></div></div><div class=c4>Imprint.</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        main_text(
            f"<!DOCTYPE html><html><head><title>T</title></head><body>{LAYOUTS[layout]}</body>"
        )
        == EXPECTED
    )


@pytest.mark.parametrize(
    "heading",
    [
        "<h2 id=related-work>Later</h2>",
        "<h2 id=discussion>Later</h2>",
        "<h2><a href='#later'>Later</a></h2>",
    ],
)
def test_keeps_heading_regardless_of_anchor(heading):
    assert (
        main_text(
            f"<nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML.replace('<h2>Later</h2>', heading)}</article>"
        )
        == EXPECTED
    )


def test_removes_teaser_headings_and_table_of_contents():
    toc = "<ol><li><a href='#ice'>Ice</a><li><a href='#later'>Later</a></ol>"
    teasers = "<h3 class=related>Read on</h3><h4><a href='/thaw#top'>The thaw</a></h4><h3 id=comments>9 comments</h3>"
    assert main_text(f"<article>{toc}{ARTICLE_HTML}{teasers}</article>") == EXPECTED


@pytest.mark.parametrize(
    "state", ["comments-open", "comments_closed", "social-share-enabled", "ad-free"]
)
def test_keeps_article_despite_state_class_and_long_comments(state):
    assert (
        main_text(
            f"<article class='post {state}'>{ARTICLE_HTML}</article><div id=comments>{COMMENT_HTML * 50}</div>"
        )
        == EXPECTED
    )


def test_removes_menus_and_notices_regardless_of_state_class():
    boilerplate = f"<p class=notice-open>{FIRST_PARAGRAPH}</p><div class=menu-closed>{COMMENT_HTML * 9}</div>"
    assert main_text(f"<article>{boilerplate}{ARTICLE_HTML}</article>") == EXPECTED


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p> a\n\t<b>b</b><i>c</i> <a href='>'>d</a> eee </p>", "a bc d eee"),
        (
            "<p>&lt;b&gt; &amp;amp; &eacute;&#233;&#xE9; 1 < 2 &nothing;",
            "<b> &amp; ééé 1 < 2 ¬hing;",
        ),
        ("<P><b>one<br><p>two</P><p>three</div>", "one\ntwo\nthree"),
        (
            "<p>a<script>x = '</p>'</script>b<!-- <p>no</p> -->c<style>p {}</style></p>",
            "abc",
        ),
        (
            "<p>a<span hidden><span>x</span>y</span>b<button>go</button></p><p style='display: none'>z",
            "ab",
        ),
        ("<p>cut off <a href='x", "cut off"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("just text", "just text"),
        (
            f"<nav>{LINKS_HTML}</nav><article></article><footer>{COMMENT_HTML}</footer>",
            "",
        ),
    ],
    ids=range(9),
)
def test_parses_markup_like_a_browser(html, text):
    assert main_text(html) == text


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_non_empty_blocks(parts):
    assert all(
        line == " ".join(line.split()) != ""
        for line in main_text(" ".join(parts)).splitlines()
    )


def test_handles_edge_case_rows(spark):
    cases = {
        None: "",
        "": "",
        ARTICLE_HTML: EXPECTED,
        f"<p>{FIRST_PARAGRAPH}" * 20_000: "\n".join([FIRST_PARAGRAPH] * 20_000),
        "<div>" * 30_000 + FIRST_PARAGRAPH: FIRST_PARAGRAPH,
    }
    rows = [*enumerate(cases), (2, ARTICLE_HTML), (None, ARTICLE_HTML)]
    pages_df = with_conflicting_columns(
        table(spark, "page_id long, html string", rows), "text"
    )
    actual = extract_main_text(pages_df).collect()
    assert [(row.page_id, row.text) for row in actual] == [
        (page_id, cases[html]) for page_id, html in rows
    ]
    assert preserves_extra_columns(actual)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_query_extracts_article_from_every_sample_page(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    blocks_expr = (
        r"split(regexp_extract(html, '(?s)<article>(.*)</article>'), '<[^>]*>')"
    )
    text_expr = rf"array_join(filter(transform({blocks_expr}, block -> trim(block)), block -> block != ''), '\n')"
    unescaped_expr = f"replace(replace({text_expr}, '&quot;', '\"'), '&amp;', '&')"
    expected_df = spark.read.parquet(f"{dataset_dir}/pages.parquet").selectExpr(
        "page_id", "url", unescaped_expr, f"length({unescaped_expr})"
    )
    actual_df = page_texts(spark, str(dataset_dir))
    assert (
        actual_df.collect() == expected_df.collect() and count_shuffles(actual_df) == 0
    )
