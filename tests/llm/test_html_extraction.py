"""Test article extraction on synthetic HTML pages with a variety of layouts."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_same_rows
from tillworks.llm.html_extraction import (
    composite_density,
    extract_pages,
    extract_main_text,
)
from tillworks.llm.html_tree import Node
from tillworks.runtime import create_summary_df

A, B, C, OTHER = (generate_text(name, 60) for name in "abcd")
TITLE = "<h1>The title</h1>"
STORY = f"<p>{A}</p><p>{B}</p><p>{C}</p>"
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
TEASER_HTML = f"<article><h2>Read next</h2><p>{OTHER}</p></article>"
LAYOUTS = {
    "declared": f"""<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><div class="ad">{OTHER}</div>
        <article><header>{TITLE}</header>{STORY}<footer>Filed under</footer></article>
        <aside><p>{
            OTHER
        }</p></aside><form><label>Mail</label>Sign up</form><footer>{OTHER}</footer>""",
    "nameless divs": f"""<div>{NAV_LINKS_HTML}</div><div>We use cookies. <a href=/ok>Accept</a></div>
        <div><div>{TITLE}{STORY}</div><div><h3>More</h3>{NAV_LINKS_HTML}</div></div><div>Imprint</div>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{TITLE}{STORY}<tr><td>Imprint</table>",
    "title apart": f"<div>{NAV_LINKS_HTML}</div><div>{TITLE}<div>{STORY}</div><div>Like</div></div>",
    "split by an advert": f"""{NAV_LINKS_HTML}<div>{TITLE}<div class=part><p>{A}<p>{B}</div>
        <div><a href=/buy>Buy now</a></div><div class=part><p>{C}</div></div>""",
    "links inside": f"{NAV_LINKS_HTML}<div>{TITLE}<p>{A}</p><div>{NAV_LINKS_HTML}</div><p>{B}</p><p>{C}</p></div>",
    "longer comments": f"""<main><article>{TITLE}{STORY}</article><section id="comments">
        {f'<article><p>{OTHER}</p><p>{OTHER * 5}</p></article>' * 4}</section></main>""",
    "nameless comments": f"""{NAV_LINKS_HTML}<div>{TITLE}{STORY}</div>
        <div>{f'<div><a href=/u>ada</a><p>{OTHER}</p><a href=/r>Reply</a></div>' * 5}</div>""",
    "long thread": f"{NAV_LINKS_HTML}<div>{TITLE}{STORY}</div><div>{f'<div>{OTHER}</div>' * 20}</div>",
    "wrapped": f'<form><div class="has-sidebar">{NAV_LINKS_HTML}<div>{TITLE}{STORY}</div></div></form>',
    "one teaser": f"<div>{TITLE}{STORY}</div><div><article>Read this next</article>{NAV_LINKS_HTML}</div>",
    "long teaser": f"{NAV_LINKS_HTML}<div>{TITLE}{STORY}</div><div>{TEASER_HTML}</div>",
    "long teaser first": f"{NAV_LINKS_HTML}{TEASER_HTML}<div><header>{TITLE}</header>{STORY}</div>",
    "long teaser beside a wrapper": f"""<div class="has-sidebar">{NAV_LINKS_HTML}<div>{TITLE}{STORY}</div>
        </div>{TEASER_HTML}""",
    "misplaced main": f"{NAV_LINKS_HTML}<main><p>{OTHER}</p></main><div>{TITLE}{STORY}</div>",
    "line breaks": f"{NAV_LINKS_HTML}<div>{TITLE}{A}<br><br>{B}<br> <br/>{C}</div><div>Imprint</div>",
    "unclosed": f"<title>Site</title><article>{TITLE}<p><b>{A}<br><p>{B}</i></p><p>{C}<a href='/",
    "unseen": f"""<article>{TITLE}<script>var t="</p>";</script><style>p{{}}</style><!-- <p>no -->
        <![unknown[ x ]]><p hidden>{
            OTHER
        }</p><div style="display: none">{OTHER}</div>{STORY}</article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_the_article(layout):
    assert extract_main_text(LAYOUTS[layout]) == f"The title\n\n{A}\n\n{B}\n\n{C}"


def test_merges_article_split_across_plain_divs_and_excludes_cookie_notice():
    html = f"{NAV_LINKS_HTML}<div><p>We use cookies.<p>Accept.</div><div>{STORY}</div><div>{STORY}</div>"
    assert extract_main_text(html) == "\n\n".join([A, B, C] * 2)


@pytest.mark.parametrize(
    "rival", [TEASER_HTML, f"<div><h1>Site</h1><p>{OTHER}<p>{OTHER}</div>"]
)
def test_selects_densest_block_regardless_of_article_and_title_tags(rival):
    html = f"{NAV_LINKS_HTML}{rival}<div class=text>{STORY * 2}</div>"
    assert extract_main_text(html) == "\n\n".join([A, B, C] * 2)


def test_article_tag_breaks_ties():
    html = f"{NAV_LINKS_HTML}<div>{STORY.upper()}</div><article>{STORY}</article>"
    assert extract_main_text(html) == "\n\n".join([A, B, C])


def test_handles_entities_whitespace_inline_tags_and_short_blocks():
    html = (
        "<article><p> Fish &amp;amp;\n\tch<b>ip</b>s&#33;&nbsp;<a href=/>See</a><br>it"
    )
    html += "<ul><li>1<li>2</ul>&lt;p&gt;"
    assert extract_main_text(html) == "Fish &amp; chips! See it\n\n1\n\n2\n\n<p>"


def test_composite_density_matches_formula():
    body = Node("body", None, 0, characters=1000, link_characters=200)
    node = Node("div", body, 1, characters=100, link_characters=20, tags=4, link_tags=1)
    log_base = math.log(100 / 80 * 20 + 200 / 1000 * 100 + math.e)
    assert composite_density(node, body) == pytest.approx(
        100 / 4 * math.log(100 / 20 * 4 / 1, log_base)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <article> <nav> <li> <td> <br> <! <![ <!-- < &# x".split()
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = extract_main_text(" ".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


@pytest.mark.parametrize("count", [0, 8])
def test_handles_edge_case_pages(spark, count):
    long_article = [generate_text(n, 20) for n in range(5000)]
    cases = [
        (1, None, None, ""),
        (2, "u", "", ""),
        (3, "u", f"<nav>{NAV_LINKS_HTML}</nav>", ""),
        (4, "u", "<div>" * 20_000 + "deep 😀", "deep 😀"),
        (5, "u", "<p>".join(long_article), "\n\n".join(long_article)),
        *[(None, "u", "plain", "plain")] * 3,
    ][:count]
    pages_df = create_summary_df(
        spark, [case[:3] for case in cases], "page_id bigint, url string, html string"
    )
    actual_df = extract_pages(
        with_conflicting_columns(pages_df).withColumnRenamed("row", "text")
    )
    assert_same_rows(
        actual_df.collect(), [(*case[:2], case[3], len(case[3])) for case in cases]
    )
