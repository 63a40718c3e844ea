"""Tests for HTML main content extraction. The pages defined here are synthetic."""

import html
import re

import pytest

from shelfcast.llm import queries
from shelfcast.llm.frames import read_table
from shelfcast.llm.html_extraction import extract_main_text
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_folder

A, B, C, NOISE = (generate_text(seed, 45) for seed in range(4))
MENU_HTML = "<ul>" + "<li><a href='/x'>Section, and more.</a>" * 8 + "</ul>"

CASES = {
    "null": (None, []),
    "empty": ("", []),
    "plain text": ("just  words", ["just words"]),
    "no article": (
        f"<nav>{MENU_HTML}</nav><div class=ad>{NOISE}</div><article></article><footer>x.</footer>",
        [],
    ),
    "references and spaces": (
        "<p> a&amp;lt;\n\t&#233;&nbsp;<b>b</b>c<br>d &euro; 😀</p>",
        ["a&lt; é bc d € 😀"],
    ),
    "semantic page": (
        f"<title>T</title><header><h1>Site</h1>{MENU_HTML}</header><div id=cookieNotice>{NOISE}</div>"
        f"<main><article><h1>Title</h1><p>{A}<script>var p='</p>';</script><h2>Part</h2>"
        f"<div class='ad-slot'>{NOISE}</div><ul><li>one<li>two</ul><blockquote><p>Said.</blockquote>"
        f"<p>{B} <a href=x>link</a><span hidden>no <span>nor</span> this</span>.</p><!-- {NOISE} --></article>"
        f"<section id=comments>{f'<article><p>{NOISE}</article>' * 9}</section></main>"
        f"<aside><p>{NOISE}</aside><form>Sign up.<input></form><footer>{NOISE}</footer>",
        ["Title", A, "Part", "one", "two", "Said.", f"{B} link."],
    ),
    "headline in the article's header": (
        f"<div class='page has-sidebar'><article class=tag-social><header><h1>Title</h1>By me</header><p>{A}",
        ["Title", A],
    ),
    "unnamed boxes": (
        f"<div class=q>{MENU_HTML}</div><div class=r><div class=s><h2>Head</h2><p>{A}<p>{B}<p>{C}<p>End.</div>"
        "<div class=t><p>Buy this now.<p>Also this.</div></div><div class=u>All ours, 2020.</div>",
        ["Head", A, B, C, "End."],
    ),
    "paragraphs as boxes": (
        f"<div><h1>Head</h1><div class=x>{A}</div><h2>Part</h2><div class=x>{B}</div></div><div>Imprint</div>",
        ["Head", A, "Part", B],
    ),
    "page inside a form": (
        f"<form><div><h1>Head</h1><p>{A}</div><footer>Bye.</footer></form>",
        ["Head", A],
    ),
    "tiny article": (
        f"<div class=x>Buy one, get one.</div><article><h1>Hi</h1><p>Yes.</article>",
        ["Hi", "Yes."],
    ),
    "tied paths": (
        "<div class=a>Same, here.</div><div class=b>Same, here.</div>",
        ["Same, here."] * 2,
    ),
    "broken markup": (
        f"</div><a name=top><p><b>{A}<br><p>{B}</i></b><![x]><p>1 < 2<a href='",
        [A, B, "1 < 2"],
    ),
    "hostile markup": (f"<p>a&#{'9' * 9000};b" + "<a <!" * 50_000, ["a\ufffdb"]),
    "very deep": ("<div>" * 5000 + "Deep.", ["Deep."]),
    "very long": (f"<p>{A}</p>" * 5000, [A] * 5000),
}


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(name, page, "replaced") for name, (page, _) in CASES.items()]
    return with_conflicting_columns(
        spark.createDataFrame(rows * 2, "url string, html string, text string")
    )


@pytest.fixture(scope="module")
def extracted(pages):
    return extract_main_text(pages).collect()


@pytest.mark.parametrize("name", CASES)
def test_extracts_only_main_content(extracted, name):
    expected = "\n\n".join(CASES[name][1])
    assert [(row.text, row.n_chars) for row in extracted if row.url == name] == [
        (expected, len(expected))
    ] * 2


def test_preserves_other_columns_and_handles_empty_input(pages):
    empty_df = extract_main_text(pages.filter("url IS NULL"))
    assert (
        empty_df.columns == ["url", "text", *CONFLICTING_COLUMNS, "n_chars"]
        and empty_df.collect() == []
    )


def test_extracts_article_text_from_sample_dataset(spark):
    folder, expected = get_data_folder("sf0.01"), {}
    for page in read_table(spark, folder, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        expected[page.page_id] = "\n\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
    assert (
        dict(
            queries.extract_page_texts(spark, folder)
            .select("page_id", "text")
            .collect()
        )
        == expected
    )
