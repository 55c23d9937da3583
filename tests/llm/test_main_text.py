"""Main text extraction tests. All pages, including the malformed ones, are synthetic."""

import time

import pytest

from flowguard.llm.main_text import ExtractionSettings, with_main_text
from flowguard.runtime import local_frame
from tests.llm.support import make_text, with_conflicting_columns
from tests.support import rows

extract = ExtractionSettings().extract
FIRST = make_text(60, 1)
SECOND = make_text(50, 2)
NOISE = make_text(70, 3)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{make_text(6, i)}</a>' for i in range(30))
    + "</ul>"
)


@pytest.mark.parametrize(
    "furniture",
    [
        f"<nav>{NOISE}</nav>",
        f"<aside><h2>More</h2><p>{NOISE}</aside>",
        f"<footer><p>{NOISE}</p></footer>",
        f"<form><p>{NOISE}</p><input value='>'><textarea></p></textarea></form>",
        f'<div class="box cookie-notice">{NOISE}</div>',
        f"<DIV ID=topAd>{NOISE}</DIV>",
        f'<section id="comments"><article><div><p>{NOISE}</div></article></section>',
        f'<script>var end = "</p></article>{NOISE}";</script><style>p > a {{}}</style>',
        f"<!-- <p>{NOISE}</p> -->",
        f'<div hidden>{NOISE}</div><p style="display: none">{NOISE}</p>',
    ],
)
def test_removes_tagged_boilerplate_at_any_position(furniture):
    article = f"<article><h1>Title</h1><p>{FIRST}</p>{furniture}<p>{SECOND}</p>{furniture}<p>End.</p></article>"
    page = f"<head><title>Site</title></head><header>{NOISE}</header>{furniture}{article}{furniture}"
    assert extract(page) == f"Title\n{FIRST}\n{SECOND}\nEnd."


def test_text_distribution_locates_content_without_semantic_markup():
    body = f"<div><h2>Title</h2><div>{FIRST}</div><div>Short.</div><div>{SECOND}</div></div>"
    page = f"<div><div>Welcome back</div></div><div>{MENU}</div>{body}<div><div>All rights reserved</div></div>"
    assert extract(page) == f"Title\n{FIRST}\nShort.\n{SECOND}"


@pytest.mark.parametrize(
    "wrapper", ["<div>", "<main>", "<div role=main>", "<table><tr><td>"]
)
def test_removes_untagged_menus_notices_and_comments_adjacent_to_content(wrapper):
    breadcrumbs = "<div><a>Home</a> | <a>All the news</a></div>"
    notice = f"<div><p>{make_text(22, 4)}</p></div>"
    body = f"<p>{FIRST}<p>{NOISE}<p><a>A source</a><div class=ad>Buy</div><p>{SECOND}<ul><li>End</ul>"
    comments = "".join(
        f"<div><h4>Reader</h4><p>{make_text(15, seed)}</p></div>" for seed in range(9)
    )
    page = f"{notice}{MENU}{wrapper}{breadcrumbs}<h1><a>Title</a></h1><div>{body}</div><div>Share this</div>{comments}"
    assert extract(page) == f"Title\n{FIRST}\n{NOISE}\nA source\n{SECOND}\nEnd"


def test_removes_untagged_text_adjacent_to_short_article():
    assert (
        extract(f"<div>{NOISE}</div><article><p>Two words.</p></article>")
        == "Two words."
    )


def test_keeps_content_nested_in_boilerplate_like_wrappers():
    page = f'<form><div class="sidebar-layout"><main><p class="has-ads">{FIRST}</main></div></form>'
    assert extract(page) == FIRST


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        (
            "<p> a &amp;lt; b&nbsp;&#233;&#x41; &lt;p&gt;\n\t c </p>",
            "a &lt; b éA <p> c",
        ),
        (
            "<p>un<b>bro<i>ken</b> <a href='x>y'>link</a><br>next<p>last",
            "unbroken link\nnext\nlast",
        ),
        (
            "<p>1 < 2 and 3 > 2</p></div></span><ul><li>x<li>y</ul>",
            "1 < 2 and 3 > 2\nx\ny",
        ),
        ("<p class=ad>Buy<p>Stay</p><p>cut <a href='", "Stay\ncut"),
        ("<h1>R &am</h1><p>&#" + "9" * 5000 + ";</p>", "R &am\n�"),
    ],
)
def test_decodes_and_normalizes_text_blocks(inside, text):
    assert extract(f"<article>{inside}") == text


def test_keeps_short_lines_that_only_reach_threshold_together():
    assert (
        extract("<p>Before<p><a>a link</a><p>and after") == "Before\na link\nand after"
    )


def test_keeps_both_regions_when_scores_tie():
    assert (
        extract("<div>one</div><nav></nav><div>two</div><nav></nav><div>x</div>")
        == "one\ntwo"
    )


@pytest.mark.parametrize(
    "unit",
    ["<div>", "<a b='", "<!--", "<script ", "</x>", "<p><b>", "&", "<", "<a a=a "],
)
def test_parses_pathological_markup_in_linear_time(unit):
    start_time = time.process_time()
    extract(unit * 100_000)
    assert time.process_time() - start_time < 5


def test_returns_one_row_per_edge_case_page(spark):
    long_page = f"<article>{f'<p>{FIRST}' * 10_000}</article>"
    records = [
        (1, None),
        (2, ""),
        (None, f"<nav>{NOISE}</nav>"),
        (3, "plain"),
        (3, "plain"),
        (4, long_page),
    ]
    pages_df = with_conflicting_columns(
        local_frame(spark, records, "page_id int, html string")
    ).selectExpr("*", "1 AS text")
    expected = [
        (None, ""),
        (1, ""),
        (2, ""),
        (3, "plain"),
        (3, "plain"),
        (4, "\n".join([FIRST] * 10_000)),
    ]
    assert rows(with_main_text(pages_df), "page_id", "text") == expected
    assert with_main_text(pages_df.limit(0)).collect() == []
