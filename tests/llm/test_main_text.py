"""Test that the highest-scoring region of a page is its article. Pages built here are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from codeassay.llm.html_tokens import read_page
from codeassay.llm.main_text import (
    TokenWeights,
    find_max_sum_region,
    extract_main_text,
    learn_token_weights,
)
from codeassay.llm.queries import page_texts
from codeassay.llm.tables import read_text_table
from codeassay.sources.tables import create_local_df
from tests.llm.support import (
    LONG_TEXT,
    assert_extra_columns_preserved,
    prose,
    with_colliding_columns,
)
from tests.support import records, read_parquet_records, to_sorted_tuples

FIRST = prose(1, 60)
SECOND = prose(2, 40)
NOISE = prose(3, 30)
ARTICLE_HTML = (
    f"<h1>A  title</h1><p>{FIRST} <a href=x>in<b>line</b></a> &amp;&#233;&lt;p&gt;"
    f"<div class='ad-slot'><p>{NOISE}</p></div><script>x = '<p>no</p>'</script>"
    f"<ul><li>one thing<li>two things</ul><form><label>Mail</label><input></form>"
    f"<p>{SECOND}</p><!-- <p>no</p> --><p hidden>no</p><p>\n End.</p>"
)
ARTICLE_TEXT = f"A title\n{FIRST} inline &é<p>\none thing\ntwo things\n{SECOND}\nEnd."
MENU_HTML = "<ul>" + "<li><a href=x>Some link</a></li>" * 6 + "</ul>"
COMMENTS_HTML = f"<section id=comments><article><p>{NOISE * 9}</p></article></section>"
HTML_FRAGMENTS = (
    "<p>|</p>|<![|<script>|<nav>|<h1>|<article>|<div role=main>|</div>|<li>|<a/>".split(
        "|"
    )
)
PAGE_LAYOUTS = [
    f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article>{COMMENTS_HTML}",
    f"<div><p>{NOISE}</p></div><main>{ARTICLE_HTML}{COMMENTS_HTML}</main><aside><p>{NOISE}</p></aside>",
    f"<div>{MENU_HTML}</div><div>Accept all</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div>© Us</div>",
    f"<div class=cookieNotice><p>{NOISE}</div><div>{ARTICLE_HTML}</div><div id=footer><p>{NOISE}</div>",
    f"<div role=main><div>{ARTICLE_HTML}</div></div><div><p>{NOISE}</p></div>",
    f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{MENU_HTML}</table>",
    f"<body class='has-sidebar comments-open'><form><nav>Home</nav><div>{ARTICLE_HTML}</div></form>",
    f"<article>{ARTICLE_HTML}</article><div><div><article><a href=x>Read on</a></article></div></div>",
    f"<div><div>{ARTICLE_HTML}</div><div>{f'<div><div>Ann</div><p>{NOISE}</p></div>' * 4}</div></div>",
    f"<article>{ARTICLE_HTML}</article><section>{f'<article><p>{NOISE * 5}</article>' * 2}</section>",
    f"<article>{ARTICLE_HTML}{MENU_HTML}<article><p>{NOISE}</p></article></article>",
    f"<div>{ARTICLE_HTML}</div><div><div><article><p>Also worth a look.</p></article></div></div>",
]


def extract_texts(spark, html_pages, weights):
    pages_df = create_local_df(
        spark, list(enumerate(html_pages)), "page_id bigint, html string"
    )
    rows = sorted(
        records(extract_main_text(with_colliding_columns(pages_df), weights)),
        key=page_id,
    )
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
    assert_extra_columns_preserved(rows)
    return [row["text"] for row in rows]


def page_id(row):
    return row["page_id"]


@pytest.fixture(scope="module")
def learned(spark, data_dir):
    return learn_token_weights(read_text_table(spark, data_dir, "pages"))


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_sum_region_matches_brute_force(scores):
    bounds = range(len(scores) + 1)
    assert sum(scores[find_max_sum_region(scores)]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


@settings(max_examples=1_000)
@given(st.lists(st.sampled_from([*"<>/&#;![]-?='\" ap", *HTML_FRAGMENTS])))
def test_parses_arbitrary_markup(fragments):
    assert all(token.size >= 0 for token in read_page("".join(fragments)))


def test_words_score_positive_and_tags_negative(learned):
    assert len(learned.counts) > 10
    assert all(
        (learned.weight(context) < 0) == context.is_tag for context in learned.counts
    )


def test_extracts_article_from_unseen_layouts(spark, learned):
    for weights in (learned, TokenWeights()):
        assert extract_texts(spark, PAGE_LAYOUTS, weights) == [ARTICLE_TEXT] * len(
            PAGE_LAYOUTS
        )


def test_learns_site_layout_from_labeled_pages(spark):
    def generate_labeled_page(seed):
        lines = [prose((seed, line), 4) for line in range(5)]
        body = "".join(f"<div>{line}</div>" for line in lines)
        return f"<center><p>{prose('legal', 25)}</p></center>{body}", "\n".join(lines)

    train_df = create_local_df(
        spark,
        [generate_labeled_page(seed) for seed in range(60)],
        "html string, truth string",
    )
    markup, expected_text = generate_labeled_page("unseen")
    weights = learn_token_weights(train_df, "truth", max_pages=50)
    assert extract_texts(spark, [markup], weights) == [expected_text]
    assert extract_texts(spark, [markup], TokenWeights()) != [expected_text]


def test_handles_edge_case_pages(spark, learned):
    cases = {
        None: "",
        "": "",
        "<nav>only a menu</nav>": "",
        "bare 1 < 2 &amp text&": "bare 1 < 2 & text&",
        "<p>cut <a hre": "cut",
        "<p>huge &#" + "9" * 5_000 + ";": "huge �",
        "</p></div><P>a<BR/>b&nbsp;c<![if x]>": "a\nb c",
        "<div>" * 20_000 + "<p>deep": "deep",
        f"<article><p>{LONG_TEXT}<p>End.": f"{LONG_TEXT}\nEnd.",
    }
    assert extract_texts(spark, [*cases, *cases], learned) == [*cases.values()] * 2


def test_page_texts_match_article_elements(spark, data_dir):
    def extract_article(markup):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = sorted(read_parquet_records(data_dir, "pages"), key=page_id)
    expected = [
        (row["page_id"], row["url"], extract_article(row["html"])) for row in pages
    ]
    assert (
        to_sorted_tuples(page_texts(spark, data_dir), "page_id", "url", "text")
        == expected
    )


def test_handles_empty_input(spark):
    pages_df = create_local_df(spark, [], "html string")
    assert extract_main_text(pages_df, learn_token_weights(pages_df)).collect() == []
