"""Tests for main text extraction, using synthetic HTML pages."""

import html
import re
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playframe.llm import queries
from playframe.llm.corpus import read_corpus_table
from playframe.llm.main_text import (
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
    extract_page_text,
)
from playframe.llm.page_examples import (
    generate_example_pages,
    select_weakly_labelled_pages,
)
from tests.llm.samples import (
    preserves_other_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import data_dir, create_df, collect_sorted_rows

FIRST = random_text(1, 50)
SECOND = random_text(2, 40)
NOISE = random_text(3, 120)
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a></li>' for word in random_text(4, 8).split()
)
ADVERT = f"<div class='ad'><div>{NOISE}</div></div>"
STORY = f"<h1>The title</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
STORY_TEXT = f"The title {FIRST} {SECOND} End."
LEAD_IMAGE = f'<figure><img srcset="{"/images/lead.jpg 640w, " * 40}"></figure>'

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><main>{STORY}</main><aside><p>{NOISE}</p></aside><footer>{NOISE}",
    "named": f'<div id="mainMenu">{NOISE}</div><div class="entry">{STORY}</div><div class="comment-list"><p>{NOISE}',
    "unnamed": f"<div><ul>{LINKS}</ul></div><div>{random_text(5, 20)}</div><div>{STORY}</div><div><ul>{LINKS}</ul>Legal",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{STORY}<td><a href=/>Buy this now</a></table><div>Legal</div>",
    "unnamed neighbour": f"<div><p>{NOISE}</p></div><article>{STORY}</article><div><p>{NOISE}</p></div>",
    "interrupted": "<article>"
    + STORY.replace("<p>End", f"{ADVERT}<form>Join</form><p>End"),
    "wrapped": f'<body class="sidebar"><form><article class="has-sidebar tag-social">{STORY}</article></form>',
    "own header": "<article>"
    + STORY.replace("<h1>", "<header><h1>").replace("</h1>", "</h1></header>")
    + "</article>",
    "hidden": f'<article>{STORY}<p hidden>{NOISE}<p style="display: none">{NOISE}</p><!-- <p>{NOISE} --></article>',
    "scripted": f"<title>{NOISE}</title><article>{STORY}<SCRIPT>a<b; '</p>{NOISE}'</SCRIPT ><style>{NOISE}",
    "unnamed comments": f"<div><div>{STORY}</div><div><div><b>reader</b><p>{NOISE}</p></div></div></div>",
    "closing links": f"<article>{STORY}<div><ul>{LINKS}</ul></div></article>",
    "teasers": f"<main><article>{STORY}</article><div><h3>More</h3><p>{random_text(6, 30)}</p></div></main>",
    "two-column wrapper": f'<div class="content-sidebar-wrap"><article>{STORY}</article><div>{NOISE}</div></div>',
    "late title": f'<p>Welcome</p><div class="content-sidebar-wrap"><article>{LEAD_IMAGE}{STORY}</article></div>',
    "late title in a form": f"<p>Welcome</p><form><div><article>{LEAD_IMAGE}<!-- </article> -->{STORY}</article>",
    "unclosed teaser": f"<aside><article><p>{NOISE}</aside><article>{STORY}</article>",
    "only wrappers": f'<form><div class="content-sidebar-wrap">{STORY}<div class="sidebar"><p>{NOISE}</div>{ADVERT}',
    "wrapped without h1": f"<form><div><article>{STORY.replace('h1>', 'h2>')}</article></div></form>",
    "comments as articles": f'<article>{STORY}</article><section id="comments"><article><p>{NOISE}</article></section>',
}


@pytest.fixture(scope="module")
def weights(spark):
    pages_df = read_corpus_table(spark, data_dir("sf0.001"), "pages")
    return fit_token_weights(
        generate_example_pages(spark), select_weakly_labelled_pages(pages_df)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_finds_earliest_max_subarray(scores):
    spans = [
        slice(0, 0),
        *(slice(*bounds) for bounds in combinations(range(len(scores) + 1), 2)),
    ]
    assert find_max_subarray(scores) == max(
        spans, key=lambda span: (sum(scores[span]), -span.stop, span.start)
    )


def test_token_weights_are_positive_only_for_text(weights):
    assert all((weight > 0) == is_text for (is_text, _, _), weight in weights.items())
    assert weights[True, "unmarked", "p"] > weights[True, "unmarked", "link in list"]
    assert weights[False, "unmarked", "p"] > weights[False, "unmarked", "div"]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_each_layout(weights, layout):
    assert extract_page_text(LAYOUTS[layout], weights) == STORY_TEXT


def test_extraction_handles_html_entities_inline_tags_and_whitespace(weights):
    oversized_entities = f"&#{'0' * 5000}233;&#{'9' * 5000};"
    page = f"<article><p title='a>b'> fi<b>sh</b>\n &amp;\tchips &lt;b&gt; 1 < 2<br>&#233;{oversized_entities}"
    assert extract_page_text(page, weights) == "fish & chips <b> 1 < 2 éé�"


def test_extraction_accuracy_on_held_out_pages_without_semantic_markup(spark, weights):
    overlap_scores = []
    for page in generate_example_pages(spark, 100, seed=1).collect():
        content = page.html[page.start : page.end].replace("word", "main")
        unmarked_html = (
            page.html[: page.start] + content + page.html[page.end :]
        ).replace("article", "div")
        extracted_text = extract_page_text(unmarked_html.replace("h1>", "h2>"), weights)
        overlap_scores.append(
            extracted_text.count("main")
            / (content.count("main") + extracted_text.count("word"))
        )
    assert sum(overlap_scores) / len(overlap_scores) > 0.95


def test_extracts_article_text_from_sample_pages(spark):
    input_dir = data_dir("sf0.01")
    extracted_df = queries.page_texts(spark, input_dir).join(
        read_corpus_table(spark, input_dir, "pages"), "page_id"
    )
    for page, text, n_chars in collect_sorted_rows(
        extracted_df, "html", "text", "n_chars"
    ):
        article = re.sub(
            "<[^>]*>", " ", page.partition("<article>")[2].partition("</article>")[0]
        )
        assert (text, n_chars) == (" ".join(html.unescape(article).split()), len(text))


def test_extraction_handles_edge_cases(spark, weights):
    long_text = random_text(7, 50_000)
    rows = [(1, STORY), (1, STORY), (None, None), (2, ""), (3, "<nav>menu")]
    rows.append((4, f"{'<div></i>' * 30_000}<p>{long_text}"))
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id long, html string", rows)
    ).selectExpr("*", "1 AS text")
    extracted_df = extract_main_text(pages_df, weights)
    assert [
        text for _, text in collect_sorted_rows(extracted_df, "page_id", "text")
    ] == ["", STORY_TEXT, STORY_TEXT, "", "", long_text]
    assert preserves_other_columns(pages_df, extracted_df)
    untrained_weights = fit_token_weights(
        select_weakly_labelled_pages(pages_df.limit(0))
    )
    assert collect_sorted_rows(
        extract_main_text(pages_df.limit(0), untrained_weights)
    ) == [] and FIRST in extract_page_text(STORY, untrained_weights)
