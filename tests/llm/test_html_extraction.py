import pytest
from hypothesis import given
from hypothesis import strategies as st

from shoplens.llm.html_extraction import (
    max_sum_subarray,
    extract_main_text,
    fit_weights,
    label_by_markup,
)
from shoplens.sources.tables import read_table
from tests.llm.samples import corpus, prose
from tests.support import get_data_dir, collect_sorted_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
LABELLED_SCHEMA = "html string, content_start bigint, content_end bigint"

ONE = prose(1, 60)
TWO = prose(2, 45)
OTHER = prose(3, 12)
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
BODY = f"<h1>The title</h1><p>{ONE}<p>{TWO}</p><p>End.</p>"
COMMENTS_HTML = f'<div class="k"><b>Reader</b><p>{OTHER} {OTHER} {OTHER}</p></div>' * 6
EXPECTED_TEXT = f"The title {ONE} {TWO} End."

LAYOUTS = [
    f"<header>Site<nav>{MENU}</nav></header><article>{BODY}</article><footer>{OTHER}</footer>",
    f"<main><div>{MENU}</div><article>{BODY}</article><div><p>{OTHER}</p></div></main>",
    f'<div class="cookie-notice"><p>{OTHER}</div><div id="mainContent">{BODY}</div><p>{OTHER}',
    f'<div class="a1">{MENU}</div><div class="b2">{BODY}</div><div class="c3">{OTHER}</div>',
    f'<main><div class="i">{BODY}</div><div class="j"><h3>Said</h3>{COMMENTS_HTML}</div></main>',
    f"<section><h1>The title</h1><p>{ONE}</section><section><p>{TWO}<p>End.</section>{COMMENTS_HTML}",
    f"<article>{MENU}{BODY}{MENU}</article>",
    f"<table><tr><td>{MENU}<td>{BODY}<td><a href=x>{OTHER}</a></table>",
    f'<body class="has-sidebar"><form><article>{BODY}</article><aside><p>{ONE}</aside></form>',
    f'<article>{BODY}<section id="comments"><article><p>{ONE} {TWO}</article></section></article>',
    f'<div class="sidebar-right"><article>{BODY}</article><div><p>{OTHER}</div></div>',
    f"<aside><article><p>{ONE}</article></aside><div>{BODY}</div><form>{OTHER}<input></form>",
    f"""<article><header><h1>The title</h1><span>By someone</span></header><p>{ONE}
        <div class="ad"><a href="#">{OTHER}</a></div><script>write("</article>")</script>
        <p hidden>{OTHER}<p>{TWO}<!-- <p>old --></p><style>p{{}}</style><p>End.""",
]


@pytest.fixture(scope="module")
def weights(spark):
    return fit_weights(
        label_by_markup(read_table(spark, get_data_dir("sf0.01"), "pages"))
    )


def extract_texts(spark, weights, pages):
    pages_df = corpus(
        spark, [(n, None, page) for n, page in enumerate(pages)], PAGE_SCHEMA
    )
    return [
        row.text
        for row in extract_main_text(pages_df, weights).orderBy("page_id").collect()
    ]


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_sum_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[max_sum_subarray(scores)]) == max(sums)


def test_words_score_positive_and_tags_negative(weights):
    for (_, kind), weight in weights.items():
        assert weight < 0 if kind.startswith("<") else weight > 0


def test_extracts_main_text_from_unseen_layouts(spark, weights):
    assert extract_texts(spark, weights, LAYOUTS) == [EXPECTED_TEXT] * len(LAYOUTS)
    priors = fit_weights(label_by_markup(corpus(spark, [], PAGE_SCHEMA)))
    assert extract_texts(spark, priors, LAYOUTS) == [EXPECTED_TEXT] * len(LAYOUTS)


def test_training_labels_determine_content_boundary(spark, weights):
    page = f"<article><p>{ONE}</p></article><div><p>{OTHER}</p></div>"
    labels = [(page, 0, len(page))] * 50 + [(None, 0, 1), (page, None, None)]
    refitted_weights = fit_weights(corpus(spark, labels, LABELLED_SCHEMA))
    assert extract_texts(spark, weights, [page]) == [ONE]
    assert extract_texts(spark, refitted_weights, [page]) == [f"{ONE} {OTHER}"]


def test_handles_entities_whitespace_and_malformed_html(spark, weights):
    long_text = prose(4, 100_000)
    cases = {
        "<p>a&amp;lt;b &#233;&#x1F600;\n\t un<b>bro</b>ken<br>next</p>": "a&lt;b é😀 unbroken next",
        '<P TITLE="a>b">1 < 2 and <a href=x>a link</a>.</P></div></b>': "1 < 2 and a link.",
        "<p>cut off <a hre": "cut off",
        f"<p>huge &#{'9' * 5000};": "huge �",
        "<div>" * 20_000 + "deep": "deep",
        f"<article><p>{long_text}": long_text,
        f"<p>{ONE}<ul><li>a<li>b<li>c</ul><p>{TWO}": f"{ONE} a b c {TWO}",
        "bare text": "bare text",
        f"<title>Only</title><nav>{MENU}</nav><script>never closed": "",
        "": "",
        None: "",
    }
    assert extract_texts(spark, weights, cases) == list(cases.values())


def test_handles_duplicate_rows_and_empty_input(spark, weights):
    pages_df = corpus(spark, [(None, "u", "<p>text")] * 2, PAGE_SCHEMA)
    assert (
        collect_sorted_rows(extract_main_text(pages_df, weights))
        == [(None, "u", "text")] * 2
    )
    assert extract_main_text(corpus(spark, [], PAGE_SCHEMA), weights).isEmpty()
