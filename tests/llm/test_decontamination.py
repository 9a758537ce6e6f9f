import random
import re
from contextlib import nullcontext

import pytest

from shoplens.llm.decontamination import benchmark_overlap, drop_contaminated
from tests.llm.samples import corpus, edge_case_rows, prose
from tests.support import force_large_table_paths, assert_rows, collect_sorted_rows

ITEM_SCHEMA = "item_id bigint, text string"
RESULT_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force(doc_id, text, items):
    doc_words = words(text)
    hits = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = words(item_text)
        n = min(13, len(item_words))
        ngrams = {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)}
        for start in range(len(doc_words) - n + 1) if n else ():
            if tuple(doc_words[start : start + n]) in ngrams:
                hits.update(range(start, start + n))
                matched_ids.add(item_id)
    item_ids = tuple(sorted(map(str, matched_ids - {None})))
    return (
        doc_id,
        len(doc_words),
        len(hits),
        item_ids,
        len(hits) > 0 and 20 * len(hits) >= len(doc_words),
    )


@pytest.mark.parametrize("is_huge", [False, True])
def test_overlap_matches_brute_force(spark, without_python, is_huge):
    long_item = prose(10, 40)
    items = [
        (2, long_item),
        (10, long_item),
        (10, long_item),
        (3, prose(11, 13)),
        (4, prose(12, 7)),
        (5, "Kalo, MINE!"),
        (6, "école"),
        (7, "go " * 20),
        (8, None),
        (9, "?!"),
        (None, prose(2, 20)),
        (11, prose(5, 20)),
    ]
    rng = random.Random(1)
    documents = edge_case_rows()
    for doc_id in range(40):
        item_words = (rng.choice(items)[1] or "").split()
        start = rng.choice([0, 0, 1, 5])
        excerpt = rng.choice([" ", ", ", "\n"]).join(
            item_words[start:][: rng.randint(11, 30)]
        )
        prefix, suffix = (
            prose(doc_id + offset, rng.choice([0, 3, 300])) for offset in (100, 200)
        )
        documents.append(
            (doc_id, f"{prefix} {rng.choice([excerpt, excerpt.upper()])} {suffix}")
        )

    with force_large_table_paths(spark, 50) if is_huge else nullcontext():
        result_df = benchmark_overlap(
            corpus(spark, documents), corpus(spark, items, ITEM_SCHEMA)
        )
        assert_rows(
            result_df.select(*RESULT_COLUMNS),
            [brute_force(*row, items) for row in documents],
        )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = prose(1, 13)
    docs_df = corpus(
        spark, [(n, f"{item} {prose(2, n - 13)}") for n in (260, 261)] + [(1, None)]
    )
    clean_df = drop_contaminated(docs_df, corpus(spark, [(1, item)], ITEM_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id") == [(1,), (261,)]


def test_spans_give_word_offsets_of_each_match(spark):
    docs_df = corpus(spark, [(1, "x a b c y a b c")])
    items_df = corpus(spark, [(1, "A b c")], ITEM_SCHEMA)
    assert collect_sorted_rows(benchmark_overlap(docs_df, items_df), "spans") == [
        (((1, 4), (5, 8)),)
    ]


def test_empty_benchmark_has_no_overlap(spark):
    result_df = benchmark_overlap(
        corpus(spark, [(1, "a b")]), corpus(spark, [], ITEM_SCHEMA)
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == [(1, 2, 0, (), False)]
