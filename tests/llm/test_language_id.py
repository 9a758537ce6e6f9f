import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplens.llm.arrays import iter_packed_ngrams
from shoplens.llm.language_id import (
    fit_language_models,
    identify_languages,
    filter_by_language,
)
from tests.llm.samples import corpus, edge_case_rows, prose
from tests.support import assert_rows, collect_sorted_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {"aa": "ka lo mi ne su ta ri po", "bb": "sch ün ge ta ö rk ne"}
TRAINING_ROWS = [
    (n, prose(n + 20, 80, SYLLABLES[lang]), lang)
    for n in range(5)
    for lang in SYLLABLES
]


def contexts_and_bytes(text, order):
    padded = b"\n" * order + text.encode()
    for end in range(order, len(padded)):
        yield [padded[end - depth : end] for depth in range(order, -1, -1)], padded[end]


def code_length(training_texts, text, order):
    """Return the code length in bits under byte-level PPM (escape method C, with exclusion)."""
    context_counts = defaultdict(Counter)
    for training_text in training_texts:
        for contexts, byte in contexts_and_bytes(training_text, order):
            for context in contexts:
                context_counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in contexts_and_bytes(text, order):
        excluded = set()
        for counts in filter(None, (context_counts[context] for context in contexts)):
            total = len(counts) + sum(
                n for symbol, n in counts.items() if symbol not in excluded
            )
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_implementation(spark, order):
    texts = ["ta", "k", "Zebra 😀", prose(7, 30), prose(8, 30, SYLLABLES["bb"])]
    expected = []
    for doc_id, text in enumerate(texts):
        bits_by_lang = {
            lang: code_length(
                [row[1] for row in TRAINING_ROWS if row[2] == lang], text, order
            )
            for lang in SYLLABLES
        }
        best_lang = min(bits_by_lang, key=bits_by_lang.get)
        score = 1 / sum(
            2 ** (bits_by_lang[best_lang] - bits) for bits in bits_by_lang.values()
        )
        expected.append(
            (doc_id, best_lang, score, bits_by_lang[best_lang] / len(text.encode()))
        )
    invalid_rows = [(1, None, "cc"), (2, "", "cc"), (3, "no label", None)]
    models = fit_language_models(
        corpus(
            spark, TRAINING_ROWS + TRAINING_ROWS[:1] + invalid_rows, LABELLED_SCHEMA
        ),
        order,
    )
    result = identify_languages(corpus(spark, enumerate(texts)), models)
    assert_rows(result.drop("text_hash"), expected)


def test_ngrams_are_independent_of_chunk_size():
    symbols = np.arange(1, 21, dtype=np.uint8)
    offsets = np.array([0, 0, 9, 10, 20, 20])
    unchunked, chunked = (
        np.hstack(list(iter_packed_ngrams(symbols, offsets, 3, 0, n))) for n in (99, 4)
    )
    assert (unchunked == chunked).all()


def test_filters_out_undetermined_and_unknown_languages(spark):
    models = fit_language_models(corpus(spark, TRAINING_ROWS, LABELLED_SCHEMA))
    documents = corpus(
        spark, [*edge_case_rows(), (1, "12 + 3 = 15"), (2, "这不是学过的语言")]
    )
    undetermined_df = identify_languages(documents, models).filter("lang_pred = 'und'")
    assert_rows(
        undetermined_df.select("doc_id", "score"),
        [(n, 0.0) for n in (1, 9000, 9001, 9002)],
    )
    expected_df = documents.filter("doc_id IS NULL OR doc_id BETWEEN 9003 AND 9005")
    assert_rows(filter_by_language(documents, models), collect_sorted_rows(expected_df))


def test_breaks_ties_alphabetically(spark):
    models = fit_language_models(
        corpus(spark, [(1, "same", "y"), (2, "same", "x")], LABELLED_SCHEMA)
    )
    result = identify_languages(corpus(spark, [(1, "some")]), models)
    assert collect_sorted_rows(result, "lang_pred", "score") == [("x", 0.5)]


def test_minimum_sample_size_covers_every_language(spark):
    models = fit_language_models(
        corpus(spark, TRAINING_ROWS, LABELLED_SCHEMA), sample_bytes_per_language=1
    )
    assert list(models.trees) == ["aa", "bb"]


def test_predicts_undetermined_without_training_data(spark):
    models = fit_language_models(corpus(spark, [], LABELLED_SCHEMA))
    documents = corpus(spark, [(1, "a"), (2, "1")])
    assert (
        collect_sorted_rows(identify_languages(documents, models), "lang_pred")
        == [("und",)] * 2
    )
    assert collect_sorted_rows(filter_by_language(documents, models), "doc_id") == [
        (1,)
    ]
