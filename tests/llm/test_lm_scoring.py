import math
from collections import Counter, defaultdict

import pytest

from shoplens.execution import BROADCAST_BYTES_SETTING
from shoplens.llm.lm_scoring import cross_entropy_difference
from shoplens.llm.vocabulary import (
    MULTILINGUAL_VOCABULARY,
    broadcast_vocabulary,
    build_tokenizer,
)
from shoplens.session import settings
from tests.llm.samples import corpus, edge_case_rows, prose
from tests.support import assert_rows


@pytest.fixture(scope="module")
def encoding(spark):
    return build_tokenizer(
        broadcast_vocabulary(spark, None, MULTILINGUAL_VOCABULARY).value
    )


def witten_bell(encoding, training_rows, order):
    """Fit a Witten-Bell n-gram model and return a function that scores text in bits per token."""

    def iter_contexts_and_tokens(text):
        padded = [None] * (order - 1) + encoding.encode_ordinary(text or "")
        for end in range(order - 1, len(padded)):
            yield [tuple(padded[end - depth : end]) for depth in range(order)], padded[
                end
            ]

    context_counts = defaultdict(Counter)
    totals = Counter()
    for _, training_text in training_rows:
        for contexts, token in iter_contexts_and_tokens(training_text):
            totals.update(contexts)
            for context in contexts:
                context_counts[context][token] += 1

    def compute_loss(text):
        bits = []
        for contexts, token in iter_contexts_and_tokens(text):
            p = 1 / encoding.n_vocab
            for context in filter(totals.get, contexts):
                counts = context_counts[context]
                p = (counts[token] + len(counts) * p) / (totals[context] + len(counts))
            bits.append(-math.log2(p))
        return sum(bits) / len(bits) if bits else None

    return compute_loss


# `room` is the broadcast size limit in bytes. With a small limit, only the most frequent n-grams
# are broadcast; with a limit of 0, all n-grams are joined.
@pytest.mark.parametrize(("order", "room"), [(1, 0), (2, 2**25), (2, 4000), (4, 2**25)])
def test_losses_match_brute_force(spark, encoding, order, room):
    rows = [*edge_case_rows(), *((n, prose(n, 40, "sch ün ge ta")) for n in range(6))]
    target_rows = [(1, prose(30, 300, "sch ün ge rk")), (2, None)]
    target_loss, background_loss = (
        witten_bell(encoding, texts, order) for texts in (target_rows, rows)
    )
    expected = []
    for doc_id, text in set(rows):
        losses = target_loss(text), background_loss(text)
        score = losses[0] - losses[1] if text else None
        expected.append(
            (doc_id, len(encoding.encode_ordinary(text or "")), *losses, score)
        )
    with settings(spark, {BROADCAST_BYTES_SETTING: room}):
        result = cross_entropy_difference(
            corpus(spark, rows), corpus(spark, target_rows), order
        )
        assert_rows(result.drop("text_hash"), expected)


@pytest.mark.parametrize("unit", ["kalomi", "1234567", "=-", " \n", "語"])
def test_tokenizer_round_trips_long_repetitive_text(encoding, unit):
    text = unit * (1_000_000 // len(unit))
    assert encoding.decode(encoding.encode_ordinary(text)) == text


def test_handles_empty_input(spark, encoding):
    empty_df = corpus(spark, [])
    single_doc_df = corpus(spark, [(1, "some text")])
    assert cross_entropy_difference(empty_df, single_doc_df).isEmpty()
    uniform_loss = math.log2(encoding.n_vocab)
    assert cross_entropy_difference(
        single_doc_df, empty_df
    ).first().target_loss == pytest.approx(uniform_loss)
