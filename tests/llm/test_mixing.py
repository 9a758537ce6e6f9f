import random

import pytest

from shoplens.llm.mixing import CorpusMixture, TemperatureSampling
from tests.llm.samples import corpus, edge_case_rows
from tests.support import force_large_table_paths, assert_rows, collect_sorted_rows

SCHEMA = "doc_id bigint, text string, source string, lang string, topic string"


@pytest.fixture(scope="module")
def skewed(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(6000):
        source = rng.choices(["web", "books", "news"], [6, 2, 2])[0]
        lang = rng.choices(["en", "de"], [4, 1] if source == "web" else [1, 1])[0]
        rows.append(
            (doc_id, "word " * rng.randint(1, 20), source, lang, rng.choice("aab"))
        )
    return corpus(spark, rows, SCHEMA)


def shares(mix, margin_col, weight_col):
    tokens = (mix.n_tokens * mix[weight_col]).groupby(mix[margin_col]).sum()
    return (tokens / tokens.sum()).to_dict()


def test_meets_all_marginal_targets(skewed):
    targets = {
        "source": {"web": 0.4, "books": 0.35, "news": 0.25},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {"a": 0.6, "b": 0.4},
    }
    mix = (
        CorpusMixture(skewed, targets, token_share=0.4, topic_cues=None)
        .decisions()
        .toPandas()
    )
    assert (mix.n_tokens * mix.probability).sum() == pytest.approx(
        0.4 * mix.n_tokens.sum(), 1e-4
    )
    for margin_col, target in targets.items():
        assert shares(mix, margin_col, "probability") == pytest.approx(target, abs=1e-4)
        assert shares(mix, margin_col, "selected") == pytest.approx(target, abs=0.03)


def test_fully_samples_scarce_values_and_excludes_unlisted_values(skewed):
    targets = {"source": {"books": 8, "web": 1, "news": 1}, "lang": {"en": 1}}
    mix = CorpusMixture(skewed, targets, token_share=0.2).decisions().toPandas()
    assert set(mix[mix.lang == "de"].probability) == {0}
    assert set(mix[(mix.lang == "en") & (mix.source == "books")].probability) == {1}
    source_shares = shares(mix, "source", "probability")
    assert source_shares["web"] == pytest.approx(source_shares["news"])


def test_join_based_raking_selects_same_sample(spark, skewed):
    options = {
        "targets": {"source": TemperatureSampling(0), "lang": TemperatureSampling(0.5)},
        "max_sweeps": 2,
    }
    expected = collect_sorted_rows(CorpusMixture(skewed, **options).decisions())
    with force_large_table_paths(spark, 1000):
        assert_rows(
            CorpusMixture(skewed.repartition(5), **options).decisions(), expected
        )


def test_topics_token_counts_and_sampling_with_edge_case_rows(spark):
    rows = [(*row, None, None) for row in edge_case_rows()]
    rows += [(1, "All Rights Reserved.", "web", "en"), (2, "x = 1", "web", None)]
    documents = corpus(
        spark, rows, "doc_id bigint, text string, source string, lang string"
    )
    mixture = CorpusMixture(documents)
    decisions = mixture.decisions().collect()
    assert sorted(row.n_tokens for row in decisions) == sorted(
        len((row[1] or "").encode().split()) for row in rows
    )
    assert {row.doc_id: row.topic for row in decisions if row.topic != "general"} == {
        1: "legal",
        2: "software",
    }
    assert all((row.probability > 0) == (row.n_tokens > 0) for row in decisions)
    assert_rows(
        mixture.sample().select("doc_id"),
        [(row.doc_id,) for row in decisions if row.selected],
    )

    full_sample_df = CorpusMixture(
        documents, {"source": TemperatureSampling(1)}, token_share=1
    ).sample()
    assert_rows(
        full_sample_df, collect_sorted_rows(documents.where(r"text RLIKE '\\S'"))
    )
