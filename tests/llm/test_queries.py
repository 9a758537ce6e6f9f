"""Tests for the corpus queries, run against the sample tables."""

import html
import re
from hashlib import sha256

import pandas as pd
import pytest

from shoplens.llm import queries, queries_sql
from shoplens.llm.__main__ import main
from shoplens.sources.versions import get_current_path
from tests.support import assert_matches_sql, get_data_dir


def table(name):
    return pd.read_parquet(f"{get_data_dir('sf0.01')}/{name}.parquet")


def run(spark, query):
    return query(spark, get_data_dir("sf0.01")).toPandas()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.exact_duplicate_groups, queries_sql.EXACT_DUPLICATE_GROUPS),
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
    ],
    ids=["contamination", "exact duplicates", "urls"],
)
def test_query_matches_reference_sql(spark, query, statement):
    assert_matches_sql(
        query(spark, get_data_dir("sf0.01")), statement, get_data_dir("sf0.01")
    )


def test_identifies_language_of_held_out_documents(spark):
    predictions = run(spark, queries.language_predictions).merge(table("documents"))
    held_out = predictions[predictions.held_out]
    assert 0.25 < len(held_out) / len(predictions) < 0.4
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98


def test_high_quality_documents_score_closer_to_target(spark):
    scored = run(spark, queries.quality_likeness).merge(table("labels"))
    good_scores, bad_scores = (
        scored[scored.quality == quality].score.to_numpy() for quality in (1, 0)
    )
    assert (good_scores[:, None] < bad_scores).mean() > 0.9


def test_extracted_text_matches_article_element(spark):
    pages = run(spark, queries.page_texts).merge(table("pages"))
    assert len(pages) == len(table("pages"))
    for page in pages.itertuples():
        article = re.search("<article>(.*)</article>", page.html, re.S)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (page.text, page.n_chars) == (text, len(text))


def test_detects_all_injected_secrets(spark):
    findings = run(spark, queries.secret_findings).merge(table("documents"))
    assert findings.n_assign.sum() > 0
    assert (findings.n_assign == findings.text.str.count('(?i)token = "')).all()
    assert [sha256(spans.encode()).hexdigest() for spans in findings.spans] == list(
        findings.base_sha256
    )


def test_exact_duplicates_share_component_and_have_lines_removed(spark):
    documents = table("documents").sort_values("doc_id")
    groups = documents.merge(run(spark, queries.near_duplicate_groups))
    assert groups.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    assert groups.groupby("text").component_id.nunique().max() == 1

    lines = run(spark, queries.deduplicated_lines)
    duplicates = lines[lines.doc_id.isin(documents[documents.text.duplicated()].doc_id)]
    assert len(duplicates) and set(duplicates.text.str.strip()) == {""}


def test_source_mix_samples_half_of_tokens_and_favours_low_resource_languages(spark):
    mix = run(spark, queries.source_mix)
    assert (mix.n_tokens * mix.probability).sum() == pytest.approx(
        mix.n_tokens.sum() / 2, 1e-3
    )
    assert mix.groupby("lang").probability.mean().idxmin() == mix.lang.mode()[0]


def test_cli_publishes_result(spark, tmp_path):
    main(
        ["secret_findings", "--data", get_data_dir("sf0.01"), "--output", str(tmp_path)]
    )
    assert spark.read.parquet(get_current_path(spark, str(tmp_path))).count() == len(
        table("documents")
    )
