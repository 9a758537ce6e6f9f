"""Tests for model accuracy on holdout data, data leakage, and degenerate inputs."""

from collections import Counter
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoplens.domain import VALUE_MEASURES
from shoplens.execution import store
from shoplens.models.classifier import Classifier
from shoplens.models.clusters import cluster_users_by_value
from shoplens.models.demand import forecast_demand
from shoplens.models.lookalikes import high_value_lookalikes
from shoplens.models.next_category import predict_next_categories
from shoplens.models.refund_risk import score_refund_risk
from shoplens.operators.combining import create_literal_table
from shoplens.operators.histories import extract_value_measures
from shoplens.operators.purchases import purchase_facts
from shoplens.plans import inputs, predictions
from tests import small_shop
from tests.support import (
    assert_rows,
    get_data_dir,
    collect_sorted_rows,
    user,
    user_table,
)


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def facts(spark, folder):
    return store(inputs.facts(spark, folder)).df


def area_under_roc(label_score_pairs):
    labels, scores = map(np.array, zip(*label_score_pairs))
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_clusters_are_compact_and_deterministic(spark, folder):
    clustered_df = predictions.user_value_clusters(spark, folder)
    rows = clustered_df.join(
        extract_value_measures(inputs.users(spark, folder)), "row_order"
    ).collect()
    points = np.array([[row[name] for name in VALUE_MEASURES] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0, ddof=1)
    cluster_ids = np.array([row.cluster for row in rows])
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), cluster_ids]

    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.75 * (points**2).sum()
    rerun_df = predictions.user_value_clusters(spark, folder)
    assert collect_sorted_rows(rerun_df, "row_order", "cluster") == collect_sorted_rows(
        clustered_df, "row_order", "cluster"
    )


def test_clustering_groups_identical_rows_and_skips_incomplete_rows(spark):
    rows = [user(n, income=0.1) for n in range(3)] + [user(3, login_history="{}")]
    users_df = user_table(spark, rows)
    assert_rows(cluster_users_by_value(users_df), [(n, n, 0, 0.0) for n in range(3)])
    assert cluster_users_by_value(users_df.drop("login_history")).isEmpty()


def test_clusters_have_null_id_when_cleaning_drops_id_column(spark, tmp_path):
    rows = [user(n, id=n or None, income=0.1) for n in range(6)]
    user_table(spark, rows).write.parquet(f"{tmp_path}/user_records.parquet")
    clustered_df = predictions.user_value_clusters(spark, str(tmp_path))
    assert collect_sorted_rows(clustered_df, "row_order", "id") == [
        (n, None) for n in range(6)
    ]


def test_refund_risk_ranks_holdout_purchases_without_label_leakage(
    spark, folder, facts
):
    scored_rows = predictions.refund_risk_model(spark, folder).collect()
    assert area_under_roc((row.refunded, row.risk) for row in scored_rows) >= 0.70

    holdout_start = predictions.REFUND_HOLDOUT_START
    masked_status = F.when(
        F.to_date("ts") < holdout_start, F.col("payment_status")
    ).otherwise("已退款")
    masked_df = facts.withColumn("payment_status", masked_status)
    rescored_df = score_refund_risk(
        masked_df.join(inputs.users(spark, folder), "row_order"), holdout_start
    )
    expected_risks = {row.row_order: row.risk for row in scored_rows}
    assert dict(collect_sorted_rows(rescored_df, "row_order", "risk")) == pytest.approx(
        expected_risks, abs=1e-6
    )


def test_refund_risk_is_zero_without_training_data(spark):
    facts = purchase_facts(
        small_shop.users(spark), small_shop.catalog(spark), carry=["age"]
    )
    assert (
        collect_sorted_rows(score_refund_risk(facts, date(2020, 1, 1)), "risk")
        == [(0.0,)] * 5
    )


def test_classifier_uses_every_token_in_large_vocabulary(spark):
    training_df = spark.range(1500 * 200).selectExpr(
        "id % 2 = 0 AS label", "array('token ' || id % 1500) AS tokens"
    )
    scored_df = training_df.distinct().withColumn(
        "chance", Classifier(training_df, numbers=[]).chance()
    )
    assert all(abs(row.chance - row.label) < 0.1 for row in scored_df.collect())


def test_lookalike_scores_use_only_profile_features(spark, folder):
    feed_df = inputs.load_deduplicated_feed(spark, folder).drop("exported_at")
    no_logins_df = feed_df.withColumns(
        {"row_order": -F.col("row_order"), "login_history": F.lit("{}")}
    )
    null_profile = dict.fromkeys(["age", "gender", "is_active", "registration_date"])
    null_profile_df = user_table(spark, [user(0, income=float("inf"), **null_profile)])
    candidates_df = feed_df.union(no_logins_df).union(null_profile_df)
    scored_rows = high_value_lookalikes(
        inputs.users(spark, folder), candidates_df
    ).collect()

    feed_rows = [row for row in scored_rows if row.row_order > 0]
    assert area_under_roc((row.high_value, row.score) for row in feed_rows) >= 0.75
    scores = {row.row_order: row.score for row in scored_rows}
    assert all(
        0 <= score == scores[-row_order] <= 1 for row_order, score in scores.items()
    )


def test_next_category_model_beats_popularity_baseline(spark, folder, facts):
    predicted_rows = predictions.next_category_model(spark, folder).collect()
    training_pairs = set(
        collect_sorted_rows(facts.where("user_id IS NOT NULL"), "user_id", "category")
    )
    holdout_pairs = set(
        collect_sorted_rows(
            inputs.facts(spark, folder, "user_feed"), "user_id", "category"
        )
    )
    buyer_ids = {user_id for user_id, _ in training_pairs}
    top_categories = dict(
        Counter(category for _, category in training_pairs).most_common(3)
    )

    assert Counter(row.rank for row in predicted_rows) == dict.fromkeys(
        [1, 2, 3], len(buyer_ids)
    )
    assert len({(row.user_id, row.category) for row in predicted_rows}) == len(
        predicted_rows
    )
    assert all(
        row.hit == ((row.user_id, row.category) in holdout_pairs)
        for row in predicted_rows
    )
    baseline_hits = sum(
        user_id in buyer_ids and category in top_categories
        for user_id, category in holdout_pairs
    )
    assert sum(row.hit for row in predicted_rows) >= 1.05 * baseline_hits


def test_prediction_count_is_capped_by_category_count(spark):
    rows = [(1, datetime(2024, 1, 1), "b"), (None, datetime(2024, 1, 1), "a")]
    facts_df = create_literal_table(
        spark, rows, "user_id bigint, ts timestamp_ntz, category string"
    )
    assert_rows(predict_next_categories(facts_df), [(1, 1, "b"), (1, 2, "a")])


def test_forecast_beats_mean_baseline_without_data_leakage(facts):
    forecast_start = predictions.FORECAST_START
    history_df = facts.where(F.to_date("ts") < forecast_start)
    history_rows = history_df.select("category", "ts").collect()
    n_months = len({(row.ts.year, row.ts.month) for row in history_rows})
    sales_by_category = Counter(row.category for row in history_rows)

    forecast_df = forecast_demand(facts, forecast_start)
    rows = forecast_df.collect()
    assert {row.month for row in rows} == {"2024-10", "2024-11", "2024-12"}
    assert len(rows) == 3 * len(sales_by_category)
    baseline_error = sum(
        abs(row.actual - sales_by_category[row.category] / n_months) for row in rows
    )
    assert sum(abs(row.actual - row.forecast) for row in rows) <= 0.8 * baseline_error
    assert collect_sorted_rows(
        forecast_demand(history_df, forecast_start).drop("actual")
    ) == collect_sorted_rows(forecast_df.drop("actual"))


def test_forecast_falls_back_to_mean_for_short_history(spark):
    rows = [(datetime(2024, month, 1), "a") for month in (1, 2, 2, 2)]
    rows.append((datetime(2024, 3, 1), "b"))
    facts_df = create_literal_table(spark, rows, "ts timestamp_ntz, category string")
    assert_rows(
        forecast_demand(facts_df, date(2024, 3, 1), n_months=1),
        [("a", "2024-3", 0, 2.0)],
    )
