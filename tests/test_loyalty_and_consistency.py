"""Tests for loyalty metrics and consistency checks, using synthetic rows and hand-computed results."""

from datetime import datetime

from shoplens.operators.combining import create_literal_table
from shoplens.operators.consistency import (
    find_conflicting_profiles,
    find_inconsistent_purchases,
)
from shoplens.operators.loyalty import (
    cohort_retention,
    repurchase_intervals,
    rfm_segments,
)
from shoplens.operators.purchases import purchase_facts
from tests import small_shop
from tests.support import assert_rows, purchase, user, user_table


def test_cohort_retention_and_repurchase_intervals(spark):
    facts_df = purchase_facts(small_shop.users(spark), small_shop.catalog(spark))
    assert_rows(
        cohort_retention(facts_df),
        [("2024-1", 0, 1, 1.0), ("2024-1", 1, 1, 1.0), ("2024-10", 0, 1, 1.0)],
    )
    assert_rows(
        repurchase_intervals(facts_df).select("category", "count", "p50"),
        [("E", 1, 30.0), ("C", 1, 31.0)],
    )


def test_rfm_assigns_ties_to_lower_quintile(spark):
    days_by_user = {1: [1], 2: [9], 3: [8], 4: [1, 2], 5: [5, 6, 7], None: [30]}
    rows = [
        (user_id, datetime(2024, 1, day), 0.1)
        for user_id in days_by_user
        for day in days_by_user[user_id]
    ]
    facts_df = create_literal_table(
        spark, rows, "user_id bigint, ts timestamp_ntz, price double"
    )
    assert_rows(
        rfm_segments(facts_df).select(
            "user_id", "recency", "frequency", "spending", "segment"
        ),
        [
            (1, 1, 1, 1, "lapsed"),
            (2, 5, 1, 1, "occasional"),
            (3, 4, 1, 1, "occasional"),
            (4, 2, 4, 4, "slipping"),
            (5, 3, 5, 5, "best"),
        ],
    )
    assert rfm_segments(facts_df.limit(0)).isEmpty()


def test_only_distinct_non_null_values_conflict(spark):
    genders = ["男", "女", None, "女", "男"]
    rows = [user(1, row_order=n, gender=gender) for n, gender in enumerate(genders)]
    rows += [
        user(7, id=None),
        user(8, id=None),
        user(9),
        user(9, row_order=10, email=None),
    ]
    assert_rows(
        find_conflicting_profiles(user_table(spark, rows)),
        [(1, "gender", 2, "女", 0.5)],
    )


def test_validates_purchase_against_items_and_registration_date(spark):
    histories = [
        purchase("2020-01-01", [1, 2], categories="C", avg_price=3110),
        purchase("2019-12-31", [1, 2], categories="F", avg_price=3200),
        purchase("2024-01-01", [1, "unlisted"], categories="F", avg_price=1),
    ]
    users_df = user_table(
        spark,
        [user(n, purchase_history=history) for n, history in enumerate(histories)],
    )
    assert_rows(
        find_inconsistent_purchases(users_df, small_shop.catalog(spark), 0.01),
        [
            (1, 1, "category_not_bought"),
            (1, 1, "price_differs"),
            (1, 1, "before_registration"),
        ],
    )
