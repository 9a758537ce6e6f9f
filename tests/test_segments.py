"""Tests for high-value user segmentation and segment statistics."""

import pytest

from shoplens.operators.segments import (
    HighValueSegment,
    describe_segment,
    segment_by_group,
    compare_segment_membership,
)
from tests.support import (
    assert_rows,
    login,
    purchase,
    collect_sorted_rows,
    user,
    user_table,
)


def user_at_level(user_id, level, **overrides):
    """Build a user record with all five value measures set to ``level``."""
    measures = {
        "income": float(level),
        "login_history": login(level, level),
        "purchase_history": purchase("2024-01-01", range(level), avg_price=level),
    }
    return user(user_id, **measures | overrides)


def test_excludes_users_with_measure_missing_or_equal_to_mean(spark):
    rows = [
        user_at_level(0, 0),
        user_at_level(1, 0),
        user_at_level(2, 2),
        user_at_level(3, 4),
        user_at_level(4, 4, login_history="{}"),
    ]
    rows += [user_at_level(5, 2, income=float("nan"), login_history=login(4, 4))]
    segment = HighValueSegment(user_table(spark, rows))
    assert collect_sorted_rows(segment.members, "row_order") == [(3,)]
    assert_rows(segment.summary(), [(2.0, 2.0, 2.0, 2.0, 2.0, 1, 6, 100 / 6)])


def test_segment_is_empty_when_all_values_are_equal(spark):
    users_df = user_table(spark, [user(n, income=0.1) for n in range(10)]).coalesce(1)
    segment = HighValueSegment(users_df.drop("login_history", "purchase_history"))
    assert segment.members.isEmpty()
    assert describe_segment(segment.members).isEmpty()


def test_history_column_is_optional_but_income_is_required(spark):
    users_df = user_table(
        spark, [user_at_level(0, 1), user_at_level(1, 3, login_history=None)]
    )
    assert_rows(
        HighValueSegment(users_df.drop("login_history")).summary(),
        [(2.0, 0.0, 0.0, 2.0, 2.0, 1, 2, 50.0)],
    )
    with pytest.raises(ValueError, match="income"):
        HighValueSegment(users_df.drop("income"))


def test_all_null_measure_has_zero_count_and_null_statistics(spark):
    members_df = HighValueSegment(
        user_table(spark, [user_at_level(0, 1), user_at_level(1, 3, age=None)])
    ).members
    stats_by_measure = {
        row.measure: tuple(row[1:]) for row in describe_segment(members_df).collect()
    }
    assert stats_by_measure["age"] == (0, *[None] * 7)
    assert stats_by_measure["income"] == (1, 3.0, None, 3.0, 3.0, 3.0, 3.0, 3.0)


def test_segment_by_group_uses_both_group_and_global_means(spark):
    rows = [
        user_at_level(0, 1, country=None),
        user_at_level(1, 3, country=None),
        user_at_level(2, 7),
        user_at_level(3, 9),
    ]
    segment_sizes_df = segment_by_group(user_table(spark, rows), "country")
    assert_rows(
        segment_sizes_df.select("country", "mean_income", "n_local", "n_global"),
        [(None, 2.0, 1, 0), ("Atlantis", 8.0, 1, 2)],
    )


def test_reports_segment_membership_changes_after_cleaning(spark):
    raw_df = user_table(
        spark, [user_at_level(0, 1), user_at_level(1, 3), user_at_level(2, 20)]
    )
    assert_rows(
        compare_segment_membership(raw_df, raw_df.filter("row_order < 2")),
        [(1, 1, False, True, True), (2, 2, True, False, False)],
    )
    assert_rows(
        compare_segment_membership(raw_df, raw_df.drop("income")),
        [(2, 2, True, False, True)],
    )
