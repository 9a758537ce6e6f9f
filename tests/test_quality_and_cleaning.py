"""Tests for profiling, deduplication and cleaning on small tables with synthetic data quality issues."""

from datetime import datetime

from shoplens.operators.cleaning import (
    Cleaning,
    drop_sparse_columns,
    prune_for_cleaning,
)
from shoplens.operators.combining import create_literal_table, union_labelled
from shoplens.operators.duplicates import deduplicate, duplicate_rows, duplicate_stats
from shoplens.operators.quality import (
    missing_values,
    quality_by_file,
    compare_quality_profiles,
    quality_profile,
)
from tests.support import assert_rows, collect_sorted_rows, user, user_table

NAN = float("nan")
NULL_IDENTITY = {"user_name": None, "fullname": None, "email": None}


def collect_check_counts(profile_df):
    return {
        (check, subject): count for check, subject, count, *_ in profile_df.collect()
    }


def test_profile_counts_each_issue_type(spark):
    rows = [
        user(0, age=-1, email="@", income=NAN),
        user(1, age=0, email="ab", income=None, login_history="{"),
        user(2, age=120, email="a＠b", gender="", purchase_history=None),
        user(3, age=121, gender=None, **NULL_IDENTITY),
        user(4, age=None, login_history="3", **NULL_IDENTITY),
    ]
    assert collect_check_counts(quality_profile(user_table(spark, rows))) == {
        ("rows", "table"): 5,
        ("columns", "table"): 15,
        **{("missing", name): 2 for name in ("income", *NULL_IDENTITY)},
        **{("missing", name): 1 for name in ("age", "gender", "purchase_history")},
        ("duplicates", "table"): 1,
        ("outliers", "age"): 0,
        ("outliers", "income"): 0,
        ("invalid_age", "age"): 2,
        ("gender_value", "女"): 3,
        ("gender_value", ""): 1,
        ("invalid_email", "email"): 4,
        ("invalid_json", "login_history"): 1,
        ("invalid_json", "purchase_history"): 0,
    }


def test_profile_skips_checks_on_absent_columns(spark):
    df = create_literal_table(spark, [(0, None)], "row_order bigint, `a.b c` string")
    assert collect_check_counts(quality_profile(df)) == {
        ("rows", "table"): 1,
        ("columns", "table"): 1,
        ("missing", "a.b c"): 1,
    }


def test_missing_values_are_sorted_by_count_descending(spark):
    rows = [user(0, age=None, income=NAN), user(1, income=None, address="")]
    missing_counts = (
        missing_values(user_table(spark, rows))
        .select("subject", "count", "pct")
        .collect()
    )
    assert missing_counts == [("income", 2, 100.0), ("age", 1, 50.0)]


def test_deduplicate_keeps_first_rows_and_remainder_are_reported_as_duplicates(spark):
    identity = {"user_name": "ab", "fullname": "c", "email": None}
    rows = [
        user(9, **NULL_IDENTITY),
        user(2, id=None, **NULL_IDENTITY),
        user(3, **NULL_IDENTITY | {"email": ""}),
        user(4, **identity),
        user(5, **identity | {"user_name": "a", "fullname": "bc"}),
        user(6, **identity),
    ]
    users_df = user_table(spark, rows)
    deduplicated_df = deduplicate(users_df)
    assert_rows(deduplicated_df, [tuple(row.values()) for row in rows[1:5]])
    assert collect_sorted_rows(deduplicate(deduplicated_df)) == collect_sorted_rows(
        deduplicated_df
    )
    assert_rows(
        duplicate_rows(users_df).select("row_order", "kept_row_order", "kept_id"),
        [(9, 2, None), (6, 4, 4)],
    )
    assert_rows(duplicate_stats(users_df), [(2, 100 / 3)])


def test_drops_columns_only_above_ten_percent_missing(spark):
    rows = [
        user(0, age=None, income=NAN),
        user(1, income=None),
        *map(user, range(2, 10)),
    ]
    retained_columns = drop_sparse_columns(user_table(spark, rows)).columns
    assert set(rows[0]) - set(retained_columns) == {"income"}


def users_with_quality_issues(spark):
    invalid_rows = [
        user(
            40,
            user_name="user0",
            fullname="Person 0",
            email="user0@shop.example",
            income=None,
        ),
        user(41, income=NAN, login_history=None),
        user(42, login_history=None, purchase_history=None),
        user(43, purchase_history=None, age=999),
        user(44, income=1e9, age=999, last_login="soon"),
        user(45, age=999, purchase_history="{", registration_date=None),
    ]
    valid_rows = [user(n, address=None if n < 5 else "somewhere") for n in range(40)]
    return user_table(spark, valid_rows + invalid_rows)


def test_cleaning_audits_all_row_value_and_column_changes(spark):
    cleaning = Cleaning(users_with_quality_issues(spark))
    cleaned_rows = {row.row_order: row for row in cleaning.cleaned.collect()}
    assert set(cleaned_rows) == {*range(40), 45}
    assert (cleaned_rows[45].age, cleaned_rows[45].purchase_history) == (None, "{")
    assert "address" not in cleaning.cleaned.columns
    assert dict(cleaning.rejects().select("row_order", "reason").collect()) == {
        40: "duplicate",
        41: "missing_income",
        42: "missing_login_history",
        43: "missing_purchase_history",
        44: "income_outlier",
    }
    assert collect_check_counts(cleaning.audit()) == {
        ("rows_before", "table"): 46,
        ("columns_before", "table"): 15,
        ("duplicates", "table"): 1,
        ("sparse_column", "address"): 5,
        **{
            ("incomplete", name): 1
            for name in ("income", "login_history", "purchase_history")
        },
        ("null_dates", "last_login"): 1,
        ("null_dates", "registration_date"): 1,
        ("outliers", "age"): 2,
        ("outliers", "income"): 1,
        ("rows_after", "table"): 41,
        ("columns_after", "table"): 14,
        ("deleted", "table"): 1,
    }


def test_column_pruning_does_not_change_cleaning_results(spark):
    full_df = users_with_quality_issues(spark)
    pruned_df = prune_for_cleaning(full_df, ["age"])
    assert "address" not in pruned_df.columns
    assert collect_sorted_rows(
        Cleaning(pruned_df).cleaned, "row_order", "age"
    ) == collect_sorted_rows(Cleaning(full_df).cleaned, "row_order", "age")


def test_cleaning_steps_skip_required_columns_dropped_as_sparse(spark):
    rows = [user(n, income=None if n < 3 else 10.0**n, age=None) for n in range(10)]
    cleaning = Cleaning(user_table(spark, rows))
    assert cleaning.cleaned.count() == 10
    assert cleaning.rejects().isEmpty()
    steps = {
        step
        for step, subject in collect_check_counts(cleaning.audit())
        if subject in ("age", "income")
    }
    assert steps == {"sparse_column"}
    full_schema_df = cleaning.in_full_layout(cleaning.cleaned)
    assert full_schema_df.columns == list(rows[0])
    assert set(collect_sorted_rows(full_schema_df, "age", "income")) == {(None, None)}


def test_profile_comparison_reports_resolved_remaining_and_new_issues(spark):
    raw_df = users_with_quality_issues(spark)
    profiles_by_stage = {
        "raw": quality_profile(raw_df),
        "cleaned": quality_profile(Cleaning(raw_df).cleaned),
    }
    findings = compare_quality_profiles(
        union_labelled("stage", profiles_by_stage)
    ).collect()
    status_by_check = {(row.check_name, row.subject): row.status for row in findings}
    assert (
        status_by_check["duplicates", "table"]
        == status_by_check["missing", "address"]
        == "gone"
    )
    assert status_by_check["missing", "age"] == "new"
    assert status_by_check["invalid_json", "purchase_history"] == "remains"
    assert status_by_check["rows", "table"] == "info"
    assert ("invalid_email", "email") not in status_by_check


def test_file_with_only_duplicates_is_reported_with_zero_issue_rate(spark):
    rows = [
        user(0, age=-3, email=None),
        user(1),
        user(1, row_order=2, source_file="copy"),
    ]
    assert_rows(
        quality_by_file(user_table(spark, rows)),
        [
            ("users.parquet", 2, 0, 0, 1, 1, 0, 0, 50.0),
            ("copy", 1, 1, 0, 0, 0, 0, 0, 0.0),
        ],
    )


def test_profile_logs_column_names_and_types(spark, caplog):
    with caplog.at_level("INFO", "shoplens"):
        quality_profile(
            user_table(spark, [user(0)]).select("row_order", "age", "is_active")
        )
    assert "Profiling the columns age int, is_active boolean" in caplog.messages


def test_cleaning_parses_custom_date_formats(spark):
    users_df = user_table(spark, [user(0, last_login="2024/03/05")])
    cleaned_df = Cleaning(users_df, date_formats=["yyyy/MM/dd"]).cleaned
    assert cleaned_df.first().last_login == datetime(2024, 3, 5)
