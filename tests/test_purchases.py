"""Tests for purchase parsing, baskets and aggregates on a small dataset with hand-computed results."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shoplens.execution import store
from shoplens.operators import baskets, sales, seasonality
from shoplens.operators.purchases import (
    parse_purchases,
    preview_date_parsing,
    purchase_facts,
    find_rejected_purchases,
)
from shoplens.operators.sequences import sequential_patterns
from shoplens.plans import purchases as purchase_plans
from tests.small_shop import U, catalog, users
from tests.support import (
    assert_rows,
    get_data_dir,
    purchase,
    collect_sorted_rows,
    user,
    user_table,
)


@pytest.fixture(scope="module")
def facts(spark):
    return store(purchase_facts(users(spark), catalog(spark))).df


def test_skips_invalid_items_and_keeps_valid_items_in_same_purchase(spark, facts):
    assert facts.count() == 8
    assert_rows(
        facts.filter("user_id = 2").select(
            "item_pos", "payment_method", "category", "price"
        ),
        [(1, U, "E", 6000.0), (3, U, U, 0.0)],
    )
    item_counts = dict(
        parse_purchases(users(spark)).select("row_order", "n_items").collect()
    )
    assert item_counts == {0: 2, 1: 1, 2: 2, 3: 1, 4: 2, 7: 0}


def test_rejected_rows_report_first_matching_reason(spark):
    # These malformed purchase histories are synthetic.
    expected_reasons = {
        None: "missing",
        "": "invalid_json",
        "null": "not_object",
        '{"items": [{"id": 1}]}': "no_date",
        '{"purchase_date": ""}': "no_date",
        '{"purchase_date": 20240101}': "bad_date",
        '{"purchase_date": "2024-02-30"}': "bad_date",
        '{"purchase_date": "2024-01-01", "items": [{"id": null}, [{"id": 1}]]}': "no_items",
        '{"purchase_date": "2024-01-01", "items": {"id": 1}}': "no_items",
    }
    histories = [*expected_reasons, purchase("2024-01-01", ["unlisted"])]
    rows = [
        user(n, id=None, purchase_history=history)
        for n, history in enumerate(histories)
    ]
    rejected_df = find_rejected_purchases(user_table(spark, rows))
    assert (
        dict(rejected_df.select("purchase_history", "reason").collect())
        == expected_reasons
    )


def test_baskets(facts):
    assert_rows(
        baskets.category_baskets(facts),
        [
            (1, date(2024, 1, 1), ("C", "E", "F")),
            (1, date(2024, 1, 31), ("E",)),
            (1, date(2024, 2, 1), ("C",)),
            (2, date(2024, 10, 6), ("E", U)),
        ],
    )
    assert_rows(
        baskets.payment_baskets(facts),
        [(1, ("card_C", "card_E", "cash_C", "cash_F")), (2, (f"{U}_E", f"{U}_{U}"))],
    )
    assert_rows(baskets.refund_baskets(facts).select("items"), [(("F",),), (("E",),)])


def test_null_user_id_is_included_in_refund_rates_but_not_baskets(spark):
    rows = [
        user(0, id=None, purchase_history=purchase("2024-01-01", [2], status="已退款")),
        user(1, purchase_history=purchase("2024-01-01", [2], status="已退款 ")),
    ]
    facts_df = purchase_facts(user_table(spark, rows), catalog(spark))
    assert baskets.refund_baskets(facts_df).isEmpty()
    assert_rows(sales.refund_rates(facts_df), [("C", 0.5, 1, 2)])


def test_payments_and_refunds(facts):
    assert_rows(sales.high_price_payments(facts), [("card", 3), (U, 1)])
    assert_rows(sales.refund_rates(facts), [("F", 1.0, 1, 1), ("E", 0.5, 2, 4)])


def test_unmatched_products(spark, facts):
    purchase_ts = datetime(2024, 10, 6)
    assert_rows(
        sales.find_unmatched_products(facts, catalog(spark)),
        [("99", 1, 1, 1, purchase_ts, purchase_ts)],
    )


def test_purchase_summary_breaks_mode_ties_lexicographically(facts):
    assert_rows(
        sales.user_purchase_summary(facts).drop("first_ts", "last_ts"),
        [(1, 4, 3, 6, 3, 23400.0, "E", "card"), (2, 1, 1, 2, 0, 6000.0, "E", U)],
    )


def test_seasonality_matrices_use_calendar_order_and_null_for_no_sales(facts):
    matrices = seasonality.seasonality_matrices(seasonality.calendar_counts(facts))
    assert matrices["month"].columns == ["category", "2024-1", "2024-2", "2024-10"]
    assert matrices["weekday"].columns == ["category", "0", "2", "3", "6"]
    assert_rows(
        matrices["quarter"], [("E", 3, 1), ("C", 2, None), ("F", 1, None), (U, None, 1)]
    )


def test_sequential_patterns_include_30_day_gap_and_exclude_31_day_gap(facts):
    pair_counts = {
        antecedent + consequent: n
        for antecedent, consequent, n in sequential_patterns(facts).collect()
    }
    assert pair_counts == {
        "EC": 3,
        "EE": 3,
        "CE": 2,
        "FE": 2,
        "CF": 1,
        "EF": 1,
        "E" + U: 1,
    }


def test_approx_distinct_buyers_is_within_tolerance_and_ignores_duplicates(spark):
    facts_df = spark.range(120_000).select(
        F.col("id").alias("user_id"),
        F.expr("make_timestamp_ntz(2024, 1 + int(id % 2), 1, 0, 0, 0) AS ts"),
        F.lit("C").alias("category"),
    )
    estimates_df = seasonality.approx_distinct_buyers(facts_df)
    assert all(
        row.buyers == pytest.approx(row.n_items, rel=0.04)
        for row in estimates_df.collect()
    )
    with_duplicates_df = seasonality.approx_distinct_buyers(
        facts_df.union(facts_df).repartition(3)
    )
    assert collect_sorted_rows(
        with_duplicates_df, "period", "buyers"
    ) == collect_sorted_rows(estimates_df, "period", "buyers")


def test_purchase_facts_logs_retained_item_count(spark, caplog):
    with caplog.at_level("INFO", "shoplens"):
        facts_df = purchase_plans.purchase_facts(spark, get_data_dir("sf0.001"))
    assert f"Kept {facts_df.count()} purchased items." in caplog.messages


def test_fallback_date_formats_apply_only_when_provided(spark):
    users_df = user_table(
        spark, [user(0, purchase_history=purchase("2024/03/05", [1]))]
    )
    assert purchase_facts(users_df, catalog(spark)).isEmpty()
    assert collect_sorted_rows(find_rejected_purchases(users_df), "reason") == [
        ("bad_date",)
    ]
    assert purchase_facts(
        users_df, catalog(spark), ["yyyy/MM/dd"]
    ).first().ts == datetime(2024, 3, 5)
    assert find_rejected_purchases(users_df, ["yyyy/MM/dd"]).isEmpty()


def test_date_parsing_uses_first_fully_matching_format(spark):
    formats = {
        "long": "yyyy/MM/dd HH:mm:ss",
        "month first": "MM/dd/yyyy",
        "day first": "dd/MM/yyyy",
    }
    expected = [
        ("2024-03-05", "ISO", datetime(2024, 3, 5), False, 1),
        ("05/03/2024", "month first", datetime(2024, 5, 3), True, 1),
        ("03/03/2024", "month first", datetime(2024, 3, 3), False, 1),
        ("13/03/2024", "day first", datetime(2024, 3, 13), False, 1),
        ("2024/03/10 02:30:00", "long", datetime(2024, 3, 10, 2, 30), False, 1),
    ]
    unparseable = [
        "5/3/2024",
        " 05/03/2024",
        "02/30/2024",
        "01/01/0000",
        "2024/03/10 24:00:00",
        "",
    ]
    expected += [(raw_date, None, None, False, 0) for raw_date in unparseable]
    raw_dates = [row[0] for row in expected] + [20240305, None]
    users_df = user_table(
        spark,
        [user(0, purchase_history=purchase(raw_date, [1])) for raw_date in raw_dates],
    )
    assert_rows(
        preview_date_parsing(users_df, formats).drop("row_order", "user_id"), expected
    )
