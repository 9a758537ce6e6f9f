"""Tests for JSON history, date and catalog parsing, and type coercion. Malformed inputs are synthetic."""

import json
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shoplens.functions.json_text import is_invalid_json
from shoplens.operators.catalog import build_product_catalog
from shoplens.operators.cleaning import parse_dates
from shoplens.operators.coercion import coerce_types
from shoplens.operators.combining import create_literal_table
from shoplens.operators.histories import (
    extract_login_features,
    extract_purchase_features,
    extract_value_measures,
)
from shoplens.session import settings
from tests.support import assert_rows, collect_sorted_rows

NAN, INF = float("nan"), float("inf")


def string_table(spark, column_name, values):
    return create_literal_table(
        spark, [(value,) for value in values], f"{column_name} string"
    )


def test_valid_json_requires_exactly_one_value(spark):
    valid = ["{}", "null", "3", "[1]", '"a"', ' {\n"a": [1, {"b": "],"}]}\t', None]
    invalid = [
        "",
        " ",
        '{"a":',
        "{'a':1}",
        '{"a":1} x',
        '{"a":1}]',
        '{"a":1},0]',
        '{"a":1,}',
    ]
    invalid += ["{}{}", "1,2", "1],[2", "01", '"\t"', "﻿{}"]
    invalid_df = string_table(spark, "cell", valid + invalid).filter(
        is_invalid_json(F.col("cell"))
    )
    assert sorted(row.cell for row in invalid_df.collect()) == sorted(invalid)


def test_json_validation_matches_python_on_fuzzed_input(spark):
    def generate_fuzzed_json(rng):
        text = '{"a": [1, -2.5e3, {"b": "x\\"y"}], "cc": null, "ddd": true}'
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'{}[],:"\\ 0e.-'])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    def is_invalid(text):
        try:
            json.loads(text)
        except ValueError:
            return True
        return False

    rng = random.Random(7)
    samples = {
        sample
        for sample in (generate_fuzzed_json(rng) for _ in range(4000))
        if sample.count('""') < 2
    }
    validated_df = string_table(spark, "cell", samples).withColumn(
        "invalid", is_invalid_json(F.col("cell"))
    )
    assert dict(validated_df.collect()) == {
        sample: is_invalid(sample) for sample in samples
    }


def test_login_measures_must_be_json_numbers(spark):
    expected = {
        '{"login_count": 3, "avg_session_duration": 6.5e1, "more": {}}': (65.0, 3.0),
        '{"login\\u005fcount": 2.5}': (None, 2.5),
        '{"avg_session_duration": "42", "login_count": 1}': (None, 1.0),
        '{"avg_session_duration": true, "login_count": [1]}': (None, None),
        '{"Login_Count": 1, "nested": {"login_count": 2}}': (None, None),
        '[{"login_count": 1}]': (None, None),
        '{"login_count": 1} x': (None, None),
        None: (None, None),
    }
    features_df = extract_login_features(
        string_table(spark, "login_history", expected), keep_source=True
    )
    assert {row[0]: tuple(row[1:]) for row in features_df.collect()} == expected


def test_purchase_features_require_items_to_be_array_or_absent(spark):
    null_features = (None, None, None)
    expected = {
        "{}": (None, 0, None),
        '{"categories": " 书 ", "items": [{"id": 1}, 5, null, {}], "avg_price": 2}': (
            " 书 ",
            4,
            2.0,
        ),
        '{"items": [], "avg_price": "42"}': (None, 0, None),
        '{"categories": "a", "items": null, "avg_price": 1}': null_features,
        '{"categories": "a", "items": "[1]", "avg_price": 1}': null_features,
        '{"categories": "a", "items": {"id": 1}}': null_features,
        "[1]": null_features,
        "null": null_features,
        '"{}"': null_features,
        None: null_features,
    }
    features_df = extract_purchase_features(
        string_table(spark, "purchase_history", expected), keep_source=True
    )
    assert {row[0]: tuple(row[1:]) for row in features_df.collect()} == expected


def test_struct_histories_are_parsed_like_json(spark):
    schema = (
        "login_history struct<avg_session_duration: double, login_count: int>, "
        "purchase_history struct<categories: string, items: array<struct<id: bigint>>>"
    )
    rows = [
        (
            {"avg_session_duration": NAN, "login_count": 2},
            {"categories": "a", "items": [None]},
        ),
        (None, {"categories": "a", "items": None}),
    ]
    assert_rows(
        extract_value_measures(create_literal_table(spark, rows, schema)),
        [(None, 2.0, "a", 1, None), (None, None, None, None, None)],
    )


def test_tables_without_histories_pass_through(spark):
    assert extract_value_measures(spark.range(1)).columns == ["id"]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Shanghai"])
def test_dates_are_parsed_without_time_zone_conversion(spark, zone):
    expected = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-01-01T23:59:59.000250Z": datetime(2024, 1, 1, 23, 59, 59, 250),
        "2024-01-01T00:30:00-05:00": datetime(2024, 1, 1, 0, 30),
        "1582-10-10": datetime(1582, 10, 10),
    }
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024-1-1",
        "2024/01/01",
        " 2024-01-01",
        "2024-01-01\n",
        "",
    ]
    invalid += [
        "2024-01-01Z",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "2024-01-01 10:00",
        None,
    ]
    invalid += ["2024-01-01 10:00:00.1234567", "２０２４-01-01", "today"]
    dates_df = string_table(spark, "text", [*expected, *invalid]).withColumn(
        "last_login", F.col("text")
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert dict(parse_dates(dates_df).collect()) == expected | dict.fromkeys(
            invalid
        )


def test_parse_dates_accepts_fallback_formats(spark):
    dates_df = string_table(
        spark, "last_login", ["2024/01/05", "2024-01-06", "2024/13/01"]
    )
    assert_rows(
        parse_dates(dates_df, other_formats=["yyyy/MM/dd"]),
        [(datetime(2024, 1, 5),), (datetime(2024, 1, 6),), (None,)],
    )


def test_catalog_keeps_latest_entry_per_product_without_merging_fields(spark):
    entries = [
        '{"id": 7, "category": "old", "price": 1}',
        '{"id": "7"}',
        '{"id": "A ", "category": "x ", "price": 2.5}',
        '{"id": "a", "category": null, "price": "3"}',
        '{"id": null, "category": "none"}',
        '"{\\"id\\": 9}"',
        '{"id": 8',
    ]
    entries_df = create_literal_table(
        spark, enumerate(entries), "entry_no bigint, entry string"
    )
    assert_rows(
        build_product_catalog(entries_df),
        [("7", "未知", 0.0), ("A ", "x ", 2.5), ("a", "未知", 0.0)],
    )


def test_column_is_cast_only_if_all_values_fit_target_type(spark):
    rows = [
        (2**31, 2147483647.9, INF, float(2**63)),
        (1, -1.5, 2.5, 1.0),
        (None, NAN, None, NAN),
    ]
    df = create_literal_table(
        spark, rows, "id bigint, age double, income double, edge double"
    )
    target_types = {
        "id": "int",
        "age": "int",
        "income": "bigint",
        "edge": "bigint",
        "absent": "int",
    }
    coerced_df, report_df = coerce_types(df, target_types)
    assert_rows(
        report_df,
        [
            ("id", "bigint", "bigint", 1, 0),
            ("age", "double", "int", 0, 2),
            ("income", "double", "double", 1, 1),
            ("edge", "double", "double", 1, 0),
        ],
    )
    assert set(collect_sorted_rows(coerced_df, "id", "age", "income")) == {
        (2**31, 2147483647, INF),
        (1, -1, 2.5),
        (None, None, None),
    }
