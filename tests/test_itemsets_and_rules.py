"""Tests for frequent itemsets and association rules, using a brute-force reference."""

import random
from collections import Counter
from datetime import datetime
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens import session
from shoplens.operators.baskets import product_baskets
from shoplens.operators.combining import create_literal_table, lookup
from shoplens.operators.itemsets import (
    format_itemset_columns,
    frequent_itemsets,
    maximal_itemsets,
)
from shoplens.operators.rules import (
    MiningThresholds,
    association_rules,
    evaluate_rules_on_holdout,
    prune_redundant_rules,
    mine_rules,
    recommend_categories,
    filter_rules_by_item,
)
from tests.support import force_large_table_paths, assert_rows, collect_sorted_rows


def basket_table(spark, baskets):
    rows = [(user_id, list(basket)) for user_id, basket in enumerate(baskets)]
    return create_literal_table(spark, rows, "user_id bigint, items array<string>")


def subsets(items):
    items = sorted(set(items) - {None})
    return [
        subset for size in range(len(items)) for subset in combinations(items, size + 1)
    ]


def brute_force_itemsets(baskets, min_support):
    counts = Counter(itemset for basket in baskets for itemset in subsets(basket))
    return {
        itemset: n for itemset, n in counts.items() if n / len(baskets) >= min_support
    }


def brute_force_rules(itemset_counts, min_confidence):
    return [
        (
            antecedent,
            tuple(item for item in itemset if item not in antecedent),
            n,
            n / itemset_counts[antecedent],
        )
        for itemset, n in itemset_counts.items()
        for antecedent in subsets(itemset)[:-1]
        if n / itemset_counts[antecedent] >= min_confidence
    ]


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    baskets=st.lists(
        st.lists(st.sampled_from(["a", "b", "c", "a, b", "", "电", None]), max_size=7),
        min_size=4,
    )
)
def test_itemsets_and_rules_match_brute_force(spark, baskets):
    itemsets_df = frequent_itemsets(basket_table(spark, baskets), 0.25)
    expected = brute_force_itemsets(baskets, 0.25)
    assert dict(collect_sorted_rows(itemsets_df, "items", "freq")) == expected
    assert_rows(
        association_rules(itemsets_df, 0.5).select(
            "antecedents", "consequents", "freq", "confidence"
        ),
        brute_force_rules(expected, 0.5),
    )


def test_groups_are_mined_independently_with_per_group_thresholds(spark):
    rng = random.Random(5)
    groups = {
        kind: [rng.sample("abcdefg", 3) for _ in range(40)] for kind in ("x", None)
    }
    rows = [(kind, basket) for kind, baskets in groups.items() for basket in baskets]
    baskets_df = create_literal_table(spark, rows, "kind string, items array<string>")
    with force_large_table_paths(spark, rows_per_task=10):
        itemsets_df = frequent_itemsets(
            baskets_df, F.expr("if(kind = 'x', 0.05D, 0.2D)"), by=["kind"]
        )
    assert_rows(
        itemsets_df.select("kind", "items", "freq"),
        [
            (kind, *itemset_and_freq)
            for kind, min_support in (("x", 0.05), (None, 0.2))
            for itemset_and_freq in brute_force_itemsets(
                groups[kind], min_support
            ).items()
        ],
    )


def test_min_support_is_inclusive(spark):
    baskets_df = basket_table(spark, ["a"] * 7 + ["b"] * 6 + [""] * 87)
    assert collect_sorted_rows(frequent_itemsets(baskets_df, 0.07), "items") == [
        (("a",),)
    ]


def test_empty_input_produces_no_rules(spark):
    assert mine_rules(basket_table(spark, []), MiningThresholds(0.1, 0.1)).isEmpty()


@pytest.fixture(scope="module")
def rules(spark):
    return mine_rules(
        basket_table(spark, ["CEF", "E", "C", "EU"]), MiningThresholds(0.25, 0.5)
    )


def test_rule_metrics(rules):
    metrics = {row[:2]: row[2:14] for row in format_itemset_columns(rules).collect()}
    assert len(metrics) == 10
    assert metrics["C", "E"] == pytest.approx(
        (1, 0.5, 0.75, 0.25, 0.5, 2 / 3, -0.125, 0.5, -0.5, 0.25, -1.0, 5 / 12)
    )
    assert metrics["F", "C, E"] == (1, 0.25, 0.25, 0.25, 1, 4, 0.1875, None, 1, 1, 1, 1)


def test_rule_metrics_with_zero_denominator(spark):
    rules_df = mine_rules(basket_table(spark, ["ab"] * 3), MiningThresholds(0.5, 0.5))
    assert set(
        collect_sorted_rows(rules_df, "conviction", "zhangs_metric", "certainty")
    ) == {(None, 0.0, 0.0)}


def test_filter_rules_by_item_reports_matching_side(rules):
    filtered_df = format_itemset_columns(filter_rules_by_item(rules, "U")).select(
        "antecedents", "consequents", "side"
    )
    assert_rows(filtered_df, [("U", "E", "antecedent")])


def test_maximal_itemsets_have_no_frequent_superset(spark):
    itemsets_df = frequent_itemsets(basket_table(spark, ["CEF", "E", "X", "EU"]), 0.25)
    maximal_df = format_itemset_columns(maximal_itemsets(itemsets_df))
    assert collect_sorted_rows(maximal_df, "items") == [("C, E, F",), ("E, U",), ("X",)]


def test_prunes_rules_no_better_than_a_smaller_or_empty_antecedent(rules):
    def collect_rule_keys(df):
        return set(
            collect_sorted_rows(
                format_itemset_columns(df), "antecedents", "consequents"
            )
        )

    pruned_keys = collect_rule_keys(rules) - collect_rule_keys(
        prune_redundant_rules(rules)
    )
    assert pruned_keys == {("C", "E"), ("C, F", "E"), ("E, F", "C")}


def test_recommendations_exclude_purchased_categories(spark, rules):
    assert_rows(
        recommend_categories(basket_table(spark, ["CF", "E", "CEFU"]), rules),
        [(0, "E", 5, 1.0, 4.0)],
    )


def test_evaluates_rules_on_holdout_baskets(spark, rules):
    def evaluate(baskets):
        df = format_itemset_columns(
            evaluate_rules_on_holdout(
                rules, basket_table(spark, baskets), MiningThresholds(0.25, 0.5)
            )
        )
        return {row[:2]: row[3:] for row in df.collect()}

    results = evaluate(["CE", "C", "E", "E"])
    assert results["C", "E"] == (2, 1, 0.25, 0.5, True)
    assert results["U", "E"] == (0, 0, 0.0, None, False)
    assert set(evaluate([]).values()) == {(0, 0, None, None, False)}


def test_pruning_infrequent_products_preserves_support(spark):
    baskets = [
        ["1", "2"],
        ["1", "2", "x"],
        ["y"],
        [*map(str, range(1, 500))],
        ["z", "z"],
    ]
    rows = [
        (n, datetime(2024, 1, 1), item)
        for n, basket in enumerate(baskets)
        for item in basket
    ]
    items_df = create_literal_table(
        spark, rows, "user_id bigint, ts timestamp_ntz, item_id string"
    )
    assert_rows(
        frequent_itemsets(product_baskets(items_df, 0.4), 0.4).select(
            "items", "support"
        ),
        [(("1",), 0.6), (("2",), 0.6), (("1", "2"), 0.6)],
    )


def test_support_counts_are_exact_for_large_input(spark):
    baskets_df = spark.range(700_000).selectExpr(
        "array('a', if(id % 7 = 0, 'b', NULL)) AS items"
    )
    itemset_counts = dict(
        collect_sorted_rows(frequent_itemsets(baskets_df, 0.1), "items", "freq")
    )
    assert itemset_counts == {("a",): 700_000, ("b",): 100_000, ("a", "b"): 100_000}


def test_distributes_hot_itemset_across_partitions_and_prunes_infrequent_items(
    spark, monkeypatch
):
    rng, lookup_calls = random.Random(11), []
    baskets = [["a", *rng.sample("bcdefghijklmno", 3), f"rare {n}"] for n in range(300)]
    baskets += [["alone"], []]

    def lookup_spy(candidates_df, *args):
        lookup_calls.append((candidates_df, lookup(candidates_df, *args)))
        return lookup_calls[-1][1]

    monkeypatch.setattr("shoplens.operators.itemsets.lookup", lookup_spy)
    no_coalesce_config = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with force_large_table_paths(spark, rows_per_task=100), session.settings(
        spark, no_coalesce_config
    ):
        itemsets_df = frequent_itemsets(basket_table(spark, baskets), 0.1)
        assert dict(
            collect_sorted_rows(itemsets_df, "items", "freq")
        ) == brute_force_itemsets(baskets, 0.1)
        candidates_df, matches_df = lookup_calls[1]
        assert candidates_df.filter("member LIKE 'rare%'").isEmpty()
        assert (
            len(
                set(
                    matches_df.filter("member = 'a'")
                    .select(F.spark_partition_id())
                    .collect()
                )
            )
            > 1
        )
