"""Tests for purchase pairs and frequent sequences against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, product
from unittest.mock import Mock

import pytest

from shoplens.operators import sequences
from shoplens.operators.combining import create_literal_table
from shoplens.operators.sequences import (
    count_incremental_pairs,
    mine_frequent_sequences,
    later_purchase_pairs,
    sequential_patterns,
    top_sequences,
)
from tests.support import force_large_table_paths, assert_rows

DAY = timedelta(days=1)


def fact_table(spark, items):
    schema = "user_id bigint, ts timestamp_ntz, row_order bigint, item_pos int, category string"
    return create_literal_table(spark, items, schema)


def random_items(seed, categories="abc", purchases=120):
    """Generate items skewed to one user, with many tied timestamps and gaps just under and over 31 days."""
    rng = random.Random(seed)
    items = []
    for row_order in rng.sample(range(1000), purchases):
        user_id = rng.choice([1, 1, 1, 2, 3, None])
        ts = datetime(2024, 2, 8, 2, 30) + rng.choice([0, 1, 30, 31, 32, 62, 200]) * DAY
        ts += timedelta(microseconds=rng.choice([-1, 0, 0, 1]))
        for item_pos in range(rng.randint(1, 3)):
            items.append((user_id, ts, row_order, item_pos, rng.choice(categories)))
    return items


def brute_force_pairs(items):
    """Map each category pair to the user ID and time gap of every matching item pair."""
    matches_by_pair = defaultdict(list)
    for first, second in combinations(
        sorted(item for item in items if item[0] is not None), 2
    ):
        if first[0] == second[0] and second[1] - first[1] < 31 * DAY:
            matches_by_pair[first[4], second[4]].append(
                (first[0], second[1] - first[1])
            )
    return matches_by_pair


def pair_counts(items):
    return Counter(
        {pair: len(matches) for pair, matches in brute_force_pairs(items).items()}
    )


@pytest.fixture
def swept_events(monkeypatch):
    """Return a function that counts the event rows passed to ``running_totals``."""
    spy = Mock(wraps=sequences.running_totals)
    monkeypatch.setattr(sequences, "running_totals", spy)
    return lambda: sum(call.args[0].count() for call in spy.call_args_list)


@pytest.mark.parametrize("rows_per_task", [37, 100_000])
def test_pairs_match_brute_force(spark, rows_per_task):
    items = random_items(1)
    later_matches = {
        pair: [(user_id, gap / DAY) for user_id, gap in matches if gap]
        for pair, matches in brute_force_pairs(items).items()
    }
    with force_large_table_paths(spark, rows_per_task):
        assert_rows(
            sequential_patterns(fact_table(spark, items)),
            [(*pair, n) for pair, n in pair_counts(items).items()],
        )
        assert_rows(
            later_purchase_pairs(fact_table(spark, items)),
            [
                (
                    *pair,
                    len(matches),
                    len(dict(matches)),
                    sum(gap for _, gap in matches) / len(matches),
                )
                for pair, matches in later_matches.items()
                if matches
            ],
        )


def test_counts_pairs_with_high_cardinality_categories(spark):
    items = random_items(2, categories=[f"c{n}" for n in range(100)])
    assert_rows(
        sequential_patterns(fact_table(spark, items)),
        [(*pair, n) for pair, n in pair_counts(items).items()],
    )


def test_handles_null_and_duplicate_keys_across_partitions(spark):
    items = random_items(5, categories="abcdefghi", purchases=100) * 2
    with force_large_table_paths(spark, rows_per_task=200):
        assert_rows(
            sequential_patterns(fact_table(spark, items)),
            [(*pair, n) for pair, n in pair_counts(items).items()],
        )


@pytest.mark.parametrize("categories", ["abc", [f"c{n}" for n in range(100)]])
def test_running_totals_are_used_only_for_skewed_users(spark, swept_events, categories):
    items = random_items(6, categories, purchases=300)
    assert_rows(
        sequential_patterns(fact_table(spark, items)),
        [(*pair, n) for pair, n in pair_counts(items).items()],
    )
    n_passes = 1 if categories == "abc" else 2
    assert swept_events() == n_passes * 2 * sum(item[0] == 1 for item in items)


@pytest.mark.parametrize("copies", [2, 150])
def test_null_and_empty_values_are_handled_consistently_with_and_without_skew(
    spark, copies
):
    ts = datetime(2024, 1, 1)
    items = [(0, ts, None, None, ""), (0, ts, 1, 0, "a"), (0, ts, 2, 0, "b")]
    excluded_items = [(None, ts, 1, 1, "a"), (0, None, 1, 2, "a"), (0, ts, 1, 3, None)]
    facts_df = fact_table(spark, (items + excluded_items) * copies)
    facts_df = facts_df.selectExpr("*", "if(row_order = 2, 'web', NULL) AS shop")
    n_duplicate_pairs = copies * (copies - 1) // 2
    assert_rows(
        sequential_patterns(facts_df, by=["shop"]),
        [
            (None, "", "", n_duplicate_pairs),
            (None, "", "a", copies**2),
            (None, "a", "a", n_duplicate_pairs),
            ("web", "b", "b", n_duplicate_pairs),
        ],
    )


def test_self_join_reuses_shuffle_exchange(spark, capsys):
    with force_large_table_paths(spark, rows_per_task=1000):
        pairs_df = sequential_patterns(fact_table(spark, random_items(7)))
        pairs_df.collect()
    pairs_df.explain()
    assert "ReusedExchange [user_id" in capsys.readouterr().out


def test_counts_many_items_at_same_timestamp_without_materializing_pairs(spark):
    n = 200_000
    facts_df = spark.range(n).selectExpr(
        "1L AS user_id",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS ts",
        "id AS row_order",
        "0 AS item_pos",
        "'a' AS category",
    )
    assert_rows(sequential_patterns(facts_df), [("a", "a", n * (n - 1) // 2)])
    assert sequential_patterns(facts_df, include_same_time=False).isEmpty()


def test_each_pair_of_duplicate_items_is_counted_once(spark):
    items = [(1, datetime(2024, 1, 1), 7, 0, "a")] * 3
    assert_rows(sequential_patterns(fact_table(spark, items)), [("a", "a", 3)])


def test_max_days_uses_whole_elapsed_days_not_calendar_days(spark):
    items = [
        (1, datetime(2024, 1, 1, 23), 0, 0, "a"),
        (1, datetime(2024, 2, 1, 22), 1, 0, "b"),
    ]
    assert_rows(sequential_patterns(fact_table(spark, items)), [("a", "b", 1)])
    assert sequential_patterns(fact_table(spark, items), max_days=29).isEmpty()


def test_purchase_gap_has_microsecond_precision(spark):
    midnight = datetime(2024, 1, 2)
    microsecond = timedelta(microseconds=1)
    items = [(1, midnight - microsecond, 0, 0, "a"), (1, midnight, 1, 0, "b")]
    assert later_purchase_pairs(fact_table(spark, items)).first() == (
        "a",
        "b",
        1,
        1,
        microsecond / DAY,
    )


def test_empty_input_returns_no_pairs(spark):
    assert sequential_patterns(fact_table(spark, [])).isEmpty()
    assert later_purchase_pairs(fact_table(spark, [])).isEmpty()


def test_incremental_count_returns_only_new_pairs(spark):
    items = random_items(3)
    existing_items = [item for item in items if item[2] % 5]
    new_items = [item for item in items if not item[2] % 5]
    assert_rows(
        count_incremental_pairs(
            fact_table(spark, existing_items), fact_table(spark, new_items)
        ),
        [
            (*pair, n)
            for pair, n in (pair_counts(items) - pair_counts(existing_items)).items()
        ],
    )


@pytest.mark.parametrize("rows_per_task", [150, 100_000])
def test_incremental_count_processes_existing_items_once_with_null_users_and_duplicates(
    spark, swept_events, rows_per_task
):
    items = random_items(8, purchases=300)
    existing_items = [item for item in items if item[2] % 3]
    new_items = [item for item in items if not item[2] % 3] + existing_items[:40]
    with force_large_table_paths(spark, rows_per_task):
        assert_rows(
            count_incremental_pairs(
                fact_table(spark, existing_items), fact_table(spark, new_items)
            ),
            [
                (*pair, n)
                for pair, n in (
                    pair_counts(existing_items + new_items)
                    - pair_counts(existing_items)
                ).items()
            ],
        )
    assert swept_events() == 2 * sum(
        item[0] == 1 for item in existing_items + new_items
    )


def test_incremental_count_handles_empty_existing_or_new_items(spark):
    items = random_items(9)
    facts_df = fact_table(spark, items)
    empty_df = fact_table(spark, [])
    assert count_incremental_pairs(facts_df, empty_df).isEmpty()
    assert_rows(
        count_incremental_pairs(empty_df, facts_df),
        [(*pair, n) for pair, n in pair_counts(items).items()],
    )


def test_top_sequences_breaks_ties_lexicographically(spark):
    rows = [("b", "a", 2), ("a", "b", 2), ("c", "c", 3)]
    pairs_df = create_literal_table(
        spark, rows, "antecedent string, consequent string, count bigint"
    )
    assert_rows(top_sequences(pairs_df, 2), [(1, "c", "c", 3), (2, "a", "b", 2)])


def test_frequent_sequences_match_brute_force(spark):
    rng = random.Random(4)

    def random_timestamp():
        return datetime(2024, 1, 1, rng.randrange(24)) + rng.randrange(5) * 90 * DAY

    items = [
        (user_id, random_timestamp(), 0, 0, category)
        for user_id in [*range(20), None]
        for category in rng.choices("aabc", k=rng.randint(1, 9))
    ]
    support_counts = Counter()
    for user_id in range(20):
        daily_baskets = defaultdict(set)
        for item_user_id, ts, *_, category in sorted(
            item for item in items if item[0] == user_id
        ):
            daily_baskets[item_user_id, ts.date()].add(category)
        basket_combinations = (
            baskets
            for size in range(2, 6)
            for baskets in combinations(daily_baskets.values(), size)
        )
        support_counts.update(
            {
                sequence
                for baskets in basket_combinations
                for sequence in product(*baskets)
            }
        )
    assert_rows(
        mine_frequent_sequences(fact_table(spark, items), min_support=0.15),
        [
            (" => ".join(sequence), len(sequence), n, n / 20)
            for sequence, n in support_counts.items()
            if n >= 3
        ],
    )
