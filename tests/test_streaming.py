"""Tests for streaming jobs with late, out-of-order and duplicate data and a simulated crash."""

from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shoplens.domain import FEED_SCHEMA
from shoplens.operators.baskets import category_baskets
from shoplens.operators.purchases import purchase_facts
from shoplens.operators.sequences import sequential_patterns
from shoplens.sources import growing_table
from shoplens.streaming import purchases, users
from shoplens.streaming.base import arriving_files, read_deliveries
from shoplens.streaming.intake import FeedIngestion
from tests import small_shop
from tests.support import (
    assert_rows,
    login,
    purchase,
    collect_sorted_rows,
    user,
    user_table,
    write_corrupt_file,
)

ROWS = small_shop.ROWS
FIRST_DAY = datetime(2025, 1, 2)

# The latest purchases arrive first, and rows 2 and 4 are duplicated.
OUT_OF_ORDER_BATCHES = [
    [ROWS[3], ROWS[2], ROWS[2]],
    [ROWS[1], *ROWS[4:]],
    [ROWS[0], ROWS[2], ROWS[4]],
]
UNIQUE_BATCHES = [ROWS[:2], ROWS[2:5], ROWS[5:]]


@pytest.fixture
def run_with_crash(spark, tmp_path):
    """Return a runner that simulates a crash and restarts the job before the last batch.

    Deleting the latest checkpoint commit mimics a crash after a batch is written but before
    it is committed, so that batch is replayed on restart.
    """
    input_dir = str(tmp_path / "arrivals")
    job_dir = tmp_path / "job"

    def process_batches(make_job, batches, read_stream):
        for rows in batches:
            timestamped_rows = [
                row | {"exported_at": row.get("exported_at", FIRST_DAY)} for row in rows
            ]
            user_table(spark, timestamped_rows, FEED_SCHEMA).coalesce(1).write.mode(
                "append"
            ).parquet(input_dir)
        stream_df = read_stream(spark, input_dir, files_per_batch=1)
        return make_job(str(job_dir)).catch_up(stream_df, state_partitions=2)

    def run(make_job, batches, read_stream=read_deliveries):
        process_batches(make_job, batches[:-1], read_stream)
        commits_dir = job_dir / "checkpoint" / "commits"
        for commit_file in commits_dir.glob(f"*{max(commits_dir.glob('[0-9]')).name}*"):
            commit_file.unlink()
        return process_batches(make_job, batches[-1:], read_stream)

    return run


@pytest.fixture(scope="module")
def facts(spark):
    return purchase_facts(small_shop.users(spark), small_shop.catalog(spark))


def make_job_factory(spark, job_class):
    return lambda job_dir: job_class(spark, job_dir, small_shop.catalog(spark))


def test_facts_are_written_exactly_once(spark, run_with_crash, facts):
    result_df = run_with_crash(
        make_job_factory(spark, purchases.FactTable), OUT_OF_ORDER_BATCHES
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(facts)


@pytest.fixture
def damaged_files(spark, tmp_path):
    (input_dir := tmp_path / "arrivals").mkdir()
    (input_dir / "junk +1%.parquet").write_bytes(b"made up, and no Parquet at all")
    write_corrupt_file(
        user_table(spark, [user(20), user(21)]).toArrow(), input_dir / "torn.parquet"
    )
    return [("junk +1%.parquet",), ("torn.parquet",)]


@pytest.mark.parametrize("kind", [purchases.FactTable, purchases.DailyBaskets])
def test_stream_reports_corrupt_files_and_continues(
    spark, tmp_path, run_with_crash, facts, damaged_files, kind
):
    make_job = make_job_factory(spark, kind)
    expected_df = facts if kind is purchases.FactTable else category_baskets(facts)
    assert collect_sorted_rows(
        run_with_crash(make_job, OUT_OF_ORDER_BATCHES)
    ) == collect_sorted_rows(expected_df)
    assert (
        collect_sorted_rows(make_job(f"{tmp_path}/job").unreadable_files(), "file_name")
        == damaged_files
    )


def test_ingestion_log_accounts_for_every_file_and_row(
    spark, tmp_path, run_with_crash, facts, damaged_files
):
    make_job = make_job_factory(spark, FeedIngestion)
    ingestion_log_df = run_with_crash(make_job, OUT_OF_ORDER_BATCHES, arriving_files)
    assert_rows(
        ingestion_log_df.select(
            "status", "n_rows", "n_redelivered", "n_rejected", "n_accepted", "n_items"
        ),
        [
            ("loaded", 3, 1, 0, 2, 3),
            ("loaded", 5, 0, 3, 2, 3),
            ("loaded", 3, 2, 0, 1, 2),
        ]
        + [("unreadable", 0, 0, 0, 0, 0)] * 2,
    )
    job = make_job(f"{tmp_path}/job")
    assert collect_sorted_rows(job.items()) == collect_sorted_rows(facts)
    assert collect_sorted_rows(job.quarantine(), "reason") == [
        ("invalid_json",),
        ("no_date",),
        ("no_items",),
    ]
    assert collect_sorted_rows(job.unreadable_files(), "file_name") == damaged_files


def test_stream_fails_on_null_row_order(spark, run_with_crash):
    with pytest.raises(StreamingQueryException, match="no row_order"):
        run_with_crash(
            make_job_factory(spark, purchases.FactTable),
            [[user(1, row_order=None)], []],
        )


def test_late_purchase_updates_existing_basket(spark, run_with_crash, facts):
    result_df = run_with_crash(
        make_job_factory(spark, purchases.DailyBaskets), OUT_OF_ORDER_BATCHES
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        category_baskets(facts)
    )


def test_late_purchase_pairs_with_earlier_and_later_items(
    spark, tmp_path, monkeypatch, run_with_crash, facts
):
    monkeypatch.setattr(growing_table, "_MERGED_AT_ONCE", 2)
    make_job = make_job_factory(spark, purchases.SequenceCounts)
    assert collect_sorted_rows(
        run_with_crash(make_job, OUT_OF_ORDER_BATCHES)
    ) == collect_sorted_rows(sequential_patterns(facts))
    files = make_job(f"{tmp_path}/job").items.read().inputFiles()
    assert len({Path(file).parent for file in files}) < len(OUT_OF_ORDER_BATCHES)


def test_each_item_is_counted_in_seven_sliding_refund_windows(
    spark, run_with_crash, facts
):
    total_counts, refund_counts = Counter(), Counter()
    for item in facts.collect():
        window_keys = [
            (item.ts.date() - timedelta(days=offset), item.category)
            for offset in range(7)
        ]
        total_counts.update(window_keys)
        refund_counts.update(
            window_keys if item.payment_status in ("已退款", "部分退款") else []
        )
    assert_rows(
        run_with_crash(
            make_job_factory(spark, purchases.RefundWindows), OUT_OF_ORDER_BATCHES
        ),
        [
            (*key, n, refund_counts[key], refund_counts[key] / n)
            for key, n in total_counts.items()
        ],
    )


def test_purchase_counters_accumulate_across_batches(spark, run_with_crash):
    result_df = run_with_crash(
        make_job_factory(spark, purchases.PurchaseCounters), UNIQUE_BATCHES
    )
    counters = {row[:3]: row["count"] for row in result_df.collect()}
    assert (
        counters["quarter", "2024-Q1", "E"] == counters["high_price", "", "card"] == 3
    )
    assert counters["weekday", "2", "E"] == counters["refunded", "", "E"] == 2
    for counter in ("quarter", "month", "weekday", "total"):
        assert sum(n for key, n in counters.items() if key[0] == counter) == 8


def test_distribution_counts_accumulate_across_batches(spark, run_with_crash):
    batches = [
        [user(0, login_history=login(59, 60))],
        [user(1, gender=None, login_history="{")],
        [user(2, gender="", login_history=login(180, 60))],
    ]
    assert_rows(
        run_with_crash(
            lambda job_dir: users.DistributionCounts(spark, job_dir), batches
        ),
        [
            ("gender", "女", 1, 50.0),
            ("gender", "", 1, 50.0),
            ("login_count", "high", 2, 100.0),
            ("avg_session_duration", "short", 1, 50.0),
            ("avg_session_duration", "long", 1, 50.0),
        ],
    )


def test_deduplication_keeps_lowest_row_order_regardless_of_arrival_order(
    spark, run_with_crash
):
    null_identity_fields = {"user_name": None, "fullname": None, "email": None}
    batches = [
        [user(9, **null_identity_fields), user(1)],
        [user(1), user(1, row_order=5)],
        [user(3, **null_identity_fields)],
    ]
    result_df = run_with_crash(
        lambda job_dir: users.FirstUserRows(spark, job_dir), batches
    )
    assert_rows(result_df.select("row_order", "id"), [(1, 1), (3, 3)])


def test_quality_monitor_alerts_only_when_daily_missing_rate_exceeds_ten_percent(
    spark, run_with_crash
):
    at_threshold_rows = [
        user(0, income=float("nan"), age=121),
        *map(user, range(1, 10)),
    ]
    invalid_row = user(10, login_history=None, purchase_history="{", email="x")
    batches = [
        at_threshold_rows[:4],
        [
            *at_threshold_rows[4:],
            invalid_row | {"exported_at": datetime(2025, 1, 3, 23)},
        ],
        at_threshold_rows[:1],
    ]
    assert_rows(
        run_with_crash(lambda job_dir: users.QualityMonitor(spark, job_dir), batches),
        [
            (date(2025, 1, 2), 10, 1, 0, 0, 1, 0, 0, False),
            (date(2025, 1, 3), 1, 0, 1, 0, 0, 1, 1, True),
        ],
    )


def test_high_value_thresholds_persist_across_restart(spark, run_with_crash):
    high_value_fields = {
        "login_history": login(99, 99),
        "purchase_history": purchase("x", [1, 2], avg_price=99),
    }
    baselines = iter([[user(0)], [user(0, income=1e9)]])
    result_df = run_with_crash(
        lambda job_dir: users.HighValueArrivals(
            spark, job_dir, user_table(spark, next(baselines))
        ),
        [
            [user(1, **high_value_fields), user(2)],
            [user(3, **high_value_fields)],
            [user(1, **high_value_fields), user(4, **high_value_fields)],
        ],
    )
    assert collect_sorted_rows(result_df, "row_order") == [(1,), (3,), (4,)]
    assert not {"fullname", "email", "address"} & set(result_df.columns)
