"""Tests for the joins, running totals and exact ratios used by the operators."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shoplens.execution import (
    BROADCAST_BYTES_SETTING,
    get_checkpoint_dir,
    run_concurrently,
    store,
)
from shoplens.functions.ratios import exact_product, format_fraction, fraction_sort_key
from shoplens.operators.combining import create_literal_table, lookup, union_tables
from shoplens.operators.ordering import running_totals, top_k, with_row_number
from shoplens.session import settings
from tests.support import force_large_table_paths, assert_rows, collect_sorted_rows


def test_store_writes_reliable_checkpoint_to_checkpoint_dir(spark):
    stored = store(spark.range(10), total=F.sum("id"))
    assert (stored.rows, stored.metrics) == (10, {"total": 45})
    assert "ReliableCheckpointRDD" in stored.df.rdd.toDebugString().decode()
    assert spark.conf.get("spark.checkpoint.dir", "") in get_checkpoint_dir(spark)


def test_table_with_few_wide_rows_is_not_broadcast(spark):
    wide_df = spark.range(3).select(F.repeat(F.lit("x"), 5000).alias("text"))
    with settings(spark, {BROADCAST_BYTES_SETTING: "10000"}):
        assert store(spark.range(3)).is_small
        assert not store(wide_df).is_small


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_broadcast_lookup(spark, how):
    keys = ["hot"] * 40 + [None] * 25 + ["unlisted"] * 25 + ["rare"]
    df = create_literal_table(spark, enumerate(keys), "n int, key string")
    lookup_df = create_literal_table(
        spark, [("hot", 1), (None, 2), ("rare", 3)], "key string, found int"
    )
    expected = collect_sorted_rows(lookup(df, lookup_df, ["key"], how))
    assert (
        len(expected)
        == {"left": 91, "inner": 66, "left_semi": 66, "left_anti": 25}[how]
    )
    with force_large_table_paths(spark, rows_per_task=10):
        assert collect_sorted_rows(lookup(df, lookup_df, ["key"], how)) == expected


def test_salted_lookup_distributes_hot_key_across_partitions(spark):
    df = spark.range(3000).select("id", F.expr("if(id < 2000, 0, id) AS key"))
    lookup_df = spark.range(3000).selectExpr("id AS key", "1 AS found")
    no_coalesce_config = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with force_large_table_paths(spark, rows_per_task=50), settings(
        spark, no_coalesce_config
    ):
        partition_sizes = Counter(
            lookup(df, lookup_df, ["key"]).select(F.spark_partition_id()).collect()
        )
    assert max(partition_sizes.values()) < 1000


def test_lookup_matches_all_rows_when_hot_key_limit_is_exceeded(spark):
    df = spark.range(4500).select("id", F.expr("if(id < 3300, id % 1100, 0) AS key"))
    lookup_df = spark.range(1100).selectExpr("id AS key", "-id AS found")
    with force_large_table_paths(spark, rows_per_task=2):
        assert lookup(df, lookup_df, ["key"]).filter("found = -key").count() == 4500


def test_streaming_lookup_distributes_hot_key_across_partitions(spark, tmp_path):
    spark.range(3000).withColumn("key", F.lit(0)).write.parquet(f"{tmp_path}/in")
    stream_df = spark.readStream.schema("id bigint, key int").parquet(f"{tmp_path}/in")
    lookup_df = spark.range(10).selectExpr("int(id) AS key", "1 AS found")
    no_coalesce_config = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with force_large_table_paths(spark, rows_per_task=50), settings(
        spark, no_coalesce_config
    ):
        joined_df = lookup(stream_df, lookup_df, ["key"]).select(
            "found", F.spark_partition_id().alias("n")
        )
        writer = joined_df.writeStream.trigger(availableNow=True)
        writer.start(
            f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/log"
        ).awaitTermination()
    partition_sizes = Counter(
        spark.read.parquet(f"{tmp_path}/out").filter("found = 1").collect()
    )
    assert partition_sizes.total() == 3000 and max(partition_sizes.values()) < 1500


@pytest.mark.parametrize("rows_per_task", [13, 1000])
def test_running_totals_accumulate_across_partitions(spark, rows_per_task):
    rng = random.Random(3)
    rows = [
        (rng.choice(["big"] * 8 + ["small", None]), n, rng.randint(-5, 9))
        for n in range(200)
    ]
    df = create_literal_table(spark, rows, "kind string, n int, amount int")

    def expected_total(kind, max_n):
        return sum(
            amount for row_kind, n, amount in rows if row_kind == kind and n <= max_n
        )

    with force_large_table_paths(spark, rows_per_task):
        totals_df = running_totals(
            df, 200, ["n"], {"upto": "amount"}, {"sum": "amount"}, ["kind"]
        )
        assert_rows(
            totals_df,
            [
                (*row, expected_total(*row[:2]), expected_total(row[0], 200))
                for row in rows
            ],
        )


def test_row_number_and_top_k_follow_sort_order(spark):
    df = spark.range(30).selectExpr("id % 2 AS side", "-id AS score")
    with force_large_table_paths(spark, rows_per_task=7):
        numbered_df = with_row_number(df, ["score"], by=["side"])
        assert_rows(numbered_df, [(n % 2, -n, 15 - n // 2) for n in range(30)])
    assert_rows(top_k(df, 1, ["score"], by=["side"]), [(0, -28, 1), (1, -29, 1)])


def test_union_matches_columns_by_name_and_widens_numeric_types(spark):
    dfs = [
        spark.sql("SELECT 1L AS a, 'x' AS b"),
        spark.sql("SELECT true AS c, 2.5D AS a"),
    ]
    assert_rows(union_tables(dfs), [(1.0, "x", None), (2.5, None, True)])


def test_fraction_sort_key_is_exact_beyond_double_precision(spark):
    large = 10**12
    rows = [
        (large, large, large - 1),
        (large - 1, large + 1, large - 1),
        (large + 1, 1, 1),
        (2, 3, 4),
        (1, 3, 2),
    ]
    sort_key = fraction_sort_key(exact_product(F.col("a"), F.col("b")), F.col("d"))
    keyed_df = create_literal_table(
        spark, rows, "a bigint, b bigint, d bigint"
    ).withColumn("key", sort_key)
    sorted_rows = keyed_df.orderBy("key").collect()
    fractions = [Fraction(row.a * row.b, row.d) for row in sorted_rows]
    assert fractions == sorted(fractions)
    assert len({row.key for row in sorted_rows}) == len(set(fractions)) == 3
    assert len({float(fraction) for fraction in fractions}) == 2


def test_format_fraction_rounds_half_up_to_four_decimals(spark):
    expected = {
        (1, 32): "0.0313",
        (3, 20000): "0.0002",
        (2, 1): "2.0000",
        (19999, 20000): "1.0000",
    }
    df = create_literal_table(spark, expected, "n bigint, d bigint")
    formatted_df = df.withColumn("text", format_fraction(F.col("n"), F.col("d")))
    assert {(n, d): text for n, d, text in formatted_df.collect()} == expected
