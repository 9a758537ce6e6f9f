"""Tests for physical plan properties that affect scalability but are not visible in query results."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shoplens.cli import get_analyses
from shoplens.operators.ordering import running_totals
from shoplens.operators.segments import high_value_users
from shoplens.plans import inputs
from tests.support import force_large_table_paths, get_data_dir


@pytest.fixture
def plans_of(spark, monkeypatch, capsys):
    """Return a function that captures an analysis's checkpoint and write plans, then its final plan."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    original_write_parquet = DataFrameWriter.parquet

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return original_checkpoint(df)

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        original_write_parquet(writer, path)

    def capture_plans(analysis_name):
        capsys.readouterr()
        get_analyses()[analysis_name](spark, get_data_dir("sf0.01")).explain(
            "formatted"
        )
        return capsys.readouterr().out

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return capture_plans


@pytest.mark.parametrize(
    "name",
    [
        "category_rules",
        "cleaning_rejects",
        "density_curve",
        "frequent_purchase_sequences",
        "high_value_by_country",
        "quality_profile",
        "sequential_patterns",
    ],
)
def test_plan_has_no_cross_join_python_udf_or_percentile_aggregate(plans_of, name):
    assert not re.search(
        r"Cartesian|NestedLoop|EvalPython|percentile\(", plans_of(name)
    )


def test_facts_parse_history_once_and_prune_other_columns(plans_of):
    plan = plans_of("refund_rates").split("== Physical Plan ==")[-1]
    assert plan.count("parseJson") == 1
    assert "ReadSchema: struct<purchase_history:string>" in plan
    assert "BroadcastHashJoin" in plan


def test_catalog_above_threshold_is_not_broadcast(spark, plans_of):
    with force_large_table_paths(spark, rows_per_task=10**6):
        assert "Broadcast" not in plans_of("refund_rates")


def test_deduplication_uses_partial_aggregation_before_shuffle(plans_of):
    plan = plans_of("deduplicate_users")
    assert "partial_min_by" in plan and "Window" not in plan


def test_high_value_filters_run_before_unrelated_json_parsing(spark, capsys):
    users_df = inputs.users(spark, get_data_dir("sf0.01"))
    high_value_users(
        users_df, {"income": 11.5, "login_count": 22.5, "avg_price": 33.5}
    ).explain()
    steps_top_down = re.findall(r"parseJson|> \d\d\.5", capsys.readouterr().out)
    assert steps_top_down[:5] == [
        "> 33.5",
        "parseJson",
        "> 22.5",
        "parseJson",
        "> 11.5",
    ]


def test_running_totals_balance_skewed_group_across_partitions(spark):
    skewed_df = spark.range(40_000).withColumn("kind", F.lit("hot"))
    with force_large_table_paths(spark, rows_per_task=4000):
        totals_df = running_totals(
            skewed_df, 40_000, ["id"], {"place": "1"}, by=["kind"]
        )
        partition_ids = (
            totals_df.filter("place = id + 1").select(F.spark_partition_id()).collect()
        )
    assert len(partition_ids) == 40_000
    assert max(Counter(partition_ids).values()) < 6000


def test_running_totals_shuffle_rows_once(spark, capsys):
    df = spark.range(1000).withColumn("payload", F.col("id") * 2)
    with force_large_table_paths(spark, rows_per_task=100):
        running_totals(df, 1000, ["id"], {"place": "1"}).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert sum("payload" in columns for columns in exchange_inputs) == 1


def test_running_totals_sort_before_adding_sum_columns(spark, capsys):
    sum_exprs = {f"sum_{n}": f"id % {n + 2}" for n in range(20)}
    with force_large_table_paths(spark, rows_per_task=500):
        running_totals(spark.range(1000), 1000, ["id"], sum_exprs).explain("formatted")
    assert re.findall(r"\) Sort\nInput \[(\d+)\]: \[id#", capsys.readouterr().out) == [
        "2"
    ]


def test_running_totals_use_smaller_partitions_for_many_sum_columns(spark):
    sum_exprs = {f"times_{n}": str(n) for n in range(20)}
    with force_large_table_paths(spark, rows_per_task=4000):
        totals_df = running_totals(spark.range(8000), 8000, ["id"], sum_exprs)
        partition_ids = (
            totals_df.filter("times_19 = 19 * (id + 1)")
            .select(F.spark_partition_id())
            .collect()
        )
    assert len(partition_ids) == 8000
    assert max(Counter(partition_ids).values()) < 1200


def test_outlier_bounds_read_only_required_columns(plans_of):
    (bounds_plan,) = (
        plan for plan in plans_of("clean_users").split("== Phys") if "measure#" in plan
    )
    read_schema = re.search(r"ReadSchema: struct<(.*)>", bounds_plan)[1]
    assert set(re.findall(r"(\w+):", read_schema)) == {"age", "income", "_missing"}


def test_quality_job_scans_raw_table_three_times(plans_of):
    assert (
        len(re.findall(r"Location: .*user_records", plans_of("quality_assessment_job")))
        == 3
    )
