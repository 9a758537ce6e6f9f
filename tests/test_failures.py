"""Fault tolerance tests for task retries and executor loss."""

import pytest
from pyspark import TaskContext

from shoplens.execution import store
from shoplens.operators.cleaning import Cleaning
from shoplens.operators.sequences import sequential_patterns
from shoplens.operators.shop_patterns import mine_rules_for_kind
from shoplens.plans import inputs
from tests.support import force_large_table_paths, get_data_dir, collect_sorted_rows


def fail_first_task_attempt(df):
    """Return the same rows, making each task's first attempt fail after emitting all its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This failure is made up for the test.")

    return df.repartition(2, "row_order").mapInArrow(yield_then_fail, df.schema)


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks."""
    sc = spark.sparkContext
    tracker = sc._jsc.sc().env().mapOutputTracker()
    tracker.removeOutputsOnExecutor(sc._jsc.sc().env().executorId())
    for cached_rdd in sc._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.fixture(scope="module")
def facts(spark):
    return store(inputs.facts(spark, get_data_dir("sf0.001"))).df


def test_retried_tasks_are_not_counted_twice(spark):
    users_df = inputs.users(spark, get_data_dir("sf0.001"))
    assert store(fail_first_task_attempt(users_df)).rows == users_df.count()
    assert collect_sorted_rows(
        Cleaning(fail_first_task_attempt(users_df)).audit()
    ) == collect_sorted_rows(Cleaning(users_df).audit())


@pytest.mark.parametrize(
    "analysis",
    [sequential_patterns, lambda facts_df: mine_rules_for_kind(facts_df, "category")],
)
def test_results_are_unchanged_after_task_failure_and_executor_loss(
    spark, facts, analysis
):
    expected = collect_sorted_rows(analysis(facts))
    with force_large_table_paths(spark, rows_per_task=1000):
        result_df = analysis(fail_first_task_attempt(facts))
        assert collect_sorted_rows(result_df) == expected
        simulate_executor_loss(spark)
        assert collect_sorted_rows(result_df) == expected
