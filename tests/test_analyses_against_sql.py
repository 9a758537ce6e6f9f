"""Check that every deterministic analysis matches its reference SQL query in DuckDB."""

from importlib import import_module

import pytest

from shoplens.cli import get_analyses
from tests import odd_shop
from tests.support import (
    force_large_table_paths,
    assert_matches_sql,
    get_data_dir,
    run_cases_concurrently,
)

ANALYSES = get_analyses()

SQL_STATEMENT_NAMES = {
    "quality_assessment_job": "QUALITY_BEFORE_AND_AFTER",
    "distribution_report_job": "DISTRIBUTION_SUMMARY",
    "high_value_export_job": "HIGH_VALUE_EXPORT",
}

# Approximations, samples, models and one result with a data-dependent schema are tested separately.
ANALYSES_WITHOUT_SQL = {
    "approx_density_curve",
    "approx_distinct_buyers",
    "approx_frequent_itemsets",
    "approx_outlier_fences",
    "category_demand_forecast",
    "drop_sparse_columns",
    "fuzzy_duplicate_users",
    "high_value_lookalikes",
    "next_category_model",
    "refund_risk_model",
    "sample_rows",
    "sampled_numeric_summary",
    "user_value_clusters",
}
ANALYSES_WITH_SQL = [name for name in ANALYSES if name not in ANALYSES_WITHOUT_SQL]

ANALYSES_NEEDING_OTHER_LAYOUTS = {
    "coerce_types",
    "nested_purchase_facts",
    "union_user_layouts",
}


def assert_analysis_matches_sql(spark, name, data_dir):
    statements = vars(import_module(f"{ANALYSES[name].__module__}_sql"))
    statement = statements[SQL_STATEMENT_NAMES.get(name, name.upper())]
    assert_matches_sql(ANALYSES[name](spark, data_dir), statement, data_dir)


@pytest.fixture(scope="class")
def comparisons(request, spark, tmp_path_factory):
    data_dirs = {
        "sample": get_data_dir("sf0.01"),
        "odd": odd_shop.write(spark, tmp_path_factory.mktemp("odd")),
    }
    yield from run_cases_concurrently(
        request,
        lambda name, data: assert_analysis_matches_sql(spark, name, data_dirs[data]),
    )


class TestAnalyses:
    @pytest.mark.parametrize(
        ("name", "data"),
        [(name, "sample") for name in ANALYSES_WITH_SQL]
        + [
            (name, "odd")
            for name in ANALYSES_WITH_SQL
            if name not in ANALYSES_NEEDING_OTHER_LAYOUTS
        ],
    )
    def test_result_matches_reference_sql(self, comparisons, name, data):
        comparisons[name, data].result()


@pytest.mark.parametrize(
    ("name", "rows_per_task"),
    [
        ("duplicate_rows", 20),
        ("feed_drift", 200),
        ("high_value_by_country", 60),
        ("income_by_group", 100),
        ("later_purchase_pairs", 400),
        ("linked_accounts", 10),
        ("outlier_stats", 200),
        ("purchase_facts", 10),
        ("rule_recommendations", 30),
        ("sequential_patterns", 400),
    ],
)
def test_large_table_paths_match_reference_sql(spark, name, rows_per_task):
    with force_large_table_paths(spark, rows_per_task):
        assert_analysis_matches_sql(spark, name, get_data_dir("sf0.001"))
