"""Normalize the user tables to a single flat, typed schema."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoplens.domain import LOGIN_MEASURES, PURCHASE_MEASURES, VALUE_MEASURES
from shoplens.execution import run_concurrently, new_scratch_path
from shoplens.operators import cleaning, coercion, histories
from shoplens.operators.combining import union_labelled
from shoplens.plans import inputs
from shoplens.sources.tables import read_for_parsing, read_table
from shoplens.sources.versions import publish


def coerce_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the current and legacy exports with coerced types and return the coercion decisions."""
    table_names = ("user_records", "user_legacy")
    with publish(
        spark, output_dir or new_scratch_path(spark, "typed-users")
    ) as run_dir:

        def coerce_and_write(name: str) -> DataFrame:
            coerced = coercion.coerce_types(read_table(spark, data_dir, name))
            coerced.table.write.parquet(f"{run_dir}/{name}")
            return coerced.decisions

        decisions = run_concurrently(
            spark, *(partial(coerce_and_write, name) for name in table_names)
        )
    return union_labelled("table_name", dict(zip(table_names, decisions)))


def union_user_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the value measures of the current, legacy and nested exports."""
    measures_by_layout = {
        name: histories.extract_normalized_measures(
            read_for_parsing(spark, data_dir, name)
        )
        for name in ("user_records", "user_legacy", "user_nested")
    }
    return union_labelled("layout", measures_by_layout).select(
        "layout",
        "row_order",
        "id",
        "age",
        "credit_score",
        *VALUE_MEASURES,
        "purchase_category",
    )


def login_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each row's average session duration and login count."""
    features = histories.extract_login_features(
        inputs.load_users_for_parsing(spark, data_dir)
    )
    return features.select("row_order", "id", *LOGIN_MEASURES)


def purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each row's category label, item count and average price."""
    features = histories.extract_purchase_features(
        inputs.load_users_for_parsing(spark, data_dir)
    )
    return features.select("row_order", "id", "purchase_category", *PURCHASE_MEASURES)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse registration date and last login as timestamps; unparseable values become null."""
    parsed = cleaning.parse_dates(inputs.users(spark, data_dir))
    return parsed.select("row_order", "id", "registration_date", "last_login")
