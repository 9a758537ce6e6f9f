"""Analyses that identify high-value users and compare them with other users."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.domain import HISTORY_COLUMNS, VALUE_MEASURES
from shoplens.execution import run_concurrently, new_scratch_path
from shoplens.jobs.high_value_export import export_high_value_users
from shoplens.operators import loyalty, sales, segments
from shoplens.operators.correlations import compute_correlations
from shoplens.operators.histories import extract_value_measures
from shoplens.operators.segments import HighValueSegment
from shoplens.plans import inputs
from shoplens.sources.tables import table_path


def _build_segment(spark: SparkSession, data_dir: str) -> HighValueSegment:
    return HighValueSegment(inputs.load_users_for_parsing(spark, data_dir))


def high_value_export_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the high-value rows and their report as CSV, and return the exported rows."""
    output_dir = output_dir or new_scratch_path(spark, "high-value-export")
    return export_high_value_users(
        spark, table_path(data_dir, "user_records"), output_dir
    ).table


def value_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the means of the five value measures, which a high-value row must exceed."""
    return _build_segment(spark, data_dir).threshold_table()


def high_value_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that exceed all five thresholds, with their value measures."""
    return _build_segment(spark, data_dir).members.select(
        "row_order", "id", *VALUE_MEASURES
    )


def drop_sensitive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user records without the full name, email and address columns."""
    return segments.drop_sensitive_columns(inputs.users(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment's thresholds, row count and percentage of all rows."""
    return _build_segment(spark, data_dir).summary()


def segment_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for age and the value measures within the segment."""
    return segments.describe_segment(_build_segment(spark, data_dir).members)


def high_value_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high-value rows per country, using both global and per-country thresholds."""
    return segments.segment_by_group(
        inputs.load_users_for_parsing(spark, data_dir), "country"
    )


def high_value_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare segment membership before and after data cleaning."""
    cleaned_df = inputs.build_cleaning(spark, data_dir, *HISTORY_COLUMNS).cleaned
    return segments.compare_segment_membership(
        inputs.load_users_for_parsing(spark, data_dir), cleaned_df
    )


def high_value_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare purchases, spend and refunds by category for high-value and other users."""
    facts_df, segment = run_concurrently(
        spark,
        lambda: inputs.facts(spark, data_dir),
        lambda: _build_segment(spark, data_dir),
    )
    return sales.segment_category_mix(facts_df, segment.members)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment users by the recency, frequency and monetary value (RFM) of their purchases."""
    return loyalty.rfm_segments(inputs.facts(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of the five value measures, which drive the segment's size."""
    return compute_correlations(
        extract_value_measures(inputs.load_users_for_parsing(spark, data_dir)),
        VALUE_MEASURES,
    )
