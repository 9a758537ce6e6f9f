"""Data quality analyses of the user export."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.domain import VALUE_MEASURES
from shoplens.execution import new_scratch_path
from shoplens.jobs.quality_assessment import QualityAssessment, assess_quality
from shoplens.operators import consistency, duplicates, outliers, quality
from shoplens.operators.histories import extract_value_measures
from shoplens.plans import inputs
from shoplens.sources.tables import table_path

_MEASURES = ("age", *VALUE_MEASURES)


def _select_column_counts(counted: DataFrame) -> DataFrame:
    return counted.selectExpr("subject AS column_name", "count", "pct")


def quality_assessment_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile, clean and re-profile; publish the data and diagnostics, and return both profiles."""
    output_dir = output_dir or new_scratch_path(spark, "quality-assessment")
    return assess_quality(spark, table_path(data_dir, "user_records"), output_dir).table


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile size, missing values, duplicates, outliers, genders, and invalid ages, emails and JSON."""
    return quality.quality_profile(inputs.load_users_for_parsing(spark, data_dir))


def quality_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each data quality issue before and after cleaning."""
    return quality.compare_quality_profiles(
        QualityAssessment(inputs.load_users_for_parsing(spark, data_dir)).profiles
    )


def quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality checks per input file to identify bad files."""
    return quality.quality_by_file(inputs.load_users_for_parsing(spark, data_dir))


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's name and type, along with the table size."""
    return quality.table_summary(inputs.users(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and NaN values in each column that has any."""
    return _select_column_counts(quality.missing_values(inputs.users(spark, data_dir)))


def duplicate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that duplicate an earlier row's user name, full name and email."""
    return duplicates.duplicate_stats(inputs.users(spark, data_dir))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ages outside the valid range."""
    users = inputs.users(spark, data_dir)
    return _select_column_counts(
        quality.count_failures(users, quality.age_checks(users))
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each distinct ``gender`` value."""
    return quality.count_distinct_values(inputs.users(spark, data_dir), "gender")


def invalid_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emails that are null or lack an '@'."""
    users = inputs.users(spark, data_dir)
    return _select_column_counts(
        quality.count_failures(users, quality.email_checks(users))
    )


def invalid_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid JSON values in each history column."""
    users = inputs.load_users_for_parsing(spark, data_dir)
    return _select_column_counts(
        quality.count_failures(users, quality.json_checks(users))
    )


def invalid_json_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every invalid JSON value in the history columns so it can be fixed upstream."""
    return quality.find_invalid_json_cells(
        inputs.load_users_for_parsing(spark, data_dir)
    )


def outlier_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, IQR fences and outlier counts for age and the five value measures."""
    return outliers.outlier_stats(
        extract_value_measures(inputs.load_users_for_parsing(spark, data_dir)),
        _MEASURES,
    )


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR fences from approximate quartiles, for high-cardinality measures."""
    measures_df = extract_value_measures(inputs.load_users_for_parsing(spark, data_dir))
    return outliers.approx_outlier_stats(measures_df, _MEASURES).drop("pct")


def repeated_outlier_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove income outliers iteratively until no new ones appear, and report each pass."""
    return outliers.trim_outliers_iteratively(inputs.users(spark, data_dir), "income")


def conflicting_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose rows conflict on name, email, gender, country, phone or registration date."""
    return consistency.find_conflicting_profiles(inputs.users(spark, data_dir))


def contradictory_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases whose stated category, price or date conflicts with their items or buyer."""
    users = inputs.load_users_for_parsing(spark, data_dir)
    return consistency.find_inconsistent_purchases(
        users, inputs.catalog(spark, data_dir)
    )
