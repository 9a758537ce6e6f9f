"""The cleaned user table, its audit report, and individual cleaning steps run on the raw export."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.domain import DATE_COLUMNS, IDENTITY_COLUMNS
from shoplens.execution import new_scratch_path
from shoplens.jobs.quality_assessment import write_cleaned
from shoplens.operators import cleaning, duplicates, linking
from shoplens.operators.cleaning import Cleaning
from shoplens.operators.quality import data_columns
from shoplens.plans import inputs
from shoplens.sources.versions import publish


def clean_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned table and return it with any dropped columns restored as nulls."""
    cleaning_result = Cleaning(inputs.users(spark, data_dir))
    with publish(
        spark, output_dir or new_scratch_path(spark, "cleaned-users")
    ) as run_dir:
        written_df = write_cleaned(cleaning_result, run_dir)
    return cleaning_result.in_full_layout(written_df).drop("source_file")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report affected counts per step, outlier bounds, and table shape before and after cleaning."""
    users = inputs.users(spark, data_dir)
    pruned_df = cleaning.prune_for_cleaning(
        users, ["age", *DATE_COLUMNS], data_columns(users)
    )
    return Cleaning(pruned_df).audit()


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows removed by cleaning, each with its rejection reason."""
    return inputs.build_cleaning(spark, data_dir, "source_file", "id").rejects()


def deduplicate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on user name, full name and email, keeping the first row."""
    return duplicates.deduplicate(inputs.users(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows removed by deduplication, each with a reference to the retained row."""
    users = inputs.users(spark, data_dir)
    return duplicates.duplicate_rows(users.select("row_order", "id", *IDENTITY_COLUMNS))


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the export's columns that have more than 10% missing values."""
    return cleaning.drop_sparse_columns(inputs.users(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with a missing income, login history or purchase history."""
    complete_df = cleaning.drop_incomplete_rows(inputs.users(spark, data_dir))
    return complete_df.select(
        "row_order", "id", "income", "login_history", "purchase_history"
    )


def null_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's age, with outliers set to null."""
    return cleaning.null_outliers(inputs.users(spark, data_dir)).select(
        "row_order", "id", "age"
    )


def drop_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows whose income is an outlier."""
    filtered_df = cleaning.drop_outlier_rows(inputs.users(spark, data_dir))
    return filtered_df.select("row_order", "id", "income")


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user ids into connected components by shared email or phone number."""
    return linking.linked_accounts(inputs.users(spark, data_dir))


def fuzzy_duplicate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate users whose name or email is spelled differently."""
    return linking.fuzzy_duplicate_users(inputs.users(spark, data_dir))
