"""Load the tables in a data directory as input DataFrames for the analyses."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.execution import run_concurrently, store
from shoplens.operators.catalog import build_product_catalog
from shoplens.operators.cleaning import Cleaning, prune_for_cleaning
from shoplens.operators.purchases import (
    explode_items,
    parse_purchases,
    enrich_with_catalog,
)
from shoplens.sources.tables import read_for_parsing, read_table


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user export for analyses that do not parse the history columns."""
    return read_table(spark, data_dir, "user_records")


def load_users_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user export for analyses that parse the history columns."""
    return read_for_parsing(spark, data_dir, "user_records")


def build_cleaning(
    spark: SparkSession, data_dir: str, *required_columns: str
) -> Cleaning:
    """Build the user export's cleaning pipeline for analyses that need only ``required_columns``."""
    return Cleaning(prune_for_cleaning(users(spark, data_dir), required_columns))


def load_deduplicated_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily feed, deduplicating redelivered rows on ``row_order``."""
    return read_table(spark, data_dir, "user_feed").dropDuplicates(["row_order"])


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_product_catalog(read_table(spark, data_dir, "catalog_entries"))


def items(spark: SparkSession, data_dir: str, table: str = "user_records") -> DataFrame:
    """Return one row per purchased item in the given user table."""
    return explode_items(parse_purchases(read_for_parsing(spark, data_dir, table)))


def facts(spark: SparkSession, data_dir: str, table: str = "user_records") -> DataFrame:
    """Build the item-level fact table from the given user table and the product catalog."""
    items_df, stored_catalog = run_concurrently(
        spark,
        lambda: items(spark, data_dir, table),
        lambda: store(catalog(spark, data_dir)),
    )
    return enrich_with_catalog(items_df, stored_catalog)
