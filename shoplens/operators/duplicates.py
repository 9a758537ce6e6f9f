"""Exact deduplication by key. Keys are compared null-safely and the first row is kept."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.domain import IDENTITY_COLUMNS
from shoplens.functions.columns import column
from shoplens.functions.ratios import percent
from shoplens.operators.combining import lookup


def deduplicate(
    df: DataFrame,
    keys: Sequence[str] = IDENTITY_COLUMNS,
    order_by: str | Column = "row_order",
    **aggregates: Column,
) -> DataFrame:
    """Keep the first row per key, ordered by ``order_by``. Also supports streaming DataFrames.

    Implemented as an aggregation, so each task reduces a key's duplicates to one row before the
    shuffle. ``aggregates`` are computed over all rows of the key and add or replace columns.
    """
    value_columns = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    first_rows = df.groupBy(*map(column, keys)).agg(
        F.min_by(F.struct(*map(column, value_columns)), order_by).alias("_first"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    output_columns = dict.fromkeys([*df.columns, *aggregates])
    return first_rows.select("*", "_first.*").select(*map(column, output_columns))


def duplicate_rows(
    users: DataFrame, keys: Sequence[str] = IDENTITY_COLUMNS
) -> DataFrame:
    """Return the rows ``deduplicate`` removes, with ``kept_row_order`` and ``kept_id`` added."""
    duplicate_keys = (
        users.groupBy(*keys)
        .agg(
            F.min("row_order").alias("kept_row_order"),
            F.min_by("id", "row_order").alias("kept_id"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .drop("copies")
    )
    return lookup(users, duplicate_keys, keys, "inner").filter(
        "row_order != kept_row_order"
    )


def duplicate_stats(df: DataFrame, keys: Sequence[str] = IDENTITY_COLUMNS) -> DataFrame:
    """Return one row with the count and percentage of duplicates, excluding first occurrences."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("copies"))
    n_dupes = F.coalesce(F.sum(F.col("copies") - 1), F.lit(0))
    return key_counts.agg(
        n_dupes.alias("count"), percent(n_dupes, F.sum("copies")).alias("pct")
    )
