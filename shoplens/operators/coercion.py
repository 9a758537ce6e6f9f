"""Cast columns to their target types without losing values to failed casts."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from shoplens.functions.columns import column, is_floating, is_missing, existing_columns
from shoplens.operators.combining import create_literal_table

# Target types for the user table's columns.
TARGET_TYPES = {
    "id": "int",
    "age": "int",
    "income": "bigint",
    "is_active": "boolean",
    "credit_score": "int",
}

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_DECISION_SCHEMA = (
    "column_name string, source_type string, result_type string, "
    "n_failed bigint, n_truncated bigint"
)


class CoercionResult(NamedTuple):
    table: DataFrame
    decisions: DataFrame


def coerce_types(
    df: DataFrame, target_types: Mapping[str, str] = TARGET_TYPES
) -> CoercionResult:
    """Cast each listed column if all its values can be cast; leave other columns unchanged.

    Fractions are truncated toward zero, NaN becomes null and integers never overflow. All columns
    are checked in one scan, and ``decisions`` reports the failed and truncated counts for each.
    """
    casts = {
        name: _try_cast_column(df, name, target_types[name])
        for name in existing_columns(df, target_types)
    }
    count_exprs = (
        F.array(
            F.count_if(value.isNull() & ~is_missing(df, name)),
            F.count_if(value.isNotNull() & _is_truncated(df, name, target_types[name])),
        )
        for name, value in casts.items()
    )
    cast_stats = dict(zip(casts, df.agg(*count_exprs).first())) if casts else {}

    source_types = dict(df.dtypes)
    decisions = [
        (
            name,
            source_types[name],
            source_types[name] if n_failed else target_types[name],
            n_failed,
            n_truncated,
        )
        for name, (n_failed, n_truncated) in cast_stats.items()
    ]
    safe_casts = {
        name: casts[name] for name, (n_failed, _) in cast_stats.items() if not n_failed
    }
    return CoercionResult(
        df.withColumns(safe_casts),
        create_literal_table(df.sparkSession, decisions, _DECISION_SCHEMA),
    )


def _try_cast_column(df: DataFrame, name: str, target_type: str) -> Column:
    """Cast a column to ``target_type``, returning null for missing or uncastable values."""
    value = column(name)
    if not is_floating(df, name):
        return value.try_cast(target_type)
    # Spark's range check uses doubles, where 2^63 equals the maximum bigint and would be accepted.
    is_castable = value < float(2**63) if target_type == "bigint" else ~F.isnan(value)
    return F.when(is_castable, value.try_cast(target_type))


def _is_truncated(df: DataFrame, name: str, target_type: str) -> Column:
    if target_type in _INTEGER_TYPES and isinstance(
        df.schema[name].dataType, FractionalType
    ):
        return column(name) % 1 != 0
    return F.lit(False)
