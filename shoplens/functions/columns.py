"""Column helpers for DataFrames whose schema is only known at read time."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quote_identifier(name))


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that exist in ``df``, preserving their order."""
    columns = set(df.columns)
    return [name for name in names if name in columns]


def numeric_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that exist in ``df`` and have a numeric type."""
    return [
        name
        for name in existing_columns(df, names)
        if isinstance(df.schema[name].dataType, NumericType)
    ]


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (FloatType, DoubleType))


def is_missing(df: DataFrame, name: str) -> Column:
    """Return true where the column is null or NaN. Empty strings do not count as missing."""
    value = column(name)
    return value.isNull() | F.isnan(value) if is_floating(df, name) else value.isNull()


def as_double(name: str) -> Column:
    """Cast the column to double, replacing NaN with null as Spark orders NaN above all numbers."""
    return F.expr(f"nanvl(try_cast({quote_identifier(name)} AS DOUBLE), NULL)")


def to_name_value_array(df: DataFrame, names: Iterable[str]) -> Column:
    """Build an array of (``column_name``, ``value``) string structs. Missing values become null."""
    entries = (
        F.struct(
            F.lit(name), F.when(~is_missing(df, name), column(name).cast("string"))
        )
        for name in names
    )
    return F.array(*entries).cast("array<struct<column_name: string, value: string>>")


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none matches."""
    branches = (F.when(condition, name) for name, condition in conditions.items())
    return F.coalesce(*branches, F.lit(None).cast("string"))


def map_values(key_column: str, mapping: Mapping[str, object]) -> Column:
    """Look up each value of ``key_column`` in ``mapping``, returning null if it is not found."""
    branches = (
        F.when(column(key_column) == key, F.lit(value))
        for key, value in mapping.items()
    )
    return F.coalesce(*branches, F.lit(None))


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns, ensuring each is evaluated exactly once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression into the
    predicate. It cannot do this through a generator, so the columns are emitted with ``inline``.
    Filters on other columns are still pushed down to the scan.
    """
    struct_col = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.drop(*columns).select("*", F.inline(F.array(struct_col)))
