"""Skew-tolerant joins, unions across different schemas, and small literal tables."""

import math
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from shoplens.execution import (
    Stored,
    get_broadcast_threshold,
    rows_per_task,
    store,
    get_stream_salt_count,
)
from shoplens.functions.columns import column

_HOT_KEY_BYTES = 24
# This many hot keys take less space than a serialised task, so they are always safe to broadcast.
_SMALL_HOT_KEY_COUNT = 1000


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side values, such as column names or band labels."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    tables = list(tables)
    if not tables:
        raise ValueError("There are no tables to stack.")
    if len(tables) == 1:
        return tables[0]
    middle = len(tables) // 2
    return union_tables(tables[:middle]).unionByName(
        union_tables(tables[middle:]), allowMissingColumns=True
    )


def union_labelled(label_column: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, prepending ``label_column`` with each table's name."""
    return union_tables(
        df.select(F.lit(name).alias(label_column), "*") for name, df in tables.items()
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared key names, treating nulls as equal."""
    aliases = {key: f"_right_{position}" for position, key in enumerate(keys)}
    # If one side is non-nullable, plain equality is equivalent and produces a shorter join key.
    non_nullable = {field.name for field in right.schema if not field.nullable}
    conditions = [
        (
            column(key) == F.col(alias)
            if key in non_nullable
            else column(key).eqNullSafe(F.col(alias))
        )
        for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def lookup(
    df: DataFrame, table: DataFrame | Stored, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Apply ``null_safe_join`` to a large, possibly skewed ``df`` and a lookup ``table``.

    The lookup table is materialised and broadcast if it is small. Otherwise the keys of ``df``
    are counted, and each hot key is salted across as many tasks as it needs. Keys cannot be
    counted on a stream, so streaming input is salted uniformly.
    """
    stored = table if isinstance(table, Stored) else store(table)
    if stored.is_small:
        return null_safe_join(df, stored.for_join(), keys, how)

    key_hash = F.xxhash64(*map(column, keys))
    if df.isStreaming:
        hot_keys, min_salts = None, get_stream_salt_count(df.sparkSession)
    else:
        hot_keys, min_salts = _find_hot_keys(df, key_hash)
    if hot_keys is None and min_salts == 1:
        return null_safe_join(df, stored.df, keys, how)

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        if hot_keys is not None:
            side = side.join(
                F.broadcast(hot_keys), key_hash == F.col("_hot_key"), "left"
            )
        return side.withColumn("_salt", salt).drop("_hot_key", "_ways")

    n_salts = (
        F.lit(min_salts) if hot_keys is None else F.coalesce("_ways", F.lit(min_salts))
    )
    # Derive the salt from the row's content so partitioning is deterministic across task retries.
    hashable_columns = (
        column(name) for name, data_type in df.dtypes if "map<" not in data_type
    )
    row_salt = F.pmod(F.xxhash64(*hashable_columns), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    joined = null_safe_join(
        add_salt(df, row_salt), add_salt(stored.df, all_salts), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def _find_hot_keys(df: DataFrame, key_hash: Column) -> tuple[DataFrame | None, int]:
    """Return a broadcastable table of salt counts per hot key, and the salt count for other keys.

    If there are too many hot keys to broadcast, the salt count for all keys is raised so that few
    keys need more.
    """
    spark = df.sparkSession
    hot_keys = store(
        df.groupBy(key_hash.alias("_hot_key"))
        .agg(F.ceil(F.count("*") / rows_per_task(spark)).alias("_ways"))
        .where("_ways > 1"),
        ways=F.sum("_ways"),
    )
    if not hot_keys.rows:
        return None, 1
    max_hot_keys = max(
        get_broadcast_threshold(spark) // _HOT_KEY_BYTES, _SMALL_HOT_KEY_COUNT
    )
    min_salts = (
        1
        if hot_keys.rows <= max_hot_keys
        else math.ceil(hot_keys.metrics["ways"] / max_hot_keys)
    )
    return hot_keys.df.where(F.col("_ways") > min_salts), min_salts
