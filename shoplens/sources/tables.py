"""Readers for named Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.filesystem import total_bytes

# Spark's minimum input split size. With less data than this per core, some cores stay idle.
_MIN_SPLIT_BYTES = 4 * 2**20

# From this input size on, parsing costs more than the shuffle needed to parallelise it.
_MIN_REPARTITION_BYTES = 2**20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a user table and apply ``repartition_small_input`` to parallelise JSON parsing."""
    return repartition_small_input(
        read_table(spark, data_dir, name),
        total_bytes(spark, table_path(data_dir, name)),
    )


def repartition_small_input(users_df: DataFrame, n_bytes: int) -> DataFrame:
    """Repartition an input with few splits across all cores.

    Large inputs already have enough splits and tiny ones are not worth a shuffle, so both are
    returned unchanged.
    """
    n_cores = users_df.sparkSession.sparkContext.defaultParallelism
    if _MIN_REPARTITION_BYTES <= n_bytes < n_cores * _MIN_SPLIT_BYTES:
        return users_df.repartition(n_cores, "row_order")
    return users_df
