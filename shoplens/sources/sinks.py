"""Output writers. Executors write the part files, and existing paths are never overwritten."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.execution import Stored
from shoplens.sources.filesystem import literal_path, write_and_maybe_commit

BYTE_ORDER_MARK = "\ufeff"

# Spreadsheet-compatible RFC 4180: quotes are escaped by doubling and whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(
    table: DataFrame | Stored, path: str, order_by: Sequence[str | Column] = ()
) -> bool:
    """Write CSV with a header and a byte order mark, which spreadsheets need to show Chinese text.

    ``order_by`` sorts globally across part files. An empty table produces no output. Returns
    whether anything was written.
    """
    df = table.df if isinstance(table, Stored) else table
    df = df.orderBy(*order_by) if order_by else df
    df = df.withColumnRenamed(df.columns[0], BYTE_ORDER_MARK + df.columns[0])
    if isinstance(table, Stored):
        if table.rows:
            df.write.options(**_CSV_DIALECT).csv(path)
        return table.rows > 0

    def write_and_count(staging_path: str) -> bool:
        observation = Observation()
        df.observe(observation, F.count("*").alias("n")).write.options(
            **_CSV_DIALECT
        ).csv(staging_path)
        return observation.get["n"] > 0

    return write_and_maybe_commit(df.sparkSession, path, write_and_count)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by ``write_csv``, distinguishing empty strings from nulls."""
    reader = spark.read.options(
        **_CSV_DIALECT, multiLine=True, lineSep="\n", nullValue="\0"
    )
    return reader.schema(schema).csv(literal_path(path))


def write_json(table: DataFrame, path: str) -> None:
    """Write UTF-8 JSON Lines, including null fields."""
    table.write.json(path, ignoreNullFields=False)


def write_parquet(table: DataFrame, path: str) -> DataFrame:
    """Write Parquet and read it back, so that downstream steps avoid recomputing the table."""
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(literal_path(path))


def write_listings(listings_df: DataFrame, path: str) -> None:
    """Write each listing's entries in order as UTF-8 text, partitioned into ``listing=<name>``."""
    (
        listings_df.orderBy("listing", "position")
        .select(
            "listing", F.concat_ws("\n", "pattern_line", "metric_line").alias("entry")
        )
        .write.partitionBy("listing")
        .text(path)
    )
