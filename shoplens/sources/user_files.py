"""Read a directory of Parquet files that may have different schemas or be corrupt.

Spark's built-in options silently lose data here: schema merging rejects a column that is bigint in
one file and double in another, and ``ignoreCorruptFiles`` then skips the valid file, or keeps part
of a corrupt one. Every file is therefore validated first, and files are read grouped by schema.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import cached_property, partial
from typing import TypeVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, NumericType, StructField, StructType
from pyspark.sql.pandas.types import from_arrow_schema

from shoplens.execution import Stored, get_checkpoint_dir, run_concurrently, store
from shoplens.functions.columns import column, first_matching_name, is_floating
from shoplens.functions.dates import from_epoch_nanos
from shoplens.operators.combining import lookup, union_tables
from shoplens.operators.ordering import running_totals
from shoplens.sources.filesystem import (
    FileEntry,
    copy_file,
    list_entries,
    literal_path,
    qualify_path,
    create_temp_dir,
)
from shoplens.sources.footers import (
    extract_failed_file_path,
    read_footers,
    scanned_file_name,
)
from shoplens.sources.sinks import write_csv
from shoplens.sources.tables import repartition_small_input

logger = logging.getLogger(__name__)

Result = TypeVar("Result")

# pandas writes a DataFrame's unnamed index to these columns. They are not part of the data.
_PANDAS_INDEX = re.compile(r"__index_level_\d+__")

# Spark skips file names with these prefixes, so hidden files are read from a renamed copy.
_HIDDEN_NAME = "^[_.]"
_COPY_PREFIX = "copy-of-"


class NoUsableFilesError(ValueError):
    """Raised when the input path contains no readable Parquet file."""


class ParquetFiles:
    """A set of Parquet files, each either read in full or logged and listed in ``unreadable``.

    Without ``verify_pages`` only the footers are validated, so corrupt data pages are not detected
    until the rows are read. A file missing any ``required`` column is also treated as unreadable.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: Sequence[FileEntry],
        verify_pages: bool = True,
        required: Sequence[str] = (),
    ):
        self._spark = spark
        checks = {
            f"There is no column {n}.": ~F.array_contains("columns", n)
            for n in required
        }
        footers = store(
            read_footers(spark, files, verify_pages).withColumn(
                "error", F.coalesce("error", first_matching_name(checks))
            ),
            n_files=F.expr("count_if(error IS NULL)"),
            n_numbered=F.expr(
                "count_if(error IS NULL AND array_contains(columns, 'row_order'))"
            ),
            n_rows=F.expr("sum(if(error IS NULL, n_rows, 0))"),
            n_bytes=F.sum("n_bytes"),
        )
        self.n_files, self.n_rows, self._n_bytes = (
            footers.metrics[name] for name in ("n_files", "n_rows", "n_bytes")
        )
        self.are_numbered = footers.metrics["n_numbered"] == self.n_files
        self.n_unreadable = footers.rows - self.n_files
        self.outcomes = footers.df.select("path", "file_name", "error")
        self.unreadable = self.outcomes.where("error IS NOT NULL")
        self._usable = footers.df.where("error IS NULL")
        if self.n_unreadable:
            for skipped in self.unreadable.toLocalIterator():
                logger.warning(
                    "Skipping unreadable file %s: %s", skipped.path, skipped.error
                )

    def report_unreadable(self, output_dir: str) -> None:
        """Write a CSV of the skipped files, if any, to ``unreadable_files`` in ``output_dir``."""
        if self.n_unreadable:
            write_csv(self.unreadable, f"{output_dir}/unreadable_files", ["file_name"])

    def manifest(self) -> DataFrame:
        """Return each readable file's row count and column names, plus the total row count."""
        return self._usable.select(
            "file_name",
            "n_rows",
            F.lit(self.n_rows).cast("bigint").alias("total_rows"),
            F.array_join("columns", ", ").alias("column_names"),
        )

    def read(self, name_column: str | None = None) -> DataFrame:
        """Union all readable files by column name, converting NaN to null.

        Mismatched numeric types are widened; columns with other type conflicts are cast to string
        (JSON for structs). The file name is written to ``name_column``, and to ``source_file`` if
        the file lacks that column. Unless every file has ``row_order``, all rows are numbered by
        file name and row index, so that "first" is deterministic across runs.
        """
        is_hidden = F.col("file_name").rlike(_HIDDEN_NAME)
        groups = defaultdict(list)
        for path, *group_key in self._usable.select(
            "path", "layout", is_hidden
        ).toLocalIterator():
            groups[tuple(group_key)].append(path)
        group_dfs = [
            self._read_group(sorted(paths), *group_key, name_column)
            for group_key, paths in sorted(
                groups.items(), key=lambda group: min(group[1])
            )
        ]
        incompatible_cols = _find_incompatible_columns(group_dfs)
        df = union_tables(
            _cast_to_string(group_df, incompatible_cols) for group_df in group_dfs
        )
        float_cols = [name for name in df.columns if is_floating(df, name)]
        df = df.withColumns(
            {name: F.when(~F.isnan(column(name)), column(name)) for name in float_cols}
        )
        return repartition_small_input(df, self._n_bytes)

    def _read_group(
        self,
        paths: Sequence[str],
        schema_bytes: bytes,
        is_hidden: bool,
        name_column: str | None,
    ) -> DataFrame:
        file_name = scanned_file_name()
        if is_hidden:
            paths = self._visible_copies(paths)
            file_name = F.substr(file_name, F.lit(len(_COPY_PREFIX) + 1))

        schema = pa.ipc.read_schema(pa.py_buffer(schema_bytes))
        reader = self._spark.read
        # Spark rejects the nanosecond timestamps that pandas writes, but can read them as int64.
        ns_cols = [
            f.name
            for f in schema
            if pa.types.is_timestamp(f.type) and f.type.unit == "ns"
        ]
        if ns_cols:
            fields = (
                f.with_type(pa.int64()) if f.name in ns_cols else f for f in schema
            )
            reader = reader.schema(
                from_arrow_schema(pa.schema(fields), prefer_timestamp_ntz=True)
            )
        df = reader.parquet(*map(literal_path, paths))
        if name_column:
            df = df.withColumn(name_column, file_name)
        df = self._with_lineage(df, file_name)
        return df.drop(*filter(_PANDAS_INDEX.fullmatch, schema.names)).withColumns(
            {name: from_epoch_nanos(column(name)) for name in ns_cols}
            | {
                field.name: F.lit(None)
                for field in schema
                if pa.types.is_null(field.type)
            }
        )

    def _visible_copies(self, paths: Sequence[str]) -> list[str]:
        temp_dir = create_temp_dir(self._spark, get_checkpoint_dir(self._spark))
        copy_paths = [
            f"{temp_dir}/{_COPY_PREFIX}{path.rpartition('/')[2]}" for path in paths
        ]
        copy_tasks = (
            partial(copy_file, self._spark, *pair) for pair in zip(paths, copy_paths)
        )
        run_concurrently(self._spark, *copy_tasks)
        return copy_paths

    def _with_lineage(self, df: DataFrame, file_name: Column) -> DataFrame:
        if "source_file" not in df.columns:
            df = df.select(file_name.alias("source_file"), "*")
        if self.are_numbered:
            return df
        indexed_df = df.withColumns(
            {"_file": file_name, "_row": F.col("_metadata.row_index")}
        )
        return lookup(indexed_df, self._first_rows, ["_file"]).select(
            F.expr("_first_row + _row AS row_order"),
            *map(column, df.drop("row_order").columns),
        )

    @cached_property
    def _first_rows(self) -> Stored:
        """The global row offset of each file, with files sorted by name."""
        counts_df = self._usable.select("file_name", "n_rows")
        totals_df = running_totals(
            counts_df, self.n_files, ["file_name"], {"upto": "n_rows"}
        )
        return store(
            totals_df.selectExpr("file_name AS _file", "upto - n_rows AS _first_row")
        )


class UserFiles(ParquetFiles):
    """A single Parquet file, or the top-level '.parquet' files in a directory.

    At least one file must be readable.
    """

    def __init__(self, spark: SparkSession, path: str, verify_pages: bool = True):
        qualified_path = qualify_path(spark, path)
        files = [
            entry
            for entry in list_entries(spark, path)
            if entry.is_file
            and (entry.name.endswith(".parquet") or entry.path == qualified_path)
        ]
        super().__init__(spark, files, verify_pages)
        if not self.n_files:
            raise NoUsableFilesError(f"There is no readable Parquet file at {path}.")
        logger.info(
            "%s holds %d rows in %d readable files.", path, self.n_rows, self.n_files
        )


def run_on_readable_files(
    spark: SparkSession,
    path: str,
    job: Callable[[UserFiles], Result],
    verify_pages: bool = False,
) -> Result:
    """Run a job on the files at ``path``, avoiding an upfront validation scan by default.

    If the job fails on a file, all pages are verified and the job is retried without the corrupt
    files, so it must leave no partial output on failure. Corruption in columns that the job does
    not read is harmless, and is detected only with ``verify_pages``.
    """
    files = UserFiles(spark, path, verify_pages)
    try:
        return job(files)
    except (PySparkException, Py4JJavaError) as exc:
        if verify_pages or not extract_failed_file_path(exc):
            raise
        verified_files = UserFiles(spark, path)
        if verified_files.n_unreadable == files.n_unreadable:
            raise
    return job(verified_files)


def _find_incompatible_columns(dfs: Iterable[DataFrame]) -> set[str]:
    """Return columns whose types conflict (e.g. numeric vs. string) or are void in every input."""
    types_by_column = defaultdict(set)
    for field in (field for df in dfs for field in df.schema):
        is_numeric = isinstance(field.dataType, NumericType)
        types_by_column[field.name].add(
            "number" if is_numeric else field.dataType.simpleString()
        )
    return {
        name for name, dtypes in types_by_column.items() if len(dtypes - {"void"}) != 1
    }


def _cast_to_string(df: DataFrame, columns: Collection[str]) -> DataFrame:
    def to_string(field: StructField) -> Column:
        if isinstance(field.dataType, (StructType, ArrayType, MapType)):
            return F.to_json(column(field.name), {"ignoreNullFields": "false"})
        return column(field.name).cast("string")

    return df.withColumns(
        {f.name: to_string(f) for f in df.schema if f.name in columns}
    )
