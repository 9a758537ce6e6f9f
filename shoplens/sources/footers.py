"""Read the footers of a delivery's Parquet files and optionally verify their data pages.

This runs on the executors unless the input is very small. Python tasks cannot use Hadoop file
systems, so they use Arrow's. If Arrow cannot access the files, Spark loads their bytes with the
``binaryFile`` source instead.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from shoplens.execution import run_concurrently, register_pickle_by_value, store
from shoplens.operators.combining import create_literal_table
from shoplens.sources.filesystem import FileEntry, HadoopFile, literal_path

register_pickle_by_value(__name__)

_LISTING_SCHEMA = "path string, file_name string, n_bytes bigint"
_FOOTER_SCHEMA = f"{_LISTING_SCHEMA}, n_rows bigint, columns array<string>, layout binary, error string"

# Up to these limits, reading on the driver is faster than launching executor tasks.
_DRIVER_READ_MAX_FILES = 64
_DRIVER_READ_MAX_BYTES = 2**20

# The binaryFile source loads each file as a single value, which must fit in memory.
_MAX_BINARY_FILE_BYTES = 2**29

# Retry so that a transient storage error does not mark a valid file as corrupt.
_MAX_ATTEMPTS = 3

_FAILED_READ_PATTERN = re.compile(
    r"\[FAILED_READ_FILE\S* Encountered error while reading file (\S+)\."
)


def read_footers(
    spark: SparkSession, files: Sequence[FileEntry], verify_pages: bool = False
) -> DataFrame:
    """Return one row per file with its row count, columns and ``layout``, or its read ``error``.

    ``layout`` is the serialised Arrow schema. With ``verify_pages``, all data pages are also decoded.
    """
    n_bytes = sum(file.size for file in files) if verify_pages else 0
    if len(files) <= _DRIVER_READ_MAX_FILES and n_bytes <= _DRIVER_READ_MAX_BYTES:
        return _read_footers_on_driver(spark, files, verify_pages)

    schema = to_arrow_schema(StructType.fromDDL(_FOOTER_SCHEMA))
    add_footers = partial(_add_footers, schema, verify_pages)
    if _arrow_reaches(files[0].path):
        listing_df = create_literal_table(
            spark, map(_to_listing_row, files), _LISTING_SCHEMA
        )
        return listing_df.mapInArrow(add_footers, _FOOTER_SCHEMA)

    loadable_paths = [
        literal_path(file.path) for file in files if file.size <= _MAX_BINARY_FILE_BYTES
    ]
    # Each file is a single row, so ignoreCorruptFiles cannot produce partial reads. Skipped files
    # are retried on the driver below.
    contents_df = spark.read.load(
        loadable_paths, "binaryFile", ignoreCorruptFiles=True
    ).select(
        "path",
        scanned_file_name().alias("file_name"),
        F.col("length").alias("n_bytes"),
        "content",
    )
    footers_df = store(contents_df.mapInArrow(add_footers, _FOOTER_SCHEMA)).df
    inspected_paths = {row.path for row in footers_df.select("path").toLocalIterator()}
    remaining_files = [file for file in files if file.path not in inspected_paths]
    return footers_df.union(
        _read_footers_on_driver(spark, remaining_files, verify_pages)
    )


def extract_failed_file_path(exc: Exception) -> str | None:
    """Return the file path from a Spark ``FAILED_READ_FILE`` error, or None for other errors."""
    match = _FAILED_READ_PATTERN.search(str(exc))
    return unquote(match[1]) if match else None


def scanned_file_name() -> Column:
    """Return each row's decoded source file name. Spark percent-encodes it but leaves '+' as is."""
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))


def _to_listing_row(file: FileEntry) -> tuple:
    return file.path, file.name, file.size


def _read_footers_on_driver(
    spark: SparkSession, files: Sequence[FileEntry], verify_pages: bool
) -> DataFrame:
    def build_footer_row(file: FileEntry) -> tuple:
        return *_to_listing_row(file), *_read_footer(
            partial(HadoopFile, spark, file), verify_pages
        )

    footer_rows = run_concurrently(
        spark, *(partial(build_footer_row, file) for file in files)
    )
    return create_literal_table(spark, footer_rows, _FOOTER_SCHEMA).coalesce(1)


def _read_footer(open_file: Callable[[], BinaryIO], verify_pages: bool) -> tuple:
    """Return (row count, column names, serialised schema, error), retrying failed reads."""
    for _ in range(_MAX_ATTEMPTS):
        try:
            with open_file() as source:
                parquet_file = parquet.ParquetFile(
                    source,
                    coerce_int96_timestamp_unit="us",
                    page_checksum_verification=True,
                )
                if verify_pages:
                    parquet_file.scan_contents()
                schema = parquet_file.schema_arrow.remove_metadata()
                return (
                    parquet_file.metadata.num_rows,
                    schema.names,
                    schema.serialize().to_pybytes(),
                    None,
                )
        except MemoryError:
            raise
        except (pa.ArrowException, OSError) as exc:
            error = str(exc)
    return None, None, None, error


def _add_footers(
    schema: pa.Schema, verify_pages: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_footer_row(file: dict) -> dict:
        if "content" in file:
            open_file = partial(pa.BufferReader, file.pop("content"))
        else:
            open_file = partial(_open_with_arrow, file["path"])
        return dict(
            zip(schema.names, (*file.values(), *_read_footer(open_file, verify_pages)))
        )

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            list(map(build_footer_row, batch.to_pylist())), schema
        )


def _resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def _open_with_arrow(path: str) -> pa.NativeFile:
    filesystem, arrow_path = _resolve_arrow_path(path)
    return filesystem.open_input_file(arrow_path)


def _arrow_reaches(path: str) -> bool:
    try:
        filesystem, arrow_path = _resolve_arrow_path(path)
        return filesystem.get_file_info(arrow_path).type != fs.FileType.NotFound
    except (pa.ArrowException, OSError):
        return False
