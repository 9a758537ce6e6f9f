"""Helpers for building small tables and comparing results."""

import json
import math
import os
import stat
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession

from shoplens.domain import USER_SCHEMA
from shoplens.execution import BROADCAST_BYTES_SETTING, ROWS_PER_TASK_SETTING
from shoplens.operators.combining import create_literal_table
from shoplens.session import settings

_SPARK_TYPE_OF = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def get_data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_cases_concurrently(request, check: Callable) -> Iterator[dict[tuple, Future]]:
    """Run a test class's selected cases in a thread pool and yield futures keyed by parameters.

    Intended for class-scoped fixtures. Running one case at a time would leave cores idle.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(6)
    yield {tuple(case.values()): pool.submit(check, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


def force_large_table_paths(spark: SparkSession, rows_per_task: int):
    """Force large-table code paths on small inputs: no broadcasts, salted keys, many partitions."""
    return settings(
        spark,
        {
            BROADCAST_BYTES_SETTING: "0",
            ROWS_PER_TASK_SETTING: str(rows_per_task),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )


def user(number: int, **changes) -> dict:
    """Build a complete, valid user row. All names and contact details are synthetic."""
    row = {
        "row_order": number,
        "source_file": "users.parquet",
        "id": number,
        "user_name": f"user{number}",
        "fullname": f"Person {number}",
        "email": f"user{number}@shop.example",
        "age": 30 + number % 10,
        "income": 1000.0 + number % 10,
        "gender": "女",
        "country": "Atlantis",
        "address": f"{number} Test Street",
        "is_active": True,
        "phone_number": f"+999 {number}",
        "registration_date": "2020-01-01",
        "last_login": "2024-01-01 08:00:00",
        "login_history": login(60, 30),
        "purchase_history": purchase("2024-01-01", [1]),
    }
    return row | changes


def login(duration, count) -> str:
    return json.dumps({"avg_session_duration": duration, "login_count": count})


def purchase(date, item_ids, method="card", status="已付款", **extra_fields) -> str:
    fields = {"purchase_date": date, "payment_method": method, "payment_status": status}
    return json.dumps(
        {"avg_price": 10, "items": [{"id": i} for i in item_ids]}
        | fields
        | extra_fields
    )


def user_table(
    spark: SparkSession, rows: Iterable[dict], schema: str = USER_SCHEMA
) -> DataFrame:
    return create_literal_table(spark, [tuple(row.values()) for row in rows], schema)


def write_corrupt_file(table: pa.Table, path: Path) -> None:
    """Write a Parquet file with a valid footer and first row, and corrupt all other pages."""
    parquet.write_table(table, path, row_group_size=1, use_dictionary=False)
    metadata = parquet.read_metadata(path)
    content = path.read_bytes()
    start = metadata.row_group(1).column(0).data_page_offset
    end = len(content) - metadata.serialized_size - 8
    path.write_bytes(content[:start] + b"\xff" * (end - start) + content[end:])


def write_unopenable_file(path: Path) -> None:
    """Create a socket node, which is listed as a file but cannot be opened by any user."""
    os.mknod(path, stat.S_IFSOCK | 0o600)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, converting arrays to tuples."""
    collected = (df.select(*columns) if columns else df).collect()
    return _sort_rows(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in collected
    )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [v for v in row if not isinstance(v, float)]
        floats = [v for v in row if isinstance(v, float) and not math.isnan(v)]
        return repr(non_floats), floats, repr(row)

    return sorted(rows, key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
    return left == right


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `df` has the expected rows in any order, within floating-point tolerance."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected), f"{actual[:20]} != {expected[:20]}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same columns, types and rows as the result of `sql` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPE_OF.get(str(name), str(name).lower()) for name in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_rows(df, expected.fetchall())
