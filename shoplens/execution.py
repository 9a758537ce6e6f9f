"""Utilities for materializing, sizing and reusing intermediate results across Spark jobs.

Intermediate results are written to the cluster's shared checkpoint directory, so they survive
executor loss. Size metrics are collected during the write and determine whether a result can be
broadcast.
"""

import math
import sys
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from posixpath import normpath
from typing import Any
from urllib.parse import urlparse

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from shoplens.functions.columns import quote_identifier
from shoplens.sources.filesystem import create_temp_dir

BROADCAST_BYTES_SETTING = "spark.shoplens.broadcastBytes"
ROWS_PER_TASK_SETTING = "spark.shoplens.rowsPerTask"
STREAM_KEY_TASKS_SETTING = "spark.shoplens.streamKeyTasks"

_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)
_MAX_CONCURRENT_ACTIONS = 8
_MIN_ROWS_PER_TASK = 25_000
_SMALL_TABLE_BYTES = 8 * 2**20


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that can be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(32 * 2**20)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the row limit above which a key or sorted range is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, "2000000"))


def get_stream_salt_count(spark: SparkSession) -> int:
    """Return the number of salts per key for stream joins with a table too large to broadcast."""
    return int(spark.conf.get(STREAM_KEY_TASKS_SETTING, "8"))


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that respects the row limit and uses all cores given enough rows."""
    tasks_for_row_limit = math.ceil(n_rows / rows_per_task(spark))
    tasks_for_parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK
    )
    return max(1, tasks_for_row_limit, tasks_for_parallelism)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a local session may run without the setting; it gets a folder that ends with it.
    """
    sc = spark.sparkContext
    root_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if current_dir and (
        root_dir is None or normpath(urlparse(root_dir).path or "/") in current_dir
    ):
        return current_dir
    if root_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root_dir = create_temp_dir(spark, f"file:{tempfile.gettempdir()}")
    sc.setCheckpointDir(root_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Stored:
    """A materialized DataFrame with its measured size and any metrics observed during the write."""

    df: DataFrame
    rows: int
    bytes: int
    metrics: dict[str, Any]

    @property
    def is_small(self) -> bool:
        return self.bytes <= get_broadcast_threshold(self.df.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is within the broadcast threshold."""
        return F.broadcast(self.df) if self.is_small else self.df

    def select(self, *columns: str) -> "Stored":
        """Select columns, optionally aliased with ``AS``. The measured size stays an upper bound."""
        return replace(self, df=self.df.selectExpr(*columns))


def store(df: DataFrame, **metrics: Column) -> Stored:
    """Materialize ``df`` as a reliable checkpoint, collecting ``metrics`` in the same pass.

    The result is coalesced according to its size. A very small result has a single partition,
    which Spark can group and sort without another shuffle.
    """
    get_checkpoint_dir(df.sparkSession)
    return _materialize_with_metrics(
        df, metrics, lambda observed_df: observed_df.checkpoint()
    )


def materialize_as_parquet(df: DataFrame, **metrics: Column) -> Stored:
    """Like ``store``, but write Parquet so that readers of a large table can prune columns."""

    def write_and_reload(observed_df: DataFrame) -> DataFrame:
        spark = observed_df.sparkSession
        path = f"{create_temp_dir(spark, get_checkpoint_dir(spark))}/table"
        observed_df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return _materialize_with_metrics(df, metrics, write_and_reload)


def _materialize_with_metrics(
    df: DataFrame,
    metrics: dict[str, Column],
    materialize: Callable[[DataFrame], DataFrame],
) -> Stored:
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation,
            F.expr("count(*) AS _rows"),
            F.expr(f"coalesce(sum({_row_size_sql(df.schema)}), 0) AS _bytes"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    metric_values = observation.get
    n_rows = metric_values.pop("_rows")
    n_bytes = metric_values.pop("_bytes")
    n_tasks = max(
        estimate_task_count(df.sparkSession, n_rows),
        math.ceil(n_bytes / _SMALL_TABLE_BYTES),
    )
    if n_tasks > 1:
        n_tasks = max(n_tasks, df.sparkSession.sparkContext.defaultParallelism)
    return Stored(materialized_df.coalesce(n_tasks), n_rows, n_bytes, metric_values)


def _row_size_sql(schema: StructType) -> str:
    """Build SQL that estimates in-memory row size: 8 bytes per column plus variable-length data."""

    def build_size_sql(name: str, data_type: DataType) -> str:
        if isinstance(data_type, ArrayType):
            is_string_array = isinstance(data_type.elementType, StringType)
            string_sql = (
                f"concat_ws('', {name})"
                if is_string_array
                else f"CAST({name} AS STRING)"
            )
            return f"16L * array_size({name}) + octet_length({string_sql})"
        return f"octet_length(CAST({name} AS STRING))"

    size_exprs = (
        f"coalesce({build_size_sql(quote_identifier(field.name), field.dataType)}, 0)"
        for field in schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    )
    return " + ".join([f"{8 * (len(schema) + 1)}L", *size_exprs])


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
