"""Running totals and rankings over groups of any size."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shoplens.execution import rows_per_task, store, estimate_task_count
from shoplens.operators.combining import null_safe_join

_SLICE, _CARRIED = "_slice", "_carried"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_SAMPLES_PER_BUCKET = 200
_SMALL_BUCKET_COUNT = 1000

# Up to this many rows, summing in a single task is faster than range bucketing.
_MIN_ROWS_FOR_BUCKETING = 150_000

# A window buffers its whole bucket, with one column per sum. This many sums take about as much
# memory as one plain row.
_SUMS_PER_ROW = 4


def running_totals(
    df: DataFrame,
    n_rows: int,
    order_by: Sequence[str],
    running: Mapping[str, str],
    overall: Mapping[str, str] | None = None,
    by: Sequence[str] = (),
    with_ties: bool = False,
) -> DataFrame:
    """Add cumulative sums (``running``) and group totals (``overall``) to each row.

    Both map an output column name to the SQL expression to sum. Rows are sorted ascending by the
    ``order_by`` columns. With ``with_ties``, a cumulative sum includes all rows tied on them.

    A plain window would process each group in a single task. Instead, rows are range-partitioned
    into evenly sized buckets with one shuffle. Bucket subtotals are aggregated separately and added
    as offsets for groups that span buckets. ``df`` is scanned three times, so materialize it with
    ``store``, which also provides ``n_rows``. That count is only used to size the buckets, which
    get fewer rows as the number of sums grows.
    """
    overall = overall or {}
    exprs = {**running, **overall}
    running_frame = f"{'RANGE' if with_ties else 'ROWS'} UNBOUNDED PRECEDING"

    def bucket_sum_sql(name: str) -> str:
        frame = running_frame if name in running else _UNBOUNDED_FRAME
        return f"sum({exprs[name]}) {_over_clause([_SLICE, *by], order_by, frame)} AS {name}"

    if n_rows <= min(_MIN_ROWS_FOR_BUCKETING, rows_per_task(df.sparkSession)):
        bucketed = df.coalesce(1).withColumn(_SLICE, F.spark_partition_id())
        return bucketed.selectExpr(*df.columns, *map(bucket_sum_sql, exprs))

    n_tasks = estimate_task_count(
        df.sparkSession, n_rows * math.ceil(len(exprs) / _SUMS_PER_ROW)
    )
    bucketed, n_buckets = _assign_range_buckets(df, n_rows, n_tasks, [*by, *order_by])
    # Sort explicitly: the window's own sort would run after the summed expressions widen the rows.
    local_sums = (
        bucketed.repartitionById(n_buckets, _SLICE)
        .sortWithinPartitions(_SLICE, *by, *order_by)
        .selectExpr("*", *map(bucket_sum_sql, exprs))
    )
    offsets = _compute_bucket_offsets(bucketed, running, overall, by)
    # With at most two rows per bucket, few buckets are safe to broadcast; otherwise check the size.
    offsets = (
        F.broadcast(offsets)
        if n_buckets <= _SMALL_BUCKET_COUNT
        else store(offsets).for_join()
    )
    return null_safe_join(local_sums, offsets, [_SLICE, *by], "left").selectExpr(
        *df.columns,
        *(f"{name} + coalesce({_CARRIED}.{name}, 0) AS {name}" for name in exprs),
    )


def _over_clause(by: Sequence[str], order_by: Sequence[str], frame: str) -> str:
    partition = f"PARTITION BY {', '.join(by)}" if by else ""
    return f"OVER ({partition} ORDER BY {', '.join(order_by)} {frame})"


def _assign_range_buckets(
    df: DataFrame, n_rows: int, n_tasks: int, keys: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return ``df`` with a range bucket ID added, and the bucket count (about one per task).

    Bounds are sampled and collected once, so every scan and retry sees the same buckets. They are
    serialized with the tasks, like the bounds of Spark's own range partitioner.
    """
    key = F.struct(*keys)
    fraction = min(1.0, n_tasks * _SAMPLES_PER_BUCKET / n_rows)
    stride = max(1, round(fraction * n_rows / n_tasks))
    sample = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .repartition(1)
        .sortWithinPartitions(*keys)
    )
    boundary_rows = sample.filter((F.monotonically_increasing_id() + 1) % stride == 0)
    bounds = [bound for (bound,) in boundary_rows.select(F.to_json(key)).collect()]

    # Binary search, unrolled for code generation. Each step embeds only the bounds it needs.
    bounds_type = ArrayType(sample.schema)
    bucketed = df.withColumn(_SLICE, F.lit(0))
    for step in (2**level for level in reversed(range(len(bounds).bit_length()))):
        pivots = F.from_json(
            F.lit(f"[{','.join(bounds[step - 1 :: 2 * step])}]"), bounds_type
        )
        is_above_pivot = F.coalesce(key > F.get(pivots, _SLICE), F.lit(False))
        bucketed = bucketed.withColumn(
            _SLICE, 2 * F.col(_SLICE) + is_above_pivot.cast("int")
        )
    return bucketed, len(bounds) + 1


def _compute_bucket_offsets(
    bucketed: DataFrame,
    running: Mapping[str, str],
    overall: Mapping[str, str],
    by: Sequence[str],
) -> DataFrame:
    """Compute the offsets to add to each bucket's local sums.

    Only the first and last group in a bucket can span other buckets, so the result has at most
    two rows per bucket, regardless of the number of groups.
    """
    subtotals = bucketed.groupBy(_SLICE, *by).agg(
        *(
            F.expr(f"sum({expr}) AS {name}")
            for name, expr in {**running, **overall}.items()
        )
    )
    over_preceding = _over_clause(
        by, [_SLICE], "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    over_group = _over_clause(by, [_SLICE], _UNBOUNDED_FRAME)
    offsets = subtotals.selectExpr(
        _SLICE,
        *by,
        f"count(*) {over_group} AS _n_slices",
        *(f"sum({name}) {over_preceding} AS {name}" for name in running),
        *(
            f"sum({name}) {over_group} - coalesce({name}, 0) AS {name}"
            for name in overall
        ),
    )
    return offsets.filter("_n_slices > 1").select(
        _SLICE, *by, F.struct(*running, *overall).alias(_CARRIED)
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group as column ``position``."""
    stored = store(df)
    return running_totals(stored.df, stored.rows, order_by, {"position": "1"}, by=by)


def top_k(
    df: DataFrame, k: int, order_by: Sequence[str | Column], by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows per group with ``rank``. Tasks shuffle only their local top k."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)
