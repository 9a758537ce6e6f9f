"""Outlier detection using the interquartile range (IQR) rule."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.domain import LINEAGE_COLUMNS
from shoplens.execution import store
from shoplens.functions.columns import column, numeric_columns
from shoplens.functions.ratios import percent
from shoplens.operators.combining import create_literal_table
from shoplens.operators.quantiles import Fences, ValueCounts, unpivot_measures, value_at


def outlier_stats(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute exact quartiles, fences and the count of values strictly outside them per column.

    ``columns`` defaults to all numeric non-lineage columns; missing and non-numeric columns are
    skipped. ``pct`` is relative to all rows, including those where the value is missing.
    """
    return outlier_stats_from_counts(
        ValueCounts(df, _resolve_measure_columns(df, columns))
    )


def outlier_stats_from_counts(counts: ValueCounts) -> DataFrame:
    """Compute ``outlier_stats`` from precomputed value counts."""
    quartiles = counts.statistics.selectExpr("measure", "p25 AS q1", "p75 AS q3")
    return _count_outliers(counts.with_missing, quartiles, counts.measures)


def approx_outlier_stats(
    df: DataFrame, columns: Sequence[str] | None = None, rank_error: float = 0.0002
) -> DataFrame:
    """Compute ``outlier_stats`` from approximate quartiles, without shuffling any values.

    This holds at any cardinality. Each quartile has a relative rank error of at most
    ``rank_error``. The outlier count is exact for the reported fences.
    """
    measures = _resolve_measure_columns(df, columns)
    values = unpivot_measures(store(df.select(*map(column, measures))).df, measures)
    sketch = F.percentile_approx("value", [0.25, 0.75], round(1 / rank_error))
    # The sketch depends on merge order, so materialize it to stop task retries from recomputing it.
    quartiles = store(
        values.groupBy("measure").agg(sketch[0].alias("q1"), sketch[1].alias("q3"))
    )
    return _count_outliers(values.withColumn("n", F.lit(1)), quartiles.df, measures)


def _resolve_measure_columns(df: DataFrame, columns: Sequence[str] | None) -> list[str]:
    if columns is None:
        columns = [name for name in df.columns if name not in LINEAGE_COLUMNS]
    return numeric_columns(df, columns)


def _count_outliers(
    counts: DataFrame, quartiles: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Count outliers in ``counts`` using ``quartiles``, which has at most one row per measure."""
    placeholders = create_literal_table(
        counts.sparkSession,
        [(name, None, 0) for name in measures],
        "measure string, value double, n bigint",
    )
    value, n = F.col("value"), F.col("n")
    fences = Fences.around(F.col("q1"), F.col("q3"))
    n_outliers = F.sum(F.when(fences.excludes(value), n).otherwise(0))
    return (
        counts.unionByName(placeholders)
        .join(F.broadcast(quartiles), "measure", "left")
        .groupBy("measure")
        .agg(
            F.sum(F.when(value.isNotNull(), n).otherwise(0)).alias("n_values"),
            F.min("q1").alias("q1"),
            F.min("q3").alias("q3"),
            F.min(fences.lower).alias("lower"),
            F.min(fences.upper).alias("upper"),
            n_outliers.alias("count"),
            percent(n_outliers, F.sum(n)).alias("pct"),
        )
    )


def trim_outliers_iteratively(df: DataFrame, measure: str) -> DataFrame:
    """Trim a column's outliers until none remain, returning one summary row per iteration.

    The remaining values always form a contiguous range of ranks, so values are ranked once and
    each iteration only narrows that range, without rewriting or reshuffling the data.
    """
    ranked = store(
        ValueCounts(df, [measure]).ranked.select("value", "n", "upto"), total=F.sum("n")
    )
    value, n = F.col("value"), F.col("n")
    start, end = 0, ranked.metrics["total"] or 0
    iterations = []
    while start < end:
        n_remaining = end - start
        positions = (
            F.lit(start + quantile * (n_remaining - 1)) for quantile in (0.25, 0.75)
        )
        fences = Fences.around(*ranked.df.agg(*map(value_at, positions)).first())
        n_below_lower, n_up_to_upper = ranked.df.agg(
            F.sum(F.when(fences.too_low(value), n).otherwise(0)),
            F.sum(F.when(fences.too_high(value), 0).otherwise(n)),
        ).first()
        start, end = max(start, n_below_lower), min(end, n_up_to_upper)
        n_removed = n_remaining - (end - start)
        iterations.append((len(iterations) + 1, n_remaining, *fences, n_removed))
        if not n_removed:
            break
    schema = "round int, n_values bigint, lower double, upper double, n_removed bigint"
    return create_literal_table(df.sparkSession, iterations, schema)
