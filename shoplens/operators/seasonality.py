"""Category seasonality: item and buyer counts by quarter, month and weekday."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import GRAINS, period_label, period_sort_key

# Sketches hold 2^14 hashes: counts are exact up to that many buyers, with 0.8% standard error above.
_SKETCH_LG_CONFIG_K = 14


def build_period_array(day: Column, grains: Sequence[str] = GRAINS) -> Column:
    """Build an array of (``grain``, ``period``) structs for ``day``, one per grain."""
    return F.array(
        *(
            F.struct(
                F.lit(grain).alias("grain"), period_label(grain, day).alias("period")
            )
            for grain in grains
        )
    )


def calendar_counts(facts: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Count items per ``grain``, ``period`` and ``category`` by rolling up daily counts."""
    daily_counts = facts.groupBy(F.to_date("ts").alias("day"), "category").count()
    return (
        daily_counts.select(
            F.inline(build_period_array(F.col("day"), grains)), "category", "count"
        )
        .groupBy("grain", "period", "category")
        .agg(F.sum("count").alias("count"))
    )


def _collect_sorted_periods(counts: DataFrame) -> DataFrame:
    """Return one row per grain with its sorted ``periods``; the array size is bounded by the calendar."""
    sortable_period = F.struct(
        period_sort_key(F.col("period")).alias("position"), "period"
    )
    return counts.groupBy("grain").agg(
        F.sort_array(F.collect_set(sortable_period))["period"].alias("periods")
    )


def seasonality_matrices(counts: DataFrame) -> dict[str, DataFrame]:
    """Pivot ``calendar_counts`` into a category-by-period matrix per grain, with null for no sales."""
    return {
        grain: counts.filter(F.col("grain") == grain)
        .groupBy("category")
        .pivot("period", periods)
        .sum("count")
        for grain, periods in _collect_sorted_periods(counts).collect()
    }


def seasonality_cells(counts: DataFrame) -> DataFrame:
    """Return the cells of ``seasonality_matrices`` in long format, with a 1-based ``column_no``."""
    period_counts = counts.groupBy("grain", "category").agg(
        F.map_from_entries(F.collect_list(F.struct("period", "count"))).alias("sold")
    )
    return (
        period_counts.join(F.broadcast(_collect_sorted_periods(counts)), "grain")
        .select("*", F.posexplode("periods").alias("place", "period"))
        .selectExpr(
            "grain",
            "category",
            "period",
            "place + 1 AS column_no",
            "sold[period] AS count",
        )
    )


def approx_distinct_buyers(facts: DataFrame) -> DataFrame:
    """Count items and estimate distinct buyers per category by month, by quarter and overall.

    Only one theta sketch per month and category is shuffled; longer periods union those sketches.
    A sketch keeps the smallest hashes, so duplicates and row order do not affect the estimate.
    """
    month = F.col("month")
    monthly_sketches = (
        facts.filter("user_id IS NOT NULL")
        .groupBy(F.trunc(F.to_date("ts"), "month").alias("month"), "category")
        .agg(
            F.count("*").alias("n_items"),
            F.theta_sketch_agg("user_id", _SKETCH_LG_CONFIG_K).alias("sketch"),
        )
    )
    all_time = F.struct(F.lit("all").alias("grain"), F.lit("all").alias("period"))
    periods = F.array_append(build_period_array(month, ("month", "quarter")), all_time)
    return (
        monthly_sketches.select("*", F.inline(periods))
        .groupBy("grain", "period", "category")
        .agg(
            F.sum("n_items").alias("n_items"),
            F.theta_sketch_estimate(
                F.theta_union_agg("sketch", _SKETCH_LG_CONFIG_K)
            ).alias("buyers"),
        )
    )
