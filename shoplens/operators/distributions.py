"""Chart statistics: value frequencies, histograms, box plots, bands, group summaries and drift."""

from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.execution import store
from shoplens.functions.columns import column, to_name_value_array, map_values
from shoplens.functions.ratios import percent
from shoplens.operators.combining import union_labelled
from shoplens.operators.ordering import running_totals
from shoplens.operators.quantiles import (
    QUARTILES,
    Fences,
    ValueCounts,
    unpivot_measures,
)

# Number of histogram bins for each charted measure.
CHART_BINS = {"income": 30, "login_count": 25, "avg_session_duration": 25}


class Bands(NamedTuple):
    """Labelled ranges of a measure. Each cut point is the inclusive lower bound of a band."""

    measure: str
    labels: tuple[str, ...]
    cuts: tuple[float, ...]

    def label_of(self, value: Column) -> Column:
        """Return the band label for ``value``, or null if it is null."""
        cases = (
            F.when(value < cut, label) for cut, label in zip(self.cuts, self.labels)
        )
        return F.coalesce(*cases, F.when(value.isNotNull(), self.labels[-1]))


ACTIVITY_BANDS = Bands("login_count", ("low", "medium", "high"), (30, 60))

# Session durations in seconds. Charts and the text summary use different cut points.
SESSION_BANDS = {
    "chart": Bands("avg_session_duration", ("short", "medium", "long"), (50, 70)),
    "summary": Bands("avg_session_duration", ("short", "medium", "long"), (60, 180)),
}
SUMMARY_BANDS = {
    bands.measure: bands for bands in (ACTIVITY_BANDS, SESSION_BANDS["summary"])
}


def value_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``count``, ``pct`` and ``n_distinct`` per column and value, excluding nulls."""
    counts = (
        df.select(F.inline(to_name_value_array(df, columns)))
        .filter("column_name IS NOT NULL AND value IS NOT NULL")
        .groupBy("column_name", "value")
        .count()
    )
    column_totals = counts.groupBy("column_name").agg(
        F.sum("count").alias("total"), F.count("*").alias("n_distinct")
    )
    return counts.join(F.broadcast(column_totals), "column_name").select(
        "column_name",
        "value",
        "count",
        percent(F.col("count"), F.col("total")).alias("pct"),
        "n_distinct",
    )


def numeric_summary(counts: ValueCounts) -> DataFrame:
    """Return the count, mean, exact median, min and max of each measure that has values."""
    return counts.statistics.select(
        *counts.keys, "count", "mean", F.col("p50").alias("median"), "min", "max"
    )


def histogram(counts: ValueCounts, bins: Mapping[str, int] = CHART_BINS) -> DataFrame:
    """Count values in equal-width bins between each measure's min and max, including empty bins.

    The last bin includes its upper edge. A constant measure gets a range of width 1 centred on
    its value.
    """
    margin = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    bin_specs = counts.values.groupBy("measure").agg(
        (F.min("value") - margin).alias("lo"),
        (F.max("value") + margin).alias("hi"),
        map_values("measure", bins).cast("int").alias("bins"),
    )
    bin_index = F.expr("floor(try_divide(bins * (value - lo), hi - lo))")
    bin_counts = (
        counts.values.join(F.broadcast(bin_specs), "measure")
        .groupBy(
            "measure", F.least(bin_index, F.col("bins") - 1).cast("int").alias("bin")
        )
        .agg(F.sum("n").alias("count"))
    )
    all_bins = bin_specs.withColumn("bin", F.expr("explode(sequence(0, bins - 1))"))
    return all_bins.join(
        F.broadcast(bin_counts), ["measure", "bin"], "left"
    ).selectExpr(
        "measure",
        "bin",
        "lo + bin * (hi - lo) / bins AS lower",
        "lo + (bin + 1) * (hi - lo) / bins AS upper",
        "coalesce(count, 0) AS count",
    )


def box_stats(counts: ValueCounts) -> DataFrame:
    """Return quartiles, whiskers (the extreme values within the fences) and the outlier count."""
    value = F.col("value")
    is_outlier = Fences(F.col("lower"), F.col("upper")).excludes(value)
    measure_stats = counts.statistics.select("measure", *QUARTILES, "lower", "upper")
    return (
        counts.values.join(F.broadcast(measure_stats), "measure")
        .groupBy("measure")
        .agg(
            F.min(F.when(~is_outlier, value)).alias("whisker_low"),
            *(F.min(name).alias(name) for name in QUARTILES),
            F.max(F.when(~is_outlier, value)).alias("whisker_high"),
            F.sum(F.when(is_outlier, F.col("n")).otherwise(0)).alias("n_outliers"),
        )
    )


def band_shares(
    source: DataFrame | ValueCounts, presets: Mapping[str, Bands]
) -> DataFrame:
    """Compute ``count`` and ``pct`` per ``preset`` and ``band`` in one scan; 0 for empty bands."""
    if isinstance(source, ValueCounts):
        values = source.values
    else:
        measures = sorted({bands.measure for bands in presets.values()})
        values = unpivot_measures(source, measures).withColumn("n", F.lit(1))

    def count_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    shares = []
    for preset, bands in presets.items():
        band = F.when(F.col("measure") == bands.measure, bands.label_of(F.col("value")))
        total = count_where(band.isNotNull())
        for label in bands.labels:
            count = count_where(band == label)
            shares.append(
                F.struct(F.lit(preset), F.lit(label), count, percent(count, total))
            )
    schema = "array<struct<preset: string, band: string, count: bigint, pct: double>>"
    return values.agg(F.array(*shares).cast(schema).alias("shares")).select(
        F.inline("shares")
    )


def summary_by_groups(df: DataFrame, measure: str, groups: Sequence[str]) -> DataFrame:
    """Compute a measure's exact statistics over the cube of ``groups``, including the grand total.

    ``level`` names the grouping set, which distinguishes a subtotal from a group with null keys.
    """
    grouping_sets = [
        keys for size in range(len(groups) + 1) for keys in combinations(groups, size)
    ]
    grouping_structs = (
        F.struct(
            F.lit("_".join(keys) or "all").alias("level"),
            *(F.when(F.lit(name in keys), column(name)).alias(name) for name in groups),
        )
        for keys in grouping_sets
    )
    expanded = df.select(F.inline(F.array(*grouping_structs)), measure)
    counts = ValueCounts(expanded, [measure], by=["level", *groups])
    return counts.statistics.select(
        "level", *groups, "count", "mean", "min", *QUARTILES, "max"
    )


def compute_drift(
    base: DataFrame, feed: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Compare the distribution of each measure between two tables.

    ``max_gap`` is the exact two-sample Kolmogorov-Smirnov statistic: the largest absolute
    difference between the tables' empirical CDFs.
    """
    sides = {"base": base, "feed": feed}
    values = union_labelled(
        "side", {s: unpivot_measures(df, measures) for s, df in sides.items()}
    )
    counts = store(
        values.filter("value IS NOT NULL")
        .groupBy("measure", "value")
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in sides))
    )
    cumulative_counts = running_totals(
        counts.df,
        counts.rows,
        order_by=["value"],
        running={f"{side}_upto": side for side in sides},
        overall={f"{side}_total": side for side in sides},
        by=["measure"],
    )
    drift_stats = cumulative_counts.groupBy("measure").agg(
        *(F.sum(side).alias(f"n_{side}") for side in sides),
        *(
            F.expr(
                f"try_divide(sum({s} * value) FILTER (WHERE {s} > 0), sum({s})) AS mean_{s}"
            )
            for s in sides
        ),
        F.expr(
            "max(abs(try_divide(base_upto, base_total) - try_divide(feed_upto, feed_total)))"
        ).alias("max_gap"),
    )
    return fill_missing_measures(drift_stats, measures).fillna(0, ["n_base", "n_feed"])


def fill_missing_measures(
    measure_stats: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return one row per measure, with nulls for measures missing from ``measure_stats``."""
    all_measures = measure_stats.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(measures)).cast("array<string>")).alias("measure")
    )
    return all_measures.join(F.broadcast(measure_stats), "measure", "left")
