"""Gaussian kernel density estimation (KDE) with Scott's bandwidth, on a uniform min-to-max grid."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.execution import store
from shoplens.functions.columns import column, map_values
from shoplens.operators.distributions import CHART_BINS
from shoplens.operators.quantiles import ValueCounts, unpivot_measures

GRID_POINTS = 200

# Densities below this are reported as 0.
_DENSITY_EPSILON = 1e-30

# Beyond this many bandwidths the kernel underflows to 0 in double precision.
_KERNEL_RADIUS = 39

# Binning at this resolution keeps the kernel error under 0.2%, even at eight bandwidths.
_CELLS_PER_BANDWIDTH = 64


def density_curve(
    counts: ValueCounts,
    bins: Mapping[str, int] = CHART_BINS,
    n_points: int = GRID_POINTS,
) -> DataFrame:
    """Compute the exact ``density`` at each grid ``point``.

    ``scaled_count`` is the density scaled to the histogram's counts. Cost grows with the number of
    distinct values rather than rows. Measures with fewer than two distinct values are omitted.
    """
    return _evaluate_kde(
        counts.values, _build_grids(counts.statistics, bins, n_points), n_points
    )


def approx_density_curve(
    df: DataFrame, bins: Mapping[str, int] = CHART_BINS, n_points: int = GRID_POINTS
) -> DataFrame:
    """Approximate ``density_curve`` to well within 1% of its peak, at any cardinality.

    Values are binned into cells much narrower than the bandwidth, each represented by its mean,
    so only the cells are shuffled and evaluated.
    """
    values = unpivot_measures(store(df.select(*map(column, bins))).df, list(bins))
    values = values.filter("value IS NOT NULL")
    statistics = values.groupBy("measure").agg(
        F.count("*").alias("count"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    grids = _build_grids(statistics, bins, n_points)
    cells = (
        values.join(F.broadcast(grids), "measure")
        .groupBy(
            "measure",
            F.expr(f"floor((value - min) / h * {_CELLS_PER_BANDWIDTH}) AS cell"),
        )
        .agg(F.avg("value").alias("value"), F.count("*").alias("n"))
    )
    return _evaluate_kde(cells, grids, n_points)


def _build_grids(
    statistics: DataFrame, bins: Mapping[str, int], n_points: int
) -> DataFrame:
    """Return the range, grid step and bandwidth ``h`` for each non-constant measure."""
    grids = statistics.filter("min < max AND std > 0 AND NOT isnan(std)").select(
        "measure",
        "count",
        "min",
        F.expr("max - min AS span"),
        F.expr(f"(max - min) / {n_points - 1} AS step"),
        F.expr("std * pow(count, -0.2D) AS h"),
        map_values("measure", bins).cast("int").alias("bins"),
    )
    return store(grids).df


def _evaluate_kde(
    weighted_values: DataFrame, grids: DataFrame, n_points: int
) -> DataFrame:
    """Evaluate the KDE at each grid point from the weighted values within the kernel radius."""
    last_index = n_points - 1
    x = F.expr(f"min + point * span / {last_index}")
    points_in_radius = F.expr(
        f"""sequence(
            int(greatest(floor((value - min - {_KERNEL_RADIUS} * h) / step), 0)),
            int(least(ceil((value - min + {_KERNEL_RADIUS} * h) / step), {last_index})))"""
    )
    z = (x - F.col("value")) / F.col("h")
    kernel_sums = (
        weighted_values.join(F.broadcast(grids), "measure")
        .withColumn("point", F.explode(points_in_radius))
        .groupBy("measure", "point")
        .agg(F.sum(F.col("n") * F.exp(z * z * -0.5)).alias("kernel_sum"))
    )
    density = F.expr("kernel_sum / (count * h * sqrt(2 * pi()))")
    return (
        grids.withColumn("point", F.expr(f"explode(sequence(0, {last_index}))"))
        .join(F.broadcast(kernel_sums), ["measure", "point"], "left")
        .withColumn(
            "density", F.when(density >= _DENSITY_EPSILON, density).otherwise(0.0)
        )
        .select(
            "measure",
            "point",
            x.alias("x"),
            "density",
            F.expr("density * count * span / bins AS scaled_count"),
        )
    )
