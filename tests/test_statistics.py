"""Tests for quantiles, outliers, chart data and sampling, using NumPy as the reference."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from shoplens.operators.combining import create_literal_table
from shoplens.operators.correlations import compute_correlations
from shoplens.operators.density import approx_density_curve, density_curve
from shoplens.operators.distributions import (
    ACTIVITY_BANDS,
    band_shares,
    box_stats,
    compute_drift,
    histogram,
    summary_by_groups,
    value_shares,
)
from shoplens.operators.outliers import (
    approx_outlier_stats,
    outlier_stats,
    trim_outliers_iteratively,
)
from shoplens.operators.quantiles import ValueCounts
from shoplens.operators.sampling import sample_rows
from shoplens.plans import distributions as analyses
from tests.support import (
    force_large_table_paths,
    assert_rows,
    get_data_dir,
    collect_sorted_rows,
)

NAN, INF = float("nan"), float("inf")


def numbers(spark, values, column_name="x"):
    return create_literal_table(
        spark, [(value,) for value in values], f"{column_name} double"
    )


def skewed_values(size, seed=1):
    """Return log-normal values with the first third replaced by a constant."""
    values = np.random.default_rng(seed).lognormal(3, 1, size).round(2)
    values[: size // 3] = 20.0
    return values


@hypothesis_settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    values=st.lists(st.integers(-20, 20).map(lambda n: n / 4), min_size=2, max_size=40)
)
def test_statistics_match_numpy(spark, values):
    with force_large_table_paths(spark, rows_per_task=5):
        stats = ValueCounts(
            numbers(spark, [*values, None, NAN]), ["x"]
        ).statistics.first()
    expected = [len(values), np.mean(values), np.std(values, ddof=1)]
    expected += list(np.quantile(values, [0, 0.25, 0.5, 0.75, 1]))
    assert list(stats[1:9]) == pytest.approx(expected)


def test_outliers_are_strictly_outside_iqr_bounds(spark):
    df = numbers(spark, [1, 2, 3, 4, 5, 100, None, NAN])
    assert_rows(outlier_stats(df), [("x", 6, 2.25, 4.75, -1.5, 8.5, 1, 12.5)])
    assert outlier_stats(numbers(spark, [-1, 2, 3, 4, 7])).first()["count"] == 0
    assert outlier_stats(numbers(spark, [INF, INF, INF])).first()["count"] == 0


def test_outlier_stats_skip_string_columns_and_report_empty_numeric_columns(spark):
    df = create_literal_table(spark, [(None, "a")], "x double, text string")
    assert_rows(outlier_stats(df), [("x", 0, None, None, None, None, 0, 0.0)])
    assert_rows(outlier_stats(df.limit(0)), [("x", 0, None, None, None, None, 0, None)])
    assert_rows(outlier_stats(df, ["text"]), [])


def test_approx_quartiles_are_within_rank_error(spark):
    values = skewed_values(30_000)
    stats = approx_outlier_stats(numbers(spark, values)).first()
    for quartile, probability in ((stats.q1, 0.25), (stats.q3, 0.75)):
        low, high = np.quantile(values, [probability - 0.001, probability + 0.001])
        assert low <= quartile <= high
    assert stats["count"] == ((values < stats.lower) | (values > stats.upper)).sum()


@pytest.mark.parametrize(
    "values", [skewed_values(600), [5.0], [], [1, 2, 3, 4, 5, 6, 7, INF, -INF]]
)
def test_trimming_repeats_until_no_outliers_remain(spark, values):
    remaining, expected = np.array(values), []
    while len(remaining) and (not expected or expected[-1][-1]):
        q1, q3 = np.quantile(remaining, [0.25, 0.75])
        lower = q1 - 1.5 * (q3 - q1)
        upper = q3 + 1.5 * (q3 - q1)
        inliers = remaining[(remaining >= lower) & (remaining <= upper)]
        removed_count = len(remaining) - len(inliers)
        expected.append(
            (len(expected) + 1, len(remaining), lower, upper, removed_count)
        )
        remaining = inliers
    assert_rows(
        trim_outliers_iteratively(numbers(spark, [*values, NAN]), "x"), expected
    )


@pytest.mark.parametrize(
    ("values", "bins"), [(range(11), 5), ([3, 3], 4), (skewed_values(500), 30)]
)
def test_histogram_matches_numpy(spark, values, bins):
    counts, edges = np.histogram(list(values), bins)
    assert_rows(
        histogram(ValueCounts(numbers(spark, [*values, None]), ["x"]), {"x": bins}),
        [("x", i, edges[i], edges[i + 1], int(counts[i])) for i in range(bins)],
    )


def exact_density(values):
    grid = np.linspace(values.min(), values.max(), 200)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    return grid, kernels.mean(axis=1)


def test_density_matches_exact_gaussian_kde(spark):
    values = np.append(skewed_values(2000), 50_000.0)
    grid, density = exact_density(values)
    density[density < 1e-30] = 0
    scale = len(values) * np.ptp(values) / 30
    assert_rows(
        density_curve(ValueCounts(numbers(spark, values), ["x"]), {"x": 30}),
        [("x", i, grid[i], density[i], density[i] * scale) for i in range(200)],
    )


@pytest.mark.parametrize("far_values", [[], [-31_000.0, 90_000.0]])
def test_approx_density_error_is_within_one_percent_of_peak(spark, far_values):
    values = np.append(skewed_values(20_000), far_values)
    _, density = exact_density(values)
    curve = (
        approx_density_curve(numbers(spark, values), {"x": 30})
        .orderBy("point")
        .collect()
    )
    assert (
        np.abs([row.density for row in curve] - density).max() <= 0.01 * density.max()
    )


def test_density_curve_is_empty_for_constant_column(spark):
    constant_df = numbers(spark, [0.1] * 7)
    assert density_curve(ValueCounts(constant_df, ["x"]), {"x": 30}).isEmpty()
    assert approx_density_curve(constant_df, {"x": 30}).isEmpty()


def test_whiskers_end_at_most_extreme_values_within_iqr_bounds(spark):
    counts = ValueCounts(numbers(spark, [-50, -1, 2, 2, 3, 4, 4, 6, 50]), ["x"])
    assert_rows(box_stats(counts), [("x", -1.0, 2.0, 3.0, 4.0, 6.0, 2)])


def test_band_shares_use_inclusive_lower_bounds_and_include_empty_bands(spark):
    def compute_band_shares(values):
        df = numbers(spark, values, "login_count")
        return band_shares(df, {"a": ACTIVITY_BANDS}).drop("preset")

    assert_rows(
        compute_band_shares([29, 30, 59.9, 60, None, NAN]),
        [("low", 1, 25.0), ("medium", 2, 50.0), ("high", 1, 25.0)],
    )
    assert_rows(
        compute_band_shares([]),
        [("low", 0, None), ("medium", 0, None), ("high", 0, None)],
    )


def test_value_shares_exclude_nulls_and_keep_empty_strings(spark):
    df = create_literal_table(
        spark, [("a",), ("a",), ("A",), ("",), (None,)], "g string"
    )
    assert_rows(
        value_shares(df, ["g"]),
        [("g", "a", 2, 50.0, 3), ("g", "A", 1, 25.0, 3), ("g", "", 1, 25.0, 3)],
    )


def test_level_distinguishes_null_group_from_subtotal(spark):
    rows = [("a", 1), ("a", 3), (None, 8), ("b", None)]
    df = create_literal_table(spark, rows, "g string, x double")
    assert_rows(
        summary_by_groups(df, "x", ["g"]).select("level", "g", "count", "p50"),
        [("all", None, 3, 3.0), ("g", "a", 2, 2.0), ("g", None, 1, 8.0)],
    )


def test_drift_is_max_distance_between_empirical_cdfs(spark):
    baseline_df = numbers(spark, [1, 2, 2, 4, None])
    feed_df = numbers(spark, [2, 5, NAN])
    assert_rows(
        compute_drift(baseline_df, feed_df, ["x"]), [("x", 4, 2, 2.25, 3.5, 0.5)]
    )
    assert_rows(
        compute_drift(baseline_df, feed_df.limit(0), ["x"]),
        [("x", 4, 0, 2.25, None, None)],
    )
    assert_rows(
        compute_drift(baseline_df.limit(0), feed_df.limit(0), ["x"]),
        [("x", 0, 0, None, None, None)],
    )


def test_correlations_match_pandas_and_are_null_for_constant_column(spark):
    pdf = pd.DataFrame(
        {
            "x": skewed_values(300),
            "y": skewed_values(300) ** 2 + skewed_values(300, 2),
            "same": 0.1,
        }
    )
    rows = [*pdf.itertuples(index=False), (NAN, 1.0, 2.0)]
    df = create_literal_table(spark, rows, "x double, y double, same double")
    with force_large_table_paths(spark, rows_per_task=60):
        assert_rows(
            compute_correlations(df, df.columns),
            [
                ("x", "y", 300, pdf.x.corr(pdf.y), pdf.x.rank().corr(pdf.y.rank())),
                ("x", "same", 300, None, None),
                ("y", "same", 300, None, None),
            ],
        )


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    df = spark.range(20_000).toDF("row_order")
    sampled_rows = collect_sorted_rows(sample_rows(df))
    assert abs(len(sampled_rows) - 2000) <= 1.5 * math.sqrt(20_000)
    assert collect_sorted_rows(sample_rows(df.repartition(7))) == sampled_rows
    assert collect_sorted_rows(sample_rows(df, seed=1)) != sampled_rows
    assert sample_rows(df, fraction=0).isEmpty()
    with pytest.raises(ValueError, match="fraction"):
        sample_rows(df, fraction=1.5)


def test_sampled_summary_matches_statistics_of_sampled_rows(spark):
    data_dir = get_data_dir("sf0.01")
    sampled_rows = analyses.sample_rows(spark, data_dir).collect()
    expected = []
    for measure in ("income", "login_count", "avg_session_duration"):
        values = np.array(
            [row[measure] for row in sampled_rows if row[measure] is not None]
        )
        expected.append(
            (
                measure,
                len(values),
                values.mean(),
                np.median(values),
                values.min(),
                values.max(),
            )
        )
    assert_rows(analyses.sampled_numeric_summary(spark, data_dir), expected)
