"""Report the distributions of gender, income and login behaviour in a batch of user files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.domain import LOGIN_MEASURES
from shoplens.execution import run_concurrently, store
from shoplens.functions.columns import numeric_columns
from shoplens.jobs import JobResult
from shoplens.operators.combining import union_tables
from shoplens.operators.density import density_curve
from shoplens.operators.distributions import (
    CHART_BINS,
    SESSION_BANDS,
    SUMMARY_BANDS,
    band_shares,
    box_stats,
    histogram,
    numeric_summary,
    value_shares,
)
from shoplens.operators.histories import extract_login_features
from shoplens.operators.quantiles import ValueCounts
from shoplens.sources.sinks import write_csv
from shoplens.sources.user_files import UserFiles, run_on_readable_files
from shoplens.sources.versions import publish


def distribution_summary(users: DataFrame, value_counts: ValueCounts) -> DataFrame:
    """Return gender shares, summary statistics and login bands by ``subject`` and ``metric``."""
    statistics = numeric_summary(value_counts).unpivot(
        ["measure", "count"], ["mean", "median", "min", "max"], "metric", "value"
    )
    bands = band_shares(value_counts, SUMMARY_BANDS).filter("pct IS NOT NULL")
    summary_dfs = [
        statistics.selectExpr("measure AS subject", "metric", "count", "value"),
        bands.selectExpr(
            "preset AS subject", "band AS metric", "count", "pct AS value"
        ),
    ]
    if "gender" in users.columns:
        gender_shares = value_shares(users, ["gender"])
        summary_dfs.append(
            gender_shares.selectExpr(
                "column_name AS subject", "value AS metric", "count", "pct AS value"
            )
        )
    return union_tables(summary_dfs)


def report_distributions(
    spark: SparkSession, input_path: str, output_dir: str, verify_pages: bool = False
) -> JobResult:
    """Publish per-file row counts, the distribution summary and the chart data as CSV.

    All rows are included, and the history JSON is parsed once for all outputs. Outputs that depend
    on a missing column are skipped. The returned table is the summary.
    """
    return run_on_readable_files(
        spark, input_path, partial(_write_report, spark, output_dir), verify_pages
    )


def _write_report(spark: SparkSession, output_dir: str, files: UserFiles) -> JobResult:
    users = files.read()
    features_df = extract_login_features(users)
    value_counts = ValueCounts(features_df, numeric_columns(features_df, CHART_BINS))
    summary = store(distribution_summary(users, value_counts))

    with publish(spark, output_dir) as run_dir:
        files.report_unreadable(run_dir)
        write_actions = [
            lambda: write_csv(files.manifest(), f"{run_dir}/files", ["file_name"]),
            lambda: write_csv(summary, f"{run_dir}/summary", ["subject", "metric"]),
            lambda: write_csv(
                histogram(value_counts), f"{run_dir}/histogram", ["measure", "bin"]
            ),
            lambda: write_csv(
                density_curve(value_counts),
                f"{run_dir}/density_curve",
                ["measure", "point"],
            ),
        ]
        if "login_history" in users.columns:
            box_stats_df = box_stats(value_counts).filter(
                F.col("measure").isin(*LOGIN_MEASURES)
            )
            write_actions += [
                lambda: write_csv(box_stats_df, f"{run_dir}/box_stats", ["measure"]),
                lambda: write_csv(
                    band_shares(value_counts, SESSION_BANDS), f"{run_dir}/session_bands"
                ),
            ]
        run_concurrently(spark, *write_actions)
    return JobResult(run_dir, summary.df)
