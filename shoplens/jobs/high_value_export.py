"""Export the high-value users in a batch of user files, along with a segment report."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoplens.domain import LOGIN_MEASURES
from shoplens.execution import run_concurrently, store
from shoplens.functions.columns import column
from shoplens.jobs import JobResult
from shoplens.operators.segments import (
    HighValueSegment,
    describe_segment,
    drop_sensitive_columns,
)
from shoplens.sources.sinks import write_csv
from shoplens.sources.user_files import UserFiles, run_on_readable_files
from shoplens.sources.versions import publish

logger = logging.getLogger(__name__)


def select_export_columns(members: DataFrame) -> DataFrame:
    """Select the non-sensitive profile columns, followed by the purchase and login measures."""
    export_df = drop_sensitive_columns(members).drop("source_file")
    return export_df.select(
        *map(column, sorted(export_df.columns, key=lambda name: name in LOGIN_MEASURES))
    )


def export_high_value_users(
    spark: SparkSession, input_path: str, output_dir: str, verify_pages: bool = False
) -> JobResult:
    """Publish ``high_value_users``, ``segment_summary`` and ``segment_describe`` as CSV.

    The input is not cleaned or deduplicated, so a user can appear more than once. The returned
    table contains the exported rows.
    """
    return run_on_readable_files(
        spark, input_path, partial(_write_export, spark, output_dir), verify_pages
    )


def _write_export(spark: SparkSession, output_dir: str, files: UserFiles) -> JobResult:
    segment = HighValueSegment(files.read())
    exported = store(select_export_columns(segment.members))
    logger.info(
        "%d of %d rows are above all thresholds: %s",
        exported.rows,
        segment.n_rows,
        segment.thresholds,
    )
    with publish(spark, output_dir) as run_dir:
        files.report_unreadable(run_dir)
        run_concurrently(
            spark,
            lambda: write_csv(exported, f"{run_dir}/high_value_users"),
            lambda: write_csv(
                segment.summary(exported.df), f"{run_dir}/segment_summary"
            ),
            lambda: write_csv(
                describe_segment(exported.df), f"{run_dir}/segment_describe"
            ),
        )
    return JobResult(run_dir, exported.df)
