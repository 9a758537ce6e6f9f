"""Profile a batch of user files before and after cleaning, and write the data quality reports."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoplens.execution import run_concurrently, store
from shoplens.jobs import JobResult
from shoplens.operators.cleaning import Cleaning
from shoplens.operators.combining import union_labelled
from shoplens.operators.quality import (
    compare_quality_profiles,
    quality_profile,
    table_summary,
)
from shoplens.sources.sinks import write_json, write_parquet
from shoplens.sources.user_files import UserFiles, run_on_readable_files
from shoplens.sources.versions import publish

logger = logging.getLogger(__name__)


class QualityAssessment:
    """Cleans a user table and computes its ``profiles`` for the 'raw' and 'cleaned' ``stage``.

    If ``cleaned_path`` is given and cleaning removed anything, the cleaned table is written there
    and the profile is computed from the written data.
    """

    def __init__(
        self,
        users: DataFrame,
        cleaned_path: str | None = None,
        date_formats: Sequence[str] = (),
    ):
        def clean_and_profile() -> DataFrame:
            self.cleaning = Cleaning(users, date_formats=date_formats)
            self.cleaned = self.cleaning.cleaned
            if cleaned_path:
                self.cleaned = write_cleaned(
                    self.cleaning, cleaned_path, only_if_deleted=True
                )
            return store(quality_profile(self.cleaned)).df

        raw_profile, cleaned_profile = run_concurrently(
            users.sparkSession,
            lambda: store(quality_profile(users)).df,
            clean_and_profile,
        )
        self.profiles = union_labelled(
            "stage", {"raw": raw_profile, "cleaned": cleaned_profile}
        )

    def write_evidence(self, output_dir: str) -> None:
        """Write the profiles, per-stage column summaries, cleaning log and findings as JSON."""
        stages = {"raw": self.cleaning.users, "cleaned": self.cleaned}
        row_counts = self.profiles.filter("check_name = 'rows'")
        column_summaries = {
            stage: table_summary(users, row_counts.filter(row_counts.stage == stage))
            for stage, users in stages.items()
        }
        run_concurrently(
            self.profiles.sparkSession,
            lambda: write_json(self.profiles, f"{output_dir}/profiles"),
            lambda: write_json(
                union_labelled("stage", column_summaries), f"{output_dir}/columns"
            ),
            lambda: write_json(self.cleaning.audit(), f"{output_dir}/cleaning_log"),
            lambda: write_json(
                compare_quality_profiles(self.profiles), f"{output_dir}/findings"
            ),
        )


def write_cleaned(
    cleaning: Cleaning, path: str, only_if_deleted: bool = False
) -> DataFrame:
    """Write the cleaned table as Parquet and return it.

    With ``only_if_deleted``, nothing is written unless cleaning removed a row or a column.
    """
    if only_if_deleted and not cleaning.deleted_anything():
        logger.info("Cleaning removed nothing, so the cleaned table is not written.")
        return cleaning.cleaned
    return write_parquet(cleaning.cleaned, path)


def assess_quality(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    verify_pages: bool = False,
    date_formats: Sequence[str] = (),
) -> JobResult:
    """Publish the JSON quality reports and, if cleaning removed anything, ``cleaned_users``.

    The returned table contains the raw and cleaned profiles.
    """

    def run_assessment(files: UserFiles) -> JobResult:
        with publish(spark, output_dir) as run_dir:
            files.report_unreadable(run_dir)
            assessment = QualityAssessment(
                files.read(), f"{run_dir}/cleaned_users", date_formats
            )
            assessment.write_evidence(run_dir)
        return JobResult(run_dir, assessment.profiles)

    return run_on_readable_files(spark, input_path, run_assessment, verify_pages)
