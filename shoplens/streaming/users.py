"""Streaming jobs for users: deduplication, data quality, distributions and high-value alerts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.domain import IDENTITY_COLUMNS, REQUIRED_COLUMNS, MAX_MISSING_RATIO
from shoplens.functions.columns import any_of, is_missing
from shoplens.functions.ratios import percent
from shoplens.operators.combining import create_literal_table
from shoplens.operators.distributions import SUMMARY_BANDS
from shoplens.operators.duplicates import deduplicate
from shoplens.operators.histories import extract_login_features
from shoplens.operators.quality import invalid_content_flags
from shoplens.operators.segments import HighValueSegment, Thresholds, high_value_users
from shoplens.sources.versions import get_latest_version, publish
from shoplens.streaming.base import (
    AppendJob,
    OverwriteJob,
    UpsertJob,
    deduplicate_by_row_order,
)


class FirstUserRows(UpsertJob):
    """Keeps the row with the lowest ``row_order`` per user, even if it arrives out of order."""

    keys = IDENTITY_COLUMNS

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate(stream_df)


class QualityMonitor(OverwriteJob):
    """Daily data quality counts, with an ``alert`` when a required column is missing too often."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        missing_flags = {
            f"missing_{name.removesuffix('_history')}": is_missing(stream_df, name)
            for name in REQUIRED_COLUMNS
        }
        flags = missing_flags | invalid_content_flags(stream_df)
        flagged_df = stream_df.select(
            "row_order",
            F.to_date("exported_at").alias("day"),
            *(flag.alias(name) for name, flag in flags.items()),
        )
        daily_df = (
            deduplicate_by_row_order(flagged_df)
            .groupBy("day")
            .agg(
                F.count("*").alias("n_rows"),
                *(F.count_if(n).alias(f"n_{n}") for n in flags),
            )
        )
        alerts = (
            F.col(f"n_{name}") / F.col("n_rows") > MAX_MISSING_RATIO
            for name in missing_flags
        )
        return daily_df.withColumn("alert", any_of(alerts))


class DistributionCounts(OverwriteJob):
    """Running counts and percentages by gender, activity band and session band.

    Rows are not deduplicated.
    """

    def transform(self, stream_df: DataFrame) -> DataFrame:
        labels = {"gender": F.col("gender")} | {
            measure: bands.label_of(F.col(measure))
            for measure, bands in SUMMARY_BANDS.items()
        }
        return (
            extract_login_features(stream_df)
            .select(*(label.alias(subject) for subject, label in labels.items()))
            .unpivot([], list(labels), "subject", "label")
            .filter("label IS NOT NULL")
            .groupBy("subject", "label")
            .count()
        )

    def finish(self, agg_df: DataFrame) -> DataFrame:
        total = F.sum("count").over(Window.partitionBy("subject"))
        return agg_df.withColumn("pct", percent(F.col("count"), total))


class HighValueArrivals(AppendJob):
    """Appends incoming rows that exceed a baseline table's means, omitting name, email and address.

    Thresholds are computed from ``baseline`` on the first start and persisted with the job.
    Restarts reuse the persisted thresholds, even if the baseline table has changed.
    """

    def __init__(self, spark: SparkSession, folder: str, baseline: DataFrame):
        super().__init__(spark, folder)
        self.thresholds = self._fixed_thresholds(baseline)

    def _fixed_thresholds(self, baseline: DataFrame) -> Thresholds:
        root = f"{self.folder}/thresholds"
        if latest_version := get_latest_version(self.spark, root):
            return dict(self.spark.read.parquet(latest_version.path).collect())
        thresholds = HighValueSegment(baseline).thresholds
        df = create_literal_table(
            self.spark, thresholds.items(), "measure string, mean double"
        )
        with publish(self.spark, root) as path:
            df.coalesce(1).write.parquet(path)
        return thresholds

    def transform(self, stream_df: DataFrame) -> DataFrame:
        high_value_df = high_value_users(stream_df, self.thresholds)
        return deduplicate_by_row_order(
            high_value_df.select(
                "row_order", "exported_at", "id", "user_name", *self.thresholds
            )
        )
