"""Export results to interchange formats and read them back as a downstream consumer would."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.execution import new_scratch_path
from shoplens.operators.quality import quality_profile
from shoplens.operators.segments import drop_sensitive_columns
from shoplens.plans import inputs
from shoplens.sources import sinks
from shoplens.sources.versions import publish


def write_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full export, without its sensitive columns, as spreadsheet-compatible CSV."""
    export_df = drop_sensitive_columns(inputs.load_users_for_parsing(spark, data_dir))
    with publish(spark, output_dir or new_scratch_path(spark, "users-csv")) as run_dir:
        was_written = sinks.write_csv(export_df, run_dir)
    return (
        sinks.read_csv(spark, run_dir, export_df.schema) if was_written else export_df
    )


def write_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the export's data quality profile as JSON."""
    profile = quality_profile(inputs.load_users_for_parsing(spark, data_dir))
    with publish(
        spark, output_dir or new_scratch_path(spark, "profile-json")
    ) as run_dir:
        sinks.write_json(profile, run_dir)
    return spark.read.json(run_dir, profile.schema)
