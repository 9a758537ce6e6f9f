"""Data quality checks for a user table. Checks on absent columns are skipped."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shoplens.domain import (
    HISTORY_COLUMNS,
    IDENTITY_COLUMNS,
    LINEAGE_COLUMNS,
    REQUIRED_COLUMNS,
)
from shoplens.execution import Stored, store
from shoplens.functions.columns import (
    any_of,
    as_double,
    column,
    is_missing,
    numeric_columns,
    existing_columns,
    with_columns_once,
)
from shoplens.functions.json_text import is_invalid_json
from shoplens.functions.ratios import percent
from shoplens.operators.combining import union_tables
from shoplens.operators.duplicates import deduplicate, duplicate_stats
from shoplens.operators.outliers import outlier_stats_from_counts
from shoplens.operators.quantiles import ValueCounts, compute_outlier_fences

logger = logging.getLogger(__name__)

VALID_AGE_RANGE = (0, 120)
OUTLIER_COLUMNS = ("age", "income")

# Informational profile rows that do not indicate a data quality issue.
_DESCRIPTIVE_CHECKS = ("rows", "columns", "gender_value")


class RowCheck(NamedTuple):
    """A row-level data quality check."""

    name: str
    subject: str
    fails: Column


def data_columns(users: DataFrame) -> list[str]:
    return [name for name in users.columns if name not in LINEAGE_COLUMNS]


def _data_column_types(users: DataFrame) -> list[tuple[str, str]]:
    return [
        (name, dtype) for name, dtype in users.dtypes if name not in LINEAGE_COLUMNS
    ]


def missing_value_checks(
    users: DataFrame, columns: Sequence[str] | None = None
) -> list[RowCheck]:
    """Build a null/NaN check for each of ``columns``, defaulting to all data columns."""
    columns = (
        data_columns(users) if columns is None else existing_columns(users, columns)
    )
    return [RowCheck("missing", name, is_missing(users, name)) for name in columns]


def age_checks(
    users: DataFrame, valid_range: tuple[int, int] = VALID_AGE_RANGE
) -> list[RowCheck]:
    """Build a check for ages outside ``valid_range``. Missing ages do not count as failures."""
    return [
        RowCheck("invalid_age", name, ~as_double(name).between(*valid_range))
        for name in existing_columns(users, ["age"])
    ]


def email_checks(users: DataFrame) -> list[RowCheck]:
    """Build a check for emails that are null or contain no '@'."""
    return [
        RowCheck(
            "invalid_email", name, column(name).isNull() | ~column(name).contains("@")
        )
        for name in existing_columns(users, ["email"])
    ]


def json_checks(users: DataFrame) -> list[RowCheck]:
    """Build checks for history strings that are not exactly one JSON value. Nulls and structs pass."""

    def is_malformed(name: str) -> Column:
        is_string = isinstance(users.schema[name].dataType, StringType)
        return is_invalid_json(column(name)) if is_string else F.lit(False)

    return [
        RowCheck("invalid_json", name, is_malformed(name))
        for name in existing_columns(users, HISTORY_COLUMNS)
    ]


def fails_any(checks: Sequence[RowCheck]) -> Column:
    return any_of(check.fails for check in checks)


def invalid_content_flags(users: DataFrame) -> dict[str, Column]:
    """Return row-level flags for an invalid age, an invalid email and invalid JSON in either history."""
    return {
        "invalid_age": fails_any(age_checks(users)),
        "invalid_email": fails_any(email_checks(users)),
        "invalid_json": fails_any(json_checks(users)),
    }


def count_failures(
    users: DataFrame, checks: Sequence[RowCheck], weight: str = "1"
) -> DataFrame:
    """Run all ``checks`` in one scan, returning ``check_name``, ``subject``, ``count`` and ``pct``.

    ``weight`` is a SQL expression for the number of source rows each input row represents.
    """

    def weighted_count(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.expr(weight))), F.lit(0))

    results = F.array(
        *(
            F.struct(F.lit(c.name), F.lit(c.subject), weighted_count(c.fails))
            for c in checks
        )
    ).cast("array<struct<check_name: string, subject: string, count: bigint>>")
    return (
        users.agg(results.alias("results"), weighted_count(F.lit(True)).alias("n_rows"))
        .select(F.inline("results"), "n_rows")
        .withColumn("pct", percent(F.col("count"), F.col("n_rows")))
        .drop("n_rows")
    )


def table_summary(users: DataFrame, row_count_df: DataFrame | None = None) -> DataFrame:
    """Return one row per data column with its type and the table's row and column counts.

    ``row_count_df`` is an optional single-row DataFrame with a precomputed row ``count``.
    """
    column_types = _data_column_types(users)
    schema_entries = F.array(
        *(F.struct(F.lit(name), F.lit(dtype)) for name, dtype in column_types)
    )
    row_count_df = users.groupBy().count() if row_count_df is None else row_count_df
    return row_count_df.selectExpr("count AS n_rows").select(
        F.inline(
            schema_entries.cast("array<struct<column_name: string, data_type: string>>")
        ),
        "n_rows",
        F.lit(len(column_types)).alias("n_columns"),
    )


def missing_values(users: DataFrame) -> DataFrame:
    """Return the columns that have missing values, ordered by descending missing count."""
    missing_counts = count_failures(users, missing_value_checks(users))
    return missing_counts.filter("count > 0").orderBy(F.desc("count"), "subject")


def count_distinct_values(users: DataFrame, column_name: str) -> DataFrame:
    """Return each non-null ``value`` with its ``count``, ``pct`` of all rows, and ``n_distinct``."""
    counts = users.groupBy(column(column_name).cast("string").alias("value")).count()
    totals = counts.agg(
        F.struct(F.sum("count").alias("rows"), F.count("value").alias("values"))
    )
    return counts.filter("value IS NOT NULL").select(
        "value",
        "count",
        percent(F.col("count"), totals.scalar()["rows"]).alias("pct"),
        totals.scalar()["values"].alias("n_distinct"),
    )


def find_invalid_json_cells(users: DataFrame) -> DataFrame:
    """Return every history value that is not valid JSON, with its source row and file."""
    cells = F.array(
        *(
            F.struct(F.lit(name), F.when(is_invalid, column(name).cast("string")))
            for _, name, is_invalid in json_checks(users)
        )
    ).cast("array<struct<column_name: string, content: string>>")
    return (
        users.select(*LINEAGE_COLUMNS, F.inline(cells))
        .filter("content IS NOT NULL")
        .select("row_order", "column_name", "source_file", "content")
    )


def _compute_profile_counts(
    users: DataFrame, checks: Sequence[RowCheck], measures: Sequence[str]
) -> Stored:
    """Compute measure value counts and row counts per gender and check outcome in one scan.

    Outcome rows have a null ``measure``, a ``gender``, and a ``failed`` string with a 0 or 1 per check.
    """
    null = F.lit(None)
    gender = column("gender").cast("string") if "gender" in users.columns else null
    failure_mask = F.concat(
        F.lit(""), *(F.when(check.fails, "1").otherwise("0") for check in checks)
    )
    cells = [F.struct(F.lit(name), as_double(name), null, null) for name in measures]
    cells.append(F.struct(null, null, gender, failure_mask))
    cell_schema = (
        "struct<measure: string, value: double, gender: string, failed: string>"
    )
    unpivoted = users.select(
        F.inline(F.array(*(cell.cast(cell_schema) for cell in cells)))
    )
    return store(
        unpivoted.groupBy(unpivoted.columns).agg(F.count("*").alias("n")),
        n_cells=F.sum("n"),
    )


def quality_profile(users: DataFrame) -> DataFrame:
    """Run all checks, returning ``check_name``, ``subject``, ``count``, ``pct`` and the outlier fences.

    The table is scanned once for duplicates and once for all other checks.
    """
    logger.info(
        "Profiling the columns %s", ", ".join(map(" ".join, _data_column_types(users)))
    )
    checks = [
        RowCheck("rows", "table", F.lit(True)),
        RowCheck("columns", "table", F.lit(False)),
        *missing_value_checks(users),
        *age_checks(users),
        *email_checks(users),
        *json_checks(users),
    ]
    measures = numeric_columns(users, OUTLIER_COLUMNS)
    profile_counts = _compute_profile_counts(users, checks, measures)
    n_rows = (profile_counts.metrics["n_cells"] or 0) // (len(measures) + 1)
    outcome_counts = profile_counts.df.filter("measure IS NULL")
    value_counts = profile_counts.df.filter("measure IS NOT NULL").select(
        "measure", "value", "n"
    )
    mask_checks = [
        check._replace(fails=F.expr(f"substr(failed, {position}, 1) = '1'"))
        for position, check in enumerate(checks, start=1)
    ]
    result_dfs = [
        count_failures(outcome_counts, mask_checks, weight="n")
        .filter("check_name != 'missing' OR count > 0")
        .selectExpr(
            "check_name",
            "subject",
            f"if(check_name = 'columns', {len(data_columns(users))}, count) AS count",
            "if(check_name IN ('rows', 'columns'), NULL, pct) AS pct",
        ),
        outlier_stats_from_counts(
            ValueCounts(replace(profile_counts, df=value_counts), measures)
        ).selectExpr(
            "'outliers' AS check_name",
            "measure AS subject",
            "count",
            "pct",
            "lower",
            "upper",
        ),
        outcome_counts.filter("gender IS NOT NULL")
        .groupBy(F.col("gender").alias("subject"))
        .agg(F.sum("n").alias("count"), percent(F.sum("n"), F.lit(n_rows)).alias("pct"))
        .withColumn("check_name", F.lit("gender_value")),
    ]
    if set(IDENTITY_COLUMNS) <= set(users.columns):
        result_dfs.append(
            duplicate_stats(users).selectExpr(
                "'duplicates' AS check_name", "'table' AS subject", "count", "pct"
            )
        )
    return union_tables(result_dfs)


def compare_quality_profiles(profiles: DataFrame) -> DataFrame:
    """Compare the 'raw' and 'cleaned' ``stage`` of a profile and label each check with a status.

    ``status`` is 'gone', 'new' or 'remains' for quality issues, and 'info' for descriptive checks.
    """

    def stage_metric(stage: str, metric: str) -> Column:
        return F.max(F.when(F.col("stage") == stage, F.col(metric)))

    comparison = profiles.groupBy("check_name", "subject").agg(
        F.coalesce(stage_metric("raw", "count"), F.lit(0)).alias("raw_count"),
        stage_metric("raw", "pct").alias("raw_pct"),
        F.coalesce(stage_metric("cleaned", "count"), F.lit(0)).alias("cleaned_count"),
        stage_metric("cleaned", "pct").alias("cleaned_pct"),
    )
    status = (
        F.when(F.col("check_name").isin(*_DESCRIPTIVE_CHECKS), "info")
        .when(F.col("cleaned_count") == 0, "gone")
        .when(F.col("raw_count") == 0, "new")
        .otherwise("remains")
    )
    return comparison.filter(
        "raw_count > 0 OR cleaned_count > 0 OR check_name IN ('rows', 'columns')"
    ).withColumn("status", status)


def quality_by_file(users: DataFrame) -> DataFrame:
    """Count check failures per ``source_file``. Duplicates and outliers are detected table-wide."""
    income_fences = compute_outlier_fences(users, ["income"])["income"]
    flags = {
        "incomplete": fails_any(missing_value_checks(users, REQUIRED_COLUMNS)),
        **invalid_content_flags(users),
        "income_outliers": income_fences.excludes(as_double("income")),
    }
    has_failure = any_of(map(F.col, flags))
    failure_counts = (
        with_columns_once(users, flags)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("n_rows"),
            *(F.count_if(name).alias(f"n_{name}") for name in flags),
            percent(F.count_if(has_failure), F.count("*")).alias("pct_flawed"),
        )
    )
    deduplicated_counts = (
        deduplicate(users.select(*LINEAGE_COLUMNS, *IDENTITY_COLUMNS))
        .groupBy("source_file")
        .agg(F.count("*").alias("n_firsts"))
    )
    return failure_counts.join(deduplicated_counts, "source_file", "left").selectExpr(
        "source_file",
        "n_rows",
        "n_rows - coalesce(n_firsts, 0) AS n_duplicates",
        *(f"n_{name}" for name in flags),
        "pct_flawed",
    )
