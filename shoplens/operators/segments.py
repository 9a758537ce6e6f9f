"""The high-value segment: rows strictly above the mean on every value measure."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.domain import SENSITIVE_COLUMNS, VALUE_MEASURES
from shoplens.execution import Stored, run_concurrently, store
from shoplens.functions.columns import (
    all_of,
    as_double,
    numeric_columns,
    existing_columns,
)
from shoplens.functions.ratios import percent
from shoplens.operators.combining import lookup, union_tables
from shoplens.operators.distributions import fill_missing_measures
from shoplens.operators.histories import extract_value_measures
from shoplens.operators.quantiles import ValueCounts

Thresholds = Mapping[str, float | None]


def _clamped_mean(measure: str) -> Column:
    """Return the mean, clamped to the minimum so rounding error cannot make every row exceed it."""
    value = as_double(measure)
    return F.greatest(F.avg(value), F.min(value))


def _available_measures(measures_df: DataFrame) -> list[str]:
    if "income" not in measures_df.columns:
        raise ValueError(
            "High-value users cannot be selected without an 'income' column."
        )
    return existing_columns(measures_df, VALUE_MEASURES)


def exceeds_thresholds(thresholds: Mapping[str, float | Column | None]) -> Column:
    """Return true if every measure is strictly above its threshold, and null or false otherwise."""
    return all_of(
        as_double(measure) > threshold for measure, threshold in thresholds.items()
    )


def high_value_users(users: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return the rows above all ``thresholds``, with their histories flattened. Supports streaming.

    Each predicate is applied as early as possible, so a history is only parsed for rows that pass
    the preceding filters.
    """
    return extract_value_measures(users).filter(exceeds_thresholds(thresholds))


def drop_sensitive_columns(
    users: DataFrame, sensitive_columns: Sequence[str] = SENSITIVE_COLUMNS
) -> DataFrame:
    """Drop full name, email and address. User name and phone are kept, so rows are not anonymized."""
    return users.drop(*sensitive_columns)


class HighValueSegment:
    """Select and summarize the high-value rows of a user table.

    Each threshold is the mean of the measure's non-missing values. Measures derived from an absent
    history column are not filtered on, and are reported with a threshold of 0.
    """

    def __init__(self, users: DataFrame):
        self.users = users
        measures_df = extract_value_measures(users)
        measures = _available_measures(measures_df)
        self.n_rows, *means = measures_df.agg(
            F.count("*"), *map(_clamped_mean, measures)
        ).first()
        self.thresholds: Thresholds = dict(zip(measures, means))

    @cached_property
    def members(self) -> DataFrame:
        return high_value_users(self.users, self.thresholds)

    def _threshold_columns(self) -> list[Column]:
        return [
            F.lit(self.thresholds.get(measure, 0))
            .cast("double")
            .alias(f"mean_{measure}")
            for measure in VALUE_MEASURES
        ]

    def threshold_table(self) -> DataFrame:
        """Return a single row with one ``mean_`` column per measure."""
        return self.users.sparkSession.range(0, 1, 1, 1).select(
            *self._threshold_columns()
        )

    def summary(self, members: DataFrame | None = None) -> DataFrame:
        """Return a single row with the thresholds, the segment size and its percentage of all rows.

        Pass ``members`` if they are already materialized, to avoid recomputing them.
        """
        count = F.count("*")
        n_rows = F.lit(self.n_rows).cast("bigint")
        return (self.members if members is None else members).agg(
            *self._threshold_columns(),
            count.alias("count"),
            n_rows.alias("n_rows"),
            F.coalesce(percent(count, n_rows), F.lit(0.0)).alias("pct"),
        )


def describe_segment(members: DataFrame) -> DataFrame:
    """Compute count, mean, std and exact quartiles of age and each measure; empty if no members."""
    counts = ValueCounts(members, numeric_columns(members, ["age", *VALUE_MEASURES]))
    stats = counts.statistics.drop("lower", "upper")
    if counts.is_empty:
        return stats
    return fill_missing_measures(stats, counts.measures).fillna(0, ["count"])


def checkpoint_measures(users: DataFrame, id_columns: Sequence[str]) -> Stored:
    """Checkpoint ``id_columns`` and the value measures, recording the thresholds as metrics."""
    measures_df = extract_value_measures(users)
    measures = _available_measures(measures_df)
    return store(
        measures_df.select(*id_columns, *measures),
        **{name: _clamped_mean(name) for name in measures},
    )


def segment_by_group(users: DataFrame, group_col: str) -> DataFrame:
    """Compute each group's means and count its rows above the group means and the global means."""
    stored = checkpoint_measures(users, [group_col])
    measures = list(stored.metrics)
    mean_cols = {name: f"mean_{name}" for name in measures}
    group_means = stored.df.groupBy(group_col).agg(
        *(_clamped_mean(name).alias(mean_cols[name]) for name in measures)
    )
    return (
        lookup(stored.df, group_means, [group_col])
        .groupBy(group_col)
        .agg(
            F.count("*").alias("n_rows"),
            *(F.min(mean_col).alias(mean_col) for mean_col in mean_cols.values()),
            F.count_if(
                exceeds_thresholds({name: F.col(mean_cols[name]) for name in measures})
            ).alias("n_local"),
            F.count_if(exceeds_thresholds(stored.metrics)).alias("n_global"),
        )
    )


def compare_segment_membership(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Return the rows that are high-value before or after cleaning, using each table's own means."""

    def label_rows(df: DataFrame, label: str) -> DataFrame:
        return df.select("row_order", F.lit(label).alias("mark"))

    def select_members(users: DataFrame) -> DataFrame:
        return (
            HighValueSegment(users).members
            if "income" in users.columns
            else users.limit(0)
        )

    raw_members, cleaned_members = run_concurrently(
        raw.sparkSession, lambda: select_members(raw), lambda: select_members(cleaned)
    )
    membership = (
        union_tables(
            [
                label_rows(raw_members, "in_raw"),
                label_rows(cleaned_members, "in_cleaned"),
            ]
        )
        .groupBy("row_order")
        .agg(
            *(
                F.bool_or(F.col("mark") == label).alias(label)
                for label in ("in_raw", "in_cleaned")
            )
        )
    )
    return (
        raw.select("row_order", "id")
        .join(membership, "row_order")
        .join(label_rows(cleaned, "survived"), "row_order", "left")
        .withColumn("survived_cleaning", F.col("mark").isNotNull())
        .drop("mark")
    )
