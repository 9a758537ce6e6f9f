"""Exact order statistics without collecting a column into a single task.

Spark's exact ``percentile`` holds every distinct value of a group in one task. This module first
reduces a column to its value counts, then uses a distributed running total to find the rank range
of each value. Any quantile is then a regular aggregation over the result.
"""

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.execution import Stored, store
from shoplens.functions.columns import as_double
from shoplens.operators.ordering import running_totals

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Tukey's rule: values more than this many interquartile ranges beyond a quartile are outliers.
IQR_MULTIPLIER = 1.5


class Fences(NamedTuple):
    """Lower and upper outlier bounds, as scalars or columns. Null when there are no values."""

    lower: float | Column | None
    upper: float | Column | None

    @classmethod
    def around(cls, q1: float | Column, q3: float | Column) -> "Fences":
        margin = IQR_MULTIPLIER * (q3 - q1)
        return cls(q1 - margin, q3 + margin)

    def too_low(self, value: Column) -> Column:
        # Infinite quartiles produce a NaN fence, which Spark treats as greater than any other value.
        return F.coalesce(value < F.nanvl(F.lit(self.lower), F.lit(None)), F.lit(False))

    def too_high(self, value: Column) -> Column:
        return F.coalesce(value > self.upper, F.lit(False))

    def excludes(self, value: Column) -> Column:
        """Return true for values strictly outside the fences and false otherwise, including nulls."""
        return self.too_low(value) | self.too_high(value)


def unpivot_measures(
    df: DataFrame, measures: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``measures`` to long format: ``id_columns``, ``measure``, ``value`` (null if missing)."""
    structs = (F.struct(F.lit(name), as_double(name)) for name in measures)
    measure_array = F.array(*structs).cast(
        "array<struct<measure: string, value: double>>"
    )
    return df.select(*id_columns, F.inline(measure_array))


def value_at(position: Column) -> Column:
    """Aggregate ranked value counts to the value at a 0-based position, interpolating if fractional."""
    value = F.col("value")
    cumulative_count = F.col("upto")
    lower = F.min(F.when(cumulative_count > F.floor(position), value))
    upper = F.min(F.when(cumulative_count > F.ceil(position), value))
    interpolated = lower + (upper - lower) * F.min(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(interpolated)


class ValueCounts:
    """Value frequencies for a set of measures, computed in one scan and reused for all statistics.

    Accepts either raw rows or precomputed ``Stored`` counts with the schema of ``with_missing``.
    """

    def __init__(
        self, df: DataFrame | Stored, measures: Sequence[str], by: Sequence[str] = ()
    ):
        self.measures = tuple(measures)
        self.keys = (*by, "measure")
        if isinstance(df, Stored):
            self._stored = df
        else:
            unpivoted = unpivot_measures(df, measures, by)
            self._stored = store(
                unpivoted.groupBy(*self.keys, "value").agg(F.count("*").alias("n"))
            )

    @property
    def is_empty(self) -> bool:
        """True if the input had no rows."""
        return self._stored.rows == 0

    @property
    def with_missing(self) -> DataFrame:
        """The grouping keys, ``value`` and ``n``; missing values are counted under a null ``value``."""
        return self._stored.df

    @property
    def values(self) -> DataFrame:
        return self.with_missing.filter("value IS NOT NULL")

    @cached_property
    def ranked(self) -> DataFrame:
        """``values`` with the cumulative count (``upto``), group count (``total``) and sum (``mass``)."""
        return running_totals(
            self.values,
            self._stored.rows,
            order_by=["value"],
            running={"upto": "n"},
            overall={"total": "n", "mass": "n * value"},
            by=self.keys,
        )

    @cached_property
    def statistics(self) -> DataFrame:
        """Count, mean, std, min, quartiles, max and outlier fences per group with non-null values."""
        last_index = F.col("total") - 1
        stats = self.ranked.groupBy(*self.keys).agg(
            F.expr("sum(n) AS count"),
            F.expr("sum(n * value) / sum(n) AS mean"),
            F.expr(
                "sqrt(try_divide(sum(n * pow(value - mass / total, 2)), sum(n) - 1)) AS std"
            ),
            F.expr("min(value) AS min"),
            *(
                value_at(last_index * quantile).alias(name)
                for name, quantile in QUARTILES.items()
            ),
            F.expr("max(value) AS max"),
        )
        return stats.withColumns(Fences.around(F.col("p25"), F.col("p75"))._asdict())

    def tile_starts(self, n_tiles: int) -> dict[str, dict[int, float]]:
        """Return the minimum of each of ``n_tiles`` equal-frequency tiles per measure, numbered from 1.

        Tied values all go to the tile of their first occurrence, so later tiles may be omitted.
        """
        tile = F.expr(f"1 + {n_tiles} * (upto - n) div total")
        lower_bounds = {measure: {} for measure in self.measures}
        for measure, tile_number, value in (
            self.ranked.groupBy("measure", tile).min("value").collect()
        ):
            lower_bounds[measure][tile_number] = value
        return lower_bounds


def compute_outlier_fences(df: DataFrame, columns: Sequence[str]) -> dict[str, Fences]:
    """Compute each column's exact outlier fences and collect them as scalars for use in filters."""
    fences = dict.fromkeys(columns, Fences(None, None))
    if columns:
        fence_rows = (
            ValueCounts(df, columns)
            .statistics.select("measure", "lower", "upper")
            .collect()
        )
        fences.update({row.measure: Fences(row.lower, row.upper) for row in fence_rows})
    return fences
