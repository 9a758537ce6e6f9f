"""Pairwise correlations between measures."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.execution import store
from shoplens.functions.columns import as_double
from shoplens.operators.combining import lookup
from shoplens.operators.quantiles import ValueCounts


def compute_correlations(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the exact ``pearson`` and ``spearman`` correlations for each pair of measures.

    Rows missing any measure are excluded, and a constant measure yields nulls. Spearman ranks are
    derived from the value counts, with ties assigned their average rank.
    """
    complete = store(
        df.select(*(as_double(name).alias(name) for name in measures)).dropna()
    ).df
    cumulative_counts = ValueCounts(complete, measures).ranked
    ranks = store(
        cumulative_counts.selectExpr("measure", "value", "upto - (n - 1) / 2 AS rank")
    ).df
    for name in measures:
        measure_ranks = ranks.filter(F.col("measure") == name)
        complete = lookup(
            complete,
            measure_ranks.selectExpr(f"value AS {name}", f"rank AS {name}_rank"),
            [name],
        )

    pairs = (
        F.struct(
            F.lit(first).alias("measure"),
            F.lit(second).alias("other_measure"),
            F.count("*").alias("n_rows"),
            _pearson(first, second).alias("pearson"),
            _pearson(f"{first}_rank", f"{second}_rank").alias("spearman"),
        )
        for first, second in combinations(measures, 2)
    )
    return complete.agg(F.array(*pairs).alias("pairs")).select(F.inline("pairs"))


def _pearson(first: str, second: str) -> Column:
    """Like ``corr``, but return null for a constant column instead of raising in ANSI mode."""
    return F.try_divide(
        F.covar_pop(first, second), F.stddev_pop(first) * F.stddev_pop(second)
    )
