"""Top-down forecast of monthly item counts per category.

The shop's total for a month is the total a year earlier times the year-over-year growth. It is
allocated to categories by their historical share of that calendar month, smoothed toward their
all-time shares when data is sparse.
"""

from collections.abc import Mapping
from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.execution import store

# Smoothing strength: the weight of the all-time shares, as a pseudo-count of items.
PRIOR_ITEMS = 500


def _forecast_total_demand(totals: Mapping[int, int], month: int) -> float:
    """Forecast a month's item count from earlier ``totals``, keyed by months since year 0."""
    if month - 12 not in totals:
        return fmean(totals.values()) if totals else 0.0
    comparable_months = sorted(m for m in totals if m - 12 in totals)[-12:]
    recent_total = sum(totals[m] for m in comparable_months)
    prior_year_total = sum(totals[m - 12] for m in comparable_months)
    return (
        totals[month - 12]
        * (recent_total + PRIOR_ITEMS)
        / (prior_year_total + PRIOR_ITEMS)
    )


def forecast_demand(
    facts: DataFrame, first_month: date, n_months: int = 3
) -> DataFrame:
    """Return ``forecast`` and ``actual`` item counts per ``category`` and ``month``.

    The forecast starts at ``first_month`` and is fitted only on earlier items.
    """
    start = first_month.year * 12 + first_month.month - 1
    monthly_counts = store(
        facts.groupBy(
            "category", F.expr("year(ts) * 12 + month(ts) - 1 AS month")
        ).count()
    ).df
    month = F.col("month")
    is_past = F.col("month") < start
    # Safe to collect: only one row per month.
    totals = dict(
        monthly_counts.filter(is_past).groupBy("month").sum("count").collect()
    )

    def count_items(condition):
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    all_time_share = F.try_divide(count_items(is_past), F.lit(sum(totals.values())))
    forecasts = []
    for target in range(start, start + n_months):
        seasonal_total = sum(n for m, n in totals.items() if m % 12 == target % 12)
        seasonal_count = count_items(is_past & (month % 12 == target % 12))
        share = (seasonal_count + PRIOR_ITEMS * all_time_share) / (
            seasonal_total + PRIOR_ITEMS
        )
        forecasts.append(
            F.struct(
                F.lit(f"{target // 12}-{target % 12 + 1}").alias("month"),
                count_items(month == target).alias("actual"),
                (share * _forecast_total_demand(totals, target)).alias("forecast"),
            )
        )
    return (
        monthly_counts.groupBy("category")
        .agg(F.array(*forecasts).alias("outlook"), F.bool_or(is_past).alias("has_past"))
        .filter("has_past")
        .select("category", F.inline("outlook"))
    )
