"""Repurchase, retention and RFM metrics. Per-user state is bounded by the number of dates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.execution import store
from shoplens.functions.columns import first_matching_name
from shoplens.functions.dates import period_label
from shoplens.operators.quantiles import QUARTILES, ValueCounts


def collect_purchase_days(facts: DataFrame) -> DataFrame:
    """Collect sorted, distinct purchase ``days`` (since the epoch) per known user and category."""
    return (
        facts.filter("user_id IS NOT NULL")
        .groupBy("user_id", "category")
        .agg(F.sort_array(F.collect_set(F.unix_date(F.to_date("ts")))).alias("days"))
    )


def repurchase_intervals(facts: DataFrame) -> DataFrame:
    """Summarize the days between a user's consecutive purchase dates for each category."""
    intervals = (
        collect_purchase_days(facts)
        .selectExpr(
            "category",
            "days",
            "posexplode(slice(days, 2, size(days))) AS (previous, day)",
        )
        .selectExpr("category", "day - days[previous] AS wait")
    )
    interval_stats = ValueCounts(intervals, ["wait"], by=["category"]).statistics
    return interval_stats.select("category", "count", "mean", *QUARTILES)


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute the ``share`` of each monthly first-purchase cohort that buys ``months_later``."""
    user_months = (
        facts.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(F.collect_set(F.trunc(F.to_date("ts"), "month")).alias("months"))
        .select(
            F.array_min("months").alias("start"), F.explode("months").alias("month")
        )
    )
    active_counts = user_months.groupBy(
        period_label("month", F.col("start")).alias("cohort"),
        F.expr(
            "12 * (year(month) - year(start)) + month(month) - month(start) AS months_later"
        ),
    ).agg(F.count("*").alias("n_users"))
    cohort_size = F.max("n_users").over(Window.partitionBy("cohort"))
    return active_counts.withColumn("share", F.col("n_users") / cohort_size)


def rfm_segments(facts: DataFrame) -> DataFrame:
    """Score each user from 1 to 5 on recency, frequency and spending, and assign a ``segment``.

    Each score is the user's quintile for that measure; tied values get the lower score.
    """
    # Sum as decimals so that totals, and therefore ties, do not depend on row order.
    total_spend = F.sum(F.col("price").try_cast("decimal(18, 2)")).cast("double")
    users = store(
        facts.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.max(F.to_date("ts")).alias("last_day"),
            F.size(F.collect_set(F.to_date("ts"))).alias("n_days"),
            total_spend.alias("total_price"),
        )
    ).df.withColumn("day_number", F.unix_date("last_day"))

    measures = {
        "recency": "day_number",
        "frequency": "n_days",
        "spending": "total_price",
    }
    bounds = ValueCounts(users, list(measures.values())).tile_starts(5)

    def score(measure: str) -> Column:
        tiles = (
            F.when(F.col(measure) >= bound, tile)
            for tile, bound in bounds[measure].items()
        )
        return F.array_max(F.array(F.lit(1), *tiles))

    is_recent = F.col("recency") >= 3
    is_frequent = F.col("frequency") >= 4
    segment_rules = {
        "best": is_recent & is_frequent & (F.col("spending") == 5),
        "loyal": is_recent & is_frequent,
        "slipping": is_frequent,
        "occasional": is_recent,
        "lapsed": F.lit(True),
    }
    return (
        users.withColumns({name: score(measure) for name, measure in measures.items()})
        .withColumn("segment", first_matching_name(segment_rules))
        .drop("day_number")
    )
