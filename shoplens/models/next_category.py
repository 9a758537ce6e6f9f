"""Predict the categories that each user is most likely to buy next."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.execution import store
from shoplens.operators.combining import lookup

# Smoothing strength: the weight of the popularity prior, as a pseudo-count of purchase days.
PRIOR_DAYS = 4.0


def predict_next_categories(
    facts: DataFrame, k: int = 3, prior_days: float = PRIOR_DAYS
) -> DataFrame:
    """Return the top ``k`` categories, with their ``rank``, for each non-null user id.

    A category's score is the number of days on which the user bought it, plus ``prior_days``
    times the share of all users who buy it. Purchase history therefore dominates for frequent
    buyers, and popularity for new users. Among categories a user never bought, only the ``k``
    most popular can reach the top ``k``, so only those are scored.
    """
    purchase_days = store(
        facts.groupBy("user_id", "category").agg(
            F.size(F.collect_set(F.to_date("ts"))).alias("days")
        )
    ).df
    n_users = purchase_days.agg(F.count_distinct("user_id")).scalar()
    priors = store(
        purchase_days.groupBy("category")
        .agg(F.count("user_id").alias("buyers"))
        .select(
            "category",
            F.try_divide(F.col("buyers") * prior_days, n_users).alias("prior"),
        )
    )

    def build_candidate(days: Column) -> Column:
        return F.struct((-days - F.col("prior")).alias("minus_score"), "category")

    popular_candidates = (
        priors.df.orderBy(F.desc("prior"), "category")
        .limit(k)
        .agg(F.collect_list(build_candidate(F.lit(0))))
    )
    user_candidates = (
        lookup(purchase_days.filter("user_id IS NOT NULL"), priors, ["category"])
        .groupBy("user_id")
        .agg(F.collect_list(build_candidate(F.col("days"))).alias("candidates"))
    )
    ranked = F.sort_array(F.concat("candidates", popular_candidates.scalar()))[
        "category"
    ]
    return (
        user_candidates.withColumn("likeliest", F.slice(F.array_distinct(ranked), 1, k))
        .select("user_id", F.posexplode_outer("likeliest").alias("place", "category"))
        .selectExpr("user_id", "place + 1 AS rank", "category")
    )


def with_hits(predictions: DataFrame, holdout_facts: DataFrame) -> DataFrame:
    """Add ``hit``: whether the user bought the predicted category in ``holdout_facts``."""
    actuals = holdout_facts.selectExpr("user_id", "category", "true AS hit").distinct()
    joined = predictions.join(actuals, ["user_id", "category"], "left").fillna(
        False, ["hit"]
    )
    return joined.select(*predictions.columns, "hit")
