"""Models trained on the user export and evaluated on held-out data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoplens.domain import HISTORY_COLUMNS
from shoplens.models import clusters, demand, lookalikes, next_category, refund_risk
from shoplens.operators.purchases import purchase_facts
from shoplens.plans import inputs

REFUND_HOLDOUT_START = date(2024, 7, 1)
FORECAST_START = date(2024, 10, 1)


def user_value_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the cleaned users into four segments using the five value measures."""
    cleaning = inputs.build_cleaning(spark, data_dir, "id", *HISTORY_COLUMNS)
    return clusters.cluster_users_by_value(cleaning.in_full_layout(cleaning.cleaned))


def refund_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the refund risk of each holdout purchase with a model trained on earlier purchases."""
    users = inputs.load_users_for_parsing(spark, data_dir)
    catalog = inputs.catalog(spark, data_dir)
    facts = purchase_facts(users, catalog, carry=["age"])
    return refund_risk.score_refund_risk(facts, REFUND_HOLDOUT_START)


def high_value_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feed row by how closely its profile resembles those of high-value users."""
    return lookalikes.high_value_lookalikes(
        inputs.load_users_for_parsing(spark, data_dir),
        inputs.load_deduplicated_feed(spark, data_dir),
    )


def next_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's top three next categories and evaluate them against the later feed."""
    predictions = next_category.predict_next_categories(inputs.facts(spark, data_dir))
    return next_category.with_hits(
        predictions, inputs.facts(spark, data_dir, "user_feed")
    )


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual item counts per category for each month of a held-out quarter."""
    return demand.forecast_demand(inputs.facts(spark, data_dir), FORECAST_START)
