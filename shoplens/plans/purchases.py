"""Purchase analyses covering items, buyers, payment methods, seasonality and refunds."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.execution import new_scratch_path, store, materialize_as_parquet
from shoplens.jobs.purchase_patterns import write_matrices
from shoplens.operators import baskets, loyalty, purchases, sales, seasonality
from shoplens.operators.itemsets import format_itemset_columns
from shoplens.plans import inputs
from shoplens.sources.sinks import write_parquet
from shoplens.sources.versions import publish

logger = logging.getLogger(__name__)


def format_baskets(baskets_df: DataFrame) -> DataFrame:
    """Add a ``size`` column and format each basket's items as a string."""
    return format_itemset_columns(baskets_df.withColumn("size", F.size("items")))


def parse_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's purchase into its timestamp, payment method, status and item count."""
    return purchases.parse_purchases(
        inputs.load_users_for_parsing(spark, data_dir)
    ).drop("item_ids")


def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per purchased item, before the catalog join."""
    return inputs.items(spark, data_dir)


def purchase_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every purchased item with its category and price, and log the item count."""
    facts = materialize_as_parquet(inputs.facts(spark, data_dir))
    logger.info("Kept %d purchased items.", facts.rows)
    return facts.df


def nested_purchase_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the item-level fact table from the export whose history columns are structs."""
    return inputs.facts(spark, data_dir, "user_nested")


def rejected_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the rows that yield no items, each with a rejection reason, and return them."""
    rejected_df = purchases.find_rejected_purchases(
        inputs.load_users_for_parsing(spark, data_dir)
    )
    with publish(spark, output_dir or new_scratch_path(spark, "quarantine")) as run_dir:
        return write_parquet(rejected_df, run_dir)


def unmatched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchased products that are missing from the catalog."""
    return sales.find_unmatched_products(
        inputs.items(spark, data_dir), inputs.catalog(spark, data_dir)
    )


def category_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one basket of purchased categories per user and day."""
    return format_baskets(baskets.category_baskets(inputs.facts(spark, data_dir)))


def payment_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one basket of (payment method, category) pairs per user."""
    return format_baskets(baskets.payment_baskets(inputs.facts(spark, data_dir)))


def refund_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one basket of refunded categories per user and purchase day."""
    return format_baskets(baskets.refund_baskets(inputs.facts(spark, data_dir)))


def high_price_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items priced above 5000 by payment method, most frequent first."""
    payments = sales.high_price_payments(inputs.facts(spark, data_dir))
    return payments.orderBy(F.desc("count"), "payment_method")


def refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of refunded items per category, highest first."""
    rates = sales.refund_rates(inputs.facts(spark, data_dir))
    return rates.orderBy(F.desc("refund_rate"), "category")


def calendar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items per category by quarter, month and weekday."""
    return seasonality.calendar_counts(inputs.facts(spark, data_dir))


def quarterly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items per category and quarter."""
    return seasonality.calendar_counts(inputs.facts(spark, data_dir), ["quarter"]).drop(
        "grain"
    )


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items per category and month."""
    return seasonality.calendar_counts(inputs.facts(spark, data_dir), ["month"]).drop(
        "grain"
    )


def weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items per category and weekday (Monday is 0)."""
    return seasonality.calendar_counts(inputs.facts(spark, data_dir), ["weekday"]).drop(
        "grain"
    )


def seasonality_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three category-by-period pivot tables as CSV and return one row per cell."""
    counts = store(calendar_counts(spark, data_dir)).df
    with publish(
        spark, output_dir or new_scratch_path(spark, "seasonality")
    ) as run_dir:
        write_matrices(counts, run_dir)
    return seasonality.seasonality_cells(counts)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buyers per category."""
    return seasonality.approx_distinct_buyers(inputs.facts(spark, data_dir))


def user_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with purchase frequency, recency, total spend and top category."""
    return sales.user_purchase_summary(inputs.facts(spark, data_dir))


def method_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between payment methods and categories."""
    return sales.method_category_affinity(inputs.facts(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first purchase month."""
    return loyalty.cohort_retention(inputs.facts(spark, data_dir))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days between a user's consecutive purchases in the same category."""
    return loyalty.repurchase_intervals(inputs.facts(spark, data_dir))
