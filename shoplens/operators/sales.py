"""Aggregations over the fact table: payments, refunds, buyers and products."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.execution import Stored
from shoplens.functions.dates import GRAINS, period_label
from shoplens.operators.combining import lookup
from shoplens.operators.purchases import is_refunded

HIGH_PRICE_THRESHOLD = 5000
COUNTER_KEY = ("counter", "period", "label")


def is_high_priced(threshold: float = HIGH_PRICE_THRESHOLD) -> Column:
    return F.col("price") > threshold


def build_counter_keys() -> Column:
    """Build an item's ``COUNTER_KEY`` for each counter; the label is null where it does not apply."""

    def build_key(name: str, label: Column, period: Column) -> Column:
        return F.struct(F.lit(name), period, label).cast(
            "struct<counter: string, period: string, label: string>"
        )

    category = F.col("category")
    day = F.to_date("ts")
    all_time = F.lit("")
    return F.array(
        *(build_key(grain, category, period_label(grain, day)) for grain in GRAINS),
        build_key("total", category, all_time),
        build_key("refunded", F.when(is_refunded(), category), all_time),
        build_key(
            "high_price", F.when(is_high_priced(), F.col("payment_method")), all_time
        ),
    )


def purchase_counters(facts: DataFrame) -> DataFrame:
    """Count items per category (by period, total and refunded) and high-priced items per method."""
    keys = facts.select(F.inline(build_counter_keys())).filter("label IS NOT NULL")
    return keys.groupBy(*COUNTER_KEY).count()


def high_price_payments(
    facts: DataFrame, threshold: float = HIGH_PRICE_THRESHOLD
) -> DataFrame:
    """Count items with a catalog price strictly above ``threshold`` per payment method."""
    return facts.filter(is_high_priced(threshold)).groupBy("payment_method").count()


def refund_rates(facts: DataFrame) -> DataFrame:
    """Compute the item refund rate per category, excluding categories with no refunds."""
    refund_count = F.count_if(is_refunded())
    total_count = F.count("*")
    return (
        facts.groupBy("category")
        .agg(
            (refund_count / total_count).alias("refund_rate"),
            refund_count.alias("refund_count"),
            total_count.alias("total_count"),
        )
        .filter("refund_count > 0")
    )


def find_unmatched_products(items: DataFrame, catalog: DataFrame | Stored) -> DataFrame:
    """Return purchased product ids missing from the catalog, with counts and first/last timestamps."""
    return (
        lookup(items, catalog, ["item_id"], "left_anti")
        .groupBy("item_id")
        .agg(
            F.count("*").alias("n_items"),
            F.count_distinct("row_order").alias("n_purchases"),
            F.count_distinct("user_id").alias("n_users"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def user_purchase_summary(facts: DataFrame) -> DataFrame:
    """Summarize frequency, recency, spend, and top category and method per non-null ``user_id``.

    Per-user aggregation state is bounded by the distinct days, categories and payment methods, not
    by the user's row count.
    """
    return (
        facts.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.count_distinct("row_order").alias("n_purchases"),
            F.size(F.collect_set(F.to_date("ts"))).cast("bigint").alias("n_days"),
            F.count("*").alias("n_items"),
            F.count_if(is_refunded()).alias("n_refunded"),
            F.sum("price").alias("total_price"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.mode("category", deterministic=True).alias("top_category"),
            F.mode("payment_method", deterministic=True).alias("top_method"),
        )
    )


def method_category_affinity(facts: DataFrame) -> DataFrame:
    """Compute purchase-level support, confidence and lift for each payment method and category pair."""
    purchases = facts.groupBy("row_order", "payment_method").agg(
        F.collect_set("category").alias("categories")
    )
    # Each purchase has exactly one category at position 0, so counting those rows counts purchases.
    pair_counts = (
        purchases.select(
            "payment_method", F.posexplode("categories").alias("place", "category")
        )
        .groupBy("payment_method", "category")
        .agg(
            F.count("*").alias("freq"), F.count_if(F.col("place") == 0).alias("firsts")
        )
    )
    freq = F.col("freq")
    n_purchases = pair_counts.agg(F.sum("firsts")).scalar()
    method_freq = F.sum("firsts").over(Window.partitionBy("payment_method"))
    category_freq = F.sum("freq").over(Window.partitionBy("category"))
    return pair_counts.select(
        "payment_method",
        "category",
        "freq",
        (freq / n_purchases).alias("support"),
        (freq / method_freq).alias("method_confidence"),
        (freq / category_freq).alias("category_confidence"),
        (freq / method_freq / (category_freq / n_purchases)).alias("lift"),
    )


def segment_category_mix(facts: DataFrame, members: DataFrame) -> DataFrame:
    """Compare items, spend and refund rate per category between ``members`` and all other users."""
    # Pre-aggregate to one row per user and category so that hot user ids do not skew the join.
    user_category_totals = (
        facts.filter("user_id IS NOT NULL")
        .groupBy("user_id", "category")
        .agg(
            F.count("*").alias("items"),
            F.sum("price").alias("price"),
            F.count_if(is_refunded()).alias("refunded"),
        )
    )
    segment_labels = members.selectExpr(
        "id AS user_id", "'high_value' AS segment"
    ).distinct()
    category_mix = (
        user_category_totals.join(segment_labels, "user_id", "left")
        .groupBy(F.coalesce("segment", F.lit("other")).alias("segment"), "category")
        .agg(
            F.sum("items").alias("n_items"),
            F.count("*").alias("n_users"),
            F.sum("price").alias("total_price"),
            F.sum("refunded").alias("refunded"),
        )
    )
    return category_mix.withColumns(
        {
            "item_share": F.col("n_items")
            / F.sum("n_items").over(Window.partitionBy("segment")),
            "refund_rate": F.col("refunded") / F.col("n_items"),
        }
    ).drop("refunded")
