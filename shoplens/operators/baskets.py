"""Market baskets: sorted arrays of distinct ``items`` purchased per non-null user id.

Sets are partially aggregated before the shuffle, so basket size is bounded by the number of
categories and payment methods, regardless of how many rows a user has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.execution import store
from shoplens.operators.combining import lookup
from shoplens.operators.purchases import is_refunded


def _day() -> Column:
    return F.to_date("ts").alias("day")


def _collect_baskets(facts: DataFrame, item: Column, *keys: str | Column) -> DataFrame:
    return (
        facts.filter("user_id IS NOT NULL")
        .groupBy("user_id", *keys)
        .agg(F.sort_array(F.collect_set(item)).alias("items"))
    )


def category_baskets(facts: DataFrame) -> DataFrame:
    """Collect the purchased categories per user and ``day``."""
    return _collect_baskets(facts, F.col("category"), _day())


def refund_baskets(facts: DataFrame) -> DataFrame:
    """Collect the categories of refunded purchases per user and ``day``."""
    return category_baskets(facts.filter(is_refunded()))


def payment_baskets(facts: DataFrame) -> DataFrame:
    """Collect each user's 'method_category' combinations across all dates."""
    return _collect_baskets(facts, F.concat_ws("_", "payment_method", "category"))


def category_histories(facts: DataFrame) -> DataFrame:
    """Collect each user's categories across all dates."""
    return _collect_baskets(facts, F.col("category"))


def product_baskets(items: DataFrame, min_support: float) -> DataFrame:
    """Collect product ids per user and ``day``, for itemset mining at ``min_support`` or above.

    A shared account can buy an unbounded number of products in a day, so products too rare to be
    in any frequent itemset are pruned before aggregation. Baskets are kept even if they end up
    empty, so support values exactly match those of the unpruned baskets.
    """
    basket_items = store(
        items.filter("user_id IS NOT NULL")
        .select("user_id", _day(), "item_id")
        .distinct()
    ).df
    n_baskets = basket_items.agg(F.count_distinct("user_id", "day")).scalar()
    frequent_items = (
        basket_items.groupBy("item_id")
        .count()
        .filter(F.col("count") / n_baskets >= min_support)
        .select("item_id", F.col("item_id").alias("frequent_id"))
    )
    return _collect_baskets(
        lookup(basket_items, frequent_items, ["item_id"]), F.col("frequent_id"), "day"
    )


def merge_baskets(baskets: DataFrame) -> DataFrame:
    """Merge baskets that have the same user and day."""
    basket_items = baskets.select("user_id", "day", F.explode("items").alias("member"))
    return _collect_baskets(basket_items, F.col("member"), "day")
