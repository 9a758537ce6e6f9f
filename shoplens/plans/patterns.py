"""Frequent itemset, association rule and sequential pattern mining on purchase data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.domain import ELECTRONICS
from shoplens.execution import run_concurrently, new_scratch_path, store
from shoplens.jobs.rule_refresh import RuleStore
from shoplens.operators import baskets, itemsets, rules, sequences, shop_patterns
from shoplens.operators.itemsets import format_itemset_columns
from shoplens.operators.purchases import enrich_with_catalog
from shoplens.operators.rules import RULE_COUNT_COLUMNS, MiningThresholds
from shoplens.operators.shop_patterns import (
    MINING_THRESHOLDS,
    BasketPatterns,
    mine_rules_for_kind,
)
from shoplens.plans import inputs
from shoplens.sources.sinks import write_listings
from shoplens.sources.versions import publish

# Individual products are far less frequent than categories, so they need a lower minimum support.
PRODUCT_THRESHOLDS = MiningThresholds(support=0.002, confidence=0.5)

BRIEF_RULE_COLUMNS = (
    "antecedents",
    "consequents",
    "freq",
    "support",
    "confidence",
    "lift",
)


def _checkpoint_basket_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint the fact columns used to build baskets, so the input is parsed only once."""
    facts = inputs.facts(spark, data_dir)
    return store(
        facts.select("user_id", "ts", "payment_method", "payment_status", "category")
    ).df


def _patterns(spark: SparkSession, data_dir: str) -> BasketPatterns:
    return BasketPatterns(_checkpoint_basket_facts(spark, data_dir))


def _format_for_output(patterns_df: DataFrame) -> DataFrame:
    return format_itemset_columns(patterns_df).drop(*RULE_COUNT_COLUMNS)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent itemsets in the category, payment and refund baskets."""
    return _format_for_output(_patterns(spark, data_dir).itemsets)


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a quick summary of the frequent category itemsets.

    Identical baskets are aggregated, so there is no approximation error.
    """
    daily_baskets = baskets.category_baskets(inputs.facts(spark, data_dir))
    itemsets_df = itemsets.frequent_itemsets(
        daily_baskets, MINING_THRESHOLDS["category"].support
    )
    return format_itemset_columns(itemsets_df).select("items", "size", "support")


def maximal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent itemsets with no frequent superset; all others are subsets of these."""
    itemsets_df = _patterns(spark, data_dir).itemsets
    return _format_for_output(
        itemsets.maximal_itemsets(itemsets_df, by=["basket_kind"])
    )


def essential_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules for each basket kind, excluding those made redundant by a simpler rule."""
    pruned_rules = rules.prune_redundant_rules(
        _patterns(spark, data_dir).rules_by_kind(), by=["basket_kind"]
    )
    return format_itemset_columns(pruned_rules).select(
        "basket_kind", *BRIEF_RULE_COLUMNS
    )


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all four rule sets with all their metrics, from a single mining run."""
    return _format_for_output(_patterns(spark, data_dir).rules)


def category_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between categories that a user buys on the same day."""
    return _format_for_output(
        mine_rules_for_kind(inputs.facts(spark, data_dir), "category")
    )


def electronics_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category rules with electronics in the antecedent or consequent."""
    rules_df = mine_rules_for_kind(inputs.facts(spark, data_dir), "category")
    return _format_for_output(rules.filter_rules_by_item(rules_df, ELECTRONICS))


def payment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between (payment method, category) pairs of the same user."""
    return _format_for_output(
        mine_rules_for_kind(inputs.facts(spark, data_dir), "payment")
    )


def refund_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between categories that are refunded together."""
    return _format_for_output(
        mine_rules_for_kind(inputs.facts(spark, data_dir), "refund")
    )


def product_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between individual products that a user buys on the same day."""
    daily_baskets = baskets.product_baskets(
        inputs.items(spark, data_dir), PRODUCT_THRESHOLDS.support
    )
    return format_itemset_columns(
        rules.mine_rules(daily_baskets, PRODUCT_THRESHOLDS)
    ).select(*BRIEF_RULE_COLUMNS)


def rules_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine category rules per quarter to distinguish stable rules from seasonal ones."""
    rules_df = shop_patterns.mine_rules_by_quarter(inputs.facts(spark, data_dir))
    return format_itemset_columns(rules_df).select(
        "quarter", *BRIEF_RULE_COLUMNS, "n_quarters"
    )


def refund_prone_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category itemsets that are refunded often relative to how often they are bought."""
    return format_itemset_columns(
        shop_patterns.refund_prone_itemsets(inputs.facts(spark, data_dir))
    )


def rule_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the category rules to recommend categories that each user has never bought."""
    facts = _checkpoint_basket_facts(spark, data_dir)
    return rules.recommend_categories(
        baskets.category_histories(facts), mine_rules_for_kind(facts, "category")
    )


def rule_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the category rules on a holdout set of purchases from the later feed."""
    rules_df, holdout_baskets = run_concurrently(
        spark,
        lambda: mine_rules_for_kind(inputs.facts(spark, data_dir), "category"),
        lambda: baskets.category_baskets(inputs.facts(spark, data_dir, "user_feed")),
    )
    return format_itemset_columns(
        rules.evaluate_rules_on_holdout(
            rules_df, holdout_baskets, MINING_THRESHOLDS["category"]
        )
    )


def top_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent itemsets for each basket kind."""
    return _patterns(spark, data_dir).top_itemsets()


def top_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 rules with the highest lift in each rule set."""
    return _patterns(spark, data_dir).top_rules()


def pattern_listing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write text listings of all itemsets by support and all rules by lift; return the entries."""
    listings = store(_patterns(spark, data_dir).listings()).df
    with publish(spark, output_dir or new_scratch_path(spark, "listings")) as run_dir:
        write_listings(listings, run_dir)
    return listings


def sequential_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ordered category pairs a user buys within 30 whole days, most frequent first."""
    pairs = sequences.sequential_patterns(inputs.facts(spark, data_dir))
    return pairs.orderBy(F.desc("count"), "antecedent", "consequent")


def later_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count category pairs whose second purchase is strictly later, with user count and mean gap."""
    return sequences.later_purchase_pairs(inputs.facts(spark, data_dir))


def top_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent pairs from ``sequential_patterns``."""
    return sequences.top_sequences(
        sequences.sequential_patterns(inputs.facts(spark, data_dir))
    )


def frequent_purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent category sequences of any length, with each step bought on a later day."""
    return sequences.mine_frequent_sequences(inputs.facts(spark, data_dir))


def refresh_category_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed an empty store with the export's baskets, upsert the feed's, and re-mine the rules."""
    rule_store = RuleStore(spark, output_dir or new_scratch_path(spark, "rule-store"))
    catalog = store(inputs.catalog(spark, data_dir))
    if rule_store.is_empty():
        rule_store.add(enrich_with_catalog(inputs.items(spark, data_dir), catalog))
    rule_store.add(
        enrich_with_catalog(inputs.items(spark, data_dir, "user_feed"), catalog)
    )
    return format_itemset_columns(rule_store.refresh()).select(*BRIEF_RULE_COLUMNS)
