"""Generate association rules from frequent itemsets, evaluate them and apply them."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.execution import Stored, store, estimate_task_count
from shoplens.functions.columns import first_matching_name
from shoplens.operators.combining import null_safe_join, lookup
from shoplens.operators.itemsets import (
    count_itemset_frequencies,
    frequent_itemsets,
    join_contained_itemsets,
)

# Standard interestingness metrics, in terms of the support of a rule (s), its antecedents (a) and
# its consequents (c). Conviction is null where it would be infinite.
RULE_METRICS = {
    "antecedent_support": "a",
    "consequent_support": "c",
    "support": "s",
    "confidence": "freq / antecedent_freq",
    "lift": "freq / antecedent_freq / c",
    "leverage": "s - a * c",
    "conviction": "try_divide(1 - c, 1 - freq / antecedent_freq)",
    "zhangs_metric": "coalesce(try_divide(s - a * c, greatest(s * (1 - a), a * (c - s))), 0)",
    "jaccard": "freq / (antecedent_freq + consequent_freq - freq)",
    "certainty": "coalesce(try_divide(freq / antecedent_freq - c, 1 - c), 0)",
    "kulczynski": "(freq / antecedent_freq + freq / consequent_freq) / 2",
}

# Basket counts used to compute the rule metrics, kept for exact ordering and rounding.
RULE_COUNT_COLUMNS = ("antecedent_freq", "consequent_freq", "n_baskets")


class MiningThresholds(NamedTuple):
    """Minimum support and confidence for a rule. Both thresholds are inclusive."""

    support: float | Column
    confidence: float | Column


def _checkpoint_and_enumerate_splits(
    df: DataFrame, items_col: str
) -> tuple[Stored, DataFrame]:
    """Return the checkpointed table and one row per split of ``items_col`` into two non-empty sides.

    ``split`` is a bitmask with one bit per item. Even a few long arrays produce many splits, so the
    partition count is based on the number of splits rather than the number of rows.
    """
    stored = store(df, n_splits=F.sum(2 ** F.size(items_col)))
    splittable = stored.df.filter(F.size(items_col) > 1)
    n_tasks = estimate_task_count(df.sparkSession, int(stored.metrics["n_splits"] or 0))
    if n_tasks > 1:
        splittable = splittable.repartition(n_tasks, items_col)
    bitmasks = F.expr(f"explode(sequence(1L, shiftleft(1L, size({items_col})) - 2))")
    return stored, splittable.withColumn("split", bitmasks)


def _select_rule_side(items_col: str, bit: int) -> Column:
    return F.expr(
        f"filter({items_col}, (member, place) -> bit_get(split, place) = {bit})"
    )


def association_rules(
    itemsets: DataFrame, min_confidence: float | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Generate all rules meeting ``min_confidence`` by splitting each itemset into two non-empty sides.

    Either side may contain multiple items. Returns ``by``, ``antecedents``, ``consequents``,
    ``freq``, the ``RULE_METRICS`` and the ``RULE_COUNT_COLUMNS``.
    """
    stored, splits = _checkpoint_and_enumerate_splits(
        itemsets.select(*by, "items", "freq", "n_baskets"), "items"
    )

    def with_rule_side(df: DataFrame, side: str, bit: int) -> DataFrame:
        side_items = _select_rule_side("items", bit)
        side_counts = stored.select(*by, f"items AS {side}s", f"freq AS {side}_freq")
        return lookup(
            df.withColumn(f"{side}s", side_items),
            side_counts,
            [*by, f"{side}s"],
            "inner",
        )

    return (
        splits.transform(with_rule_side, "antecedent", 1)
        .filter(F.expr(RULE_METRICS["confidence"]) >= min_confidence)
        .transform(with_rule_side, "consequent", 0)
        .selectExpr(
            "*",
            "freq / n_baskets AS s",
            "antecedent_freq / n_baskets AS a",
            "consequent_freq / n_baskets AS c",
        )
        .selectExpr(
            *by,
            "antecedents",
            "consequents",
            "freq",
            *(f"{formula} AS {name}" for name, formula in RULE_METRICS.items()),
            *RULE_COUNT_COLUMNS,
        )
    )


def mine_rules(
    baskets: DataFrame, thresholds: MiningThresholds, by: Sequence[str] = ()
) -> DataFrame:
    """Mine association rules from baskets, separately for each ``by`` group."""
    return association_rules(
        frequent_itemsets(baskets, thresholds.support, by), thresholds.confidence, by
    )


def filter_rules_by_item(rules: DataFrame, item: str) -> DataFrame:
    """Return the rules with an exact match for ``item`` on either side, adding the matching ``side``."""
    side_matches = {
        side: F.array_contains(f"{side}s", item)
        for side in ("antecedent", "consequent")
    }
    return rules.withColumn("side", first_matching_name(side_matches)).filter(
        "side IS NOT NULL"
    )


def prune_redundant_rules(rules: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep only the rules in which every antecedent improves confidence (Bayardo et al., 1999).

    A rule is dropped if a proper subset of its antecedents, including the empty set, predicts the
    same consequents with equal or higher confidence.
    """
    rule_keys = [*by, "antecedents", "consequents"]
    stored, splits = _checkpoint_and_enumerate_splits(rules, "antecedents")
    subrules = stored.select(
        *by, "antecedents AS fewer", "consequents", "confidence AS rival"
    )
    antecedent_subsets = splits.withColumn("fewer", _select_rule_side("antecedents", 1))
    redundant_rules = (
        lookup(antecedent_subsets, subrules, [*by, "fewer", "consequents"], "inner")
        .filter("rival >= confidence")
        .select(rule_keys)
        .distinct()
    )
    return null_safe_join(
        stored.df.filter("confidence > consequent_support"),
        redundant_rules,
        rule_keys,
        "left_anti",
    )


def recommend_categories(histories: DataFrame, rules: DataFrame) -> DataFrame:
    """Recommend categories not in a user's history, with the rule count and max confidence and lift.

    A rule matches a user whose ``items`` contain all of its antecedents.
    """
    matched_rules = join_contained_itemsets(
        histories,
        rules.select("antecedents", "consequents", "confidence", "lift"),
        "antecedents",
    )
    return (
        matched_rules.withColumn(
            "category", F.explode(F.array_except("consequents", "items"))
        )
        .groupBy("user_id", "category")
        .agg(
            F.count("*").alias("n_rules"),
            F.max("confidence").alias("confidence"),
            F.max("lift").alias("lift"),
        )
    )


def evaluate_rules_on_holdout(
    rules: DataFrame, holdout_baskets: DataFrame, thresholds: MiningThresholds
) -> DataFrame:
    """Evaluate each rule on holdout baskets; ``holds`` is true if it still meets ``thresholds``."""
    stored_rules = store(
        rules.select(
            "antecedents",
            "consequents",
            "confidence",
            F.sort_array(F.concat("antecedents", "consequents")).alias("both"),
        )
    ).df
    itemsets = stored_rules.select(
        F.explode(F.array("antecedents", "both")).alias("items")
    )
    counts = store(count_itemset_frequencies(holdout_baskets, itemsets))
    antecedent_counts = counts.select("items AS antecedents", "freq AS n_antecedent")
    joint_counts = counts.select("items AS both", "freq AS n_both", "n_baskets")

    support = F.try_divide("n_both", "n_baskets")
    confidence = F.try_divide("n_both", "n_antecedent")
    meets_thresholds = (support >= thresholds.support) & (
        confidence >= thresholds.confidence
    )
    return lookup(
        lookup(stored_rules, antecedent_counts, ["antecedents"]), joint_counts, ["both"]
    ).select(
        "antecedents",
        "consequents",
        "confidence",
        "n_antecedent",
        "n_both",
        support.alias("new_support"),
        confidence.alias("new_confidence"),
        F.coalesce(meets_thresholds, F.lit(False)).alias("holds"),
    )
