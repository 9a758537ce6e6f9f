"""Market basket analysis for the shop: basket kinds, mining thresholds and result rankings."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.domain import ELECTRONICS
from shoplens.execution import store
from shoplens.functions.columns import map_values
from shoplens.functions.dates import period_label
from shoplens.functions.ratios import exact_product, format_fraction, fraction_sort_key
from shoplens.operators.baskets import category_baskets, payment_baskets, refund_baskets
from shoplens.operators.combining import union_labelled
from shoplens.operators.itemsets import (
    format_itemset_columns,
    count_itemset_frequencies,
    frequent_itemsets,
)
from shoplens.operators.ordering import top_k, with_row_number
from shoplens.operators.rules import (
    MiningThresholds,
    association_rules,
    mine_rules,
    filter_rules_by_item,
)

BASKET_BUILDERS = {
    "category": category_baskets,
    "payment": payment_baskets,
    "refund": refund_baskets,
}

# Minimum support and confidence for each basket kind.
MINING_THRESHOLDS = {
    "category": MiningThresholds(0.02, 0.5),
    "payment": MiningThresholds(0.01, 0.6),
    "refund": MiningThresholds(0.005, 0.4),
}

RULE_SETS = ("category_rules", "electronics_rules", "payment_rules", "refund_rules")

# Text listing templates. The labels mean "itemset", "support", "rule", "confidence" and "lift".
_ITEMSET_LINE_TEMPLATES = ("项集: %s", "支持度: %s")
_RULE_LINE_TEMPLATES = ("规则: %s => %s", "支持度: %s, 置信度: %s, 提升度: %s")


def mine_rules_for_kind(
    facts: DataFrame, kind: str, thresholds: MiningThresholds | None = None
) -> DataFrame:
    """Mine association rules from the 'category', 'payment' or 'refund' baskets."""
    return mine_rules(
        BASKET_BUILDERS[kind](facts), thresholds or MINING_THRESHOLDS[kind]
    )


def mine_rules_by_quarter(
    facts: DataFrame, thresholds: MiningThresholds = MINING_THRESHOLDS["category"]
) -> DataFrame:
    """Mine category rules per ``quarter`` and count the quarters in which each rule holds."""
    baskets = category_baskets(facts).withColumn(
        "quarter", period_label("quarter", F.col("day"))
    )
    rule_window = Window.partitionBy("antecedents", "consequents")
    return mine_rules(baskets, thresholds, by=["quarter"]).withColumn(
        "n_quarters", F.count("*").over(rule_window).cast("int")
    )


def refund_prone_itemsets(
    facts: DataFrame, min_support: float = MINING_THRESHOLDS["refund"].support
) -> DataFrame:
    """Compute the refund rate and lift of each frequently refunded category itemset."""
    facts = store(facts.select("user_id", "ts", "payment_status", "category")).df
    refunded = frequent_itemsets(refund_baskets(facts), min_support)
    purchase_counts = count_itemset_frequencies(
        category_baskets(facts), refunded
    ).selectExpr("items", "freq AS total_freq", "n_baskets AS all_baskets")
    return refunded.join(purchase_counts, "items").selectExpr(
        "items",
        "freq AS refund_freq",
        "total_freq",
        "freq / total_freq AS refund_rate",
        "freq / total_freq / (n_baskets / all_baskets) AS refund_lift",
    )


def _lift_desc_sort_key() -> Column:
    """Return an exact sort key that orders rules by descending lift within one rule set."""
    freq_product = exact_product(F.col("antecedent_freq"), F.col("consequent_freq"))
    return fraction_sort_key(freq_product, F.col("freq"))


class BasketPatterns:
    """Frequent itemsets and association rules for all three basket kinds, mined together.

    ``facts`` is read once per kind, so it should come from a checkpoint.
    """

    def __init__(
        self,
        facts: DataFrame,
        thresholds: Mapping[str, MiningThresholds] = MINING_THRESHOLDS,
        focus_category: str = ELECTRONICS,
    ):
        self._limits = thresholds
        self._focus = focus_category
        baskets = {
            kind: BASKET_BUILDERS[kind](facts).select("items") for kind in thresholds
        }
        min_support = map_values(
            "basket_kind", {kind: thresholds[kind].support for kind in thresholds}
        )
        self.itemsets = frequent_itemsets(
            union_labelled("basket_kind", baskets), min_support, by=["basket_kind"]
        )

    def rules_by_kind(self) -> DataFrame:
        """Return the association rules for each ``basket_kind``."""
        min_confidence = map_values(
            "basket_kind",
            {kind: thresholds.confidence for kind, thresholds in self._limits.items()},
        )
        return association_rules(self.itemsets, min_confidence, by=["basket_kind"])

    @cached_property
    def rules(self) -> DataFrame:
        """All rules by ``rule_set``: one set per kind, plus category rules with the focus category."""
        all_rules = store(self.rules_by_kind()).df
        focus_rules = filter_rules_by_item(
            all_rules.filter("basket_kind = 'category'"), self._focus
        )
        return (
            all_rules.unionByName(
                focus_rules.drop("side").withColumn("basket_kind", F.lit("electronics"))
            )
            .selectExpr("concat(basket_kind, '_rules') AS rule_set", "*")
            .drop("basket_kind")
        )

    def top_itemsets(self, k: int = 20) -> DataFrame:
        """Return the ``k`` most frequent itemsets per kind, breaking ties lexicographically."""
        ranked = top_k(
            format_itemset_columns(self.itemsets),
            k,
            [F.desc("freq"), "items"],
            by=["basket_kind"],
        )
        return ranked.select("basket_kind", "rank", "items", "freq", "support")

    def top_rules(self, k: int = 20) -> DataFrame:
        """Return the ``k`` highest-lift rules per rule set, breaking ties lexicographically."""
        rule_cols = ("antecedents", "consequents")
        ranked = top_k(
            format_itemset_columns(self.rules),
            k,
            [_lift_desc_sort_key(), *rule_cols],
            by=["rule_set"],
        )
        return ranked.select(
            "rule_set", "rank", *rule_cols, "freq", "support", "confidence", "lift"
        )

    def listings(self) -> DataFrame:
        """Format every itemset and rule as two lines of text, numbered in rank order."""
        freq = F.col("freq")
        n_baskets = F.col("n_baskets")
        support = format_fraction(freq, n_baskets)
        itemsets = format_itemset_columns(self.itemsets).select(
            F.expr("concat(basket_kind, '_itemsets') AS listing"),
            fraction_sort_key(n_baskets, freq).alias("weakness"),
            F.array("items").alias("labels"),
            F.format_string(_ITEMSET_LINE_TEMPLATES[0], "items").alias("pattern_line"),
            F.format_string(_ITEMSET_LINE_TEMPLATES[1], support).alias("metric_line"),
        )
        confidence = format_fraction(freq, F.col("antecedent_freq"))
        lift = format_fraction(
            exact_product(freq, n_baskets),
            exact_product(F.col("antecedent_freq"), F.col("consequent_freq")),
        )
        rules = format_itemset_columns(self.rules).select(
            F.col("rule_set").alias("listing"),
            _lift_desc_sort_key().alias("weakness"),
            F.array("antecedents", "consequents").alias("labels"),
            F.format_string(
                _RULE_LINE_TEMPLATES[0], "antecedents", "consequents"
            ).alias("pattern_line"),
            F.format_string(_RULE_LINE_TEMPLATES[1], support, confidence, lift).alias(
                "metric_line"
            ),
        )
        numbered = with_row_number(
            itemsets.unionByName(rules), ["weakness", "labels"], ["listing"]
        )
        return numbered.select("listing", "position", "pattern_line", "metric_line")
