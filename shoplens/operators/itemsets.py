"""Level-wise frequent pattern mining using joins and aggregations.

MLlib's FP-Growth builds the tree of all baskets containing an item in a single task, so a popular
item causes a skewed task that grows with the data. Here the baskets are not shuffled: each pass
matches the frequent patterns found so far against every basket and shuffles only the partial
counts of their extensions. Any number of groups, each with its own support threshold, can be mined
in the same passes.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.execution import Stored, store, estimate_task_count
from shoplens.operators.combining import null_safe_join, lookup, union_tables

ITEM_SEPARATOR = ", "

# Short patterns have many matches, which are cheaper to recompute than to materialize. Matches of
# longer patterns are checkpointed periodically, so no pass recomputes more than this many levels.
_LEVELS_PER_CHECKPOINT = 5

# Pruning infrequent items from the baskets is worthwhile once they exceed this fraction.
_MIN_PRUNE_FRACTION = 0.05


def format_itemset_columns(df: DataFrame) -> DataFrame:
    """Format the ``items``, ``antecedents`` and ``consequents`` arrays as delimited strings."""
    columns = [
        name for name in ("items", "antecedents", "consequents") if name in df.columns
    ]
    return df.withColumns(
        {name: F.array_join(name, ITEM_SEPARATOR) for name in columns}
    )


def mine_frequent_patterns(
    records: DataFrame,
    extend: Callable[[DataFrame], DataFrame],
    min_support: float | Column,
    by: Sequence[str] = (),
    repeats_allowed: bool = False,
    narrow: Callable[[Stored], DataFrame] | None = None,
) -> DataFrame:
    """Return frequent patterns of any length as ``by``, ``total``, ``pattern`` and ``freq``.

    Each record has a ``weight`` and its group's ``total``. ``extend`` explodes a record into one
    row per candidate next ``member``. Each pattern in a level (the patterns of one length) gets an
    ID in column ``node``, so records reference it by ID instead of carrying an array.

    ``narrow`` takes the frequent single items and returns the input records for later levels.
    """

    def build_level(counts: DataFrame, pattern_expr: str, *key_columns: str) -> Stored:
        level = counts.filter(F.col("freq") / F.col("total") >= min_support).selectExpr(
            *by, "total", f"{pattern_expr} AS pattern", "freq", *key_columns
        )
        return store(
            level.withColumn("node", F.monotonically_increasing_id()),
            freq=F.sum("freq"),
        )

    def match_level(candidates: DataFrame, level: Stored, keys: list[str]) -> DataFrame:
        return lookup(candidates, level.select(*keys, "node"), keys, "inner").drop(
            *keys
        )

    freq = F.sum("weight").alias("freq")
    counts = extend(records).groupBy(*by, "total", "member").agg(freq)
    level = build_level(counts, "array(member)", "member")
    candidates = extend(narrow(level) if narrow else records)
    matches = match_level(candidates, level, [*by, "member"]).drop("total")
    levels = [level.df]

    # Apriori property: a frequent set of k + 1 distinct items has k + 1 frequent subsets of size k.
    while level.rows > (0 if repeats_allowed else len(levels)):
        if len(levels) % _LEVELS_PER_CHECKPOINT == 0:
            matches = matches.checkpoint()
        join_keys = ["parent", "member"]
        parents = level.select(*by, "total", "pattern", "node AS parent")
        candidates = extend(matches.withColumnRenamed("node", "parent"))
        # After aggregation a parent has one row per item, not per record, so it is not a hot key.
        counts = (
            candidates.groupBy(*join_keys).agg(freq).join(parents.for_join(), "parent")
        )
        level = build_level(counts, "concat(pattern, array(member))", *join_keys)
        matches = match_level(candidates, level, join_keys)
        levels.append(level.df)
    return union_tables(levels).select(*by, "total", "pattern", "freq")


def _extend_itemsets(baskets: DataFrame) -> DataFrame:
    """Explode only the sorted items after offset ``passed``, so each itemset is generated once."""
    return baskets.selectExpr(
        "*", "posexplode(slice(items, passed + 1, size(items))) AS (skipped, member)"
    ).selectExpr("* EXCEPT (passed, skipped)", "passed + skipped + 1 AS passed")


def _to_weighted_baskets(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate baskets, recording the number of occurrences as ``weight``."""
    sorted_items = F.expr(
        "sort_array(array_except(items, array(string(NULL)))) AS items"
    )
    return baskets.groupBy(*by, sorted_items).agg(F.count("*").alias("weight"))


def prune_baskets(
    weighted: DataFrame, frequent_items: Stored, by: Sequence[str] = ()
) -> DataFrame:
    """Keep only ``frequent_items`` in distinct weighted baskets and merge resulting duplicates."""
    hashed_baskets = weighted.withColumn(
        "basket", F.unhex(F.sha2(F.to_json("items"), 256))
    )
    basket_items = hashed_baskets.withColumn("member", F.explode("items")).drop("items")
    retained_items = lookup(basket_items, frequent_items, [*by, "member"], "left_semi")
    group_columns = [
        name for name in weighted.columns if name not in ("items", "weight")
    ]
    return (
        retained_items.groupBy(*group_columns, "weight", "basket")
        .agg(F.sort_array(F.collect_list("member")).alias("items"))
        .groupBy(*group_columns, "items")
        .agg(F.sum("weight").alias("weight"))
    )


def frequent_itemsets(
    baskets: DataFrame, min_support: float | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Find itemsets of any size whose support within their group is at least ``min_support``.

    Returns ``by``, the sorted ``items``, ``size``, ``freq``, ``support`` and ``n_baskets``.
    ``min_support`` may be an expression over the ``by`` columns.
    """
    spark = baskets.sparkSession
    weighted = store(
        _to_weighted_baskets(baskets, by),
        total=F.sum("weight"),
        members=F.sum(F.size("items") * F.col("weight")),
        steps=F.sum(F.size("items") ** 2 / 2),
    )
    records = weighted.df.withColumn("passed", F.lit(0))
    if by:
        records = lookup(
            records, records.groupBy(*by).agg(F.sum("weight").alias("total")), by
        )
    else:
        records = records.withColumn(
            "total", F.lit(weighted.metrics["total"]).cast("bigint")
        )

    def prepare_records(singletons: Stored) -> DataFrame:
        n_frequent = singletons.metrics["freq"] or 0
        n_items = weighted.metrics["members"] or 0
        prepared = records
        if n_frequent < (1 - _MIN_PRUNE_FRACTION) * n_items:
            prepared = prune_baskets(records, singletons.select(*by, "member"), by)
        # Long baskets are expensive to expand and may need more tasks than their size suggests.
        n_tasks = estimate_task_count(spark, int(weighted.metrics["steps"] or 0))
        if n_tasks > estimate_task_count(spark, weighted.rows):
            prepared = prepared.repartition(n_tasks, "items")
        return records if prepared is records else prepared.checkpoint()

    patterns = mine_frequent_patterns(
        records, _extend_itemsets, min_support, by, narrow=prepare_records
    )
    return patterns.selectExpr(
        *by,
        "pattern AS items",
        "size(pattern) AS size",
        "freq",
        "freq / total AS support",
        "total AS n_baskets",
    )


def maximal_itemsets(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the frequent itemsets with no frequent superset. All others are subsets of these."""
    subsets = itemsets.withColumn("member", F.explode("items")).select(
        *by, F.array_remove("items", F.col("member")).alias("items")
    )
    return null_safe_join(itemsets, subsets.distinct(), [*by, "items"], "left_anti")


def join_contained_itemsets(
    baskets: DataFrame, itemsets: DataFrame, items_col: str
) -> DataFrame:
    """Join each basket to the rows of ``itemsets`` whose ``items_col`` array is a subset of it.

    The itemset's first item is the join key, so it is only checked against baskets with that item.
    """
    keyed_baskets = baskets.withColumn("_anchor", F.explode("items"))
    keyed_itemsets = itemsets.withColumn("_anchor", F.col(items_col)[0])
    return (
        lookup(keyed_baskets, keyed_itemsets, ["_anchor"], "inner")
        .filter(F.forall(items_col, lambda item: F.array_contains("items", item)))
        .drop("_anchor")
    )


def count_itemset_frequencies(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Return ``freq`` (possibly 0) and ``n_baskets`` per distinct ``items`` in ``itemsets``."""
    weighted = store(_to_weighted_baskets(baskets), total=F.sum("weight"))
    targets = itemsets.select(F.col("items").alias("wanted")).distinct()
    matches = join_contained_itemsets(weighted.df, targets, "wanted").select(
        "wanted", "weight"
    )
    return (
        matches.unionByName(targets.withColumn("weight", F.lit(0)))
        .groupBy(F.col("wanted").alias("items"))
        .agg(F.sum("weight").alias("freq"))
        .withColumn("n_baskets", F.lit(weighted.metrics["total"] or 0).cast("bigint"))
    )
