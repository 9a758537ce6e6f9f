"""Sequential purchase patterns: item pairs within a time window, and longer category sequences.

A sweep-line algorithm counts pairs without materializing them. Each item emits an *open* event at
purchase time and a *close* event when its window expires. Over the sorted events, a running total
per category gives the number of open items, which is the number of pairs the next item completes.
Each user's events sum to zero, so one global running total works for all users, and
``running_totals`` can split it into even partitions even when one user dominates the data.

The sweep adds one column per category to every event, so ``sequential_patterns`` uses it only for
high-volume users, whose pairs are too many to materialize, and a self-join for everyone else.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.domain import UNKNOWN
from shoplens.execution import Stored, rows_per_task, store, estimate_task_count
from shoplens.functions.dates import epoch_micros
from shoplens.operators.combining import lookup, union_labelled, union_tables
from shoplens.operators.itemsets import mine_frequent_patterns
from shoplens.operators.loyalty import collect_purchase_days
from shoplens.operators.ordering import running_totals, top_k

SEQUENCE_COLUMNS = ("user_id", "ts", "row_order", "item_pos", "category")
MAX_GAP_DAYS = 30
MIN_SEQUENCE_SUPPORT = 0.02
SEQUENCE_SEPARATOR = " => "

_MICROS_PER_DAY = 86_400_000_000

# Maximum running-total columns (one per category) in a pass; more categories need extra passes.
_CATEGORIES_PER_PASS = 64

# Users with more items use the sweep. This caps join comparisons per item and rows per join key.
_SELF_JOIN_MAX_ITEMS = 200

# Row multiplier for sizing join tasks: each item appears on both sides and produces many pairs.
_ROWS_PER_JOINED_ITEM = 16


def _window_end(max_days: int) -> Column:
    """Return the earliest timestamp more than ``max_days`` whole days after ``ts``."""
    return F.expr(f"ts + INTERVAL {max_days + 1} DAYS")


def _get_categories(items: Stored) -> list[str]:
    return sorted(items.metrics["categories"]) or [UNKNOWN]


def _encode_categories(items: Stored) -> DataFrame:
    """Replace ``category`` with an integer ``code``, which is cheaper to shuffle and sort."""
    position = F.array_position(F.lit(_get_categories(items)), F.col("category"))
    return items.df.withColumn("code", (position - 1).cast("int")).drop("category")


def _decode_categories(pairs: DataFrame, items: Stored) -> DataFrame:
    """Map the ``antecedent`` and ``consequent`` codes back to the category names of ``items``."""
    categories = F.lit(_get_categories(items))
    return pairs.withColumns(
        {side: F.get(categories, side) for side in ("antecedent", "consequent")}
    )


def _run_sweep_line(
    items: Stored,
    events: Sequence[Column],
    order_by: Sequence[str],
    aggregate_pairs: Callable[[DataFrame, Mapping[int, str]], DataFrame],
    with_ties: bool = False,
    counted: str = "true",
) -> DataFrame:
    """Explode items into ``events``, compute running totals of open items, and aggregate pairs.

    Each event is a struct whose ``change`` is the delta to the open-item count of its category
    ``code``. ``aggregate_pairs`` receives the events and a mapping of code to running-total column.
    It must return ``antecedent`` and ``consequent`` as codes, which are then decoded to names.
    With ``with_ties``, events with equal sort keys are applied together rather than sequentially.
    Only items that satisfy the SQL predicate ``counted`` contribute to the totals.
    """
    events_df = (
        _encode_categories(items).select("*", F.inline(F.array(*events))).drop("ts")
    )
    codes = range(len(_get_categories(items)))
    n_events = items.rows * len(events)
    pass_results = []
    for start in codes[::_CATEGORIES_PER_PASS]:
        total_cols = {
            code: f"open_{code}" for code in codes[start : start + _CATEGORIES_PER_PASS]
        }
        delta_exprs = {
            name: f"if(code = {code} AND {counted}, change, 0)"
            for code, name in total_cols.items()
        }
        totals_df = running_totals(
            events_df, n_events, order_by, delta_exprs, with_ties=with_ties
        )
        pass_results.append(aggregate_pairs(totals_df, total_cols))
    return _decode_categories(union_tables(pass_results), items)


def _unpivot_category_totals(df: DataFrame, total_cols: Mapping[int, str]) -> DataFrame:
    """Unpivot ``total_cols`` into rows of category code (``other``) and total (``n_open``)."""
    id_cols = [name for name in df.columns if name not in total_cols.values()]
    return (
        df.selectExpr(
            *id_cols,
            f"posexplode(array({', '.join(total_cols.values())})) AS (other, n_open)",
        )
        .filter("n_open > 0")
        .withColumn("other", F.col("other") + min(total_cols))
    )


def categories_metric() -> Column:
    """Return the ``categories`` metric, which lets stored facts skip a second materialization."""
    return F.collect_set("category")


def _tiebreak_columns(new: str | None) -> list[str]:
    """Return the sort columns that break ties between a user's items with the same timestamp."""
    return ["row_order", "item_pos", new] if new else ["row_order", "item_pos"]


def _count_pairs_by_sweep(
    items: Stored, max_days: int, by: Sequence[str], new: str | None
) -> DataFrame:
    """Count pairs without materializing them, in time linear in each user's item count.

    The running totals track only new items that are open. These are the antecedents of any item at
    its open event, and the consequents of an existing (not new) item at its close event.
    """
    is_new = new or "true"
    events = [
        F.struct(F.col("ts").alias("at"), F.lit(1).alias("change")),
        F.struct(_window_end(max_days).alias("at"), F.lit(-1).alias("change")),
    ]

    def aggregate_pairs(
        totals_df: DataFrame, total_cols: Mapping[int, str]
    ) -> DataFrame:
        # A new item is included in the total at its own open event, so subtract the self-pair.
        sum_exprs = (
            F.expr(f"sum({name} - int(code = {code} AND {is_new})) AS {name}")
            for code, name in total_cols.items()
        )
        probe_events = totals_df.filter(f"change = 1 OR NOT {is_new}")
        pair_counts = probe_events.groupBy(*by, "code", "change").agg(*sum_exprs)
        return _unpivot_category_totals(pair_counts, total_cols).selectExpr(
            *by,
            "if(change = 1, other, code) AS antecedent",
            "if(change = 1, code, other) AS consequent",
            "n_open AS count",
        )

    order_by = [*by, "user_id", "at", "change", *_tiebreak_columns(new)]
    return _run_sweep_line(items, events, order_by, aggregate_pairs, counted=is_new)


def _count_pairs_by_self_join(
    items: Stored, max_days: int, by: Sequence[str], new: str | None
) -> DataFrame:
    """Count pairs for low-volume users with a self-join whose sides reuse one shuffle."""
    n_tasks = estimate_task_count(
        items.df.sparkSession, items.rows * _ROWS_PER_JOINED_ITEM
    )
    # Row numbers make tied items pair only once. Sorting by code keeps both join sides consistent.
    user_window = Window.partitionBy("user_id").orderBy(
        "ts", *_tiebreak_columns(new), "code"
    )
    numbered = (
        _encode_categories(items)
        .repartition(n_tasks, "user_id")
        .withColumns(
            {"place": F.row_number().over(user_window), "closes": _window_end(max_days)}
        )
    )
    join_conditions = [
        F.expr("a.user_id = b.user_id AND a.place < b.place AND b.ts < a.closes"),
        *(F.expr(f"a.{key} <=> b.{key}") for key in by),
    ]
    if new:
        join_conditions.append(F.expr(f"a.{new} OR b.{new}"))
    pairs = (
        numbered.alias("a")
        .join(numbered.hint("merge").alias("b"), join_conditions)
        .selectExpr(
            *(f"a.{key}" for key in by), "a.code AS antecedent", "b.code AS consequent"
        )
    )
    return _decode_categories(
        pairs.groupBy(*by, "antecedent", "consequent").count(), items
    )


def sequential_patterns(
    facts: DataFrame | Stored,
    max_days: int = MAX_GAP_DAYS,
    include_same_time: bool = True,
    by: Sequence[str] = (),
    new: str | None = None,
) -> DataFrame:
    """Count same-user item pairs within ``max_days``, by ``antecedent`` and ``consequent`` category.

    Each item pairs with every later one, and gaps are measured in whole elapsed days. Items with
    the same timestamp pair in row and item order, unless ``include_same_time`` is false.
    If ``new`` names a boolean column, only pairs with at least one new item are counted.
    """
    df = facts.df if isinstance(facts, Stored) else facts
    if not include_same_time:
        if new:
            raise ValueError(
                "The pairs of new items can only be counted with include_same_time."
            )
        return later_purchase_pairs(df, max_days, by).drop("n_users", "mean_gap_days")
    not_null_filter = "user_id IS NOT NULL AND ts IS NOT NULL AND category IS NOT NULL"
    df = df.filter(not_null_filter).select(
        *by, *SEQUENCE_COLUMNS, *([new] if new else [])
    )
    if isinstance(facts, Stored) and "categories" in facts.metrics:
        items = replace(facts, df=df)
    else:
        items = store(df, categories=categories_metric())

    is_skewed = F.col("count") > min(
        _SELF_JOIN_MAX_ITEMS, rows_per_task(df.sparkSession)
    )
    skewed_users = store(
        items.df.groupBy("user_id").count().filter(is_skewed).select("user_id")
    )
    skewed_items = store(
        lookup(items.df, skewed_users, ["user_id"], "left_semi"),
        categories=categories_metric(),
    )
    regular_df = lookup(items.df, skewed_users, ["user_id"], "left_anti")
    regular_items = replace(items, df=regular_df, rows=items.rows - skewed_items.rows)
    return (
        _count_pairs_by_sweep(skewed_items, max_days, by, new)
        .unionByName(_count_pairs_by_self_join(regular_items, max_days, by, new))
        .groupBy(*by, "antecedent", "consequent")
        .agg(F.sum("count").alias("count"))
    )


def later_purchase_pairs(
    facts: DataFrame, max_days: int = MAX_GAP_DAYS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the count, user count and mean gap in days of pairs with a strictly later second item.

    Each item reads the running totals twice: just before it opens, for its antecedents (``role``
    1), and just after it closes, for its consequents (``role`` -1). Adding its timestamp once per
    antecedent and subtracting it once per consequent yields the sum of the gaps.
    """
    items = store(
        facts.filter("user_id IS NOT NULL")
        .groupBy(*by, "user_id", "ts", "category")
        .agg(F.count("*").alias("n"))
        .withColumn("bought", epoch_micros(F.col("ts"))),
        categories=categories_metric(),
    )

    def make_event(at: Column, step: int, change: Column, role: int) -> Column:
        return F.struct(at, F.lit(step), change, F.lit(role)).cast(
            "struct<at: timestamp_ntz, step: int, change: bigint, role: int>"
        )

    events = [
        make_event(_window_end(max_days), step=0, change=-F.col("n"), role=-1),
        make_event(F.col("ts"), step=1, change=F.lit(0), role=1),
        make_event(F.col("ts"), step=2, change=F.col("n"), role=0),
    ]

    # Sum days and time of day separately so short gaps are not lost to floating-point rounding.
    signed_pairs = F.expr("double(role * n * n_open)")
    days = F.expr(f"bought div {_MICROS_PER_DAY}")
    time_of_day = F.col("bought") % _MICROS_PER_DAY
    gap_micros = F.sum(signed_pairs * days) * _MICROS_PER_DAY + F.sum(
        signed_pairs * time_of_day
    )

    def aggregate_pairs(
        totals_df: DataFrame, total_cols: Mapping[int, str]
    ) -> DataFrame:
        return (
            _unpivot_category_totals(totals_df.filter("role != 0"), total_cols)
            .groupBy(
                *by,
                "user_id",
                F.expr("if(role = 1, other, code) AS antecedent"),
                F.expr("if(role = 1, code, other) AS consequent"),
            )
            .agg(
                F.expr("sum(n * n_open) FILTER (WHERE role = 1) AS count"),
                gap_micros.alias("waited"),
            )
            .groupBy(*by, "antecedent", "consequent")
            .agg(
                F.sum("count").alias("count"),
                F.count("count").alias("n_users"),
                F.sum("waited").alias("waited"),
            )
        )

    return (
        _run_sweep_line(
            items,
            events,
            [*by, "user_id", "at", "step"],
            aggregate_pairs,
            with_ties=True,
        )
        .groupBy(*by, "antecedent", "consequent")
        .agg(
            F.sum("count").alias("count"),
            F.sum("n_users").alias("n_users"),
            (F.sum("waited") / F.sum("count") / _MICROS_PER_DAY).alias("mean_gap_days"),
        )
    )


def with_time_bucket(facts: DataFrame, max_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Add the time bucket ``stretch``, sized so that pairs span at most two adjacent buckets."""
    return facts.withColumn(
        "stretch", F.floor(F.unix_date(F.to_date("ts")) / (max_days + 1))
    )


def count_incremental_pairs(
    known: DataFrame, arrived: DataFrame, max_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Count the pairs that ``arrived`` facts add to the ``sequential_patterns`` of ``known``.

    Only known items of the same user in the same or an adjacent time bucket can form new pairs.
    Pairs of two known items are not recounted. If ``known`` was stored using ``with_time_bucket``
    with the same ``max_days``, the scan skips files that contain only unaffected buckets.
    """
    adjacent_buckets = F.expr("explode(sequence(stretch - 1, stretch + 1)) AS stretch")
    affected_keys = store(
        with_time_bucket(arrived, max_days)
        .select("user_id", adjacent_buckets)
        .distinct(),
        stretches=F.collect_set("stretch"),
    )
    bucketed = (
        known if "stretch" in known.columns else with_time_bucket(known, max_days)
    )
    bucketed = bucketed.select(*SEQUENCE_COLUMNS, "stretch").filter(
        F.col("stretch").isin(affected_keys.metrics["stretches"])
    )
    candidates = lookup(
        bucketed, affected_keys, ["user_id", "stretch"], "left_semi"
    ).drop("stretch")
    sources = {"known": candidates, "arrived": arrived.select(*SEQUENCE_COLUMNS)}
    items = union_labelled("side", sources).withColumn(
        "is_new", F.col("side") == "arrived"
    )
    return sequential_patterns(items, max_days, new="is_new")


def top_sequences(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent ``sequential_patterns`` pairs, breaking ties by category."""
    ranked = top_k(pairs, k, [F.desc("count"), "antecedent", "consequent"])
    return ranked.select("rank", "antecedent", "consequent", "count")


def _extend_sequences(timelines: DataFrame) -> DataFrame:
    """Emit each category bought after ``ended`` as a candidate, with its earliest such day."""
    # Find the next day's insertion point by sorting, since Spark has no codegen for lambdas.
    next_position = (
        "array_position(sort_array(concat(days, array(ended + 1))), ended + 1)"
    )
    return (
        timelines.filter("ended < last_day")
        .selectExpr("*", "inline(timeline) AS (member, days)")
        .filter("element_at(days, -1) > ended")
        .selectExpr(
            "* EXCEPT (ended, days)", f"get(days, int({next_position}) - 1) AS ended"
        )
    )


def mine_frequent_sequences(
    facts: DataFrame, min_support: float = MIN_SEQUENCE_SUPPORT
) -> DataFrame:
    """Mine frequent sequences of two or more categories bought on strictly increasing days.

    A user's timeline lists the purchase days of each category, so its size is bounded by the
    number of categories and calendar days rather than by the user's row count.
    """
    timelines = store(
        collect_purchase_days(facts)
        .groupBy("user_id")
        .agg(
            F.collect_list(F.struct("category", "days")).alias("timeline"),
            F.expr("min(days[0]) AS first_day"),
            F.expr("max(element_at(days, -1)) AS last_day"),
        )
    )
    returning_users = timelines.df.filter("first_day < last_day").selectExpr(
        "timeline",
        "last_day",
        "first_day - 1 AS ended",
        "1 AS weight",
        f"{timelines.rows}L AS total",
    )
    patterns = mine_frequent_patterns(
        returning_users, _extend_sequences, min_support, repeats_allowed=True
    )
    return patterns.filter("size(pattern) > 1").select(
        F.array_join("pattern", SEQUENCE_SEPARATOR).alias("sequence"),
        F.size("pattern").alias("length"),
        F.col("freq").alias("n_users"),
        F.expr("freq / total AS support"),
    )
