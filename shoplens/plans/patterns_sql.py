"""DuckDB SQL statements for the analyses in ``patterns``."""

from shoplens.plans.inputs_sql import (
    CATALOG_CTE,
    FACTS_CTES,
    IS_REFUNDED,
    facts,
    statement,
)

_DAILY_BASKET_KEY = "user_id || ' ' || ts::DATE"
_PAYMENT_TOKEN = "payment_method || '_' || category"


def _basket_items_query(
    kind: str, basket_key: str, item: str, thresholds: str, condition: str = "true"
) -> str:
    return f"""SELECT DISTINCT {kind}, [{thresholds}]::DOUBLE[], {basket_key}, {item}
    FROM facts WHERE user_id IS NOT NULL AND {condition}"""


_CATEGORY_BASKET_ITEMS = _basket_items_query(
    "'category'", _DAILY_BASKET_KEY, "category", "0.02, 0.5"
)
_PAYMENT_BASKET_ITEMS = _basket_items_query(
    "'payment'", "user_id::VARCHAR", _PAYMENT_TOKEN, "0.01, 0.6"
)
_REFUND_BASKET_ITEMS = _basket_items_query(
    "'refund'", _DAILY_BASKET_KEY, "category", "0.005, 0.4", IS_REFUNDED
)
_PRODUCT_BASKET_ITEMS = _basket_items_query(
    "'product'", _DAILY_BASKET_KEY, "item_id", "0.002, 0.5"
)
_QUARTER_BASKET_ITEMS = _basket_items_query(
    "year(ts) || '-Q' || quarter(ts)", _DAILY_BASKET_KEY, "category", "0.02, 0.5"
)


def _mining_ctes(*basket_item_queries: str) -> str:
    """Build the ``itemsets`` and ``rules`` CTEs, tracking the baskets that contain each itemset."""
    return f"""members(kind, limits, basket, item) AS MATERIALIZED (
    {" UNION ALL ".join(basket_item_queries)}),
kinds AS (
    SELECT kind, limits[2] AS min_confidence, count(DISTINCT basket) AS n,
        list(DISTINCT basket) AS baskets
    FROM members GROUP BY ALL),
grown(kind, n, itemset, baskets) AS (
    SELECT kind, n, []::VARCHAR[], baskets FROM kinds
    UNION ALL
    SELECT kind, n, list_append(itemset, item), list(basket)
    FROM (SELECT kind, n, itemset, unnest(baskets) AS basket FROM grown)
    JOIN members USING (kind, basket)
    WHERE len(itemset) = 0 OR item > itemset[-1]
    GROUP BY kind, n, itemset, item, limits HAVING count(*) / n >= limits[1]),
itemsets AS MATERIALIZED (
    SELECT kind, n, itemset, array_to_string(itemset, ', ') AS items, len(itemset)::INT AS size,
        len(baskets) AS freq, freq / n AS support
    FROM grown WHERE len(itemset) > 0),
splits AS MATERIALIZED (
    SELECT w.*, l.itemset AS left_set,
        [x FOR x IN w.itemset IF NOT list_contains(l.itemset, x)] AS right_set
    FROM itemsets w JOIN itemsets l ON l.kind = w.kind AND list_has_all(w.itemset, l.itemset)),
rules AS MATERIALIZED (
    SELECT w.kind, w.n, left_set, right_set, l.freq AS left_freq, r.freq AS right_freq,
        l.items AS antecedents, r.items AS consequents, w.freq,
        l.support AS antecedent_support, r.support AS consequent_support, w.support,
        w.freq / l.freq AS confidence, w.freq * w.n / (l.freq * r.freq) AS lift,
        w.support - l.support * r.support AS leverage,
        (1 - r.support) / nullif(1 - confidence, 0) AS conviction,
        coalesce(leverage / nullif(greatest(w.support * (1 - l.support),
            l.support * (r.support - w.support)), 0), 0) AS zhangs_metric,
        w.support / (l.support + r.support - w.support) AS jaccard,
        coalesce((confidence - r.support) / nullif(1 - r.support, 0), 0) AS certainty,
        (w.support / l.support + w.support / r.support) / 2 AS kulczynski
    FROM splits w
    JOIN kinds k ON k.kind = w.kind
    JOIN itemsets l ON l.kind = w.kind AND l.itemset = left_set
    JOIN itemsets r ON r.kind = w.kind AND r.itemset = right_set
    WHERE w.freq / l.freq >= k.min_confidence)"""


_BRIEF_RULE_COLUMNS = "antecedents, consequents, freq, support, confidence, lift"
_FULL_RULE_COLUMNS = """antecedents, consequents, freq, antecedent_support, consequent_support, support,
    confidence, lift, leverage, conviction, zhangs_metric, jaccard, certainty, kulczynski"""
_LIFT_WINDOW = "PARTITION BY rule_set ORDER BY lift DESC, antecedents, consequents"
_SUPPORT_WINDOW = "PARTITION BY kind ORDER BY freq DESC, items"

ALL_PATTERNS_CTES = f"""{_mining_ctes(_CATEGORY_BASKET_ITEMS, _PAYMENT_BASKET_ITEMS, _REFUND_BASKET_ITEMS)},
rule_sets AS (
    SELECT kind || '_rules' AS rule_set, * FROM rules
    UNION ALL SELECT 'electronics_rules', * FROM rules
    WHERE kind = 'category' AND list_contains(left_set || right_set, '电子产品'))"""

PAIRS_CTES = """pairs AS (
    SELECT a.user_id, a.category AS antecedent, b.category AS consequent,
        epoch_us(b.ts) - epoch_us(a.ts) AS gap
    FROM facts a JOIN facts b ON a.user_id = b.user_id
        AND b.ts >= a.ts AND b.ts < a.ts + INTERVAL 31 DAY
    WHERE (a.ts, a.row_order, a.item_pos) < (b.ts, b.row_order, b.item_pos)),
pair_counts AS (SELECT antecedent, consequent, count(*) AS count FROM pairs GROUP BY ALL)"""

FREQUENT_ITEMSETS = statement(
    FACTS_CTES,
    ALL_PATTERNS_CTES,
    "SELECT kind AS basket_kind, items, size, freq, support FROM itemsets",
)

MAXIMAL_ITEMSETS = statement(
    FACTS_CTES,
    ALL_PATTERNS_CTES,
    """SELECT kind AS basket_kind, items, size, freq, support FROM itemsets s
WHERE NOT EXISTS (FROM itemsets larger
    WHERE kind = s.kind AND size > s.size AND list_has_all(itemset, s.itemset))""",
)

ESSENTIAL_RULES = statement(
    FACTS_CTES,
    ALL_PATTERNS_CTES,
    f"""SELECT kind AS basket_kind, {_BRIEF_RULE_COLUMNS} FROM rules r
WHERE lift > 1 AND NOT EXISTS (FROM rules simpler
    WHERE kind = r.kind AND right_set = r.right_set AND left_set != r.left_set
        AND list_has_all(r.left_set, left_set) AND confidence >= r.confidence)""",
)

ASSOCIATION_RULES = statement(
    FACTS_CTES,
    ALL_PATTERNS_CTES,
    f"SELECT rule_set, {_FULL_RULE_COLUMNS} FROM rule_sets",
)
CATEGORY_RULES = statement(
    FACTS_CTES,
    _mining_ctes(_CATEGORY_BASKET_ITEMS),
    f"SELECT {_FULL_RULE_COLUMNS} FROM rules",
)
PAYMENT_RULES = statement(
    FACTS_CTES,
    _mining_ctes(_PAYMENT_BASKET_ITEMS),
    f"SELECT {_FULL_RULE_COLUMNS} FROM rules",
)
REFUND_RULES = statement(
    FACTS_CTES,
    _mining_ctes(_REFUND_BASKET_ITEMS),
    f"SELECT {_FULL_RULE_COLUMNS} FROM rules",
)
PRODUCT_RULES = statement(
    FACTS_CTES,
    _mining_ctes(_PRODUCT_BASKET_ITEMS),
    f"SELECT {_BRIEF_RULE_COLUMNS} FROM rules",
)

ELECTRONICS_RULES = statement(
    FACTS_CTES,
    _mining_ctes(_CATEGORY_BASKET_ITEMS),
    f"""SELECT {_FULL_RULE_COLUMNS}, if(list_contains(left_set, '电子产品'), 'antecedent', 'consequent') AS side
FROM rules WHERE list_contains(left_set || right_set, '电子产品')""",
)

RULES_BY_QUARTER = statement(
    FACTS_CTES,
    _mining_ctes(_QUARTER_BASKET_ITEMS),
    f"""SELECT kind AS quarter, {_BRIEF_RULE_COLUMNS},
    CAST(count(*) OVER (PARTITION BY antecedents, consequents) AS INT) AS n_quarters
FROM rules""",
)

REFRESH_CATEGORY_RULES = statement(
    CATALOG_CTE,
    facts("(FROM user_records UNION ALL BY NAME FROM user_feed)"),
    _mining_ctes(_CATEGORY_BASKET_ITEMS),
    f"SELECT {_BRIEF_RULE_COLUMNS} FROM rules",
)


def _baskets(table: str) -> str:
    return f"""baskets AS MATERIALIZED (
    SELECT list(category) AS held FROM {table} WHERE user_id IS NOT NULL GROUP BY {_DAILY_BASKET_KEY})"""


REFUND_PRONE_ITEMSETS = statement(
    FACTS_CTES,
    _mining_ctes(_REFUND_BASKET_ITEMS),
    _baskets("facts"),
    """SELECT items, freq AS refund_freq, total_freq, freq / total_freq AS refund_rate,
    refund_rate / (n / (SELECT count(*) FROM baskets)) AS refund_lift
FROM (SELECT *, (SELECT count(*) FROM baskets WHERE list_has_all(held, itemset)) AS total_freq
      FROM itemsets)""",
)

RULE_RECOMMENDATIONS = statement(
    FACTS_CTES,
    _mining_ctes(_CATEGORY_BASKET_ITEMS),
    """histories AS (
    SELECT user_id, list(DISTINCT category) AS held FROM facts
    WHERE user_id IS NOT NULL GROUP BY user_id)""",
    """SELECT user_id, category, count(*) AS n_rules, max(confidence) AS confidence,
    max(lift) AS lift
FROM histories JOIN (SELECT *, unnest(right_set) AS category FROM rules)
    ON list_has_all(held, left_set) AND NOT list_contains(held, category)
GROUP BY user_id, category""",
)

RULE_HOLDOUT_CHECK = statement(
    FACTS_CTES,
    _mining_ctes(_CATEGORY_BASKET_ITEMS),
    facts("user_feed", prefix="feed_"),
    _baskets("feed_facts"),
    """tested AS (
    SELECT antecedents, consequents, confidence,
        (SELECT count(*) FROM baskets WHERE list_has_all(held, left_set)) AS n_antecedent,
        (SELECT count(*) FROM baskets WHERE list_has_all(held, left_set || right_set)) AS n_both,
        (SELECT nullif(count(*), 0) FROM baskets) AS n_new
    FROM rules)""",
    """SELECT * EXCLUDE (n_new), n_both / n_new AS new_support,
    n_both / nullif(n_antecedent, 0) AS new_confidence,
    coalesce(new_support >= 0.02 AND new_confidence >= 0.5, false) AS holds
FROM tested""",
)

TOP_ITEMSETS = statement(
    FACTS_CTES,
    ALL_PATTERNS_CTES,
    f"""SELECT kind AS basket_kind, CAST(row_number() OVER ({_SUPPORT_WINDOW}) AS INT) AS rank, items,
    freq, support
FROM itemsets QUALIFY rank <= 20""",
)

TOP_RULES = statement(
    FACTS_CTES,
    ALL_PATTERNS_CTES,
    f"""SELECT rule_set, CAST(row_number() OVER ({_LIFT_WINDOW}) AS INT) AS rank, {_BRIEF_RULE_COLUMNS}
FROM rule_sets QUALIFY rank <= 20""",
)


def _round_ratio_to_four_decimals(numerator: str, denominator: str) -> str:
    return f"(((20000 * {numerator} + {denominator}) // (2 * {denominator})) * 0.0001)"


PATTERN_LISTING = statement(
    FACTS_CTES,
    ALL_PATTERNS_CTES,
    f"""SELECT kind || '_itemsets' AS listing, row_number() OVER ({_SUPPORT_WINDOW}) AS position,
    '项集: ' || items AS pattern_line, '支持度: ' || {_round_ratio_to_four_decimals("freq", "n")} AS metric_line
FROM itemsets
UNION ALL
SELECT rule_set, row_number() OVER ({_LIFT_WINDOW}), '规则: ' || antecedents || ' => ' || consequents,
    '支持度: ' || {_round_ratio_to_four_decimals("freq", "n")}
    || ', 置信度: ' || {_round_ratio_to_four_decimals("freq", "left_freq")}
    || ', 提升度: ' || {_round_ratio_to_four_decimals("freq * n", "left_freq * right_freq")}
FROM rule_sets""",
)

SEQUENTIAL_PATTERNS = statement(FACTS_CTES, PAIRS_CTES, "SELECT * FROM pair_counts")

LATER_PURCHASE_PAIRS = statement(
    FACTS_CTES,
    PAIRS_CTES,
    """SELECT antecedent, consequent, count(*) AS count, count(DISTINCT user_id) AS n_users,
    avg(gap) / 86400e6 AS mean_gap_days
FROM pairs WHERE gap > 0 GROUP BY antecedent, consequent""",
)

TOP_SEQUENCES = statement(
    FACTS_CTES,
    PAIRS_CTES,
    """SELECT (row_number() OVER (ORDER BY count DESC, antecedent, consequent))::INT AS rank, *
FROM pair_counts QUALIFY rank <= 10""",
)

FREQUENT_PURCHASE_SEQUENCES = statement(
    FACTS_CTES,
    """visits AS MATERIALIZED (
    SELECT DISTINCT user_id, ts::DATE AS day, category FROM facts WHERE user_id IS NOT NULL)""",
    """matches(chain, user_id, ended, n) AS (
    SELECT []::VARCHAR[], user_id, min(day) - 1, count(*) OVER () FROM visits GROUP BY user_id
    UNION ALL
    SELECT list_append(chain, category), user_id, min(day), n
    FROM matches JOIN visits USING (user_id) WHERE day > ended
    GROUP BY chain, category, user_id, n
    QUALIFY count(*) OVER (PARTITION BY chain, category) >= 0.02 * n)""",
    """SELECT array_to_string(chain, ' => ') AS sequence, len(chain)::INT AS length,
    count(*) AS n_users, count(*) / n AS support
FROM matches WHERE len(chain) > 1 GROUP BY chain, n""",
)
