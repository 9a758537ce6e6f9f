"""DuckDB SQL statements for the analyses in ``purchases``."""

from shoplens.plans.inputs_sql import (
    CATALOG_CTE,
    FACTS_CTES,
    NESTED_USERS_AS_JSON,
    IS_REFUNDED,
    try_parse_json,
    facts,
    purchases,
    statement,
    parse_local_timestamp,
)

CALENDAR_CTES = """dated AS (
    SELECT 'quarter' AS grain, year(ts) || '-Q' || quarter(ts) AS period,
        year(ts) * 4 + quarter(ts) AS place, * FROM facts
    UNION ALL SELECT 'month', year(ts) || '-' || month(ts), year(ts) * 12 + month(ts), * FROM facts
    UNION ALL SELECT 'weekday', (isodow(ts) - 1)::VARCHAR, isodow(ts), * FROM facts),
calendar AS (SELECT grain, period, category, count(*) AS count FROM dated GROUP BY ALL)"""

SALES_CTES = f"""high_price AS (
    SELECT payment_method, count(*) AS count FROM facts WHERE price > 5000 GROUP BY ALL),
refund_rates AS (
    SELECT category, count(*) FILTER ({IS_REFUNDED}) / count(*) AS refund_rate,
        count(*) FILTER ({IS_REFUNDED}) AS refund_count, count(*) AS total_count
    FROM facts GROUP BY category HAVING refund_count > 0)"""


def daily_baskets_query(condition: str = "true") -> str:
    return f"""SELECT user_id, ts::DATE AS day,
    string_agg(DISTINCT category, ', ' ORDER BY category) AS items,
    count(DISTINCT category)::INT AS size
FROM facts WHERE user_id IS NOT NULL AND {condition} GROUP BY ALL"""


def _calendar_counts_query(grain: str) -> str:
    return statement(
        FACTS_CTES,
        CALENDAR_CTES,
        f"SELECT period, category, count FROM calendar WHERE grain = '{grain}'",
    )


PARSE_PURCHASES = statement(
    purchases(),
    "SELECT * EXCLUDE (item_ids), coalesce(list_count(item_ids), 0)::INT AS n_items FROM purchases",
)

EXPLODE_ITEMS = statement(purchases(), "SELECT * FROM items")

PURCHASE_FACTS = statement(FACTS_CTES, "SELECT * FROM facts")

NESTED_PURCHASE_FACTS = statement(
    CATALOG_CTE, facts(NESTED_USERS_AS_JSON), "SELECT * FROM facts"
)

REJECTED_PURCHASES = statement(
    purchases(),
    f"""SELECT row_order, id, CASE WHEN purchase_history IS NULL THEN 'missing'
    WHEN doc IS NULL THEN 'invalid_json' WHEN json_type(doc) != 'OBJECT' THEN 'not_object'
    WHEN coalesce(doc ->> '$.purchase_date', '') = '' THEN 'no_date'
    WHEN {parse_local_timestamp("(doc ->> '$.purchase_date')")} IS NULL THEN 'bad_date'
    ELSE 'no_items' END AS reason, purchase_history
FROM (SELECT *, {try_parse_json("purchase_history")} AS doc FROM user_records)
WHERE row_order NOT IN (SELECT row_order FROM items)""",
)

UNMATCHED_PRODUCTS = statement(
    FACTS_CTES,
    """SELECT item_id, count(*) AS n_items, count(DISTINCT row_order) AS n_purchases,
    count(DISTINCT user_id) AS n_users, min(ts) AS first_ts, max(ts) AS last_ts
FROM facts WHERE item_id NOT IN (SELECT item_id FROM catalog) GROUP BY item_id""",
)

CATEGORY_BASKETS = statement(FACTS_CTES, daily_baskets_query())

REFUND_BASKETS = statement(FACTS_CTES, daily_baskets_query(IS_REFUNDED))

PAYMENT_BASKETS = statement(
    FACTS_CTES,
    """SELECT user_id, string_agg(token, ', ' ORDER BY token) AS items, count(*)::INT AS size
FROM (SELECT DISTINCT user_id, payment_method || '_' || category AS token FROM facts)
WHERE user_id IS NOT NULL GROUP BY user_id""",
)

HIGH_PRICE_PAYMENTS = statement(FACTS_CTES, SALES_CTES, "SELECT * FROM high_price")

REFUND_RATES = statement(FACTS_CTES, SALES_CTES, "SELECT * FROM refund_rates")

CALENDAR_COUNTS = statement(FACTS_CTES, CALENDAR_CTES, "SELECT * FROM calendar")
QUARTERLY_COUNTS = _calendar_counts_query("quarter")
MONTHLY_COUNTS = _calendar_counts_query("month")
WEEKDAY_COUNTS = _calendar_counts_query("weekday")

SEASONALITY_MATRIX = statement(
    FACTS_CTES,
    CALENDAR_CTES,
    """cells AS (
    SELECT grain, period, unnest(ARRAY(SELECT DISTINCT category FROM facts)) AS category,
        row_number() OVER (PARTITION BY grain ORDER BY place) AS column_no
    FROM (SELECT DISTINCT grain, period, place FROM dated))""",
    """SELECT grain, category, period, column_no::INT AS column_no, count
FROM cells LEFT JOIN calendar USING (grain, period, category)""",
)


def _most_frequent_subquery(column: str) -> str:
    return f"""(SELECT {column} FROM facts own WHERE own.user_id = f.user_id
        GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""


USER_PURCHASE_SUMMARY = statement(
    FACTS_CTES,
    f"""SELECT user_id, count(DISTINCT row_order) AS n_purchases,
    count(DISTINCT ts::DATE) AS n_days, count(*) AS n_items,
    count(*) FILTER ({IS_REFUNDED}) AS n_refunded, sum(price) AS total_price, min(ts) AS first_ts,
    max(ts) AS last_ts, {_most_frequent_subquery("category")} AS top_category,
    {_most_frequent_subquery("payment_method")} AS top_method
FROM facts f WHERE user_id IS NOT NULL GROUP BY user_id""",
)

METHOD_CATEGORY_AFFINITY = statement(
    FACTS_CTES,
    "methods AS (SELECT payment_method, count(DISTINCT row_order) AS m FROM facts GROUP BY ALL)",
    "categories AS (SELECT category, count(DISTINCT row_order) AS c FROM facts GROUP BY ALL)",
    """pairs AS (
    SELECT payment_method, category, count(DISTINCT row_order) AS freq,
        (SELECT count(DISTINCT row_order) FROM facts) AS n
    FROM facts GROUP BY payment_method, category)""",
    """SELECT payment_method, category, freq, freq / n AS support, freq / m AS method_confidence,
    freq / c AS category_confidence, freq * n / (m * c) AS lift
FROM pairs JOIN methods USING (payment_method) JOIN categories USING (category)""",
)

COHORT_RETENTION = statement(
    FACTS_CTES,
    """joined AS (
    SELECT *, min(ts) OVER (PARTITION BY user_id) AS start FROM facts WHERE user_id IS NOT NULL)""",
    """active AS (
    SELECT strftime(start, '%Y-%-m') AS cohort, datediff('month', start, ts)::INT AS months_later,
        count(DISTINCT user_id) AS n_users
    FROM joined GROUP BY ALL)""",
    """SELECT *, n_users / first(n_users) OVER (PARTITION BY cohort ORDER BY months_later) AS share
FROM active""",
)

REPURCHASE_INTERVALS = statement(
    FACTS_CTES,
    """waits AS (
    SELECT category, day - lag(day) OVER (PARTITION BY user_id, category ORDER BY day) AS wait
    FROM (SELECT DISTINCT user_id, category, ts::DATE AS day FROM facts)
    WHERE user_id IS NOT NULL)""",
    """SELECT category, count(*) AS count, avg(wait) AS mean, quantile_cont(wait, 0.25) AS p25,
    median(wait) AS p50, quantile_cont(wait, 0.75) AS p75
FROM waits WHERE wait > 0 GROUP BY category""",
)
