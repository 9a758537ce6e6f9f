"""DuckDB SQL fragments shared by the other ``*_sql`` modules.

The statements favour simplicity over speed, so that they serve as an independent check of the
Spark plans. They expect the tables in the data directory to be registered as views.
"""


def statement(*parts: str) -> str:
    """Build a statement from common table expressions followed by the final SELECT."""
    *ctes, select = parts
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + select


def is_valid_json(expr: str) -> str:
    """Build a predicate for strictly valid JSON.

    DuckDB accepts trailing commas, so a regex rejects any found outside string literals.
    """
    outside_strings = rf"""regexp_replace({expr}, '"(\\.|[^"\\])*"', '""', 'g')"""
    return (
        rf"(json_valid({expr}) AND NOT regexp_matches({outside_strings}, ',\s*[\]}}]'))"
    )


def nan_to_null(column: str) -> str:
    return f"if(isnan({column}), NULL, {column}::DOUBLE) AS {column}"


def try_parse_json(expr: str) -> str:
    return f"CAST(CASE WHEN {is_valid_json(expr)} THEN {expr} END AS JSON)"


def number(json_expr: str, key: str) -> str:
    return f"""CASE WHEN json_type({json_expr}, '$.{key}') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        THEN CAST({json_expr} ->> '$.{key}' AS DOUBLE) END"""


def parse_local_timestamp(expr: str) -> str:
    time_pattern = r"[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d({time_pattern}(Z|[+-]\d\d:\d\d)?)?')
        THEN TRY_CAST(regexp_replace({expr}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) END"""


def measured(cte_name: str = "measured", users: str = "user_records") -> str:
    """Build a CTE of user rows with login and purchase features, and NaN incomes set to null."""
    return f"""{cte_name} AS MATERIALIZED (
    SELECT * EXCLUDE (login, purchase) REPLACE ({nan_to_null("income")}),
        {number("login", "avg_session_duration")} AS avg_session_duration,
        {number("login", "login_count")} AS login_count,
        CAST(CASE WHEN json_type(purchase) = 'OBJECT' THEN CASE
            WHEN NOT json_exists(purchase, '$.items') THEN 0
            WHEN json_type(purchase, '$.items') = 'ARRAY'
                THEN json_array_length(purchase, '$.items') END END AS INT) AS purchase_items_count,
        CASE WHEN purchase_items_count >= 0
            THEN purchase ->> '$.categories' END AS purchase_category,
        CASE WHEN purchase_items_count >= 0 THEN {number("purchase", "avg_price")} END AS avg_price
    FROM (SELECT *, {try_parse_json("login_history")} AS login, {try_parse_json("purchase_history")} AS purchase
          FROM {users}))"""


def unpivot_cte(cte_name: str, table: str, measures: tuple[str, ...]) -> str:
    """Build a CTE that unpivots ``measures`` to one row per input row and measure, keeping nulls."""
    selects = (
        f"SELECT '{m}' AS measure, {m}::DOUBLE AS v FROM {table}" for m in measures
    )
    return f"{cte_name} AS ({' UNION ALL '.join(selects)})"


def measure_names_table(measures: tuple[str, ...]) -> str:
    """Build a subquery with one row per measure, so measures without values are still reported."""
    return f"(SELECT unnest({list(measures)}) AS measure)"


def fences(cte_name: str, values_table: str) -> str:
    return f"""{cte_name} AS (
    SELECT measure, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
    FROM {values_table} GROUP BY measure)"""


def purchases(users: str = "user_records", prefix: str = "") -> str:
    """Build the ``purchases`` and ``items`` CTEs."""
    return f"""{prefix}purchases AS MATERIALIZED (
    SELECT row_order, id AS user_id, {parse_local_timestamp("(doc ->> '$.purchase_date')")} AS ts,
        coalesce(doc ->> '$.payment_method', '未知') AS payment_method,
        coalesce(doc ->> '$.payment_status', '未知') AS payment_status,
        [element ->> '$.id' FOR element IN json_extract(doc, '$.items[*]')] AS item_ids
    FROM (SELECT row_order, id, {try_parse_json("purchase_history")} AS doc FROM {users})
    WHERE ts IS NOT NULL),
{prefix}items AS (
    SELECT row_order, CAST(place - 1 AS INT) AS item_pos, user_id, ts, payment_method,
        payment_status, item_id
    FROM (SELECT *, unnest(item_ids) AS item_id, generate_subscripts(item_ids, 1) AS place
          FROM {prefix}purchases)
    WHERE item_id IS NOT NULL)"""


def facts(users: str = "user_records", prefix: str = "") -> str:
    """Build the ``facts`` CTE. ``CATALOG_CTE`` must precede it in the statement."""
    return f"""{purchases(users, prefix)},
{prefix}facts AS MATERIALIZED (
    SELECT i.*, coalesce(category, '未知') AS category, coalesce(price, 0) AS price
    FROM {prefix}items i LEFT JOIN catalog USING (item_id))"""


CATALOG_CTE = f"""catalog AS (
    SELECT doc ->> '$.id' AS item_id, coalesce(doc ->> '$.category', '未知') AS category,
        coalesce({number("doc", "price")}, 0) AS price
    FROM (SELECT entry_no, {try_parse_json("entry")} AS doc FROM catalog_entries)
    WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY entry_no DESC) = 1)"""

FACTS_CTES = f"{CATALOG_CTE},\n{facts()}"

DEDUPLICATED_FEED = "(SELECT DISTINCT * FROM user_feed)"

NESTED_USERS_AS_JSON = """(SELECT * REPLACE (
    replace(to_json(login_history), ':NaN', ':null') AS login_history,
    replace(to_json(purchase_history), ':NaN', ':null') AS purchase_history) FROM user_nested)"""

IS_REFUNDED = "payment_status IN ('已退款', '部分退款')"

VALUE_MEASURES = (
    "income",
    "avg_session_duration",
    "login_count",
    "purchase_items_count",
    "avg_price",
)

USER_COLUMNS = tuple(
    """id user_name fullname email age income gender country address is_active phone_number
    registration_date last_login login_history purchase_history""".split()
)
