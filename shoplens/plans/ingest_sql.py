"""DuckDB SQL statements for the analyses in ``ingest``."""

from shoplens.plans.inputs_sql import (
    NESTED_USERS_AS_JSON,
    measured,
    statement,
    parse_local_timestamp,
    nan_to_null,
)


def _type_coercion_query(
    table: str, column: str, source_type: str, target_type: str
) -> str:
    bound = 2**31 if target_type == "int" else 2**63
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{source_type}' AS source_type,
    CASE WHEN count(*) FILTER (NOT fits) = 0 THEN '{target_type}' ELSE '{source_type}' END AS result_type,
    count(*) FILTER (NOT fits) AS n_failed, count(*) FILTER (fits AND v != trunc(v)) AS n_truncated
FROM (SELECT {column}::DOUBLE AS v, trunc(v) >= -{bound} AND trunc(v) < {bound} AS fits
      FROM {table} WHERE NOT isnan(v))"""


COERCE_TYPES = " UNION ALL ".join(
    [
        _type_coercion_query("user_records", "id", "bigint", "int"),
        _type_coercion_query("user_records", "age", "int", "int"),
        _type_coercion_query("user_records", "income", "double", "bigint"),
        _type_coercion_query("user_records", "is_active", "boolean", "boolean"),
        _type_coercion_query("user_legacy", "id", "bigint", "int"),
        _type_coercion_query("user_legacy", "age", "double", "int"),
        _type_coercion_query("user_legacy", "income", "bigint", "bigint"),
        _type_coercion_query("user_legacy", "is_active", "boolean", "boolean"),
        _type_coercion_query("user_legacy", "credit_score", "int", "int"),
    ]
)

UNION_USER_LAYOUTS = statement(
    f"""layouts AS (
    SELECT 'user_records' AS layout, * FROM user_records
    UNION ALL BY NAME SELECT 'user_legacy' AS layout, * FROM user_legacy
    UNION ALL BY NAME SELECT 'user_nested' AS layout, * FROM {NESTED_USERS_AS_JSON})""",
    measured(users="layouts"),
    f"""SELECT layout, row_order, id, {nan_to_null("age")}, credit_score, income,
    avg_session_duration, login_count, purchase_items_count, avg_price, purchase_category
FROM measured""",
)

LOGIN_FEATURES = statement(
    measured(), "SELECT row_order, id, avg_session_duration, login_count FROM measured"
)

PURCHASE_FEATURES = statement(
    measured(),
    "SELECT row_order, id, purchase_category, purchase_items_count, avg_price FROM measured",
)

PARSE_DATES = f"""
SELECT row_order, id, {parse_local_timestamp("u.registration_date")} AS registration_date,
    {parse_local_timestamp("u.last_login")} AS last_login
FROM user_records u"""
