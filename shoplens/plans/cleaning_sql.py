"""DuckDB reference queries for the analyses in ``cleaning``."""

from shoplens.plans.inputs_sql import (
    USER_COLUMNS,
    fences,
    unpivot_cte,
    statement,
    parse_local_timestamp,
    nan_to_null,
)

RAW_CTE = f"raw AS (SELECT * REPLACE ({nan_to_null('income')}) FROM user_records)"

DEDUP_ROW_NUMBER = (
    "row_number() OVER (PARTITION BY user_name, fullname, email ORDER BY row_order)"
)


def missing_counts(table: str) -> str:
    """Build a query that returns ``subject``, ``n_rows`` and ``missing`` for each user column."""
    return " UNION ALL ".join(
        f"SELECT '{c}' AS subject, count(*) AS n_rows, n_rows - count({c}) AS missing FROM {table}"
        for c in USER_COLUMNS
    )


def _is_outlier(measure: str, bounds_table: str) -> str:
    return f"""EXISTS (SELECT 1 FROM {bounds_table}
        WHERE measure = '{measure}' AND ({measure} < lower OR {measure} > upper))"""


_NULLIFY_SPARSE_COLUMNS = ", ".join(
    f"CASE WHEN '{c}' NOT IN (SELECT subject FROM sparse) THEN {c} END AS {c}"
    for c in USER_COLUMNS
)
_FIRST_MISSING_COLUMN_CASES = " ".join(
    f"WHEN {c} IS NULL AND '{c}' NOT IN (SELECT subject FROM sparse) THEN '{c}'"
    for c in ("income", "login_history", "purchase_history")
)

CLEANED_CTES = f"""{RAW_CTE},
firsts AS MATERIALIZED (SELECT * FROM raw QUALIFY {DEDUP_ROW_NUMBER} = 1),
sparse AS MATERIALIZED (SELECT * FROM ({missing_counts("firsts")}) WHERE 10 * missing > n_rows),
narrowed AS MATERIALIZED (
    SELECT * REPLACE ({_NULLIFY_SPARSE_COLUMNS}), CASE {_FIRST_MISSING_COLUMN_CASES} END AS lacks FROM firsts),
complete AS MATERIALIZED (
    SELECT * EXCLUDE (lacks) REPLACE ({parse_local_timestamp("last_login")} AS last_login,
        {parse_local_timestamp("registration_date")} AS registration_date)
    FROM narrowed WHERE lacks IS NULL),
{unpivot_cte("complete_values", "complete", ("age", "income"))},
{fences("cleaning_fences", "complete_values")},
cleaned AS MATERIALIZED (
    SELECT * REPLACE (CASE WHEN NOT {_is_outlier("age", "cleaning_fences")} THEN age END AS age)
    FROM complete WHERE NOT {_is_outlier("income", "cleaning_fences")})"""

CLEAN_USERS = statement(CLEANED_CTES, "SELECT * EXCLUDE (source_file) FROM cleaned")

CLEANING_AUDIT = statement(
    CLEANED_CTES,
    """shape AS (
    SELECT * EXCLUDE (n_firsts), rows_before - n_firsts AS duplicates,
        (rows_after < rows_before OR columns_after < columns_before)::INT AS deleted
    FROM (SELECT (SELECT count(*) FROM raw) AS rows_before,
        (SELECT count(*) FROM firsts) AS n_firsts, (SELECT count(*) FROM cleaned) AS rows_after,
        15 AS columns_before, 15 - (SELECT count(*) FROM sparse) AS columns_after))""",
    """per_column AS (
    SELECT 'incomplete' AS step, subject,
        (SELECT count(*) FROM narrowed WHERE lacks = subject) AS affected
    FROM (VALUES ('income'), ('login_history'), ('purchase_history')) required(subject)
    UNION ALL SELECT 'null_dates', 'last_login', count(*) - count(last_login) FROM complete
    UNION ALL SELECT 'null_dates', 'registration_date', count(*) - count(registration_date)
    FROM complete
    UNION ALL BY NAME
    SELECT 'outliers' AS step, subject, lower, upper, (SELECT count(*) FROM complete_values c
        WHERE c.measure = subject AND (v < lower OR v > upper)) AS affected
    FROM (VALUES ('age'), ('income')) fenced(subject)
    LEFT JOIN cleaning_fences ON measure = subject)""",
    """SELECT step, subject, affected::BIGINT AS affected, lower, upper, change_pct FROM (
    SELECT * FROM per_column WHERE subject NOT IN (SELECT subject FROM sparse)
    UNION ALL BY NAME SELECT 'sparse_column' AS step, subject, missing AS affected FROM sparse
    UNION ALL BY NAME SELECT step, 'table' AS subject, affected, (SELECT CASE step
        WHEN 'rows_after' THEN 100 * (rows_after - rows_before) / nullif(rows_before, 0)
        WHEN 'columns_after' THEN 100 * (columns_after - 15) / 15 END FROM shape) AS change_pct
    FROM (UNPIVOT shape ON COLUMNS(*) INTO NAME step VALUE affected))""",
)

CLEANING_REJECTS = statement(
    CLEANED_CTES,
    """SELECT r.row_order, r.source_file, r.id, CASE WHEN n.row_order IS NULL THEN 'duplicate'
    ELSE coalesce('missing_' || lacks, 'income_outlier') END AS reason
FROM raw r LEFT JOIN narrowed n ON n.row_order = r.row_order
WHERE r.row_order NOT IN (SELECT row_order FROM cleaned)""",
)

DEDUPLICATE_USERS = f"SELECT * FROM user_records QUALIFY {DEDUP_ROW_NUMBER} = 1"

DUPLICATE_ROWS = """
SELECT row_order, id, user_name, fullname, email,
    first_value(row_order) OVER person AS kept_row_order, first_value(id) OVER person AS kept_id
FROM user_records
WINDOW person AS (PARTITION BY user_name, fullname, email ORDER BY row_order)
QUALIFY row_order > kept_row_order"""

DROP_INCOMPLETE_ROWS = """
SELECT row_order, id, income, login_history, purchase_history FROM user_records
WHERE NOT isnan(income) AND login_history IS NOT NULL AND purchase_history IS NOT NULL"""

RAW_FENCES_CTES = f"""{RAW_CTE},
{unpivot_cte("raw_values", "raw", ("age", "income"))},
{fences("raw_fences", "raw_values")}"""

NULL_OUTLIERS = statement(
    RAW_FENCES_CTES,
    f"""SELECT row_order, id, CASE WHEN NOT {_is_outlier("age", "raw_fences")} THEN age END AS age
FROM raw""",
)

DROP_OUTLIER_ROWS = statement(
    RAW_FENCES_CTES,
    f"""SELECT row_order, id, income FROM user_records
WHERE isnan(income) OR NOT {_is_outlier("income", "raw_fences")}""",
)

LINKED_ACCOUNTS = statement(
    """contacts AS (
    SELECT id, 'email ' || email AS contact FROM user_records WHERE contains(email, '@')
    UNION SELECT id, 'phone ' || phone_number FROM user_records WHERE phone_number != '')""",
    """stars AS (
    SELECT id, min(id) OVER (PARTITION BY contact) AS hub FROM contacts WHERE id IS NOT NULL)""",
    "links AS (SELECT id AS a, hub AS b FROM stars UNION SELECT hub, id FROM stars)",
    """reached(id, origin) AS (
    SELECT DISTINCT id, id FROM user_records
    WHERE id IS NOT NULL AND id NOT IN (SELECT a FROM links WHERE b < a)
    UNION SELECT b, origin FROM reached JOIN links ON a = id WHERE origin < b)""",
    """SELECT id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY id""",
)
