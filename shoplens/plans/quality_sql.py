"""DuckDB SQL for the analyses in ``quality``."""

from shoplens.plans.cleaning_sql import (
    CLEANED_CTES,
    DEDUP_ROW_NUMBER,
    RAW_CTE,
    RAW_FENCES_CTES,
    missing_counts,
)
from shoplens.plans.inputs_sql import (
    FACTS_CTES,
    VALUE_MEASURES,
    measure_names_table,
    fences,
    is_valid_json,
    measured,
    unpivot_cte,
    statement,
    parse_local_timestamp,
)

INVALID_AGE = "(age < 0 OR age > 120)"
INVALID_EMAIL = "(email IS NULL OR email NOT LIKE '%@%')"
INVALID_HISTORY = (
    f"(NOT {is_valid_json('login_history')} OR NOT {is_valid_json('purchase_history')})"
)


def _profile(table: str, dropped_columns_sql: str = "SELECT '' WHERE false") -> str:
    """Build the CTEs for ``<table>_profile``. ``needs`` lists the columns each check requires."""
    return f"""{unpivot_cte(f"{table}_numbers", table, ("age", "income"))},
{fences(f"{table}_limits", f"{table}_numbers")},
{table}_counts(check_name, subject, needs, count) AS (
    SELECT 'rows', 'table', [], count(*) FROM {table}
    UNION ALL SELECT 'columns', 'table', [], 15 - count(*) FROM ({dropped_columns_sql})
    UNION ALL SELECT 'missing', subject, [subject], missing FROM ({missing_counts(table)})
        WHERE missing > 0
    UNION ALL SELECT 'duplicates', 'table', ['user_name', 'fullname', 'email'],
        count(*) - count(DISTINCT [user_name, fullname, email]) FROM {table}
    UNION ALL SELECT 'outliers', name, [name], (
            SELECT count(*) FROM {table}_numbers JOIN {table}_limits USING (measure)
            WHERE measure = name AND (v < lower OR v > upper))
        FROM (VALUES ('age'), ('income')) fenced(name)
    UNION ALL SELECT 'invalid_age', 'age', ['age'], count(*) FROM {table} WHERE {INVALID_AGE}
    UNION ALL SELECT 'gender_value', gender, ['gender'], count(*) FROM {table}
        WHERE gender IS NOT NULL GROUP BY gender
    UNION ALL SELECT 'invalid_email', 'email', ['email'], count(*) FROM {table}
        WHERE {INVALID_EMAIL}
    UNION ALL SELECT 'invalid_json', 'login_history', ['login_history'], count(*) FROM {table}
        WHERE NOT {is_valid_json("login_history")}
    UNION ALL SELECT 'invalid_json', 'purchase_history', ['purchase_history'], count(*)
        FROM {table} WHERE NOT {is_valid_json("purchase_history")}),
{table}_profile AS (
    SELECT check_name, subject, count, CASE WHEN check_name NOT IN ('rows', 'columns')
        THEN 100 * count / (SELECT nullif(count(*), 0) FROM {table}) END AS pct, lower, upper
    FROM {table}_counts LEFT JOIN {table}_limits ON check_name = 'outliers' AND subject = measure
    WHERE NOT list_has_any(needs, ARRAY({dropped_columns_sql})))"""


def _profile_query(select_sql: str) -> str:
    return statement(RAW_CTE, _profile("raw"), select_sql)


def _check_query(check_name: str) -> str:
    return _profile_query(
        f"SELECT subject AS column_name, count, pct FROM raw_profile WHERE check_name = '{check_name}'"
    )


_RAW_AND_CLEANED_PROFILE_CTES = (
    CLEANED_CTES,
    _profile("raw"),
    _profile("cleaned", "SELECT subject FROM sparse"),
)

QUALITY_PROFILE = _profile_query("SELECT * FROM raw_profile")

QUALITY_BEFORE_AND_AFTER = statement(
    *_RAW_AND_CLEANED_PROFILE_CTES,
    "SELECT 'raw' AS stage, * FROM raw_profile UNION ALL SELECT 'cleaned', * FROM cleaned_profile",
)

QUALITY_FINDINGS = statement(
    *_RAW_AND_CLEANED_PROFILE_CTES,
    """SELECT check_name, subject, coalesce(r.count, 0) AS raw_count, r.pct AS raw_pct,
    coalesce(c.count, 0) AS cleaned_count, c.pct AS cleaned_pct,
    CASE WHEN check_name IN ('rows', 'columns', 'gender_value') THEN 'info'
        WHEN cleaned_count = 0 THEN 'gone' WHEN raw_count = 0 THEN 'new'
        ELSE 'remains' END AS status
FROM raw_profile r FULL JOIN cleaned_profile c USING (check_name, subject)
WHERE raw_count + cleaned_count > 0 OR check_name IN ('rows', 'columns')""",
)

QUALITY_BY_FILE = statement(
    RAW_FENCES_CTES,
    f"""flagged AS (
    SELECT source_file, {DEDUP_ROW_NUMBER} > 1 AS duplicate,
        income IS NULL OR login_history IS NULL OR purchase_history IS NULL AS incomplete,
        {INVALID_AGE} AS bad_age, {INVALID_EMAIL} AS bad_email, {INVALID_HISTORY} AS bad_json,
        income < lower OR income > upper AS outlier
    FROM raw LEFT JOIN raw_fences ON measure = 'income')""",
    """SELECT source_file, count(*) AS n_rows, count(*) FILTER (duplicate) AS n_duplicates,
    count(*) FILTER (incomplete) AS n_incomplete, count(*) FILTER (bad_age) AS n_invalid_age,
    count(*) FILTER (bad_email) AS n_invalid_email, count(*) FILTER (bad_json) AS n_invalid_json,
    count(*) FILTER (outlier) AS n_income_outliers,
    100 * count(*) FILTER (incomplete OR bad_age OR bad_email OR bad_json OR outlier) / count(*)
        AS pct_flawed
FROM flagged GROUP BY source_file""",
)

TABLE_SUMMARY = """
SELECT column_name,
    replace(replace(lower(column_type), 'varchar', 'string'), 'integer', 'int') AS data_type,
    (SELECT count(*) FROM user_records) AS n_rows, CAST(count(*) OVER () AS INT) AS n_columns
FROM (DESCRIBE SELECT * EXCLUDE (row_order, source_file) FROM user_records)"""

MISSING_VALUES = _check_query("missing")
RANGE_VIOLATIONS = _check_query("invalid_age")
INVALID_EMAILS = _check_query("invalid_email")
INVALID_JSON = _check_query("invalid_json")

DUPLICATE_STATS = _profile_query(
    "SELECT count, pct FROM raw_profile WHERE check_name = 'duplicates'"
)

DISTINCT_VALUES = _profile_query(
    """SELECT subject AS value, count, pct, count(*) OVER () AS n_distinct
FROM raw_profile WHERE check_name = 'gender_value'"""
)

INVALID_JSON_CELLS = " UNION ALL ".join(
    f"""SELECT row_order, '{column}' AS column_name, source_file, {column} AS content
FROM user_records WHERE NOT {is_valid_json(column)}"""
    for column in ("login_history", "purchase_history")
)

_MEASURES = ("age", *VALUE_MEASURES)

OUTLIER_STATS = statement(
    measured(),
    unpivot_cte("numbers", "measured", _MEASURES),
    fences("limits", "numbers"),
    f"""SELECT measure, count(v) AS n_values, q1, q3, lower, upper,
    count(*) FILTER (v < lower OR v > upper) AS count,
    100 * count / (SELECT nullif(count(*), 0) FROM measured) AS pct
FROM {measure_names_table(_MEASURES)} LEFT JOIN numbers USING (measure) LEFT JOIN limits USING (measure)
GROUP BY measure, q1, q3, lower, upper""",
)

REPEATED_OUTLIER_TRIMMING = statement(
    """passes(round, n_values, lower, upper, kept) AS (
    SELECT 0, count(*) + 1, NULL::DOUBLE, NULL::DOUBLE, list(income)
    FROM user_records WHERE NOT isnan(income)
    UNION ALL
    SELECT round + 1, len(kept), low, high, [v FOR v IN kept IF v BETWEEN low AND high]
    FROM (SELECT *, list_aggregate(kept, 'quantile_cont', 0.25) AS q1,
              list_aggregate(kept, 'quantile_cont', 0.75) AS q3,
              q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
          FROM passes WHERE len(kept) < n_values))""",
    """SELECT round, n_values, lower, upper, n_values - len(kept) AS n_removed
FROM passes WHERE round > 0""",
)

CONFLICTING_PROFILES = statement(
    """cells AS (
    UNPIVOT user_records
    ON user_name, fullname, email, gender, country, phone_number, registration_date
    INTO NAME column_name VALUE value)""",
    """SELECT id, column_name, count(*) AS n_values,
    first(value ORDER BY n DESC, value) AS commonest, max(n) / sum(n) AS commonest_share
FROM (SELECT id, column_name, value, count(*) AS n FROM cells GROUP BY ALL)
WHERE id IS NOT NULL GROUP BY id, column_name HAVING n_values > 1""",
)

CONTRADICTORY_PURCHASES = statement(
    measured(),
    FACTS_CTES,
    "stated AS (FROM measured JOIN facts USING (row_order))",
    f"""SELECT row_order, id, 'category_not_bought' AS issue FROM stated
GROUP BY row_order, id HAVING bool_and(category != purchase_category AND category != '未知')
UNION ALL SELECT row_order, id, 'price_differs' FROM stated GROUP BY row_order, id, avg_price
HAVING bool_and(price > 0) AND abs(avg_price / avg(price) - 1) > 0.3
UNION ALL SELECT DISTINCT row_order, id, 'before_registration' FROM stated
WHERE ts < date_trunc('day', {parse_local_timestamp("registration_date")})""",
)
