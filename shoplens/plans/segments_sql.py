"""DuckDB SQL for the analyses in ``segments``."""

from itertools import combinations

from shoplens.plans.cleaning_sql import CLEANED_CTES
from shoplens.plans.inputs_sql import (
    FACTS_CTES,
    IS_REFUNDED,
    VALUE_MEASURES,
    measured,
    unpivot_cte,
    statement,
)

_MEAN_COLUMNS = ", ".join(f"avg({name}) AS mean_{name}" for name in VALUE_MEASURES)


def above_means(
    table: str = "measured", measures: tuple[str, ...] = VALUE_MEASURES
) -> str:
    return " AND ".join(
        f"{name} > (SELECT avg({name}) FROM {table})" for name in measures
    )


_MEMBERS_CTES = (
    f"{measured()},\nmembers AS (SELECT * FROM measured WHERE {above_means()})"
)

HIGH_VALUE_EXPORT = statement(
    _MEMBERS_CTES,
    """SELECT row_order, id, user_name, age, income, gender, country, is_active, phone_number,
    registration_date, last_login, purchase_category, purchase_items_count, avg_price,
    avg_session_duration, login_count
FROM members""",
)

VALUE_THRESHOLDS = statement(measured(), f"SELECT {_MEAN_COLUMNS} FROM measured")

HIGH_VALUE_USERS = statement(
    _MEMBERS_CTES, f"SELECT row_order, id, {', '.join(VALUE_MEASURES)} FROM members"
)

DROP_SENSITIVE_COLUMNS = "SELECT * EXCLUDE (fullname, email, address) FROM user_records"

SEGMENT_SUMMARY = statement(
    _MEMBERS_CTES,
    f"""SELECT {_MEAN_COLUMNS}, (SELECT count(*) FROM members) AS count, count(*) AS n_rows,
    100 * (SELECT count(*) FROM members) / greatest(count(*), 1) AS pct
FROM measured""",
)

SEGMENT_DESCRIBE = statement(
    _MEMBERS_CTES,
    unpivot_cte("numbers", "members", ("age", *VALUE_MEASURES)),
    """SELECT measure, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, median(v) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM numbers GROUP BY measure""",
)

_ABOVE_COUNTRY_MEANS = " AND ".join(
    f"{name} > avg({name}) OVER (PARTITION BY country)" for name in VALUE_MEASURES
)

HIGH_VALUE_BY_COUNTRY = statement(
    measured(),
    f"""SELECT country, count(*) AS n_rows, {_MEAN_COLUMNS}, count(*) FILTER (is_local) AS n_local,
    count(*) FILTER (is_global) AS n_global
FROM (SELECT *, {_ABOVE_COUNTRY_MEANS} AS is_local, {above_means()} AS is_global FROM measured)
GROUP BY country""",
)

HIGH_VALUE_AFTER_CLEANING = statement(
    _MEMBERS_CTES,
    CLEANED_CTES,
    measured("tidy", "cleaned"),
    f"""tidy_members AS (
    SELECT row_order FROM tidy WHERE {above_means("tidy", VALUE_MEASURES[:1])}
        AND ('login_history' IN (SELECT subject FROM sparse)
            OR {above_means("tidy", VALUE_MEASURES[1:3])})
        AND ('purchase_history' IN (SELECT subject FROM sparse)
            OR {above_means("tidy", VALUE_MEASURES[3:])}))""",
    """SELECT * FROM (
    SELECT row_order, id, row_order IN (SELECT row_order FROM members) AS in_raw,
        row_order IN (SELECT row_order FROM tidy_members) AS in_cleaned,
        row_order IN (SELECT row_order FROM cleaned) AS survived_cleaning
    FROM user_records)
WHERE in_raw OR in_cleaned""",
)

HIGH_VALUE_CATEGORY_MIX = statement(
    _MEMBERS_CTES,
    FACTS_CTES,
    f"""SELECT segment, category, count(*) AS n_items, count(DISTINCT user_id) AS n_users,
    sum(price) AS total_price, count(*) / sum(count(*)) OVER (PARTITION BY segment) AS item_share,
    count(*) FILTER ({IS_REFUNDED}) / count(*) AS refund_rate
FROM (SELECT *, if(user_id IN (SELECT id FROM members), 'high_value', 'other') AS segment
      FROM facts WHERE user_id IS NOT NULL)
GROUP BY segment, category""",
)


def _quintile_score(measure: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {measure}) - 1) // count(*) OVER ())::INT"


RFM_SEGMENTS = statement(
    FACTS_CTES,
    """buyers AS (
    SELECT user_id, max(ts)::DATE AS last_day, count(DISTINCT ts::DATE)::INT AS n_days,
        sum(round(100 * price)) / 100 AS total_price
    FROM facts WHERE user_id IS NOT NULL GROUP BY user_id)""",
    f"""scored AS (
    SELECT *, {_quintile_score("last_day")} AS recency, {_quintile_score("n_days")} AS frequency,
        {_quintile_score("total_price")} AS spending
    FROM buyers)""",
    """SELECT *, CASE WHEN frequency < 4 THEN if(recency < 3, 'lapsed', 'occasional')
    WHEN recency < 3 THEN 'slipping' ELSE if(spending = 5, 'best', 'loyal') END AS segment
FROM scored""",
)

_AVERAGE_RANK_COLUMNS = ", ".join(
    f"(rank() OVER (ORDER BY {name}) + count(*) OVER (ORDER BY {name})) / 2 AS {name}_rank"
    for name in VALUE_MEASURES
)

MEASURE_CORRELATIONS = statement(
    measured(),
    f"""ranked AS MATERIALIZED (
    SELECT *, {_AVERAGE_RANK_COLUMNS} FROM measured WHERE {" + ".join(VALUE_MEASURES)} IS NOT NULL)""",
    " UNION ALL ".join(
        f"""SELECT '{first}' AS measure, '{second}' AS other_measure, count(*) AS n_rows,
    corr({first}, {second}) AS pearson, corr({first}_rank, {second}_rank) AS spearman
FROM ranked"""
        for first, second in combinations(VALUE_MEASURES, 2)
    ),
)
