"""DuckDB reference queries for the analyses in ``distributions``."""

from shoplens.plans.cleaning_sql import CLEANED_CTES
from shoplens.plans.inputs_sql import (
    DEDUPLICATED_FEED,
    VALUE_MEASURES,
    measure_names_table,
    fences,
    measured,
    unpivot_cte,
    statement,
)

_CHART_CTES = f"""{measured()},
{unpivot_cte("cells", "measured", ("income", "login_count", "avg_session_duration"))},
charted AS (SELECT * FROM cells WHERE v IS NOT NULL),
summary AS (
    SELECT measure, count(*) AS count, avg(v) AS mean, median(v) AS median, min(v) AS min,
        max(v) AS max
    FROM charted GROUP BY measure)"""

_BANDS_CTES = """bands(preset, measure, band, low, high) AS (VALUES
    ('activity', 'login_count', 'low', '-inf'::DOUBLE, 30::DOUBLE),
    ('activity', 'login_count', 'medium', 30, 60),
    ('activity', 'login_count', 'high', 60, 'inf'),
    ('chart', 'avg_session_duration', 'short', '-inf', 50),
    ('chart', 'avg_session_duration', 'medium', 50, 70),
    ('chart', 'avg_session_duration', 'long', 70, 'inf'),
    ('summary', 'avg_session_duration', 'short', '-inf', 60),
    ('summary', 'avg_session_duration', 'medium', 60, 180),
    ('summary', 'avg_session_duration', 'long', 180, 'inf')),
banded AS (
    SELECT preset, measure, band, count(*) FILTER (v >= low AND v < high) AS count,
        100 * count(*) FILTER (v >= low AND v < high) / nullif(count(v), 0) AS pct
    FROM bands LEFT JOIN charted USING (measure) GROUP BY preset, measure, band)"""

GENDER_AND_BAND_SHARES_CTES = f"""{_CHART_CTES},
{_BANDS_CTES},
shares(subject, label, count, pct) AS (
    SELECT 'gender', gender, count(*), 100 * count(*) / sum(count(*)) OVER ()
    FROM user_records WHERE gender IS NOT NULL GROUP BY gender
    UNION ALL SELECT measure, band, count, pct FROM banded WHERE preset != 'chart' AND pct >= 0)"""

DISTRIBUTION_SUMMARY = statement(
    GENDER_AND_BAND_SHARES_CTES,
    """SELECT subject, label AS metric, count, pct AS value FROM shares
UNION ALL SELECT measure, metric, count, value
FROM (UNPIVOT summary ON mean, median, min, max INTO NAME metric VALUE value)""",
)

VALUE_SHARES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name}::VARCHAR AS value, count(*) AS count,
    100 * count(*) / sum(count(*)) OVER () AS pct, count(*) OVER () AS n_distinct
FROM user_records WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in ("gender", "country", "is_active")
)

NUMERIC_SUMMARY = statement(_CHART_CTES, "SELECT * FROM summary")

HISTOGRAM = statement(
    _CHART_CTES,
    """bins AS (
    SELECT *, unnest(range(k))::INT AS bin FROM (
        SELECT measure, if(measure = 'income', 30, 25) AS k, min - if(min = max, 0.5, 0) AS lo,
            max + if(min = max, 0.5, 0) AS hi
        FROM summary))""",
    """SELECT measure, bin, lo + bin * (hi - lo) / k AS lower,
    lo + (bin + 1) * (hi - lo) / k AS upper,
    count(*) FILTER (least(floor(k * (v - lo) / (hi - lo)), k - 1) = bin) AS count
FROM bins JOIN charted USING (measure) GROUP BY measure, bin, lo, hi, k""",
)

DENSITY_CURVE = statement(
    _CHART_CTES,
    """grid AS (
    SELECT *, unnest(range(200))::INT AS point FROM (
        SELECT measure, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h
        FROM charted GROUP BY measure HAVING lo < hi))""",
    """curve AS (
    SELECT measure, point, x, count(*) * (hi - lo) / if(measure = 'income', 30, 25) AS scale,
        avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
    FROM (SELECT *, lo + point * (hi - lo) / 199 AS x FROM grid) JOIN charted USING (measure)
    GROUP BY measure, point, x, lo, hi)""",
    """SELECT measure, point, x, if(height < 1e-30, 0, height) AS density,
    density * scale AS scaled_count
FROM curve""",
)

BOX_STATS = statement(
    _CHART_CTES,
    fences("limits", "charted"),
    """SELECT measure, min(v) FILTER (v >= lower) AS whisker_low, q1 AS p25, median(v) AS p50,
    q3 AS p75, max(v) FILTER (v <= upper) AS whisker_high,
    count(*) FILTER (v < lower OR v > upper) AS n_outliers
FROM charted JOIN limits USING (measure) WHERE measure != 'income' GROUP BY measure, q1, q3""",
)

ACTIVITY_BANDS = statement(
    _CHART_CTES,
    _BANDS_CTES,
    "SELECT band, count, pct FROM banded WHERE preset = 'activity'",
)

SESSION_BANDS = statement(
    _CHART_CTES,
    _BANDS_CTES,
    "SELECT preset, band, count, pct FROM banded WHERE preset != 'activity'",
)

INCOME_BY_GROUP = statement(
    CLEANED_CTES,
    """SELECT
    ['country_gender', 'country', 'gender', 'all'][grouping(country, gender) + 1] AS level,
    country, gender, count(*) AS count, avg(income) AS mean, min(income) AS min,
    quantile_cont(income, 0.25) AS p25, median(income) AS p50, quantile_cont(income, 0.75) AS p75,
    max(income) AS max
FROM cleaned WHERE income IS NOT NULL GROUP BY CUBE (country, gender) HAVING count(*) > 0""",
)

FEED_DRIFT = statement(
    measured("base"),
    measured("feed", DEDUPLICATED_FEED),
    unpivot_cte("base_values", "base", VALUE_MEASURES),
    unpivot_cte("feed_values", "feed", VALUE_MEASURES),
    """pooled AS (
    SELECT *, v AS b FROM base_values UNION ALL BY NAME SELECT *, v AS f FROM feed_values)""",
    """gaps AS (
    SELECT *, count(b) OVER below / nullif(count(b) OVER whole, 0)
        - count(f) OVER below / nullif(count(f) OVER whole, 0) AS gap
    FROM pooled
    WINDOW whole AS (PARTITION BY measure), below AS (PARTITION BY measure ORDER BY v))""",
    f"""SELECT measure, count(b) AS n_base, count(f) AS n_feed, avg(b) AS mean_base,
    avg(f) AS mean_feed, max(abs(gap)) AS max_gap
FROM {measure_names_table(VALUE_MEASURES)} LEFT JOIN gaps USING (measure) GROUP BY measure""",
)
