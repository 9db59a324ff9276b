"""DuckDB reference SQL for the ``features`` queries that do not involve random sampling."""

from tallycast.operators.features import FEATURES
from tallycast.plans.inputs_sql import LINES
from tallycast.plans.reports_sql import ACTIVITY

_FEATURE_COLUMNS = ", ".join(FEATURES)

# Builds the zero-filled `activity` and `features` CTEs per series name from the lines in the `named` CTE.
_FEATURES = f"""
days AS (
    SELECT name,
           unnest(range(date_trunc('month', min(date)), date_trunc('month', max(date)), INTERVAL 1 DAY))::DATE AS date
    FROM named GROUP BY name
),
activity AS (
    SELECT name, date, {ACTIVITY}, strftime(date, '%Y-%m') AS year_month, coalesce(sum(price), 0) AS revenue
    FROM days LEFT JOIN named USING (name, date) GROUP BY name, date
),
windows AS (
    SELECT name, date,
           coalesce(sum(revenue) OVER (by_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) AS previous_7,
           coalesce(sum(revenue) OVER (by_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING), 0) AS previous_14,
           coalesce(sum(revenue) OVER (by_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING), 0) AS previous_28,
           coalesce(sum(revenue) OVER (by_date ROWS BETWEEN 70 PRECEDING AND 1 PRECEDING), 0) AS previous_70,
           coalesce(sum(revenue) OVER (by_date ROWS BETWEEN 365 PRECEDING AND 336 PRECEDING), 0) AS previous_year,
           coalesce(avg(unique_invoices) OVER recent, 0) AS recent_invoices,
           coalesce(avg(total_views) OVER recent, 0) AS recent_views,
           sum(revenue) OVER (by_date ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING) AS target
    FROM activity
    WINDOW by_date AS (PARTITION BY name ORDER BY date),
           recent AS (PARTITION BY name ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
),
features AS (
    SELECT name, date, {", ".join(f"{name}::DOUBLE AS {name}" for name in (*FEATURES, "target"))},
           row_number() OVER (PARTITION BY name ORDER BY date DESC) > 30 AS is_training
    FROM windows WHERE round({" + ".join(FEATURES)}, 6) > 0
)"""

_TOP_SERIES = rf"""{LINES},
top_ten AS (
    SELECT country, regexp_replace(lower(country), '[\t-\r\x85\pZ]+', '_', 'g') AS name,
           coalesce(sum(price), 0) AS amount
    FROM lines WHERE country IS NOT NULL AND date IS NOT NULL GROUP BY country ORDER BY amount DESC, country LIMIT 10
),
named AS (
    SELECT 'all' AS name, * FROM lines
    UNION ALL BY NAME
    SELECT * FROM lines JOIN (
        SELECT DISTINCT ON (name) name, country FROM top_ten WHERE name <> 'all' ORDER BY amount DESC, country
    ) USING (country)
), {_FEATURES}"""

_EVERY_COUNTRY = f"{LINES}, named AS (SELECT country AS name, * FROM lines WHERE country IS NOT NULL), {_FEATURES}"

BUILD_SERIES_CACHE = f"""
WITH {_TOP_SERIES} SELECT name AS series, * EXCLUDE (name) REPLACE (revenue::DOUBLE AS revenue) FROM activity
"""

BUILD_FEATURE_TABLE = (
    f"WITH {_TOP_SERIES} SELECT name AS series, * EXCLUDE (name) FROM features"
)

FEATURES_FOR_EVERY_COUNTRY = (
    f"WITH {_EVERY_COUNTRY} SELECT name AS country, * EXCLUDE (name) FROM features"
)

LOOKUP_REQUEST_FEATURES = f"""
WITH {_TOP_SERIES},
asked AS (
    SELECT *, year || '-' || repeat('0', 2 - len(month)) || month || '-' || repeat('0', 2 - len(day)) || day AS text
    FROM scoring_requests
)
SELECT request_id,
       CASE WHEN country IS NULL OR country NOT IN (SELECT name FROM features) THEN 'unknown_series'
            WHEN text IS NULL OR regexp_matches(year || month || day, '[^0-9]') THEN 'bad_date'
            WHEN date IS NULL THEN 'date_out_of_range' ELSE 'ok' END AS status,
       date, {_FEATURE_COLUMNS}
FROM asked LEFT JOIN features ON name = country AND text = strftime(date, '%Y-%m-%d')
"""

_STANDARDIZE_TEMPLATE = """
({0} - avg({0}) FILTER (is_training) OVER whole)
/ if(count(DISTINCT {0}) FILTER (is_training) OVER whole > 1,
     stddev_pop({0}) FILTER (is_training) OVER whole, 1) AS {0}"""

STANDARDIZE_FEATURES = f"""
WITH {_EVERY_COUNTRY}
SELECT name AS country, date, is_training, {", ".join(map(_STANDARDIZE_TEMPLATE.format, FEATURES))}
FROM features WINDOW whole AS (PARTITION BY name) QUALIFY bool_or(is_training) OVER whole
"""

BASELINE_HOLDOUT_RMSE = f"""
WITH {_EVERY_COUNTRY},
split AS (
    SELECT *, row_number() OVER (whole ORDER BY date DESC) <= ceil(count(*) OVER whole / 4) AS held_out
    FROM features WHERE is_training WINDOW whole AS (PARTITION BY name)
),
predictions AS (
    SELECT name, target, unnest(['train_mean', 'last_28_days', 'last_year']) AS predictor,
           unnest([train_mean, previous_28 * 30 / 28, previous_year]) AS predicted
    FROM split JOIN (SELECT name, avg(target) AS train_mean FROM split WHERE NOT held_out GROUP BY name) USING (name)
    WHERE held_out
)
SELECT name AS country, predictor, count(*)::INT AS test_rows, sqrt(avg((predicted - target) ** 2)) AS rmse,
       round_even(rmse, 0)::BIGINT AS rmse_rounded
FROM predictions GROUP BY name, predictor
"""
