"""DuckDB SQL equivalents of the ``serving`` plans that do not require a fitted model."""

from tallycast.plans.inputs_sql import HISTORY_SERIES, WALK_FORWARD

VALIDATED = rf"""{HISTORY_SERIES},
asked AS (
    SELECT DISTINCT *, if(lower(country) IN ('all', 'all countries'), 'all', country) AS name,
           CASE WHEN entry_date IS NULL THEN (SELECT last_day FROM calendar)
                WHEN regexp_full_match(entry_date, '\d{{4}}-\d\d?-\d\d?') AND entry_date >= '0001'
                THEN try_cast(entry_date AS DATE) END AS day
    FROM forecast_requests
),
judged AS (
    SELECT *, CASE WHEN country IS NULL THEN 'missing_country'
                   WHEN entry_date IS NOT NULL AND day IS NULL THEN 'bad_date'
                   WHEN day NOT IN (SELECT date FROM series) THEN 'date_out_of_range'
                   WHEN name NOT IN (SELECT country FROM series) THEN 'unknown_country'
                   ELSE 'ok' END AS status
    FROM asked
),
validated AS (
    SELECT request_id, endpoint, status,
           if(status = 'ok', name, NULL) AS series, if(status = 'ok', day, NULL) AS origin,
           (origin - (SELECT first_day FROM calendar) + 1)::INT AS history_days
    FROM judged
)"""

VALIDATE_FORECAST_REQUESTS = (
    f"WITH {VALIDATED} SELECT * EXCLUDE (endpoint) FROM validated"
)

REQUEST_HISTORIES = f"""
WITH {VALIDATED}
SELECT pairs.series, origin, date, price::DOUBLE AS price, times_viewed::BIGINT AS times_viewed
FROM (SELECT DISTINCT series, origin FROM validated) pairs JOIN series ON country = pairs.series AND date <= origin
"""

APPEND_RUN_LOGS = f"""
WITH {VALIDATED}, {WALK_FORWARD}
SELECT endpoint AS kind, unnest([false, true]) AS is_test, series AS country, origin AS entry_date,
       count(*) AS entries, count(*) AS distinct_ids, if(endpoint = 'predict', total, NULL) AS forecast,
       '1.1' AS model_version
FROM validated JOIN totals ON id.country = series AND id.origin = origin
WHERE endpoint IN ('train', 'predict') GROUP BY endpoint, series, origin, total
"""
