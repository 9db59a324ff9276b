"""DuckDB SQL for the expected results of ``streams`` after all input has been processed."""

from tallycast.plans.inputs_sql import (
    ALL_SALES_SERIES,
    BATCHES,
    LINES,
    NEXT_30_DAYS,
    SUMS,
    WALK_FORWARD,
    moving_average_ctes,
)
from tallycast.plans.monitoring_sql import ENTRIES
from tallycast.plans.serving_sql import VALIDATED

STREAM_DAILY_TOTALS = f"""
WITH {BATCHES}
SELECT date, country, {SUMS}, count(*) AS line_count
FROM batches WHERE date IS NOT NULL AND country IS NOT NULL GROUP BY date, country
"""

STREAM_CLOSED_DAYS = f"""
WITH {BATCHES}
SELECT date, country, {SUMS}, count(*) AS line_count
FROM batches
WHERE country IS NOT NULL AND exported_at::DATE <= date + 35
  AND (SELECT max(exported_at)::DATE FROM batches) > date + 35
GROUP BY date, country
"""

STREAM_FORECAST_REFRESH = f"""
WITH {ALL_SALES_SERIES}, {NEXT_30_DAYS}
SELECT id AS country, (SELECT last_day FROM calendar) AS origin, recent::DOUBLE[] AS latest_values,
       total AS forecast_total
FROM seeds JOIN totals USING (id)
"""

STREAM_FORECAST_VS_ACTUAL = f"""
WITH {LINES}, {BATCHES},
kept AS (SELECT *, max(date) OVER () - date AS age FROM lines WHERE country IS NOT NULL AND date IS NOT NULL),
latest AS (
    SELECT country, age, coalesce(sum(price), 0) AS price
    FROM (SELECT DISTINCT country, unnest(range(5)) AS age FROM kept) LEFT JOIN kept USING (country, age)
    WHERE (SELECT max(age) FROM kept) >= 4 GROUP BY ALL
),
seeds AS (SELECT country AS id, list(price ORDER BY age DESC) AS recent FROM latest GROUP BY ALL), {moving_average_ctes()},
days AS (SELECT id AS country, (SELECT max(date) FROM kept) + step AS date, * FROM steps)
SELECT country, step, date, value AS forecast, coalesce(sum(price), 0)::DOUBLE AS actual, total AS forecast_to_date,
       (sum(coalesce(sum(price), 0)) OVER (PARTITION BY country ORDER BY step))::DOUBLE AS actual_to_date
FROM days LEFT JOIN batches USING (country, date) GROUP BY country, step, date, value, total
"""

STREAM_ANSWER_REQUESTS = f"""
WITH {VALIDATED}, {WALK_FORWARD}
SELECT request_id, if(history_days < 5, 'insufficient_history', status) AS status, series, origin,
       total AS forecast_total, trunc(total)::BIGINT AS forecast
FROM validated LEFT JOIN totals ON id.country = series AND id.origin = origin WHERE endpoint = 'predict'
"""

STREAM_PREDICT_LOG_MONITOR = f"""
WITH {ENTRIES}
SELECT logged_at::DATE AS date, coalesce(model_version, 'unknown') AS model_version, count(*) AS requests,
       count(*) - count(forecast) AS missing_forecasts, avg(runtime) AS mean_runtime, max(runtime) AS max_runtime
FROM (SELECT DISTINCT unique_id, logged_at, forecast, model_version, runtime FROM predictions)
WHERE logged_at IS NOT NULL GROUP BY 1, 2
"""
