"""DuckDB SQL equivalents of the queries in ``monitoring``."""

from tallycast.plans.inputs_sql import ALL_SALES_SERIES, BATCHES, LINES

_FIELDS = r"""
written AS (
    SELECT log_path, line_no, split_part(log_path, '/', -1) AS file_name,
           regexp_extract_all(',' || rtrim(line_text, chr(13)), ',(\|(?:[^|]|\|\|)*\|?[^,]*|[^,]*)', 1) AS raw
    FROM run_log_lines WHERE rtrim(line_text, chr(13)) <> ''
),
fields AS (
    SELECT *, [
        replace(regexp_extract(x, '^\|((?:[^|]|\|\|)*)', 1), '||', '|') || regexp_replace(x, '^\|(?:[^|]|\|\|)*\|?', '')
        FOR x IN raw
    ] AS f
    FROM written
)"""


def _try_cast_finite_double(expr: str) -> str:
    return f"CASE WHEN isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"


ENTRIES = rf"""{_FIELDS},
entries AS (
    SELECT *, split_part(file_name, '-', 1) AS kind, nullif(f[1], '') AS unique_id,
           try_strptime(regexp_replace(f[2][5:], ' +', ' ', 'g'), '%b %d %H:%M:%S %Y') AS logged_at
    FROM fields WHERE f[1] <> 'unique_id' AND file_name NOT IN ('train-test.log', 'predict-test.log')
),
trainings AS (
    SELECT *, {_try_cast_finite_double("f[-2]")} AS runtime, nullif(f[-1], '') AS model_version
    FROM entries WHERE file_name LIKE 'train-%' AND len(f) IN (6, 8)
),
predictions AS (
    SELECT *, {_try_cast_finite_double("f[3]")} AS forecast, nullif(f[4], '') AS country,
           CASE WHEN regexp_full_match(f[5], '\d{{4}}-\d\d-\d\d') THEN try_cast(f[5] AS DATE) END AS entry_date,
           nullif(f[-2], '') AS model_version, {_try_cast_finite_double("f[-1]")} AS runtime
    FROM entries WHERE file_name LIKE 'predict-%' AND len(f) IN (7, 8)
)"""

FIRST_LOG_ENTRY = f"""
WITH {_FIELDS}
SELECT log_path, line_no, f[3:] AS content
FROM (SELECT DISTINCT log_path FROM run_log_lines)
LEFT JOIN (SELECT * FROM fields QUALIFY row_number() OVER (PARTITION BY log_path ORDER BY line_no) = 2) USING (log_path)
"""

LOGGED_FORECAST_VS_ACTUAL = f"""
WITH {ENTRIES}, {ALL_SALES_SERIES},
served AS (
    SELECT DISTINCT ON (unique_id) unique_id, if(lower(country) IN ('all', 'all countries'), 'all', country) AS name,
           entry_date, model_version, forecast
    FROM predictions
    WHERE unique_id IS NOT NULL AND forecast IS NOT NULL AND country IS NOT NULL AND entry_date IS NOT NULL
    ORDER BY log_path, line_no
)
SELECT unique_id, name AS series, entry_date, model_version, forecast, coalesce(sum(price), 0)::DOUBLE AS actual,
       forecast - actual AS error
FROM served LEFT JOIN series ON country = name AND date BETWEEN entry_date + 1 AND entry_date + 30
WHERE entry_date + 1 >= (SELECT first_day FROM calendar) AND entry_date + 30 <= (SELECT last_day FROM calendar)
GROUP BY unique_id, name, entry_date, model_version, forecast
"""

LOGGED_FORECAST_DRIFT = f"""
WITH months AS (
    SELECT series, coalesce(model_version, 'unknown') AS model_version, strftime(entry_date, '%Y-%m') AS year_month,
           count(*) AS forecasts, avg(abs(error)) AS mae, avg(error) AS bias,
           sum(abs(error)) / nullif(sum(abs(actual)), 0) AS relative_error,
           strftime(min(entry_date) + INTERVAL 1 MONTH, '%Y-%m') AS next_month
    FROM ({LOGGED_FORECAST_VS_ACTUAL}) GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (next_month) FROM months
LEFT JOIN (SELECT series, model_version, next_month AS year_month, mae AS previous_mae FROM months)
USING (series, model_version, year_month)
"""

RUNTIME_BY_MODEL_VERSION = f"""
WITH {ENTRIES},
runs AS (
    SELECT kind, unique_id, logged_at, model_version, runtime FROM trainings
    UNION SELECT kind, unique_id, logged_at, model_version, runtime FROM predictions
)
SELECT kind, strftime(logged_at, '%Y-%m') AS year_month, coalesce(model_version, 'unknown') AS model_version,
       count(*) AS runs, avg(runtime) AS mean_runtime, quantile_disc(runtime, 0.5) AS median_runtime,
       quantile_disc(runtime, 0.95) AS p95_runtime, max(runtime) AS max_runtime
FROM runs WHERE logged_at IS NOT NULL AND runtime IS NOT NULL GROUP BY 1, 2, 3
"""

PRODUCTION_INPUT_DRIFT = f"""
WITH {LINES}, {BATCHES},
sales AS (SELECT * FROM lines UNION ALL BY NAME SELECT *, strftime(exported_at, '%Y-%m') AS delivered FROM batches),
kept AS (SELECT * FROM sales WHERE country IS NOT NULL AND date IS NOT NULL),
labelled AS (SELECT * FROM kept WHERE country <> 'all' UNION ALL SELECT * REPLACE ('all' AS country) FROM kept),
counts AS (
    SELECT *, count(*) AS n FROM (
        SELECT country, delivered, 'price' AS measure, price::DECIMAL(22, 2) AS value FROM labelled
        UNION ALL SELECT country, delivered, 'times_viewed', times_viewed FROM labelled
    ) WHERE value IS NOT NULL GROUP BY ALL
),
months AS (SELECT DISTINCT country, measure, delivered AS year_month FROM counts WHERE delivered IS NOT NULL),
paired AS (
    SELECT country, measure, year_month, value,
           sum(if(delivered IS NULL, n, 0)) AS old, sum(if(delivered IS NULL, 0, n)) AS new
    FROM months JOIN counts USING (country, measure) WHERE coalesce(delivered, year_month) = year_month GROUP BY ALL
),
gaps AS (
    SELECT *, abs(
        sum(old) OVER rising / nullif(sum(old) OVER whole, 0) - sum(new) OVER rising / sum(new) OVER whole
    ) AS gap
    FROM paired
    WINDOW whole AS (PARTITION BY country, measure, year_month), rising AS (whole ORDER BY value)
)
SELECT country, measure, year_month, sum(old)::BIGINT AS history_count, sum(new)::BIGINT AS new_count,
       sum(old::DECIMAL(16) * value) / nullif(sum(old), 0) AS history_mean,
       sum(new::DECIMAL(16) * value) / sum(new) AS new_mean, max(gap) AS distance
FROM gaps GROUP BY ALL
"""
