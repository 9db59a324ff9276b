"""DuckDB reference SQL for the ``backtests`` queries that do not require a fitted model."""

from tallycast.plans.inputs_sql import (
    HISTORY_SERIES,
    LINES,
    SUMS,
    WALK_FORWARD,
    moving_average_ctes,
)

_FOLDS = """
folds AS (
    SELECT country, fold, days, list(price::DOUBLE ORDER BY date) FILTER (age // 30 > 3 - fold) AS known,
           min(date) FILTER (age // 30 = 3 - fold) AS fold_start,
           (sum(price) FILTER (age // 30 = 3 - fold))::DOUBLE AS actual
    FROM (SELECT *, unnest([1, 2, 3]) AS fold FROM series WHERE days >= 120) GROUP BY ALL
)"""

BACKTEST_MOVING_AVERAGE = f"""
WITH {HISTORY_SERIES}, {_FOLDS},
seeds AS (SELECT {{country: country, fold: fold}} AS id, known[-5:] AS recent, * FROM folds), {moving_average_ctes()}
SELECT country, fold, fold_start, actual, total AS predicted,
       avg(abs(total - actual)) OVER (PARTITION BY country) AS mae
FROM seeds JOIN totals USING (id)
"""

BACKTEST_CUSTOM_FORECASTER = f"""
WITH {HISTORY_SERIES}, {_FOLDS},
predictions AS (
    SELECT *, 'last_value' AS model, 30 * known[-1] AS predicted FROM folds
    UNION ALL SELECT *, 'last_week', 4 * list_sum(known[-7:]) + known[-7] + known[-6] FROM folds
    UNION ALL SELECT *, 'active_median', 30 * list_median([x FOR x IN known IF x <> 0]) FROM folds
)
SELECT country, model, fold, if(predicted IS NULL, 'failed', 'ok') AS status, actual, round(predicted, 9) AS predicted
FROM predictions
"""

TUNE_AVERAGE_WINDOW = f"""
WITH {HISTORY_SERIES}, {_FOLDS},
seeds AS (
    SELECT {{country: country, fold: fold, n_steps: n_steps}} AS id, known[-n_steps:] AS recent, *
    FROM (SELECT *, unnest([5, 7, 14, 28, 70]) AS n_steps FROM folds WHERE days >= 160)
), {moving_average_ctes()}
SELECT *, row_number() OVER (PARTITION BY country ORDER BY round(mae, 6), n_steps) = 1 AS is_best
FROM (SELECT country, n_steps, avg(abs(total - actual)) AS mae FROM seeds JOIN totals USING (id) GROUP BY ALL)
"""

BACKTEST_BY_STREAM = f"""
WITH {LINES},
kept AS (
    SELECT country, stream_id, price, max(date) OVER () - date AS age
    FROM lines WHERE country IS NOT NULL AND stream_id IS NOT NULL AND date IS NOT NULL
),
folds AS (
    SELECT country, stream_id, coalesce(sum(price) FILTER (cut - age BETWEEN 1 AND 30), 0)::DOUBLE AS actual,
           [{", ".join(f"coalesce(sum(price) FILTER (age = cut + {lag}), 0)" for lag in (4, 3, 2, 1, 0))}] AS id
    FROM (SELECT *, unnest([30, 60, 90]) AS cut FROM kept)
    WHERE (SELECT max(age) FROM kept) >= 119 GROUP BY country, stream_id, cut
),
seeds AS (SELECT DISTINCT id, id AS recent FROM folds), {moving_average_ctes()}
SELECT country, stream_id, sum(actual) AS actual, sum(total) AS predicted, avg(abs(total - actual)) AS mae
FROM folds JOIN totals USING (id) GROUP BY country, stream_id
"""

REVENUE_30_DAY_BLOCKS = f"""
WITH {HISTORY_SERIES}
SELECT * RENAME (price AS revenue) FROM (
    SELECT country, min(date) AS block_start, if(max(age) < 90, 'test', 'training') AS role, {SUMS}
    FROM series GROUP BY country, age // 30 HAVING count(*) = 30
)
"""

WALK_FORWARD_FORECASTS = f"""
WITH {HISTORY_SERIES}, {WALK_FORWARD},
actuals AS (
    SELECT country, date AS origin, CASE WHEN age >= 30 THEN sum(price) OVER later END::DOUBLE AS actual
    FROM series WINDOW later AS (PARTITION BY country ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING)
)
SELECT country, origin, total AS forecast_total, actual, total - actual AS error
FROM actuals JOIN totals ON id.country = country AND id.origin = origin
"""
