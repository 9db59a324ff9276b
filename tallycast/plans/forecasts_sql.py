"""DuckDB SQL equivalents of the moving-average queries in ``forecasts``."""

from tallycast.plans.inputs_sql import (
    HISTORY_SERIES,
    LINES,
    NEXT_30_DAYS,
    moving_average_ctes,
)

NEXT_30_DAY_REVENUE = f"""
WITH {HISTORY_SERIES}, {NEXT_30_DAYS}
SELECT country, date AS origin, date + 1 AS first_day, date + 30 AS last_day,
       total AS forecast_total, trunc(total)::BIGINT AS forecast
FROM series JOIN totals ON id = country WHERE age = 0
"""

FORECAST_QUARTER_AHEAD = f"""
WITH {HISTORY_SERIES},
latest AS (SELECT * FROM series WHERE age < 5 AND days >= 5),
seeds AS (
    SELECT {{country: country, measure: 'revenue'}} AS id, list(price::DOUBLE ORDER BY date) AS recent
    FROM latest GROUP BY country
    UNION ALL
    SELECT {{country: country, measure: 'views'}}, list(times_viewed::DOUBLE ORDER BY date) FROM latest GROUP BY country
), {moving_average_ctes(90)}
SELECT r.id.country AS country, r.step, (SELECT last_day FROM calendar) + r.step AS date,
       r.value AS revenue, v.value AS views, r.total AS revenue_to_date
FROM steps r JOIN steps v ON r.id.country = v.id.country AND r.step = v.step
WHERE r.id.measure = 'revenue' AND v.id.measure = 'views'
"""

FORECAST_WITHOUT_OUTLIERS = f"""
WITH {HISTORY_SERIES},
outliers AS (
    SELECT country, date, count(*) AS n, sum(price) AS amount FROM labelled WHERE price < 0 OR price > 2000 GROUP BY ALL
),
marked AS (SELECT * FROM series LEFT JOIN outliers USING (country, date) WHERE days >= 5),
seeds AS (
    SELECT {{country: country, cleaned: false}} AS id, list(price ORDER BY date) AS recent
    FROM marked WHERE age < 5 GROUP BY country
    UNION ALL
    SELECT {{country: country, cleaned: true}}, list(price - coalesce(amount, 0) ORDER BY date)
    FROM marked WHERE age < 5 GROUP BY country
), {moving_average_ctes()}
SELECT * FROM (
    SELECT country, coalesce(sum(n), 0)::BIGINT AS outlier_lines, coalesce(sum(amount), 0)::DOUBLE AS outlier_revenue
    FROM marked GROUP BY country
) JOIN (
    SELECT id.country AS country, max(total) FILTER (NOT id.cleaned) AS raw_total,
           max(total) FILTER (id.cleaned) AS cleaned_total
    FROM totals GROUP BY ALL
) USING (country)
"""

FORECAST_BY_STREAM = f"""
WITH {LINES},
kept AS (SELECT *, max(date) OVER () - date AS age FROM lines WHERE stream_id IS NOT NULL AND date IS NOT NULL),
latest AS (
    SELECT stream_id, age, coalesce(sum(price), 0)::DOUBLE AS price
    FROM (SELECT DISTINCT stream_id, unnest(range(5)) AS age FROM kept) LEFT JOIN kept USING (stream_id, age)
    WHERE (SELECT max(age) FROM kept) >= 4 GROUP BY ALL
),
seeds AS (SELECT stream_id AS id, list(price ORDER BY age DESC) AS recent FROM latest GROUP BY ALL), {moving_average_ctes()}
SELECT id AS stream_id, (SELECT max(date) FROM kept) AS origin, recent AS latest_values, total AS forecast_total
FROM seeds JOIN totals USING (id)
"""
