"""DuckDB SQL equivalents of the queries in ``reports``."""

from tallycast.plans.inputs_sql import HISTORY_SERIES, LINES

_TOTALS = "coalesce(sum(price), 0)::DOUBLE AS revenue, coalesce(sum(times_viewed), 0)::BIGINT AS times_viewed"

TOTALS_BY_COUNTRY = f"""
WITH {LINES}
SELECT country, row_number() OVER (ORDER BY coalesce(sum(price), 0) DESC, country)::INT AS place,
       count(*) AS line_count, {_TOTALS},
       min(date) AS first_date, max(date) AS last_date, count(DISTINCT date)::INT AS active_days
FROM lines WHERE country IS NOT NULL GROUP BY country
"""

COUNTRY_REVENUE_REPORT = f"""
WITH ranked AS (SELECT place, country, revenue::DECIMAL(38, 2) AS revenue, times_viewed FROM ({TOTALS_BY_COUNTRY})),
sections AS (
    (SELECT 'top' AS section, * FROM ranked ORDER BY place LIMIT 5)
    UNION ALL (SELECT 'bottom', * FROM ranked ORDER BY place DESC LIMIT 5)
    UNION ALL SELECT 'split', * FROM ranked WHERE place = 1
    UNION ALL SELECT 'split', 2, 'other countries', (SELECT sum(revenue) FROM ranked) - revenue,
                     (SELECT sum(times_viewed) FROM ranked) - times_viewed
              FROM ranked WHERE place = 1
)
SELECT section, place, country, revenue::DOUBLE AS revenue, times_viewed::BIGINT AS times_viewed,
       revenue / nullif((SELECT sum(revenue) FROM ranked), 0) AS share
FROM sections
"""

VIEWS_BY_STREAM = """
SELECT *, row_number() OVER (ORDER BY times_viewed DESC, stream_id) AS place
FROM (SELECT stream_id, coalesce(sum(times_viewed), 0)::BIGINT AS times_viewed FROM invoice_lines GROUP BY stream_id)
WHERE stream_id IS NOT NULL
"""

REVENUE_BY_STREAM = """
SELECT *, row_number() OVER (ORDER BY revenue DESC, stream_id) AS place
FROM (SELECT stream_id, coalesce(sum(price), 0)::DOUBLE AS revenue FROM invoice_lines GROUP BY stream_id)
WHERE stream_id IS NOT NULL
"""

STREAMS_PER_COUNTRY = """
SELECT *, row_number() OVER (ORDER BY streams DESC, country)::INT AS place
FROM (SELECT country, count(DISTINCT stream_id) AS streams FROM invoice_lines GROUP BY country)
WHERE country IS NOT NULL
"""


def _period_totals(alias: str, period_end_expr: str) -> str:
    return f"""
WITH {LINES},
days AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM lines)
SELECT {period_end_expr} AS {alias}, {_TOTALS} FROM days LEFT JOIN lines USING (date) GROUP BY 1
"""


MONTHLY_REVENUE = _period_totals("month_end", "last_day(date)")
WEEKLY_REVENUE = _period_totals("week_end", "date_trunc('week', date)::DATE + 6")
DAILY_REVENUE = _period_totals("date", "date")

MONTHLY_COUNTRY_MATRIX = f"""
WITH {LINES},
cells AS (
    SELECT last_day(date) AS month_end, country, coalesce(sum(price), 0)::DOUBLE AS revenue
    FROM lines WHERE date IS NOT NULL AND country IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT unnest((SELECT list(DISTINCT month_end) FROM cells)) AS month_end, country
    FROM (SELECT DISTINCT country FROM cells)
)
SELECT * FROM grid LEFT JOIN cells USING (month_end, country)
"""

# With an even number of degrees of freedom, the t-distribution's tail probability is a finite sum.
REVENUE_VIEWS_TTEST = f"""
WITH test AS (
    SELECT count(*)::INT AS months, avg(revenue) AS mean_revenue, avg(times_viewed) AS mean_views,
           (mean_revenue - mean_views) / sqrt(nullif(var_samp(revenue) + var_samp(times_viewed), 0) / months) AS t,
           2 * nullif(months, 0) - 2 AS degrees_of_freedom
    FROM ({MONTHLY_REVENUE})
),
terms AS (SELECT degrees_of_freedom / (degrees_of_freedom + t * t) AS x, unnest(range(months - 1)) AS k FROM test)
SELECT *, (
    SELECT round(1 - sum(sqrt(1 - x) * exp(lgamma(2 * k + 1) - 2 * lgamma(k + 1) + k * ln(x / 4))), 5) FROM terms
) AS p_value
FROM test
"""

VIEWS_REVENUE_RELATION = f"""
WITH {HISTORY_SERIES}
SELECT country, count(*)::INT AS days,
       CASE WHEN count(DISTINCT price) > 1 AND count(DISTINCT times_viewed) > 1
            THEN corr(price, times_viewed) END AS correlation,
       CASE WHEN count(DISTINCT times_viewed) > 1 THEN regr_slope(price, times_viewed) END AS slope
FROM series GROUP BY country
"""

ACTIVITY = """
count(source_file) AS purchases,
count(DISTINCT regexp_replace(invoice, '[^0-9]', '', 'g')) AS unique_invoices,
count(DISTINCT stream_id) AS unique_streams,
coalesce(sum(times_viewed), 0)::BIGINT AS total_views"""

DAILY_ACTIVITY_METRICS = f"""
WITH {LINES}
SELECT country, date, {ACTIVITY}, coalesce(sum(price), 0)::DOUBLE AS revenue
FROM (SELECT * FROM lines WHERE country <> 'all' UNION ALL SELECT * REPLACE ('all' AS country) FROM lines)
WHERE date IS NOT NULL GROUP BY country, date
"""

APPROX_TOP_STREAMS = """
SELECT country, stream_id, sum(times_viewed)::BIGINT AS views,
       (sum(sum(times_viewed)) OVER (PARTITION BY country))::BIGINT AS country_views
FROM invoice_lines WHERE country IS NOT NULL AND stream_id IS NOT NULL AND times_viewed > 0
GROUP BY country, stream_id QUALIFY 100 * views >= country_views
"""
