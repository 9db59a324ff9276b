"""DuckDB SQL equivalents of the queries in ``preparation``."""

from tallycast.plans.inputs_sql import (
    ALL_SALES_SERIES,
    BATCHES,
    HISTORY_SERIES,
    LINES,
    SUMS,
)

PROFILE_INPUT_ERRORS = f"""
WITH {LINES}
SELECT source_file, count(*) AS line_count,
       count(*) - count(country) AS no_country,
       count(*) - count(price) AS no_price,
       count(*) - count(stream_id) AS no_stream,
       count(*) - count(times_viewed) AS no_views,
       count(*) - count(date) AS bad_date,
       count(*) FILTER (price < 0) AS negative_price,
       count(*) FILTER (price > 2000) AS high_price,
       count(*) FILTER (NOT regexp_full_match(invoice, '[0-9]*')) AS lettered_invoice,
       count(*) FILTER (strftime(date, '%Y-%m') < regexp_extract(source_file, '[0-9]{{4}}-[0-9]{{2}}')) AS late_lines,
       count(*) - count(DISTINCT lines) AS repeated_lines
FROM lines GROUP BY source_file
"""

FILTER_PRICE_OUTLIERS = f"""
WITH {LINES}
SELECT date, country, price::DOUBLE AS price, times_viewed FROM lines WHERE price IS NULL OR price BETWEEN 0 AND 2000
"""

MATCH_INVOICES_BY_NUMBER = f"""
WITH {LINES}
SELECT regexp_replace(invoice, '[^0-9]', '', 'g') AS invoice_number, count(DISTINCT invoice) AS spellings,
       count(*) AS line_count, coalesce(sum(price), 0)::DOUBLE AS net_revenue,
       coalesce(sum(price) FILTER (price < 0), 0)::DOUBLE AS credited, min(date) AS first_date, max(date) AS last_date
FROM lines WHERE invoice_number <> '' GROUP BY invoice_number
"""

_DAILY_TOTALS = f"SELECT date, country, {SUMS} FROM {{}} WHERE date IS NOT NULL AND country IS NOT NULL GROUP BY ALL"

BUILD_DAILY_STORE = f"WITH {LINES} {_DAILY_TOTALS.format('lines')}"

APPEND_PRODUCTION_TOTALS = f"""
WITH {LINES}, {BATCHES}
{_DAILY_TOTALS.format("lines")} UNION {_DAILY_TOTALS.format("batches")}
"""

UPSERT_DAILY_STORE = f"""
WITH {ALL_SALES_SERIES}
SELECT date, country, {SUMS},
       CASE count(batch_id) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS change
FROM kept GROUP BY date, country
"""

CHRONOLOGICAL_PREVIEW = f"""
WITH {LINES}
SELECT date, country, price::DOUBLE AS price, times_viewed
FROM lines WHERE date IS NOT NULL ORDER BY ALL NULLS FIRST LIMIT 5
"""

SERIES_DOMAIN = f"""
WITH {HISTORY_SERIES}
SELECT country, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date)::INT AS active_days,
       (SELECT days FROM calendar)::INT AS calendar_days
FROM labelled GROUP BY country
"""

DENSE_DAILY_SERIES = f"""
WITH {HISTORY_SERIES}
SELECT country, date, price::DOUBLE AS price, times_viewed::BIGINT AS times_viewed FROM series
"""

LAG_MATRIX = f"""
WITH {HISTORY_SERIES}
SELECT country, date, list(price::DOUBLE) OVER earlier AS lags,
       flatten(list([price::DOUBLE, times_viewed::DOUBLE]) OVER earlier) AS lags_with_views, price::DOUBLE AS label
FROM series
WINDOW earlier AS (PARTITION BY country ORDER BY date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY len(lags) = 5
"""
