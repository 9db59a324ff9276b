"""Common table expressions (CTEs) shared by the DuckDB SQL queries."""

_VALID_DATE = (
    "CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day)) END"
)

LINES = f"lines AS (SELECT *, {_VALID_DATE} AS date FROM invoice_lines)"

BATCHES = f"batches AS (SELECT DISTINCT ON (batch_id, line_no) *, {_VALID_DATE} AS date FROM production_lines)"

SUMS = "coalesce(sum(price), 0)::DOUBLE AS price, coalesce(sum(times_viewed), 0)::BIGINT AS times_viewed"

# Builds `calendar` and `series` (one row per country and day) from `sales`. `age` is days before the last date.
_SERIES = """
kept AS (SELECT * FROM sales WHERE country IS NOT NULL AND date IS NOT NULL),
calendar AS (SELECT min(date) AS first_day, max(date) AS last_day, max(date) - min(date) + 1 AS days FROM kept),
labelled AS (SELECT * FROM kept WHERE country <> 'all' UNION ALL SELECT * REPLACE ('all' AS country) FROM kept),
series_days AS (
    SELECT country, unnest(range((SELECT days FROM calendar)))::INT AS age, (SELECT days FROM calendar) AS days
    FROM (SELECT DISTINCT country FROM labelled)
),
series AS (
    SELECT country, date, age, days, coalesce(sum(price), 0) AS price, coalesce(sum(times_viewed), 0) AS times_viewed
    FROM (SELECT *, (SELECT last_day FROM calendar) - age AS date FROM series_days)
    LEFT JOIN labelled USING (country, date)
    GROUP BY ALL
)"""

HISTORY_SERIES = f"{LINES}, sales AS (SELECT * FROM lines), {_SERIES}"

ALL_SALES_SERIES = f"""{LINES}, {BATCHES},
sales AS (SELECT * FROM lines UNION ALL BY NAME SELECT * FROM batches), {_SERIES}"""


def moving_average_ctes(horizon: int = 30) -> str:
    """Build the ``steps`` (daily ``value``, running ``total``) and ``totals`` CTEs from ``seeds(id, recent)``."""
    return f"""
steps AS (
    WITH RECURSIVE rolled AS (
        SELECT id, 0 AS step, recent::DOUBLE[] AS recent, 0::DOUBLE AS total FROM seeds
        UNION ALL
        SELECT id, step + 1, list_append(recent[2:], list_avg(recent)), total + list_avg(recent)
        FROM rolled WHERE step < {horizon}
    )
    SELECT id, step, recent[-1] AS value, total FROM rolled WHERE step > 0
),
totals AS (SELECT id, round(total, 9) AS total FROM steps WHERE step = {horizon})"""


# Builds moving-average `steps` and `totals` from `series` for every origin with at least five days of history.
WALK_FORWARD = f"""
seeds AS (
    SELECT {{country: country, origin: date}} AS id,
           list(price) OVER (PARTITION BY country ORDER BY date ROWS 4 PRECEDING) AS recent
    FROM series QUALIFY len(recent) = 5
), {moving_average_ctes()}"""

# Builds the same CTEs from `series`, using only the last date as the origin.
NEXT_30_DAYS = f"""
seeds AS (
    SELECT country AS id, list(price ORDER BY date) AS recent FROM series WHERE age < 5 AND days >= 5 GROUP BY ALL
), {moving_average_ctes()}"""
