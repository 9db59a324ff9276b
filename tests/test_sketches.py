"""Check that approximate results stay within their stated error bounds of the exact results."""

import pytest
from pyspark.sql import functions as F

from tallycast.operators import sketches
from tallycast.operators.statistics import QUANTILES_PER_MILLE
from tallycast.plans import reports, reports_sql
from tallycast.plans.inputs import read_history_lines
from tallycast.plans.inputs_sql import LINES
from tests.comparing import assert_matches_sql, run_sql


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def fetch_exact_rows(sql, data_dir):
    return list(zip(*run_sql(sql, data_dir).to_pydict().values()))


def assert_within_tolerance(estimate, exact):
    assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_daily_distinct_counts(spark, data_dir):
    exact = sorted(fetch_exact_rows(reports_sql.DAILY_ACTIVITY_METRICS, data_dir))
    estimated = sorted(reports.approx_daily_activity(spark, data_dir).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for row, (_, _, _, invoice_count, stream_count, _, _) in zip(estimated, exact):
        assert_within_tolerance(row.unique_invoices, invoice_count)
        assert_within_tolerance(row.unique_streams, stream_count)


def test_stream_reach_at_every_grain(spark, data_dir):
    sql = f"""
        WITH {LINES}, kept AS (
            SELECT *, strftime(date, '%Y-%m') AS label FROM lines
            WHERE country IS NOT NULL AND stream_id IS NOT NULL AND date IS NOT NULL
        )
        SELECT ['country_month', 'country', 'month', 'total'][grouping(country, label) + 1],
               coalesce(country, 'all'), coalesce(label, 'all'), count(*), count(DISTINCT stream_id)
        FROM kept GROUP BY CUBE (country, label) HAVING count(*) > 0"""
    exact = sorted(fetch_exact_rows(sql, data_dir))
    estimated = sorted(reports.approx_stream_reach(spark, data_dir).collect())
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    for row, (*_, stream_count) in zip(estimated, exact):
        assert_within_tolerance(row.streams, stream_count)


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    lines_df = spark.range(500_000).selectExpr(
        "'a' AS country", "string(id) AS stream_id", "DATE '2024-01-01' AS date"
    )
    monthly_sketches_df = sketches.build_monthly_stream_sketches(lines_df)
    assert len(monthly_sketches_df.first().sketch) < 17_000
    assert_within_tolerance(
        sketches.estimate_stream_reach(monthly_sketches_df).first().streams, 500_000
    )


def test_price_quantiles(spark, data_dir):
    sql = """
        WITH kept AS (SELECT * FROM invoice_lines WHERE country IS NOT NULL AND price IS NOT NULL)
        SELECT country, list(price::DOUBLE ORDER BY price)
        FROM (SELECT country, price FROM kept WHERE country <> 'all' UNION ALL SELECT 'all', price FROM kept)
        GROUP BY country"""
    prices = dict(fetch_exact_rows(sql, data_dir))
    rows = reports.approx_price_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (name, quantile) for name in sorted(prices) for quantile in QUANTILES_PER_MILLE
    ]
    for country, per_mille, line_count, price in rows:
        rank = prices[country].index(price)
        tolerance = 1 + 0.0005 * line_count
        assert line_count == len(prices[country])
        assert (
            rank - tolerance
            <= line_count * per_mille / 1000
            <= rank + prices[country].count(price) + tolerance
        )


@pytest.mark.parametrize("buckets", [3, 1024])
def test_heavy_hitters_are_exact_despite_bucket_collisions(spark, data_dir, buckets):
    heavy_hitters_df = sketches.find_heavy_hitter_streams(
        read_history_lines(spark, data_dir), buckets=buckets
    )
    assert_matches_sql(heavy_hitters_df, reports_sql.APPROX_TOP_STREAMS, data_dir)


def test_finds_heavy_hitter_at_threshold_when_rare_in_most_partitions(spark):
    is_heavy_hitter = (F.col("id") % 5000 < 4) | F.col("id").between(100, 559)
    lines_df = spark.range(0, 50_000, numPartitions=10).select(
        F.lit("a").alias("country"),
        F.when(is_heavy_hitter, "spiky")
        .otherwise(F.col("id").cast("string"))
        .alias("stream_id"),
        F.lit(1).alias("times_viewed"),
    )
    assert sketches.find_heavy_hitter_streams(lines_df).collect() == [
        ("a", "spiky", 500, 50_000)
    ]
