"""Assertion helpers that ignore row order and tolerate floating-point error."""

import math

import duckdb

from tallycast.sources.tables import SCHEMAS


def run_sql(sql, data_dir):
    """Run a DuckDB query against the input tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _is_close(actual, expected):
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def _sort_key(row, float_indices):
    exact_values = [
        repr(value) for index, value in enumerate(row) if index not in float_indices
    ]
    return exact_values, [
        (row[index] is None, row[index] or 0) for index in float_indices
    ]


def assert_same_rows(actual, expected):
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    assert len(actual) == len(expected)
    float_indices = sorted(
        {
            index
            for row in actual
            for index, value in enumerate(row)
            if isinstance(value, float | list)
        }
    )
    for actual_row, expected_row in zip(
        *(
            sorted(rows, key=lambda row: _sort_key(row, float_indices))
            for rows in (actual, expected)
        )
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, sql, data_dir):
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )
