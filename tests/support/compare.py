"""Helpers for comparing results with each other and with reference SQL."""

import json
import math
from pathlib import Path

import duckdb

from gaugeline.sources.schemas import SCHEMAS_BY_TABLE


def collect_dicts(df):
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=_sort_key
    )


def run_sql(folder, query):
    """Run a DuckDB query over the Parquet tables in a folder and return rows as dictionaries."""
    with duckdb.connect() as connection:
        for table in SCHEMAS_BY_TABLE:
            path = Path(folder, f"{table}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).to_view(table)
        return connection.sql(query).to_arrow_table().to_pylist()


def parse_json_column(rows, column):
    """Parse a JSON column in each row so that comparisons ignore number formatting."""
    return [{**row, column: json.loads(row[column])} for row in rows]


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    if actual and expected:
        assert list(actual[0]) == list(expected[0])
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_key), sorted(expected, key=_row_key)
    ):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(values):
    return [(value is not None, value) for value in values]


def _row_key(row):
    exact_values = [
        repr(value)
        for value in row.values()
        if not isinstance(value, float | list | dict)
    ]
    return exact_values, [value for value in row.values() if isinstance(value, float)]


def _is_close(got, wanted):
    if isinstance(got, dict) and isinstance(wanted, dict):
        return list(got) == list(wanted) and all(
            _is_close(got[key], wanted[key]) for key in got
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
