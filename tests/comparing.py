"""Helpers for comparing DataFrames with expected rows and DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return _sort_rows(
        tuple(row.values())
        for row in collect_dicts(df.selectExpr(*columns) if columns else df)
    )


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query and return the number of rows that its Parquet scans decoded."""
    conf = df.sparkSession.conf
    conf.set("spark.sql.adaptive.enabled", False)
    try:
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        plan.execute().count()
    finally:
        conf.unset("spark.sql.adaptive.enabled")
    leaves = plan.collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {file.stem} AS SELECT * FROM read_parquet('{file}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly these rows, ignoring order and comparing floats with a tolerance."""
    actual_rows = collect_tuples(df)
    expected_rows = _sort_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"got {got}\nwant {want}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> int:
    """Assert that the DataFrame matches the DuckDB query result, and return the row count."""
    expected = run_sql(data_dir, query)
    assert df.columns == expected.column_names
    assert_rows_equal(df, (tuple(row.values()) for row in expected.to_pylist()))
    return expected.num_rows


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        if isinstance(value, float):
            value = round(value, 6)
        return (
            value is not None,
            repr(value) if isinstance(value, (list, dict)) else value,
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _values_match(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, (int, float)):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    return got == want
