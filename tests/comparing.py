"""Helpers for comparing Spark results with DuckDB and inspecting job output files."""

import csv
import math
from pathlib import Path

import duckdb
import pandas as pd

from farebox.sources.tables import TABLE_NAMES, table_path


def connect_duckdb(data_dir: str):
    """Return a DuckDB connection with each table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for name in TABLE_NAMES:
        path = Path(table_path(data_dir, name))
        parquet_glob = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM '{parquet_glob}'")
    return connection


def as_tuples(df) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def as_pandas(df, *sort_cols: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_cols)).reset_index(drop=True)


def assert_matches_sql(df, sql: str, data_dir: str, ordered: bool = False) -> None:
    expected = connect_duckdb(data_dir).sql(sql)
    assert df.columns == list(expected.columns)
    assert_same_rows(as_tuples(df), expected.fetchall(), ordered)


def assert_same_rows(actual: list, expected: list, ordered: bool = False) -> None:
    """Assert that the rows are equal, allowing a small tolerance for floating-point values."""
    assert len(actual) == len(expected)
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    mismatches = [pair for pair in zip(actual, expected) if not _values_match(*pair)]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"


def read_single_csv(directory: Path) -> list[list[str]]:
    """Return the rows of the only CSV file in a directory, parsed with Python's csv module."""
    (path,) = directory.glob("*.csv")
    with path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    """Map each Parquet part file under a directory to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*.parquet")}


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
    ]


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, list | tuple):
        return len(ours) == len(theirs) and all(map(_values_match, ours, theirs))
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
