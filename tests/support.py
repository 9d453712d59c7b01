"""Helpers for building small tables and for comparing results with DuckDB."""

import math
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from landfall.sources.tables import TABLE_SCHEMAS


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def table(spark, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of the named operational table."""
    return spark.createDataFrame(list(rows), TABLE_SCHEMAS[name])


def number_lines(parent_id: object, lines: Iterable[str]) -> list[tuple]:
    """Return ``(parent_id, line_number, line)`` rows, numbered from 1."""
    return [
        (parent_id, line_number, line)
        for line_number, line in enumerate(lines, start=1)
    ]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps normalized to UTC."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(
        *(column.to_pylist(maps_as_pydicts="strict") for column in arrow_table.columns)
    )
    return sort_rows(rows)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return ``rows`` sorted with nulls first."""
    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=_sort_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan if ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark, action: Callable[[], object]) -> int:
    """Run ``action`` and return the shuffle bytes it writes. Requires a local session."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def run_sql(statement: str, data_dir: Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return column names and sorted rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.sql(statement)
        return list(result.columns), sort_rows(result.fetchall())


def assert_matches_sql(
    df: DataFrame, statement: str, data_dir: Path, ignored_columns: Sequence[str] = ()
) -> None:
    """Assert that ``df`` matches the SQL result's columns and rows, except ``ignored_columns``."""
    columns, expected = run_sql(statement, data_dir)
    assert [name for name in df.columns if name not in ignored_columns] == columns
    actual = collect_sorted(df, *columns)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(row: tuple) -> list:
    """Build a sort key that compares floats last, so rounding errors do not decide the order."""
    exact_values = [
        None if isinstance(value, (float, dict)) else value for value in row
    ]
    float_values = [value if isinstance(value, float) else None for value in row]
    return [
        (0,) if value is None else (1, value) for value in exact_values + float_values
    ]


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
