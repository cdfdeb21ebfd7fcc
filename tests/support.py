"""Helpers for building small tables and for comparing results with DuckDB."""

from __future__ import annotations

import itertools
import math
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from perkmill.schemas import INPUT_SCHEMAS
from perkmill.sources.table import Table


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2025-03-01 00:00 UTC."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(**offset)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[name]))


def make_input_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build an input DataFrame from partial rows, filling omitted columns with nulls."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def crash_after_commits(table: Table, commits: int) -> Table:
    """Allow ``commits`` writes, then crash the next after writing its files but before committing."""
    write_files = table.write_files
    write_counter = itertools.count()

    def write_and_maybe_crash(df: DataFrame, output_dir: str) -> None:
        if next(write_counter) < commits:
            return write_files(df, output_dir)
        write_files(df, output_dir)
        raise SimulatedCrash

    table.write_files = write_and_maybe_crash
    return table


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return connection


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars if exactly one column is specified."""
    rows = _sorted_rows((df.select(*columns) if columns else df).toArrow())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows, including duplicates, match DuckDB, ignoring row order."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert (
        actual_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    actual_rows = _sorted_rows(actual_df.toArrow())
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(map(_values_match, row, expected_row)), f"{row} != {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value) -> tuple:
    if isinstance(value, float):
        return True, round(value, 6)
    return value is not None, repr(value) if isinstance(value, list | dict) else value


def _values_match(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return value == wanted
