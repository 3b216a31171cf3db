"""Test helpers for comparing results and building small tables."""

import json
import math
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, expr, lit

from tierlake import Table
from tierlake.sources.literals import create_literal_df

TABLES = (
    "subscription_events",
    "landing_lines",
    "user_profiles",
    "tier_prices",
    "job_runs",
)

EVENT_DDL = "user_id string, subscription_tier string, transaction_date date"
LANDED_EVENT_DDL = f"{EVENT_DDL}, landed_at timestamp_ntz"
HISTORY_DDL = f"{EVENT_DDL}, is_active boolean, end_date date"

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame. Dates and timestamps may be given as ISO strings."""
    parsers = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}
    dtypes = [column.split()[-1] for column in schema.split(",")]

    def parse_value(value, dtype):
        return (
            parsers[dtype](value)
            if dtype in parsers and isinstance(value, str)
            else value
        )

    return create_literal_df(
        spark, [tuple(map(parse_value, row, dtypes)) for row in rows], schema
    )


def append_rows(
    spark: SparkSession, path: str, schema: str, rows: Iterable[Sequence]
) -> Table:
    """Append a few rows to the table at `path`."""
    table = Table(spark, path)
    table.append(create_df(spark, schema, rows).coalesce(2))
    return table


def write_landing_file(
    directory: str, filename: str, *records: tuple | dict | str, ending: str = "\n"
) -> None:
    """Write a JSON Lines landing file. Tuples are (user, tier, date); strings are written as is."""

    def serialize_record(record: tuple | dict | str) -> str:
        if isinstance(record, tuple):
            record = dict(
                zip(("user_id", "subscription_tier", "transaction_date"), record)
            )
        return record if isinstance(record, str) else json.dumps(record)

    Path(directory).mkdir(parents=True, exist_ok=True)
    Path(directory, filename).write_text(
        "\n".join(map(serialize_record, records)) + ending, encoding="utf-8"
    )


def inject_failure(df: DataFrame, condition: str) -> DataFrame:
    """Add an assertion that fails the job when it evaluates a row matching `condition`."""
    return df.filter(assert_true(~expr(condition), lit("made to fail")).isNull())


def corrupt_files(directory: str) -> None:
    """Overwrite the Parquet files under `directory` with invalid bytes so that reads fail."""
    for file in Path(directory).rglob("part-*.parquet"):
        file.write_bytes(b"made-up bytes in place of Parquet")


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without the initial plan that adaptive query execution appends."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_row_counts(df: DataFrame) -> Counter:
    """Count the occurrences of each row, with dates and timestamps converted to ISO strings."""
    return Counter(
        tuple(str(value) if isinstance(value, date) else value for value in row)
        for row in df.collect()
    )


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    assert collect_row_counts(df) == Counter(expected)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def run_sql(data_dir: str, statement: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(statement).fetchall()


def fail_once(monkeypatch, path: str) -> None:
    """Simulate a crash by failing the next commit to the table at `path`."""
    original_commit = Table.commit

    def fail_commit(table: Table, *args, **kwargs) -> None:
        if table.root.uri != path:
            return original_commit(table, *args, **kwargs)
        monkeypatch.setattr(Table, "commit", original_commit)
        raise InterruptedError("made to stop")

    monkeypatch.setattr(Table, "commit", fail_commit)


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the schema and rows match the DuckDB result, with a tolerance for doubles."""
    with connect_duckdb(data_dir) as connection:
        cursor = connection.execute(statement)
        columns = [(name, str(dtype)) for name, dtype, *_ in cursor.description]
        expected = sorted(cursor.fetchall(), key=_sort_key)
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype in columns
    ]
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
