"""Run queries through the CLI and compare their output with the reference SQL."""

import duckdb
import pytest

from tests.support import assert_rows
from tierlake.llm import __main__ as command
from tierlake.llm import queries_sql


@pytest.mark.parametrize("name", ["benchmark_decontamination", "suffix_dedup"])
def test_cli_output_matches_reference_sql(spark, small_dir, path, monkeypatch, name):
    monkeypatch.setattr(command, "build_session", lambda cores: spark)
    command.main([name, small_dir, path])
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{small_dir}/{table}.parquet'"
            )
        expected = connection.sql(getattr(queries_sql, name.upper()))
        assert spark.read.parquet(path).columns == expected.columns
        assert_rows(spark.read.parquet(path), expected.fetchall())
