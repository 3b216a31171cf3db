"""Upserts into stored tables and row-level diffs between table versions."""

from pyspark.sql import DataFrame, SparkSession

from tierlake.operators.merge import MergeRule, merge
from tierlake.operators.sets import diff_rows
from tierlake.sources.scratch import materialize
from tierlake.sources.table import Table


def merge_into(
    spark: SparkSession, path: str, source: DataFrame, rule: MergeRule
) -> None:
    """Merge `source` into the table at `path`. A conflict or failure leaves the table unchanged."""
    table = Table(spark, path)
    target = table.read()
    # Materialize the source so the conflict check, update and insert all see the same rows.
    table.replace(merge(target, materialize(source, "merge-source"), rule))


def table_changes(
    spark: SparkSession, path: str, since_version: int | None = None
) -> DataFrame:
    """Return the rows changed since `since_version`, which defaults to the previous version."""
    table = Table(spark, path)
    if since_version is None:
        since_version = max(table.version - 1, 0)
    baseline = Table(spark, path, since_version)
    return diff_rows(
        baseline.read() if baseline.exists else table.read([]), table.read()
    )
