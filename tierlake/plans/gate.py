"""Release gate that reconciles each layer against its upstream layer.

It applies the same rules as the jobs, so corrupt lines, null users and null tiers are not failures.
"""

from collections.abc import Callable
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, struct
from pyspark.sql.types import StructType

from tierlake.analytics.revenue import USERS, compute_mrr_by_tier
from tierlake.analytics.timeline import TIER_HISTORY, get_latest_events
from tierlake.errors import LakeError
from tierlake.functions.pricing import LIST_PRICES, Prices
from tierlake.operators.sets import diff_rows
from tierlake.plans.history import read_active
from tierlake.quality.layers import require
from tierlake.schema import BRONZE_SCHEMA, HISTORY_SCHEMA, REPORT_SCHEMA, TIER, USER_ID
from tierlake.sources.landing import parse_events, read_lines
from tierlake.sources.layers import Lake
from tierlake.sources.literals import create_literal_df
from tierlake.sources.table import Table, read_table


def release_gate(
    spark: SparkSession,
    lake: Lake,
    prices: Prices = LIST_PRICES,
    *,
    strict: bool = False,
) -> DataFrame:
    """Run four read-only checks across all layers, reporting each mismatch count in `faults`.

    - 'schema': columns that are missing or have the wrong type.
    - 'bronze': landing lines that are missing from bronze or occur there too often.
    - 'silver': users that a merge would insert or update, that have multiple active rows, or that
      are missing from bronze.
    - 'gold': tiers whose user count or MRR does not match silver.

    A check that cannot run has `passed` set to false and reports its `error_text`; the remaining
    checks still run. With `strict`, raises afterwards unless all checks passed.
    """
    checks: dict[str, Callable[[SparkSession, Lake], int]] = {
        "schema": _count_schema_mismatches,
        "bronze": _count_line_mismatches,
        "silver": _count_user_mismatches,
        "gold": partial(_count_tier_mismatches, prices=prices),
    }
    results = []
    for name, check in checks.items():
        try:
            mismatch_count = check(spark, lake)
        except (LakeError, PySparkException, Py4JJavaError) as error:
            results.append((name, None, False, f"{type(error).__name__}: {error}"))
        else:
            results.append((name, mismatch_count, mismatch_count == 0, None))
    schema = "check_name string, faults bigint, passed boolean, error_text string"
    report = create_literal_df(spark, results, schema)
    if strict:
        require(report, col("passed"), "the release gate")
    return report


def _count_schema_mismatches(spark: SparkSession, lake: Lake) -> int:
    def get_fields(schema: StructType | None) -> set[tuple]:
        return {(field.name, field.dataType) for field in schema or []}

    expected_schemas = {
        lake.bronze: BRONZE_SCHEMA,
        lake.silver: HISTORY_SCHEMA,
        lake.gold: REPORT_SCHEMA,
    }
    return sum(
        len(get_fields(expected) - get_fields(Table(spark, path).schema))
        for path, expected in expected_schemas.items()
    )


def _count_line_mismatches(spark: SparkSession, lake: Lake) -> int:
    landing_df = parse_events(read_lines(spark, lake.landing))
    differences = diff_rows(
        landing_df, read_table(spark, lake.bronze).select(*landing_df.columns)
    )
    return (
        differences.agg(F.sum(F.abs(expr("copies_after - copies_before")))).first()[0]
        or 0
    )


def _count_user_mismatches(spark: SparkSession, lake: Lake) -> int:
    expected_df = get_latest_events(read_table(spark, lake.bronze)).select(
        USER_ID, struct(TIER).alias("due")
    )
    actual_df = (
        read_active(Table(spark, lake.silver))
        .filter(isnotnull(USER_ID))
        .groupBy(USER_ID)
        .agg(
            count("*").alias("active_rows"),
            struct(F.max(TIER).alias(TIER)).alias("held"),
        )
    )
    is_one_to_one = isnotnull("due") & col("active_rows").eqNullSafe(1)
    tier_differs = TIER_HISTORY.differ(col("held"), col("due"))
    return (
        expected_df.join(actual_df, USER_ID, "full")
        .filter(~is_one_to_one | tier_differs)
        .count()
    )


def _count_tier_mismatches(spark: SparkSession, lake: Lake, prices: Prices) -> int:
    compare_cols = TIER, USERS, F.round("total_mrr", 2).alias("total_mrr")
    expected_df = compute_mrr_by_tier(read_active(Table(spark, lake.silver)), prices)
    differences = diff_rows(
        expected_df.select(*compare_cols),
        read_table(spark, lake.gold).select(*compare_cols),
    )
    return differences.select(TIER).distinct().count()
