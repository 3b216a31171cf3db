"""Schema checks and cross-layer reconciliation. With `strict`, a failed check fails the job."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    stack,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from tierlake.analytics.revenue import USERS, compute_mrr_by_tier
from tierlake.analytics.timeline import get_latest_events
from tierlake.errors import CheckFailedError
from tierlake.functions.pricing import LIST_PRICES, Prices, round_money
from tierlake.functions.text import is_blank
from tierlake.operators.scd2 import active_versions
from tierlake.operators.sets import union_feeds
from tierlake.schema import END_DATE, EVENT_SCHEMA, HISTORY_SCHEMA, TIER, USER_ID

EXPECTED_SCHEMAS: Mapping[str, StructType] = {
    "bronze": EVENT_SCHEMA,
    "silver": HISTORY_SCHEMA,
}
OPTIONAL_COLUMNS = frozenset({END_DATE})

# Maps each check name to the two counts that should be equal.
_COUNT_CHECKS = {
    "bronze_vs_silver": ("bronze_users", "active_rows"),
    "one_active_row": ("active_rows", "active_users"),
    "silver_vs_gold": ("active_rows", "gold_users"),
    "bronze_in_silver": ("bronze_users", "shared_users"),
    "silver_in_bronze": ("active_users", "shared_users"),
}
_MAX_FAILURES_SHOWN = 20


def require(report: DataFrame, condition: Column, check: str) -> None:
    """Raise `CheckFailedError` with the first failing rows unless all rows satisfy `condition`."""
    failures = report.filter(~condition.eqNullSafe(True)).take(_MAX_FAILURES_SHOWN)
    if failures:
        raise CheckFailedError(f"{check} failed: {[row.asDict() for row in failures]}")


def check_schemas(
    layers: Mapping[str, DataFrame], *, strict: bool = False
) -> DataFrame:
    """Report the type, null and blank counts and status of each expected bronze and silver column.

    The status is the first match among 'missing', 'wrong_type', 'incomplete' (a required column
    has null or blank values) and 'ok'. Extra columns are allowed.
    """
    reports = [
        df.agg(
            count("*"),
            array(*(_check_column(df, f) for f in EXPECTED_SCHEMAS[layer])).alias(
                "columns"
            ),
        ).select(lit(layer).alias("layer"), inline("columns"))
        for layer, df in layers.items()
    ]
    report = reduce(DataFrame.union, reports)
    if strict:
        require(report, col("status") == "ok", "the schema check")
    return report


def reconcile_counts(
    bronze: DataFrame, silver: DataFrame, gold: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Reconcile user counts across the three layers, with one row per pair that should match."""
    active_df = active_versions(silver)
    user_ids = union_feeds(
        {"bronze": bronze.select(USER_ID), "silver": active_df.select(USER_ID)}
    )
    users = user_ids.groupBy(USER_ID).agg(
        bool_or(col("origin") == "bronze").alias("in_bronze"),
        count_if(col("origin") == "silver").alias("active_rows"),
    )
    in_bronze = isnotnull(USER_ID) & col("in_bronze")
    is_active = isnotnull(USER_ID) & (col("active_rows") > 0)
    counts = users.unionByName(gold.select(USERS), allowMissingColumns=True).agg(
        count_if(in_bronze).alias("bronze_users"),
        count_if(is_active).alias("active_users"),
        count_if(in_bronze & is_active).alias("shared_users"),
        zeroifnull(F.sum("active_rows")).alias("active_rows"),
        zeroifnull(F.sum(USERS)).alias("gold_users"),
    )
    stack_args = [
        arg
        for name, count_cols in _COUNT_CHECKS.items()
        for arg in (lit(name), *count_cols)
    ]
    checks = stack(lit(len(_COUNT_CHECKS)), *stack_args)
    report = counts.select(
        checks.alias("check_name", "left_count", "right_count")
    ).withColumn("passed", col("left_count") == col("right_count"))
    if strict:
        require(report, col("passed"), "the count reconciliation")
    return report


def reconcile_mrr(
    bronze: DataFrame,
    gold: DataFrame,
    prices: Prices = LIST_PRICES,
    *,
    strict: bool = False,
) -> DataFrame:
    """Reconcile a published report, by tier, against one recomputed from the raw events."""
    sources = {
        "reported": gold,
        "expected": compute_mrr_by_tier(get_latest_events(bronze), prices),
    }

    def sum_for_source(source: str, measure: str) -> Column:
        return zeroifnull(F.sum(when(col("origin") == source, col(measure))))

    report = (
        union_feeds(sources)
        .filter(col(USERS) > 0)
        .groupBy(TIER)
        .agg(
            *(
                sum_for_source(source, USERS).alias(f"{source}_users")
                for source in sources
            ),
            *(
                sum_for_source(source, "total_mrr").alias(f"{source}_mrr")
                for source in sources
            ),
        )
        .withColumn(
            "mrr_difference", round_money(col("reported_mrr") - col("expected_mrr"))
        )
        .withColumn("agrees", col("reported_users") == col("expected_users"))
    )
    if strict:
        require(
            report,
            col("agrees") & (col("mrr_difference") == 0),
            "the MRR reconciliation",
        )
    return report


def _check_column(df: DataFrame, expected_field: StructField) -> Column:
    name = expected_field.name
    actual_type = df.schema[name].dataType if name in df.columns else None
    if actual_type is None:
        null_count = blank_count = lit(None)
        status = lit("missing")
    else:
        null_count = count_if(isnull(name))
        blank_count = (
            count_if(is_blank(name, " ")) if actual_type == StringType() else lit(0)
        )
        is_incomplete = (null_count + blank_count > 0) & (name not in OPTIONAL_COLUMNS)
        status = when(is_incomplete, "incomplete").otherwise("ok")
        if actual_type != expected_field.dataType:
            status = lit("wrong_type")
    type_name = None if actual_type is None else actual_type.simpleString()
    return struct(
        lit(name).alias("column_name"),
        lit(type_name).cast("string").alias("actual_type"),
        null_count.cast("long").alias("null_rows"),
        blank_count.cast("long").alias("blank_rows"),
        status.alias("status"),
    )
