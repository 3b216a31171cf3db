"""End-to-end pipeline: landing files to bronze, silver and gold, followed by validation."""

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tierlake.functions.pricing import LIST_PRICES, Prices, round_money
from tierlake.operators.scd2 import ACTION, CHANGED, NEW, UNCHANGED
from tierlake.operators.sets import union_feeds
from tierlake.plans.gate import release_gate
from tierlake.plans.history import latest_table, refresh_history
from tierlake.plans.revenue import refresh_report
from tierlake.plans.validation import ValidationResult, validate_layers
from tierlake.schema import IS_ACTIVE
from tierlake.sources.layers import Lake
from tierlake.sources.table import Table, read_table
from tierlake.streaming.ingest import ingest


def run_lake(
    spark: SparkSession,
    lake: Lake,
    report_date: date | None = None,
    prices: Prices = LIST_PRICES,
    audit_path: str | None = None,
    *,
    evolve: bool = False,
    gate: bool = False,
) -> ValidationResult:
    """Run the ingest, history, revenue and validation stages in order, stopping on failure.

    Every stage resumes from persisted state, so rerun this to recover from a failure at any point.
    It is idempotent: without new files, no rows change.

    With `evolve`, extra input fields propagate to bronze and silver (schema evolution). With
    `gate`, the run ends with `release_gate` in strict mode, which rereads all layers.
    """
    ingest(spark, lake.landing, lake.bronze, evolve=evolve)
    refresh_lake(spark, lake, report_date, prices, audit_path)
    validation = validate_layers(
        spark, lake.bronze, lake.silver, lake.gold, strict=True
    )
    if gate:
        release_gate(spark, lake, prices, strict=True)
    return validation


def refresh_lake(
    spark: SparkSession,
    lake: Lake,
    report_date: date | None = None,
    prices: Prices = LIST_PRICES,
    audit_path: str | None = None,
) -> None:
    """Refresh silver and gold, appending a run summary to the table at `audit_path` if given."""
    refresh_history(spark, lake.bronze, lake.silver)
    refresh_report(spark, lake.silver, lake.gold, report_date, prices)
    if audit_path is not None:
        _append_audit_row(spark, lake, Table(spark, audit_path))


def _append_audit_row(spark: SparkSession, lake: Lake, audit: Table) -> None:
    """Append metrics for all layers, computed in one job that reads at most one column of each.

    A merge is reported by the first audit after it, even if the run was interrupted in between.
    """
    silver = Table(spark, lake.silver)
    latest = latest_table(silver)
    action = (
        lit(UNCHANGED) if audit.notes.get("merge") == latest.lineage else col(ACTION)
    )
    audit.notes.update(runs=audit.notes.get("runs", 0) + 1, merge=latest.lineage)
    tables = {
        "bronze": read_table(spark, lake.bronze).select(),
        "users": latest.read().select(action.alias(ACTION)),
        "silver": silver.read().select(IS_ACTIVE),
        "gold": read_table(spark, lake.gold).select("total_mrr"),
    }
    audit.append(
        union_feeds(tables, "table").agg(
            lit(audit.notes["runs"]).alias("run_no"),
            count_if(col("table") == "bronze").alias("bronze_rows"),
            count_if(col(ACTION) == NEW).alias("new_users"),
            count_if(col(ACTION) == CHANGED).alias("changed_users"),
            count_if(col(ACTION) == UNCHANGED).alias("unchanged_users"),
            count_if(col("table") == "silver").alias("silver_rows"),
            count_if(IS_ACTIVE).alias("active_rows"),
            count_if(~col(IS_ACTIVE)).alias("expired_rows"),
            round_money(F.sum("total_mrr")).alias("total_mrr"),
        )
    )
