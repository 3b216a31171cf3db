"""Queries that run, validate and audit the end-to-end pipeline."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tierlake.analytics.timeline import get_latest_events
from tierlake.functions.dates import count_cutoffs_passed
from tierlake.operators.sets import union_feeds
from tierlake.plans.erasure import erase_users
from tierlake.plans.history import refresh_history, stage_refresh
from tierlake.plans.lake import refresh_lake, run_lake
from tierlake.plans.revenue import published_path, refresh_report, stage_report
from tierlake.plans.validation import validate_layers
from tierlake.queries.ingestion import land_in_drops
from tierlake.queries.settings import EVENT_PERIOD, HISTORY_PERIOD
from tierlake.schema import IS_ACTIVE, DATE, END_DATE, EVENT_COLUMNS, LANDED_AT, TIER
from tierlake.sources.dataset import Dataset
from tierlake.sources.layers import Lake
from tierlake.sources.scratch import materialize, new_scratch_path
from tierlake.sources.table import Table, read_table
from tierlake.streaming.ingest import ingest
from tierlake.streaming.replay import replay_to_table


def lake_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline after each landing batch, rerun it once, and return the gold table."""
    lake = Lake.under(new_scratch_path(spark, "lake"))
    report_date = date(2025, 4, 1)
    for _ in land_in_drops(spark, data_dir, lake.landing):
        run_lake(spark, lake, report_date)
    run_lake(spark, lake, report_date)
    return read_table(spark, lake.gold)


def lake_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table after simulating interrupted runs and restarting them.

    The second run stops after ingestion. The third stages new silver files without committing
    them. Neither interruption affects the final history.
    """
    lake = Lake.under(new_scratch_path(spark, "restart"))
    for batch_index in land_in_drops(spark, data_dir, lake.landing):
        if batch_index >= 1:
            ingest(spark, lake.landing, lake.bronze)
        if batch_index >= 2:
            stage_refresh(spark, lake.bronze, lake.silver)
        run_lake(spark, lake)
    return read_table(spark, lake.silver)


def lake_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log for three history catch-up runs and a fourth run with no new data."""
    data = Dataset(spark, data_dir)
    root = new_scratch_path(spark, "audit")
    lake = Lake.under(root)
    audit_path = f"{root}/audit"
    Table(spark, lake.silver).adopt(data.history_path)
    batch_index = count_cutoffs_passed(LANDED_AT, [date(2024, 1, 1), date(2024, 7, 1)])
    for _ in replay_to_table(data.events, batch_index, lake.bronze, batch_count=4):
        refresh_lake(spark, lake, EVENT_PERIOD.end, audit_path=audit_path)
    return read_table(spark, audit_path)


def layer_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report layer status and row counts before (pass 1) and after (pass 2) gold is created."""
    data = Dataset(spark, data_dir)
    gold_path = new_scratch_path(spark, "gold")

    def validate(pass_no: int) -> DataFrame:
        validation = validate_layers(
            spark, data.events_path, data.history_path, gold_path
        )
        return validation.report.select(lit(pass_no).alias("pass_no"), "*")

    report_before_gold = validate(1)
    refresh_report(spark, data.history_path, gold_path, HISTORY_PERIOD.end)
    return report_before_gold.union(validate(2))


def gold_bi_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read published gold as plain Parquet after a run, an interrupted run and its restart."""
    data = Dataset(spark, data_dir)
    lake = Lake.under(new_scratch_path(spark, "publish"))

    def snapshot_published_report(read_no: int) -> DataFrame:
        report = spark.read.parquet(published_path(lake.gold))
        return materialize(
            report.select(lit(read_no).alias("read_no"), "*"), "plain-read"
        )

    Table(spark, lake.silver).adopt(data.history_path)
    refresh_report(spark, lake.silver, lake.gold, HISTORY_PERIOD.end)
    initial_snapshot = snapshot_published_report(1)
    refresh_history(spark, data.events_path, lake.silver)
    stage_report(spark, lake.silver, lake.gold, EVENT_PERIOD.end)
    snapshot_after_interruption = snapshot_published_report(2)
    refresh_report(spark, lake.silver, lake.gold, EVENT_PERIOD.end)
    return initial_snapshot.union(snapshot_after_interruption).union(
        snapshot_published_report(3)
    )


def lake_user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze and silver after erasing users whose latest event is a pre-2024 cancellation."""
    data = Dataset(spark, data_dir)
    lake = Lake.under(new_scratch_path(spark, "erasure"))
    Table(spark, lake.bronze).replace(data.events)
    Table(spark, lake.silver).replace(data.history)
    refresh_report(spark, lake.silver, lake.gold, HISTORY_PERIOD.end)
    cancelled_before_cutoff = (col(TIER) == "Cancelled") & (
        col(DATE) < date(2024, 1, 1)
    )
    erase_users(
        spark,
        lake,
        get_latest_events(data.events).filter(cancelled_before_cutoff),
        HISTORY_PERIOD.end,
    )
    layers = {
        "bronze": read_table(spark, lake.bronze),
        "silver": read_table(spark, lake.silver),
    }
    return union_feeds(layers, "layer").select(
        "layer", *EVENT_COLUMNS, LANDED_AT, IS_ACTIVE, END_DATE
    )
