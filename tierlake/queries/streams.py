"""Streaming queries that replay the recorded data.

Each job is stopped and restarted between batches, so it resumes using only its persisted
state.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import year

from tierlake.functions.dates import count_cutoffs_passed
from tierlake.queries.settings import DROP_CUTOFFS, STREAM_CUTOFFS
from tierlake.schema import HISTORY_COLUMNS, LANDED_AT
from tierlake.sources.dataset import Dataset
from tierlake.sources.scratch import new_scratch_path
from tierlake.sources.table import read_table
from tierlake.streaming import feed, subscribers
from tierlake.streaming.replay import replay_to_folder
from tierlake.streaming.runner import read_file_stream


def stream_latest_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's latest event on every batch."""
    path = new_scratch_path(spark, "latest")
    for events in _replay_event_batches(spark, data_dir):
        subscribers.upsert_latest_events(events, path)
    return read_table(spark, path)


def stream_scd2_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge new events into the SCD2 tier history, one batch per landing quarter."""
    path = new_scratch_path(spark, "silver")
    quarter = year(LANDED_AT) * 4 + F.quarter(LANDED_AT)
    for events in _replay_batches(Dataset(spark, data_dir).events, quarter):
        subscribers.maintain_history(events, path)
    return read_table(spark, path).select(*HISTORY_COLUMNS)


def stream_mrr_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the report of MRR by tier after each batch."""
    path = new_scratch_path(spark, "gold")
    for events in _replay_event_batches(spark, data_dir):
        subscribers.maintain_mrr_report(events, path)
    return read_table(spark, path)


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events repeated by retried lines and redelivered files."""
    path = new_scratch_path(spark, "distinct")
    for events in _replay_event_batches(spark, data_dir):
        feed.append_distinct_events(events, path)
    return read_table(spark, path)


def stream_daily_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per day and tier, excluding those with no date or over a week late."""
    base_path = new_scratch_path(spark, "daily")
    for events in _replay_event_batches(spark, data_dir):
        feed.count_daily_events(events, f"{base_path}/counts", f"{base_path}/set-aside")
    return read_table(spark, f"{base_path}/counts")


def stream_tier_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each arrival that changes a user's tier, seeding state from the stored history."""
    history = Dataset(spark, data_dir).history
    path = new_scratch_path(spark, "alerts")
    for events in _replay_event_batches(spark, data_dir):
        subscribers.alert_tier_changes(events, history, path)
    return read_table(spark, path)


def stream_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's billing activity, splitting on gaps of more than 45 days."""
    path = new_scratch_path(spark, "spells")
    for events in _replay_event_batches(spark, data_dir):
        subscribers.sessionize_activity(events, path, max_gap_days=45)
    return read_table(spark, path)


def stream_ingest_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landing lines that are corrupt or missing a user ID over a 7-day sliding window."""
    path = new_scratch_path(spark, "line-quality")
    for lines in _replay_batches(
        Dataset(spark, data_dir).lines, count_cutoffs_passed(LANDED_AT, DROP_CUTOFFS)
    ):
        feed.monitor_line_quality(lines, path)
    return read_table(spark, path)


def _replay_event_batches(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    return _replay_batches(
        Dataset(spark, data_dir).events, count_cutoffs_passed(LANDED_AT, STREAM_CUTOFFS)
    )


def _replay_batches(df: DataFrame, batch: Column) -> Iterator[DataFrame]:
    """Replay `df` through a file source, yielding the same stream after each batch is written."""
    spark = df.sparkSession
    source_dir = new_scratch_path(spark, "inbox")
    stream = read_file_stream(spark, source_dir, df.schema)
    for _ in replay_to_folder(df, batch, source_dir):
        yield stream
