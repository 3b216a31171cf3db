"""Queries that deduplicate events and build, merge and repair the SCD2 tier history."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    map_keys,
    row_number,
    sort_array,
    to_date,
)

from tierlake.analytics.billing import BILLING_HISTORY
from tierlake.analytics.timeline import (
    TIER_HISTORY,
    get_event_order_columns,
    get_latest_events,
    user_window,
    build_tier_history,
)
from tierlake.functions.dates import build_cutoff_filters, count_cutoffs_passed
from tierlake.operators.intervals import join_versions_as_of
from tierlake.operators.latest import latest_per_key, number_newest_first
from tierlake.operators.merge import MergeRule, conflicting_keys
from tierlake.operators.scd2 import (
    ACTION,
    CHANGED,
    active_versions,
    classify_changes,
    expired_versions,
    with_action,
)
from tierlake.plans.history import (
    backfill_history,
    refresh_history,
    repair_history,
    splice_late_events,
)
from tierlake.plans.upsert import merge_into, table_changes
from tierlake.queries.settings import DROP_CUTOFFS
from tierlake.schema import (
    DATE,
    EVENT_COLUMNS,
    FILE_NAME,
    HISTORY_COLUMNS,
    LANDED_AT,
    LINE_NO,
    SENT_FIELDS,
    TIER,
    USER_ID,
)
from tierlake.sources.dataset import Dataset
from tierlake.sources.landing import (
    parse_billing_events,
    extract_billing_columns,
    drop_corrupt_records,
    get_raw_field,
)
from tierlake.sources.layers import Lake
from tierlake.sources.scratch import new_scratch_path
from tierlake.sources.table import Table, read_table
from tierlake.streaming.ingest import append_events, events_for
from tierlake.streaming.replay import replay_to_table

TAKE_NEWER_TIER = MergeRule(
    on="target.user_id = source.user_id",
    update_if="source.subscription_tier IS NOT NULL"
    " AND source.transaction_date > target.transaction_date",
    update={TIER: "source.subscription_tier", DATE: "source.transaction_date"},
    action_column="merge_action",
)


def latest_event_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest event and event count. Null user IDs form one group."""
    events = Dataset(spark, data_dir).events
    return latest_per_key(
        events, [USER_ID], get_event_order_columns(events), event_count=count("*")
    )


def event_recency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events with `rn`, a per-user row number ordered from newest to oldest."""
    events = Dataset(spark, data_dir).events
    return number_newest_first(
        events, [USER_ID], get_event_order_columns(events), [DATE, to_date(LANDED_AT)]
    )


def silver_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table after the initial load, with one active version per user."""
    silver_path = new_scratch_path(spark, "silver")
    refresh_history(spark, Dataset(spark, data_dir).events_path, silver_path)
    return read_table(spark, silver_path)


def silver_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each user's latest event into the existing history and return the result."""
    data = Dataset(spark, data_dir)
    silver_path = _create_silver_from_history(data)
    refresh_history(spark, data.events_path, silver_path)
    return read_table(spark, silver_path)


def silver_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history rows whose occurrence count differs before and after the SCD2 merge."""
    data = Dataset(spark, data_dir)
    silver_path = _create_silver_from_history(data)
    refresh_history(spark, data.events_path, silver_path)
    return table_changes(spark, silver_path)


def silver_scd2_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after four runs, appending six months of events to bronze before each."""
    events = Dataset(spark, data_dir).events
    lake = Lake.under(new_scratch_path(spark, "runs"))
    batch_index = count_cutoffs_passed(
        LANDED_AT, [date(2023, 7, 1), date(2024, 1, 1), date(2024, 7, 1)]
    )
    for _ in replay_to_table(events, batch_index, lake.bronze, batch_count=4):
        refresh_history(spark, lake.bronze, lake.silver)
    return read_table(spark, lake.silver)


def scd2_multi_column_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each batch into a tier and billing cycle history, with channel stored but untracked."""
    lines = Dataset(spark, data_dir).lines
    lake = Lake.under(new_scratch_path(spark, "billing"))
    events = parse_billing_events(lines).drop("billing_amount")
    batch_index = count_cutoffs_passed(LANDED_AT, DROP_CUTOFFS)
    for _ in replay_to_table(
        events, batch_index, lake.bronze, batch_count=len(DROP_CUTOFFS) + 1
    ):
        refresh_history(spark, lake.bronze, lake.silver, BILLING_HISTORY)
    return read_table(spark, lake.silver)


def silver_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain all extra fields from each version's source record as the bronze schema evolves."""
    lines = Dataset(spark, data_dir).lines
    lake = Lake.under(new_scratch_path(spark, "extras"))
    history_spec = replace(TIER_HISTORY, tie_breakers=(TIER, FILE_NAME, LINE_NO))
    for batch_filter in build_cutoff_filters(LANDED_AT, DROP_CUTOFFS):
        bronze = Table(spark, lake.bronze)
        # Repartition because a batch may span only a few files, which limits parsing parallelism.
        batch_lines = lines.filter(batch_filter).repartition(FILE_NAME, LINE_NO)
        append_events(
            bronze, drop_corrupt_records(events_for(bronze, batch_lines, evolve=True))
        )
        refresh_history(spark, lake.bronze, lake.silver, history_spec)
    billing_columns = extract_billing_columns(
        get_raw_field("channel"), get_raw_field("billing")
    )
    return read_table(spark, lake.silver).select(
        *HISTORY_COLUMNS,
        *(billing_columns[name].alias(name) for name in ("channel", "billing_amount")),
        array_join(sort_array(map_keys(SENT_FIELDS)), ",").alias("extra_fields"),
    )


def scd2_change_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each user's latest event as new, changed or unchanged for an SCD2 merge."""
    data = Dataset(spark, data_dir)
    return classify_changes(
        data.history, get_latest_events(data.events).drop(LANDED_AT), TIER_HISTORY
    )


def pending_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest events that will expire an active version in the next merge."""
    data = Dataset(spark, data_dir)
    classified = with_action(data.history, get_latest_events(data.events), TIER_HISTORY)
    return classified.filter(col(ACTION) == CHANGED).select(*EVENT_COLUMNS)


def current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows flagged as active."""
    return active_versions(Dataset(spark, data_dir).history)


def closed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows flagged as expired."""
    return expired_versions(Dataset(spark, data_dir).history)


def current_tier_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest events into an SCD1 tier table, updating only from newer events."""
    data = Dataset(spark, data_dir)
    path = new_scratch_path(spark, "current-tiers")
    Table(spark, path).replace(active_versions(data.history).select(*EVENT_COLUMNS))
    merge_into(
        spark, path, get_latest_events(data.events).drop(LANDED_AT), TAKE_NEWER_TIER
    )
    return read_table(spark, path)


def merge_conflict_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user IDs that would fail a merge of raw events into the active versions."""
    data = Dataset(spark, data_dir)
    return conflicting_keys(
        active_versions(data.history), data.events, [USER_ID], [TIER, DATE]
    )


def full_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's tier history from all events, numbering versions from 1."""
    version_no = row_number().over(user_window(DATE)).cast("long")
    return build_tier_history(Dataset(spark, data_dir).events).withColumn(
        "version_no", version_no
    )


def scd2_backfill_from_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver in a single job, reproducing the result of the recorded nightly runs."""
    data = Dataset(spark, data_dir)
    silver_path = new_scratch_path(spark, "silver")
    backfill_history(spark, data.events_path, data.runs, silver_path)
    return read_table(spark, silver_path)


def scd2_late_event_splice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the history using all events, inserting late-arriving events in date order."""
    data = Dataset(spark, data_dir)
    silver_path = _create_silver_from_history(data)
    splice_late_events(spark, data.events_path, silver_path)
    return read_table(spark, silver_path)


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with duplicates, gaps, overlaps and extra active rows resolved."""
    silver_path = _create_silver_from_history(Dataset(spark, data_dir))
    repair_history(spark, silver_path, new_scratch_path(spark, "quarantine"))
    return read_table(spark, silver_path)


def point_in_time_tier_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with the user's tier from the history as of the event date."""
    data = Dataset(spark, data_dir)
    version = col("version")
    return join_versions_as_of(data.events, data.history, TIER_HISTORY, DATE).select(
        *data.events.columns,
        version[TIER].alias("silver_tier"),
        version[DATE].alias("version_start"),
    )


def _create_silver_from_history(data: Dataset) -> str:
    """Create a silver table seeded with the dataset's history and return its path."""
    path = new_scratch_path(data.spark, "silver")
    Table(data.spark, path).adopt(data.history_path)
    return path
