"""Data quality checks for the stored layers and the source feed."""

from pyspark.sql import DataFrame, SparkSession

from tierlake.analytics import arrivals
from tierlake.analytics.revenue import compute_mrr_by_tier
from tierlake.functions.pricing import LIST_PRICES
from tierlake.operators.scd2 import active_versions
from tierlake.quality import feed
from tierlake.quality.history import history_violations
from tierlake.quality.layers import check_schemas, reconcile_counts, reconcile_mrr
from tierlake.queries.revenue import gold_mrr_report
from tierlake.queries.settings import DROP_CUTOFFS, EVENT_PERIOD
from tierlake.schema import TIER
from tierlake.sources.dataset import Dataset


def schema_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the columns, data types and required values in bronze and silver."""
    dataset = Dataset(spark, data_dir)
    return check_schemas({"bronze": dataset.events, "silver": dataset.history})


def layer_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile user counts across bronze, silver and the report derived from silver."""
    dataset = Dataset(spark, data_dir)
    return reconcile_counts(
        dataset.events,
        dataset.history,
        compute_mrr_by_tier(active_versions(dataset.history)),
    )


def mrr_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the gold report with MRR recomputed from the raw events, per tier."""
    return reconcile_mrr(
        Dataset(spark, data_dir).events, gold_mrr_report(spark, data_dir)
    )


def history_interval_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SCD Type 2 violations in the history by user and violation type."""
    return history_violations(Dataset(spark, data_dir).history)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields and JSON types that were absent from the first drop of landing files."""
    return feed.schema_drift(
        Dataset(spark, data_dir).lines, baseline_before=DROP_CUTOFFS[0]
    )


def renamed_tier_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields holding a paid tier in lines with a null tier, whose revenue goes unreported."""
    return feed.renamed_field_candidates(
        Dataset(spark, data_dir).lines, TIER, LIST_PRICES
    )


def duplicate_account_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user IDs that differ only by padding or leading zeros, and the double-counted MRR."""
    return feed.duplicate_ids(Dataset(spark, data_dir).events)


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing files redelivered under a new name, which would be ingested twice."""
    return feed.duplicate_files(Dataset(spark, data_dir).lines)


def same_day_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates on which a user has conflicting tiers, and the tie-breaker applied."""
    return feed.conflicting_dates(Dataset(spark, data_dir).events)


def frozen_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose later arrivals are masked by a future-dated event, and the MRR error."""
    return feed.users_blocked_by_future_events(
        Dataset(spark, data_dir).events, EVENT_PERIOD.last
    )


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late, future-dated and out-of-order events per landing day."""
    return arrivals.summarize_lateness_by_day(Dataset(spark, data_dir).events)


def missed_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tiers missing from the history because users held them only between two runs."""
    dataset = Dataset(spark, data_dir)
    return arrivals.find_unrecorded_tiers(dataset.events, dataset.runs)


def refresh_cadence_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of user tiers a daily, weekly, monthly or quarterly refresh would miss."""
    return arrivals.count_missed_tiers_by_cadence(Dataset(spark, data_dir).events)


def refresh_wait_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the event count and landing-to-run latency in hours for each successful run."""
    dataset = Dataset(spark, data_dir)
    return arrivals.summarize_latency_by_run(dataset.events, dataset.runs)


def landing_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily landing volume with the prior four-week median to flag outages and replays."""
    return feed.volume_anomalies(Dataset(spark, data_dir).events)
