"""Queries that analyze user journeys across subscription tiers."""

from pyspark.sql import DataFrame, SparkSession

from tierlake.analytics import journeys
from tierlake.queries.settings import EVENT_PERIOD
from tierlake.sources.dataset import Dataset


def tier_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upgrades, downgrades and lateral moves by month and tier pair, with MRR impact."""
    return journeys.summarize_tier_transitions(Dataset(spark, data_dir).events)


def tier_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tier changes that the user reverted within seven days."""
    return journeys.find_tier_reversals(Dataset(spark, data_dir).events, within_days=7)


def top_tier_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most common tier sequences."""
    return journeys.get_top_tier_paths(Dataset(spark, data_dir).events, count=50)


def tier_tenure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact percentiles and max of expired versions' tenure in days, by tier."""
    return journeys.compute_tenure_percentiles(Dataset(spark, data_dir).history)


def paying_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of users still paying by elapsed days and first paid tier."""
    return journeys.compute_survival_curves(
        Dataset(spark, data_dir).events, EVENT_PERIOD.last
    )


def trial_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize paid conversions, time to convert and initial MRR by first trial month."""
    return journeys.summarize_trial_conversions(
        Dataset(spark, data_dir).events, EVENT_PERIOD.last
    )


def win_back_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lost MRR, recovered MRR and time to win back by churn month and destination tier."""
    return journeys.summarize_win_backs(
        Dataset(spark, data_dir).events, EVENT_PERIOD.last
    )


def user_lifetime_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first date, current tier, upgrades, downgrades, paid days and revenue."""
    return journeys.compute_user_lifetimes(
        Dataset(spark, data_dir).events, EVENT_PERIOD
    )


def stale_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who count towards MRR but have no event confirming their tier in over 90 days."""
    events = Dataset(spark, data_dir).events
    return journeys.find_dormant_subscribers(events, EVENT_PERIOD.last, max_days=90)
