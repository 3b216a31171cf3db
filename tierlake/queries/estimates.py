"""Approximate queries backed by sketches, samples and Bloom filters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tierlake.analytics import estimates
from tierlake.plans import summaries
from tierlake.queries.settings import EVENT_PERIOD
from tierlake.schema import USER_ID
from tierlake.sources.dataset import Dataset
from tierlake.sources.scratch import new_scratch_path


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users by month, by tier, by both and overall from stored sketches."""
    sketch_path = new_scratch_path(spark, "sketches")
    summaries.store_user_sketches(
        spark, Dataset(spark, data_dir).events_path, sketch_path
    )
    return summaries.estimate_distinct_users(spark, sketch_path)


def approx_rolling_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each day, the distinct users with a paid-tier event in the trailing 30 days."""
    return estimates.estimate_rolling_paid_users(
        Dataset(spark, data_dir).events, EVENT_PERIOD, days=30
    )


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail arrival lag, in seconds, per landing month."""
    return estimates.estimate_arrival_lag_quantiles(Dataset(spark, data_dir).events)


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users who account for more than 0.1% of all events."""
    return estimates.find_heavy_hitters(Dataset(spark, data_dir).events, share=0.001)


def sampled_mrr_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate current MRR per paid tier from a stored, deterministic 10% sample of users."""
    sample_path = new_scratch_path(spark, "sample")
    summaries.store_user_sample(
        spark, Dataset(spark, data_dir).events_path, sample_path, one_in=10
    )
    return summaries.estimate_mrr(spark, sample_path)


def approx_known_user_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each user in the events may be in silver, using a stored Bloom filter."""
    dataset = Dataset(spark, data_dir)
    filter_path = new_scratch_path(spark, "known-users")
    summaries.store_known_users(spark, dataset.history_path, filter_path)
    users = dataset.events.select(USER_ID).filter(isnotnull(USER_ID)).distinct()
    return summaries.flag_known_users(spark, users, filter_path)
