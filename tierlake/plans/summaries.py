"""Stored sketches, samples and Bloom filters that answer queries without rescanning tables."""

from pyspark.sql import DataFrame, SparkSession

from tierlake.analytics.estimates import (
    distinct_user_totals,
    estimate_mrr_from_sample,
    sample_users,
    build_user_sketches,
)
from tierlake.functions.pricing import LIST_PRICES, Prices
from tierlake.operators.bloom import build_filter, probe_filter, word_count
from tierlake.plans.history import read_active
from tierlake.schema import USER_ID
from tierlake.sources.table import Table, read_table


def store_user_sketches(
    spark: SparkSession, bronze_path: str, sketch_path: str
) -> None:
    """Store one distinct-user sketch per month and tier."""
    Table(spark, sketch_path).replace(
        build_user_sketches(read_table(spark, bronze_path))
    )


def estimate_distinct_users(spark: SparkSession, sketch_path: str) -> DataFrame:
    """Estimate distinct users by month, by tier, by both and overall from the stored sketches."""
    return distinct_user_totals(read_table(spark, sketch_path))


def store_user_sample(
    spark: SparkSession, bronze_path: str, sample_path: str, one_in: int
) -> None:
    """Store all events for a deterministic sample of one in `one_in` users."""
    sample = Table(spark, sample_path)
    sample.notes["one_in"] = one_in
    sample.replace(sample_users(read_table(spark, bronze_path), one_in))


def estimate_mrr(
    spark: SparkSession, sample_path: str, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Estimate current MRR per paid tier by extrapolating from the stored sample."""
    sample = Table(spark, sample_path)
    return estimate_mrr_from_sample(sample.read(), sample.notes["one_in"], prices)


def store_known_users(spark: SparkSession, silver_path: str, filter_path: str) -> None:
    """Store a Bloom filter of the users who have an active version."""
    active_df = read_active(Table(spark, silver_path))
    bloom = Table(spark, filter_path)
    bloom.notes["words"] = word_count(active_df.count())
    bloom.replace(build_filter(active_df, USER_ID, bloom.notes["words"]))


def flag_known_users(spark: SparkSession, df: DataFrame, filter_path: str) -> DataFrame:
    """Add a `maybe_known` flag. If false, the user is new and can be inserted without a merge."""
    bloom = Table(spark, filter_path)
    return probe_filter(df, USER_ID, bloom.read(), bloom.notes["words"], "maybe_known")
