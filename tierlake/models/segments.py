"""Segment users with k-means on the distribution of their events across tiers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    col,
    count_if,
    lit,
    struct,
    when,
)

from tierlake.analytics.timeline import filter_complete_events, detect_hot_users
from tierlake.functions.pricing import LIST_PRICES, UNPAID_TIER, Prices, tier_state
from tierlake.operators.skew import aggregate_within_keys
from tierlake.schema import DATE, TIER, USER_ID
from tierlake.sources.literals import create_literal_df
from tierlake.sources.scratch import materialize
from tierlake.sources.table import Table, read_table

Centroids = list[list[float]]


def tier_shares(events: DataFrame, prices: Prices = LIST_PRICES) -> DataFrame:
    """Return each user's share of distinct complete events in each paid tier and the unpaid state."""
    state = tier_state(TIER, prices)
    shares = [
        (count_if(state == name) / F.count("*")).alias(f"{name.lower()}_share")
        for name in (*prices, UNPAID_TIER)
    ]
    count_agg = {"copies": (F.sum, lit(1))}
    complete_events = filter_complete_events(events)
    deduplicated = aggregate_within_keys(
        complete_events, [USER_ID], [TIER, DATE], count_agg, detect_hot_users(events)
    )
    return deduplicated.groupBy(USER_ID).agg(*shares)


def fit_segments(
    spark: SparkSession,
    shares: DataFrame,
    centroids_path: str,
    count: int = 5,
    max_iterations: int = 20,
    tolerance: float = 0.01,
) -> None:
    """Fit up to `count` centroids to the output of `tier_shares` and save them.

    Clusters are initialized by grouping users by their largest share, and Lloyd's algorithm never
    increases the sum of squared distances. The result is therefore deterministic and no worse than
    that grouping. Users with identical shares are treated as one weighted point. Training stops
    after `max_iterations`, or once the relative cost reduction is at most `tolerance`.
    """
    columns = shares.drop(USER_ID).columns
    if count < len(columns):
        raise ValueError(
            f"at least {len(columns)} segments are needed, one for each share"
        )
    points = materialize(
        shares.groupBy(*columns).agg(F.count("*").alias("users")), "share-points"
    )
    vector = array(*columns)
    centroids, cost = _compute_centroids(
        points, columns, array_position(vector, array_max(vector))
    )
    while cost > 0 and len(centroids) < count:
        weighted_distance = (
            col("users") * _nearest_centroid(columns, centroids)["distance"]
        )
        centroids.append(
            points.agg(F.max(struct(weighted_distance, vector))).first()[0][1]
        )
        centroids, cost = _compute_centroids(
            points, columns, _nearest_centroid(columns, centroids)["segment"]
        )
    for _ in range(max_iterations if cost > 0 else 0):
        previous_cost = cost
        centroids, cost = _compute_centroids(
            points, columns, _nearest_centroid(columns, centroids)["segment"]
        )
        if cost >= previous_cost * (1 - tolerance):
            break
    schema = ", ".join(["segment int", *(f"`{name}` double" for name in columns)])
    rows = [(segment, *centroid) for segment, centroid in enumerate(centroids)]
    Table(spark, centroids_path).replace(
        create_literal_df(spark, rows, schema).coalesce(1)
    )


def assign_segments(
    spark: SparkSession, shares: DataFrame, centroids_path: str
) -> DataFrame:
    """Add `segment`, the index of the nearest saved centroid. New users do not require a refit."""
    centroids_df = read_table(spark, centroids_path)
    centroids = [list(centroid) for _, *centroid in sorted(centroids_df.collect())]
    segment = (
        _nearest_centroid(centroids_df.columns[1:], centroids)["segment"]
        if centroids
        else lit(0)
    )
    return shares.withColumn("segment", segment)


def _compute_centroids(
    points: DataFrame, columns: Sequence[str], cluster: Column
) -> tuple[Centroids, float]:
    """Return each cluster's weighted mean and the total within-cluster sum of squares."""
    weight = col("users")
    means = [F.sum(weight * col(name)) / F.sum(weight) for name in columns]
    sum_of_squares = F.sum(weight * sum(col(name) * col(name) for name in columns))
    squared_error = sum_of_squares - F.sum(weight) * sum(mean * mean for mean in means)
    cost = when(F.count("*") > 1, squared_error).otherwise(0.0)
    cluster_stats = sorted(points.groupBy(cluster).agg(cost, array(*means)).collect())
    return [mean for _, _, mean in cluster_stats], sum(
        cost for _, cost, _ in cluster_stats
    )


def _nearest_centroid(columns: Sequence[str], centroids: Centroids) -> Column:
    def squared_distance(centroid: Sequence[float]) -> Column:
        diffs = [col(name) - value for name, value in zip(columns, centroid)]
        return sum(diff * diff for diff in diffs)

    candidates = (
        struct(
            squared_distance(centroid).alias("distance"), lit(segment).alias("segment")
        )
        for segment, centroid in enumerate(centroids)
    )
    return array_min(array(*candidates))
