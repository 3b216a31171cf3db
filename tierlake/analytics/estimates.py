"""Approximate metrics from a single pass over the events, using bounded-size summaries."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    hour,
    inline,
    isnotnull,
    least,
    lit,
    minute,
    percentile_approx,
    second,
    sequence,
    struct,
    to_date,
    trunc,
    xxhash64,
    zeroifnull,
)

from tierlake.analytics.timeline import filter_complete_events, get_latest_events
from tierlake.functions.dates import Period
from tierlake.functions.pricing import (
    LIST_PRICES,
    Prices,
    is_paid,
    round_money,
    lookup_price,
)
from tierlake.operators.skew import find_frequent_keys
from tierlake.schema import DATE, LANDED_AT, TIER, USER_ID

# HyperLogLog with 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_SKETCH_PRECISION = 14
# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def build_user_sketches(events: DataFrame) -> DataFrame:
    """Count complete events and build a mergeable HLL sketch of their users per month and tier."""
    return (
        filter_complete_events(events)
        .groupBy(trunc(DATE, "month").alias("month_start"), TIER)
        .agg(count("*").alias("event_count"), _sketch_users().alias("users"))
    )


def distinct_user_totals(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users from the output of `build_user_sketches`.

    A null month or tier marks a total across all months or tiers.
    """
    aggregations = [
        zeroifnull(F.sum("event_count")).alias("event_count"),
        _estimate_users(),
    ]
    grouping_sets = [["month_start", TIER], ["month_start"], [TIER]]
    subtotals = sketches.groupingSets(grouping_sets, "month_start", TIER).agg(
        *aggregations
    )
    return subtotals.unionByName(sketches.agg(*aggregations), allowMissingColumns=True)


def estimate_rolling_paid_users(
    events: DataFrame, period: Period, days: int = 30, prices: Prices = LIST_PRICES
) -> DataFrame:
    """For each day, estimate the distinct users with a paid-tier event in the last `days` days.

    Events are aggregated into one sketch per day, so only sketches are exploded across windows.
    """
    in_date_range = col(DATE).between(
        period.first - timedelta(days=days - 1), period.last
    )
    first_day = lit(period.first)
    last_day = lit(period.last)
    report_dates = sequence(
        greatest(DATE, first_day), least(date_add(DATE, days - 1), last_day)
    )
    sketches = (
        events.filter(isnotnull(USER_ID) & is_paid(TIER, prices) & in_date_range)
        .groupBy(DATE)
        .agg(_sketch_users().alias("users"))
        .select(explode(report_dates).alias("report_date"), "users")
    )
    calendar = events.sparkSession.tvf.explode(sequence(first_day, last_day)).toDF(
        "report_date"
    )
    with_all_dates = sketches.unionByName(calendar, allowMissingColumns=True)
    return with_all_dates.groupBy("report_date").agg(_estimate_users())


def estimate_arrival_lag_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate arrival lag quantiles per landing month.

    Lag is measured in whole seconds from midnight at the start of the event date.
    """
    lag = datediff(to_date(LANDED_AT), DATE).cast("long")
    for multiplier, extract_part in ((24, hour), (60, minute), (60, second)):
        lag = lag * multiplier + extract_part(LANDED_AT)
    quantiles = percentile_approx(
        lag, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        events.filter(isnotnull(DATE))
        .groupBy(trunc(to_date(LANDED_AT), "month").alias("month_start"))
        .agg(
            count("*").alias("event_count"),
            *(quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)),
        )
    )


def find_heavy_hitters(events: DataFrame, share: float = 0.001) -> DataFrame:
    """Return the users with more than `share` of all events that have a user ID.

    The first pass counts rows in a fixed number of hash buckets. The second counts only the few
    users in high-frequency buckets, so the result is exact without keeping a count for every user.
    """
    user_events = events.filter(isnotnull(USER_ID))
    frequent_keys = find_frequent_keys(user_events, [USER_ID], share)
    return (
        user_events.filter(frequent_keys.matches)
        .groupBy(USER_ID)
        .agg(count("*").alias("approx_events"))
        .filter(col("approx_events") > share * frequent_keys.total_rows)
        .withColumn("total_events", lit(frequent_keys.total_rows).cast("long"))
    )


def sample_users(events: DataFrame, sampling_factor: int) -> DataFrame:
    """Return all events for one in `sampling_factor` users, sampled deterministically by ID hash."""
    return events.filter(
        isnotnull(USER_ID) & (xxhash64(USER_ID) <= 2**64 // sampling_factor - 2**63 - 1)
    )


def estimate_mrr_from_sample(
    sample: DataFrame, sampling_factor: int, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Estimate current MRR per paid tier by scaling up the output of `sample_users`."""
    tier_counts = [
        struct(
            lit(tier).alias(TIER), count_if(col(TIER) == tier).alias("sampled_users")
        )
        for tier in prices
    ]
    price = lookup_price(TIER, prices)
    return (
        get_latest_events(sample)
        .agg(array(*tier_counts).alias("counts"))
        .select(inline("counts"))
        .select(
            TIER,
            round_money(price).alias("tier_price"),
            "sampled_users",
            round_money(col("sampled_users") * sampling_factor * price).alias(
                "estimated_mrr"
            ),
        )
    )


def _sketch_users() -> Column:
    # Hash the ID first because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64(USER_ID), _SKETCH_PRECISION)


def _estimate_users() -> Column:
    sketch = hll_union_agg("users")
    # An unmerged sketch's estimate depends on insertion order. After a self-union it depends only
    # on the set of users, so partitioning and duplicates cannot affect the result.
    return hll_sketch_estimate(hll_union(sketch, sketch)).alias("approx_users")
