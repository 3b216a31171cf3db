"""Tests that each estimate stays within its stated error bound."""

from bisect import bisect_left, bisect_right
from datetime import date
from math import sqrt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from tests.support import corrupt_files, collect_row_counts, run_sql
from tierlake import Period, Table, read_table
from tierlake.analytics.estimates import (
    distinct_user_totals,
    estimate_rolling_paid_users,
    build_user_sketches,
)
from tierlake.operators.bloom import build_filter, probe_filter, word_count
from tierlake.plans import summaries
from tierlake.queries import estimates, estimates_sql
from tierlake.queries.revenue_sql import CURRENT_MRR_FROM_EVENTS
from tierlake.sources.dataset import Dataset


@pytest.fixture(params=["messy_dir", "population_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimates_df, exact_rows):
    """Assert that groups match and each count (the last column) is within 5% or 3 users."""
    estimated_counts = {tuple(row[:-1]): row[-1] for row in estimates_df.collect()}
    assert estimated_counts.keys() == {row[:-1] for row in exact_rows}
    for *group_key, exact_count in exact_rows:
        assert abs(estimated_counts[tuple(group_key)] - exact_count) <= (
            max(3, 0.05 * exact_count) if exact_count else 0
        )


def test_distinct_users(spark, data_dir):
    exact_rows = run_sql(data_dir, estimates_sql.EXACT_DISTINCT_USERS)
    assert_close_counts(estimates.approx_distinct_users(spark, data_dir), exact_rows)


def test_rolling_users(spark, data_dir):
    exact_rows = run_sql(data_dir, estimates_sql.EXACT_ROLLING_USERS)
    assert_close_counts(estimates.approx_rolling_users(spark, data_dir), exact_rows)


def test_duplicates_and_partitioning_do_not_affect_estimates(spark):
    # Use enough users to push the sketches from exact counting into estimation mode.
    events_df = spark.range(40_000, numPartitions=1).selectExpr(
        "string(id) AS user_id",
        "if(id % 5 = 0, 'Ultra', 'Basic') AS subscription_tier",
        "date_add(DATE '2024-01-30', int(id % 3)) AS transaction_date",
    )
    period = Period(date(2024, 1, 29), date(2024, 3, 5))

    def collect_estimates(df):
        totals_df = distinct_user_totals(build_user_sketches(df)).drop("event_count")
        return collect_row_counts(totals_df), collect_row_counts(
            estimate_rolling_paid_users(df, period)
        )

    assert collect_estimates(events_df) == collect_estimates(
        events_df.union(events_df.limit(9_000)).repartition(7)
    )


def test_totals_read_only_stored_sketches(spark, messy_dir, lake, path):
    Table(spark, lake.bronze).append(Dataset(spark, messy_dir).events)
    summaries.store_user_sketches(spark, lake.bronze, path)
    corrupt_files(lake.bronze)
    exact_rows = run_sql(messy_dir, estimates_sql.EXACT_DISTINCT_USERS)
    assert_close_counts(summaries.estimate_distinct_users(spark, path), exact_rows)


def test_arrival_lag_quantiles(spark, data_dir):
    lags_by_month = dict(run_sql(data_dir, estimates_sql.SORTED_ARRIVAL_LAGS))
    result = estimates.approx_arrival_lag_quantiles(spark, data_dir).collect()
    assert sorted(row.month_start for row in result) == sorted(lags_by_month)
    for month, count, *quantiles in result:
        lags = lags_by_month[month]
        assert count == len(lags) and quantiles == sorted(quantiles)
        for probability, lag in zip((0.5, 0.95, 0.99), quantiles):
            assert lag in lags
            assert bisect_left(lags, lag) <= (probability + 0.002) * count + 1
            assert bisect_right(lags, lag) >= (probability - 0.002) * count - 1


def test_sampled_mrr_estimate(spark, data_dir):
    user_count_by_tier = {
        tier: user_count
        for tier, user_count, *_ in run_sql(data_dir, CURRENT_MRR_FROM_EVENTS)
    }
    result = estimates.sampled_mrr_estimate(spark, data_dir).collect()
    assert [row[:2] for row in result] == [
        ("Basic", 9.99),
        ("Premium", 19.99),
        ("Ultra", 29.99),
    ]
    for tier, price, sample_size, mrr in result:
        assert abs(sample_size - user_count_by_tier[tier] / 10) <= 3 + 1.5 * sqrt(
            user_count_by_tier[tier]
        )
        assert mrr == pytest.approx(10 * sample_size * price)


def test_sample_includes_all_events_for_sampled_users(spark, population_dir, path):
    dataset = Dataset(spark, population_dir)
    summaries.store_user_sample(spark, dataset.events_path, path, one_in=10)
    sample_df = read_table(spark, path)
    assert collect_row_counts(sample_df) == collect_row_counts(
        dataset.events.join(sample_df, "user_id", "left_semi")
    )


def test_known_user_filter_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    is_known_by_user = dict(run_sql(data_dir, estimates_sql.EXACT_KNOWN_USERS))
    result = estimates.approx_known_user_filter(spark, data_dir).collect()
    assert sorted(user for user, _ in result) == sorted(is_known_by_user)
    assert all(maybe_known for user, maybe_known in result if is_known_by_user[user])
    unknown_user_flags = [
        maybe_known for user, maybe_known in result if not is_known_by_user[user]
    ]
    assert sum(unknown_user_flags) <= 0.02 * len(unknown_user_flags) + 5


def test_bloom_filter_false_positive_rate_is_under_one_percent_at_capacity(spark):
    keys_df = spark.range(200_000).select(col("id").cast("string").alias("key"), "id")
    num_words = word_count(100_000)
    bloom_filter = build_filter(keys_df.filter("id % 2 = 0"), "key", num_words)
    matched_df = probe_filter(keys_df, "key", bloom_filter, num_words, "found").filter(
        "found"
    )
    true_positives, false_positives = matched_df.agg(
        count_if(expr("id % 2 = 0")), F.sum(col("id") % 2)
    ).first()
    assert true_positives == 100_000 and false_positives < 1_000
