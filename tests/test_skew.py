"""Test that hot-key handling matches plain window functions without creating skewed partitions."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    row_number,
    spark_partition_id,
    when,
)

from tests.support import get_physical_plan, collect_row_counts
from tierlake import Dimension, MergeRule
from tierlake.analytics.arrivals import get_known_tier_changes, with_next_run
from tierlake.analytics.timeline import (
    get_latest_events,
    build_month_end_spans,
    build_tier_history,
)
from tierlake.operators.latest import number_newest_first
from tierlake.operators.merge import merge
from tierlake.operators.scd2 import apply_changes
from tierlake.operators.skew import (
    COPIES,
    MIN_HOT_ROWS,
    PRECEDING,
    aggregate_within_keys,
    find_frequent_keys,
    hot_key_filter,
    join_summary,
    running_aggregate,
)
from tierlake.sources.dataset import Dataset

ROWS = 6_000


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed rows: 1/3 have the key 'hot', 1/6 have a null key and 1/6 are identical."""
    row_id = col("id")
    is_duplicate = row_id % 6 == 0
    key = when(row_id % 3 == 0, "hot").when(
        row_id % 6 != 1, (row_id % 500).cast("string")
    )
    day = when(is_duplicate, 50).when(row_id % 97 != 0, row_id * 7 % 101)
    return spark.range(ROWS, numPartitions=5).select(
        key.alias("key"),
        day.alias("day"),
        when(is_duplicate, 1).otherwise(row_id).alias("value"),
    )


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE partition coalescing so partition sizes are meaningful on small test data."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


def get_max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_finds_all_frequent_keys(rows):
    frequent_keys = find_frequent_keys(rows, ["key"], share=0.25)
    assert frequent_keys.total_rows == ROWS
    assert {row.key for row in rows.filter(frequent_keys.matches).collect()} == {"hot"}
    assert {
        row.key for row in rows.filter(hot_key_filter(rows, ["key"])).collect()
    } == {"hot", None}


def test_more_shuffle_partitions_lower_hot_key_threshold(spark):
    session = spark.newSession()
    slightly_skewed_df = session.range(1_000_000).selectExpr("greatest(id, 99) AS key")
    assert hot_key_filter(slightly_skewed_df, ["key"]) is None
    session.conf.set("spark.sql.shuffle.partitions", 5_000)
    assert (
        100
        <= slightly_skewed_df.filter(
            hot_key_filter(slightly_skewed_df, ["key"])
        ).count()
        < 150
    )


def test_run_calendar_is_broadcast_when_auto_broadcast_is_disabled(spark, messy_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    dataset = Dataset(session, messy_dir)
    assert "BroadcastHashJoin" in get_physical_plan(
        with_next_run(dataset.events, dataset.runs)
    )


@pytest.mark.parametrize("store_hot", [False, True])
@pytest.mark.parametrize("hot", ["true", "false", "key <=> 'hot'", None])
def test_aggregates_are_independent_of_hot_key_filter(rows, hot, store_hot):
    measures = {"total": (F.sum, col("value")), "low": (F.min, col("value"))}
    hot = hot and expr(hot)
    result = aggregate_within_keys(
        rows, ["key"], ["day"], measures, hot, store_hot=store_hot
    )
    expected = rows.groupBy("key", "day").agg(F.sum("value"), F.min("value"))
    assert collect_row_counts(result) == collect_row_counts(expected)


@pytest.mark.parametrize("hot", ["true", "false", "key <=> 'hot'", None])
def test_running_totals_are_independent_of_hot_key_filter(rows, hot):
    rows = rows.distinct()
    order_cols = ["day", "value"]
    measure = F.sum, col("value")
    blocks = [floor(col("day") / 10)]
    result = running_aggregate(
        rows, ["key"], order_cols, blocks, measure, hot and expr(hot)
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = rows.withColumn(PRECEDING, F.sum("value").over(preceding_window))
    assert collect_row_counts(result.drop(COPIES)) == collect_row_counts(expected)


@pytest.mark.usefixtures("fixed_partitions")
def test_numbering_matches_row_number_and_distributes_hot_keys_and_duplicates(rows):
    result = number_newest_first(rows, ["key"], ["day", "value"], blocks=["day"])
    window = Window.partitionBy("key").orderBy(desc("day"), desc("value"))
    expected = rows.withColumn("rn", row_number().over(window))
    assert collect_row_counts(result) == collect_row_counts(expected)
    assert get_max_partition_rows(result) < ROWS / 8


def test_small_duplicate_groups_are_expanded_across_partitions(spark):
    duplicates_df = spark.range(ROWS).selectExpr("'hot' AS key", "id % 300 AS day")
    assert (
        get_max_partition_rows(
            number_newest_first(duplicates_df, ["key"], ["day"], ["day"])
        )
        < ROWS / 4
    )


@pytest.mark.parametrize("job", ["history", "merge", "summary"])
def test_joins_split_hot_key_when_auto_broadcast_is_disabled(spark, job):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.shuffle.partitions", 32)
    columns = "xxhash64(id) AS value", "date_from_unix_date(int(id)) AS day"
    target_df = session.range(10 * ROWS, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key",
        *columns,
        "true AS is_active",
        "date(NULL) AS end_date",
    )
    changes_df = session.range(ROWS).selectExpr(
        "id AS key", *columns, "'changed' AS action"
    )
    if job == "history":
        result = apply_changes(
            target_df, changes_df, Dimension(("key",), ("value",), "day")
        )
    elif job == "merge":
        result = merge(
            target_df, changes_df, MergeRule(["key"], update={"day": "source.day"})
        )
    else:
        result = join_summary(target_df, target_df.groupBy("key").count(), ["key"])
    with_partition_ids = result.withColumn("task", spark_partition_id()).toArrow()
    assert max(Counter(with_partition_ids["task"].to_pylist()).values()) < ROWS


def test_timeline_without_hot_users_uses_one_scan_and_one_shuffle(spark, small_dir):
    session = spark.newSession()
    session.conf.set(MIN_HOT_ROWS, 10**9)
    events = Dataset(session, small_dir).events
    for timeline in (
        build_tier_history(events),
        build_month_end_spans(events, range(24_276, 24_300)),
    ):
        plan = get_physical_plan(timeline)
        assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_latest_events_and_tier_changes_share_one_sort(spark, small_dir):
    session = spark.newSession()
    session.conf.set(MIN_HOT_ROWS, 10**9)
    plan = get_physical_plan(
        get_known_tier_changes(Dataset(session, small_dir).events, with_latest=True)
    )
    assert [
        plan.count(node) for node in ("FileScan", "Exchange", "Sort", "Window [")
    ] == [1] * 4


def test_latest_events_are_partially_aggregated_before_single_shuffle(spark, small_dir):
    post_shuffle, pre_shuffle = get_physical_plan(
        get_latest_events(Dataset(spark, small_dir).events)
    ).split("Exchange")
    assert "partial_max" in pre_shuffle and "Window" not in post_shuffle
    assert "PushedFilters: [IsNotNull(user_id)]" in pre_shuffle
