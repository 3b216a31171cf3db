"""Test that larger inputs increase partition count, not partition size, with the same results."""

from datetime import date, datetime
from itertools import pairwise

import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, lit, spark_partition_id, struct

from tests.datasets import write_dataset
from tests.support import get_physical_plan, collect_row_counts
from tierlake import TIER_HISTORY, Table, cluster, recluster
from tierlake.analytics.timeline import each_month
from tierlake.models import behaviour
from tierlake.operators.intervals import effective_spans
from tierlake.operators.sizing import SORTED_ROWS_PER_TASK
from tierlake.operators.skew import aggregate_within_keys
from tierlake.plans.maintenance import read_with_file_metadata
from tierlake.quality.feed import conflicting_dates
from tierlake.queries.history import silver_extra_columns
from tierlake.streaming.ingest import events_for
from tierlake.streaming.replay import replay_to_table

ROWS_PER_TASK = 1_000
SIZES = [3_000, 12_000]


@pytest.fixture(scope="module")
def tight(spark):
    """Return a session with a low limit on sorted rows per task."""
    session = spark.newSession()
    session.conf.set(SORTED_ROWS_PER_TASK, ROWS_PER_TASK)
    return session


def events(spark, count):
    """Generate ``count`` events, six per user: two tiers on each of three dates."""
    return spark.range(count, numPartitions=2).selectExpr(
        "string(id div 6) AS user_id",
        "if(id % 2 = 0, 'Basic', 'Ultra') AS subscription_tier",
        "date_add(date'2024-01-01', int(id % 3 * 40)) AS transaction_date",
        "timestamp_ntz'2024-04-01 00:00:00' AS landed_at",
    )


def get_max_partition_rows(result):
    return result.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("count", [600, 2_400])
def test_effective_spans_bounds_partition_size(spark, tight, count):
    def build_spans(session):
        history = events(session, count).withColumn(
            "end_date", date_add("transaction_date", 50)
        )
        return effective_spans(history, TIER_HISTORY)

    assert get_max_partition_rows(build_spans(tight)) < ROWS_PER_TASK / 8
    assert collect_row_counts(build_spans(tight)) == collect_row_counts(
        build_spans(spark)
    )


@pytest.mark.parametrize("count", SIZES)
def test_clustering_bounds_rows_per_file(tight, path, count):
    Table(tight, path).append(events(tight, count))
    cluster(tight, path, ["subscription_tier"])
    stored_df = read_with_file_metadata(tight, path)
    tier = col("subscription_tier")
    agg_exprs = (
        F.count("*").alias("rows"),
        F.min(tier).alias("low"),
        F.max(tier).alias("high"),
    )
    file_stats = sorted(stored_df.groupBy("file_no").agg(*agg_exprs).collect())
    assert max(stats.rows for stats in file_stats) < 2 * ROWS_PER_TASK
    assert all(
        previous.high <= current.low for previous, current in pairwise(file_stats)
    )
    assert collect_row_counts(
        stored_df.drop("data_file", "file_no")
    ) == collect_row_counts(events(tight, count))


@pytest.mark.parametrize("count", SIZES)
def test_conflict_detection_bounds_partition_size(spark, tight, count):
    conflicts = conflicting_dates(events(tight, count))
    assert get_max_partition_rows(conflicts) < ROWS_PER_TASK / 4
    assert collect_row_counts(conflicts) == collect_row_counts(
        conflicting_dates(events(spark, count))
    )


def test_reclustering_replayed_appends_bounds_rows_per_file(tight, path):
    df, row_counts = events(tight, 12_000), []
    for _ in replay_to_table(
        df, col("user_id").cast("int") % 2 * 2, path, batch_count=3
    ):
        recluster(tight, path, "transaction_date")
        row_counts.append(Table(tight, path).read().count())
    stored_df = read_with_file_metadata(tight, path)
    assert row_counts == [6_000, 6_000, 12_000]
    assert (
        stored_df.groupBy("data_file").count().agg(F.max("count")).first()[0]
        < 2 * ROWS_PER_TASK
    )
    assert collect_row_counts(
        stored_df.drop("data_file", "file_no")
    ) == collect_row_counts(df)


def test_building_training_examples_bounds_partition_size(spark, tight, monkeypatch):
    def build_examples(session):
        return behaviour.month_end_examples(
            events(session, 3_000), date(2024, 6, 30), 3
        )

    expected = build_examples(spark)
    captured_spans = []
    monkeypatch.setattr(
        behaviour, "each_month", lambda df: captured_spans.append(df) or each_month(df)
    )
    actual = build_examples(tight)
    assert get_max_partition_rows(captured_spans[0]) < ROWS_PER_TASK / 4
    assert collect_row_counts(actual.past) == collect_row_counts(expected.past)
    assert collect_row_counts(actual.present) == collect_row_counts(expected.present)


@pytest.mark.parametrize("with_total", [False, True])
@pytest.mark.parametrize("different_rows", [1, 6_000])
def test_sort_aggregate_bounds_partition_size_when_hot_key_fills_an_input_partition(
    tight, monkeypatch, different_rows, with_total
):
    df = tight.range(6_600, numPartitions=2).selectExpr(
        "if(id < 6000, 'hot', string(id % 50)) AS key",
        f"nullif(id % {different_rows}, 5) AS value",
    )
    day = (col("value") % 7).alias("day")
    measures = {"total": (F.sum, lit(1))} if with_total else {}
    measures |= {
        "last": (F.max, struct("value")),
        "least": (F.min, expr("string(value)")),
    }
    expected = df.groupBy("key", day).agg(
        *(agg_fn(value) for agg_fn, value in measures.values())
    )
    original_agg, sort_inputs = GroupedData.agg, []

    def spy_agg(grouped, *columns):
        result = original_agg(grouped, *columns)
        if "SortAggregate" in get_physical_plan(result).splitlines()[1]:
            sort_inputs.append(grouped._df)
        return result

    with monkeypatch.context() as patch:
        patch.setattr(GroupedData, "agg", spy_agg)
        actual = aggregate_within_keys(
            df, ["key"], [day], measures, col("key") == "hot"
        )
    assert max(map(get_max_partition_rows, sort_inputs)) < ROWS_PER_TASK / 2
    assert collect_row_counts(actual) == collect_row_counts(expected)


@pytest.mark.parametrize(("readers", "partitions"), [(2, 200), (60, 240)])
def test_shuffle_partition_count_avoids_map_side_sort_for_large_tasks(
    tight, readers, partitions
):
    df = tight.range(60_000, numPartitions=readers)
    measures = {"copies": (F.sum, lit(1))}
    counts_df = aggregate_within_keys(df, ["id"], [], measures, hot=None)
    assert f", {partitions}), REPARTITION_BY_NUM" in get_physical_plan(counts_df)


@pytest.mark.parametrize(("readers", "partitions"), [(2, 200), (60, 240)])
def test_materializing_hot_groups_preserves_partition_count(tight, readers, partitions):
    df = tight.range(60_000, numPartitions=readers)
    measures = {"copies": (F.sum, lit(1))}
    counts_df = aggregate_within_keys(
        df, ["id"], [], measures, col("id") < 10, store_hot=True
    )
    assert f", {partitions}), REPARTITION_BY_NUM" in get_physical_plan(counts_df)
    assert get_physical_plan(counts_df).count("Range (") == 1


def test_examples_are_not_sorted_after_exploding_by_month(spark, monkeypatch):
    monkeypatch.setattr(behaviour, "materialize", lambda df, purpose: df)
    examples = behaviour.month_end_examples(events(spark, 6), date(2074, 6, 30), 3)
    post_explode_plan, _ = get_physical_plan(examples.past).split("Generate")
    assert "Sort" not in post_explode_plan


def test_single_file_landing_batch_is_parsed_in_parallel(spark, tmp_path, monkeypatch):
    session, captured_batches = spark.newSession(), []
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)

    def spy_events_for(bronze, lines, **kwargs):
        captured_batches.append(lines)
        return events_for(bronze, lines, **kwargs)

    monkeypatch.setattr("tierlake.queries.history.events_for", spy_events_for)
    lines = [
        ("file", n, datetime(2025, 1, 15), f'{{"user_id": "{n}"}}') for n in range(400)
    ]
    silver = silver_extra_columns(session, write_dataset(tmp_path, landing_lines=lines))
    assert silver.count() == len(lines)
    assert get_max_partition_rows(captured_batches[0]) < len(lines) / 4
