"""Tests that compaction and clustering change the file layout without changing the data."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise
from pathlib import Path
from statistics import mean

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, input_file_name, lit, xxhash64

from tests.datasets import write_dataset
from tests.support import EVENT_DDL, fail_once, collect_row_counts, run_sql, append_rows
from tierlake import Table, cluster, compact, read_table, recluster
from tierlake.errors import TableNotFoundError
from tierlake.queries import layout


def collect_rows_by_file(result_df, data_dir, file_column):
    """Assert that the result matches the dataset's events and return its rows grouped by file."""
    rows = result_df.collect()
    events = run_sql(data_dir, "FROM subscription_events")
    assert Counter(tuple(row[:4]) for row in rows) == Counter(events)
    rows_by_file = defaultdict(list)
    for row in rows:
        rows_by_file[row[file_column]].append(row)
    return rows_by_file


def bounds(rows, column):
    values = [row[column] for row in rows if row[column] is not None]
    return min(values), max(values)


def generate_daily_events(spark, day_offset, num_days, per_day=200):
    day = date_add(
        lit(date(2024, 1, 1)), (col("id") % num_days + day_offset).cast("int")
    )
    ids_df = spark.range(num_days * per_day, numPartitions=2)
    return ids_df.select(xxhash64("id").alias("noise"), day.alias("day"))


def get_last_write_bytes(table):
    return sum(
        file.stat().st_size
        for file in Path(table.locate(table.parts[-1]).uri).glob("part-*")
    )


def test_weekly_files_are_compacted(spark, messy_dir):
    result_df = layout.bronze_compaction(spark, messy_dir)
    rows_by_file = collect_rows_by_file(result_df, messy_dir, "data_file")
    week_count_sql = (
        "SELECT count(DISTINCT date_trunc('week', landed_at)) FROM subscription_events"
    )
    [(files_before,)] = result_df.select("files_before").distinct().collect()
    assert len(rows_by_file) < run_sql(messy_dir, week_count_sql)[0][0] <= files_before


def test_two_large_weekly_batches_are_compacted_into_one_file(
    spark, tmp_path, population_dir
):
    events = run_sql(population_dir, "FROM subscription_events")
    start = events[0][3]
    two_week_events = [
        (*event[:3], start + timedelta(weeks=i % 2)) for i, event in enumerate(events)
    ]
    data_dir = write_dataset(tmp_path, subscription_events=two_week_events)
    assert (
        len(
            collect_rows_by_file(
                layout.bronze_compaction(spark, data_dir), data_dir, "data_file"
            )
        )
        == 1
    )


def test_compaction_respects_target_size_and_skips_large_files(spark, path):
    table = Table(spark, path)
    table.append(generate_daily_events(spark, 0, 100).coalesce(1))
    [large_file] = table.read().inputFiles()
    table.append(generate_daily_events(spark, 0, 60).repartition(12))
    counts_before = collect_row_counts(table.read())
    small_files_bytes = get_last_write_bytes(table)

    result = compact(spark, path, target_bytes=small_files_bytes // 3 + 1)
    assert (result.files_before, result.files_rewritten) == (13, 12)
    compacted_df = read_table(spark, path)
    assert (
        len(compacted_df.inputFiles()) == 4 and large_file in compacted_df.inputFiles()
    )
    assert collect_row_counts(compacted_df) == counts_before
    assert (
        compact(spark, path, target_bytes=small_files_bytes // 3).files_rewritten == 0
    )


def test_compaction_meets_target_size_when_file_count_exceeds_cores(spark, path):
    table = Table(spark, path)
    table.append(generate_daily_events(spark, 0, 300).repartition(120))
    compact(spark, path, target_bytes=get_last_write_bytes(table) // 30 + 1)
    assert len(read_table(spark, path).inputFiles()) == 30


@pytest.mark.parametrize("job", [compact, lambda *args: cluster(*args, ["user_id"])])
def test_failed_rewrite_preserves_original_files(spark, path, monkeypatch, job):
    with pytest.raises(TableNotFoundError):
        job(spark, path)
    append_rows(spark, path, EVENT_DDL, [("1", None, None)])
    original_files = (
        append_rows(spark, path, EVENT_DDL, [("2", None, None)]).read().inputFiles()
    )
    fail_once(monkeypatch, path)
    with pytest.raises(InterruptedError):
        job(spark, path)
    assert sorted(read_table(spark, path).inputFiles()) == sorted(original_files)


def test_cluster_by_tier_writes_balanced_sorted_files(spark, population_dir):
    result_df = layout.cluster_by_tier(spark, population_dir)
    rows_by_file = collect_rows_by_file(result_df, population_dir, "file_no")
    assert (
        sorted(rows_by_file) == list(range(len(rows_by_file)))
        and len(rows_by_file) >= 8
    )
    assert max(map(len, rows_by_file.values())) <= 2 * mean(
        map(len, rows_by_file.values())
    )

    sort_keys = [
        (tier is not None, (tier or "").encode())
        for file_uri in sorted(result_df.inputFiles())
        for tier in pq.read_table(file_uri.removeprefix("file://"))[
            "subscription_tier"
        ].to_pylist()
    ]
    assert sort_keys == sorted(sort_keys)


def test_z_order_enables_file_skipping_on_either_column(spark, population_dir):
    rows_by_file = collect_rows_by_file(
        layout.zorder_user_date(spark, population_dir), population_dir, "file_no"
    )
    assert len(rows_by_file) >= 16
    assert max(map(len, rows_by_file.values())) <= 3 * mean(
        map(len, rows_by_file.values())
    )
    for column in ("user_id", "transaction_date"):
        file_ranges = [bounds(rows, column) for rows in rows_by_file.values()]
        values = {row[column] for rows in rows_by_file.values() for row in rows} - {
            None
        }
        assert (
            mean(low <= value <= high for value in values for low, high in file_ranges)
            <= 0.6
        )


def test_z_order_supports_mixed_types_and_all_null_column(spark, path):
    source_df = spark.range(4_096).selectExpr(
        "id % 64 AS x", "id DIV 64 / 10 AS y", "date(NULL) AS z"
    )
    Table(spark, path).append(source_df)
    cluster(spark, path, ["x", "y", "z"], min_files=16)
    clustered_df = read_table(spark, path)
    assert collect_row_counts(clustered_df) == collect_row_counts(source_df)
    for predicate in ("x = 20", "y = 2.0"):
        assert (
            clustered_df.filter(predicate).select(input_file_name()).distinct().count()
            <= 8
        )


def test_reclustering_skips_already_clustered_files(spark, path):
    target_bytes = 40_000
    Table(spark, path).append(generate_daily_events(spark, 0, 120))
    recluster(spark, path, "day", target_bytes)
    clustered_files = set(read_table(spark, path).inputFiles())
    assert recluster(spark, path, "day", target_bytes).files_rewritten == 0

    Table(spark, path).append(generate_daily_events(spark, 120, 60))
    counts_before = collect_row_counts(read_table(spark, path))
    assert recluster(spark, path, "day", target_bytes).files_rewritten == 2
    clustered_df = read_table(spark, path)
    assert (
        clustered_files < set(clustered_df.inputFiles())
        and collect_row_counts(clustered_df) == counts_before
    )
    file_ranges = (
        clustered_df.groupBy(input_file_name())
        .agg(F.min("day"), F.max("day"))
        .collect()
    )
    sorted_ranges = sorted(tuple(row[1:]) for row in file_ranges)
    assert all(
        previous[1] <= current[0] for previous, current in pairwise(sorted_ranges)
    )


def test_reclustering_late_data_bounds_write_amplification_and_file_overlap(
    spark, path
):
    rewritten_row_counts = []
    for batch_id in range(10):
        late_df = generate_daily_events(
            spark, 0, 20 * (batch_id + 1), per_day=20
        ).limit(400)
        Table(spark, path).append(
            generate_daily_events(spark, 20 * batch_id, 20, per_day=180).union(late_df)
        )
        new_dirs = recluster(spark, path, "day", target_bytes=10_000).new_folders
        rewritten_row_counts.append(
            spark.read.parquet(
                *(f"{path}/{directory}" for directory in new_dirs)
            ).count()
        )
    assert min(rewritten_row_counts) == 4_000 and max(rewritten_row_counts) <= 5_500
    clustered_df = read_table(spark, path)
    assert clustered_df.count() == 40_000 and len(clustered_df.inputFiles()) >= 30
    file_ranges = (
        clustered_df.groupBy(input_file_name())
        .agg(F.min("day"), F.max("day"))
        .collect()
    )
    assert sum(low <= date(2024, 2, 3) <= high for _, low, high in file_ranges) <= 6


def test_incremental_reclustering_preserves_all_rows_and_some_earlier_files(
    spark, population_dir
):
    result_df = layout.incremental_reclustering(spark, population_dir)
    assert collect_rows_by_file(
        result_df, population_dir, "written_in_pass"
    ).keys() >= {2, 3}
