"""Queries that compact and cluster the events. Each returns all rows with file metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date, trunc, when

from tierlake.functions.dates import count_cutoffs_passed
from tierlake.plans.maintenance import (
    cluster,
    compact,
    read_with_file_metadata,
    recluster,
)
from tierlake.queries.settings import STREAM_CUTOFFS
from tierlake.schema import DATE, LANDED_AT, TIER, USER_ID
from tierlake.sources.dataset import Dataset
from tierlake.sources.scratch import new_scratch_path
from tierlake.sources.table import Table
from tierlake.streaming.replay import replay_as_small_files, replay_to_table


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events as small files by landing week to simulate ingestion, then compact them."""
    data = Dataset(spark, data_dir)
    path = new_scratch_path(spark, "compaction")
    landing_week = trunc(to_date(LANDED_AT), "week")
    replay_as_small_files(data.events, landing_week, path)
    compaction_result = compact(spark, path)
    files_before = (
        lit(compaction_result.files_before).cast("long").alias("files_before")
    )
    return read_with_file_metadata(spark, path).select(
        *data.events.columns, "data_file", files_before
    )


def cluster_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster events by tier into at least eight evenly sized files, numbered in tier order."""
    return _cluster_events(spark, data_dir, [TIER], min_files=8)


def zorder_user_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-order events into at least 32 evenly sized files with narrow user ID and date ranges."""
    return _cluster_events(spark, data_dir, [USER_ID, DATE], min_files=32)


def incremental_reclustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append events in three batches, incrementally reclustering by date after each.

    `written_in_pass` is the last pass that wrote the row's file; later passes did not rewrite it.
    """
    data = Dataset(spark, data_dir)
    path = new_scratch_path(spark, "reclustering")
    batch_column = count_cutoffs_passed(LANDED_AT, STREAM_CUTOFFS)
    written_in_pass = lit(None).cast("int")
    for batch_index in replay_to_table(
        data.events, batch_column, path, batch_count=len(STREAM_CUTOFFS) + 1
    ):
        for folder in recluster(spark, path, DATE).new_folders:
            in_folder = col("_metadata.file_path").contains(folder)
            written_in_pass = when(in_folder, batch_index + 1).otherwise(
                written_in_pass
            )
    data_file = col("_metadata.file_name").alias("data_file")
    return Table(spark, path).read(
        extra=[data_file, written_in_pass.alias("written_in_pass")]
    )


def _cluster_events(
    spark: SparkSession, data_dir: str, columns: list[str], min_files: int
) -> DataFrame:
    data = Dataset(spark, data_dir)
    path = new_scratch_path(spark, "clustering")
    Table(spark, path).adopt(data.events_path)
    cluster(spark, path, columns, min_files=min_files)
    return read_with_file_metadata(spark, path).drop("data_file")
