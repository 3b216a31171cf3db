"""Jobs that maintain the tier history in the silver layer."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, when
from pyspark.sql.types import StructType

from tierlake.analytics.arrivals import rebuild_history_from_runs
from tierlake.analytics.timeline import TIER_HISTORY
from tierlake.functions.conversion import conform_to_schema, quote_column
from tierlake.operators.scd2 import (
    ACTION,
    LAST_SEEN,
    EXTRA_COLUMNS,
    UNCHANGED,
    Dimension,
    active_versions,
    apply_changes,
    latest_rows,
    open_versions,
    pending_changes,
    with_action,
    pack_extra_columns,
)
from tierlake.operators.sets import union_feeds
from tierlake.quality.history import (
    repaired_history,
    spliced_history,
    unrepairable_versions,
)
from tierlake.schema import IS_ACTIVE, END_DATE, EVENT_COLUMNS
from tierlake.sources.table import FINALIZED, Part, Table, read_table


@dataclass(frozen=True)
class StagedRefresh:
    """A refresh that is written but not visible to silver readers until `publish` is called.

    `changes` holds the events that open a version, with their `action`: 'new' or 'changed'.
    """

    changes: DataFrame
    publish: Callable[[], None]


def refresh_history(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    dimension: Dimension = TIER_HISTORY,
) -> DataFrame:
    """Merge each key's latest bronze event into silver, creating silver if it does not exist.

    The result is equivalent to deduplicating all of bronze on every run: changes reverted between
    runs are not recorded, nor are events older than the key's latest. The latest events are
    persisted between runs, so each run reads only the data appended to bronze since the last one.

    A version keeps all extra columns of the event that opened it, unless the dimension disables
    this. The silver schema evolves with bronze, and new columns are null in older versions.

    Returns the events that opened a version.
    """
    refresh = stage_refresh(spark, bronze_path, silver_path, dimension)
    refresh.publish()
    return refresh.changes


def stage_refresh(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    dimension: Dimension = TIER_HISTORY,
) -> StagedRefresh:
    """Run `refresh_history` up to the final commit, so that the changes can be inspected first."""
    bronze = Table(spark, bronze_path)
    silver = Table(spark, silver_path)
    latest = latest_table(silver)
    new_parts = _unprocessed_parts(latest, bronze, dimension)
    if new_parts == [] and silver.notes.get("merged") == [
        latest.lineage,
        silver.version,
    ]:
        no_changes = (
            pending_changes(latest.read(), dimension).drop(EXTRA_COLUMNS).limit(0)
        )
        return StagedRefresh(no_changes, publish=lambda: None)

    feed = pack_extra_columns(bronze.read(new_parts), dimension)
    if new_parts is not None:
        feed = feed.unionByName(
            _cast_to_feed_types(feed, latest.read()), allowMissingColumns=True
        )
    _widen_silver_schema(silver, feed)
    active = read_active(silver) if silver.exists else None
    classified = with_action(active, latest_rows(feed, dimension), dimension)
    latest.notes.update(
        source=_source_signature(bronze, dimension), seen_version=bronze.version
    )
    # Write the changes to separate files, so Spark knows their size and broadcasts them if small.
    latest.replace(classified, label=col(ACTION))

    changes = pending_changes(latest.read_except(UNCHANGED), dimension)
    if silver.exists:
        versions = apply_changes(silver.read_except(FINALIZED), changes, dimension)
        has_changes = any(part.label != UNCHANGED for part in latest.parts)
        parts = _stage_versions(silver, versions) if has_changes else silver.parts
    else:
        versions = open_versions(changes, dimension)
        parts = silver.stage(versions)
    silver.notes["merged"] = [latest.lineage, silver.version + 1]
    publish = partial(silver.commit, parts, versions.schema, rows_kept=False)
    return StagedRefresh(changes.drop(EXTRA_COLUMNS), publish)


def latest_table(silver: Table) -> Table:
    """Return the state table of each key's latest event and merge action as of the last refresh."""
    return silver.companion("latest")


def read_active(silver: Table) -> DataFrame:
    """Read the active versions, without listing files that contain only expired versions."""
    return active_versions(silver.read_except(FINALIZED))


def backfill_history(
    spark: SparkSession, bronze_path: str, runs: DataFrame, silver_path: str
) -> None:
    """Overwrite silver by replaying the successful `runs`. Refreshes can resume afterwards."""
    bronze = read_table(spark, bronze_path)
    _replace_versions(
        Table(spark, silver_path), rebuild_history_from_runs(bronze, runs), bronze
    )


def splice_late_events(spark: SparkSession, bronze_path: str, silver_path: str) -> None:
    """Overwrite silver with a history that incorporates all events, including late arrivals."""
    silver = Table(spark, silver_path)
    bronze = read_table(spark, bronze_path)
    _replace_versions(silver, spliced_history(silver.read(), bronze), bronze)


def repair_history(spark: SparkSession, silver_path: str, quarantine_path: str) -> None:
    """Repair silver, moving unrepairable rows to a quarantine table.

    The quarantine is written first, and only once per silver table version, so a failure between
    the two writes neither loses nor duplicates rows.
    """
    silver = Table(spark, silver_path)
    quarantine = Table(spark, quarantine_path)
    history = silver.read()
    snapshot_id = [silver.root.absolute(), silver.version]
    if quarantine.notes.get("taken_from") != snapshot_id:
        quarantine.notes["taken_from"] = snapshot_id
        quarantine.append(unrepairable_versions(history))
    _replace_versions(silver, repaired_history(history))


def _replace_versions(
    silver: Table, versions: DataFrame, bronze: DataFrame | None = None
) -> None:
    """Overwrite silver with `versions`, restoring extra columns from existing rows, else events."""
    sources = {}
    if bronze is not None:
        events = pack_extra_columns(bronze, TIER_HISTORY)
        _widen_silver_schema(silver, events)
        sources["event"] = open_versions(events, TIER_HISTORY)
    if silver.exists:
        sources["version"] = silver.read()
    source_df = union_feeds(sources, "_source")
    if extra_cols := source_df.drop(*versions.columns, LAST_SEEN, "_source").columns:
        join_key = struct(*EVENT_COLUMNS).alias("_start")
        priority = struct("_source", IS_ACTIVE, END_DATE)
        extra_struct = max_by(struct(*map(quote_column, extra_cols)), priority).alias(
            EXTRA_COLUMNS
        )
        lookup_df = source_df.groupBy(join_key).agg(extra_struct)
        joined_df = versions.select("*", join_key).join(lookup_df, "_start", "left")
        versions = joined_df.select(*versions.columns, f"{EXTRA_COLUMNS}.*")
    silver.replace(versions)


def _widen_silver_schema(silver: Table, feed: DataFrame) -> None:
    """Update silver's read schema to use the feed's widened types for the extra columns."""
    if silver.exists and EXTRA_COLUMNS in feed.columns:
        widened_fields = {
            field.name: field for field in feed.schema[EXTRA_COLUMNS].dataType
        }
        silver.schema = StructType(
            [widened_fields.get(field.name, field) for field in silver.schema]
        )


def _cast_to_feed_types(feed: DataFrame, state_df: DataFrame) -> DataFrame:
    if EXTRA_COLUMNS not in state_df.columns or EXTRA_COLUMNS not in feed.columns:
        return state_df
    columns = conform_to_schema(
        state_df.schema[EXTRA_COLUMNS].dataType,
        feed.schema[EXTRA_COLUMNS].dataType,
        col(EXTRA_COLUMNS),
    )
    return state_df.withColumn(EXTRA_COLUMNS, struct(*columns))


def _unprocessed_parts(
    latest: Table, bronze: Table, dimension: Dimension
) -> list[Part] | None:
    """Return the bronze parts added since `latest` was written, or None if a full scan is needed."""
    if latest.notes.get("source") != _source_signature(bronze, dimension):
        return None
    return [
        part for part in bronze.parts if part.added_in > latest.notes["seen_version"]
    ]


def _source_signature(bronze: Table, dimension: Dimension) -> list[str]:
    return [bronze.lineage, repr(dimension)]


def _stage_versions(silver: Table, versions: DataFrame) -> list[Part]:
    finalized_parts = [part for part in silver.parts if part.label == FINALIZED]
    label = when(col(IS_ACTIVE), "active").otherwise(FINALIZED)
    return [*finalized_parts, *silver.stage(versions, label)]
