"""Queries that ingest events from and export events to the landing directory."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from tierlake.functions.dates import build_cutoff_filters, count_cutoffs_passed
from tierlake.functions.json_text import json_items
from tierlake.operators.sets import union_feeds
from tierlake.plans.quarantine import (
    RepairRules,
    quarantine_lines,
    recovered_events,
    replay_quarantine,
)
from tierlake.queries.settings import DROP_CUTOFFS
from tierlake.schema import EVENT_COLUMNS, FILE_NAME, LANDED_AT, RAW_LINE, LINE_NO, TIER
from tierlake.sources.dataset import Dataset
from tierlake.sources.landing import (
    extract_billing_columns,
    export_events,
    parse_valid_events,
    drop_corrupt_records,
    read_exported_events,
    get_raw_field,
)
from tierlake.sources.layers import Lake
from tierlake.sources.scratch import new_scratch_path
from tierlake.sources.table import read_table
from tierlake.streaming.ingest import ingest, learn_schema
from tierlake.streaming.replay import replay_to_folder


def land_in_drops(
    spark: SparkSession, data_dir: str, landing_path: str
) -> Iterator[int]:
    """Write the pending lines to `landing_path` as JSON Lines, yielding after each batch."""
    batch_index = count_cutoffs_passed(LANDED_AT, DROP_CUTOFFS)
    return replay_to_folder(
        Dataset(spark, data_dir).lines, batch_index, landing_path, [RAW_LINE], "text"
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each batch into bronze, then rerun. Each non-blank line is loaded exactly once."""
    lake = Lake.under(new_scratch_path(spark, "ingest"))
    for _ in land_in_drops(spark, data_dir, lake.landing):
        ingest(spark, lake.landing, lake.bronze)
    ingest(spark, lake.landing, lake.bronze)
    return read_table(spark, lake.bronze)


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and store the schema, ingest with it, and return each top-level field's type."""
    lake = Lake.under(new_scratch_path(spark, "inference"))
    Dataset(spark, data_dir).lines.select(RAW_LINE).write.text(lake.landing)
    fields = learn_schema(spark, lake.landing, lake.bronze)
    ingest(spark, lake.landing, lake.bronze)
    return fields


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with schema evolution; return valid events with channel, billing and add-on count."""
    lake = Lake.under(new_scratch_path(spark, "evolution"))
    for _ in land_in_drops(spark, data_dir, lake.landing):
        ingest(spark, lake.landing, lake.bronze, evolve=True)

    extra_columns = extract_billing_columns(
        get_raw_field("channel"), get_raw_field("billing")
    )
    extra_columns["addon_count"] = array_size(json_items(get_raw_field("addons")))
    events = drop_corrupt_records(read_table(spark, lake.bronze))
    return events.select(
        *EVENT_COLUMNS, *(column.alias(name) for name, column in extra_columns.items())
    )


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid lines as events and return quarantined lines with their source and reason."""
    root = new_scratch_path(spark, "quarantine")
    quarantine_lines(
        spark, Dataset(spark, data_dir).lines, f"{root}/accepted", f"{root}/refused"
    )
    return read_table(spark, f"{root}/refused").select(
        FILE_NAME, LINE_NO, "reason", RAW_LINE
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every quarantined line after two replays.

    The repair rules use `plan` as a fallback for the tier and parse alternative date formats.
    """
    root = new_scratch_path(spark, "replay")
    paths = f"{root}/accepted", f"{root}/refused"
    quarantine_lines(spark, Dataset(spark, data_dir).lines, *paths)
    repair_rules = RepairRules(
        {TIER: ["plan"]}, ["dd/MM/yyyy", "yyyy-MM-dd'T'HH:mm:ss'Z'"]
    )
    for _ in range(2):
        replay_quarantine(spark, *paths, repair_rules)
    lines_by_outcome = {
        "recovered": recovered_events(spark, paths[0]),
        "held": read_table(spark, paths[1]),
    }
    return union_feeds(lines_by_outcome, "outcome").select(
        FILE_NAME, LINE_NO, "outcome", *EVENT_COLUMNS
    )


def landing_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the events to one landing directory in two batches and read them back."""
    events = Dataset(spark, data_dir).events
    landing_path = new_scratch_path(spark, "export")
    for batch_filter in build_cutoff_filters(LANDED_AT, [date(2024, 1, 1)]):
        export_events(events.filter(batch_filter).select(*EVENT_COLUMNS), landing_path)
    return read_exported_events(spark, landing_path)


def union_drifted_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union bronze events with valid pending events, filling missing columns with null."""
    data = Dataset(spark, data_dir)
    pending_events = parse_valid_events(
        data.lines.select(LANDED_AT, FILE_NAME, RAW_LINE), ["channel"]
    )
    return union_feeds({"bronze": data.events, "landing": pending_events})
