"""Exactly-once ingestion of JSON Lines files from the landing directory into bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when
from pyspark.sql.types import StringType, StructType, VariantType

from tierlake.errors import CheckpointMismatchError
from tierlake.schema import (
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    LANDED_AT,
    RAW_LINE,
    SENT_FIELDS,
)
from tierlake.sources.inference import (
    MIXED,
    ColumnLimits,
    profile_fields,
    infer_schema_from_profile,
)
from tierlake.sources.json_schema import widen_type
from tierlake.sources.landing import (
    arrival_time,
    parse_events,
    parse_events_with_extra_fields,
    read_lines,
)
from tierlake.sources.literals import create_literal_df
from tierlake.sources.scratch import materialize
from tierlake.sources.table import Table
from tierlake.streaming.runner import write_stream_to_table, read_file_stream

_LINE_SCHEMA_KEY = "line_schema"
_DEFAULT_COLUMN_LIMITS = ColumnLimits()


def ingest(
    spark: SparkSession,
    landing_path: str,
    bronze_path: str,
    schema: StructType = EVENT_SCHEMA,
    *,
    evolve: bool = False,
    record_arrival: bool = False,
    max_files_per_batch: int | None = None,
    limits: ColumnLimits = _DEFAULT_COLUMN_LIMITS,
) -> None:
    """Append unprocessed files to bronze, then return. Succeeds even if there are no new files.

    Bronze keeps every non-blank line, including duplicates. Invalid lines go in `corrupt_record`.

    Args:
        schema: the fields to read. A schema already stored in bronze takes precedence. If it has
            more than the event fields, bronze also keeps all extra fields in `sent_fields`.
        evolve: merge each batch's fields into the stored schema before parsing it. Existing rows
            read as null in new columns, and existing files are not reread or rewritten.
        record_arrival: add `landed_at`, the source file's modification time in UTC.
        max_files_per_batch: split a large backlog into commits of at most this many files.
        limits: limits on schema growth when `evolve` is enabled.
    """
    bronze = Table(spark, bronze_path)
    if bronze.exists and _LINE_SCHEMA_KEY not in bronze.notes:
        raise CheckpointMismatchError(
            f"{bronze_path} has no record of the files that its rows came from"
        )

    def append_batch(table: Table, batch: DataFrame) -> None:
        append_events(
            table, events_for(table, batch, schema, evolve=evolve, limits=limits)
        )

    lines = stream_lines(spark, landing_path, max_files_per_batch)
    write_stream_to_table(
        lines if record_arrival else lines.drop(LANDED_AT), bronze_path, append_batch
    )


def events_for(
    bronze: Table,
    lines: DataFrame,
    schema: StructType = EVENT_SCHEMA,
    *,
    evolve: bool = False,
    limits: ColumnLimits = _DEFAULT_COLUMN_LIMITS,
) -> DataFrame:
    """Parse `lines` as `ingest` does. The schema used is saved with bronze's next commit."""
    line_schema = get_stored_line_schema(bronze) or schema
    if evolve:
        profile = profile_fields(lines, limits.depth).filter(
            ~col("path")[0].isin(*EVENT_COLUMNS)
        )
        line_schema = widen_type(
            line_schema,
            infer_schema_from_profile(
                profile, limits, line_schema, mixed=VariantType()
            ),
        )
    bronze.notes[_LINE_SCHEMA_KEY] = line_schema.jsonValue()
    has_sent_fields = bronze.exists and SENT_FIELDS in bronze.schema.names
    if evolve or has_sent_fields or set(line_schema.names) - set(EVENT_COLUMNS):
        return parse_events_with_extra_fields(lines, line_schema)
    return parse_events(lines)


def append_events(bronze: Table, events: DataFrame) -> None:
    """Append `events` and merge their schema into bronze without rewriting existing files."""
    bronze_only_fields = [
        field for field in bronze.schema or [] if field.name not in events.columns
    ]
    merged_schema = StructType([*events.schema, *bronze_only_fields])
    bronze.commit([*bronze.parts, *bronze.stage(events)], merged_schema, rows_kept=True)


def stream_lines(
    spark: SparkSession, landing_path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw lines from a landing directory, adding `landed_at`.

    Use `parse_valid_events` to convert them into input for the subscriber streams.
    """
    lines = read_file_stream(
        spark, landing_path, f"{RAW_LINE} string", "text", max_files_per_batch
    )
    return lines.withColumn(LANDED_AT, arrival_time())


def learn_schema(
    spark: SparkSession,
    landing_path: str,
    bronze_path: str,
    limits: ColumnLimits = _DEFAULT_COLUMN_LIMITS,
) -> DataFrame:
    """Infer a schema from all landing files and create an empty bronze table for `ingest`.

    Strings stay strings even if they look like dates or numbers, and mixed-type or all-null fields
    become strings. The three event fields always use their predefined types in bronze.
    An existing bronze table keeps its schema.

    Returns one row per top-level field, whether or not it gets a column, with its inferred type,
    occurrence count and null count.
    """
    profile = materialize(
        profile_fields(read_lines(spark, landing_path), limits.depth), "fields"
    )
    bronze = Table(spark, bronze_path)
    if not bronze.exists:
        schema = infer_schema_from_profile(
            profile, limits, StructType(), mixed=StringType()
        )
        bronze.notes[_LINE_SCHEMA_KEY] = schema.jsonValue()
        empty_df = parse_events_with_extra_fields(
            create_literal_df(spark, [], f"{RAW_LINE} string"), schema
        )
        bronze.commit([], empty_df.schema, rows_kept=True)
    field_type = col("type")
    return profile.filter(size("path") == 1).select(
        col("path")[0].alias("field_name"),
        when(field_type.isin(MIXED, "void"), "string")
        .otherwise(field_type)
        .alias("inferred_type"),
        col("present").alias("lines_present"),
        col("null").alias("lines_null"),
    )


def get_stored_line_schema(bronze: Table) -> StructType | None:
    """Return the stored schema used to parse lines, with source field names, or None if unset."""
    schema_json = bronze.notes.get(_LINE_SCHEMA_KEY)
    return None if schema_json is None else StructType.fromJson(schema_json)
