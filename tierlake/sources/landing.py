"""Read, write and parse landing files: JSON Lines with one event per line."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    map_filter,
    monotonically_increasing_id,
    timestamp_add,
    transform_values,
    unix_micros,
    when,
)
from pyspark.sql.types import StructField, StructType

from tierlake.functions.json_text import (
    parse_iso_date,
    cast_json,
    json_member,
    json_number,
    json_source,
    json_text,
    json_value,
    with_json_members,
    with_json_texts,
    with_json_values,
)
from tierlake.functions.text import is_blank
from tierlake.schema import (
    CORRUPT_RECORD,
    DATE,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    FILE_NAME,
    LANDED_AT,
    RAW_LINE,
    LINE_NO,
    SENT_FIELDS,
)
from tierlake.sources.json_schema import (
    to_parquet_compatible_type,
    disambiguate_field_names,
)
from tierlake.sources.location import HadoopPath
from tierlake.sources.scratch import materialize

# Column names used internally by the jobs or Spark. Conflicting source fields are renamed.
_RESERVED_COLUMNS = (
    CORRUPT_RECORD,
    LANDED_AT,
    SENT_FIELDS,
    "_metadata",
    "_place",
    "_update",
    "part_label",
)


def export_events(events: DataFrame, landing_path: str) -> None:
    """Append `events` to a landing directory as new UTF-8 files, leaving existing files intact."""
    events.write.mode("append").json(landing_path, dateFormat="yyyy-MM-dd")


def read_exported_events(
    spark: SparkSession, landing_path: str, schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    """Read a directory written only by `export_events`, failing on any malformed line."""
    return spark.read.json(landing_path, schema, mode="FAILFAST")


def read_lines(spark: SparkSession, landing_path: str) -> DataFrame:
    """Recursively read all files in the landing directory as raw lines."""
    HadoopPath(spark, landing_path).make_folder()
    return spark.read.schema(f"{RAW_LINE} string").text(
        landing_path, recursiveFileLookup=True
    )


def read_numbered_lines(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read raw lines with their file path, arrival time and 1-based line number.

    Large files are read in parallel blocks. Each task numbers its own lines and only the per-block
    counts are sorted, so no file has to be processed by a single task.
    """
    scan = read_lines(spark, landing_path).select(
        col("_metadata.file_path").alias(FILE_NAME),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        arrival_time().alias(LANDED_AT),
        RAW_LINE,
    )
    # Positions are nondeterministic, so materialize them to keep both sides of the join consistent.
    lines = materialize(scan, "landing-lines")
    running_count = F.sum("lines").over(Window.partitionBy(FILE_NAME).orderBy("block"))
    offsets = (
        lines.groupBy(FILE_NAME, "block")
        .agg(count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(
            FILE_NAME, "block", (running_count - col("last_position")).alias("offset")
        )
    )
    line_no = (col("position") + col("offset")).alias(LINE_NO)
    return lines.join(offsets, [FILE_NAME, "block"]).select(
        FILE_NAME, line_no, LANDED_AT, RAW_LINE
    )


def arrival_time() -> Column:
    """Return the source file's modification time in UTC. Only valid on a file scan."""
    micros = unix_micros("_metadata.file_modification_time")
    return timestamp_add("MICROSECOND", micros, lit("1970-01-01").cast("timestamp_ntz"))


def parse_events(lines: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Parse raw lines into events, preserving other columns and skipping blank lines.

    A line is valid if it is a JSON object whose date is missing, null or a valid yyyy-MM-dd date.
    Event fields and `extra_fields` are extracted by exact name, with non-string values read as
    JSON text. Invalid lines are stored verbatim in `corrupt_record`, with all parsed fields set
    to null.
    """
    names = [*EVENT_COLUMNS, *extra_fields]
    parsed = with_json_texts(
        lines.filter(~is_blank(RAW_LINE)), "_sent", RAW_LINE, names
    )
    return _validate_records(parsed, {name: col("_sent")[name] for name in names})


def parse_events_with_extra_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse like `parse_events`, keeping all extra fields. These never make a line corrupt.

    Each field in `schema` gets a typed column, null on a type mismatch. The `sent_fields` map
    preserves the raw JSON of every non-null extra field, whether or not it is in the schema, so
    type mismatches and later type widening lose no data.
    """
    payload = col("_sent")
    extra_fields = (field for field in schema if field.name not in EVENT_COLUMNS)
    extra_schema = StructType(
        [
            StructField(field.name, to_parquet_compatible_type(field.dataType))
            for field in extra_fields
        ]
    )
    output_schema = disambiguate_field_names(
        extra_schema,
        [*_RESERVED_COLUMNS, *EVENT_COLUMNS, *lines.drop(RAW_LINE).columns],
    )
    typed_columns = {
        column.name: cast_json(payload[field.name], field.dataType).cast(
            column.dataType
        )
        for field, column in zip(extra_schema, output_schema, strict=True)
    }
    extra_values = map_filter(
        payload, lambda name, value: ~name.isin(*EVENT_COLUMNS) & value.isNotNull()
    )
    raw_values = transform_values(extra_values, lambda _, value: json_source(value))
    parsed = with_json_members(lines.filter(~is_blank(RAW_LINE)), "_sent", RAW_LINE)
    return _validate_from_raw_values(parsed, typed_columns | {SENT_FIELDS: raw_values})


def get_raw_field(name: str) -> Column:
    """Return an extra field's raw value for use with the `json_text` functions."""
    return json_value(col(SENT_FIELDS)[name])


def drop_corrupt_records(events: DataFrame) -> DataFrame:
    """Filter out corrupt records and drop the `corrupt_record` column."""
    return events.filter(isnull(CORRUPT_RECORD)).drop(CORRUPT_RECORD)


def parse_valid_events(lines: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Parse raw lines into events, dropping corrupt records."""
    return drop_corrupt_records(parse_events(lines, extra_fields))


def parse_billing_events(lines: DataFrame) -> DataFrame:
    """Parse valid events with `channel`, `billing_cycle` and `billing_amount` (if numeric)."""
    payload = col("_sent")
    fields = [*EVENT_COLUMNS, "channel", "billing"]
    parsed = with_json_values(
        lines.filter(~is_blank(RAW_LINE)), "_sent", RAW_LINE, fields
    )
    return drop_corrupt_records(
        _validate_from_raw_values(
            parsed, extract_billing_columns(payload["channel"], payload["billing"])
        )
    )


def extract_billing_columns(channel: Column, billing: Column) -> dict[str, Column]:
    """Extract the reporting columns from the raw `channel` and `billing` values."""
    return {
        "channel": json_text(channel),
        "billing_cycle": json_text(json_member(billing, "cycle")),
        "billing_amount": json_number(json_member(billing, "amount")).cast("double"),
    }


def top_level_fields(lines: DataFrame) -> DataFrame:
    """Explode each JSON object line into one (`field_name`, `value`) row per top-level field."""
    passthrough_columns = lines.drop(RAW_LINE).columns
    parsed = with_json_members(lines, "_sent", RAW_LINE)
    return parsed.select(
        *passthrough_columns, explode("_sent").alias("field_name", "value")
    )


def _validate_from_raw_values(
    parsed: DataFrame, extra_columns: Mapping[str, Column]
) -> DataFrame:
    event_values = {name: json_text(col("_sent")[name]) for name in EVENT_COLUMNS}
    return _validate_records(parsed, event_values | extra_columns)


def _validate_records(parsed: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Select `values` for valid `_sent` payloads; put other raw lines in `corrupt_record`."""
    event_date = col("_day")
    is_valid = col("_good")
    passthrough_columns = parsed.drop("_sent", RAW_LINE).columns
    columns = (
        when(is_valid, value).alias(name)
        for name, value in {**values, DATE: event_date}.items()
    )
    return (
        parsed.withColumn("_day", parse_iso_date(values[DATE]))
        .withColumn(
            "_good",
            isnotnull("_sent") & (values[DATE].isNull() | event_date.isNotNull()),
        )
        .select(
            *columns,
            when(~is_valid, col(RAW_LINE)).alias(CORRUPT_RECORD),
            *passthrough_columns,
        )
    )
