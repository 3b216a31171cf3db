"""Streaming jobs for the event feed: deduplication, daily counts and data quality metrics.

None uses a watermark: a single far-future event would advance it, and Spark would then drop all
normal events as late. The aggregations don't need one, as their state is one row per day (and tier).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    every,
    isnull,
    lit,
    to_date,
    trunc,
    window,
)

from tierlake.operators.sets import union_feeds
from tierlake.operators.sieve import prefilter_by_keys
from tierlake.schema import (
    CORRUPT_RECORD,
    DATE,
    EVENT_COLUMNS,
    LANDED_AT,
    RAW_LINE,
    TIER,
    USER_ID,
)
from tierlake.sources.landing import parse_events
from tierlake.sources.table import Table
from tierlake.streaming.runner import write_stream_to_table


def append_distinct_events(events: DataFrame, distinct_path: str) -> None:
    """Append events deduplicated by user, tier and date, no matter how late a duplicate arrives.

    `dropDuplicates` would copy the table into the state store and shuffle all duplicates of an
    event to one task. Instead, the target table, partitioned by month, serves as the state. Each
    batch reads only its own months and is aggregated only with stored events it might duplicate.
    """
    month = coalesce(trunc(DATE, "month").cast("string"), lit("undated"))

    def append_new_events(table: Table, batch: DataFrame) -> None:
        feeds = {"batch": batch}
        if table.exists:
            # Parts written by other jobs have no label and may contain any month.
            labels = {
                "",
                *(label for [label] in batch.select(month).distinct().collect()),
            }
            existing_events = table.read(
                [part for part in table.parts if part.label in labels]
            )
            feeds["stored"] = prefilter_by_keys(
                existing_events.select(*EVENT_COLUMNS), batch, EVENT_COLUMNS
            )
        new_events = (
            union_feeds(feeds)
            .groupBy(*EVENT_COLUMNS)
            .agg(
                F.min(LANDED_AT).alias(LANDED_AT),
                every(col("origin") == "batch").alias("new"),
            )
            .filter("new")
            .withColumn("month", month)
            .hint("rebalance", "month")
            .drop("new", "month")
        )
        parts = [*table.parts, *table.stage(new_events, month)]
        table.commit(parts, new_events.schema, rows_kept=True)

    write_stream_to_table(events, distinct_path, append_new_events)


def count_daily_events(
    events: DataFrame, counts_path: str, quarantine_path: str, max_delay_days: int = 7
) -> None:
    """Maintain counts by event date and tier, quarantining late or undated rows in a separate table.

    Lateness is measured against each row's own arrival date, so it does not depend on other rows.
    """
    is_on_time = (datediff(to_date(LANDED_AT), DATE) <= max_delay_days).eqNullSafe(True)
    counts = (
        events.filter(is_on_time)
        .groupBy(DATE, TIER)
        .agg(count("*").alias("event_count"), count(USER_ID).alias("events_with_user"))
    )
    write_stream_to_table(events.filter(~is_on_time), quarantine_path, Table.append)
    write_stream_to_table(counts, counts_path, Table.replace, "complete")


def monitor_line_quality(
    lines: DataFrame, quality_path: str, window_days: int = 7
) -> None:
    """Count corrupt lines and lines with no user ID over sliding windows starting each midnight."""
    total_count = count("*")
    corrupt_count = count(CORRUPT_RECORD)
    metrics = (
        parse_events(lines.select(LANDED_AT, RAW_LINE))
        .groupBy(window(LANDED_AT, f"{window_days} days", "1 day"))
        .agg(
            total_count.alias("line_count"),
            corrupt_count.alias("corrupt_lines"),
            count_if(isnull(CORRUPT_RECORD) & isnull(USER_ID)).alias("keyless_lines"),
            (corrupt_count / total_count).alias("corrupt_share"),
        )
        .select(to_date("window.start").alias("window_start"), "*")
        .drop("window")
    )
    write_stream_to_table(metrics, quality_path, Table.replace, "complete")
