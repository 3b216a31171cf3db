"""Integrity checks and repairs for the stored SCD Type 2 tier history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    last,
    lead,
    struct,
    when,
)

from tierlake.analytics.timeline import (
    TIER_HISTORY,
    filter_complete_events,
    get_event_order_columns,
    detect_hot_users,
    user_window,
)
from tierlake.functions.dates import open_end_sentinel
from tierlake.operators.latest import latest_per_key
from tierlake.operators.scd2 import versions_from_observations
from tierlake.operators.sets import union_feeds
from tierlake.operators.skew import aggregate_within_keys
from tierlake.schema import (
    IS_ACTIVE,
    DATE,
    END_DATE,
    EVENT_COLUMNS,
    HISTORY_COLUMNS,
    TIER,
    USER_ID,
)


def history_violations(history: DataFrame) -> DataFrame:
    """Count SCD Type 2 violations, returning one row per user and violated rule.

    Gaps and overlaps are counted between adjacent rows in (start, end) order, without sorting the
    individual rows. Among rows with the same start date, all but the one that ends last are
    followed by that same start date, so counting them is enough. Only the last one is compared
    with the user's next start date.
    """
    is_active, start = col(IS_ACTIVE), col(DATE)
    end = coalesce(END_DATE, open_end_sentinel())
    row_violations = {
        "null_flag": is_active.isNull(),
        "null_start": start.isNull(),
        "active_with_end": is_active & isnotnull(END_DATE),
        "expired_without_end": ~is_active & isnull(END_DATE),
        "ends_before_start": end < start,
    }
    stats_by_start = (
        history.groupBy(USER_ID, DATE)
        .agg(
            F.count("*").alias("rows"),
            count_if(is_active).alias("active_rows"),
            count_if(end > start).alias("ends_after_start"),
            F.max(end).alias("last_end"),
            *(
                count_if(condition).alias(rule)
                for rule, condition in row_violations.items()
            ),
        )
        .withColumn("next_start", lead(DATE).over(user_window(DATE)))
    )
    last_end = when(start.isNotNull(), col("last_end"))
    next_start = col("next_start")
    active_rows = F.sum("active_rows")
    same_start_gaps = F.sum("ends_before_start") - count_if(last_end < start)
    same_start_overlaps = F.sum("ends_after_start") - count_if(last_end > start)
    violation_counts = {
        **{rule: F.sum(rule) for rule in row_violations},
        "extra_active": active_rows - 1,
        "no_active": (active_rows == 0).cast("long"),
        "gap": same_start_gaps + count_if(last_end < next_start),
        "overlap": same_start_overlaps + count_if(last_end > next_start),
        "null_user": F.sum("rows"),
    }
    return (
        stats_by_start.groupBy(USER_ID)
        .agg(*(count.alias(rule) for rule, count in violation_counts.items()))
        .unpivot(USER_ID, list(violation_counts), "fault", "fault_count")
        .filter(
            (col("fault_count") > 0)
            & (isnull(USER_ID) == (col("fault") == "null_user"))
        )
    )


def unrepairable_versions(history: DataFrame) -> DataFrame:
    """Return rows that cannot be repaired because their user id or start date is null."""
    return history.filter(isnull(USER_ID) | isnull(DATE))


def repaired_history(history: DataFrame) -> DataFrame:
    """Remove duplicates, gaps and overlaps, leaving at most one active row per user.

    Rows with the same start date are deduplicated by preferring an active row, then the latest end
    date, then the greatest tier. Each version ends where the next starts. The last stays open
    unless the user's last row was validly expired. The repair is idempotent.
    """
    repairable_df = history.filter(isnotnull(USER_ID) & isnotnull(DATE)).select(
        *EVENT_COLUMNS,
        col(IS_ACTIVE).alias("flag"),
        coalesce(END_DATE, open_end_sentinel()).alias("stored_end"),
    )
    stored_end = col("stored_end")
    is_expired = (
        ~col("flag") & (stored_end > col(DATE)) & (stored_end < open_end_sentinel())
    )
    full_window = user_window(DATE).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    deduped_df = latest_per_key(
        repairable_df, [USER_ID, DATE], ["flag", "stored_end", TIER]
    ).withColumn("left_on", last(when(is_expired, stored_end)).over(full_window))
    end = coalesce(END_DATE, "left_on")
    versions = versions_from_observations(deduped_df, TIER_HISTORY)
    return versions.select(
        *EVENT_COLUMNS, end.isNull().alias(IS_ACTIVE), end.alias(END_DATE)
    )


def spliced_history(history: DataFrame, events: DataFrame) -> DataFrame:
    """Rebuild the history from its version start dates and all events, including late arrivals.

    An event overrides a stored row with the same date. `origin` gives the source of each version.
    """
    order_cols = get_event_order_columns(events)
    feeds = {
        "event": events.select(USER_ID, *order_cols),
        "silver": history.select(*EVENT_COLUMNS),
    }
    priority = struct((col("origin") == "event").alias("is_event"), *order_cols[1:])
    combined_df = union_feeds(feeds)
    measures = {"winner": (F.max, priority)}
    deduped_df = aggregate_within_keys(
        filter_complete_events(combined_df),
        [USER_ID],
        [DATE],
        measures,
        detect_hot_users(combined_df),
    )
    daily_df = deduped_df.select(
        USER_ID,
        f"winner.{TIER}",
        DATE,
        when(col("winner.is_event"), "event").otherwise("silver").alias("origin"),
    )
    return versions_from_observations(daily_df, TIER_HISTORY).select(
        *HISTORY_COLUMNS, "origin"
    )
