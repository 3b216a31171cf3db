"""From raw events to the tier that each user held: now, by day and by month end.

Every timeline starts by reducing the events to one per user and day (or month). The windows that
follow therefore see a calendar's worth of rows per user, even for an account that sends a third of
the feed, and they need no shuffle of their own.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    isnotnull,
    lead,
    lit,
    sequence,
    struct,
)

from tierlake.functions.dates import month_number_expr, month_start
from tierlake.operators.scd2 import Dimension, latest_rows, versions_from_observations
from tierlake.operators.skew import Measure, aggregate_within_keys, hot_key_filter
from tierlake.schema import DATE, LANDED_AT, TIER, USER_ID

TIER_HISTORY = Dimension(
    keys=(USER_ID,), tracked=(TIER,), effective=DATE, tie_breakers=(LANDED_AT,)
)

MONTH = "month"
NEXT_MONTH = "next_month"


def get_event_order_columns(events: DataFrame) -> list[str]:
    """The columns that make one event later than another: date, arrival if recorded, then tier."""
    return [name for name in (DATE, LANDED_AT, TIER) if name in events.columns]


def user_window(*order_by: str) -> WindowSpec:
    return Window.partitionBy(USER_ID).orderBy(*order_by)


def detect_hot_users(events: DataFrame) -> Column:
    """True for the accounts that flood the feed. Runs a job that reads only the ids."""
    return hot_key_filter(events, [USER_ID])


def filter_complete_events(events: DataFrame, through: date | None = None) -> DataFrame:
    """The rows that have a user, a tier and a date, the date being no later than `through`."""
    dated = isnotnull(DATE) if through is None else col(DATE) <= through
    return events.filter(isnotnull(USER_ID) & isnotnull(TIER) & dated)


def get_latest_events(events: DataFrame) -> DataFrame:
    """Each user's latest event, even if its tier or date is null."""
    return latest_rows(events, TIER_HISTORY)


def get_end_of_day_tiers(events: DataFrame, through: date | None = None) -> DataFrame:
    """The tier that each user ended the day on, for each date with a complete event."""
    last_of_day = {"event": (F.max, struct(*get_event_order_columns(events)[1:]))}
    complete = filter_complete_events(events, through)
    days = aggregate_within_keys(
        complete, [USER_ID], [DATE], last_of_day, detect_hot_users(events)
    )
    return days.select(USER_ID, f"event.{TIER}", DATE)


def build_tier_history(events: DataFrame, through: date | None = None) -> DataFrame:
    """Every user's whole history, late events included, however the refresh runs were timed."""
    return versions_from_observations(
        get_end_of_day_tiers(events, through), TIER_HISTORY
    )


def build_month_end_spans(
    events: DataFrame, months: range, **totals: Measure
) -> DataFrame:
    """Each user's last event of a `MONTH`, whose tier holds at all month ends before `NEXT_MONTH`.

    Events before `months` count towards the first month. `totals` are further measures over the
    events of the user and month.
    """
    monthly = aggregate_within_keys(
        filter_complete_events(events).filter(
            col(DATE) < month_start(lit(months.stop))
        ),
        [USER_ID],
        [greatest(month_number_expr(DATE), lit(months.start)).alias(MONTH)],
        {"event": (F.max, struct(*get_event_order_columns(events))), **totals},
        detect_hot_users(events),
    )
    next_month = lead(MONTH, 1, months.stop).over(user_window(MONTH)).alias(NEXT_MONTH)
    return monthly.select(
        USER_ID, MONTH, f"event.{TIER}", f"event.{DATE}", *totals, next_month
    )


def each_month(spans: DataFrame) -> DataFrame:
    """Repeat each of `month_end_spans` for every month at whose end it holds."""
    months = sequence(MONTH, col(NEXT_MONTH) - 1)
    return spans.withColumn(MONTH, explode(months)).drop(NEXT_MONTH)


def group_by_month(rows: DataFrame, months: range) -> GroupedData:
    """Exactly one group for each of `months`; every group gets an extra row of nulls."""
    calendar = rows.sparkSession.range(months.start, months.stop, numPartitions=1)
    padding = calendar.select(col("id").cast("int").alias(MONTH))
    inside = rows.filter(col(MONTH).between(months[0], months[-1]))
    return inside.unionByName(padding, allowMissingColumns=True).groupBy(MONTH)
