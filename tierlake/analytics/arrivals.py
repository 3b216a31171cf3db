"""Arrival-time analytics: when events became known and which run could first process them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    first,
    greatest,
    hour,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    struct,
    to_date,
    trunc,
    when,
)

from tierlake.analytics.timeline import (
    TIER_HISTORY,
    filter_complete_events,
    detect_hot_users,
    user_window,
)
from tierlake.operators.scd2 import versions_from_observations
from tierlake.operators.skew import (
    CLOSING,
    COPIES,
    PRECEDING,
    aggregate_within_keys,
    running_aggregate,
)
from tierlake.schema import DATE, HISTORY_COLUMNS, LANDED_AT, TIER, USER_ID

NEXT_RUN = "next_run"

_BROADCAST_CALENDAR_ROWS = 1_000_000


def get_known_tier_changes(
    events: DataFrame,
    initial_state: DataFrame | None = None,
    *,
    with_latest: bool = False,
) -> DataFrame:
    """Return the events whose arrival set or changed a user's known tier, with their `from_tier`.

    A user's known tier comes from their latest complete event among those that have landed.
    Events with the same `landed_at` arrive as one batch. `initial_state` holds at most one event
    per user, treated as known from the start.

    With `with_latest`, also return each row of `events` that ends up as its user's latest, plus
    up to one more per hour for hot users. Rows that do not change the tier have a null `from_tier`.
    """
    df = filter_complete_events(events).select(
        USER_ID, TIER, DATE, LANDED_AT, lit(True).alias("is_new")
    )
    if initial_state is not None:
        df = df.unionByName(initial_state, allowMissingColumns=True)
    event = struct(DATE, LANDED_AT, TIER)
    previous = col(PRECEDING)
    with_running_max = running_aggregate(
        df,
        [USER_ID],
        # Sort each batch's latest event first so that the others never become the running maximum.
        order_by=["is_new", LANDED_AT, desc(DATE), desc(TIER)],
        blocks=["is_new", *_date_and_hour(LANDED_AT)],
        measure=(F.max, event),
        hot=detect_hot_users(events),
        closing=with_latest,
    )
    is_newer = col("is_new") & (previous.isNull() | (event > previous))
    is_tier_change = isnotnull(LANDED_AT) & (
        previous.isNull() | (col(TIER) != previous[TIER])
    )
    should_include = (
        is_tier_change | (event == col(CLOSING)) if with_latest else is_tier_change
    )
    return with_running_max.filter(is_newer & should_include).select(
        USER_ID,
        LANDED_AT,
        when(is_tier_change, previous[TIER]).alias("from_tier"),
        TIER,
        DATE,
    )


def summarize_lateness_by_day(events: DataFrame, grace_days: int = 1) -> DataFrame:
    """Count late, future-dated and superseded events per landing day.

    A superseded event arrives after a newer event for the same user, so it never reaches an
    incrementally merged history.
    """
    df = events.filter(isnotnull(USER_ID) & isnotnull(DATE)).select(
        USER_ID, LANDED_AT, DATE
    )
    # Dates ascend within an arrival batch, so a later date can only come from an earlier batch.
    latest_date = F.max, col(DATE)
    hot_users = detect_hot_users(events)
    with_running_max = running_aggregate(
        df,
        [USER_ID],
        [LANDED_AT, DATE],
        _date_and_hour(LANDED_AT),
        latest_date,
        hot_users,
    )
    lag_days = datediff(to_date(LANDED_AT), DATE)

    def count_events_where(condition: Column) -> Column:
        return F.sum(when(condition, col(COPIES)).otherwise(0))

    return with_running_max.groupBy(to_date(LANDED_AT).alias("landing_day")).agg(
        F.sum(COPIES).alias("event_count"),
        count_events_where(lag_days > grace_days).alias("late_events"),
        count_events_where(lag_days < 0).alias("future_events"),
        count_events_where(col(PRECEDING) > col(DATE)).alias("superseded_events"),
        F.max(lag_days).alias("max_lag_days"),
    )


def with_next_run(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Add `NEXT_RUN`: the start of the first successful run at or after `landed_at`, or null.

    Each run is exploded over the landing days it covers, which makes the lookup an equi-join
    against a small calendar: one row per day, plus one per run. The calendar is broadcast if it
    is within the row threshold; otherwise adaptive query execution splits the skewed days.
    """
    run_starts = runs.filter(col("outcome") == "succeeded").select(
        col("started_at").alias(NEXT_RUN)
    )
    covered_days = sequence(
        to_date(coalesce("_previous_run", NEXT_RUN)), to_date(NEXT_RUN)
    )
    calendar = run_starts.withColumn(
        "_previous_run", lag(NEXT_RUN).over(Window.orderBy(NEXT_RUN))
    ).withColumn("_run_day", explode(covered_days))
    if calendar.count() <= _BROADCAST_CALENDAR_ROWS:
        calendar = broadcast(calendar)
    first_run_day = run_starts.agg(F.min(to_date(NEXT_RUN))).scalar()
    join_condition = (
        (col("_day") == col("_run_day"))
        & (col(LANDED_AT) <= col(NEXT_RUN))
        & (isnull("_previous_run") | (col(LANDED_AT) > col("_previous_run")))
    )
    with_join_key = df.withColumn("_day", greatest(to_date(LANDED_AT), first_run_day))
    return with_join_key.join(calendar, join_condition, "left").select(
        *df.columns, NEXT_RUN
    )


def summarize_latency_by_run(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the event count and wait times for each successful run that found new events.

    Long waits show where failed or missing runs left the reports stale. Events that no run has
    processed yet are counted in a row with a null `run_started_at`.
    """
    wait_seconds = (col(NEXT_RUN) - col(LANDED_AT)).cast("long")
    return (
        with_next_run(events.select(LANDED_AT), runs)
        .groupBy(col(NEXT_RUN).alias("run_started_at"))
        .agg(
            count("*").alias("event_count"),
            (avg(wait_seconds) / 3600).alias("mean_wait_hours"),
            (F.max(wait_seconds) / 3600).alias("max_wait_hours"),
        )
    )


def find_unrecorded_tiers(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Return known tiers that were superseded before any successful run could record them.

    This happens exactly when the next change has the same `NEXT_RUN`, so a user's changes
    only need to be compared within the interval between two runs.
    """
    user_run_window = Window.partitionBy(USER_ID, NEXT_RUN).orderBy(LANDED_AT)
    tier_intervals = with_next_run(get_known_tier_changes(events), runs).select(
        USER_ID,
        TIER,
        col(LANDED_AT).alias("known_from"),
        lead(LANDED_AT).over(user_run_window).alias("known_until"),
    )
    return tier_intervals.filter(isnotnull("known_until"))


def count_missed_tiers_by_cadence(events: DataFrame) -> DataFrame:
    """Count the known tiers that daily, weekly, monthly or quarterly runs would miss.

    A run at the end of each period records only a user's last tier in that period. Weeks begin
    on Monday. Use this to weigh the history lost by less frequent runs against the compute saved.
    """
    day = to_date(LANDED_AT)
    periods = {
        "day": day,
        **{unit: trunc(day, unit) for unit in ("week", "month", "quarter")},
    }
    known_count = F.sum("count")
    missed_count = F.sum("count") - count("*")
    return (
        get_known_tier_changes(events)
        .withColumns(periods)
        .unpivot(USER_ID, list(periods), "cadence", "period_start")
        .groupBy(USER_ID, "cadence", "period_start")
        .count()
        .groupBy("cadence")
        .agg(
            known_count.alias("known_tiers"),
            missed_count.alias("missed_tiers"),
            (missed_count / known_count).alias("missed_share"),
        )
    )


def rebuild_history_from_runs(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Rebuild, in a single pass, the SCD2 history that one merge per successful run would produce.

    `opened_at` is the start of the run that opened the version. Events are first deduplicated to
    one per user and run, so a user has at most as many rows as there were runs.
    """
    run_order_window = user_window("opened_at")
    event = col("event")
    latest_per_run = aggregate_within_keys(
        with_next_run(events.filter(isnotnull(USER_ID)), runs).filter(
            isnotnull(NEXT_RUN)
        ),
        [USER_ID],
        [col(NEXT_RUN).alias("opened_at")],
        {"event": (F.max, struct(DATE, LANDED_AT, TIER))},
        detect_hot_users(events),
    )
    window_columns = {
        "event": F.max(event).over(run_order_window),
        "first": first(event).over(run_order_window),
    }
    # The merge is not null-safe: an initial null tier is never replaced, and later nulls are skipped.
    should_apply = (event == col("first")) | (
        event[TIER].isNotNull() & isnotnull(f"first.{TIER}")
    )
    applied_events = latest_per_run.withColumns(window_columns).filter(should_apply)
    observations = applied_events.select(USER_ID, "event.*", "opened_at")
    versions = versions_from_observations(
        observations, TIER_HISTORY, order_by=["opened_at"]
    )
    return versions.select(*HISTORY_COLUMNS, "opened_at")


def _date_and_hour(timestamp_col: str) -> list[Column]:
    return [to_date(timestamp_col), hour(timestamp_col)]
