"""Per-user tables maintained incrementally from an event stream.

Events can arrive arbitrarily late and inactive users never expire, so no watermark can bound this
state. It is kept in Parquet tables rather than in executor memory. Each batch shuffles and writes
only its own users' rows, pre-aggregates hot users before the shuffle, and rereads no past events.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, isnotnull, lit

from tierlake.analytics.arrivals import get_known_tier_changes
from tierlake.analytics.revenue import USERS, with_prices
from tierlake.analytics.timeline import (
    TIER_HISTORY,
    filter_complete_events,
    detect_hot_users,
    get_latest_events,
    user_window,
)
from tierlake.errors import CheckpointMismatchError
from tierlake.functions.pricing import LIST_PRICES, Prices, round_money, lookup_price
from tierlake.operators.scd2 import (
    LAST_SEEN,
    Dimension,
    active_versions,
    merge_active_versions,
)
from tierlake.operators.skew import aggregate_within_keys
from tierlake.plans.revenue import to_single_partition, publish_report
from tierlake.schema import IS_ACTIVE, DATE, EVENT_COLUMNS, LANDED_AT, TIER, USER_ID
from tierlake.sources.scratch import materialize
from tierlake.sources.table import Table
from tierlake.streaming.runner import write_stream_to_table
from tierlake.streaming.state import held_rows, get_state_table, upsert_rows


def upsert_latest_events(events: DataFrame, latest_path: str) -> None:
    """Upsert each user's latest event. A late-arriving older event never overwrites it."""

    def upsert_batch(latest_table: Table, batch_df: DataFrame) -> None:
        state_df = held_rows(latest_table, batch_df, [USER_ID])
        upsert_rows(
            latest_table,
            [USER_ID],
            get_latest_events(_union_with_state(batch_df, state_df)),
        )

    write_stream_to_table(events, latest_path, upsert_batch)


def maintain_history(
    events: DataFrame, silver_path: str, dimension: Dimension = TIER_HISTORY
) -> None:
    """Merge each batch into the SCD2 history, as if every merge reread all events so far.

    The stream builds the silver table from scratch, and active rows have an extra `last_seen`
    column. Versions retain any additional event columns, including those added on a restart.
    """
    existing_table = Table(events.sparkSession, silver_path)
    if existing_table.exists and LAST_SEEN not in existing_table.schema.names:
        raise CheckpointMismatchError(
            f"{silver_path} has no record of the events that it has seen"
        )

    def merge_batch(silver_table: Table, batch_df: DataFrame) -> None:
        state_df = held_rows(silver_table, batch_df, dimension.keys)
        active_df = None if state_df is None else active_versions(state_df)
        versions_df = merge_active_versions(active_df, batch_df, dimension)
        # Keying on the active flag stops updates from overwriting a closed version in any layer.
        upsert_rows(
            silver_table,
            [*dimension.keys, IS_ACTIVE],
            versions_df,
            settles=~col(IS_ACTIVE),
        )

    write_stream_to_table(events, silver_path, merge_batch)


def maintain_mrr_report(
    events: DataFrame, gold_path: str, prices: Prices = LIST_PRICES
) -> None:
    """Publish the full MRR-by-tier report after each batch, applying deltas for its users only."""

    def update_report(gold_table: Table, batch_df: DataFrame) -> None:
        state_table = get_state_table(gold_table, "latest")
        state_df = _materialize_state(held_rows(state_table, batch_df, [USER_ID]))
        upserted_df = upsert_rows(
            state_table,
            [USER_ID],
            get_latest_events(_union_with_state(batch_df, state_df)),
        )
        deltas_df = upserted_df.select(TIER, lit(1).alias(USERS))
        if state_df is not None:
            deltas_df = deltas_df.union(state_df.select(TIER, lit(-1))).union(
                gold_table.read().select(TIER, USERS)
            )
        counts_df = (
            deltas_df.groupBy(TIER)
            .agg(F.sum(USERS).alias(USERS))
            .filter(col(USERS) > 0)
        )
        report_df = to_single_partition(with_prices(counts_df, prices))
        [part] = gold_table.stage(report_df)
        # Commit last, because a committed batch is never retried.
        publish_report(gold_table, part)
        gold_table.commit([part], report_df.schema, rows_kept=False)

    write_stream_to_table(events, gold_path, update_report)


def alert_tier_changes(
    events: DataFrame,
    history: DataFrame,
    alerts_path: str,
    prices: Prices = LIST_PRICES,
) -> None:
    """Append an alert for each incoming event that changes a user's known tier.

    The active rows of `history` provide the initial state. Batches must arrive in `landed_at`
    order, with equal timestamps in the same batch.
    """

    def append_alerts(alerts_table: Table, batch_df: DataFrame) -> None:
        state_table = get_state_table(alerts_table, "latest")
        state_df = held_rows(state_table, batch_df, [USER_ID])
        if state_df is None:
            state_df = get_latest_events(
                filter_complete_events(active_versions(history)).select(*EVENT_COLUMNS)
            )
        state_df = _materialize_state(state_df)
        # A single sort of the batch produces both the alerts and the state updates.
        updates_df = materialize(
            get_known_tier_changes(batch_df, state_df, with_latest=True), "tier-changes"
        )
        pending_df = _union_with_state(
            updates_df, None if state_table.exists else state_df
        )
        upsert_rows(state_table, [USER_ID], get_latest_events(pending_df))

        mrr_change = lookup_price(TIER, prices) - lookup_price("from_tier", prices)
        changes_df = updates_df.filter(isnotnull("from_tier"))
        alerts_table.append(
            changes_df.select(
                USER_ID,
                LANDED_AT,
                "from_tier",
                col(TIER).alias("to_tier"),
                DATE,
                round_money(mrr_change).alias("mrr_change"),
            )
        )

    write_stream_to_table(events, alerts_path, append_alerts)


def sessionize_activity(
    events: DataFrame, spells_path: str, max_gap_days: int = 45
) -> None:
    """Maintain per-user sessions in which consecutive events are at most `max_gap_days` apart.

    Each new event starts as its own session and is merged with adjacent ones, so a late-arriving
    event can bridge two existing sessions.
    """
    window_spec = user_window("first_date")
    previous_end_date = F.max("last_date").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    measures = {
        "last_date": (F.max, col("last_date")),
        "event_count": (F.sum, col("event_count")),
    }

    def merge_sessions(sessions_table: Table, batch_df: DataFrame) -> None:
        new_sessions_df = batch_df.filter(isnotnull(USER_ID) & isnotnull(DATE)).select(
            USER_ID,
            col(DATE).alias("first_date"),
            col(DATE).alias("last_date"),
            lit(1).alias("event_count"),
        )
        sessions_df = _union_with_state(
            new_sessions_df,
            _materialize_state(held_rows(sessions_table, new_sessions_df, [USER_ID])),
        )
        hot_users = detect_hot_users(batch_df)
        merged_df = (
            aggregate_within_keys(
                sessions_df,
                [USER_ID],
                ["first_date"],
                measures,
                hot_users,
                store_hot=True,
            )
            .withColumn(
                "breaks", datediff("first_date", previous_end_date) > max_gap_days
            )
            .withColumn("spell", count_if("breaks").over(window_spec))
            .groupBy(USER_ID, "spell")
            .agg(
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
                F.sum("event_count").alias("event_count"),
            )
            .drop("spell")
        )
        upsert_rows(sessions_table, [USER_ID], merged_df)

    write_stream_to_table(events, spells_path, merge_sessions)


def _union_with_state(df: DataFrame, state_df: DataFrame | None) -> DataFrame:
    return (
        df if state_df is None else df.unionByName(state_df, allowMissingColumns=True)
    )


def _materialize_state(state_df: DataFrame | None) -> DataFrame | None:
    """Materialize state rows that are used twice, to avoid rescanning the full state table."""
    return None if state_df is None else materialize(state_df, "held-rows")
