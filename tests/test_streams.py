"""Test that streaming results are independent of micro-batch boundaries and restarts."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from tests.support import (
    LANDED_EVENT_DDL,
    HISTORY_DDL,
    assert_matches_sql,
    assert_rows,
    fail_once,
    create_df,
    get_physical_plan,
    collect_row_counts,
    append_rows,
)
from tierlake import Table, cluster, compact, read_table, recluster, refresh_history
from tierlake.errors import CheckpointMismatchError
from tierlake.functions.dates import count_cutoffs_passed
from tierlake.operators import sieve
from tierlake.queries import streams_sql
from tierlake.schema import HISTORY_COLUMNS
from tierlake.sources.dataset import Dataset
from tierlake.streaming import feed, state, subscribers
from tierlake.streaming.replay import replay_to_folder, replay_to_table
from tierlake.streaming.runner import read_file_stream

# Physical plan node for one scan of a micro-batch.
BATCH_SCAN = "Scan ExistingRDD"

# Jobs that accept input in any order, keyed by the name of their reference SQL.
ORDER_INDEPENDENT_STREAMS = {
    "STREAM_LATEST_TIER": subscribers.upsert_latest_events,
    "STREAM_MRR_BY_TIER": subscribers.maintain_mrr_report,
    "STREAM_ACTIVITY_SPELLS": subscribers.sessionize_activity,
    "STREAM_EVENT_DEDUP": feed.append_distinct_events,
    "STREAM_DAILY_TIER_COUNTS": lambda events, path: feed.count_daily_events(
        events, path, f"{path}2"
    ),
}


@pytest.fixture
def run_with_stops(spark, tmp_path, path, monkeypatch):
    """Return a per-batch job runner that simulates crashes before and after the second commit."""

    def run(job, df, batch_id):
        input_dir = str(tmp_path / "inbox")
        stream = read_file_stream(spark, input_dir, df.schema)
        for batch_index, _ in enumerate(replay_to_folder(df, batch_id, input_dir)):
            if batch_index == 1:
                fail_once(monkeypatch, path)
                with pytest.raises(StreamingQueryException, match="made to stop"):
                    job(stream, path)
                job(stream, path)
                for commit_file in Path(path, "_checkpoint", "commits").glob("*1*"):
                    commit_file.unlink()
            job(stream, path)
        return read_table(spark, path)

    return run


@pytest.fixture
def plans_by_batch(spark, tmp_path, path, monkeypatch):
    """Return a runner that captures a job's plans for each of two batches with a hot user."""
    plans, df_class = [], type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_collect = df_class.collect

    def spy_write(writer, *args, **kwargs):
        plans[-1] += get_physical_plan(writer._df)
        original_write(writer, *args, **kwargs)

    def spy_collect(df):
        plans[-1] += get_physical_plan(df)
        return original_collect(df)

    def run(job):
        users = ["hot"] * 100 + ["1", "2"]
        input_dir = str(tmp_path / "inbox")
        date_by_tier = {"Basic": "2026-01-01", "Ultra": "2026-02-01"}
        events = [
            (user, tier, day, day)
            for user in users
            for tier, day in date_by_tier.items()
        ]
        monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
        monkeypatch.setattr(df_class, "collect", spy_collect)
        for _ in replay_to_folder(
            create_df(spark, LANDED_EVENT_DDL, events), F.month("landed_at"), input_dir
        ):
            plans.append("")
            job(read_file_stream(spark, input_dir, LANDED_EVENT_DDL), path)
        return plans

    return run


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_STREAMS)
def test_results_are_independent_of_input_order_and_restarts(
    spark, messy_dir, run_with_stops, name
):
    events = Dataset(spark, messy_dir).events
    batch_id = pmod(xxhash64(*events.columns), lit(3))
    result = run_with_stops(ORDER_INDEPENDENT_STREAMS[name], events, batch_id)
    reference_sql = getattr(streams_sql, name)
    if name == "STREAM_EVENT_DEDUP":
        # landed_at comes from the first duplicate to arrive, so it depends on input order.
        result = result.drop("landed_at")
        reference_sql = f"SELECT * EXCLUDE landed_at FROM ({reference_sql})"
    assert_matches_sql(result, messy_dir, reference_sql)


def test_removes_duplicates_when_batch_saturates_prefilter(
    spark, messy_dir, run_with_stops, monkeypatch
):
    monkeypatch.setattr(sieve, "_SLOTS", 256)
    events = Dataset(spark, messy_dir).events
    batch_id = pmod(col("_metadata.row_index"), lit(3))
    deduplicated_df = run_with_stops(feed.append_distinct_events, events, batch_id)
    assert collect_row_counts(deduplicated_df.drop("landed_at")) == collect_row_counts(
        events.drop("landed_at").distinct()
    )


def test_distinguishes_late_events_from_duplicates_in_large_batch(
    spark, run_with_stops
):
    initial_events = [
        ("1", "Basic", "2025-01-01"),
        ("2", None, "2025-01-01"),
        (None, "Basic", None),
    ]
    on_time_events = [(str(user), "Ultra", "2026-02-01") for user in range(200)]
    # Spark's hash skips nulls, so the second event's hash collides with an earlier event's.
    late_events = [("1", "Ultra", "2025-01-01"), (None, "2", "2025-01-01")]
    first_batch = [(*event, "2026-01-01 00:00:00") for event in initial_events]
    second_batch = [
        (*event, "2026-02-01 00:00:00")
        for event in initial_events + on_time_events + late_events
    ]
    df = create_df(spark, LANDED_EVENT_DDL, first_batch + second_batch)
    deduplicated_df = run_with_stops(
        feed.append_distinct_events, df, F.month("landed_at")
    )
    assert_rows(deduplicated_df, first_batch + second_batch[len(initial_events) :])


def test_alerts_are_independent_of_batch_boundaries_and_restarts(
    spark, messy_dir, run_with_stops
):
    dataset = Dataset(spark, messy_dir)
    alerts = run_with_stops(
        lambda events, path: subscribers.alert_tier_changes(
            events, dataset.history, path
        ),
        dataset.events,
        count_cutoffs_passed("landed_at", [date(2023, 4, 1), date(2024, 3, 10)]),
    )
    assert_matches_sql(alerts, messy_dir, streams_sql.STREAM_TIER_CHANGE_ALERTS)


def test_alerts_and_state_are_computed_in_one_pass(spark, lake, plans_by_batch):
    history = append_rows(
        spark, lake.silver, HISTORY_DDL, [("1", "Ultra", "2025-01-01", True, None)]
    ).read()
    first_plans, second_plans = plans_by_batch(
        lambda events, path: subscribers.alert_tier_changes(events, history, path)
    )
    # The hot-user scan appears twice in the plan, but runs once and is reused.
    assert (first_plans.count(BATCH_SCAN), second_plans.count(BATCH_SCAN)) == (4, 5)
    assert (
        sum(
            "FileScan" in node and "is_active" in node
            for node in first_plans.splitlines()
        )
        == 1
    )


@pytest.mark.parametrize("copies", [1, 50])
def test_alert_state_tracks_events_that_trigger_no_alert(spark, run_with_stops, copies):
    active_rows = [
        (user, "Basic", "2026-01-01", True, None) for user in ("silent", "silent", None)
    ]
    history = create_df(spark, HISTORY_DDL, active_rows)
    events = [
        ("renewed", "Basic", "2026-01-01", "2026-01-01"),
        ("renewed", "Basic", "2026-01-20", "2026-01-20"),
        ("renewed", "Ultra", "2026-01-02", "2026-01-21"),
        ("renewed", "Ultra", "2026-01-10", "2026-02-01"),
        ("", "Ultra", "2026-01-05", None),
        (None, "Ultra", "2026-02-01", "2026-02-01"),
        ("silent", None, "2099-01-01", "2026-02-01"),
        ("silent", "Ultra", None, "2026-02-01"),
        *(
            (user, "Premium", "2026-03-01", "2026-03-01")
            for user in ("renewed", "silent", "")
        ),
    ]
    alerts = run_with_stops(
        lambda events, path: subscribers.alert_tier_changes(events, history, path),
        create_df(spark, LANDED_EVENT_DDL, events * copies),
        coalesce(F.month("landed_at"), lit(1)),
    )
    tier_changes = [
        ("renewed", "Basic", 10.0),
        ("silent", "Basic", 10.0),
        ("", "Ultra", -10.0),
    ]
    assert_rows(
        alerts,
        [
            (
                user,
                "2026-03-01 00:00:00",
                previous_tier,
                "Premium",
                "2026-03-01",
                mrr_change,
            )
            for user, previous_tier, mrr_change in tier_changes
        ],
    )


def test_sessionization_reads_state_once_and_aggregates_hot_users_while_counting(
    plans_by_batch,
):
    first_plans, second_plans = plans_by_batch(subscribers.sessionize_activity)
    assert (first_plans.count(BATCH_SCAN), second_plans.count(BATCH_SCAN)) == (3, 4)
    assert second_plans.count("LeftSemi") == 1


@pytest.mark.parametrize("copies", [1, 50])
def test_sessionization_counts_duplicates_and_skips_null_user_or_date(
    spark, run_with_stops, copies
):
    events = [
        ("1", "Basic", "2025-01-01", "2026-01-01"),
        ("1", None, "2025-04-01", "2026-01-01"),
        ("", "Basic", "1969-12-31", "2026-01-01"),
        (None, "Basic", "2025-01-01", "2026-02-01"),
        ("1", "Basic", None, "2026-02-01"),
        ("1", "Basic", "2025-02-15", "2026-03-01"),
        ("1", "Basic", "2025-01-01", "2026-03-01"),
        ("", "", "1970-02-15", "2026-03-01"),
    ]
    df = create_df(
        spark,
        LANDED_EVENT_DDL,
        events * copies + [("2", None, "2025-01-01", "2026-03-01")],
    )
    assert_rows(
        run_with_stops(subscribers.sessionize_activity, df, F.month("landed_at")),
        [
            ("1", "2025-01-01", "2025-04-01", 4 * copies),
            ("", "1969-12-31", "1969-12-31", copies),
            ("", "1970-02-15", "1970-02-15", copies),
            ("2", "2025-01-01", "2025-01-01", 1),
        ],
    )


def test_streaming_history_ignores_late_event_older_than_renewal(spark, run_with_stops):
    events = [
        ("1", "Basic", "2026-01-01", "2026-01-01"),
        ("1", "Basic", "2026-03-01", "2026-02-01"),
        ("1", "Premium", "2026-02-01", "2026-03-01"),
        ("2", "Basic", "2026-01-01", "2026-01-01"),
        ("2", "Ultra", "2026-02-01", "2026-02-01"),
    ]
    df = create_df(spark, LANDED_EVENT_DDL, events)
    history = run_with_stops(subscribers.maintain_history, df, F.month("landed_at"))
    assert_rows(
        history.drop("last_seen"),
        [
            ("1", "Basic", "2026-01-01", True, None),
            ("2", "Basic", "2026-01-01", False, "2026-02-01"),
            ("2", "Ultra", "2026-02-01", True, None),
        ],
    )


def test_streaming_history_supports_schema_evolution(spark, tmp_path, path):
    january = "2026-01-01"
    february = "2026-02-01"
    march = "2026-03-01"
    new_columns = {"a.b": create_map(lit("seats"), lit(2)), "last_seen": lit("theirs")}
    batches = [
        (january, {"1": "Basic", "2": "Basic"}, {"channel": lit("web")}),
        (
            february,
            {"1": "Ultra", "2": "Basic"},
            {"channel": lit("app"), **new_columns},
        ),
        (march, {"1": "Ultra", "3": "Basic"}, {}),
    ]
    for day, tiers, extra_columns in batches:
        df = create_df(
            spark, LANDED_EVENT_DDL, [(*event, day, day) for event in tiers.items()]
        )
        df = df.withColumns(extra_columns)
        df.write.parquet(f"{tmp_path}/inbox/{day}")
        subscribers.maintain_history(
            read_file_stream(spark, f"{tmp_path}/inbox", df.schema), path
        )
    passthrough_columns = ["channel", "`a.b`.seats", "last_seen_2"]
    assert_rows(
        read_table(spark, path).select(*HISTORY_COLUMNS, *passthrough_columns),
        [
            ("1", "Basic", january, False, february, "web", None, None),
            ("1", "Ultra", february, True, None, "app", 2, "theirs"),
            ("2", "Basic", january, True, None, "web", None, None),
            ("3", "Basic", march, True, None, None, None, None),
        ],
    )


@pytest.mark.parametrize("name", ["STREAM_LATEST_TIER", "STREAM_ACTIVITY_SPELLS"])
def test_accumulated_updates_are_compacted(
    spark, messy_dir, path, run_with_stops, name
):
    events = Dataset(spark, messy_dir).events
    batch_id = greatest(pmod(xxhash64(*events.columns), lit(30)) - 22, lit(0))
    result = run_with_stops(ORDER_INDEPENDENT_STREAMS[name], events, batch_id)
    assert_matches_sql(result, messy_dir, getattr(streams_sql, name))
    assert len(Table(spark, path).parts) <= 4


@pytest.mark.parametrize(
    "job", ["latest", "history", "report", "spells", "alerts", "distinct"]
)
def test_small_batch_on_large_state_has_low_write_amplification(
    spark, tmp_path, path, job
):
    empty_history = create_df(spark, HISTORY_DDL, [])
    run_job = {
        "latest": subscribers.upsert_latest_events,
        "history": subscribers.maintain_history,
        "report": subscribers.maintain_mrr_report,
        "spells": subscribers.sessionize_activity,
        "alerts": lambda events, path: subscribers.alert_tier_changes(
            events, empty_history, path
        ),
        "distinct": feed.append_distinct_events,
    }[job]
    input_dir = str(tmp_path / "inbox")
    rows_written = []
    for user_count, tier, day in (
        (50_000, "Basic", "2026-01-01"),
        (10, "Ultra", "2026-01-02"),
    ):
        exprs = "string(id)", f"'{tier}'", f"date'{day}'", f"timestamp_ntz'{day}'"
        df = spark.range(user_count).selectExpr(*exprs)
        create_df(spark, LANDED_EVENT_DDL, []).union(df).write.parquet(
            f"{input_dir}/{tier}"
        )
        run_job(read_file_stream(spark, input_dir, LANDED_EVENT_DDL), path)
        rows_written.append(
            sum(pq.read_metadata(file).num_rows for file in Path(path).rglob("part-*"))
        )
    assert rows_written[0] >= 50_000 and 10 <= rows_written[1] - rows_written[0] <= 25


def test_state_is_filtered_to_batch_keys_before_shuffle(spark, path):
    table = Table(spark, path)
    for df in (spark.range(50_000), spark.range(5)):
        state.upsert_rows(table, ["id"], df.withColumn("value", lit(table.version)))
    state_df = state.held_rows(table, spark.range(3, 7), ["id"])
    assert_rows(state_df, [(3, 1), (4, 1), (5, 0), (6, 0)])
    plan = get_physical_plan(state_df)
    assert (
        plan.index("hashpartitioning(id")
        < plan.index("BroadcastHashJoin")
        < plan.index("FileScan")
    )


@pytest.mark.parametrize("streamed", [True, False])
def test_file_rewrites_between_batches_preserve_history_versions(
    spark, tmp_path, lake, streamed
):
    rewrites = [
        compact,
        lambda spark, path: cluster(spark, path, ["user_id"]),
        lambda spark, path: recluster(spark, path, "transaction_date"),
        lambda spark, path: Table(spark, path).replace(read_table(spark, path)),
        compact,
    ]
    days = [f"2026-0{month}-01" for month in range(1, 6)]
    input_dir = str(tmp_path / "inbox")
    for day, rewrite in zip(days, rewrites):
        events = [("1", f"tier {day}", day, day), ("2", "Basic", day, day)]
        if streamed:
            create_df(spark, LANDED_EVENT_DDL, events).write.parquet(
                f"{input_dir}/{day}"
            )
            subscribers.maintain_history(
                read_file_stream(spark, input_dir, LANDED_EVENT_DDL), lake.silver
            )
        else:
            append_rows(spark, lake.bronze, LANDED_EVENT_DDL, events)
            refresh_history(spark, lake.bronze, lake.silver)
        rewrite(spark, lake.silver)
    expected_versions = [
        ("1", f"tier {day}", day, not end, end)
        for day, end in zip(days, [*days[1:], None])
    ]
    history = read_table(spark, lake.silver).drop("last_seen")
    assert_rows(history, [*expected_versions, ("2", "Basic", days[0], True, None)])


def test_stream_rejects_history_table_it_did_not_create(spark, lake):
    append_rows(
        spark, lake.silver, HISTORY_DDL, [("1", "Basic", "2026-01-01", True, None)]
    )
    with pytest.raises(CheckpointMismatchError):
        subscribers.maintain_history(
            read_file_stream(spark, lake.landing, LANDED_EVENT_DDL), lake.silver
        )


def test_events_are_either_counted_or_quarantined(spark, tmp_path):
    counted_rows = [
        ("1", None, "2099-12-31", "2026-01-09"),
        (None, "Basic", "2026-01-02", "2026-01-09"),
    ]
    quarantined_rows = [
        ("1", "Basic", day, "2026-01-09 00:00:00") for day in ("2026-01-01", None)
    ]
    df = create_df(spark, LANDED_EVENT_DDL, counted_rows + quarantined_rows)
    df.write.parquet(f"{tmp_path}/inbox")
    stream = read_file_stream(spark, f"{tmp_path}/inbox", df.schema)
    feed.count_daily_events(stream, f"{tmp_path}/counts", f"{tmp_path}/aside")
    expected = [("2099-12-31", None, 1, 1), ("2026-01-02", "Basic", 1, 0)]
    assert_rows(read_table(spark, f"{tmp_path}/counts"), expected)
    assert_rows(read_table(spark, f"{tmp_path}/aside"), quarantined_rows)


def test_replay_rejects_out_of_range_batch_ids(spark, path):
    with pytest.raises(ValueError, match="never be delivered"):
        list(replay_to_table(spark.range(3), col("id"), path, batch_count=2))
