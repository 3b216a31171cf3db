"""Tests for creating, merging and correcting the SCD Type 2 tier history."""

from dataclasses import replace
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    EVENT_DDL,
    LANDED_EVENT_DDL,
    HISTORY_DDL,
    assert_rows,
    corrupt_files,
    fail_once,
    create_df,
    collect_row_counts,
    append_rows,
)
from tierlake import TIER_HISTORY, Dimension, Table, read_table, refresh_history
from tierlake.plans.history import (
    backfill_history,
    repair_history,
    splice_late_events,
    stage_refresh,
)
from tierlake.quality.history import history_violations, repaired_history
from tierlake.sources.dataset import Dataset

JAN = "2026-01-01"
FEB = "2026-02-01"
MAR = "2026-03-01"

# One test case per user ID: (events for each of three runs, expected history versions).
CASES = {
    "upgrade": (
        [[("Basic", JAN)], [("Premium", FEB)], []],
        [("Basic", JAN, False, FEB), ("Premium", FEB, True, None)],
    ),
    "renewal": ([[("Basic", JAN)], [("Basic", FEB)], []], [("Basic", JAN, True, None)]),
    "first load": (
        [[("Basic", JAN), ("Ultra", FEB)], [], []],
        [("Ultra", FEB, True, None)],
    ),
    "two changes between runs": (
        [[("Basic", JAN)], [("Premium", FEB), ("Ultra", MAR)], []],
        [("Basic", JAN, False, MAR), ("Ultra", MAR, True, None)],
    ),
    "change undone between runs": (
        [[("Basic", JAN)], [("Premium", FEB), ("Basic", MAR)], []],
        [("Basic", JAN, True, None)],
    ),
    "late event behind a renewal": (
        [[("Basic", JAN)], [("Basic", MAR)], [("Premium", FEB)]],
        [("Basic", JAN, True, None)],
    ),
    "tie on the date": (
        [[("Basic", JAN)], [("Ultra", JAN)], [("Premium", JAN)]],
        [("Basic", JAN, False, JAN), ("Ultra", JAN, True, None)],
    ),
    "change to null": (
        [[("Basic", JAN)], [(None, FEB)], []],
        [("Basic", JAN, True, None)],
    ),
    "change from null": (
        [[(None, JAN)], [("Basic", FEB)], []],
        [(None, JAN, True, None)],
    ),
    "joins late, undated": ([[], [], [("Basic", None)]], [("Basic", None, True, None)]),
    None: ([[("Basic", JAN)], [("Basic", JAN)], []], []),
}


def append_and_refresh(spark, lake, events, dimension=TIER_HISTORY, schema=EVENT_DDL):
    append_rows(spark, lake.bronze, schema, events)
    return refresh_history(spark, lake.bronze, lake.silver, dimension)


def simulate_refreshes(runs):
    """Compute the expected history in plain Python, reprocessing all events on every run."""
    versions, all_events = [], []
    for events in runs:
        all_events += events
        for user in {user for user, _, _ in all_events} - {None}:
            user_events = (event for event in all_events if event[0] == user)
            _, tier, effective_date = max(
                user_events, key=lambda event: (event[2] or "", event[1] or "")
            )
            active_version = next((v for v in versions if v[0] == user and v[3]), None)
            if (
                active_version
                and None not in (tier, active_version[1])
                and tier != active_version[1]
            ):
                active_version[3:] = False, effective_date
            if not active_version or not active_version[3]:
                versions.append([user, tier, effective_date, True, None])
    return map(tuple, versions)


def test_refresh_applies_scd2_rules(spark, lake):
    for run_index in range(3):
        events = [
            (user, *event)
            for user, (runs, _) in CASES.items()
            for event in runs[run_index]
        ]
        append_and_refresh(spark, lake, events)
    expected = [
        (user, *version)
        for user, (_, versions) in CASES.items()
        for version in versions
    ]
    assert_rows(read_table(spark, lake.silver), expected)


events = st.tuples(
    st.sampled_from([None, "", "1", "2", "3"]),
    st.sampled_from([None, "Basic", "Premium", "Ultra"]),
    st.sampled_from([None, JAN, FEB, MAR]),
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(runs=st.lists(st.lists(events, min_size=4, max_size=12), min_size=3, max_size=3))
def test_incremental_refresh_matches_full_reprocessing(spark, tmp_path_factory, runs):
    root = tmp_path_factory.mktemp("lake")
    for batch in runs:
        append_rows(spark, f"{root}/bronze", EVENT_DDL, batch)
        refresh_history(spark, f"{root}/bronze", f"{root}/silver")
    assert_rows(read_table(spark, f"{root}/silver"), simulate_refreshes(runs))


def test_refresh_returns_changes_and_is_idempotent(spark, lake):
    append_and_refresh(spark, lake, [("1", "Basic", JAN), ("2", "Basic", JAN)])
    changes_df = append_and_refresh(
        spark, lake, [("1", "Ultra", FEB), ("2", "Basic", FEB), ("3", None, FEB)]
    )
    assert_rows(changes_df, [("1", "Ultra", FEB, "changed"), ("3", None, FEB, "new")])
    version = Table(spark, lake.silver).version
    assert_rows(refresh_history(spark, lake.bronze, lake.silver), [])
    assert Table(spark, lake.silver).version == version


def test_refresh_does_not_read_processed_events_or_closed_versions(spark, lake):
    append_and_refresh(spark, lake, [("1", "Basic", JAN)])
    append_and_refresh(spark, lake, [("1", "Premium", FEB)])
    corrupt_files(lake.bronze)
    silver = Table(spark, lake.silver)
    closed_part = next(part for part in silver.parts if part.label == "settled")
    corrupt_files(silver.locate(closed_part).uri)

    assert_rows(
        append_and_refresh(spark, lake, [("1", "Ultra", MAR)]),
        [("1", "Ultra", MAR, "changed")],
    )
    assert closed_part in Table(spark, lake.silver).parts


def test_renewal_only_refresh_does_not_rewrite_silver_files(spark, lake):
    append_and_refresh(spark, lake, [("1", "Basic", JAN)])
    files_before = read_table(spark, lake.silver).inputFiles()
    assert_rows(append_and_refresh(spark, lake, [("1", "Basic", FEB)]), [])
    assert read_table(spark, lake.silver).inputFiles() == files_before


def test_refresh_reprocesses_replaced_bronze_table(spark, lake):
    append_and_refresh(spark, lake, [("1", "Ultra", "2099-12-31")])
    Table(spark, lake.bronze).replace(
        create_df(spark, EVENT_DDL, [("1", "Basic", JAN)])
    )
    changes_df = refresh_history(spark, lake.bronze, lake.silver)
    assert_rows(changes_df, [("1", "Basic", JAN, "changed")])


def test_refresh_preserves_all_rows_of_inconsistent_history(spark, lake):
    unchanged_rows = [
        (None, "Basic", JAN, True, None),
        ("expired", "Basic", JAN, False, FEB),
        ("several", "Ultra", JAN, True, None),
        ("several", "Basic", JAN, None, None),
        ("not in bronze", "Basic", JAN, True, None),
    ]
    append_rows(
        spark,
        lake.silver,
        HISTORY_DDL,
        unchanged_rows + [("several", "Basic", JAN, True, None)] * 2,
    )
    append_and_refresh(
        spark, lake, [("expired", "Basic", MAR), ("several", "Ultra", MAR)]
    )
    closed_rows = [("several", "Basic", JAN, False, MAR)] * 2
    inserted_rows = [
        ("expired", "Basic", MAR, True, None),
        ("several", "Ultra", MAR, True, None),
    ]
    assert_rows(
        read_table(spark, lake.silver), unchanged_rows + closed_rows + inserted_rows
    )


def test_unreadable_history_is_not_treated_as_missing(spark, lake):
    create_df(spark, HISTORY_DDL, [("1", "Basic", JAN, False, FEB)]).write.parquet(
        lake.silver
    )
    corrupt_files(lake.silver)
    files_before = sorted(Path(lake.silver).rglob("*"))
    with pytest.raises(Exception, match="(?i)footer|checksum"):
        append_and_refresh(spark, lake, [("1", "Ultra", MAR)])
    assert sorted(Path(lake.silver).rglob("*")) == files_before


def test_staged_refresh_is_not_visible_until_published(spark, lake):
    append_and_refresh(spark, lake, [("1", "Basic", JAN)])
    append_rows(spark, lake.bronze, EVENT_DDL, [("1", "Ultra", FEB)])
    staged = stage_refresh(spark, lake.bronze, lake.silver)
    assert_rows(staged.changes, [("1", "Ultra", FEB, "changed")])
    assert_rows(read_table(spark, lake.silver), [("1", "Basic", JAN, True, None)])
    staged.publish()
    expected = [("1", "Basic", JAN, False, FEB), ("1", "Ultra", FEB, True, None)]
    assert_rows(read_table(spark, lake.silver), expected)


def test_null_safe_comparison_treats_null_as_tier_value(spark, lake):
    dimension = replace(TIER_HISTORY, null_safe=True)
    append_and_refresh(spark, lake, [("1", "Basic", JAN), ("2", None, JAN)], dimension)
    changes_df = append_and_refresh(
        spark, lake, [("1", None, FEB), ("2", None, FEB)], dimension
    )
    assert_rows(changes_df, [("1", None, FEB, "changed")])


def test_supports_custom_keys_and_tracked_columns(spark, lake):
    dimension = Dimension(
        ("team", "app"), ("plan", "seats"), effective="day", carried=("by",)
    )
    schema = "team int, app string, plan string, seats int, by string, day date"
    first_batch = [(1, "mail", "pro", 5, "ann", JAN), (1, "chat", "pro", 5, "ann", JAN)]
    append_and_refresh(
        spark, lake, [*first_batch, (1, None, "pro", 5, "ann", JAN)], dimension, schema
    )
    second_batch = [
        (1, "mail", "pro", 6, "bob", FEB),
        (1, "chat", "pro", 5, "bob", FEB),
    ]
    append_and_refresh(spark, lake, second_batch, dimension, schema)
    expected = [
        (*first_batch[0], False, FEB),
        (*first_batch[1], True, None),
        (*second_batch[0], True, None),
    ]
    assert_rows(read_table(spark, lake.silver), expected)


def test_refresh_resumes_after_backfill(spark, lake):
    backfill_events = [
        ("1", "Basic", JAN, f"{JAN} 10:00"),
        ("1", "Premium", FEB, f"{FEB} 10:00"),
    ]
    append_rows(
        spark,
        lake.bronze,
        LANDED_EVENT_DDL,
        [*backfill_events, ("1", "Ultra", MAR, f"{MAR} 10:00")],
    )
    job_runs = [
        (f"{JAN} 23:00", "succeeded"),
        (f"{FEB} 10:00", "succeeded"),
        (f"{MAR} 23:00", None),
    ]
    runs_df = create_df(spark, "started_at timestamp_ntz, outcome string", job_runs)
    backfill_history(spark, lake.bronze, runs_df, lake.silver)
    refresh_history(spark, lake.bronze, lake.silver)
    assert_rows(
        read_table(spark, lake.silver).drop("opened_at"),
        [
            ("1", "Basic", JAN, False, FEB),
            ("1", "Premium", FEB, False, MAR),
            ("1", "Ultra", MAR, True, None),
        ],
    )


def test_repair_resolves_violations_and_is_idempotent(spark, messy_dir):
    repaired_df = repaired_history(Dataset(spark, messy_dir).history)
    assert {row.fault for row in history_violations(repaired_df).collect()} <= {
        "no_active"
    }
    assert collect_row_counts(repaired_history(repaired_df)) == collect_row_counts(
        repaired_df
    )


def test_retried_repair_quarantines_each_row_exactly_once(
    spark, lake, path, monkeypatch
):
    invalid_rows = [(None, "Basic", JAN, True, None), ("1", "Basic", None, True, None)]
    append_rows(
        spark, lake.silver, HISTORY_DDL, [*invalid_rows, ("1", "Basic", JAN, None, MAR)]
    )
    fail_once(monkeypatch, lake.silver)
    with pytest.raises(InterruptedError):
        repair_history(spark, lake.silver, path)
    repair_history(spark, lake.silver, path)
    assert_rows(read_table(spark, path), invalid_rows)
    assert_rows(read_table(spark, lake.silver), [("1", "Basic", JAN, True, None)])


def test_repair_and_splice_preserve_passthrough_columns(spark, lake, path):
    schema = f"{EVENT_DDL}, channel string"
    first_event = ("1", "Basic", JAN, "web")
    late_event = ("1", "Ultra", FEB, "shop")
    last_event = ("1", "Pro", MAR, "app")
    for events in ([first_event], [late_event, last_event]):
        append_and_refresh(spark, lake, events, schema=schema)
    columns = "user_id", "subscription_tier", "transaction_date", "channel"
    repair_history(spark, lake.silver, path)
    assert_rows(
        read_table(spark, lake.silver).select(*columns), [first_event, last_event]
    )
    splice_late_events(spark, lake.bronze, lake.silver)
    assert_rows(
        read_table(spark, lake.silver).select(*columns),
        [first_event, late_event, last_event],
    )
