"""Tests for running jobs through the CLI."""

import pytest

from tests.support import (
    EVENT_DDL,
    LANDED_EVENT_DDL,
    HISTORY_DDL,
    assert_matches_sql,
    assert_rows,
    write_landing_file,
    append_rows,
)
from tierlake import cli, read_table
from tierlake.queries.revenue_sql import MRR_CUBE

JAN = "2026-01-01"
FEB = "2026-02-01"
MAR = "2026-03-01"


@pytest.fixture
def tierlake(spark, monkeypatch):
    """Provide a CLI runner that uses the test Spark session and returns the exit code."""
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_runs_full_pipeline(spark, tierlake, lake, tmp_path, capsys):
    write_landing_file(lake.landing, "1.json", ("1", "Team", "2026-01-01"))
    assert (
        tierlake(
            "run", tmp_path, "--report-date", "2026-02-01", "--price", "Team", "49.5"
        )
        == 0
    )
    assert_rows(read_table(spark, lake.gold), [("Team", 1, 49.5, 49.5, "2026-02-01")])
    assert "total_mrr=49.5" in capsys.readouterr().out


def test_runs_jobs_individually(spark, tierlake, lake, path, capsys):
    layers = lake.bronze, lake.silver, lake.gold
    write_landing_file(
        lake.landing,
        "1.json",
        {"user_id": "1", "subscription_tier": "Basic", "seats": 3},
    )
    assert tierlake("ingest", lake.landing, lake.bronze, "--infer-schema") == 0
    assert tierlake("history", lake.bronze, lake.silver) == 0
    assert tierlake("validate", *layers) == 0
    assert tierlake("validate", *layers, "--strict") == 1
    assert tierlake("report", lake.silver, lake.gold) == 0
    assert tierlake("validate", *layers, "--strict") == 0

    assert_rows(read_table(spark, lake.silver).select("user_id", "seats"), [("1", 3)])
    assert tierlake("gate", lake.gold.removesuffix("/gold"), "--strict") == 0
    assert tierlake("reconcile", *layers, "--strict") == 1
    assert "incomplete" in capsys.readouterr().err
    assert tierlake("repair", lake.silver, path) == 0
    assert read_table(spark, path).count() == 1

    assert tierlake("compact", lake.bronze) == 0
    assert tierlake("cluster", lake.bronze, "user_id", "seats") == 0
    assert tierlake("recluster", lake.bronze, "user_id") == 0
    assert_rows(read_table(spark, lake.bronze).select("user_id", "seats"), [("1", 3)])


def test_missing_table_prints_error_and_exits_nonzero(tierlake, path, capsys):
    assert tierlake("show", path) == 1
    assert "no table at" in capsys.readouterr().err


def test_query_writes_to_output_path(spark, tierlake, messy_dir, path):
    assert tierlake("query", "mrr_cube", messy_dir, "--output", path) == 0
    assert_matches_sql(spark.read.parquet(path), messy_dir, MRR_CUBE)


def test_quarantines_and_replays_invalid_exported_events(
    spark, tierlake, lake, tmp_path
):
    # The corrupt record is synthetic.
    rows = [
        ("1", "Basic", JAN, None),
        ("2", None, JAN, None),
        (None, None, None, "cut off"),
    ]
    append_rows(spark, lake.bronze, f"{EVENT_DDL}, corrupt_record string", rows)
    assert tierlake("export", lake.bronze, lake.landing) == 0
    assert (
        tierlake(
            "quarantine", lake.landing, tmp_path / "accepted", tmp_path / "refused"
        )
        == 0
    )
    assert_rows(read_table(spark, tmp_path / "accepted").select("user_id"), [("1",)])
    assert_rows(
        read_table(spark, tmp_path / "refused").select("reason"), [("no_tier",)]
    )
    fallback_args = "--take", "subscription_tier", "user_id"
    assert (
        tierlake("replay", tmp_path / "accepted", tmp_path / "refused", *fallback_args)
        == 0
    )
    assert_rows(
        read_table(spark, tmp_path / "accepted").select("user_id"), [("1",), ("2",)]
    )


def test_splice_after_backfill_restates_daily_series(spark, tierlake, lake, tmp_path):
    events = [
        ("1", "Basic", JAN, JAN),
        ("1", "Basic", MAR, FEB),
        ("1", "Ultra", FEB, MAR),
    ]
    runs_path, series_path, changes_path = (
        str(tmp_path / name) for name in ("runs", "series", "changes")
    )
    append_rows(spark, lake.bronze, LANDED_EVENT_DDL, events)
    append_rows(
        spark,
        runs_path,
        "started_at timestamp_ntz, outcome string",
        [(JAN, "succeeded")],
    )
    assert tierlake("backfill", lake.bronze, runs_path, lake.silver) == 0
    assert tierlake("series", lake.silver, series_path, "2026-01-31", FEB) == 0
    assert tierlake("splice", lake.bronze, lake.silver) == 0
    assert tierlake("series", lake.silver, series_path, "2026-01-31", FEB) == 0

    assert tierlake("diff", series_path, "--output", changes_path) == 0
    restated_df = spark.read.parquet(changes_path).select(
        "report_date", "total_mrr", "copies_after"
    )
    assert_rows(restated_df, [(FEB, 9.99, 0), (FEB, 29.99, 1)])


def test_merge_accepts_sql_expressions(spark, tierlake, lake, path, capsys):
    target = append_rows(
        spark, path, EVENT_DDL, [("1", "Basic", JAN), ("2", "Basic", MAR)]
    )
    append_rows(spark, lake.bronze, EVENT_DDL, [(user, "Ultra", FEB) for user in "123"])
    match_args = "--on", "target.user_id = source.user_id"
    condition_args = "--update-if", "source.transaction_date > target.transaction_date"
    update_args = "--set", "subscription_tier", "upper(source.subscription_tier)"
    assert (
        tierlake("merge", path, lake.bronze, *match_args, *condition_args, *update_args)
        == 0
    )
    expected = [("1", "ULTRA", JAN), ("2", "Basic", MAR), ("3", "Ultra", FEB)]
    assert_rows(read_table(spark, path), expected)

    assert tierlake("unused", path, "--keep-versions", 1) == 0
    assert capsys.readouterr().out.splitlines() == [target.locate(target.parts[0]).uri]


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        ("latest", "subscription_tier", ["Ultra"]),
        ("history", "is_active", [True]),
        ("spells", "event_count", [3]),
        ("distinct", "subscription_tier", ["Basic", "Ultra"]),
        ("report", "total_mrr", [29.99]),
        ("alerts", "mrr_change", [10.0]),
        ("daily", "event_count", [2, 1]),
        ("quality", "corrupt_share", [0.25] * 7),
    ],
)
def test_streaming_job_processes_landing_files(
    spark, tierlake, lake, path, job, column, expected
):
    # Use future dates so that no event is late. The truncated JSON line is synthetic.
    sign_up = ("1", "Basic", "2099-01-01")
    upgrade = ("1", "Ultra", "2099-02-01")
    write_landing_file(lake.landing, "1.json", sign_up, sign_up, upgrade, "{")
    append_rows(spark, lake.silver, HISTORY_DDL, [("1", "Premium", JAN, True, None)])
    assert tierlake("stream", job, lake.landing, path, "--history", lake.silver) == 0
    assert_rows(
        read_table(spark, path).select(column), [(value,) for value in expected]
    )
