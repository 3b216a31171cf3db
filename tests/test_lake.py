"""End-to-end tests for the lake pipeline, the gold report and layer validation."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, current_date, datediff, dayofmonth

from tests.support import (
    EVENT_DDL,
    HISTORY_DDL,
    assert_rows,
    corrupt_files,
    fail_once,
    create_df,
    write_landing_file,
    run_sql,
    append_rows,
)
from tierlake import (
    Period,
    Table,
    erase_users,
    published_path,
    read_table,
    refresh_report,
    release_gate,
    run_lake,
    validate_layers,
)
from tierlake.analytics.movements import compute_pending_mrr_impact
from tierlake.errors import CheckFailedError
from tierlake.plans.revenue import refresh_daily_series
from tierlake.plans.validation import reconcile_layers
from tierlake.quality.layers import check_schemas, reconcile_counts, reconcile_mrr
from tierlake.queries.lake import layer_validation_report
from tierlake.queries.lake_sql import LAYER_COUNTS

DAY = date(2026, 3, 1)
JAN = "2026-01-01"

SIGN_UPS = [
    ("101", "Basic", JAN),
    ("102", "Basic", JAN),
    ("103", "Premium", "2026-01-02"),
]
UPGRADE_AND_SIGN_UP = [("101", "Premium", "2026-02-15"), ("104", "Ultra", "2026-02-16")]
HISTORY = [
    ("101", "Basic", JAN, False, "2026-02-15"),
    *((*event, True, None) for event in SIGN_UPS[1:] + UPGRADE_AND_SIGN_UP),
]
FIRST_REPORT = [("Basic", 2, 9.99, 19.98), ("Premium", 1, 19.99, 19.99)]
SECOND_REPORT = [
    ("Basic", 1, 9.99, 9.99),
    ("Premium", 2, 19.99, 39.98),
    ("Ultra", 1, 29.99, 29.99),
]


def read_gold_report(spark, lake):
    return read_table(spark, lake.gold).drop("report_date")


def counts(validation):
    return [row.value for row in validation.report.collect()]


def test_incremental_runs_record_upgrade_history(spark, lake):
    write_landing_file(lake.landing, "1.json", *SIGN_UPS)
    assert counts(run_lake(spark, lake, DAY)) == [3, 3, 3, 0, 2]
    assert_rows(read_gold_report(spark, lake), FIRST_REPORT)

    write_landing_file(lake.landing, "2.json", *UPGRADE_AND_SIGN_UP)
    for _ in range(2):
        validation = run_lake(spark, lake, DAY)
        assert counts(validation) == [5, 5, 4, 1, 3]
        assert_rows(read_table(spark, lake.silver), HISTORY)
        assert_rows(read_gold_report(spark, lake), SECOND_REPORT)
    assert [row.subscription_tier for row in validation.preview] == [
        "Premium",
        "Ultra",
        "Basic",
    ]
    reconcile_layers(spark, lake.bronze, lake.silver, lake.gold, strict=True)


def test_single_run_creates_no_expired_versions_and_keeps_corrupt_lines_in_bronze(
    spark, lake
):
    # The last two lines are intentionally malformed.
    write_landing_file(
        lake.landing,
        "1.json",
        *SIGN_UPS,
        *UPGRADE_AND_SIGN_UP,
        "{",
        ("9", "Ultra", "2026-13-45"),
    )
    assert counts(run_lake(spark, lake, DAY)) == [7, 4, 4, 0, 3]
    assert_rows(read_gold_report(spark, lake), SECOND_REPORT)


def test_audit_records_each_merge_once_after_failure(spark, lake, path, monkeypatch):
    write_landing_file(lake.landing, "1.json", *SIGN_UPS)
    run_lake(spark, lake, DAY, audit_path=path)
    write_landing_file(lake.landing, "2.json", *UPGRADE_AND_SIGN_UP)
    fail_once(monkeypatch, path)
    with pytest.raises(InterruptedError):
        run_lake(spark, lake, DAY, audit_path=path)
    for _ in range(2):
        run_lake(spark, lake, DAY, audit_path=path)
    assert_rows(
        read_table(spark, path),
        [
            (1, 3, 3, 0, 0, 3, 3, 0, 39.97),
            (2, 5, 1, 1, 2, 5, 4, 1, 79.96),
            (3, 5, 0, 0, 4, 5, 4, 1, 79.96),
        ],
    )


def test_run_without_input_files_creates_empty_layers(spark, lake):
    assert counts(run_lake(spark, lake)) == [0, 0, 0, 0, 0]


@pytest.mark.parametrize("layer", ["bronze", "silver", "gold"])
def test_failure_leaves_downstream_layers_unchanged_and_rerun_recovers(
    spark, lake, monkeypatch, layer
):
    write_landing_file(lake.landing, "1.json", *SIGN_UPS)
    run_lake(spark, lake, DAY)
    write_landing_file(lake.landing, "2.json", *UPGRADE_AND_SIGN_UP)
    fail_once(monkeypatch, getattr(lake, layer))
    with pytest.raises(Exception, match="made to stop"):
        run_lake(spark, lake, DAY)
    assert read_table(spark, lake.silver).count() == (5 if layer == "gold" else 3)
    assert_rows(read_gold_report(spark, lake), FIRST_REPORT)

    assert counts(run_lake(spark, lake, DAY)) == [5, 5, 4, 1, 3]
    assert_rows(read_table(spark, lake.silver), HISTORY)
    assert_rows(read_gold_report(spark, lake), SECOND_REPORT)


def test_report_prices_tiers_exactly_and_writes_one_sorted_file(spark, lake):
    active_rows = [
        *[("1", "Premium")] * 7,
        ("2", "basic"),
        ("3", None),
        (None, "Ultra"),
        ("4", "Basic"),
    ]
    inactive_versions = [
        ("5", "Trial", JAN, False, None),
        ("6", "Trial", JAN, None, None),
    ]
    active_versions = [(*row, "2099-01-01", True, None) for row in active_rows]
    append_rows(spark, lake.silver, HISTORY_DDL, active_versions + inactive_versions)
    refresh_report(spark, lake.silver, lake.gold, DAY)
    gold_df = read_table(spark, lake.gold)
    assert len(gold_df.inputFiles()) == 1
    assert gold_df.collect() == [
        (None, 1, 0.0, 0.0, DAY),
        ("Basic", 1, 9.99, 9.99, DAY),
        ("Premium", 7, 19.99, 139.93, DAY),
        ("Ultra", 0, 29.99, 0.0, DAY),
        ("basic", 1, 0.0, 0.0, DAY),
    ]


def test_refresh_overwrites_report_with_custom_prices_and_current_date(spark, lake):
    silver_table = append_rows(
        spark, lake.silver, HISTORY_DDL, [("1", "Basic", JAN, True, None)]
    )
    refresh_report(spark, lake.silver, lake.gold, DAY)
    silver_table.replace(
        create_df(spark, HISTORY_DDL, [("1", "Team", JAN, True, None)])
    )
    refresh_report(spark, lake.silver, lake.gold, prices={"Team": Decimal("120.50")})
    is_recent = datediff(current_date(), "report_date").between(0, 1)
    gold_df = read_table(spark, lake.gold).withColumn("report_date", is_recent)
    assert_rows(gold_df, [("Team", 1, 120.5, 120.5, True)])


def test_daily_series_rerun_overwrites_only_requested_dates(spark, lake, path):
    silver_table = append_rows(
        spark, lake.silver, HISTORY_DDL, [("1", "Basic", JAN, True, None)]
    )
    refresh_daily_series(
        spark, lake.silver, path, Period(date(2026, 1, 1), date(2026, 1, 4))
    )
    silver_table.replace(
        create_df(spark, HISTORY_DDL, [("1", "Ultra", JAN, False, "2026-01-03")])
    )
    refresh_daily_series(
        spark, lake.silver, path, Period(date(2026, 1, 2), date(2026, 1, 3))
    )
    series_df = read_table(spark, path).select(dayofmonth("report_date"), "total_mrr")
    assert_rows(series_df, [(1, 9.99), (2, 29.99), (4, 9.99)])


def test_validation_continues_after_failed_layers_and_reports_errors(spark, lake):
    append_rows(spark, lake.bronze, EVENT_DDL, SIGN_UPS)
    corrupt_files(lake.bronze)
    append_rows(
        spark, lake.silver, HISTORY_DDL, [*HISTORY, (None, None, None, None, None)]
    )
    paths = lake.bronze, lake.silver, lake.gold
    bronze_check, *silver_checks, gold_check = validate_layers(
        spark, *paths
    ).report.collect()
    assert (bronze_check.status, bronze_check.value) == ("FAILED", None)
    assert "FAILED_READ_FILE" in bronze_check.error_text
    assert [row[2:] for row in silver_checks] == [
        (count, "SUCCESS", None) for count in (6, 4, 1)
    ]
    assert "TableNotFoundError" in gold_check.error_text
    with pytest.raises(CheckFailedError, match="gold"):
        validate_layers(spark, *paths, strict=True)


def test_preview_returns_twenty_untruncated_rows(spark, lake):
    append_rows(
        spark,
        lake.silver,
        HISTORY_DDL,
        [("1", f"{n:0500d}", JAN, True, None) for n in range(25)],
    )
    refresh_report(spark, lake.silver, lake.gold, DAY)
    preview = validate_layers(spark, lake.bronze, lake.silver, lake.gold).preview
    assert [row.subscription_tier for row in preview] == [
        f"{n:0500d}" for n in range(20)
    ]


def test_validation_before_and_after_gold_exists(spark, messy_dir):
    [expected] = run_sql(messy_dir, LAYER_COUNTS)
    report = layer_validation_report(spark, messy_dir).collect()
    assert [row.value for row in report] == [*expected[:4], None, *expected]
    assert [row.status for row in report] == ["SUCCESS"] * 4 + ["FAILED"] + [
        "SUCCESS"
    ] * 5
    assert [row.error_text is not None for row in report] == [
        row.value is None for row in report
    ]


def test_schema_check_reports_missing_columns_and_type_mismatches(spark):
    layers = {
        "bronze": create_df(
            spark, "user_id long, subscription_tier string", [(None, " ")]
        )
    }
    assert_rows(
        check_schemas(layers).drop("layer"),
        [
            ("user_id", "bigint", 1, 0, "wrong_type"),
            ("subscription_tier", "string", 0, 1, "incomplete"),
            ("transaction_date", None, None, None, "missing"),
        ],
    )
    with pytest.raises(CheckFailedError, match="wrong_type"):
        check_schemas(layers, strict=True)


def test_strict_reconciliation_detects_stale_report_and_mrr_mismatch(spark):
    bronze_df = create_df(spark, EVENT_DDL, SIGN_UPS + UPGRADE_AND_SIGN_UP)
    silver_df = create_df(spark, HISTORY_DDL, HISTORY)
    schema = "subscription_tier string, total_active_users long, price double, total_mrr double"
    with pytest.raises(CheckFailedError, match="silver_vs_gold"):
        reconcile_counts(
            bronze_df, silver_df, create_df(spark, schema, FIRST_REPORT), strict=True
        )
    incorrect_gold_df = create_df(
        spark, schema, [("Basic", 1, 9.99, 9.98), *SECOND_REPORT[1:]]
    )
    with pytest.raises(CheckFailedError, match="-0.01"):
        reconcile_mrr(bronze_df, incorrect_gold_df, strict=True)


def test_price_keeps_full_precision_until_total_is_computed(spark, lake):
    append_rows(
        spark, lake.silver, HISTORY_DDL, [("1", "Metered", JAN, True, None)] * 10
    )
    refresh_report(
        spark, lake.silver, lake.gold, DAY, {"Metered": Decimal("12345678.004")}
    )
    assert_rows(
        read_gold_report(spark, lake), [("Metered", 10, 12345678.004, 123456780.04)]
    )


def test_published_path_exposes_latest_committed_report_to_parquet_readers(
    spark, lake, monkeypatch
):
    report_path = published_path(lake.gold)

    def assert_published_report(expected):
        assert_rows(spark.read.parquet(report_path).drop("report_date"), expected)
        assert [
            row[:4]
            for row in duckdb.sql(f"FROM '{report_path}/**/*.parquet'").fetchall()
        ] == expected
        assert len(pq.read_table(report_path)) == len(expected)
        assert len(list(Path(report_path).iterdir())) == 1

    write_landing_file(lake.landing, "1.json", *SIGN_UPS)
    run_lake(spark, lake, DAY)
    write_landing_file(lake.landing, "2.json", *UPGRADE_AND_SIGN_UP)
    fail_once(monkeypatch, lake.gold)
    with pytest.raises(InterruptedError):
        run_lake(spark, lake, DAY)
    assert_published_report(FIRST_REPORT)
    run_lake(spark, lake, DAY)
    assert_published_report(SECOND_REPORT)
    assert_rows(
        read_table(spark, lake.gold, version=1).drop("report_date"), FIRST_REPORT
    )


def test_release_gate_tolerates_invalid_input_and_rejects_tampered_layers(spark, lake):
    def get_violation_counts():
        return [row.faults for row in release_gate(spark, lake).collect()]

    # The truncated line is synthetic test data.
    write_landing_file(
        lake.landing, "1.json", *SIGN_UPS, "{", (None, "Basic", JAN), ("9", None, JAN)
    )
    run_lake(spark, lake, DAY, gate=True)
    write_landing_file(
        lake.landing,
        "2.json",
        ("101", None, "2026-02-01"),
        ("9", "Ultra", "2026-02-01"),
    )
    assert get_violation_counts() == [0, 2, 0, 0]
    run_lake(spark, lake, DAY, gate=True)

    gold_table = Table(spark, lake.gold)
    gold_table.replace(
        gold_table.read()
        .drop("report_date")
        .withColumn("total_mrr", col("total_mrr") + 0.01)
    )
    assert get_violation_counts() == [1, 0, 0, 3]
    append_rows(
        spark,
        lake.silver,
        HISTORY_DDL,
        [(user, "Basic", JAN, True, None) for user in ("102", "?")],
    )
    with pytest.raises(CheckFailedError, match="'silver', 'faults': 2"):
        run_lake(spark, lake, DAY, gate=True)
    corrupt_files(lake.bronze)
    assert get_violation_counts() == [0, None, None, 0]


def test_pending_mrr_impact_matches_actual_change_in_gold(spark, lake):
    existing_events = [*SIGN_UPS, ("9", None, JAN)]
    pending_events = [
        *UPGRADE_AND_SIGN_UP,
        ("102", None, "2026-02-01"),
        ("9", "Ultra", "2026-02-01"),
    ]
    totals = []
    for name, events in (("1.json", existing_events), ("2.json", pending_events)):
        write_landing_file(lake.landing, name, *events)
        totals.append(
            {
                row.subscription_tier: row.total_mrr
                for row in run_lake(spark, lake).preview
            }
        )
    impact_df = compute_pending_mrr_impact(
        create_df(spark, EVENT_DDL, existing_events),
        create_df(spark, EVENT_DDL, pending_events),
    )
    expected_changes = [
        (tier, round(mrr - totals[0].get(tier, 0), 2))
        for tier, mrr in totals[1].items()
    ]
    assert_rows(impact_df.select("subscription_tier", "mrr_change"), expected_changes)


def test_extra_fields_propagate_to_silver_as_bronze_schema_evolves(spark, lake):
    def make_record(user, tier, month, **extra_fields):
        day = f"2026-0{month}-01"
        return {
            "user_id": user,
            "subscription_tier": tier,
            "transaction_date": day,
            **extra_fields,
        }

    edge_case_fields = {"a.b`": 1, "is_active": "sent", "action": "sent"}
    batches = [
        [
            make_record("1", "Basic", 1),
            make_record("2", "Basic", 1, seats=1, billing={"cycle": "annual"}),
        ],
        [
            make_record("1", "Ultra", 2, seats=2.5, **edge_case_fields),
            make_record("2", "Basic", 2, seats=9),
        ],
        [make_record("3", "Basic", 3, billing={"amount": 5}, action=[1])],
    ]
    for batch_id, records in enumerate(batches):
        write_landing_file(lake.landing, f"{batch_id}.json", *records)
        run_lake(spark, lake, DAY, evolve=True)
    extra_columns = "seats", "billing.*", "`a.b```", "is_active_2", "string(action)"
    assert_rows(
        read_table(spark, lake.silver).selectExpr(
            "user_id", "is_active", *extra_columns
        ),
        [
            ("1", False, None, None, None, None, None, None),
            ("1", True, 2.5, None, None, 1, "sent", "sent"),
            ("2", True, 1.0, "annual", None, None, None, None),
            ("3", True, None, None, 5, None, None, "[1]"),
        ],
    )


@pytest.mark.parametrize("stopped", ["bronze", "silver", "gold"])
def test_erased_user_remains_only_in_directories_listed_for_purge(
    spark, lake, monkeypatch, stopped
):
    for name, events in (("1.json", SIGN_UPS), ("2.json", UPGRADE_AND_SIGN_UP)):
        write_landing_file(lake.landing, name, *events)
        run_lake(spark, lake, DAY)
    users_df = create_df(
        spark, "user_id string", [("101",), ("101",), (" 102",), (None,)]
    )
    fail_once(monkeypatch, getattr(lake, stopped))
    with pytest.raises(InterruptedError):
        erase_users(spark, lake, users_df, DAY)
    dirs_to_purge = erase_users(spark, lake, users_df, DAY)

    files = [
        file
        for layer in (lake.bronze, lake.silver)
        for file in Path(layer).rglob("part-*")
    ]
    retained_files = [
        file for file in files if not str(file).startswith(tuple(dirs_to_purge))
    ]
    remaining_users = {
        user
        for file in retained_files
        for user in pq.ParquetFile(file).read()["user_id"].to_pylist()
    }
    assert remaining_users == {"102", "103", "104"}
    for directory in dirs_to_purge:
        corrupt_files(directory)
    write_landing_file(lake.landing, "3.json", ("105", "Basic", JAN))
    assert counts(run_lake(spark, lake, DAY)) == [4, 4, 4, 0, 3]
