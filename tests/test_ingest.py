"""Tests for exactly-once ingestion of landing files into bronze. Malformed lines are synthetic."""

import os
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, get, size, substring_index
from pyspark.sql.types import StructType

from tests.datasets import write_dataset
from tests.support import (
    EVENT_DDL,
    assert_rows,
    fail_once,
    create_df,
    write_landing_file,
)
from tierlake import (
    Table,
    cluster,
    compact,
    export_events,
    ingest,
    learn_schema,
    read_table,
)
from tierlake.errors import CheckpointMismatchError
from tierlake.plans.quarantine import RepairRules, quarantine_lines, replay_quarantine
from tierlake.queries.ingestion import bronze_schema_evolution, landing_schema_inference
from tierlake.queries.quality import schema_drift_report
from tierlake.sources.inference import ColumnLimits
from tierlake.sources.json_schema import disambiguate_field_names, widen_type
from tierlake.sources.landing import (
    parse_events,
    parse_events_with_extra_fields,
    read_numbered_lines,
)

ANN_EVENT = ("101", "Basic", "2026-01-01")
BOB_EVENT = ("102", "Premium", "2026-01-02")
LINES_DDL = "file_name string, line_no long, raw_line string"


@pytest.fixture
def plain(spark):
    """Return a session with the library's duplicate JSON key setting disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", False)
    return session


def write_one_line_per_month(data_dir, *lines):
    rows = [
        ("file", n, datetime(2025, n, 15), line)
        for n, line in enumerate(lines, start=1)
    ]
    return write_dataset(data_dir, landing_lines=rows)


def read_bronze_events(spark, lake):
    return read_table(spark, lake.bronze).drop("corrupt_record")


def test_ingests_each_file_once_and_treats_resent_file_as_new(spark, lake):
    write_landing_file(lake.landing, "1.json", ANN_EVENT, ending="")
    ingest(spark, lake.landing, lake.bronze)
    ingest(spark, lake.landing, lake.bronze)
    assert_rows(read_bronze_events(spark, lake), [ANN_EVENT])

    write_landing_file(lake.landing, "2.json", BOB_EVENT, ending="\r\n")
    write_landing_file(f"{lake.landing}/resent", "1.json", ANN_EVENT)
    ingest(spark, lake.landing, lake.bronze, max_files_per_batch=1)
    assert_rows(read_bronze_events(spark, lake), [ANN_EVENT, ANN_EVENT, BOB_EVENT])
    assert Table(spark, lake.bronze).version == 3


def test_empty_landing_directory_creates_empty_table(spark, lake):
    ingest(spark, lake.landing, lake.bronze)
    assert_rows(read_bronze_events(spark, lake), [])
    write_landing_file(lake.landing, "1.json", ANN_EVENT)
    ingest(spark, lake.landing, lake.bronze)
    assert_rows(read_bronze_events(spark, lake), [ANN_EVENT])


def test_ingests_file_with_old_mtime_and_records_arrival_time(spark, lake):
    write_landing_file(lake.landing, "new.json", ANN_EVENT)
    ingest(spark, lake.landing, lake.bronze, record_arrival=True)
    write_landing_file(lake.landing, "restored.json", BOB_EVENT)
    mtime = datetime(2020, 5, 6, 7, 8, 9, tzinfo=UTC).timestamp()
    os.utime(f"{lake.landing}/restored.json", (mtime, mtime))
    ingest(spark, lake.landing, lake.bronze, record_arrival=True)
    assert_rows(
        read_bronze_events(spark, lake).filter("user_id = '102'"),
        [(*BOB_EVENT, "2020-05-06 07:08:09")],
    )


def test_failure_before_commit_raises_without_data_loss(spark, lake, monkeypatch):
    write_landing_file(lake.landing, "1.json", ANN_EVENT)
    fail_once(monkeypatch, lake.bronze)
    with pytest.raises(StreamingQueryException, match="made to stop"):
        ingest(spark, lake.landing, lake.bronze)
    write_landing_file(lake.landing, "2.json", BOB_EVENT)
    ingest(spark, lake.landing, lake.bronze)
    assert_rows(read_bronze_events(spark, lake), [ANN_EVENT, BOB_EVENT])


def test_failure_after_commit_does_not_duplicate_rows(spark, lake):
    write_landing_file(lake.landing, "1.json", ANN_EVENT)
    ingest(spark, lake.landing, lake.bronze)
    for commit_file in Path(lake.bronze, "_checkpoint", "commits").iterdir():
        commit_file.unlink()
    ingest(spark, lake.landing, lake.bronze)
    assert_rows(read_bronze_events(spark, lake), [ANN_EVENT])


@pytest.mark.parametrize("lost", ["_checkpoint", "_checkpoint/sources", "_versions"])
def test_rejects_table_with_missing_checkpoint_or_version_log(
    spark, lake, tmp_path, lost
):
    write_landing_file(lake.landing, "1.json", ANN_EVENT)
    ingest(spark, lake.landing, lake.bronze)
    Path(lake.bronze, lost).rename(tmp_path / "elsewhere")
    with pytest.raises(CheckpointMismatchError):
        ingest(spark, lake.landing, lake.bronze)


def test_rejects_table_not_written_by_ingest(spark, lake):
    create_df(spark, EVENT_DDL, [ANN_EVENT]).write.parquet(lake.bronze)
    with pytest.raises(CheckpointMismatchError):
        ingest(spark, lake.landing, lake.bronze)


def test_ingest_resumes_after_compaction(spark, lake):
    for name, event in (("1.json", ANN_EVENT), ("2.json", BOB_EVENT)):
        write_landing_file(lake.landing, name, event)
        ingest(spark, lake.landing, lake.bronze)
    assert compact(spark, lake.bronze).files_rewritten == 2
    write_landing_file(lake.landing, "3.json", ANN_EVENT)
    ingest(spark, lake.landing, lake.bronze)
    assert_rows(read_bronze_events(spark, lake), [ANN_EVENT, ANN_EVENT, BOB_EVENT])


def test_parses_valid_lines_and_flags_corrupt_records(spark):
    valid_lines = {
        "{}": (None, None, None),
        ' {"user_id": 7, "subscription_tier": true} ': ("7", "true", None),
        '{"user_id": " 0\\u0041\\t", "USER_ID": "other"}': (" 0A\t", None, None),
        '{"subscription_tier": ["a"], "transaction_date": null}': (None, '["a"]', None),
        '{"transaction_date": "2024-02-29", "more": {"a": [1]}}': (
            None,
            None,
            "2024-02-29",
        ),
        '\t{"user_id": 9582662617.0, "subscription_tier": 1e999}': (
            "9582662617.0",
            "1e999",
            None,
        ),
        '{"user_id": 12345678901234567.1}': ("12345678901234567.1", None, None),
        '{"user_id": "1.50", "subscription_tier": -0}': ("1.50", "-0", None),
        r'{"user_id": 1, "user_id": {"1:": [1.50, ":\""]}}': (
            r'{"1:":[1.50,":\""]}',
            None,
            None,
        ),
    }
    invalid_dates = (
        '"2026-13-45"',
        '"2025-02-29"',
        '"2025-1-05"',
        '"2025-01-05T00:00"',
        '""',
        "20250105",
    )
    corrupt_lines = [
        *(
            "null",
            "[]",
            "[{}]",
            "{} {}",
            "{},{}",
            '{"a":1},"b":2',
            "{'a': 1}",
            '{"a": NaN}',
            "{",
        ),
        *(
            '{}],"next":[{}',
            '{},{}],"next":[{}',
            '{}],"end":true}',
            "{}]}",
            "{},",
            "{},null",
        ),
        *(
            '{"user_id":"7"},null],"end":true} junk',
            '{"user_id":"7"},null],"end":1} junk',
        ),
        *(
            "{1: 2}",
            '{"a": 01}',
            '{"a": 1.}',
            '{"a": 1.5.5}',
            '{"a": "1}',
            '{"a": -}',
            '{"a": "\\',
        ),
        *(f'{{"user_id": "1", "transaction_date": {day}}}' for day in invalid_dates),
    ]
    lines_df = create_df(
        spark,
        "raw_line string",
        [(line,) for line in [*valid_lines, *corrupt_lines, "", " \t"]],
    )
    expected = [(*event, None) for event in valid_lines.values()] + [
        (None, None, None, line) for line in corrupt_lines
    ]
    assert_rows(parse_events(lines_df), expected)
    assert_rows(
        parse_events_with_extra_fields(lines_df, StructType()).drop("sent_fields"),
        expected,
    )


def test_inferred_schema_is_persisted_and_reused(spark, lake):
    first_record = {
        "user_id": 1,
        "seats": 2,
        "billing": {"amount": 1},
        "mixed": 1,
        "never": None,
    }
    write_landing_file(
        lake.landing,
        "1.json",
        first_record,
        {"billing": {"amount": 1.5}, "mixed": "a"},
        "no object",
    )
    report_df = learn_schema(spark, lake.landing, lake.bronze)
    assert_rows(
        report_df,
        [
            ("user_id", "bigint", 1, 0),
            ("seats", "bigint", 1, 0),
            ("billing", "struct", 2, 0),
            ("mixed", "string", 2, 0),
            ("never", "string", 1, 1),
        ],
    )
    write_landing_file(
        lake.landing, "2.json", {"user_id": "2", "seats": 3, "unknown": 1}
    )
    ingest(spark, lake.landing, lake.bronze)
    bronze_df = read_table(spark, lake.bronze).filter("user_id IS NOT NULL")
    assert "unknown" not in bronze_df.columns
    typed_df = bronze_df.select("user_id", "seats", "billing.amount")
    assert_rows(typed_df, [("1", 2, 1.0), ("2", 3, None)])


def test_schema_evolution_adds_nested_columns_and_widens_types(spark, lake):
    records = [
        {"user_id": "1", "seats": 1},
        {"user_id": "2", "seats": 1.5, "billing": {"cycle": "monthly"}},
        {
            "user_id": "3",
            "billing": {"amount": 5, "cycle": "yearly"},
            "addons": ["vault"],
        },
    ]
    for batch_id, record in enumerate(records):
        write_landing_file(lake.landing, f"{batch_id}.json", record)
        ingest(spark, lake.landing, lake.bronze, evolve=True)
    bronze_df = read_table(spark, lake.bronze)
    assert dict(bronze_df.dtypes)["billing"] == "struct<cycle:string,amount:bigint>"
    assert_rows(
        bronze_df.select("user_id", "seats", "billing.*", get("addons", 0)),
        [
            ("1", 1.0, None, None, None),
            ("2", 1.5, "monthly", None, None),
            ("3", None, "yearly", 5, "vault"),
        ],
    )


def test_source_field_names_do_not_collide_with_internal_columns(spark, lake):
    unreserved = ["_day", "_sent", "_event", "error"]
    reserved = ["corrupt_record", "landed_at", "_metadata"]
    write_landing_file(
        lake.landing,
        "1.json",
        {name: name for name in ["user_id", *unreserved, *reserved]},
    )
    ingest(spark, lake.landing, lake.bronze, evolve=True)
    cluster(spark, lake.bronze, ["user_id"])
    bronze_df = read_table(spark, lake.bronze).select(
        *unreserved, *(f"{name}_2" for name in reserved)
    )
    assert_rows(bronze_df, [(*unreserved, *reserved)])


def test_type_mismatch_preserves_event_and_raw_value(spark, lake):
    write_landing_file(
        lake.landing,
        "1.json",
        {"user_id": "1", "seats": 2, "billing": {"cycle": "annual"}},
    )
    learn_schema(spark, lake.landing, lake.bronze)
    write_landing_file(
        lake.landing,
        "2.json",
        {"user_id": "2", "seats": 2.5, "billing": "none", "new": [1]},
    )
    ingest(spark, lake.landing, lake.bronze)
    bronze_df = read_table(spark, lake.bronze).select(
        "user_id", "seats", "billing.cycle", "sent_fields"
    )
    assert sorted(bronze_df.collect()) == [
        ("1", 2, "annual", {"seats": "2", "billing": '{"cycle":"annual"}'}),
        ("2", None, None, {"seats": "2.5", "billing": '"none"', "new": "[1]"}),
    ]


def test_late_type_inference_keeps_existing_rows_readable(spark, lake):
    for batch_id, (seats, evolve) in enumerate(
        [(None, True), ("many", False), (3, True)]
    ):
        write_landing_file(lake.landing, f"{batch_id}.json", {"seats": seats})
        ingest(spark, lake.landing, lake.bronze, evolve=evolve)
    bronze_df = read_table(spark, lake.bronze).select(
        "seats", col("sent_fields")["seats"]
    )
    assert_rows(bronze_df, [(None, None), (None, '"many"'), (3, "3")])


def test_mixed_types_across_lines_preserve_each_value(plain, tmp_path):
    raw_values = ["5", "9007199254740993", "2.50", '{"a":1}', '{"b":[true]}']
    lines = (
        f'{{"channel": {value}, "billing": {{"cycle": {value}}}}}'
        for value in raw_values
    )
    result_df = bronze_schema_evolution(
        plain, write_one_line_per_month(tmp_path, *lines)
    )
    assert_rows(
        result_df.select("channel", "billing_cycle"), zip(raw_values, raw_values)
    )


def test_duplicate_nested_key_does_not_drop_line(plain, tmp_path):
    line = '{"channel": "web", "billing": {"cycle": "a", "cycle": "b"}}'
    data_dir = write_one_line_per_month(tmp_path, "{}", line)
    expected_fields = [("channel", "string", 1, 0), ("billing", "struct", 1, 0)]
    assert_rows(landing_schema_inference(plain, data_dir), expected_fields)
    evolved_df = bronze_schema_evolution(plain, data_dir).select(
        "channel", "billing_cycle"
    )
    assert_rows(evolved_df, [(None, None), ("web", "b")])
    assert schema_drift_report(plain, data_dir).count() == 2


def test_fields_beyond_column_limit_are_reported_and_preserved(spark, lake):
    record = {f"id{i}": i for i in range(10_001)}
    write_landing_file(lake.landing, "1.json", record, {"id9999": 1})
    limits = ColumnLimits(fields=10)
    assert learn_schema(spark, lake.landing, lake.bronze, limits).count() == len(record)
    ingest(spark, lake.landing, lake.bronze, evolve=True, limits=limits)
    bronze_df = read_table(spark, lake.bronze)
    assert sum(name.startswith("id") for name in bronze_df.columns) == 10
    assert_rows(
        bronze_df.select(size("sent_fields"), "id9999"), [(len(record), 9999), (1, 1)]
    )


def test_wide_or_deeply_nested_fields_fall_back_to_variant(spark, lake):
    for batch_id, ids in enumerate([range(60), range(60, 12_000)]):
        record = {
            "user_id": batch_id,
            "usage": dict.fromkeys(ids, 1),
            "deep": [[[[[batch_id]]]]],
        }
        write_landing_file(lake.landing, f"{batch_id}.json", record)
        ingest(spark, lake.landing, lake.bronze, evolve=True)
    bronze_df = read_table(spark, lake.bronze)
    dtypes = dict(bronze_df.dtypes)
    assert (dtypes["usage"], dtypes["deep"]) == (
        "variant",
        "array<array<array<variant>>>",
    )
    sizes_df = bronze_df.select("user_id", size(col("usage").cast("map<string,int>")))
    assert_rows(sizes_df, [("0", 60), ("1", 11_940)])


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("known", "seen", "widened"),
    [
        ("a bigint", "a double", "a double"),
        ("a void", "a array<string>", "a array<string>"),
        ("a string", "a bigint", "a variant"),
        ("b string", "a string, b void", "b string, a string"),
        (
            "a array<struct<x: bigint>>",
            "a array<struct<x: double>>",
            "a array<struct<x: double>>",
        ),
    ],
)
def test_type_widening(known, seen, widened):
    assert widen_type(*map(StructType.fromDDL, (known, seen))) == StructType.fromDDL(
        widened
    )


def test_disambiguates_field_names_differing_only_in_case():
    schema = StructType().add("note", "string").add("Note", "string").add("", "string")
    assert disambiguate_field_names(schema).names == ["note", "Note_2", "_2"]


def test_exported_events_are_ingested_unchanged(spark, lake):
    first_batch = [ANN_EVENT, ANN_EVENT, (None, None, None), ("", "null", "1970-01-01")]
    second_batch = [
        (" 007 ", 'say "é🌟"\\\n', "2099-12-31"),
        ("x" * 5_000, "\r\t", None),
    ]
    export_events(create_df(spark, EVENT_DDL, first_batch), lake.landing)
    original_contents = {
        file: file.read_bytes() for file in Path(lake.landing).glob("*.json")
    }
    export_events(create_df(spark, EVENT_DDL, second_batch), lake.landing)
    assert all(
        file.read_bytes() == content for file, content in original_contents.items()
    )
    ingest(spark, lake.landing, lake.bronze)
    assert_rows(read_bronze_events(spark, lake), first_batch + second_batch)


def test_line_numbers_are_continuous_across_file_splits(spark, lake):
    lines_by_file = {
        "large.json": [f"line {n}" if n % 7 else "" for n in range(500)],
        "small.json": ["x"],
    }
    for name, lines in lines_by_file.items():
        write_landing_file(lake.landing, name, *lines)
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 300)
    numbered_df = read_numbered_lines(small_split_session, lake.landing)
    assert_rows(
        numbered_df.select(
            substring_index("file_name", "/", -1), "line_no", "raw_line"
        ),
        [
            (name, *line)
            for name, lines in lines_by_file.items()
            for line in enumerate(lines, start=1)
        ],
    )


@pytest.mark.parametrize("stopped", ["accepted", "refused"])
def test_quarantine_resumes_after_failure_without_duplicates(
    spark, tmp_path, monkeypatch, stopped
):
    accepted_path = str(tmp_path / "accepted")
    rejected_path = str(tmp_path / "refused")
    valid_line = (
        '{"user_id": 1, "subscription_tier": "Gold", "transaction_date": "2026-01-01"}'
    )
    lines_df = create_df(
        spark,
        LINES_DDL,
        [("a", 1, valid_line), ("a", 2, valid_line), ("a", 3, " "), ("a", 4, "{}")],
    )
    fail_once(monkeypatch, str(tmp_path / stopped))
    with pytest.raises(InterruptedError):
        quarantine_lines(spark, lines_df, accepted_path, rejected_path)
    quarantine_lines(spark, lines_df, accepted_path, rejected_path)
    quarantine_lines(
        spark,
        lines_df.union(create_df(spark, LINES_DDL, [("b", 1, "cut")])),
        accepted_path,
        rejected_path,
    )

    event = ("1", "Gold", "2026-01-01")
    assert_rows(read_table(spark, accepted_path), [("a", 1, *event), ("a", 2, *event)])
    expected = [("a", 4, "no_user", "{}"), ("b", 1, "not_json_object", "cut")]
    assert_rows(read_table(spark, rejected_path), expected)


@pytest.mark.parametrize("stopped", ["accepted", "refused"])
def test_replay_moves_each_repaired_line_exactly_once(
    spark, tmp_path, monkeypatch, stopped
):
    paths = str(tmp_path / "accepted"), str(tmp_path / "refused")
    repairable_dates = {
        "09/03/2025": "2025-03-09",
        "2025-03-09T02:30:00Z": "2025-03-09",
    }
    unrepairable_dates = [
        "9/03/2025",
        "30/02/2025",
        "2025-03-09T24:00:00Z",
        "2025-03-09t02:30:00z",
        "",
    ]
    line_template = '{{"user_id": 1, "subscription_tier": " ", "plan": "Gold", "transaction_date": "{}"}}'
    rows = [
        (f"{n}", n, line_template.format(day))
        for n, day in enumerate([*repairable_dates, *unrepairable_dates])
    ]
    repair_rules = RepairRules(
        {"subscription_tier": ["plan"]}, ["dd/MM/yyyy", "yyyy-MM-dd'T'HH:mm:ss'Z'"]
    )
    quarantine_lines(spark, create_df(spark, LINES_DDL, rows), *paths)
    fail_once(monkeypatch, str(tmp_path / stopped))
    with pytest.raises(InterruptedError):
        replay_quarantine(spark, *paths, repair_rules)
    replay_quarantine(spark, *paths, repair_rules)
    quarantine_lines(spark, create_df(spark, LINES_DDL, rows), *paths)

    expected = [
        (f"{n}", n, "1", "Gold", day) for n, day in enumerate(repairable_dates.values())
    ]
    assert_rows(read_table(spark, paths[0]), expected)
    assert_rows(read_table(spark, paths[1]).drop("reason"), rows[2:])
