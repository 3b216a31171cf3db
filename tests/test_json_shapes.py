"""Tests for field profiling of lines grouped by JSON shape. Malformed lines are synthetic."""

from tests.support import assert_rows, create_df, collect_row_counts
from tierlake.sources import inference
from tierlake.sources.landing import top_level_fields

VALUES = r"""
    0 -0 17 -17 007 -01 1.50 1.05 1. .5 1e5 1E+05 1e 12a tru3 true null [] {} [1,"2",[3.5]]
    8999999999999999999 9223372036854775807 9223372036854775808 -9223372036854775808
    -9223372036854775809 10000000000000000000 {"7":{"b8":9}} "" "12" "é🌟" "a\"b:" "\\" "\q"
    "é" "\u00g9" "open "a":1 "a""b" 'a'
""".split()


def test_lines_with_same_shape_are_parsed_once(spark, monkeypatch):
    parsed_counts = []

    def spy_top_level_fields(lines_df):
        parsed_counts.append(lines_df.count())
        return top_level_fields(lines_df)

    monkeypatch.setattr(inference, "top_level_fields", spy_top_level_fields)
    rows = [
        (f'{{"id": "u{n}", "bill": {{"sum": {n}.{n}, "tax": null}}}}',)
        for n in range(200)
    ]
    profile_df = inference.profile_fields(
        create_df(spark, "raw_line string", rows), depth=4
    )
    assert parsed_counts == [1]
    assert_rows(
        profile_df.selectExpr("array_join(path, '.')", "type", "present", "`null`"),
        [
            ("id", "string", 200, 0),
            ("bill", "struct", 200, 0),
            ("bill.sum", "double", 200, 0),
            ("bill.tax", "void", 200, 200),
        ],
    )


def test_shape_profile_matches_raw_line_profile(spark, monkeypatch):
    raw_lines = [
        f'{{"f{n}" : {value}, "z": "1"}}' for n, value in enumerate([*VALUES, '"a\tb"'])
    ]
    raw_lines += [
        None,
        "",
        "12",
        '{"a": 1} 2',
        '{"a": 1, "a": "x"}',
        f'{{"a": "{"\\n" * 30_000}"}}',
    ]
    lines_df = create_df(spark, "raw_line string", [(line,) for line in raw_lines * 2])

    def collect_profile():
        profile_df = inference.profile_fields(lines_df, depth=4)
        return collect_row_counts(
            profile_df.withColumn("path", profile_df["path"].cast("string"))
        )

    shape_profile = collect_profile()
    monkeypatch.setattr(inference, "json_shape", lambda column: lines_df[column])
    assert shape_profile == collect_profile()
