"""Tests for merge (upsert): update matched rows, insert unmatched source rows and keep the rest."""

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_rows,
    inject_failure,
    create_df,
    get_physical_plan,
    append_rows,
)
from tierlake import MergeRule, merge_into, read_table
from tierlake.errors import MergeConflictError
from tierlake.operators.merge import merge

STOCK_DDL = "id int, units int, note string"
TARGET_ROWS = [(1, 10, "a"), (1, 50, "b"), (2, 10, "c"), (None, 10, "d")]


@pytest.mark.parametrize("on", [["id"], "target.id = source.id"])
def test_merge_updates_keeps_and_inserts_rows(spark, on):
    rule = MergeRule(
        on=on,
        update={"units": "source.units"},
        update_if="source.units > target.units",
        action_column="action",
    )
    source_df = create_df(spark, "id int, units int", [(1, 20), (3, 30), (None, 40)])
    assert_rows(
        merge(create_df(spark, STOCK_DDL, TARGET_ROWS), source_df, rule),
        [
            (1, 20, "a", "updated"),
            (1, 50, "b", "kept"),
            (2, 10, "c", "kept"),
            (None, 10, "d", "kept"),
            (3, 30, None, "inserted"),
            (None, 40, None, "inserted"),
        ],
    )


def test_supports_column_expressions_and_extra_join_predicates(spark):
    rule = MergeRule(
        on=(col("target.id") == col("source.key")) & (col("target.units") < 20),
        update={"units": col("target.units") + col("source.more")},
        insert={"id": col("source.key"), "note": lit("new")},
        insert_if=col("source.more") > 0,
    )
    source_df = create_df(
        spark, "key long, more long", [(1, 5), (3, 1), (4, 0), (5, None)]
    )
    expected = [(1, 15, "a"), *TARGET_ROWS[1:], (3, None, "new")]
    assert_rows(
        merge(create_df(spark, STOCK_DDL, TARGET_ROWS), source_df, rule), expected
    )


def test_merge_conflict_leaves_target_unchanged(spark, path):
    append_rows(spark, path, STOCK_DDL, TARGET_ROWS)
    rule = MergeRule(on=["id"], update={"units": "source.units"})
    with pytest.raises(MergeConflictError, match="'id': 2"):
        merge_into(
            spark, path, create_df(spark, STOCK_DDL, [(2, 1, "x"), (2, 1, "x")]), rule
        )
    assert_rows(read_table(spark, path), TARGET_ROWS)


def test_unmatched_duplicate_source_keys_do_not_conflict(spark, path):
    append_rows(spark, path, STOCK_DDL, TARGET_ROWS)
    source_rows = [(3, 1, "x"), (3, 1, "x"), (None, 1, "x"), (None, 2, "x")]
    merge_into(
        spark, path, create_df(spark, STOCK_DDL, source_rows), MergeRule(on=["id"])
    )
    assert_rows(read_table(spark, path), TARGET_ROWS + source_rows)


def test_source_failure_leaves_target_unchanged(spark, path):
    append_rows(spark, path, STOCK_DDL, TARGET_ROWS)
    source_df = spark.range(100, numPartitions=4).selectExpr("int(id)")
    with pytest.raises(Exception, match="made to fail"):
        merge_into(
            spark, path, inject_failure(source_df, "id = 99"), MergeRule(on=["id"])
        )
    assert_rows(read_table(spark, path), TARGET_ROWS)


def test_rejects_unknown_update_column(spark):
    df = create_df(spark, STOCK_DDL, TARGET_ROWS)
    with pytest.raises(ValueError, match="price"):
        merge(df, df, MergeRule(on=["id"], update={"price": "1"}))


def test_rejects_non_equi_join_condition(spark):
    df = create_df(spark, STOCK_DDL, TARGET_ROWS)
    with pytest.raises(ValueError, match="equality"):
        merge(df, df, MergeRule(on="target.id < source.id"))


def test_null_keys_bypass_join_unless_condition_is_null_safe(spark, path):
    target_df = append_rows(spark, path, STOCK_DDL, TARGET_ROWS).read()
    source_df = create_df(spark, STOCK_DDL, [(None, 7, "x")])
    update = {"units": "source.units"}
    assert "IsNull(id)" in get_physical_plan(
        merge(target_df, source_df, MergeRule(["id"], update))
    )
    null_safe_df = merge(
        target_df, source_df, MergeRule("target.id <=> source.id", update)
    )
    assert_rows(null_safe_df, [*TARGET_ROWS[:3], (None, 7, "d")])
