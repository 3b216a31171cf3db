"""Tests for point-in-time lookups on inconsistent history, checked against a brute-force search."""

from datetime import date, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, datediff, lit, struct

from tests.support import HISTORY_DDL, create_df, get_physical_plan
from tierlake import TIER_HISTORY
from tierlake.operators.intervals import (
    join_versions_as_of,
    effective_spans,
    versions_as_of,
)

DAYS = [date(2026, 2, 25) + timedelta(days=offset) for offset in range(10)]
USERS = [None, "a", "b"]

versions = st.tuples(
    st.sampled_from(USERS),
    st.sampled_from([None, "Basic", "Ultra"]),
    st.sampled_from([*DAYS[1:-1], None]),
    st.sampled_from([True, False, None]),
    st.sampled_from([*DAYS[1:-1], None]),
)


def get_version_as_of(history, user, day):
    candidates = [
        (start, tier)
        for version_user, tier, start, _, end in history
        if None not in (user, day, start)
        and version_user == user
        and start <= day < (end or date.max)
    ]
    return max(
        candidates, key=lambda version: (version[0], version[1] or ""), default=None
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(history=st.lists(versions, min_size=15, max_size=40))
def test_as_of_lookups_return_effective_version(spark, history):
    # Duplicate facts skew the join by making user 'a' a hot key.
    facts = [(user, day) for user in USERS for day in [*DAYS, None]] + [
        ("a", DAYS[5])
    ] * 50
    history_df = create_df(spark, HISTORY_DDL, history)
    joined_df = join_versions_as_of(
        create_df(spark, "user_id string, day date", facts),
        history_df,
        TIER_HISTORY,
        "day",
    )
    expected = [(*fact, get_version_as_of(history, *fact)) for fact in facts]
    actual = [
        (user, day, version and tuple(version))
        for user, day, version in joined_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)

    snapshot_df = versions_as_of(history_df, TIER_HISTORY, DAYS[4]).select(
        "user_id", struct("transaction_date", "subscription_tier")
    )
    expected_by_user = {
        user: get_version_as_of(history, user, DAYS[4]) for user in USERS
    }
    assert dict(snapshot_df.collect()) == {
        user: v for user, v in expected_by_user.items() if v
    }


def test_effective_spans_resolves_deeply_nested_intervals(spark):
    # Version i covers days [i, 2n - 1 - i), so it is effective only on its first and last day.
    num_versions, start_date = 5000, date(2000, 1, 1)
    nested_df = spark.range(num_versions).selectExpr(
        "'a'",
        "string(id)",
        f"date_add(date'{start_date}', int(id))",
        "false",
        f"date_add(date'{start_date}', int({2 * num_versions - 1} - id))",
    )
    spans_df = effective_spans(
        create_df(spark, HISTORY_DDL, []).union(nested_df), TIER_HISTORY
    )
    plan = get_physical_plan(spans_df)
    assert "collect_list" not in plan and plan.count("Exchange") == 2
    day_offsets = (datediff(bound, lit(start_date)) for bound in ("since", "until"))
    actual = spans_df.select(
        *day_offsets, col("subscription_tier").cast("int")
    ).collect()
    expected = [
        (day, day + 1, min(day, 2 * num_versions - 2 - day))
        for day in range(2 * num_versions - 1)
    ]
    assert sorted(map(tuple, actual)) == expected
