"""Test reports on small inputs with hand-calculated expected results."""

import json
from datetime import date

from tests.support import LANDED_EVENT_DDL, assert_rows, create_df
from tierlake.analytics.arrivals import count_missed_tiers_by_cadence
from tierlake.analytics.billing import compare_billed_to_list_mrr
from tierlake.analytics.journeys import summarize_trial_conversions, summarize_win_backs
from tierlake.analytics.movements import compute_pending_mrr_impact
from tierlake.quality.feed import duplicate_ids, users_blocked_by_future_events
from tierlake.sources.landing import parse_billing_events

JAN = "2026-01-01"
FEB = "2026-02-01"
MAR = "2026-03-01"
TODAY = date(2026, 3, 31)


def create_on_time_events(spark, *events):
    """Create an events DataFrame with ``landed_at`` set to each event's transaction date."""
    return create_df(spark, LANDED_EVENT_DDL, [(*event, event[-1]) for event in events])


def test_user_is_blocked_when_future_dated_event_masks_an_update(spark):
    events = [
        ("frozen", "Ultra", "2099-12-31", JAN),
        ("frozen", "Cancelled", FEB, FEB),
        ("booked ahead", "Basic", JAN, JAN),
        ("booked ahead", "Ultra", "2026-06-01", FEB),
        ("only late", "Ultra", FEB, FEB),
        ("only late", "Basic", JAN, MAR),
    ]
    blocked_df = users_blocked_by_future_events(
        create_df(spark, LANDED_EVENT_DDL, events), TODAY
    )
    assert_rows(
        blocked_df, [("frozen", "Ultra", "2099-12-31", "Cancelled", FEB, 29.99)]
    )


def test_pending_events_change_tiers_unless_older_than_stored_events(spark):
    stored_df = create_on_time_events(
        spark, ("upgrades", "Basic", JAN), ("stays", "Basic", FEB), ("?", None, JAN)
    )
    pending_df = create_on_time_events(
        spark,
        ("upgrades", "Ultra", MAR),
        ("stays", "Ultra", JAN),
        ("joins", "Ultra", MAR),
    )
    assert_rows(
        compute_pending_mrr_impact(stored_df, pending_df),
        [
            ("Basic", 2, 0, 1, 1, -9.99),
            ("Ultra", 0, 2, 0, 2, 59.98),
            (None, 1, 0, 0, 1, 0.0),
        ],
    )


def test_annual_payment_is_amortized_over_twelve_months(spark):
    bills = [
        ("1", {"cycle": "monthly", "amount": 10}),
        ("1", {"cycle": "annual", "amount": 96}),
        ("2", {"cycle": "annual", "amount": "96"}),
        ("3", {"cycle": "weekly", "amount": 3}),
        ("4", "none"),
    ]
    json_lines = [
        json.dumps({"user_id": u, "subscription_tier": "Pro", "billing": b})
        for u, b in bills
    ]
    schema = "line_no long, raw_line string"
    events = parse_billing_events(create_df(spark, schema, enumerate(json_lines)))
    assert_rows(
        compare_billed_to_list_mrr(events, {"Pro": 10}),
        [("Pro", "annual", 1, 10.0, 8.0, -2.0)],
    )


def test_less_frequent_runs_miss_more_tiers(spark):
    days = ("2026-01-05", "2026-01-06", "2026-01-20", FEB)
    events = create_on_time_events(
        spark, *(("1", tier, day) for tier, day in zip("ABAB", days))
    )
    missed_counts = {"day": 0, "week": 1, "month": 2, "quarter": 3}
    assert_rows(
        count_missed_tiers_by_cadence(events),
        [(cadence, 4, n, n / 4) for cadence, n in missed_counts.items()],
    )


def test_summarizes_trial_conversions_and_win_backs(spark):
    events = create_on_time_events(
        spark,
        *(
            ("converts", "Trial", JAN),
            ("converts", "Premium", FEB),
            ("does not", "Trial", JAN),
        ),
        *(
            ("returns", "Basic", JAN),
            ("returns", "Paused", FEB),
            ("returns", "Ultra", MAR),
        ),
    )
    assert_rows(
        summarize_trial_conversions(events, TODAY), [(JAN, 2, 1, 1, 31.0, 19.99)]
    )
    assert_rows(
        summarize_win_backs(events, TODAY), [(FEB, "Paused", 1, 9.99, 1, 29.99, 28.0)]
    )


def test_duplicate_ids_keeps_variant_with_latest_event(spark):
    events = create_on_time_events(
        spark, ("7", "Basic", FEB), (" 007", "Ultra", JAN), ("70", "Basic", JAN)
    )
    assert_rows(duplicate_ids(events), [(" 007", "7", "Ultra", 29.99)])
