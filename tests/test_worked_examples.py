"""Test reports on a small set of subscribers against hand-calculated expected values."""

import json
from datetime import date

import pytest

from tests.support import (
    LANDED_EVENT_DDL,
    HISTORY_DDL,
    assert_rows,
    create_df,
    collect_row_counts,
)
from tierlake import Period
from tierlake.analytics import (
    arrivals,
    billing,
    journeys,
    movements,
    price_books,
    revenue,
)
from tierlake.models import behaviour, forecast
from tierlake.quality import feed
from tierlake.sources.landing import parse_billing_events

QUARTER = Period(date(2026, 1, 1), date(2026, 3, 31))

# Ann upgrades. Bob churns and reactivates. Cat's downgrade arrives a month late. Dan tries Ultra.
EVENTS = [
    ("ann", "Basic", "2025-12-10", "2025-12-10"),
    ("ann", "Ultra", "2026-02-01", "2026-02-01"),
    ("bob", "Premium", "2026-01-01", "2026-01-01"),
    ("bob", "Cancelled", "2026-02-15", "2026-02-15"),
    ("bob", "Basic", "2026-03-01", "2026-03-01"),
    ("cat", "Premium", "2026-01-01", "2026-01-01"),
    ("cat", "Basic", "2026-02-01", "2026-03-01"),
    ("dan", "Trial", "2026-03-01", "2026-03-01"),
    ("dan", "Ultra", "2026-03-10", "2026-03-10"),
    ("dan", "Trial", "2026-03-13", "2026-03-13"),
    (None, "Ultra", "2026-01-01", "2026-01-01"),
]


@pytest.fixture(scope="module")
def events(spark):
    return create_df(spark, LANDED_EVENT_DDL, EVENTS)


def assert_close(result, expected):
    actual = sorted(collect_row_counts(result).elements())
    assert actual == [pytest.approx(row) for row in sorted(expected)]


def test_mrr_movements_assign_each_change_to_one_category(events):
    assert_rows(
        movements.compute_monthly_mrr_movements(events, QUARTER),
        [
            ("2026-01-01", 9.99, 39.98, 0, 0, 0, 0, 49.97),
            ("2026-02-01", 49.97, 0, 0, 20, -10, -19.99, 39.98),
            ("2026-03-01", 39.98, 0, 9.99, 0, 0, 0, 49.97),
        ],
    )


def test_late_downgrade_restates_mrr_for_one_month(events):
    assert_rows(
        movements.restated_mrr(events, QUARTER),
        [
            ("2026-01-31", 49.97, 49.97, 0, 0),
            ("2026-02-28", 49.98, 39.98, -10, 1),
            ("2026-03-31", 49.97, 49.97, 0, 0),
        ],
    )


def test_cohort_retention_starts_in_cohort_month(events):
    assert_rows(
        movements.compute_cohort_retention(events, QUARTER),
        [
            ("2025-12-01", "2026-01-31", 1, 1, 1, 9.99, 1),
            ("2025-12-01", "2026-02-28", 2, 1, 1, 29.99, 1),
            ("2025-12-01", "2026-03-31", 3, 1, 1, 29.99, 1),
            ("2026-01-01", "2026-01-31", 0, 2, 2, 39.98, 1),
            ("2026-01-01", "2026-02-28", 1, 2, 1, 9.99, 0.5),
            ("2026-01-01", "2026-03-31", 2, 2, 2, 19.98, 1),
            ("2026-03-01", "2026-03-31", 0, 1, 0, 0, 0),
        ],
    )


def test_upgrade_counts_towards_net_but_not_gross_retention(events):
    assert_close(
        movements.compute_yearly_retention(
            events, Period(date(2026, 11, 1), date(2027, 1, 31))
        ),
        [
            ("2026-11-30", 0, 0, 0, 0, None, None),
            ("2026-12-31", 1, 9.99, 29.99, 9.99, 29.99 / 9.99, 1),
            ("2027-01-31", 3, 49.97, 49.97, 29.97, 1, 29.97 / 49.97),
        ],
    )


def test_survival_curves_censor_active_subscribers(events):
    survival = journeys.compute_survival_curves(events, QUARTER.last)
    assert_rows(survival, [("Premium", 45, 2, 1, 0.5), ("Ultra", 3, 1, 1, 0)])


def test_reports_tier_transitions_and_reversals(events):
    assert_rows(
        journeys.summarize_tier_transitions(events),
        [
            ("2026-02-01", "Basic", "Ultra", "upgrade", 1, 1, 20),
            ("2026-02-01", "Premium", "Cancelled", "downgrade", 1, 1, -19.99),
            ("2026-02-01", "Premium", "Basic", "downgrade", 1, 1, -10),
            ("2026-03-01", "Cancelled", "Basic", "upgrade", 1, 1, 9.99),
            ("2026-03-01", "Trial", "Ultra", "upgrade", 1, 1, 29.99),
            ("2026-03-01", "Ultra", "Trial", "downgrade", 1, 1, -29.99),
        ],
    )
    expected_reversals = [("dan", "2026-03-10", "2026-03-13", "Trial", "Ultra", 3)]
    assert_rows(journeys.find_tier_reversals(events, within_days=3), expected_reversals)
    assert_rows(journeys.find_tier_reversals(events, within_days=2), [])


def test_lifetime_revenue_is_prorated_daily(events):
    assert_close(
        journeys.compute_user_lifetimes(events, QUARTER),
        [
            ("ann", "2025-12-10", "Ultra", 1, 0, 90, 9.99 + 2 * 29.99),
            ("bob", "2026-01-01", "Basic", 1, 1, 76, 1.5 * 19.99 + 9.99),
            ("cat", "2026-01-01", "Basic", 0, 1, 90, 19.99 + 2 * 9.99),
            ("dan", "2026-03-01", "Trial", 1, 1, 3, 29.99 * 3 / 31),
        ],
    )


def test_failed_run_does_not_record_tiers(spark, events):
    run_outcomes = {
        "2026-01-01": "succeeded",
        "2026-03-01": "succeeded",
        "2026-03-11": "failed",
    }
    runs = create_df(
        spark, "started_at timestamp_ntz, outcome string", run_outcomes.items()
    )
    assert_rows(
        arrivals.find_unrecorded_tiers(events, runs),
        [
            ("bob", "Cancelled", "2026-02-15 00:00:00", "2026-03-01 00:00:00"),
            ("dan", "Ultra", "2026-03-10 00:00:00", "2026-03-13 00:00:00"),
        ],
    )


def test_forecasts_use_observed_transition_rates(events):
    # From February to March, Basic and Ultra users kept their tier and Other moved to Basic.
    assert_close(
        forecast.project_users(
            events, Period(date(2026, 2, 1), QUARTER.last), months_ahead=1
        ),
        [
            (1, "Basic", 3, 29.97),
            (1, "Premium", 0, 0),
            (1, "Ultra", 1, 29.99),
            (1, "Other", 0, 0),
        ],
    )
    # Over the full quarter, half of the transitions from Basic were to Ultra.
    ultra = 29.99 / (1 - 0.5)
    basic = (9.99 + 0.25 * ultra) / 0.75
    other = 0.5 * basic
    premium = 19.99 + 0.25 * (basic + other)
    assert_close(
        forecast.lifetime_values(events, QUARTER, discount=0.5),
        [
            ("Basic", 0.5, basic),
            ("Premium", 0, premium),
            ("Ultra", 1, ultra),
            ("Other", 0, other),
        ],
    )


def test_linear_trend_matches_least_squares_fit(events):
    # Month-end user counts are 1, 1, 2 for Basic, 2, 0, 0 for Premium and 0, 1, 1 for Ultra.
    assert_close(
        forecast.forecast_linear_trend(events, QUARTER, months_ahead=1),
        [
            ("Basic", "2026-04-30", 9.99 * 7 / 3, 9.99 / 2),
            ("Premium", "2026-04-30", -19.99 * 4 / 3, -19.99),
            ("Ultra", "2026-04-30", 29.99 * 5 / 3, 29.99 / 2),
        ],
    )


def test_revenue_resolves_overlapping_versions_by_latest_start(spark):
    versions = [
        ("1", "Basic", "2026-01-01", True, None),
        ("1", "Ultra", "2026-02-08", None, "2026-02-15"),
    ]
    history = create_df(spark, HISTORY_DDL, versions * 2)
    assert_close(
        revenue.compute_prorated_revenue(
            history, Period(date(2026, 2, 1), date(2026, 2, 28))
        ),
        [
            ("2026-02-01", "Basic", 1, 21, 9.99 * 0.75),
            ("2026-02-01", "Ultra", 1, 7, 29.99 * 0.25),
        ],
    )
    assert_rows(
        revenue.compute_mrr_as_of(history, date(2026, 2, 15)),
        [("Basic", 1, 9.99, 9.99, "2026-02-15")],
    )


def test_top_tier_paths_break_ties_alphabetically(events):
    expected = [(1, "Basic>Ultra", 1, 0.25), (2, "Premium>Basic", 1, 0.25)]
    assert_rows(journeys.get_top_tier_paths(events, count=2), expected)


def test_only_paid_users_past_inactivity_threshold_are_dormant(events):
    expected = [
        ("ann", "Ultra", "2026-02-01", 58, 29.99),
        ("cat", "Basic", "2026-02-01", 58, 9.99),
    ]
    assert_rows(
        journeys.find_dormant_subscribers(events, QUARTER.last, max_days=30), expected
    )


def test_late_event_is_not_necessarily_superseded(events):
    first_of_march = arrivals.summarize_lateness_by_day(events).filter(
        "landing_day = '2026-03-01'"
    )
    assert_rows(first_of_march, [("2026-03-01", 3, 1, 0, 0, 28)])


def test_tenure_percentiles_are_never_interpolated(spark):
    end_dates = (
        "2026-01-01",
        "2026-01-02",
        "2026-01-04",
        "2026-01-11",
        "2025-12-31",
        None,
    )
    history = create_df(
        spark,
        HISTORY_DDL,
        [("1", "Basic", "2026-01-01", False, end) for end in end_dates],
    )
    assert_rows(
        journeys.compute_tenure_percentiles(history), [("Basic", 4, 3.5, 1, 10, 10, 10)]
    )


def test_reports_subtotals_unpriced_tiers_and_price_book_mrr(spark):
    active_rows = [
        ("1", "Basic", "2025-01-01"),
        ("1", "Basic", "2025-07-01"),
        ("2", " ultra", None),
    ]
    history = create_df(spark, HISTORY_DDL, [(*row, True, None) for row in active_rows])
    assert_rows(
        revenue.compute_mrr_subtotals(history).filter("all_tiers"),
        [
            (True, False, None, 2025, 2, 1, 19.98, 19.98),
            (True, False, None, None, 1, 1, 0, 0),
            (True, True, None, None, 3, 2, 19.98, 9.99),
        ],
    )
    assert_rows(revenue.find_unpriced_tiers(history), [(" ultra", 1, "Ultra", 29.99)])
    schema = (
        "price_book string, subscription_tier string, valid_from date, tier_price int"
    )
    price_book = create_df(
        spark,
        schema,
        [("eu", "Basic", "2025-06-01", 8), ("eu", "Basic", "2026-01-01", 9)],
    )
    price_book_mrr = price_books.compute_mrr_by_price_book(
        history, price_book, QUARTER.last
    )
    assert_rows(
        price_book_mrr, [("eu", "Basic", 2, 9, 18, 8), ("eu", " ultra", 1, 0, 0, 0)]
    )


def test_date_conflicts_are_resolved_by_arrival_then_tier(spark, events):
    conflicting_rows = [
        ("ann", "Basic", "2026-02-01", "2026-02-02"),
        ("bob", "Ultra", *["2026-01-01"] * 2),
    ]
    assert_rows(
        feed.conflicting_dates(
            events.union(create_df(spark, LANDED_EVENT_DDL, conflicting_rows))
        ),
        [
            ("ann", "2026-02-01", 2, 2, "Basic", "arrival", True),
            ("bob", "2026-01-01", 2, 2, "Ultra", "tier", False),
        ],
    )


def test_duplicate_files_require_same_lines_with_same_frequencies(spark):
    files = {
        "z": ("2026-01-01", "aab"),
        "y": ("2026-01-02", "aba"),
        "x": ("2026-01-03", "abb"),
    }
    rows = [
        (name, landed_at, line)
        for name, (landed_at, lines) in files.items()
        for line in lines
    ]
    lines = create_df(
        spark, "file_name string, landed_at timestamp_ntz, raw_line string", rows
    )
    assert_rows(feed.duplicate_files(lines), [("y", "z", 3)])


def test_features_and_training_examples_include_old_events(spark):
    days = [f"2021-{month:02d}-01" for month in range(1, 12)]
    rows = [
        ("1", ["Basic", "Cancelled"][i % 2], day, day) for i, day in enumerate(days)
    ]
    examples = behaviour.month_end_examples(
        create_df(spark, LANDED_EVENT_DDL, rows), date(2024, 12, 31), 1
    )
    assert_rows(
        examples.present.select("previous_state", "changes", "lapses"),
        [("Other", 4, 3)],
    )
    assert_rows(examples.past.groupBy().sum("weight"), [(47,)])


def test_billed_amounts_are_neither_rounded_nor_dropped(spark):
    amounts = [("Basic", 0.004), ("Basic", 0.004), ("Ultra", 1e20)]
    lines = [
        (
            json.dumps(
                {
                    "user_id": user_id,
                    "subscription_tier": tier,
                    "billing": {"cycle": "monthly", "amount": amount},
                }
            ),
        )
        for user_id, (tier, amount) in enumerate(amounts)
    ]
    mrr_gaps = billing.compare_billed_to_list_mrr(
        parse_billing_events(create_df(spark, "raw_line string", lines))
    )
    assert_rows(mrr_gaps.select("users", "billed_mrr"), [(2, 0.008), (1, 1e20)])


def test_flags_incorrect_and_uncheckable_billing_amounts(spark):
    cases = [
        (
            {"seats": 2.0, "addons": ["a", None], "discount": 12.5},
            "annual",
            209.79,
            None,
        ),
        ({"discount": 50}, "monthly", 5.005, None),
        ({"discount": 50}, "monthly", 4.99, (4.99, 5.0, "underbilled")),
        (
            {"seats": None, "subscription_tier": "Trial"},
            "monthly",
            0.0051,
            (0.0051, 0, "overbilled"),
        ),
        ({}, "monthly", 1e40, (1e40, 9.99, "overbilled")),
        ({}, "monthly", "9.99", (None, None, "uncheckable")),
        ({}, "weekly", 1, (1, None, "uncheckable")),
        *(
            (invalid_fields, "monthly", 1, (1, None, "uncheckable"))
            for invalid_fields in (
                {"seats": 0},
                {"seats": 1.5},
                {"seats": "2"},
                {"addons": "a"},
                {"discount": 101},
            )
        ),
    ]
    lines = [
        (
            "file",
            line_no,
            json.dumps(
                {
                    "subscription_tier": "Basic",
                    "billing": {"cycle": cycle, "amount": amount},
                }
                | overrides
            ),
        )
        for line_no, (overrides, cycle, amount, _) in enumerate(cases)
    ]
    discrepancies = billing.find_billing_discrepancies(
        create_df(spark, "file_name string, line_no long, raw_line string", lines)
    )
    expected = [(line_no, *case[-1]) for line_no, case in enumerate(cases) if case[-1]]
    assert_rows(
        discrepancies.drop("file_name", "user_id", "subscription_tier"), expected
    )
