"""Forecast MRR from month-end tiers using a linear trend or a Markov chain."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lead, lit, sequence, zeroifnull

from tierlake.analytics.timeline import (
    MONTH,
    NEXT_MONTH,
    each_month,
    build_month_end_spans,
    user_window,
)
from tierlake.functions.dates import Period, month_end
from tierlake.functions.pricing import (
    LIST_PRICES,
    UNPAID_TIER,
    Prices,
    is_paid,
    lookup_price,
    tier_state,
)
from tierlake.schema import TIER
from tierlake.sources.literals import create_literal_df


@dataclass(frozen=True)
class TierMarkovChain:
    """Markov chain of monthly transitions between the paid tiers and a single unpaid state.

    `chances[i, j]` is the transition probability from state i to state j. `users` holds the user
    count per state at the last month end.
    """

    states: list[str]
    prices: np.ndarray
    chances: np.ndarray
    users: np.ndarray

    @classmethod
    def fit(
        cls, events: DataFrame, period: Period, prices: Prices = LIST_PRICES
    ) -> TierMarkovChain:
        """Fit the transition matrix to the period's month ends. Unobserved states are absorbing."""
        states = [*prices, UNPAID_TIER]
        span_counts = (
            build_month_end_spans(events, period.months)
            .withColumn("state", tier_state(TIER, prices))
            .withColumn("next_state", lead("state").over(user_window(MONTH)))
            .groupBy("state", "next_state")
            .agg(F.count("*"), F.sum(col(NEXT_MONTH) - col(MONTH) - 1))
        )
        transitions = np.zeros((len(states), len(states)))
        user_counts = np.zeros(len(states))
        for state, next_state, count, months_without_events in span_counts.collect():
            state_index = states.index(state)
            transitions[state_index, state_index] += months_without_events
            if next_state is None:
                user_counts[state_index] += count
            else:
                transitions[state_index, states.index(next_state)] += count
        transitions += np.diag(transitions.sum(axis=1) == 0)
        state_prices = np.array([*prices.values(), 0], dtype=float)
        return cls(
            states,
            state_prices,
            transitions / transitions.sum(axis=1, keepdims=True),
            user_counts,
        )


def project_users(
    events: DataFrame,
    period: Period,
    months_ahead: int = 24,
    prices: Prices = LIST_PRICES,
) -> DataFrame:
    """Project users and MRR per state for each month after the period, assuming no new signups."""
    chain = TierMarkovChain.fit(events, period, prices)
    rows, user_counts = [], chain.users
    for month in range(1, months_ahead + 1):
        user_counts = user_counts @ chain.chances
        rows += [
            (month, *row)
            for row in zip(chain.states, user_counts, user_counts * chain.prices)
        ]
    schema = "months_ahead int, tier_state string, expected_users double, expected_mrr double"
    return create_literal_df(events.sparkSession, rows, schema)


def lifetime_values(
    events: DataFrame,
    period: Period,
    discount: float = 0.99,
    prices: Prices = LIST_PRICES,
) -> DataFrame:
    """Compute lifetime value per state: its price plus next month's discounted expected value."""
    chain = TierMarkovChain.fit(events, period, prices)
    values = np.linalg.solve(
        np.eye(len(chain.states)) - discount * chain.chances, chain.prices
    )
    rows = zip(chain.states, chain.chances.diagonal(), values)
    schema = "tier_state string, stay_chance double, lifetime_value double"
    return create_literal_df(events.sparkSession, rows, schema)


def forecast_linear_trend(
    events: DataFrame,
    period: Period,
    months_ahead: int = 6,
    prices: Prices = LIST_PRICES,
) -> DataFrame:
    """Fit a least-squares line to each paid tier's month-end MRR and extrapolate it.

    Both coefficients are sums over user-month pairs, so months without users need no rows.
    """
    months = period.months
    if len(months) < 2:
        raise ValueError("a trend needs a period of at least two months")
    mean_month = (months[0] + months[-1]) / 2
    sum_of_squares = sum((month - mean_month) ** 2 for month in months)
    offset = col(MONTH) - mean_month
    price = lookup_price(TIER, prices).cast("double")

    paid_user_months = each_month(
        build_month_end_spans(events, months).filter(is_paid(TIER, prices))
    )
    tiers = create_literal_df(
        events.sparkSession, [(tier,) for tier in prices], f"{TIER} string"
    )
    coefficients = (
        paid_user_months.unionByName(tiers, allowMissingColumns=True)
        .groupBy(TIER)
        .agg(
            (price * F.count(MONTH) / len(months)).alias("mean"),
            (price * zeroifnull(F.sum(offset)) / sum_of_squares).alias(
                "monthly_growth"
            ),
        )
    )
    forecast_months = sequence(lit(months.stop), lit(months[-1] + months_ahead))
    return coefficients.withColumn(MONTH, explode(forecast_months)).select(
        TIER,
        month_end(col(MONTH)).alias("month_end"),
        (col("mean") + col("monthly_growth") * offset).alias("forecast_mrr"),
        "monthly_growth",
    )
