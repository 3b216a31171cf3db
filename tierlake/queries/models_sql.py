"""DuckDB reference SQL for the forecasts and for validating the trained models."""

from tierlake.queries import shared_sql as sql

_MONTH_ENDS = sql.month_ends("2023-01-01", "2024-12-31")
_STATE = f"if(subscription_tier IN {sql.PAID_TIERS}, subscription_tier, 'Other')"

_MARKOV_CHAIN_CTES = f"""
names AS (SELECT unnest(['Basic', 'Premium', 'Ultra', 'Other']) AS state),
steps AS (
    SELECT {_STATE} AS state,
           lead(state) OVER (PARTITION BY user_id ORDER BY month_end) AS next_state
    FROM {sql.tiers_as_of(_MONTH_ENDS)}),
moves AS (FROM steps WHERE next_state IS NOT NULL),
chances AS MATERIALIZED (
    SELECT state, next_state, count(*) / sum(count(*)) OVER (PARTITION BY state) AS chance
    FROM moves GROUP BY state, next_state
    UNION ALL SELECT state, state, 1 FROM names ANTI JOIN moves USING (state))"""

MRR_MARKOV_FORECAST = f"""
WITH RECURSIVE {_MARKOV_CHAIN_CTES},
projection AS (
    SELECT 0 AS months_ahead, state, count(*)::DOUBLE AS users
    FROM steps WHERE next_state IS NULL GROUP BY state
    UNION ALL
    SELECT months_ahead + 1, next_state, sum(users * chance)
    FROM projection JOIN chances USING (state) WHERE months_ahead < 24 GROUP BY ALL)
SELECT months_ahead, state AS tier_state, coalesce(users, 0) AS expected_users,
       expected_users * {sql.price("state")} AS expected_mrr
FROM (SELECT state, unnest(range(1, 25))::INT AS months_ahead FROM names)
LEFT JOIN projection USING (months_ahead, state)
"""

# Sum the discounted monthly prices. Truncated at 3,000 months, where the discount factor is < 1e-13.
TIER_LIFETIME_VALUE = f"""
WITH RECURSIVE {_MARKOV_CHAIN_CTES},
future AS (
    SELECT state AS tier_state, 0 AS months_ahead, state, 1::DOUBLE AS weight FROM names
    UNION ALL
    SELECT tier_state, months_ahead + 1, next_state, sum(0.99 * weight * chance)
    FROM future JOIN chances USING (state) WHERE months_ahead < 3000 GROUP BY ALL)
SELECT tier_state,
       coalesce((SELECT chance FROM chances c
                 WHERE c.state = tier_state AND next_state = tier_state),
                0) AS stay_chance,
       sum(weight * {sql.price("state")}) AS lifetime_value
FROM future GROUP BY tier_state
"""

MRR_TREND_FORECAST = f"""
WITH points AS (
    SELECT subscription_tier, datediff('month', DATE '2022-12-31', month_end) AS x,
           coalesce(sum(mrr), 0)::DOUBLE AS y
    FROM (SELECT month_end, unnest(['Basic', 'Premium', 'Ultra']) AS subscription_tier
          FROM {_MONTH_ENDS})
    LEFT JOIN {sql.tiers_as_of(_MONTH_ENDS)} USING (month_end, subscription_tier) GROUP BY ALL),
lines AS (
    SELECT subscription_tier, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
           unnest(range(25, 31)) AS ahead
    FROM points GROUP BY subscription_tier)
SELECT subscription_tier, last_day(DATE '2022-12-01' + to_months(ahead::INT)) AS month_end,
       intercept + slope * ahead AS forecast_mrr, slope AS monthly_growth
FROM lines
"""

STATES_AT_YEAR_END = f"""
SELECT user_id, {_STATE} AS state FROM {sql.tiers_as_of(sql.month_ends("2024-12-31", "2024-12-31"))}
"""


def _states_as_of_sql(as_of_date: str, landed_before: str) -> str:
    available_events = f"""(FROM subscription_events WHERE {sql.REQUIRED_NOT_NULL}
                 AND transaction_date <= DATE '{as_of_date}' AND landed_at < DATE '{landed_before}')"""
    return f"SELECT user_id, {_STATE} AS state FROM {sql.latest(available_events)}"


# Each user's month-end state, using only events available to the churn and next-tier models.
STATES_IN_SEPTEMBER = _states_as_of_sql("2024-09-30", landed_before="2024-10-01")
STATES_IN_OCTOBER = _states_as_of_sql("2024-10-31", landed_before="2024-12-01")
STATES_IN_NOVEMBER = _states_as_of_sql("2024-11-30", landed_before="2024-12-01")

TIER_SHARES = f"""
SELECT user_id, avg((state = 'Basic')::INT) AS basic_share,
       avg((state = 'Premium')::INT) AS premium_share, avg((state = 'Ultra')::INT) AS ultra_share,
       avg((state = 'Other')::INT) AS other_share
FROM (SELECT DISTINCT user_id, subscription_tier, transaction_date, {_STATE} AS state
      FROM subscription_events WHERE {sql.REQUIRED_NOT_NULL})
GROUP BY user_id
"""
