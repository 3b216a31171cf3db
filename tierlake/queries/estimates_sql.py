"""DuckDB SQL for the exact values used to validate the approximate queries."""

from tierlake.queries import shared_sql as sql

# Heavy hitter detection is exact, even though it does not retain counts for other users.
APPROX_HEAVY_USERS = """
SELECT user_id, count(*) AS approx_events, (sum(count(*)) OVER ())::BIGINT AS total_events
FROM subscription_events WHERE user_id IS NOT NULL GROUP BY user_id
QUALIFY approx_events > 0.001 * total_events
"""

EXACT_DISTINCT_USERS = f"""
SELECT month_start, subscription_tier, count(*) AS event_count, count(DISTINCT user_id) AS users
FROM (SELECT *, date_trunc('month', transaction_date)::DATE AS month_start
      FROM subscription_events WHERE {sql.REQUIRED_NOT_NULL})
GROUP BY CUBE (month_start, subscription_tier)
"""

EXACT_ROLLING_USERS = f"""
SELECT day AS report_date, count(DISTINCT user_id) AS users
FROM {sql.days("2023-01-01", "2024-12-31")}
LEFT JOIN (FROM subscription_events WHERE subscription_tier IN {sql.PAID_TIERS})
     ON transaction_date BETWEEN day - 29 AND day
GROUP BY day
"""

SORTED_ARRIVAL_LAGS = """
SELECT date_trunc('month', landed_at)::DATE AS month_start,
       list_sort(list(floor(epoch(landed_at) - epoch(transaction_date))::BIGINT)) AS lags
FROM subscription_events WHERE transaction_date IS NOT NULL GROUP BY ALL
"""

EXACT_KNOWN_USERS = f"""
SELECT DISTINCT user_id, user_id IN (SELECT user_id FROM {sql.ACTIVE_USERS}) AS known
FROM subscription_events WHERE user_id IS NOT NULL
"""
