"""DuckDB reference SQL for the streaming queries, expressed as batch statements."""

from tierlake.queries import shared_sql as sql

STREAM_LATEST_TIER = f"SELECT * FROM {sql.latest()}"

_QUARTER_ENDS = """(
    SELECT DISTINCT date_trunc('quarter', landed_at) + INTERVAL 3 MONTH AS run_at
    FROM subscription_events)"""

STREAM_SCD2_INCREMENTAL = f"""
SELECT {sql.VERSION_COLUMNS}
FROM {sql.merged_history(sql.latest_events_per_run("subscription_events", _QUARTER_ENDS))}
"""

STREAM_MRR_BY_TIER = sql.report(sql.latest())

STREAM_EVENT_DEDUP = """
SELECT user_id, subscription_tier, transaction_date, min(landed_at) AS landed_at
FROM subscription_events GROUP BY ALL
"""

STREAM_DAILY_TIER_COUNTS = """
SELECT transaction_date, subscription_tier, count(*) AS event_count,
       count(user_id) AS events_with_user
FROM subscription_events WHERE landed_at::DATE - transaction_date <= 7 GROUP BY ALL
"""

_EVENTS_AND_ACTIVE_ROWS = """(
    SELECT * FROM subscription_events
    UNION ALL
    SELECT user_id, subscription_tier, transaction_date, TIMESTAMP '-infinity'
    FROM user_profiles WHERE is_active)"""

STREAM_TIER_CHANGE_ALERTS = f"""
SELECT user_id, landed_at, from_tier, tier AS to_tier, transaction_date,
       ({sql.price("tier")} - {sql.price("from_tier")})::DOUBLE AS mrr_change
FROM {sql.known_tiers(_EVENTS_AND_ACTIVE_ROWS)} WHERE tier <> from_tier
"""

STREAM_ACTIVITY_SPELLS = """
WITH gaps AS (
    SELECT *, transaction_date - lag(transaction_date)
              OVER (PARTITION BY user_id ORDER BY transaction_date) AS gap
    FROM subscription_events WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL),
numbered AS (
    SELECT *,
           count(*) FILTER (gap > 45) OVER (PARTITION BY user_id ORDER BY transaction_date) AS spell
    FROM gaps)
SELECT user_id, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       count(*) AS event_count
FROM numbered GROUP BY user_id, spell
"""

STREAM_INGEST_QUALITY = f"""
SELECT window_start, count(*) AS line_count, count(*) FILTER (NOT good) AS corrupt_lines,
       count(*) FILTER (good AND user_id IS NULL) AS keyless_lines,
       corrupt_lines / line_count AS corrupt_share
FROM (SELECT *, landed_at::DATE - unnest(range(7))::INT AS window_start FROM {sql.PARSED_LINES})
GROUP BY window_start
"""
