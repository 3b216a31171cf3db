"""DuckDB SQL for the expected results of the history queries."""

from tierlake.queries import shared_sql as sql

LATEST_EVENT_PER_USER = f"""
SELECT *, count(*) OVER (PARTITION BY user_id) AS event_count FROM subscription_events
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {sql.NEWEST_FIRST}) = 1
"""

EVENT_RECENCY_RANK = f"""
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {sql.NEWEST_FIRST}) AS rn
FROM subscription_events
"""

SILVER_FIRST_LOAD = f"""
SELECT user_id, subscription_tier, transaction_date, true AS is_active, NULL::DATE AS end_date
FROM {sql.latest()}
"""

SILVER_SCD2_MERGE = f"SELECT * FROM {sql.merged('user_profiles', sql.latest())}"

SILVER_SNAPSHOT_DIFF = f"""
SELECT {sql.VERSION_COLUMNS},
       count(*) FILTER (side = 'old') AS copies_before,
       count(*) FILTER (side = 'new') AS copies_after
FROM (SELECT *, 'old' AS side FROM user_profiles
      UNION ALL SELECT *, 'new' FROM ({SILVER_SCD2_MERGE}))
GROUP BY ALL HAVING copies_before <> copies_after
"""

_HALF_YEARLY = sql.run_schedule(["2023-07-01", "2024-01-01", "2024-07-01", "infinity"])

SILVER_SCD2_RUNS = f"""
SELECT {sql.VERSION_COLUMNS}
FROM {sql.merged_history(sql.latest_events_per_run("subscription_events", _HALF_YEARLY))}
"""

_LINES_SEEN = sql.latest_events_per_run(
    sql.VALID_LINES,
    sql.run_schedule(sql.DROP_CUTOFFS),
    order="transaction_date DESC NULLS LAST, landed_at DESC, file_name DESC, line_no DESC",
)

SCD2_MULTI_COLUMN_MERGE = f"""
SELECT user_id, subscription_tier, billing_cycle, channel, transaction_date, is_active, end_date
FROM {sql.versions(_LINES_SEEN, order="run_at", values="[subscription_tier, billing_cycle]")}
"""

SCD2_CHANGE_CLASSIFICATION = f"""
SELECT e.user_id, e.subscription_tier, e.transaction_date, count(s.user_id) AS active_rows,
       CASE WHEN active_rows = 0 THEN 'new'
            WHEN bool_or(s.subscription_tier <> e.subscription_tier) THEN 'changed'
            ELSE 'unchanged' END AS action,
       CASE WHEN active_rows = 0 THEN 'new'
            WHEN bool_or(s.subscription_tier IS DISTINCT FROM e.subscription_tier) THEN 'changed'
            ELSE 'unchanged' END AS null_safe_action
FROM {sql.latest()} e LEFT JOIN {sql.ACTIVE_USERS} s ON s.user_id = e.user_id
GROUP BY 1, 2, 3
"""

PENDING_TIER_CHANGES = f"""
SELECT user_id, subscription_tier, transaction_date FROM {sql.latest()} e
SEMI JOIN {sql.ACTIVE_USERS} s
    ON s.user_id = e.user_id AND s.subscription_tier <> e.subscription_tier
"""

CURRENT_VERSIONS = "SELECT * FROM user_profiles WHERE is_active"

CLOSED_VERSIONS = "SELECT * FROM user_profiles WHERE NOT is_active"

CURRENT_TIER_UPSERT = f"""
WITH target AS (FROM user_profiles WHERE is_active), source AS {sql.latest()},
paired AS (
    SELECT t.*, s.subscription_tier AS new_tier, s.transaction_date AS new_date,
           new_tier IS NOT NULL AND new_date > t.transaction_date AS newer
    FROM target t LEFT JOIN source s USING (user_id))
SELECT user_id, if(newer, new_tier, subscription_tier) AS subscription_tier,
       if(newer, new_date, transaction_date) AS transaction_date,
       if(newer, 'updated', 'kept') AS merge_action
FROM paired
UNION ALL
SELECT user_id, subscription_tier, transaction_date, 'inserted'
FROM source ANTI JOIN target USING (user_id)
"""

MERGE_CONFLICT_KEYS = f"""
SELECT user_id, count(*) AS source_rows, target_rows,
       count(DISTINCT (subscription_tier, transaction_date)) AS distinct_updates
FROM subscription_events
JOIN (SELECT user_id, count(*) AS target_rows FROM {sql.ACTIVE_USERS} GROUP BY 1) USING (user_id)
GROUP BY ALL HAVING source_rows > 1
"""

FULL_TIER_HISTORY = f"""
SELECT {sql.VERSION_COLUMNS},
       row_number() OVER (PARTITION BY user_id ORDER BY transaction_date) AS version_no
FROM {sql.versions(sql.daily())}
"""

_SUCCESSFUL_RUNS = """(
    SELECT DISTINCT started_at AS run_at FROM job_runs WHERE outcome = 'succeeded')"""

# A run can only change a user's history if one of their events landed since the previous run.
_SEEN_NIGHTLY = f"""(
    SELECT DISTINCT user_id, run_at, unnest(best) FROM (
        SELECT user_id, run_at,
               first({{subscription_tier: subscription_tier, transaction_date: transaction_date}}
                     ORDER BY {sql.NEWEST_FIRST})
                   OVER (PARTITION BY user_id ORDER BY run_at) AS best
        FROM subscription_events ASOF JOIN {_SUCCESSFUL_RUNS} ON landed_at <= run_at
        WHERE user_id IS NOT NULL))"""

SCD2_BACKFILL_FROM_RUNS = f"""
SELECT {sql.VERSION_COLUMNS}, run_at AS opened_at FROM {sql.merged_history(_SEEN_NIGHTLY)}
"""

_OBSERVATIONS = f"""(
    SELECT * FROM (
        SELECT *, 'event' AS origin FROM subscription_events
        UNION ALL BY NAME
        SELECT user_id, subscription_tier, transaction_date, 'silver' AS origin FROM user_profiles)
    WHERE {sql.REQUIRED_NOT_NULL}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, transaction_date ORDER BY origin, {sql.NEWEST_FIRST}) = 1)"""

SCD2_LATE_EVENT_SPLICE = (
    f"SELECT {sql.VERSION_COLUMNS}, origin FROM {sql.versions(_OBSERVATIONS)}"
)

HISTORY_REPAIR = f"""
WITH kept AS (
    SELECT user_id, subscription_tier, transaction_date,
           if(NOT is_active AND end_date > transaction_date, end_date, NULL) AS left_on
    FROM user_profiles WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, transaction_date ORDER BY
        is_active DESC NULLS LAST, end_date DESC NULLS FIRST,
        subscription_tier DESC NULLS LAST) = 1),
last_rows AS (
    SELECT user_id, left_on AS last_end FROM kept
    QUALIFY transaction_date = max(transaction_date) OVER (PARTITION BY user_id))
SELECT user_id, subscription_tier, transaction_date,
       is_active AND last_end IS NULL AS is_active, coalesce(end_date, last_end) AS end_date
FROM {sql.versions("kept")} JOIN last_rows USING (user_id)
"""

POINT_IN_TIME_TIER_LOOKUP = """
WITH found AS (
    SELECT d.*, s.subscription_tier AS silver_tier, s.transaction_date AS version_start
    FROM (SELECT DISTINCT user_id, transaction_date FROM subscription_events) d
    JOIN user_profiles s ON s.user_id = d.user_id AND s.transaction_date <= d.transaction_date
                        AND d.transaction_date < coalesce(s.end_date, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY d.user_id, d.transaction_date
        ORDER BY s.transaction_date DESC, s.subscription_tier DESC NULLS LAST) = 1)
SELECT e.*, silver_tier, version_start
FROM subscription_events e LEFT JOIN found USING (user_id, transaction_date)
"""

_OPENING_LINES = sql.latest_events_per_run(
    sql.VALID_LINES,
    sql.run_schedule(sql.DROP_CUTOFFS),
    order="transaction_date DESC, subscription_tier DESC, file_name DESC, line_no DESC",
)

SILVER_EXTRA_COLUMNS = f"""
SELECT {sql.VERSION_COLUMNS}, channel,
       CASE WHEN json_type(doc, '$.billing.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.billing.amount')::DOUBLE END AS billing_amount,
       coalesce(array_to_string(list_sort(list_filter(json_keys(doc), lambda name, place:
           name NOT IN ('user_id', 'subscription_tier', 'transaction_date')
           AND json_type(doc, '$.*')[place] <> 'NULL')), ','), '') AS extra_fields
FROM {sql.merged_history(_OPENING_LINES)}
"""
