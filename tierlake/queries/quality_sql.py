"""DuckDB reference SQL for the data quality queries."""

from tierlake.queries import shared_sql as sql


def _column_check_sql(layer: str, table: str, column: str, data_type: str) -> str:
    return f"""
    SELECT '{layer}' AS layer, '{column}' AS column_name, '{data_type}' AS actual_type,
           count(*) - count({column}) AS null_rows,
           count(*) FILTER (replace({column}::VARCHAR, ' ', '') = '') AS blank_rows,
           if(null_rows + blank_rows > 0 AND '{column}' <> 'end_date', 'incomplete', 'ok') AS status
    FROM {table}"""


_EVENT_TYPES = {
    "user_id": "string",
    "subscription_tier": "string",
    "transaction_date": "date",
}
_VERSION_TYPES = _EVENT_TYPES | {"is_active": "boolean", "end_date": "date"}

SCHEMA_INTEGRITY_CHECK = " UNION ALL ".join(
    [
        _column_check_sql("bronze", "subscription_events", *column)
        for column in _EVENT_TYPES.items()
    ]
    + [
        _column_check_sql("silver", "user_profiles", *column)
        for column in _VERSION_TYPES.items()
    ]
)

LAYER_COUNT_RECONCILIATION = f"""
WITH counts AS (
    SELECT (SELECT count(DISTINCT user_id) FROM subscription_events) AS bronze_users,
           (SELECT count(DISTINCT user_id) FROM subscription_events
            SEMI JOIN {sql.ACTIVE_USERS} USING (user_id)) AS shared_users,
           count(*) AS active_rows, count(DISTINCT user_id) AS active_users,
           count(user_id) AS gold_users
    FROM user_profiles WHERE is_active)
SELECT *, left_count = right_count AS passed FROM (
    SELECT 'bronze_vs_silver' AS check_name, bronze_users AS left_count, active_rows AS right_count
    FROM counts
    UNION ALL SELECT 'one_active_row', active_rows, active_users FROM counts
    UNION ALL SELECT 'silver_vs_gold', active_rows, gold_users FROM counts
    UNION ALL SELECT 'bronze_in_silver', bronze_users, shared_users FROM counts
    UNION ALL SELECT 'silver_in_bronze', active_users, shared_users FROM counts)
"""

MRR_RECONCILIATION = f"""
SELECT subscription_tier,
       count(*) FILTER (published) AS reported_users,
       count(*) FILTER (NOT published) AS expected_users,
       (reported_users * {sql.price()})::DOUBLE AS reported_mrr,
       (expected_users * {sql.price()})::DOUBLE AS expected_mrr,
       ((reported_users - expected_users) * {sql.price()})::DOUBLE AS mrr_difference,
       reported_users = expected_users AS agrees
FROM (SELECT subscription_tier, true AS published FROM {sql.ACTIVE_USERS}
      UNION ALL SELECT subscription_tier, false FROM {sql.latest()})
GROUP BY subscription_tier
"""

HISTORY_INTERVAL_CHECK = """
WITH ordered AS (
    SELECT *, if(transaction_date IS NULL, NULL, lead(transaction_date) OVER (
        PARTITION BY user_id
        ORDER BY transaction_date NULLS FIRST, end_date NULLS LAST)) AS next_start
    FROM user_profiles WHERE user_id IS NOT NULL),
faults AS (
    SELECT user_id,
           count(*) FILTER (is_active IS NULL) AS null_flag,
           count(*) FILTER (transaction_date IS NULL) AS null_start,
           count(*) FILTER (is_active AND end_date IS NOT NULL) AS active_with_end,
           count(*) FILTER (NOT is_active AND end_date IS NULL) AS expired_without_end,
           count(*) FILTER (end_date < transaction_date) AS ends_before_start,
           count(*) FILTER (is_active) - 1 AS extra_active,
           (count(*) FILTER (is_active) = 0)::BIGINT AS no_active,
           count(*) FILTER (end_date < next_start) AS gap,
           count(*) FILTER (coalesce(end_date, 'infinity') > next_start) AS overlap
    FROM ordered GROUP BY user_id)
SELECT * FROM (
    FROM (UNPIVOT faults ON COLUMNS(* EXCLUDE user_id) INTO NAME fault VALUE fault_count)
    UNION ALL SELECT NULL, 'null_user', count(*) FROM user_profiles WHERE user_id IS NULL)
WHERE fault_count > 0
"""

SCHEMA_DRIFT_REPORT = f"""
WITH kinds AS (
    SELECT *, CASE WHEN value_type = 'VARCHAR' THEN 'string'
                   WHEN value_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                   ELSE lower(value_type) END AS json_kind
    FROM {sql.LINE_FIELDS} WHERE value_type <> 'NULL'),
baseline AS (SELECT DISTINCT field_name, json_kind FROM kinds WHERE landed_at < DATE '2025-02-01')
SELECT field_name, json_kind,
       if(field_name IN (SELECT field_name FROM baseline), 'new_kind', 'new_field') AS drift,
       count(*) AS line_count, count(DISTINCT file_name) AS file_count,
       min(landed_at) AS first_landed_at
FROM kinds ANTI JOIN baseline USING (field_name, json_kind) GROUP BY field_name, json_kind
"""

REDELIVERED_FILES = """
SELECT file_name,
       first_value(file_name) OVER (PARTITION BY content ORDER BY landed, file_name)
           AS original_file,
       len(content) AS line_count
FROM (SELECT file_name, min(landed_at) AS landed, list(raw_line ORDER BY raw_line) AS content
      FROM landing_lines GROUP BY file_name)
QUALIFY file_name <> original_file
"""

SAME_DAY_CONFLICTS = f"""
WITH events AS (
    SELECT *,
           landed_at = max(landed_at) OVER (PARTITION BY user_id, transaction_date) AS landed_last,
           transaction_date = max(transaction_date) OVER (PARTITION BY user_id) AS is_latest
    FROM subscription_events WHERE {sql.REQUIRED_NOT_NULL})
SELECT user_id, transaction_date, count(*) AS event_count,
       count(DISTINCT subscription_tier) AS tier_count,
       max(subscription_tier) FILTER (landed_last) AS winning_tier,
       if(count(DISTINCT subscription_tier) FILTER (landed_last) = 1, 'arrival', 'tier')
           AS decided_by,
       is_latest
FROM events GROUP BY ALL HAVING tier_count > 1
"""

LATE_EVENT_REPORT = """
WITH events AS (
    SELECT landed_at::DATE AS landing_day, (landing_day - transaction_date)::INT AS lag_days,
           transaction_date < max(transaction_date) OVER (PARTITION BY user_id ORDER BY landed_at
               RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS superseded
    FROM subscription_events WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL)
SELECT landing_day, count(*) AS event_count, count(*) FILTER (lag_days > 1) AS late_events,
       count(*) FILTER (lag_days < 0) AS future_events,
       count(*) FILTER (superseded) AS superseded_events, max(lag_days) AS max_lag_days
FROM events GROUP BY ALL
"""

MISSED_TIER_CHANGES = f"""
WITH states AS (
    SELECT user_id, tier AS subscription_tier, landed_at AS known_from,
           lead(landed_at) OVER (PARTITION BY user_id ORDER BY landed_at) AS known_until
    FROM {sql.known_tiers("subscription_events")} WHERE tier IS DISTINCT FROM from_tier)
SELECT * FROM states WHERE known_until IS NOT NULL AND NOT EXISTS (
    FROM job_runs
    WHERE outcome = 'succeeded' AND started_at >= known_from AND started_at < known_until)
"""

LANDING_VOLUME_ANOMALIES = """
WITH calendar AS (
    SELECT unnest(generate_series(min(landed_at::DATE), max(landed_at::DATE), INTERVAL 1 DAY))::DATE
           AS landing_day
    FROM subscription_events),
counts AS (
    SELECT landing_day, count(landed_at) AS event_count
    FROM calendar LEFT JOIN subscription_events ON landed_at::DATE = landing_day GROUP BY ALL)
SELECT *, if(count(*) OVER w >= 7, median(event_count) OVER w, NULL) AS baseline,
       CASE WHEN baseline IS NULL THEN 'unknown' WHEN event_count < baseline / 2 THEN 'low'
            WHEN event_count > baseline * 2 THEN 'high' ELSE 'ok' END AS status
FROM counts WINDOW w AS (ORDER BY landing_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
"""

RENAMED_TIER_FIELDS = f"""
SELECT field_name, count(*) AS line_count, count(DISTINCT user_id) AS users,
       min(landed_at) AS first_landed_at
FROM (SELECT user_id, landed_at, unnest(json_keys(doc)) AS field_name,
             unnest(doc ->> '$.*') AS field_value
      FROM {sql.PARSED_LINES} WHERE doc IS NOT NULL AND subscription_tier IS NULL)
WHERE field_value IN {sql.PAID_TIERS} GROUP BY field_name
"""

DUPLICATE_ACCOUNT_IDS = f"""
SELECT user_id,
       first_value(user_id) OVER (PARTITION BY account ORDER BY {sql.NEWEST_FIRST}, user_id DESC)
           AS kept_id,
       subscription_tier, {sql.price()}::DOUBLE AS extra_mrr
FROM (SELECT *, ltrim(trim(user_id, ' ' || chr(9) || chr(160)), '0') AS account FROM {sql.latest()})
WHERE account <> '' QUALIFY user_id <> kept_id
"""

REFRESH_WAIT_REPORT = """
SELECT started_at AS run_started_at, count(*) AS event_count,
       avg(floor(epoch(started_at - landed_at))) / 3600 AS mean_wait_hours,
       max(floor(epoch(started_at - landed_at))) / 3600 AS max_wait_hours
FROM subscription_events
ASOF LEFT JOIN (FROM job_runs WHERE outcome = 'succeeded') ON landed_at <= started_at
GROUP BY started_at
"""

_COMPLETE_EVENTS = f"(FROM subscription_events WHERE {sql.REQUIRED_NOT_NULL})"
_EFFECTIVE_EVENTS = (
    f"(FROM {_COMPLETE_EVENTS} WHERE transaction_date <= DATE '2024-12-31')"
)

FROZEN_SUBSCRIPTIONS = f"""
SELECT user_id, ahead.subscription_tier AS reported_tier, ahead.transaction_date AS frozen_until,
       due.subscription_tier AS due_tier, due.transaction_date AS due_date,
       ({sql.price("reported_tier")} - {sql.price("due_tier")})::DOUBLE AS mrr_error
FROM {sql.latest(_COMPLETE_EVENTS)} ahead JOIN {sql.latest(_EFFECTIVE_EVENTS)} due USING (user_id)
WHERE ahead.transaction_date > DATE '2024-12-31' AND due.landed_at > ahead.landed_at
"""

REFRESH_CADENCE_LOSS = f"""
WITH states AS (
    SELECT landed_at, lead(landed_at) OVER (PARTITION BY user_id ORDER BY landed_at) AS replaced_at
    FROM {sql.known_tiers("subscription_events")} WHERE tier IS DISTINCT FROM from_tier)
SELECT cadence, count(*) AS known_tiers,
       count(*) FILTER (date_trunc(cadence, landed_at) = date_trunc(cadence, replaced_at))
           AS missed_tiers,
       missed_tiers / known_tiers AS missed_share
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter']) AS cadence FROM states) GROUP BY cadence
"""
