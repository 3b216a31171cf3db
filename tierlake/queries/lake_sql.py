"""DuckDB SQL for the expected results of the end-to-end pipeline queries."""

from tierlake.queries import shared_sql as sql

_LATEST_EVENTS_PER_RUN = sql.latest_events_per_run(
    sql.VALID_LINES,
    sql.run_schedule(sql.DROP_CUTOFFS),
    order="transaction_date DESC NULLS LAST, subscription_tier DESC NULLS LAST",
)

_HISTORY_AFTER_DROPS = (
    f"SELECT {sql.VERSION_COLUMNS} FROM {sql.merged_history(_LATEST_EVENTS_PER_RUN)}"
)

LAKE_END_TO_END = sql.report(
    f"({_HISTORY_AFTER_DROPS} WHERE is_active)", "DATE '2025-04-01' AS report_date"
)

# Restarting after an interruption must produce the same history as uninterrupted runs.
LAKE_RESTART_AFTER_STOP = _HISTORY_AFTER_DROPS


def _run_audit_ctes(run_no: int, landed_before: str) -> str:
    active_versions_sql = (
        f"FROM silver_{run_no - 1} s WHERE s.user_id = e.user_id AND is_active"
    )
    return f"""
    bronze_{run_no} AS (FROM subscription_events WHERE landed_at < TIMESTAMP '{landed_before}'),
    latest_{run_no} AS {sql.latest(f"bronze_{run_no}")},
    silver_{run_no} AS MATERIALIZED {sql.merged(f"silver_{run_no - 1}", f"latest_{run_no}")},
    audit_{run_no} AS (
        SELECT {run_no} AS run_no, (SELECT count(*) FROM bronze_{run_no}) AS bronze_rows,
               (SELECT count(*) FROM latest_{run_no} e WHERE NOT EXISTS ({active_versions_sql})) AS new_users,
               (SELECT count(*) FROM latest_{run_no} e WHERE EXISTS (
                    {active_versions_sql} AND s.subscription_tier <> e.subscription_tier)) AS changed_users,
               (SELECT count(*) FROM latest_{run_no}) AS users,
               count(*) AS silver_rows, count(*) FILTER (is_active) AS active_rows,
               count(*) FILTER (NOT is_active) AS expired_rows,
               coalesce(sum({sql.price()}) FILTER (is_active AND user_id NOTNULL), 0) AS mrr
        FROM silver_{run_no})"""


LAKE_RUN_AUDIT = f"""
WITH silver_0 AS (FROM user_profiles),
{_run_audit_ctes(1, "2024-01-01")},
{_run_audit_ctes(2, "2024-07-01")},
{_run_audit_ctes(3, "infinity")},
{_run_audit_ctes(4, "infinity")}
SELECT run_no, bronze_rows, new_users, changed_users,
       users - new_users - changed_users AS unchanged_users,
       silver_rows, active_rows, expired_rows, mrr::DOUBLE AS total_mrr
FROM (FROM audit_1 UNION ALL FROM audit_2 UNION ALL FROM audit_3 UNION ALL FROM audit_4)
"""

# The five row counts expected in a validation report when every layer is readable.
LAYER_COUNTS = f"""
SELECT (SELECT count(*) FROM subscription_events),
       count(*), count(*) FILTER (is_active), count(*) FILTER (NOT is_active),
       (SELECT count(*) FROM ({sql.report("(FROM user_profiles WHERE is_active)")}))
FROM user_profiles
"""


def _published_report_sql(history: str, report_date: str) -> str:
    return sql.report(
        f"(FROM {history} WHERE is_active)", f"DATE '{report_date}' AS report_date"
    )


GOLD_BI_PUBLISH = f"""
SELECT unnest([1, 2]) AS read_no, * FROM ({_published_report_sql("user_profiles", "2023-07-01")})
UNION ALL
SELECT 3, * FROM ({_published_report_sql(sql.merged("user_profiles", sql.latest()), "2025-01-01")})
"""

LAKE_USER_ERASURE = f"""
FROM (SELECT 'bronze' AS layer, * FROM subscription_events
      UNION ALL BY NAME SELECT 'silver' AS layer, * FROM user_profiles)
ANTI JOIN (FROM {sql.latest()}
           WHERE subscription_tier = 'Cancelled' AND transaction_date < DATE '2024-01-01')
USING (user_id)
"""
