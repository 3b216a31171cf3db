"""Shared DuckDB SQL fragments. Table-valued fragments are subqueries."""

from collections.abc import Sequence

PAID_TIERS = "('Basic', 'Premium', 'Ultra')"
NEWEST_FIRST = "transaction_date DESC NULLS LAST, landed_at DESC NULLS LAST, subscription_tier DESC NULLS LAST"
REQUIRED_NOT_NULL = "user_id IS NOT NULL AND subscription_tier IS NOT NULL AND transaction_date IS NOT NULL"
VERSION_COLUMNS = "user_id, subscription_tier, transaction_date, is_active, end_date"
DROP_CUTOFFS = ("2025-02-01", "2025-03-01", "infinity")


def price(tier: str = "subscription_tier") -> str:
    return f"""(CASE {tier} WHEN 'Basic' THEN 9.99 WHEN 'Premium' THEN 19.99
                WHEN 'Ultra' THEN 29.99 ELSE 0 END)"""


def report(subscribers: str, *extra_group_columns: str) -> str:
    """Select the user count, price and MRR per tier."""
    columns = [
        "subscription_tier",
        "count(user_id) AS total_active_users",
        f"{price()}::DOUBLE AS tier_price",
        f"(count(user_id) * max({price()}))::DOUBLE AS total_mrr",
        *extra_group_columns,
    ]
    return f"SELECT {', '.join(columns)} FROM {subscribers} GROUP BY ALL"


def days(first_date: str, last_date: str) -> str:
    return f"""(SELECT day::DATE AS day
                FROM generate_series(DATE '{first_date}', DATE '{last_date}', INTERVAL 1 DAY) AS d(day))"""


def month_ends(first_date: str, last_date: str) -> str:
    return f"(SELECT day AS month_end FROM {days(first_date, last_date)} WHERE day = last_day(day))"


def latest(events: str = "subscription_events") -> str:
    return f"""(SELECT * FROM {events} WHERE user_id IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {NEWEST_FIRST}) = 1)"""


def daily(last_date: str = "infinity") -> str:
    """Drop events with null required fields and deduplicate the rest by user and date."""
    return f"""(
        SELECT * FROM subscription_events WHERE {REQUIRED_NOT_NULL} AND transaction_date <= DATE '{last_date}'
        QUALIFY row_number() OVER (
            PARTITION BY user_id, transaction_date ORDER BY {NEWEST_FIRST}) = 1)"""


def versions(
    source: str, order: str = "transaction_date", values: str = "subscription_tier"
) -> str:
    """Build SCD2 versions from rows where `values` changes, each ending when the next starts."""
    return f"""(
        SELECT *, lead(1) OVER w IS NULL AS is_active, lead(transaction_date) OVER w AS end_date
        FROM (SELECT * FROM {source}
              QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {order}) = 1
                   OR lag({values}) OVER (PARTITION BY user_id ORDER BY {order})
                      IS DISTINCT FROM {values})
        WINDOW w AS (PARTITION BY user_id ORDER BY {order}))"""


def latest_events_per_run(
    events: str, runs: str, comparison_op: str = "<", order: str = NEWEST_FIRST
) -> str:
    """Select each user's latest event as of each run's start time, `run_at`."""
    return f"""(
        SELECT * FROM {events} JOIN {runs} ON landed_at {comparison_op} run_at WHERE user_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id, run_at ORDER BY {order}) = 1)"""


def run_schedule(timestamps: Sequence[str]) -> str:
    return f"(SELECT unnest({list(timestamps)})::TIMESTAMP AS run_at)"


def merged_history(run_events: str) -> str:
    """Build the SCD2 history produced by merging the output of `latest_events_per_run`.

    A transition to or from null never counts as a tier change.
    """
    candidate_events = f"""(
        SELECT * FROM {run_events} WINDOW w AS (PARTITION BY user_id ORDER BY run_at)
        QUALIFY row_number() OVER w = 1
             OR (subscription_tier NOTNULL AND first_value(subscription_tier) OVER w NOTNULL))"""
    return versions(candidate_events, order="run_at")


def merged(history: str, source: str) -> str:
    """Select `history` after one SCD2 merge of `source`, which must have one row per user."""
    return f"""(
        WITH stored AS MATERIALIZED (FROM {history}), source AS MATERIALIZED (FROM {source}),
        paired AS (
            SELECT stored.*, source.transaction_date AS event_date,
                   is_active AND stored.subscription_tier <> source.subscription_tier AS closes
            FROM stored LEFT JOIN source USING (user_id))
        SELECT user_id, subscription_tier, transaction_date,
               if(closes, false, is_active) AS is_active,
               if(closes, event_date, end_date) AS end_date
        FROM paired
        UNION ALL
        SELECT user_id, subscription_tier, transaction_date, true, NULL FROM source
        WHERE EXISTS (FROM paired WHERE paired.user_id = source.user_id AND closes)
           OR NOT EXISTS (FROM stored WHERE stored.user_id = source.user_id AND is_active))"""


def tiers_as_of(calendar: str, landed_by_then: bool = False) -> str:
    """Select each user's tier and MRR as of each `month_end` in the calendar."""
    landed_filter = "AND landed_at::DATE <= month_end" if landed_by_then else ""
    return f"""(
        SELECT user_id, month_end, subscription_tier, {price()} AS mrr
        FROM subscription_events JOIN {calendar} ON transaction_date <= month_end {landed_filter}
        WHERE {REQUIRED_NOT_NULL}
        QUALIFY row_number() OVER (PARTITION BY user_id, month_end ORDER BY {NEWEST_FIRST}) = 1)"""


def versions_as_of(calendar: str) -> str:
    """Select the stored version in effect for each user on each `day` in the calendar."""
    return f"""(
        SELECT * FROM user_profiles
        JOIN {calendar} ON transaction_date <= day AND day < coalesce(end_date, 'infinity')
        WHERE user_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id, day
            ORDER BY transaction_date DESC, subscription_tier DESC NULLS LAST) = 1)"""


def known_tiers(events: str) -> str:
    """Select each user's latest event as of each arrival, with the previously known tier."""
    return f"""(
        SELECT user_id, landed_at, best.tier AS tier, best.day AS transaction_date,
               lag(best.tier) OVER (PARTITION BY user_id ORDER BY landed_at) AS from_tier
        FROM (SELECT DISTINCT user_id, landed_at,
                     max({{day: transaction_date, landed: landed_at, tier: subscription_tier}})
                         OVER (PARTITION BY user_id ORDER BY landed_at) AS best
              FROM {events} WHERE {REQUIRED_NOT_NULL}))"""


ACTIVE_USERS = "(SELECT * FROM user_profiles WHERE is_active AND user_id IS NOT NULL)"

# Parsed non-blank landing lines. `doc` is null unless the line is a JSON object.
PARSED_LINES = r"""(
    SELECT *,
           CASE WHEN json_valid(raw_line) THEN if(json_type(raw_line) = 'OBJECT', raw_line, NULL)
           END AS doc,
           doc ->> '$.user_id' AS user_id,
           doc ->> '$.subscription_tier' AS subscription_tier,
           doc ->> '$.transaction_date' AS date_text,
           if(regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}'), try_cast(date_text AS DATE), NULL)
               AS transaction_date,
           doc ->> '$.channel' AS channel,
           doc ->> '$.billing.cycle' AS billing_cycle,
           doc IS NOT NULL AND (date_text IS NULL OR transaction_date IS NOT NULL) AS good
    FROM landing_lines WHERE NOT regexp_full_match(raw_line, '[ \t]*'))"""

VALID_LINES = f"(SELECT * FROM {PARSED_LINES} WHERE good)"

# One row per top-level field of each JSON object, with the DuckDB type name of its value.
LINE_FIELDS = f"""(
    SELECT file_name, landed_at, unnest(json_keys(doc)) AS field_name,
           unnest(json_type(doc, '$.*')) AS value_type
    FROM {PARSED_LINES} WHERE doc IS NOT NULL)"""
