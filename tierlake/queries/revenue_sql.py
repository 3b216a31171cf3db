"""DuckDB reference SQL for the revenue queries."""

from tierlake.queries import shared_sql as sql

_MONTH_ENDS = sql.month_ends("2023-01-01", "2024-12-31")
_VERSIONS_BY_DAY = sql.versions_as_of(sql.days("2021-01-01", "2023-06-30"))

CURRENT_MRR_FROM_EVENTS = sql.report(sql.latest(), "DATE '2025-01-01' AS report_date")

GOLD_MRR_REPORT = sql.report(
    "(FROM user_profiles WHERE is_active)", "DATE '2023-07-01' AS report_date"
)

GOLD_REPORT_PREVIEW = (
    f"{GOLD_MRR_REPORT} ORDER BY total_mrr DESC, subscription_tier NULLS FIRST LIMIT 20"
)

MRR_AS_OF_DATE = sql.report(
    sql.versions_as_of(sql.days("2022-12-31", "2022-12-31")), "day AS report_date"
)

MRR_DAILY_SERIES = sql.report(_VERSIONS_BY_DAY, "day AS report_date")

PRORATED_MONTHLY_REVENUE = f"""
SELECT date_trunc('month', day)::DATE AS month_start, subscription_tier,
       count(DISTINCT user_id) AS users, count(*) AS user_days,
       sum({sql.price()})::DOUBLE / max(day(last_day(day))) AS revenue
FROM {_VERSIONS_BY_DAY} GROUP BY ALL
"""


def _book_price_sql(date_expr: str) -> str:
    return f"""coalesce((
        SELECT arg_max(tier_price, valid_from) FROM tier_prices p
        WHERE p.price_book = a.price_book AND p.subscription_tier = a.subscription_tier
          AND valid_from <= {date_expr}), 0)"""


MRR_BY_PRICE_BOOK = f"""
WITH priced AS (
    SELECT *, {_book_price_sql("DATE '2023-06-30'")} AS listed,
           {_book_price_sql("a.transaction_date")} AS locked
    FROM (SELECT *, unnest((SELECT list(DISTINCT price_book) FROM tier_prices)) AS price_book
          FROM {sql.ACTIVE_USERS}) a)
SELECT price_book, subscription_tier, count(*) AS total_active_users, listed::DOUBLE AS list_price,
       sum(listed)::DOUBLE AS list_mrr, sum(locked)::DOUBLE AS locked_mrr
FROM priced GROUP BY ALL
"""

MRR_CUBE = f"""
SELECT grouping(subscription_tier) = 1 AS all_tiers, grouping(start_year) = 1 AS all_years,
       subscription_tier, start_year, count(*) AS active_rows,
       count(DISTINCT user_id) AS distinct_users, coalesce(sum(price), 0)::DOUBLE AS total_mrr,
       total_mrr / nullif(distinct_users, 0) AS mrr_per_user
FROM (SELECT *, year(transaction_date)::INT AS start_year, {sql.price()} AS price
      FROM {sql.ACTIVE_USERS})
GROUP BY CUBE (subscription_tier, start_year)
"""

UNPRICED_TIER_LEAKAGE = f"""
SELECT subscription_tier, count(*) AS active_rows,
       CASE translate(trim(subscription_tier, ' ' || chr(9) || chr(160)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            WHEN 'basic' THEN 'Basic' WHEN 'premium' THEN 'Premium' WHEN 'ultra' THEN 'Ultra'
       END AS likely_tier,
       (active_rows * {sql.price("likely_tier")})::DOUBLE AS lost_mrr
FROM {sql.ACTIVE_USERS} WHERE {sql.price()} = 0 GROUP BY subscription_tier
"""

MRR_MONTHLY_MOVEMENTS = f"""
WITH steps AS (
    SELECT month_end, mrr, lag(mrr, 1, 0) OVER w AS was, mrr - was AS step,
           count(*) FILTER (mrr > 0) OVER w > 1 AS paid_before
    FROM {sql.tiers_as_of(sql.month_ends("2022-12-31", "2024-12-31"))}
    WINDOW w AS (PARTITION BY user_id ORDER BY month_end))
SELECT date_trunc('month', month_end)::DATE AS month_start,
       sum(coalesce(was, 0))::DOUBLE AS opening_mrr,
       sum(if(was = 0 AND NOT paid_before, step, 0))::DOUBLE AS new_mrr,
       sum(if(was = 0 AND paid_before, step, 0))::DOUBLE AS reactivation_mrr,
       sum(if(was > 0 AND step > 0, step, 0))::DOUBLE AS expansion_mrr,
       sum(if(mrr > 0 AND step < 0, step, 0))::DOUBLE AS contraction_mrr,
       sum(if(mrr = 0, step, 0))::DOUBLE AS churned_mrr,
       sum(coalesce(mrr, 0))::DOUBLE AS closing_mrr
FROM {_MONTH_ENDS} LEFT JOIN steps USING (month_end) GROUP BY ALL
"""

MRR_RESTATEMENT = f"""
WITH views AS (
    SELECT month_end, coalesce(was.mrr, 0) AS reported, now.mrr AS restated
    FROM {sql.tiers_as_of(_MONTH_ENDS)} now
    LEFT JOIN {sql.tiers_as_of(_MONTH_ENDS, landed_by_then=True)} was USING (user_id, month_end))
SELECT month_end, coalesce(sum(reported), 0)::DOUBLE AS reported_mrr,
       coalesce(sum(restated), 0)::DOUBLE AS restated_mrr,
       coalesce(sum(restated - reported), 0)::DOUBLE AS mrr_difference,
       count(*) FILTER (reported <> restated) AS users_restated
FROM {_MONTH_ENDS} LEFT JOIN views USING (month_end) GROUP BY ALL
"""

COHORT_RETENTION = f"""
WITH cohorts AS (
    SELECT user_id, date_trunc('month', min(transaction_date))::DATE AS cohort_month
    FROM subscription_events WHERE {sql.REQUIRED_NOT_NULL} GROUP BY user_id)
SELECT cohort_month, month_end, datediff('month', cohort_month, month_end)::INT AS months_since,
       count(*) AS cohort_users, count(*) FILTER (mrr > 0) AS paying_users,
       sum(mrr)::DOUBLE AS total_mrr, paying_users / cohort_users AS paying_share
FROM {sql.tiers_as_of(_MONTH_ENDS)} JOIN cohorts USING (user_id) GROUP BY cohort_month, month_end
"""

NET_REVENUE_RETENTION = f"""
WITH tiers AS {sql.tiers_as_of(_MONTH_ENDS)},
pairs AS (
    SELECT now.month_end, was.mrr AS base, now.mrr FROM tiers was
    JOIN tiers now ON now.user_id = was.user_id
                  AND now.month_end = last_day(was.month_end + INTERVAL 1 YEAR)
    WHERE was.mrr > 0)
SELECT month_end, count(base) AS base_users, coalesce(sum(base), 0)::DOUBLE AS base_mrr,
       coalesce(sum(mrr), 0)::DOUBLE AS current_mrr,
       coalesce(sum(least(base, mrr)), 0)::DOUBLE AS kept_mrr,
       current_mrr / nullif(base_mrr, 0) AS net_retention,
       kept_mrr / nullif(base_mrr, 0) AS gross_retention
FROM {sql.month_ends("2024-01-01", "2024-12-31")} LEFT JOIN pairs USING (month_end)
GROUP BY month_end
"""

MRR_PRICE_VOLUME_BRIDGE = f"""
WITH ends AS (SELECT month_end AS day FROM {sql.month_ends("2020-12-31", "2023-06-30")}),
users AS (
    SELECT day, subscription_tier, count(*) AS users FROM {sql.versions_as_of("ends")} GROUP BY ALL),
cells AS (
    SELECT price_book, subscription_tier, day AS month_end,
           last_day(day - INTERVAL 1 MONTH) AS opened,
           coalesce(arg_max(tier_price, valid_from) FILTER (valid_from <= opened), 0) AS old_price,
           coalesce(arg_max(tier_price, valid_from) FILTER (valid_from <= day), 0) AS new_price
    FROM tier_prices JOIN ends ON day > DATE '2020-12-31' GROUP BY 1, 2, 3, 4),
counted AS (
    SELECT cells.*, coalesce(old.users, 0) AS old_users, coalesce(new.users, 0) AS new_users
    FROM cells
    LEFT JOIN users old ON old.day = opened AND old.subscription_tier = cells.subscription_tier
    LEFT JOIN users new ON new.day = month_end AND new.subscription_tier = cells.subscription_tier)
SELECT price_book, month_end, sum(old_users * old_price)::DOUBLE AS opening_mrr,
       sum((new_users - old_users) * old_price)::DOUBLE AS volume_effect,
       sum(new_users * (new_price - old_price))::DOUBLE AS price_effect,
       sum(new_users * new_price)::DOUBLE AS closing_mrr
FROM counted WHERE old_users + new_users > 0 GROUP BY ALL
"""

BILLED_MRR_GAP = f"""
WITH latest AS (
    SELECT * FROM {sql.VALID_LINES} WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id
        ORDER BY transaction_date DESC, landed_at DESC, file_name DESC, line_no DESC) = 1)
SELECT subscription_tier, billing_cycle, count(*) AS users, sum({sql.price()})::DOUBLE AS list_mrr,
       sum(try_cast(doc ->> '$.billing.amount' AS DECIMAL(38, 10)))
           / if(billing_cycle = 'annual', 12, 1) AS billed_mrr,
       billed_mrr - list_mrr AS mrr_gap
FROM latest
WHERE billing_cycle IN ('monthly', 'annual')
  AND json_type(doc, '$.billing.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
GROUP BY subscription_tier, billing_cycle
"""


def _json_number_sql(path: str, default: str = "NULL") -> str:
    return f"""CASE WHEN (doc ->> '$.{path}') IS NULL THEN {default}
        WHEN json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (doc ->> '$.{path}')::DOUBLE END"""


BILLING_AMOUNT_CHECK = f"""
WITH terms AS (
    SELECT *, {_json_number_sql("billing.amount")} AS billed_amount, {_json_number_sql("seats", "1")} AS seats,
           {_json_number_sql("discount", "0")} AS discount,
           CASE WHEN (doc ->> '$.addons') IS NULL THEN 0
                WHEN json_type(doc, '$.addons') = 'ARRAY' THEN json_array_length(doc, '$.addons')
           END::INT AS addons,
           CASE billing_cycle WHEN 'monthly' THEN 1 WHEN 'annual' THEN 10 END AS months
    FROM {sql.PARSED_LINES} WHERE json_type(doc, '$.billing') = 'OBJECT'),
priced AS (
    SELECT *, CASE WHEN billed_amount NOTNULL AND seats > 0 AND seats = floor(seats)
                        AND discount BETWEEN 0 AND 100
                   THEN round({sql.price()} * (seats::BIGINT + 0.2 * addons) * months
                              * (100 - discount::DECIMAL(12, 8)) * 0.01, 2) END AS due
    FROM terms)
SELECT file_name, line_no, user_id, subscription_tier, billed_amount,
       due::DOUBLE AS expected_amount,
       CASE WHEN due IS NULL THEN 'uncheckable'
            WHEN billed_amount::DECIMAL(30, 8) - due > 0.005 THEN 'overbilled'
            WHEN billed_amount::DECIMAL(30, 8) - due < -0.005 THEN 'underbilled' END AS finding
FROM priced WHERE finding IS NOT NULL
"""

_EVENTS_WITH_PENDING = (
    f"(FROM subscription_events UNION ALL BY NAME FROM {sql.VALID_LINES})"
)
_INITIAL_LOAD = (
    f"(SELECT *, true AS is_active, NULL::DATE AS end_date FROM {sql.latest()})"
)

PENDING_MRR_IMPACT = f"""
WITH holders AS (
    SELECT subscription_tier, bool_or(is_now) AS holds_now, bool_or(NOT is_now) AS holds_after
    FROM (SELECT user_id, subscription_tier, true AS is_now FROM {_INITIAL_LOAD}
          UNION ALL
          SELECT user_id, subscription_tier, false
          FROM {sql.merged(_INITIAL_LOAD, sql.latest(_EVENTS_WITH_PENDING))} WHERE is_active)
    GROUP BY user_id, subscription_tier)
SELECT subscription_tier, count(*) FILTER (holds_now) AS users_now,
       count(*) FILTER (NOT holds_now) AS joining, count(*) FILTER (NOT holds_after) AS leaving,
       count(*) FILTER (holds_after) AS users_after,
       ((joining - leaving) * {sql.price()})::DOUBLE AS mrr_change
FROM holders GROUP BY subscription_tier
"""
