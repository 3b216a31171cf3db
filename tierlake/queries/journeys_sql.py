"""DuckDB SQL for the expected results of the user journey queries."""

from tierlake.queries import shared_sql as sql

_TIMELINE = "(PARTITION BY user_id ORDER BY transaction_date)"

TIER_TRANSITION_COUNTS = f"""
WITH moves AS (
    SELECT user_id, date_trunc('month', transaction_date)::DATE AS month_start,
           lag(subscription_tier) OVER {_TIMELINE} AS from_tier, subscription_tier AS to_tier,
           {sql.price("to_tier")} - {sql.price("from_tier")} AS step
    FROM {sql.daily()})
SELECT month_start, from_tier, to_tier,
       CASE sign(step) WHEN 1 THEN 'upgrade' WHEN -1 THEN 'downgrade' ELSE 'lateral' END
           AS direction,
       count(*) AS changes, count(DISTINCT user_id) AS users, sum(step)::DOUBLE AS mrr_change
FROM moves WHERE from_tier <> to_tier GROUP BY ALL
"""

TIER_REVERSALS = f"""
SELECT user_id, transaction_date AS start_date, end_date,
       lag(subscription_tier) OVER {_TIMELINE} AS home_tier, subscription_tier AS tried_tier,
       (end_date - transaction_date)::INT AS days_held
FROM {sql.versions(sql.daily())}
QUALIFY days_held <= 7 AND home_tier = lead(subscription_tier) OVER {_TIMELINE}
"""

TOP_TIER_PATHS = f"""
WITH paths AS (
    SELECT string_agg(subscription_tier, '>' ORDER BY transaction_date) AS tier_path
    FROM {sql.versions(sql.daily())} GROUP BY user_id)
SELECT (row_number() OVER (ORDER BY count(*) DESC, tier_path))::INT AS place, tier_path,
       count(*) AS users, count(*) / (SELECT count(*) FROM paths) AS user_share
FROM paths GROUP BY tier_path QUALIFY place <= 50
"""

TIER_TENURE_PERCENTILES = """
WITH ranked AS (
    SELECT subscription_tier, (end_date - transaction_date)::INT AS days,
           100 * row_number() OVER (PARTITION BY subscription_tier ORDER BY days) AS reached,
           count(*) OVER (PARTITION BY subscription_tier) AS n
    FROM user_profiles WHERE NOT is_active AND end_date >= transaction_date)
SELECT subscription_tier, count(*) AS versions, avg(days) AS mean_days,
       min(days) FILTER (reached >= 50 * n) AS p50_days,
       min(days) FILTER (reached >= 90 * n) AS p90_days,
       min(days) FILTER (reached >= 99 * n) AS p99_days, max(days) AS max_days
FROM ranked GROUP BY ALL
"""

PAYING_SURVIVAL_CURVE = f"""
WITH kept AS {sql.daily("2024-12-31")},
starts AS (
    SELECT user_id, min(transaction_date) AS start,
           arg_min(subscription_tier, transaction_date) AS first_tier
    FROM kept WHERE subscription_tier IN {sql.PAID_TIERS} GROUP BY user_id),
stops AS (
    SELECT *, (SELECT min(transaction_date) FROM kept
               WHERE kept.user_id = starts.user_id AND transaction_date > start
                 AND subscription_tier NOT IN {sql.PAID_TIERS}) AS stop
    FROM starts),
spells AS (SELECT *, (coalesce(stop, DATE '2024-12-31') - start)::INT AS days FROM stops),
steps AS (
    SELECT first_tier, duration_days, count(*) AS at_risk,
           count(stop) FILTER (days = duration_days) AS ended
    FROM (SELECT DISTINCT first_tier, days AS duration_days FROM spells WHERE stop IS NOT NULL)
    JOIN spells USING (first_tier) WHERE days >= duration_days GROUP BY ALL)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY first_tier ORDER BY duration_days)
          AS survival
FROM steps
"""

USER_LIFETIME_REVENUE = f"""
WITH priced AS (
    SELECT *, {sql.price()} AS price, price - lag(price) OVER {_TIMELINE} AS step
    FROM {sql.versions(sql.daily("2024-12-31"))}),
billed AS (
    SELECT user_id, count(*) AS days, sum(price::DOUBLE / day(last_day(day))) AS amount
    FROM priced JOIN {sql.days("2023-01-01", "2024-12-31")}
         ON transaction_date <= day AND day < coalesce(end_date, 'infinity')
    WHERE price > 0 GROUP BY user_id)
SELECT user_id, min(transaction_date) AS first_date,
       arg_max(subscription_tier, transaction_date) AS current_tier,
       count(*) FILTER (step > 0) AS upgrades, count(*) FILTER (step < 0) AS downgrades,
       coalesce(days, 0) AS paid_days, coalesce(amount, 0) AS revenue
FROM priced LEFT JOIN billed USING (user_id) GROUP BY ALL
"""

STALE_SUBSCRIPTIONS = f"""
SELECT user_id, subscription_tier, transaction_date AS last_event_date,
       (DATE '2024-12-31' - transaction_date)::INT AS days_silent,
       {sql.price()}::DOUBLE AS mrr_at_risk
FROM {sql.latest()} WHERE mrr_at_risk > 0 AND days_silent > 90
"""

TRIAL_CONVERSION = f"""
WITH days AS {sql.daily("2024-12-31")},
trials AS (
    SELECT user_id, min(transaction_date) AS began FROM days
    WHERE subscription_tier = 'Trial' GROUP BY user_id),
outcomes AS (
    SELECT began, min(transaction_date) - began AS waited,
           arg_min(subscription_tier, transaction_date) AS first_paid
    FROM trials LEFT JOIN days ON days.user_id = trials.user_id AND transaction_date > began
         AND subscription_tier IN {sql.PAID_TIERS}
    GROUP BY trials.user_id, began)
SELECT date_trunc('month', began)::DATE AS month_start, count(*) AS trials,
       count(waited) AS converted, count(*) FILTER (waited <= 45) AS converted_in_time,
       avg(waited) AS mean_days_to_convert, sum({sql.price("first_paid")})::DOUBLE AS first_mrr
FROM outcomes GROUP BY ALL
"""

WIN_BACK_REPORT = f"""
WITH days AS (SELECT *, {sql.price()} AS price FROM {sql.daily("2024-12-31")}),
lapses AS (
    SELECT *, lag(price) OVER (PARTITION BY user_id ORDER BY transaction_date) AS lost
    FROM days QUALIFY lost > 0 AND price = 0)
SELECT date_trunc('month', l.transaction_date)::DATE AS month_start,
       l.subscription_tier AS left_for, count(*) AS lapses, sum(lost)::DOUBLE AS lost_mrr,
       count(back.price) AS won_back, coalesce(sum(back.price), 0)::DOUBLE AS won_back_mrr,
       avg(back.transaction_date - l.transaction_date) AS mean_days_away
FROM lapses l ASOF LEFT JOIN (FROM days WHERE price > 0) back
     ON back.user_id = l.user_id AND l.transaction_date < back.transaction_date
GROUP BY ALL
"""
