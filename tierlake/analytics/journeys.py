"""User lifecycle analytics: tier transitions, tenure, churn and lifetime revenue."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    datediff,
    desc,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    product,
    row_number,
    sort_array,
    struct,
    trunc,
    when,
)

from tierlake.analytics.timeline import (
    get_end_of_day_tiers,
    get_latest_events,
    user_window,
    build_tier_history,
)
from tierlake.functions.dates import TICKS_PER_MONTH, Period, month_ticks
from tierlake.functions.pricing import (
    LIST_PRICES,
    Prices,
    is_paid,
    round_money,
    lookup_price,
)
from tierlake.operators.scd2 import expired_versions
from tierlake.schema import DATE, END_DATE, TIER, USER_ID


def summarize_tier_transitions(
    events: DataFrame, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Summarize tier transitions per month, with their direction and effect on MRR."""
    price_change = lookup_price("to_tier", prices) - lookup_price("from_tier", prices)
    direction = (
        when(price_change > 0, "upgrade")
        .when(price_change < 0, "downgrade")
        .otherwise("lateral")
    )
    transitions = build_tier_history(events).select(
        USER_ID,
        trunc(DATE, "month").alias("month_start"),
        lag(TIER).over(user_window(DATE)).alias("from_tier"),
        col(TIER).alias("to_tier"),
    )
    return (
        transitions.filter(isnotnull("from_tier"))
        .groupBy("month_start", "from_tier", "to_tier")
        .agg(
            direction.alias("direction"),
            F.count("*").alias("changes"),
            count_distinct(USER_ID).alias("users"),
            round_money(F.count("*") * price_change).alias("mrr_change"),
        )
    )


def find_tier_reversals(events: DataFrame, within_days: int = 7) -> DataFrame:
    """Return the versions where a user reverted to their previous tier within `within_days`."""
    window = user_window(DATE)
    versions = build_tier_history(events).select(
        USER_ID,
        col(DATE).alias("start_date"),
        END_DATE,
        lag(TIER).over(window).alias("home_tier"),
        col(TIER).alias("tried_tier"),
        datediff(END_DATE, DATE).alias("days_held"),
        lead(TIER).over(window).alias("next_tier"),
    )
    is_reversal = (col("next_tier") == col("home_tier")) & (
        col("days_held") <= within_days
    )
    return versions.filter(is_reversal).drop("next_tier")


def get_top_tier_paths(events: DataFrame, count: int = 50) -> DataFrame:
    """Return the `count` most common tier paths, such as 'Trial>Basic', with their share of users.

    Paths are never truncated. They have at most one step per day, which bounds their length.
    """
    ordered_tiers = sort_array(collect_list(struct(DATE, TIER)))[TIER]
    paths = (
        build_tier_history(events)
        .groupBy(USER_ID)
        .agg(array_join(ordered_tiers, ">").alias("tier_path"))
        .groupBy("tier_path")
        .agg(F.count("*").alias("users"))
    )
    sort_order = [desc("users"), asc("tier_path")]
    return (
        paths.orderBy(*sort_order)
        .limit(count)
        .select(
            row_number().over(Window.orderBy(*sort_order)).alias("place"),
            "tier_path",
            "users",
            (col("users") / paths.agg(F.sum("users")).scalar()).alias("user_share"),
        )
    )


def compute_tenure_percentiles(
    history: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute tenure statistics, in days, for the expired versions of each tier.

    The percentiles are exact. They come from a histogram of durations per tier, so a tier's
    individual rows are never sorted or collected.
    """
    days = col("days")
    version_count = col("count")
    tier_window = Window.partitionBy(TIER)
    histogram = (
        expired_versions(history)
        .filter(col(END_DATE) >= col(DATE))
        .groupBy(TIER, datediff(END_DATE, DATE).alias("days"))
        .count()
        .withColumn("up_to_here", F.sum(version_count).over(tier_window.orderBy(days)))
        .withColumn("in_tier", F.sum(version_count).over(tier_window))
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(when(col("up_to_here") * 100 >= col("in_tier") * percent, days))

    return histogram.groupBy(TIER).agg(
        F.sum(version_count).alias("versions"),
        (F.sum(days * version_count) / F.sum(version_count)).alias("mean_days"),
        *(
            compute_percentile(percent).alias(f"p{percent}_days")
            for percent in percentiles
        ),
        F.max(days).alias("max_days"),
    )


def compute_survival_curves(
    events: DataFrame, as_of_date: date, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Compute Kaplan-Meier survival curves, in days, for paying users by first paid tier.

    A user's paid interval runs from their first paid tier to the next unpaid one. Users still
    paying on `as_of_date` are right-censored: at risk until then, but not counted as churned.
    """
    is_paid_tier = is_paid(TIER, prices)
    first_paid_col = col("first")
    first_paid_expr = F.min(when(is_paid_tier, struct(DATE, TIER))).over(
        user_window(DATE)
    )
    paid_intervals = (
        get_end_of_day_tiers(events, as_of_date)
        .withColumn("first", first_paid_expr)
        .filter(first_paid_col.isNotNull())
        .groupBy(
            USER_ID,
            first_paid_col[TIER].alias("first_tier"),
            first_paid_col[DATE].alias("start"),
        )
        .agg(F.min(when(~is_paid_tier, col(DATE))).alias("stop"))
    )
    duration = datediff(coalesce("stop", lit(as_of_date)), "start")
    tier_window = Window.partitionBy("first_tier")
    conditional_survival = 1 - col("ended") / col("at_risk")
    return (
        paid_intervals.groupBy("first_tier", duration.alias("duration_days"))
        .agg(F.count("*").alias("at_risk"), F.count("stop").alias("ended"))
        .withColumn(
            "at_risk", F.sum("at_risk").over(tier_window.orderBy(desc("duration_days")))
        )
        .filter(col("ended") > 0)
        .withColumn(
            "survival",
            product(conditional_survival).over(tier_window.orderBy("duration_days")),
        )
    )


def summarize_trial_conversions(
    events: DataFrame,
    as_of_date: date,
    trial_tier: str = "Trial",
    within_days: int = 45,
    prices: Prices = LIST_PRICES,
) -> DataFrame:
    """Summarize trial-to-paid conversions and time to convert, by month of first trial.

    `first_mrr` sums the price of each user's first paid tier after the trial. Trials that began
    less than `within_days` before `as_of_date` can still add to `converted_in_time`.
    """
    first_trial_date = F.min(when(col(TIER) == trial_tier, col(DATE))).over(
        user_window(DATE)
    )
    first_paid = col("first_paid")
    days_to_convert = datediff(first_paid[DATE], "trial_start")
    return (
        get_end_of_day_tiers(events, as_of_date)
        .withColumn("trial_start", first_trial_date)
        .filter(isnotnull("trial_start"))
        .groupBy(USER_ID, "trial_start")
        .agg(F.min(when(is_paid(TIER, prices), struct(DATE, TIER))).alias("first_paid"))
        .groupBy(trunc("trial_start", "month").alias("month_start"))
        .agg(
            F.count("*").alias("trials"),
            F.count(first_paid).alias("converted"),
            count_if(days_to_convert <= within_days).alias("converted_in_time"),
            avg(days_to_convert).alias("mean_days_to_convert"),
            round_money(F.sum(lookup_price(first_paid[TIER], prices))).alias(
                "first_mrr"
            ),
        )
    )


def summarize_win_backs(
    events: DataFrame, as_of_date: date, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Summarize churned and recovered MRR by churn month and the unpaid tier users moved to.

    Every lapse counts, including repeated lapses by the same user. A lapse is won back by the
    user's next paid tier up to `as_of_date`, at that tier's price.
    """
    window = user_window(DATE)
    price = col("price")
    previous_price = col("price_before")
    paid_status_changes = (
        get_end_of_day_tiers(events, as_of_date)
        .withColumn("price", lookup_price(TIER, prices))
        .withColumn("price_before", lag(price).over(window))
        .filter((price > 0) != (previous_price > 0))
    )
    win_back = col("back")
    return (
        paid_status_changes.withColumn("back", lead(struct(DATE, price)).over(window))
        .filter(previous_price > 0)
        .groupBy(trunc(DATE, "month").alias("month_start"), col(TIER).alias("left_for"))
        .agg(
            F.count("*").alias("lapses"),
            round_money(F.sum(previous_price)).alias("lost_mrr"),
            F.count(win_back).alias("won_back"),
            round_money(F.sum(win_back["price"])).alias("won_back_mrr"),
            avg(datediff(win_back[DATE], DATE)).alias("mean_days_away"),
        )
    )


def compute_user_lifetimes(
    events: DataFrame, period: Period, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Summarize each user's history to the end of `period`, with paid days and revenue within it."""
    price = col("price")
    price_change = price - lag(price).over(user_window(DATE))
    lifetime_window = user_window(DATE).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    start = greatest(DATE, lit(period.first))
    end = coalesce(END_DATE, lit(period.end))
    is_billable = (price > 0) & (start < end)
    scaled_revenue = F.sum(
        when(is_billable, price * (month_ticks(end) - month_ticks(start))).otherwise(0)
    )
    return (
        build_tier_history(events, period.last)
        .withColumn("price", lookup_price(TIER, prices))
        .withColumns(
            {"step": price_change, "current_tier": last(TIER).over(lifetime_window)}
        )
        .groupBy(USER_ID, "current_tier")
        .agg(
            F.min(DATE).alias("first_date"),
            count_if(col("step") > 0).alias("upgrades"),
            count_if(col("step") < 0).alias("downgrades"),
            F.sum(when(is_billable, datediff(end, start)).otherwise(0)).alias(
                "paid_days"
            ),
            (scaled_revenue.cast("double") / TICKS_PER_MONTH).alias("revenue"),
        )
        .select(
            USER_ID,
            "first_date",
            "current_tier",
            "upgrades",
            "downgrades",
            "paid_days",
            "revenue",
        )
    )


def find_dormant_subscribers(
    events: DataFrame, today: date, max_days: int = 90, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Return users who count towards MRR but whose latest event is more than `max_days` old."""
    latest_activity = get_latest_events(events).select(
        USER_ID,
        TIER,
        col(DATE).alias("last_event_date"),
        datediff(lit(today), DATE).alias("days_silent"),
        round_money(lookup_price(TIER, prices)).alias("mrr_at_risk"),
    )
    return latest_activity.filter(
        (col("mrr_at_risk") > 0) & (col("days_silent") > max_days)
    )
