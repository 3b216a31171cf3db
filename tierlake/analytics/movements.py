"""MRR movements, cohort and yearly retention, and the impact of late or pending events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    nullif,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tierlake.analytics.timeline import (
    MONTH,
    TIER_HISTORY,
    filter_complete_events,
    each_month,
    get_event_order_columns,
    group_by_month,
    detect_hot_users,
    build_month_end_spans,
    user_window,
)
from tierlake.functions.dates import Period, month_end, month_number_expr, month_start
from tierlake.functions.pricing import LIST_PRICES, Prices, round_money, lookup_price
from tierlake.operators.sets import union_feeds
from tierlake.operators.skew import aggregate_within_keys
from tierlake.schema import DATE, LANDED_AT, TIER, USER_ID

_MOVEMENT_TYPES = ("new", "reactivation", "expansion", "contraction", "churned")


def compute_monthly_mrr_movements(
    events: DataFrame, period: Period, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Compute each month's opening MRR, movements by type and closing MRR. Losses are negative.

    A user who starts paying counts as a reactivation if they paid at an earlier month end, and as
    new otherwise. The lookback starts at the month end just before the period.
    """
    months = period.months
    mrr = col("mrr")
    previous_mrr = lag(mrr, 1, 0).over(user_window(MONTH))
    has_paid = (
        F.max(mrr).over(user_window(MONTH).rowsBetween(Window.unboundedPreceding, -1))
        > 0
    )
    movement_type = (
        when(previous_mrr == 0, when(has_paid, "reactivation").otherwise("new"))
        .when(mrr == 0, "churned")
        .when(mrr > previous_mrr, "expansion")
        .otherwise("contraction")
    )
    deltas = (
        build_month_end_spans(events, range(months.start - 1, months.stop))
        .withColumn("mrr", lookup_price(TIER, prices))
        .select(
            MONTH, movement_type.alias("cause"), (mrr - previous_mrr).alias("change")
        )
        .groupBy(MONTH, "cause")
        .agg(F.sum("change").alias("change"))
    )

    def sum_deltas_if(condition: Column) -> Column:
        return round_money(F.sum(when(condition, col("change"))))

    is_current_month = col("changed_in") == col(MONTH)
    totals = group_by_month(_carry_forward(deltas, months), months).agg(
        month_start(col(MONTH)).alias("month_start"),
        sum_deltas_if(~is_current_month).alias("opening_mrr"),
        *(
            sum_deltas_if(is_current_month & (col("cause") == name)).alias(
                f"{name}_mrr"
            )
            for name in _MOVEMENT_TYPES
        ),
        round_money(F.sum("change")).alias("closing_mrr"),
    )
    return totals.drop(MONTH)


def restated_mrr(
    events: DataFrame, period: Period, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Compare month-end MRR as reported at the time with MRR restated for late-arriving events.

    The restated view counts an event from the month of its event date; the reported view also
    requires it to have landed. Both views are computed in a single pass over each user's months.
    """
    months = period.months
    views = ("reported", "restated")
    event_month = greatest(month_number_expr(DATE), lit(months.start))
    event = struct(DATE, LANDED_AT, TIER)
    events_by_month = (
        filter_complete_events(events)
        .withColumns(
            {
                "restated": event_month,
                "reported": greatest(event_month, month_number_expr(LANDED_AT)),
            }
        )
        .withColumn(MONTH, explode(array("restated", nullif("reported", "restated"))))
        .filter(col(MONTH) < months.stop)
    )
    latest_event_aggs = {
        view: (F.max, when(col(view) == col(MONTH), event)) for view in views
    }
    latest_events = aggregate_within_keys(
        events_by_month, [USER_ID], [MONTH], latest_event_aggs, detect_hot_users(events)
    )
    window = user_window(MONTH)
    user_mrr = (
        latest_events.withColumns({view: F.max(view).over(window) for view in views})
        .withColumns({view: lookup_price(col(view)[TIER], prices) for view in views})
        .withColumn("differs", (col("reported") != col("restated")).cast("int"))
    )
    measures = (*views, "differs")
    deltas = (
        user_mrr.withColumns({m: col(m) - lag(m, 1, 0).over(window) for m in measures})
        .groupBy(MONTH)
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
    )
    totals = group_by_month(_carry_forward(deltas, months), months).agg(
        month_end(col(MONTH)).alias("month_end"),
        *(round_money(F.sum(view)).alias(f"{view}_mrr") for view in views),
        round_money(F.sum("restated") - F.sum("reported")).alias("mrr_difference"),
        zeroifnull(F.sum("differs")).alias("users_restated"),
    )
    return totals.drop(MONTH)


def compute_cohort_retention(
    events: DataFrame, period: Period, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Compute paying users and MRR at each month end, by cohort (the month first seen)."""
    spans = build_month_end_spans(
        events, period.months, first_date=(F.min, col(DATE))
    ).withColumns(
        {
            "cohort": month_number_expr(first("first_date").over(user_window(MONTH))),
            "mrr": lookup_price(TIER, prices),
        }
    )
    month, cohort = col(MONTH), col("cohort")
    cohort_size = count("*")
    paying_users = count_if(col("mrr") > 0)
    return (
        each_month(spans)
        .groupBy("cohort", MONTH)
        .agg(
            month_start(cohort).alias("cohort_month"),
            month_end(month).alias("month_end"),
            (month - cohort).alias("months_since"),
            cohort_size.alias("cohort_users"),
            paying_users.alias("paying_users"),
            round_money(F.sum("mrr")).alias("total_mrr"),
            (paying_users / cohort_size).alias("paying_share"),
        )
        .drop("cohort", MONTH)
    )


def compute_yearly_retention(
    events: DataFrame, period: Period, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Compute month-end revenue retention for users who were paying 12 months earlier.

    Net retention includes their upgrades; gross retention caps each user at the earlier amount.
    """
    months = period.months
    spans = build_month_end_spans(events, range(months.start - 12, months.stop))
    mrr_with_baseline = (
        each_month(spans.withColumn("mrr", lookup_price(TIER, prices)))
        .withColumn("base", lag("mrr", 12).over(user_window(MONTH)))
        .filter(col("base") > 0)
    )
    return (
        group_by_month(mrr_with_baseline, months)
        .agg(
            month_end(col(MONTH)).alias("month_end"),
            count("base").alias("base_users"),
            round_money(F.sum("base")).alias("base_mrr"),
            round_money(F.sum("mrr")).alias("current_mrr"),
            round_money(F.sum(least("base", "mrr"))).alias("kept_mrr"),
        )
        .drop(MONTH)
        .withColumn("net_retention", try_divide("current_mrr", "base_mrr"))
        .withColumn("gross_retention", try_divide("kept_mrr", "base_mrr"))
    )


def compute_pending_mrr_impact(
    events: DataFrame, pending_events: DataFrame, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Compute the per-tier impact of merging `pending_events` into a history built from `events`.

    A tier change counts as leaving one tier and joining another; a new user only counts as joining.
    As in the merge, changes to or from a null tier are ignored.
    """
    event = struct(*get_event_order_columns(events))
    current = col("now")
    projected = col("after")
    stored_event = when(col("origin") == "stored", event)
    is_current = col("view") == "now"
    has_changed = col("moves")
    user_delta = col("users_after") - col("users_now")
    return (
        union_feeds({"stored": events, "pending": pending_events})
        .filter(isnotnull(USER_ID))
        .groupBy(USER_ID)
        .agg(F.max(stored_event).alias("now"), F.max(event).alias("after"))
        .withColumn("moves", current.isNull() | TIER_HISTORY.differ(current, projected))
        .withColumn("after", when(has_changed, projected).otherwise(current))
        .unpivot("moves", ["now", "after"], "view", "event")
        .filter(isnotnull("event"))
        .groupBy(col("event")[TIER].alias(TIER))
        .agg(
            count_if(is_current).alias("users_now"),
            count_if(~is_current & has_changed).alias("joining"),
            count_if(is_current & has_changed).alias("leaving"),
            count_if(~is_current).alias("users_after"),
        )
        .withColumn("mrr_change", round_money(user_delta * lookup_price(TIER, prices)))
    )


def _carry_forward(deltas: DataFrame, months: range) -> DataFrame:
    """Repeat each delta for every later month, so that summing by month gives a running total."""
    exploded_month = explode(sequence("changed_in", lit(months[-1])))
    return deltas.withColumnRenamed(MONTH, "changed_in").withColumn(
        MONTH, exploded_month
    )
