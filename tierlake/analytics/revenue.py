"""Monthly recurring revenue (MRR) from the tier history. Users are counted before pricing."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    current_date,
    date_sub,
    datediff,
    explode,
    greatest,
    grouping,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    sequence,
    stack,
    try_divide,
    when,
    year,
)

from tierlake.analytics.timeline import TIER_HISTORY
from tierlake.functions.dates import (
    Period,
    days_in_month,
    month_number_expr,
    month_start,
)
from tierlake.functions.pricing import (
    LIST_PRICES,
    Prices,
    is_paid,
    round_money,
    lookup_price,
)
from tierlake.functions.text import normalize_name
from tierlake.operators.intervals import (
    SINCE,
    UNTIL,
    clip_spans,
    effective_spans,
    versions_as_of,
)
from tierlake.operators.scd2 import active_versions
from tierlake.schema import DATE, TIER, USER_ID

USERS = "total_active_users"
REPORT_DATE = "report_date"


def filter_active_subscribers(history: DataFrame) -> DataFrame:
    """Return the rows that count towards MRR: active versions with a non-null user ID."""
    return active_versions(history).filter(isnotnull(USER_ID))


def with_prices(user_counts: DataFrame, prices: Prices) -> DataFrame:
    """Add price and MRR columns to per-tier user counts. Only the total is rounded."""
    price = lookup_price(TIER, prices)
    amount_columns = {
        "tier_price": price.cast("double"),
        "total_mrr": round_money(col(USERS) * price),
    }
    return user_counts.withColumns(amount_columns)


def compute_mrr_by_tier(
    subscribers: DataFrame, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Compute the user count, price and MRR per tier. Null user IDs are not counted."""
    return with_prices(
        subscribers.groupBy(TIER).agg(count(USER_ID).alias(USERS)), prices
    )


def build_mrr_report(
    subscribers: DataFrame,
    report_date: date | None = None,
    prices: Prices = LIST_PRICES,
) -> DataFrame:
    """Return MRR by tier with a report date column, which defaults to today."""
    report_date_col = current_date() if report_date is None else lit(report_date)
    return compute_mrr_by_tier(subscribers, prices).withColumn(
        REPORT_DATE, report_date_col
    )


def compute_mrr_as_of(
    history: DataFrame, as_of_date: date, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Compute a point-in-time MRR report from the validity intervals, counting each user once."""
    return build_mrr_report(
        versions_as_of(history, TIER_HISTORY, as_of_date), as_of_date, prices
    )


def daily_mrr(
    history: DataFrame, period: Period, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Return the equivalent of `compute_mrr_as_of` for every day of the period.

    Each span contributes +1 on its start date and -1 on its end date. These deltas are aggregated
    to one row per tier and day, and only their running totals are exploded into daily rows.
    """
    spans = clip_spans(effective_spans(history, TIER_HISTORY), period)
    stacked_deltas = stack(lit(2), SINCE, lit(1), UNTIL, lit(-1))
    deltas = spans.select(TIER, stacked_deltas.alias(SINCE, "step"))
    tier_window = Window.partitionBy(TIER).orderBy(SINCE)
    user_counts = (
        deltas.groupBy(TIER, SINCE)
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {
                USERS: F.sum("step").over(tier_window),
                UNTIL: lead(SINCE).over(tier_window),
            }
        )
        .filter(col(USERS) > 0)
    )
    days = explode(sequence(SINCE, date_sub(UNTIL, 1)))
    return (
        with_prices(user_counts, prices)
        .withColumn(REPORT_DATE, days)
        .drop(SINCE, UNTIL, "step")
    )


def compute_prorated_revenue(
    history: DataFrame, period: Period, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Compute revenue per month and tier, prorated by days on the tier within the period."""
    month = col("month")
    months = sequence(month_number_expr(SINCE), month_number_expr(date_sub(UNTIL, 1)))
    active_days = datediff(
        least(UNTIL, month_start(month + 1)), greatest(SINCE, month_start(month))
    )
    priced_user_days = (lookup_price(TIER, prices) * col("user_days")).cast("double")
    return (
        clip_spans(effective_spans(history, TIER_HISTORY), period)
        .withColumn("month", explode(months))
        # The spans are already partitioned by user, so counting distinct users needs no shuffle.
        .groupBy(USER_ID, "month", TIER)
        .agg(F.sum(active_days).alias("days"))
        .groupBy(month_start(month).alias("month_start"), TIER)
        .agg(count("*").alias("users"), F.sum("days").alias("user_days"))
        .withColumn("revenue", priced_user_days / days_in_month("month_start"))
    )


def compute_mrr_subtotals(
    history: DataFrame, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Compute active MRR by tier and start year, with all subtotals and the grand total.

    `all_tiers` and `all_years` distinguish subtotals from groups with a null tier or year.
    """
    subscribers = filter_active_subscribers(history).select(
        USER_ID,
        TIER,
        year(DATE).alias("start_year"),
        lookup_price(TIER, prices).alias("price"),
    )
    # Spark's cube omits the grand total on empty input, so add a null row that affects no totals.
    padded = subscribers.unionByName(
        subscribers.sparkSession.range(1).select(), allowMissingColumns=True
    )
    grouping_flags = {
        "all_tiers": grouping(TIER) == 1,
        "all_years": grouping("start_year") == 1,
    }
    return (
        padded.cube(TIER, "start_year")
        .agg(
            *(flag.alias(name) for name, flag in grouping_flags.items()),
            count(USER_ID).alias("active_rows"),
            count_distinct(USER_ID).alias("distinct_users"),
            round_money(F.sum("price")).alias("total_mrr"),
        )
        .filter("active_rows > 0 OR (all_tiers AND all_years)")
        .select(
            *grouping_flags,
            TIER,
            "start_year",
            "active_rows",
            "distinct_users",
            "total_mrr",
        )
        .withColumn("mrr_per_user", try_divide("total_mrr", "distinct_users"))
    )


def find_unpriced_tiers(history: DataFrame, prices: Prices = LIST_PRICES) -> DataFrame:
    """Find active tiers priced at 0 and estimate the MRR lost to misspelled tier names.

    A name counts as misspelled if it differs from a priced tier only in padding or ASCII case.
    """
    normalized_tier = normalize_name(TIER)
    likely_tier = coalesce(
        *(when(normalized_tier == normalize_name(lit(tier)), tier) for tier in prices)
    )
    return (
        filter_active_subscribers(history)
        .filter(isnull(TIER) | ~is_paid(TIER, prices))
        .groupBy(TIER)
        .agg(count("*").alias("active_rows"))
        .withColumn("likely_tier", likely_tier)
        .withColumn(
            "lost_mrr",
            round_money(col("active_rows") * lookup_price("likely_tier", prices)),
        )
    )
