"""MRR calculated from effective-dated price books.

A price applies from its `valid_from` until the next price for the same book and tier; a tier with
no price is free. User counts are aggregated before joining to the books to keep the joins small.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    col,
    collect_list,
    collect_set,
    explode,
    last_day,
    lit,
    stack,
    struct,
    zeroifnull,
)

from tierlake.analytics.revenue import (
    REPORT_DATE,
    USERS,
    filter_active_subscribers,
    daily_mrr,
)
from tierlake.functions.dates import Period
from tierlake.functions.pricing import round_money
from tierlake.schema import DATE, TIER

BOOK = "price_book"


def compute_mrr_by_price_book(
    history: DataFrame, price_books: DataFrame, list_price_date: date
) -> DataFrame:
    """Compute the MRR of the active versions under each price book.

    `list_mrr` uses the price as of `list_price_date` for all users. `locked_mrr` uses the price as
    of each version's start date.
    """
    book_names = price_books.agg(collect_set(BOOK)).scalar()
    user_count = col("count")
    list_price = _price_as_of(lit(list_price_date))
    return (
        filter_active_subscribers(history)
        .groupBy(TIER, DATE)
        .count()
        .withColumn("books", book_names)
        .withColumn(BOOK, explode("books"))
        .join(_build_price_schedules(price_books), [BOOK, TIER], "left")
        .groupBy(BOOK, TIER)
        .agg(
            F.sum(user_count).alias(USERS),
            round_money(F.max(list_price)).alias("list_price"),
            round_money(F.sum(user_count * list_price)).alias("list_mrr"),
            round_money(F.sum(user_count * _price_as_of(col(DATE)))).alias(
                "locked_mrr"
            ),
        )
    )


def compute_price_volume_effects(
    history: DataFrame, price_books: DataFrame, period: Period
) -> DataFrame:
    """Decompose each price book's monthly MRR change into volume and price effects.

    `volume_effect` is the change in user count at opening prices. `price_effect` is the change in
    prices applied to the closing user count. Opening MRR plus both effects equals closing MRR.
    """
    day = col(REPORT_DATE)
    opening_day = period.first.replace(day=1) - timedelta(days=1)
    month_ends = daily_mrr(history, Period(opening_day, period.last)).filter(
        day == last_day(day)
    )
    previous_month_end, next_month_end = (
        last_day(add_months(day, offset)) for offset in (-1, 1)
    )
    mrr, mrr_at_opening_prices = (
        col(USERS) * _price_as_of(price_date)
        for price_date in (day, previous_month_end)
    )

    # Each month-end snapshot supplies that month's closing MRR and the next month's opening MRR.
    null = lit(None)
    stacked_amounts = stack(
        lit(2), day, null, mrr_at_opening_prices, mrr, next_month_end, mrr, null, null
    )
    amount_columns = ("opening", "repriced", "closing")
    opening, repriced, closing = (
        zeroifnull(F.sum(column)) for column in amount_columns
    )
    return (
        month_ends.join(_build_price_schedules(price_books), TIER)
        .select(BOOK, stacked_amounts.alias("month_end", *amount_columns))
        .filter(col("month_end").between(period.first, period.last))
        .groupBy(BOOK, "month_end")
        .agg(
            round_money(opening).alias("opening_mrr"),
            round_money(repriced - opening).alias("volume_effect"),
            round_money(closing - repriced).alias("price_effect"),
            round_money(closing).alias("closing_mrr"),
        )
    )


def _build_price_schedules(price_books: DataFrame) -> DataFrame:
    schedule = collect_list(struct("valid_from", "tier_price"))
    return price_books.groupBy(BOOK, TIER).agg(schedule.alias("schedule"))


def _price_as_of(as_of_date: Column) -> Column:
    candidate_prices = F.filter(
        "schedule", lambda price: price["valid_from"] <= as_of_date
    )
    return array_max(candidate_prices)["tier_price"]
