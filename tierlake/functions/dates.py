"""Calendar arithmetic. Months are represented as integers: `year * 12 + month - 1`."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofmonth,
    floor,
    last_day,
    lit,
    make_date,
    pmod,
    to_date,
    try_to_date,
    when,
    year,
)

# The least common multiple of 28, 29, 30 and 31, so every day is a whole number of ticks.
TICKS_PER_MONTH = 377_580


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the period ends on {self.last}, before it starts on {self.first}"
            )

    @property
    def end(self) -> date:
        """The exclusive end date: the first day after the period."""
        return self.last + timedelta(days=1)

    @property
    def months(self) -> range:
        return range(month_number(self.first), month_number(self.last) + 1)


def month_number(day: date) -> int:
    return day.year * 12 + day.month - 1


def month_number_expr(day: Column | str) -> Column:
    return year(day) * 12 + F.month(day) - 1


def month_start(month: Column) -> Column:
    return make_date(floor(month / 12), pmod(month, lit(12)) + 1, lit(1))


def month_end(month: Column) -> Column:
    return last_day(month_start(month))


def days_in_month(day: Column | str) -> Column:
    return dayofmonth(last_day(day))


def month_ticks(day: Column) -> Column:
    """Convert a date to ticks on a scale with equal-length months, for exact proration."""
    ticks_per_day = (TICKS_PER_MONTH / days_in_month(day)).cast("long")
    return (
        month_number_expr(day).cast("long") * TICKS_PER_MONTH
        + (dayofmonth(day) - 1) * ticks_per_day
    )


def open_end_sentinel() -> Column:
    """Return the far-future date that replaces an open version's null end date in comparisons."""
    return date_from_unix_date(lit(2**31 - 1))


def count_cutoffs_passed(
    timestamp_col: Column | str, cutoffs: Sequence[date]
) -> Column:
    """Count the `cutoffs` at or before a timestamp, returning 0 if it precedes them all."""
    day = to_date(timestamp_col)
    return sum(((day >= cutoff).cast("int") for cutoff in cutoffs), start=lit(0))


def build_cutoff_filters(timestamp_col: str, cutoffs: Sequence[date]) -> list[Column]:
    """Build one filter per half-open time interval delimited by `cutoffs`, earliest first."""
    lower_bounds = [lit(True), *(col(timestamp_col) >= cutoff for cutoff in cutoffs)]
    upper_bounds = [*(col(timestamp_col) < cutoff for cutoff in cutoffs), lit(True)]
    return [lower & upper for lower, upper in zip(lower_bounds, upper_bounds)]


def parse_date_strict(text: Column, pattern: str) -> Column:
    """Parse a date or timestamp string to a date using a Spark `pattern` of numeric fields.

    Return null unless the value is valid and matches the pattern exactly.
    """
    tokens = re.findall("'([^']*)'|([A-Za-z])|(.)", pattern)
    regex = "".join(
        "[0-9]" if digit else re.escape(quoted + separator)
        for quoted, digit, separator in tokens
    )
    parsed_date = try_to_date(when(text.rlike(rf"\A{regex}\z"), text), pattern)
    return when(year(parsed_date) > 0, parsed_date)
