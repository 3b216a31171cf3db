"""Reconcile billed amounts reported by source systems, which the list-price MRR report ignores."""

from collections.abc import Mapping
from decimal import Decimal
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tierlake.functions.json_text import (
    json_items,
    json_kind,
    json_member,
    json_number,
    json_text,
    with_json_values,
)
from tierlake.functions.pricing import LIST_PRICES, Prices, round_money, lookup_price
from tierlake.operators.latest import latest_per_key
from tierlake.operators.scd2 import Dimension
from tierlake.schema import DATE, FILE_NAME, LANDED_AT, RAW_LINE, LINE_NO, TIER, USER_ID

CYCLE = "billing_cycle"

# SCD2 history of tier and billing cycle, with null-safe change detection.
BILLING_HISTORY = Dimension(
    keys=(USER_ID,),
    tracked=(TIER, CYCLE),
    effective=DATE,
    carried=("channel",),
    tie_breakers=(LANDED_AT, FILE_NAME, LINE_NO),
    null_safe=True,
)

# Months covered by one payment in each billing cycle.
CYCLE_MONTHS: Mapping[str, int] = MappingProxyType({"monthly": 1, "annual": 12})
# Months charged per billing cycle, and the add-on price as a fraction of the seat price.
CHARGED_MONTHS: Mapping[str, int] = MappingProxyType({"monthly": 1, "annual": 10})
ADDON_SHARE = Decimal("0.2")

_HALF_A_CENT = Decimal("0.005")


def compare_billed_to_list_mrr(
    events: DataFrame,
    prices: Prices = LIST_PRICES,
    cycle_months: Mapping[str, int] = CYCLE_MONTHS,
) -> DataFrame:
    """Compare list-price MRR with billed amounts normalized to a month, per tier and cycle.

    `events` is the output of `parse_billing_events`. A user is included if their latest event has
    an amount and a known cycle. A negative `mrr_gap` is revenue that is reported but not billed,
    such as the discount on annual plans.
    """
    months = _lookup_cycle_months(cycle_months)
    # Sum as decimals for exactness. Amounts that overflow are summed as doubles, not dropped.
    decimal_amount = col("billing_amount").try_cast("decimal(26,10)")
    overflow_amount = when(decimal_amount.isNull(), col("billing_amount"))
    total_billed = zeroifnull(F.sum(decimal_amount)).cast("double") + zeroifnull(
        F.sum(overflow_amount)
    )
    return (
        latest_per_key(
            events.filter(isnotnull(USER_ID)),
            [USER_ID],
            BILLING_HISTORY.recency(events),
        )
        .filter(months.isNotNull() & isnotnull("billing_amount"))
        .groupBy(TIER, CYCLE)
        .agg(
            count("*").alias("users"),
            round_money(count("*") * lookup_price(TIER, prices)).alias("list_mrr"),
            (total_billed / months).alias("billed_mrr"),
        )
        .withColumn("mrr_gap", col("billed_mrr") - col("list_mrr"))
    )


def find_billing_discrepancies(
    lines: DataFrame,
    prices: Prices = LIST_PRICES,
    charged_months: Mapping[str, int] = CHARGED_MONTHS,
    addon_share: Decimal = ADDON_SHARE,
) -> DataFrame:
    """Return the lines whose `billing` object is 'overbilled', 'underbilled' or 'uncheckable'.

    The expected amount is the tier price for the seats and add-ons over the cycle's charged
    months, less the percentage discount, rounded half up to cents. The tolerance is half a cent
    either way. A line is uncheckable if its cycle is unknown, its amount is not numeric, or its
    seats, add-ons or discount are invalid.
    """
    payload = col("sent")

    def parse_number(name: str, default: str) -> Column:
        return when(payload[name].isNull(), default).otherwise(
            json_number(payload[name])
        )

    billing_fields = {
        USER_ID: json_text(payload[USER_ID]),
        TIER: json_text(payload[TIER]),
        CYCLE: json_text(json_member(payload["billing"], "cycle")),
        "amount": json_number(json_member(payload["billing"], "amount")),
        "seats": parse_number("seats", "1"),
        "discount": parse_number("discount", "0"),
        "addons": array_size(json_items(coalesce(payload["addons"], lit("[]")))),
    }
    amount, seats, discount = (
        col(name).cast("double") for name in ("amount", "seats", "discount")
    )
    is_valid = (
        amount.isNotNull() & (seats > 0) & (seats % 1 == 0) & discount.between(0, 100)
    )
    unit_price = lookup_price(TIER, prices) * _lookup_cycle_months(charged_months).cast(
        "decimal(3,0)"
    )
    addon_units = col("addons") * addon_share
    # Use decimals for exact rounding, falling back to doubles on overflow.
    gross_amount = unit_price * (col("seats").try_cast("decimal(18,0)") + addon_units)
    discount_factor = (100 - col("discount").try_cast("decimal(18,15)")) * Decimal(
        "0.01"
    )
    decimal_due = F.round(
        gross_amount.try_cast("decimal(19,6)")
        * discount_factor.try_cast("decimal(18,17)"),
        2,
    )
    amount_due = coalesce(
        decimal_due.cast("double"),
        F.round(unit_price * (seats + addon_units) * (1 - discount / 100), 2),
    )
    difference = col("amount").try_cast("decimal(37,20)") - decimal_due

    def exceeds_tolerance(sign: int) -> Column:
        return coalesce(
            sign * difference > _HALF_A_CENT,
            sign * (amount - amount_due) > _HALF_A_CENT,
        )

    expected = when(is_valid, amount_due)
    finding = (
        when(expected.isNull(), "uncheckable")
        .when(exceeds_tolerance(1), "overbilled")
        .when(exceeds_tolerance(-1), "underbilled")
    )
    return (
        with_json_values(
            lines,
            "sent",
            RAW_LINE,
            [USER_ID, TIER, "billing", "seats", "addons", "discount"],
        )
        .filter(json_kind(payload["billing"]) == "object")
        # The generator blocks pushdown of the finding filter, which would re-parse fields on each use.
        .select(
            FILE_NAME,
            LINE_NO,
            inline(array(struct(*(v.alias(k) for k, v in billing_fields.items())))),
        )
        .withColumns(
            {"billed_amount": amount, "expected_amount": expected, "finding": finding}
        )
        .filter(isnotnull("finding"))
        .select(
            FILE_NAME,
            LINE_NO,
            USER_ID,
            TIER,
            "billed_amount",
            "expected_amount",
            "finding",
        )
    )


def _lookup_cycle_months(months_by_cycle: Mapping[str, int]) -> Column:
    return coalesce(
        *(
            when(col(CYCLE) == cycle, months)
            for cycle, months in months_by_cycle.items()
        )
    )
