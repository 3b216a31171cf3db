"""Tier pricing. Amounts are computed as decimals for exactness and returned as doubles."""

from collections.abc import Mapping
from decimal import Decimal
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DecimalType

Prices = Mapping[str, Decimal]

# Monthly list price per user. Any tier that does not match exactly is free.
LIST_PRICES: Prices = MappingProxyType(
    {"Basic": Decimal("9.99"), "Premium": Decimal("19.99"), "Ultra": Decimal("29.99")}
)

# Catch-all state for tiers without a price.
UNPAID_TIER = "Other"


def lookup_price(tier: Column | str, prices: Prices = LIST_PRICES) -> Column:
    """Return a tier's monthly price at full precision; 0 for a null or unknown tier."""
    tier = _to_column(tier)
    price_cases = [when(tier == name, price) for name, price in prices.items()]
    decimal_prices = [Decimal(str(price)) for price in prices.values()]
    scale = max([2, *(-price.as_tuple().exponent for price in decimal_prices)])
    integer_digits = max([6, *(price.adjusted() + 1 for price in decimal_prices)])
    return coalesce(*price_cases, lit(Decimal(0))).cast(
        DecimalType(integer_digits + scale, scale)
    )


def is_paid(tier: Column | str, prices: Prices = LIST_PRICES) -> Column:
    """Return whether the tier is on the price list; null for a null tier."""
    return _to_column(tier).isin(list(prices))


def tier_state(tier: Column | str, prices: Prices = LIST_PRICES) -> Column:
    """Return the tier if it is on the price list, otherwise `UNPAID_TIER`."""
    return when(is_paid(tier, prices), _to_column(tier)).otherwise(UNPAID_TIER)


def round_money(amount: Column | str) -> Column:
    """Round an amount to cents and cast it to double for reporting; null becomes 0."""
    return coalesce(F.round(amount, 2).cast("double"), lit(0.0))


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column
