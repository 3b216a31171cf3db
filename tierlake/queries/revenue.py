"""Queries for current and historical monthly recurring revenue (MRR) and MRR movements."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierlake.analytics import billing, movements, price_books, revenue
from tierlake.analytics.timeline import get_latest_events
from tierlake.functions.dates import Period
from tierlake.plans.revenue import preview_report, refresh_daily_series, refresh_report
from tierlake.queries.settings import EVENT_PERIOD, HISTORY_PERIOD
from tierlake.schema import LANDED_AT, RAW_LINE
from tierlake.sources.dataset import Dataset
from tierlake.sources.landing import parse_billing_events, parse_valid_events
from tierlake.sources.scratch import new_scratch_path
from tierlake.sources.table import read_table


def current_mrr_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MRR by tier from each user's latest event, without writing a table."""
    return revenue.build_mrr_report(
        get_latest_events(Dataset(spark, data_dir).events), EVENT_PERIOD.end
    )


def gold_mrr_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the gold report of MRR by tier, built from active history versions."""
    return read_table(spark, _store_report(spark, data_dir))


def gold_report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold report's top 20 tiers by MRR, as displayed during validation."""
    return preview_report(spark, _store_report(spark, data_dir))


def mrr_as_of_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MRR report as of 2022-12-31 from the history's validity intervals."""
    return revenue.compute_mrr_as_of(
        Dataset(spark, data_dir).history, date(2022, 12, 31)
    )


def mrr_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an MRR snapshot for every day in the history period."""
    series_path = new_scratch_path(spark, "daily-mrr")
    refresh_daily_series(
        spark, Dataset(spark, data_dir).history_path, series_path, HISTORY_PERIOD
    )
    return read_table(spark, series_path)


def prorated_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per month and tier, prorated by the days each user held the tier."""
    return revenue.compute_prorated_revenue(
        Dataset(spark, data_dir).history, HISTORY_PERIOD
    )


def mrr_by_price_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MRR per price book, at list price and at the price on each version's start date."""
    dataset = Dataset(spark, data_dir)
    return price_books.compute_mrr_by_price_book(
        dataset.history, dataset.price_books, HISTORY_PERIOD.last
    )


def mrr_price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each price book's monthly MRR change into volume and price effects."""
    dataset = Dataset(spark, data_dir)
    return price_books.compute_price_volume_effects(
        dataset.history, dataset.price_books, HISTORY_PERIOD
    )


def billed_mrr_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare list-price MRR with MRR billed on the latest lines, per tier and billing cycle."""
    return billing.compare_billed_to_list_mrr(
        parse_billing_events(Dataset(spark, data_dir).lines)
    )


def billing_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing lines billed incorrectly for their tier, cycle, seats, add-ons and discount."""
    return billing.find_billing_discrepancies(Dataset(spark, data_dir).lines)


def pending_mrr_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the users and MRR each tier will gain and lose once pending files are ingested."""
    dataset = Dataset(spark, data_dir)
    return movements.compute_pending_mrr_impact(
        dataset.events, parse_valid_events(dataset.lines.select(LANDED_AT, RAW_LINE))
    )


def mrr_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate MRR by tier and active version start year, with subtotals and a grand total."""
    return revenue.compute_mrr_subtotals(Dataset(spark, data_dir).history)


def unpriced_tier_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active tiers priced at zero, and the MRR lost to misspelt tier names."""
    return revenue.find_unpriced_tiers(Dataset(spark, data_dir).history)


def mrr_monthly_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each month's MRR change into new, reactivation, expansion, contraction and churn."""
    return movements.compute_monthly_mrr_movements(
        Dataset(spark, data_dir).events, EVENT_PERIOD
    )


def mrr_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare month-end MRR as known at the time with MRR restated for late-arriving events."""
    return movements.restated_mrr(Dataset(spark, data_dir).events, EVENT_PERIOD)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end paying users and MRR for each monthly cohort of first-seen users."""
    return movements.compute_cohort_retention(
        Dataset(spark, data_dir).events, EVENT_PERIOD
    )


def net_revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue retention at each 2024 month end for users who paid a year earlier."""
    reporting_period = Period(date(2024, 1, 1), EVENT_PERIOD.last)
    return movements.compute_yearly_retention(
        Dataset(spark, data_dir).events, reporting_period
    )


def _store_report(spark: SparkSession, data_dir: str) -> str:
    gold_path = new_scratch_path(spark, "gold")
    refresh_report(
        spark, Dataset(spark, data_dir).history_path, gold_path, HISTORY_PERIOD.end
    )
    return gold_path
