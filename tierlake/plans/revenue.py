"""Jobs that write the gold-layer revenue reports used by dashboards."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tierlake.analytics.revenue import REPORT_DATE, daily_mrr, build_mrr_report
from tierlake.functions.dates import Period
from tierlake.functions.pricing import LIST_PRICES, Prices
from tierlake.plans.history import read_active
from tierlake.schema import TIER
from tierlake.sources.table import Part, Table, read_table

_PUBLISHED = "current"


def refresh_report(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    report_date: date | None = None,
    prices: Prices = LIST_PRICES,
) -> None:
    """Overwrite gold with MRR by tier from the active versions. `report_date` defaults to today.

    The report is also published at `published_path` for external tools.
    """
    stage_report(spark, silver_path, gold_path, report_date, prices)()


def stage_report(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    report_date: date | None = None,
    prices: Prices = LIST_PRICES,
) -> Callable[[], None]:
    """Stage the file for `refresh_report` and return a callback that commits and publishes it."""
    gold = Table(spark, gold_path)
    report = to_single_partition(
        build_mrr_report(read_active(Table(spark, silver_path)), report_date, prices)
    )
    parts = gold.stage(report)

    def publish() -> None:
        gold.commit(parts, report.schema, rows_kept=False)
        publish_report(gold, *parts)

    return publish


def to_single_partition(report: DataFrame) -> DataFrame:
    """Repartition a per-tier report so that it is written as a single file, sorted by tier."""
    return report.repartition(1).sortWithinPartitions(TIER)


def published_path(gold_path: str) -> str:
    """Return the folder that contains only the latest complete report, as plain Parquet."""
    return f"{str(gold_path).rstrip('/')}/{_PUBLISHED}"


def publish_report(gold: Table, part: Part) -> None:
    """Publish a report written via `to_single_partition` at `published_path`, with one rename."""
    folder = gold.locate(part)
    [file_name] = folder.names()
    (gold.root / _PUBLISHED).show_copy(folder / file_name, "report.parquet")


def preview_report(spark: SparkSession, gold_path: str, limit: int = 20) -> DataFrame:
    """Return the top `limit` tiers by MRR from the stored report."""
    return read_table(spark, gold_path).orderBy(desc("total_mrr"), TIER).limit(limit)


def refresh_daily_series(
    spark: SparkSession,
    silver_path: str,
    series_path: str,
    period: Period,
    prices: Prices = LIST_PRICES,
) -> None:
    """Write daily MRR for `period`, overwriting those dates and preserving all others."""
    series = Table(spark, series_path)
    daily_df = daily_mrr(read_table(spark, silver_path), period, prices)
    if series.exists:
        outside_period = ~col(REPORT_DATE).between(period.first, period.last)
        daily_df = (
            series.read().filter(outside_period).unionByName(daily_df).hint("rebalance")
        )
    series.replace(daily_df.sortWithinPartitions(REPORT_DATE, TIER))
