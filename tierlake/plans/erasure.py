"""Erase users from every layer to satisfy retention policies or deletion requests."""

from collections import defaultdict
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierlake.functions.conversion import quote_column
from tierlake.functions.pricing import LIST_PRICES, Prices
from tierlake.plans.history import latest_table
from tierlake.plans.revenue import refresh_report
from tierlake.schema import USER_ID
from tierlake.sources.layers import Lake
from tierlake.sources.scratch import materialize
from tierlake.sources.table import UPDATE, Table

_FORMERLY_ADOPTED = "formerly_adopted"


def erase_users(
    spark: SparkSession,
    lake: Lake,
    users: DataFrame,
    report_date: date | None = None,
    prices: Prices = LIST_PRICES,
) -> list[str]:
    """Remove the `user_id`s in `users` from bronze, silver and its state table, then refresh gold.

    Returns the obsolete folders of earlier table versions. They may still contain the erased rows,
    so erasure is permanent only once the caller deletes them: the library never deletes files.
    Landing files are neither modified nor re-ingested.

    Bronze is rewritten first, so that an intervening run cannot restore erased rows. If
    interrupted, call this again.
    """
    user_ids = materialize(users.select(USER_ID).distinct(), "erased-users")
    silver = Table(spark, lake.silver)
    obsolete_folders: set[str] = set()
    for table in (Table(spark, lake.bronze), latest_table(silver), silver):
        if (
            table.exists
            and not table.read_layers(table.parts)
            .join(user_ids, USER_ID, "semi")
            .isEmpty()
        ):
            _rewrite_without_ids(table, user_ids)
        obsolete_folders.update(
            table.unused_folders(1), table.notes.get(_FORMERLY_ADOPTED, [])
        )
    refresh_report(spark, lake.silver, lake.gold, report_date, prices)
    return sorted(obsolete_folders)


def _rewrite_without_ids(table: Table, user_ids: DataFrame) -> None:
    part_groups = defaultdict(list)
    for part in table.parts:
        part_groups[part.label, part.label == UPDATE and part.folder].append(part)
    rewritten_parts = []
    for (label, _), parts in part_groups.items():
        retained_df = table.read(parts).join(user_ids, USER_ID, "anti")
        staged_parts = table.stage(
            retained_df.select(*map(quote_column, table.schema.names))
        )
        rewritten_parts += [replace(part, label=label) for part in staged_parts]
    external_folders = [part.folder for part in table.parts if part.foreign]
    table.notes[_FORMERLY_ADOPTED] = [
        *table.notes.get(_FORMERLY_ADOPTED, []),
        *external_folders,
    ]
    table.commit(rewritten_parts, table.schema, rows_kept=False)
