"""Deduplicate and rank rows by recency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, max_by, struct

from tierlake.operators.skew import (
    COPIES,
    COPY_NO,
    PRECEDING,
    hot_key_filter,
    running_aggregate,
)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key by `order_by`, nulls lowest. Null keys form their own group.

    Uses an aggregate rather than a window, so partial aggregation leaves one row per key per task
    before the shuffle and hot keys cause no skew. `extra_aggs` are additional aggregates over all
    rows of the key. Ties on `order_by` are broken arbitrarily.
    """
    sort_key = struct(*order_by)
    payload_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    struct_aggs = {"_order": F.max(sort_key)}
    if payload_columns:
        struct_aggs["_carried"] = max_by(struct(*payload_columns), sort_key)
    return (
        df.groupBy(*keys)
        .agg(
            *(
                column.alias(name)
                for name, column in {**struct_aggs, **extra_aggs}.items()
            )
        )
        .select(*keys, *(f"{name}.*" for name in struct_aggs), *extra_aggs)
        .select(*df.columns, *extra_aggs)
    )


def number_newest_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    blocks: Sequence[Column | str],
    output_col: str = "rn",
) -> DataFrame:
    """Add a 1-based row number per key, ordered by `order_by` descending with nulls last.

    Equivalent to `row_number`, but 64-bit and with hot keys distributed across tasks. See
    `running_aggregate` for `blocks`.
    """
    descending_order = [desc(column) for column in order_by]
    row_count = F.sum, col(COPIES)
    is_hot_key = hot_key_filter(df, keys)
    running_counts = running_aggregate(
        df,
        keys,
        descending_order,
        blocks,
        row_count,
        is_hot_key,
        blocks_descend=True,
        unfold=True,
    )
    row_number = coalesce(PRECEDING, lit(0)) + col(COPY_NO)
    return running_counts.select(*df.columns, row_number.alias(output_col))
