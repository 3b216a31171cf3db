"""Skew-tolerant per-key operators for tables dominated by a hot key or a duplicated row.

A window sorts each key in a single task. Hot keys are therefore detected first and routed through
a costlier plan that distributes their rows across tasks. All other keys are shuffled once.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from tierlake.operators.sizing import repartition_by_keys, task_count
from tierlake.sources.scratch import materialize

# An aggregate function that can be reapplied to its partial results, such as `F.sum` or `F.max`.
Combine = Callable[[Column | str], Column]
# An aggregate function and its per-row input: `(F.sum, F.lit(1))` counts rows.
Measure = tuple[Combine, Column]

COPIES = "_copies"
COPY_NO = "_copy_no"
PRECEDING = "_preceding"
CLOSING = "_closing"

HASH_SLOTS = 16_384
# Session config key for the row count at or below which a key is never worth splitting.
MIN_HOT_ROWS = "spark.tierlake.minHotRows"

# Allows for a per-key aggregation and the windows that follow it in the same task.
_SORTS_PER_ROW = 4
# For min and max of these types, Spark uses a sort-based aggregate that sorts all rows of a task.
_SORT_AGGREGATE_TYPES = (ArrayType, BinaryType, StringType, StructType)


class FrequentKeys(NamedTuple):
    """`matches` is true for every frequent key, and for the few that collide in its hash `slots`."""

    matches: Column
    slots: list[int]
    total_rows: int


def find_frequent_keys(
    df: DataFrame, keys: Sequence[str], share: float, min_rows: int = 0
) -> FrequentKeys:
    """Find the keys that exceed both `share` of all rows and `min_rows`, without per-key counts.

    One job counts rows per hash slot, using enough slots for that share. A slot's count is an upper
    bound for its keys, so there are no false negatives (a single-stage version of the multistage
    filter of Estan and Varghese, SIGCOMM 2002). Only the frequent slots, fewer than 1 / `share`,
    are collected to the driver.
    """
    slot = pmod(xxhash64(*keys), lit(max(HASH_SLOTS, round(4 / share))))
    candidate_slot = when(col("count") > min_rows, struct("slot", "count"))
    frequent_slots = F.filter(
        "large", lambda entry: entry["count"] > share * col("total")
    )
    slots, total_rows = (
        df.groupBy(slot.alias("slot"))
        .count()
        .agg(
            collect_list(candidate_slot).alias("large"),
            zeroifnull(F.sum("count")).alias("total"),
        )
        .select(frequent_slots["slot"], "total")
        .first()
    )
    return FrequentKeys(slot.isin(sorted(slots)), slots, total_rows)


def hot_key_filter(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the large, heavily skewed keys, or None if there are none.

    No other key fills more than a quarter of a shuffle partition, regardless of table size.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent_keys = find_frequent_keys(
        df, keys, min(4 / HASH_SLOTS, 0.25 / num_partitions), _min_hot_rows(df)
    )
    return frequent_keys.matches if frequent_keys.slots else None


def aggregate_within_keys(
    df: DataFrame,
    keys: Sequence[str],
    group_by: Sequence[Column | str],
    measures: Mapping[str, Measure],
    hot: Column | None,
    *,
    store_hot: bool = False,
) -> DataFrame:
    """Aggregate by `keys` and `group_by`, leaving the result partitioned by `keys`.

    Downstream windows and aggregations over the key need no further shuffle. Hot keys are
    pre-aggregated to one row per group before being repartitioned. `hot` is the predicate for those
    keys, as from `hot_key_filter`; it affects performance only, never the result. Rows are counted
    first, so that a larger table gets more partitions rather than larger ones.

    With `store_hot`, the counting scan also pre-aggregates the hot keys into scratch storage, which
    saves a separate scan. This suits numeric and date measures, which need no sort.
    """
    measure_cols = [value.alias(name) for name, (_, value) in measures.items()]
    input_df = df.select(*keys, *group_by, *measure_cols)
    if hot is None:
        counts = _count_rows(input_df, lit(False))
    elif store_hot:
        partial_aggs = materialize(
            _preaggregate_by_task(input_df, measures, hot), "hot-groups"
        )
        counts = _count_rows(partial_aggs, col("_hot"), tallied=True)
        hot_df = partial_aggs.filter("_hot").select(*input_df.columns)
    else:
        counts = _count_rows(input_df, hot)
        hot_df = _repartition_for_sort(
            input_df.filter(hot), measures, counts.hot, counts.most_hot
        )
    if hot is not None:
        input_df = input_df.filter(~hot).union(_aggregate(hot_df, measures))
    partitioned_df = repartition_by_keys(
        input_df, keys, _SORTS_PER_ROW * counts.total, counts.most_ordinary
    )
    return _aggregate(partitioned_df, measures)


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    blocks: Sequence[Column | str],
    measure: Measure,
    hot: Column | None,
    *,
    blocks_descend: bool = False,
    unfold: bool = False,
    closing: bool = False,
) -> DataFrame:
    """Add `PRECEDING`: the `measure` over the key's preceding rows, null for the first row.

    Hot keys are split into `blocks`, a coarser form of `order_by` such as the day of a timestamp.
    Blocks are sorted in parallel, each seeded with the aggregate of the preceding blocks. See
    `aggregate_within_keys` for `hot`.

    Duplicate rows of a hot key are collapsed into one, with their count in `COPIES`, which the
    measure may reference. With `unfold`, the duplicates are restored afterwards and numbered from 1
    in `COPY_NO`.

    With `closing`, the same sort also produces `CLOSING`: the measure over the key's rows through
    the end of the current block. A non-hot key is treated as a single block.
    """
    agg_func, value = measure
    non_hot_df = df if hot is None else df.filter(~hot)
    copy_cols = dict.fromkeys(
        [COPIES, COPY_NO] if unfold else [COPIES], lit(1).cast("long")
    )
    totals = _running_totals(agg_func(value), keys, order_by, closing)
    non_hot_result = non_hot_df.withColumns(copy_cols).withColumns(totals)
    if hot is None:
        return non_hot_result
    deduped_df = _collapse_duplicates(df.filter(hot)).withColumn(
        "_block", struct(*blocks)
    )
    block_order = desc("_block") if blocks_descend else asc("_block")
    hot_result = _aggregate_by_blocks(
        deduped_df, keys, order_by, block_order, measure, closing
    )
    return non_hot_result.unionByName(
        _expand_duplicates(hot_result) if unfold else hot_result
    )


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to an aggregate with one row per key.

    The aggregate is materialized first, so Spark broadcasts it if its actual size allows. Otherwise
    AQE splits hot keys with a skew join, which it cannot do if an aggregation shares the shuffle.
    """
    return df.join(materialize(summary, "summary"), list(keys), how)


def _aggregate(df: DataFrame, measures: Mapping[str, Measure]) -> DataFrame:
    grouped = df.groupBy(*(name for name in df.columns if name not in measures))
    return grouped.agg(
        *(agg_func(name).alias(name) for name, (agg_func, _) in measures.items())
    )


def _preaggregate_by_task(
    df: DataFrame, measures: Mapping[str, Measure], hot: Column
) -> DataFrame:
    """Aggregate each task's input to one row per hot key group and one for the rest, with `COPIES`."""
    tagged_df = df.withColumns({"_hot": hot, "_read_by": spark_partition_id()})
    hot_only_cols = {name: when(col("_hot"), col(name)) for name in df.columns}
    masked_df = tagged_df.withColumns({**hot_only_cols, COPIES: lit(1)})
    return _aggregate(masked_df, {**measures, COPIES: (F.sum, col(COPIES))})


def _count_rows(df: DataFrame, hot: Column, *, tallied: bool = False) -> Row:
    """Return the total and hot row counts, and the maximum hot and non-hot counts per task.

    With `tallied`, `df` is the output of `_preaggregate_by_task`, and the counts refer to the
    original rows and tasks.
    """

    def count_where(condition: Column) -> Column:
        return (
            F.sum(when(condition, col(COPIES)).otherwise(0))
            if tallied
            else count_if(condition)
        )

    task_counts = df.groupBy("_read_by" if tallied else spark_partition_id()).agg(
        count_where(hot).alias("hot"), count_where(~hot).alias("ordinary")
    )
    return task_counts.select(
        zeroifnull(F.sum("hot") + F.sum("ordinary")).alias("total"),
        zeroifnull(F.sum("hot")).alias("hot"),
        zeroifnull(F.max("hot")).alias("most_hot"),
        zeroifnull(F.max("ordinary")).alias("most_ordinary"),
    ).first()


def _repartition_for_sort(
    df: DataFrame, measures: Mapping[str, Measure], row_count: int, max_task_rows: int
) -> DataFrame:
    """Repartition hot key rows across enough tasks if aggregating them requires a large sort.

    One key may fill entire files, so the task that reads its rows must not also sort them. Rows
    from the same input task that tie on all but the hash-aggregable measures stay colocated and are
    collapsed without a sort.
    """
    hash_measures = {
        name: (agg_func, value)
        for name, (agg_func, value) in measures.items()
        if agg_func not in (F.min, F.max)
        or not isinstance(df.schema[name].dataType, _SORT_AGGREGATE_TYPES)
    }
    rows_to_sort = _SORTS_PER_ROW * row_count
    if (
        len(hash_measures) == len(measures)
        or task_count(df.sparkSession, rows_to_sort) == 1
    ):
        return df
    tagged_df = df.withColumn("_read_by", spark_partition_id())
    partition_cols = [name for name in tagged_df.columns if name not in hash_measures]
    partitioned_df = repartition_by_keys(
        tagged_df, partition_cols, rows_to_sort, max_task_rows
    )
    return (
        _aggregate(partitioned_df, hash_measures)
        if hash_measures
        else _collapse_duplicates(partitioned_df)
    ).select(*df.columns)


def _aggregate_by_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    block_order: Column,
    measure: Measure,
    closing: bool,
) -> DataFrame:
    agg_func, value = measure
    df = df.withColumn("_value", value)
    agg_expr = agg_func(col("_value"))
    # Each block gets a seed row that sorts first and holds the aggregate of the preceding blocks.
    seed_rows = (
        df.groupBy(*keys, "_block")
        .agg(agg_expr.alias("_value"))
        .withColumn("_value", agg_expr.over(_preceding_window(keys, [block_order])))
    )
    is_data_row = isnotnull(COPIES)
    return (
        df.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            _running_totals(
                agg_expr, [*keys, "_block"], [is_data_row, *order_by], closing
            )
        )
        .filter(is_data_row)
        .drop("_block", "_value")
    )


def _running_totals(
    agg_expr: Column,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    closing: bool,
) -> dict[str, Column]:
    window = _preceding_window(partition_by, order_by)
    frames = {PRECEDING: window}
    if closing:
        frames[CLOSING] = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    return {name: agg_expr.over(frame) for name, frame in frames.items()}


def _collapse_duplicates(df: DataFrame) -> DataFrame:
    deduped_df = df.groupBy(*df.columns).agg(count("*").alias(COPIES))
    # Always true, but stops the count from being pruned, so all consumers reuse one scan and shuffle.
    return deduped_df.filter(col(COPIES) > 0)


def _expand_duplicates(df: DataFrame) -> DataFrame:
    """Repeat each row `COPIES` times, in chunks distributed across all tasks."""
    chunk_size = _min_hot_rows(df)
    copies = col(COPIES)
    # Set explicitly, because AQE would size the partitions by the few deduplicated rows.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copy_numbers = sequence("_from", least(col("_from") + (chunk_size - 1), copies))
    return (
        df.withColumn("_from", explode(sequence(lit(1), copies, lit(chunk_size))))
        .repartition(num_partitions, *df.columns, "_from")
        .select(*df.columns, explode(copy_numbers).alias(COPY_NO))
    )


def _min_hot_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(MIN_HOT_ROWS, "100000"))


def _preceding_window(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, -1)
