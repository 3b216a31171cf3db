"""Range and Z-order clustering to enable data skipping with Parquet's per-file statistics."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, getbit, lit, shiftleft, when

_SAMPLE_PER_BUCKET = 100


def partition_by_range(
    df: DataFrame, order_by: Sequence[Column | str], salt_col: str, file_count: int
) -> DataFrame:
    """Range-partition and sort `df` into `file_count` balanced partitions, dropping `salt_col`.

    `salt_col` must differ between rows that tie on `order_by`, including exact duplicates, so that
    a frequent value spans adjacent partitions instead of skewing one.
    """
    partitioned = df.repartitionByRange(file_count, *order_by, salt_col)
    return partitioned.drop(salt_col).sortWithinPartitions(*order_by)


def partition_by_z_order(
    df: DataFrame, columns: Sequence[str], salt_col: str, file_count: int
) -> DataFrame:
    """Apply `partition_by_range` along a Z-order curve to co-locate rows close in all `columns`.

    Each value is mapped to its quantile bucket index, so columns have equal weight regardless of
    type or distribution. The bits of these indices are interleaved to form the Z-value.
    """
    if len(columns) == 1:
        return partition_by_range(df, columns, salt_col, file_count)
    num_bits = min(
        math.ceil(math.log2(file_count) / len(columns)) + 3, 62 // len(columns)
    )
    bucket_cols = [f"_bucket_{position}" for position in range(len(columns))]
    for name, bucket_col, bounds in zip(
        columns, bucket_cols, quantiles(df, columns, 2**num_bits)
    ):
        df = _with_bucket(df, name, bounds, bucket_col)
    z_value = sum(
        shiftleft(
            getbit(bucket_col, lit(bit)).cast("long"), bit * len(bucket_cols) + position
        )
        for bit in range(num_bits)
        for position, bucket_col in enumerate(reversed(bucket_cols))
    )
    z_value_df = df.withColumn("_z", z_value).drop(*bucket_cols)
    return partition_by_range(z_value_df, ["_z"], salt_col, file_count).drop("_z")


def quantiles(df: DataFrame, columns: Sequence[str], num_buckets: int) -> list[list]:
    """Estimate the lower bounds of each column's quantile buckets from a fixed-size sample."""
    sample_size = num_buckets * _SAMPLE_PER_BUCKET
    fraction = min(1.0, sample_size / max(df.count(), 1))
    sample = df.select(*columns).sample(fraction, seed=0).toArrow()
    bounds = []
    for column in sample.columns:
        values = column.drop_null().sort()
        indices = [len(values) * bucket // num_buckets for bucket in range(num_buckets)]
        bounds.append(values.take(indices).to_pylist() if len(values) else [])
    return bounds


def _with_bucket(
    df: DataFrame, input_col: str, bounds: list, bucket_col: str
) -> DataFrame:
    """Add the index of the last bound at or below the value, by binary search. Nulls get 0."""
    bounds_array = lit(bounds)
    index = col(bucket_col)
    df = df.withColumn(bucket_col, lit(0))
    step = len(bounds) // 2
    while step:
        at_or_above_bound = col(input_col) >= bounds_array[index + step]
        df = df.withColumn(
            bucket_col, when(at_or_above_bound, index + step).otherwise(index)
        )
        step //= 2
    return df
