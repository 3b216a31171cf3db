"""Partition sizing for sorts, to keep per-task memory constant as a table grows.

Spark sizes tasks by compressed bytes and caps their number at the shuffle partition count. But an
event of 6 bytes on disk takes about 100 bytes in a sort, so sorts are sized by row count instead.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Session config key for the number of rows per task, summed over all of the task's sorts.
SORTED_ROWS_PER_TASK = "spark.tierlake.sortedRowsPerTask"


def task_count(spark: SparkSession, rows_to_sort: int) -> int:
    """Return the minimum number of tasks for `rows_to_sort`, which counts a row once per sort."""
    return max(
        1,
        math.ceil(rows_to_sort / int(spark.conf.get(SORTED_ROWS_PER_TASK, "2000000"))),
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], rows_to_sort: int, max_task_rows: int = 0
) -> DataFrame:
    """Repartition `df` by `keys`, sized for downstream sorts totaling `rows_to_sort` rows.

    If the data fits in one task, sizing is left to AQE. Above Spark's bypass merge threshold, each
    map task also sorts its shuffle output. The partition count therefore exceeds the threshold only
    when capping it would leave each partition at least `max_task_rows` rows to sort, which is the
    row count of the largest input task.
    """
    spark = df.sparkSession
    if (num_tasks := task_count(spark, rows_to_sort)) == 1:
        return df.repartition(*keys)
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    if rows_to_sort < bypass_threshold * max_task_rows:
        num_tasks = min(num_tasks, bypass_threshold)
    return df.repartition(max(num_tasks, spark.sparkContext.defaultParallelism), *keys)
