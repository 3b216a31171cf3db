"""Union and diff DataFrames by column name, using multiset semantics (duplicates count)."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit


def union_feeds(
    feeds: Mapping[str, DataFrame], origin_col: str = "origin"
) -> DataFrame:
    """Union feeds by column name, with the feed name in `origin_col` and missing columns as null."""
    tagged_dfs = [df.withColumn(origin_col, lit(name)) for name, df in feeds.items()]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )
    return combined_df.select(
        *(name for name in combined_df.columns if name != origin_col), origin_col
    )


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ, with `copies_before` and `copies_after`."""
    combined_df = union_feeds({"before": before, "after": after}, "_side")
    counts = [
        count_if(col("_side") == side).alias(f"copies_{side}")
        for side in ("before", "after")
    ]
    return (
        combined_df.groupBy(*combined_df.drop("_side").columns)
        .agg(*counts)
        .filter(col("copies_before") != col("copies_after"))
    )
