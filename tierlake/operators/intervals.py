"""Point-in-time queries on SCD2 history, tolerating overlapping or duplicate validity intervals.

A version is valid from its start date (inclusive) to its end date (exclusive), regardless of its
active flag. When versions of a key overlap, the latest start takes priority, with ties broken by
the greatest tracked values. Versions with a null key or start date are ignored.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    dense_rank,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    log2,
    pmod,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
)

from tierlake.functions.dates import Period, open_end_sentinel
from tierlake.operators.latest import latest_per_key
from tierlake.operators.scd2 import Dimension
from tierlake.operators.sizing import repartition_by_keys
from tierlake.operators.skew import PRECEDING, hot_key_filter, running_aggregate
from tierlake.schema import END_DATE

SINCE = "since"
UNTIL = "until"

_VALUES = "_values"
# Approximate rows sorted per version, counting its two endpoints, segment tree nodes and spans.
_SORTED_ROWS_PER_VERSION = 20


def versions_as_of(history: DataFrame, dimension: Dimension, as_of: date) -> DataFrame:
    """Return the key, start date and tracked values of each key's effective version on `as_of`."""
    valid_versions = _covering_versions(history, dimension).filter(
        (col(dimension.effective) <= as_of)
        & (isnull(END_DATE) | (col(END_DATE) > as_of))
    )
    return latest_per_key(
        valid_versions.drop(END_DATE), dimension.keys, _priority_columns(dimension)
    )


def effective_spans(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Split the history into non-overlapping [`SINCE`, `UNTIL`) spans per key.

    Each span runs between consecutive interval endpoints of its key, and holds the start date and
    tracked values of its effective version. Open-ended spans end at `open_end_sentinel`.

    Versions are deduplicated by priority per start and end date before partitioning by key, so rows
    per key are bounded by the number of date pairs. They are only sorted, never held in memory
    together. Regardless of overlap, n dates produce at most n log n candidate span rows. The
    history is counted first so that larger inputs get more partitions rather than larger ones.
    """
    keys = dimension.keys
    highest_priority = F.max(_VALUES).alias(_VALUES)
    window = Window.partitionBy(*keys)
    until = coalesce(END_DATE, open_end_sentinel()).alias(UNTIL)
    versions = (
        _covering_versions(history, dimension)
        .withColumn(_VALUES, struct(*_priority_columns(dimension)))
        .groupBy(*keys, col(dimension.effective).alias(SINCE), until)
        .agg(highest_priority)
    )
    indexed_versions = (
        repartition_by_keys(versions, keys, _SORTED_ROWS_PER_VERSION * history.count())
        .withColumn("_day", explode(array(SINCE, UNTIL)))
        .withColumn("_span", dense_rank().over(window.orderBy("_day")))
        .groupBy(*versions.columns)
        .agg(F.min("_span").alias("_from"), F.max("_span").alias("_to"))
    )
    return (
        _to_segment_tree_nodes(indexed_versions, keys)
        .groupBy(*keys, "_from", "_to")
        .agg(highest_priority, F.max(SINCE).alias(SINCE))
        .withColumn("_span", explode(sequence("_from", col("_to") - 1)))
        .groupBy(*keys, "_span")
        .agg(highest_priority, F.max(SINCE).alias(SINCE))
        .withColumn(UNTIL, lead(SINCE).over(window.orderBy("_span")))
        .filter(isnotnull(_VALUES))
        .select(*keys, f"{_VALUES}.*", SINCE, UNTIL)
    )


def clip_spans(spans: DataFrame, period: Period) -> DataFrame:
    """Clip `spans` to the period, dropping those entirely outside it."""
    start = lit(period.first)
    end = lit(period.end)
    clipped_bounds = {SINCE: greatest(SINCE, start), UNTIL: least(UNTIL, end)}
    return spans.withColumns(clipped_bounds).filter(col(SINCE) < col(UNTIL))


def join_versions_as_of(
    facts: DataFrame,
    history: DataFrame,
    dimension: Dimension,
    date_col: str,
    output_col: str = "version",
) -> DataFrame:
    """As-of join each fact to its key's effective version on `date_col`, as a nullable struct.

    A range join would compare every fact with every span of the same key. Instead, facts and spans
    are unioned and sorted, and each fact takes the most recently started span.
    """
    keys = dimension.keys
    span = struct(SINCE, UNTIL, struct(*_priority_columns(dimension)).alias("values"))
    spans = effective_spans(history, dimension).select(
        *keys, col(SINCE).alias(date_col), span.alias("_span")
    )
    is_fact = isnull("_span")
    # The order of facts within a day is irrelevant, so a hash salt can split a hot key's days further.
    sort_columns = [date_col, is_fact, pmod(xxhash64(*facts.columns), lit(16))]
    timeline = running_aggregate(
        facts.unionByName(spans, allowMissingColumns=True),
        keys,
        order_by=sort_columns,
        blocks=sort_columns,
        measure=(F.max, col("_span")),
        hot=hot_key_filter(facts, keys),
        unfold=True,
    )
    latest_span = col(PRECEDING)
    version = when(col(date_col) < latest_span[UNTIL], latest_span["values"])
    return timeline.filter(is_fact).select(*facts.columns, version.alias(output_col))


def _priority_columns(dimension: Dimension) -> list[str]:
    return [dimension.effective, *dimension.tracked]


def _covering_versions(history: DataFrame, dimension: Dimension) -> DataFrame:
    start = col(dimension.effective)
    is_valid = (
        dimension.has_key()
        & start.isNotNull()
        & (isnull(END_DATE) | (col(END_DATE) > start))
    )
    return history.filter(is_valid).select(
        *dimension.keys, *_priority_columns(dimension), END_DATE
    )


def _to_segment_tree_nodes(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Decompose each version's span range [`_from`, `_to`) into segment tree nodes.

    A node's length is a power of two that divides its first span index, so long versions share
    nodes. Additional rows with null values carry the start dates of the spans at both endpoints.
    """
    low = col("_from")
    high = col("_to")
    node_size = F.pow(2, "_level").cast("long")
    first = ceil(low / node_size)
    last = floor(high / node_size) - 1

    def build_node(index: Column, is_needed: Column) -> list[Column]:
        values = when((first <= last) & is_needed, col(_VALUES))
        return [index * node_size, (index + 1) * node_size, values, lit(None)]

    def build_endpoint(span: Column, date_col: str) -> list[Column]:
        return [span.cast("long"), span.cast("long") + 1, lit(None), col(date_col)]

    # Emit a node only if its sibling is outside the range, meaning its parent is not fully covered.
    nodes = [*build_node(first, first % 2 == 1), *build_node(last, last % 2 == 0)]
    node_rows = stack(
        lit(4), *nodes, *build_endpoint(low, SINCE), *build_endpoint(high, UNTIL)
    )
    return (
        versions.withColumn("_level", explode(sequence(lit(0), ceil(log2(high - low)))))
        .select(*keys, node_rows.alias("_from", "_to", _VALUES, SINCE))
        .filter(isnotnull(_VALUES) | isnotnull(SINCE))
    )
