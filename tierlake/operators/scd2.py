"""SCD Type 2 operators: one row per version, expired when a tracked column changes."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    first,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tierlake.functions.conversion import quote_column
from tierlake.operators.latest import latest_per_key
from tierlake.schema import IS_ACTIVE, CORRUPT_RECORD, END_DATE
from tierlake.sources.json_schema import disambiguate_field_names

ACTION = "action"
NEW = "new"
CHANGED = "changed"
UNCHANGED = "unchanged"

LAST_SEEN = "last_seen"
# Struct column that passes a feed's extra columns, whatever their names, through to the versions.
EXTRA_COLUMNS = "_others"


@dataclass(frozen=True)
class Dimension:
    """Configuration of an SCD Type 2 dimension.

    Attributes:
        keys: Business key columns.
        tracked: Columns in which a change opens a new version.
        effective: Column holding the effective date of a feed row.
        carried: Columns stored with each version but excluded from change detection.
        tie_breakers: Columns that order rows with the same date, if present in the feed.
            The tracked columns break any remaining ties, so reruns are deterministic.
        null_safe: Whether a change to or from null counts as a change.
        carry_others: Whether a refresh also stores feed columns that are not listed here.
    """

    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    effective: str
    carried: tuple[str, ...] = ()
    tie_breakers: tuple[str, ...] = ()
    null_safe: bool = False
    carry_others: bool = True

    @property
    def columns(self) -> list[str]:
        """The feed columns stored in each version."""
        return [*self.keys, *self.tracked, *self.carried, self.effective]

    def recency(self, feed: DataFrame) -> list[str]:
        """Return the columns that order feed rows by recency."""
        tie_breakers = [name for name in self.tie_breakers if name in feed.columns]
        return list(dict.fromkeys([self.effective, *tie_breakers, *self.tracked]))

    def has_key(self) -> Column:
        return reduce(operator.and_, map(isnotnull, self.keys))

    def differ(self, old: Column, new: Column) -> Column:
        """Return whether both structs are non-null and differ in a tracked column; never null."""
        differences = [
            (
                ~old[name].eqNullSafe(new[name])
                if self.null_safe
                else old[name] != new[name]
            )
            for name in self.tracked
        ]
        any_differs = reduce(operator.or_, differences).eqNullSafe(True)
        return old.isNotNull() & new.isNotNull() & any_differs


def active_versions(history: DataFrame) -> DataFrame:
    """Return the active versions. Rows with a null flag are neither active nor expired."""
    return history.filter(col(IS_ACTIVE))


def expired_versions(history: DataFrame) -> DataFrame:
    return history.filter(~col(IS_ACTIVE))


def pack_extra_columns(
    feed: DataFrame, dimension: Dimension, reserved: Sequence[str] = ()
) -> DataFrame:
    """Select the dimension's columns and pack any others into the `EXTRA_COLUMNS` struct.

    Packed fields are renamed as needed to avoid collisions with history and `reserved` columns.
    """
    known_cols = [
        name
        for name in feed.columns
        if name in (*dimension.columns, *dimension.tie_breakers)
    ]
    extra_schema = StructType(
        [
            field
            for field in feed.schema
            if field.name not in (*known_cols, CORRUPT_RECORD)
        ]
    )
    if not (extra_schema.names and dimension.carry_others):
        return feed.select(*known_cols)
    renamed_schema = disambiguate_field_names(
        extra_schema, [IS_ACTIVE, END_DATE, *reserved]
    )
    extra_struct = struct(*map(quote_column, extra_schema.names)).cast(renamed_schema)
    return feed.select(*known_cols, extra_struct.alias(EXTRA_COLUMNS))


def latest_rows(feed: DataFrame, dimension: Dimension) -> DataFrame:
    """Deduplicate a feed to the latest row per key for merging, dropping rows with a null key.

    Can run incrementally: deduplicating a previous result together with newer rows is equivalent
    to deduplicating the full feed.
    """
    order_by = dimension.recency(feed)
    columns = dict.fromkeys([*dimension.columns, *order_by, *_others(feed)])
    return latest_per_key(
        feed.filter(dimension.has_key()).select(*columns), dimension.keys, order_by
    )


def open_versions(latest: DataFrame, dimension: Dimension) -> DataFrame:
    """Create an active, open-ended version for each row of `latest`, as in an initial load."""
    end_date = lit(None).cast(latest.schema[dimension.effective].dataType)
    extra_cols = (f"{name}.*" for name in _others(latest))
    return latest.select(
        *dimension.columns,
        lit(True).alias(IS_ACTIVE),
        end_date.alias(END_DATE),
        *extra_cols,
    )


def classify_changes(
    history: DataFrame, latest: DataFrame, dimension: Dimension
) -> DataFrame:
    """Classify each row of `latest` by the action a merge would take.

    Adds `active_rows`, the key's number of active versions, and `action`: 'new' if there are none,
    'changed' if one differs in a tracked column that is non-null on both sides, else 'unchanged'.
    `null_safe_action` is the same classification using null-safe comparison.

    A corrupt history can have any number of active versions per key, so they are aggregated before
    the join: some stored value differs from the new one if and only if the min or max does.
    """
    active_count = col("active_rows")
    agg_exprs = [count("*").alias("active_rows")]
    value_diffs = []
    null_diffs = []
    for index, name in enumerate(dimension.tracked):
        min_col, max_col, count_col = (
            f"_{stat}_{index}" for stat in ("low", "high", "filled")
        )
        agg_exprs += [
            F.min(name).alias(min_col),
            F.max(name).alias(max_col),
            count(name).alias(count_col),
        ]
        value_diffs += [col(min_col) != col(name), col(max_col) != col(name)]
        null_diffs.append(
            col(count_col) != when(isnull(name), 0).otherwise(active_count)
        )

    def build_action(differences: list[Column]) -> Column:
        is_changed = reduce(operator.or_, differences)
        return (
            when(active_count.isNull(), NEW)
            .when(is_changed, CHANGED)
            .otherwise(UNCHANGED)
        )

    active_stats = active_versions(history).groupBy(*dimension.keys).agg(*agg_exprs)
    return latest.join(active_stats, list(dimension.keys), "left").select(
        *latest.columns,
        coalesce(active_count, lit(0)).alias("active_rows"),
        build_action(value_diffs).alias(ACTION),
        build_action(value_diffs + null_diffs).alias("null_safe_action"),
    )


def with_action(
    history: DataFrame | None, latest: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add `action`, honoring `dimension.null_safe`. If `history` is None, all keys are new."""
    if history is None:
        return latest.withColumn(ACTION, lit(NEW))
    action = col("null_safe_action" if dimension.null_safe else ACTION).alias(ACTION)
    return classify_changes(history, latest, dimension).select(*latest.columns, action)


def pending_changes(classified: DataFrame, dimension: Dimension) -> DataFrame:
    """Filter the output of `with_action` to the rows that open a version: 'new' and 'changed'."""
    changes = classified.filter(col(ACTION) != UNCHANGED)
    return changes.select(*dimension.columns, ACTION, *_others(classified))


def apply_changes(
    history: DataFrame, changes: DataFrame, dimension: Dimension
) -> DataFrame:
    """Merge the output of `pending_changes` into the history, leaving no changes pending.

    Each change opens a version and, as of its effective date, expires the key's active versions
    that differ from it. Other rows are unchanged. Dates are not checked against the history.

    `changes` is scanned twice, so it should come from a materialized table.
    """
    keys = list(dimension.keys)
    update = col("_update")
    values = struct(*dimension.tracked, dimension.effective)
    updates = changes.filter(col(ACTION) == CHANGED).select(
        *keys, values.alias("_update")
    )
    should_expire = dimension.differ(values, update)
    end_date = when(should_expire, update[dimension.effective]).otherwise(col(END_DATE))
    can_expire = col(IS_ACTIVE).eqNullSafe(True) & dimension.has_key()
    # Unlike a full outer join, a left join lets AQE split a skewed key with many active rows.
    updated_versions = (
        history.filter(can_expire)
        .join(updates, keys, "left")
        .withColumns({IS_ACTIVE: ~should_expire, END_DATE: end_date})
        .drop("_update")
    )
    return (
        history.filter(~can_expire)
        .unionByName(updated_versions)
        .unionByName(open_versions(changes, dimension), allowMissingColumns=True)
    )


def merge_active_versions(
    active: DataFrame | None, batch: DataFrame, dimension: Dimension
) -> DataFrame:
    """Merge a batch in a single shuffle, returning the active and newly expired versions.

    `active` must be the active rows of this function's previous output. They track each key's
    latest row in `LAST_SEEN`, so the result equals merging the latest rows of all batches so far.
    Comparing against the version alone would mishandle late data: after Basic in January and again
    in March, a late-arriving Premium dated February must be ignored.

    A version keeps the extra columns (see `pack_extra_columns`) of the row that opened it. Columns
    present in only one of `active` and `batch` are null in versions from the other.
    """
    keys = dimension.keys
    last_seen = col(LAST_SEEN)
    current = col("_held")
    value_cols = [name for name in dimension.columns if name not in keys]
    feed = pack_extra_columns(
        batch.filter(dimension.has_key()), dimension, reserved=[LAST_SEEN]
    )
    incoming = struct(*dict.fromkeys([*dimension.recency(batch), *value_cols])).alias(
        LAST_SEEN
    )
    unpacked_cols = (f"{name}.*" for name in _others(feed))
    df = feed.select(
        *dimension.columns, lit(False).alias(IS_ACTIVE), incoming, *unpacked_cols
    )
    if active is not None:
        df = df.unionByName(active.drop(END_DATE), allowMissingColumns=True)
    extra_cols = [
        name
        for name in df.columns
        if name not in (*dimension.columns, IS_ACTIVE, LAST_SEEN)
    ]

    def build_version(source: Column, is_active: bool) -> Column:
        return struct(
            *(source[name].alias(name) for name in value_cols),
            lit(is_active).alias(IS_ACTIVE),
            when(lit(not is_active), last_seen[dimension.effective]).alias(END_DATE),
            *(source[name].alias(name) for name in extra_cols),
            when(lit(is_active), last_seen).alias(LAST_SEEN),
        )

    new_version = build_version(col("_latest"), True)
    versions = (
        when(
            dimension.differ(current, last_seen),
            array(build_version(current, False), new_version),
        )
        .when(current.isNull(), array(new_version))
        .otherwise(array(build_version(current, True)))
    )
    payload = struct(*map(quote_column, [*value_cols, *extra_cols]))
    aggregated_df = df.groupBy(*keys).agg(
        F.max(last_seen).alias(LAST_SEEN),
        max_by(payload, last_seen).alias("_latest"),
        first(when(col(IS_ACTIVE), payload), ignorenulls=True).alias("_held"),
    )
    return aggregated_df.select(*keys, inline(versions))


def versions_from_observations(
    observations: DataFrame, dimension: Dimension, order_by: Sequence[str] = ()
) -> DataFrame:
    """Build a gapless history from observations, opening a version at each tracked value change.

    Observations are ordered by `order_by` (default: the effective date), and comparison is
    null-safe. Pass at most one row per key and date (or `order_by` value), so that the number of
    dates bounds the size of each window partition.
    """
    window = Window.partitionBy(*dimension.keys).orderBy(
        *(order_by or [dimension.effective])
    )
    values = struct(*dimension.tracked)
    return (
        observations.withColumn("_repeat", values.eqNullSafe(lag(values).over(window)))
        .filter(~col("_repeat"))
        .select(
            *observations.columns,
            lead("_repeat").over(window).isNull().alias(IS_ACTIVE),
            lead(dimension.effective).over(window).alias(END_DATE),
        )
    )


def _others(df: DataFrame) -> list[str]:
    return [EXTRA_COLUMNS] if EXTRA_COLUMNS in df.columns else []
