"""A keyed merge (upsert): update matched rows, insert unmatched ones and keep the rest."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    first,
    isnotnull,
    lit,
    struct,
    when,
)

from tierlake.errors import MergeConflictError
from tierlake.operators.skew import aggregate_within_keys, hot_key_filter

Expression = Column | str


@dataclass(frozen=True)
class MergeRule:
    """Configuration for merging a source into a target.

    Expressions are columns or SQL strings, and use the aliases `target` and `source`.

    Attributes:
        on: join key names or a join condition. Nulls never match. A condition must include at
            least one column equality so that Spark can plan an equi-join.
        update: column assignments for matched target rows.
        update_if: update condition; matched rows that do not satisfy it are left unchanged.
        insert: column assignments for unmatched source rows; unassigned columns are null.
            By default, each column takes the source column of the same name.
        insert_if: insert condition; unmatched source rows that do not satisfy it are ignored.
        action_column: output column that labels each row 'updated', 'kept' or 'inserted'.
    """

    on: Expression | Sequence[str]
    update: Mapping[str, Expression] = field(default_factory=dict)
    update_if: Expression = "true"
    insert: Mapping[str, Expression] | None = None
    insert_if: Expression = "true"
    action_column: str | None = None

    @property
    def match(self) -> Column:
        if isinstance(self.on, (Column, str)):
            return _to_column(self.on)
        return reduce(
            operator.and_, (_target_column(name) == _source(name) for name in self.on)
        )

    def match_columns(self, df: DataFrame) -> list[str]:
        """Return the columns of `df` the join may depend on: those whose name appears in `on`."""
        condition_text = str(self.on).lower()
        return [name for name in df.columns if name.lower() in condition_text]


def merge(target: DataFrame, source: DataFrame, rule: MergeRule) -> DataFrame:
    """Upsert `source` into `target`, returning one row per target row plus the inserted rows.

    Runs a Spark job to check that no target row matches multiple source rows, and raises
    `MergeConflictError` if one does.
    """
    fields = [f for f in target.schema if f.name != rule.action_column]
    insert_values = rule.insert
    if insert_values is None:
        insert_values = {
            f.name: _source(f.name) for f in fields if f.name in source.columns
        }
    if unknown_columns := {*rule.update, *insert_values} - {f.name for f in fields}:
        raise ValueError(
            f"the target has no column named {', '.join(sorted(unknown_columns))}"
        )
    # Rows with the same join keys match identically, so join each distinct key only once.
    target_keys = target.select(*rule.match_columns(target)).distinct().alias("target")
    _require_equi_join(target_keys.join(source.alias("source"), rule.match))
    # Null keys bypass the join: they never match and would skew a single partition.
    not_null_checks = map(
        isnotnull,
        map(_target_column, _validate_match_columns(target_keys, source, rule)),
    )
    can_match = reduce(operator.and_, not_null_checks, lit(True))

    should_update = col("_matched") & _to_column(rule.update_if)
    update_exprs, insert_exprs = [], []
    for column in fields:
        name, data_type = column.name, column.dataType
        value = _target_column(name)
        if name in rule.update:
            value = when(
                should_update, _to_column(rule.update[name]).cast(data_type)
            ).otherwise(value)
        update_exprs.append(value.alias(name))
        insert_exprs.append(
            _to_column(insert_values.get(name, "null")).cast(data_type).alias(name)
        )
    if rule.action_column:
        update_exprs.append(
            when(should_update, "updated").otherwise("kept").alias(rule.action_column)
        )
        insert_exprs.append(lit("inserted").alias(rule.action_column))

    source = source.withColumn("_matched", lit(True)).alias("source")
    target = target.alias("target")
    joined = target.filter(can_match).join(source, rule.match, "left")
    null_key_rows = target.filter(~can_match).select(
        *(_target_column(f.name) for f in fields)
    )
    if rule.action_column:
        null_key_rows = null_key_rows.withColumn(rule.action_column, lit("kept"))
    unmatched = source.join(target_keys, rule.match, "left_anti").filter(
        _to_column(rule.insert_if)
    )
    return (
        joined.select(*update_exprs)
        .union(null_key_rows)
        .union(unmatched.select(*insert_exprs))
    )


def conflicting_keys(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Return the keys that would cause a merge conflict, with `source_rows` and `target_rows`.

    `distinct_updates` counts the key's distinct `value_columns` combinations in the source; if it
    is 1, deduplicating resolves the conflict. Both sides are aggregated before the join.
    """
    count_agg = {"_copies": (F.sum, lit(1))}
    duplicate_keys = (
        aggregate_within_keys(
            source, keys, value_columns, count_agg, hot_key_filter(source, keys)
        )
        .groupBy(*keys)
        .agg(
            F.sum("_copies").alias("source_rows"), count("*").alias("distinct_updates")
        )
        .filter(col("source_rows") > 1)
    )
    target_counts = target.groupBy(*keys).agg(count("*").alias("target_rows"))
    return duplicate_keys.join(target_counts, list(keys)).select(
        *keys, "source_rows", "target_rows", "distinct_updates"
    )


def _require_equi_join(joined: DataFrame) -> None:
    join_strategy = joined._jdf.queryExecution().sparkPlan().nodeName()
    if join_strategy in ("BroadcastNestedLoopJoin", "CartesianProduct"):
        raise ValueError(
            "the match needs an equality, or every pair of rows would be compared"
        )


def _validate_match_columns(
    target_keys: DataFrame, source: DataFrame, rule: MergeRule
) -> list[str]:
    """Raise on merge conflicts; return the target join columns that are never null in a match."""
    key_columns = target_keys.columns
    source_counts = source.groupBy(*rule.match_columns(source)).agg(
        count("*").alias("_rows")
    )
    conflict, *null_flags = (
        target_keys.join(source_counts.alias("source"), rule.match)
        .groupBy(*map(_target_column, key_columns))
        .agg(F.sum("_rows").alias("source_rows"))
        .alias("target")
        .agg(
            first(when(col("source_rows") > 1, struct("*")), ignorenulls=True),
            *(bool_or(_target_column(name).isNull()) for name in key_columns),
        )
        .first()
    )
    if conflict is not None:
        raise MergeConflictError(
            f"several source rows match one target row: {conflict.asDict()}"
        )
    return [
        name
        for name, has_nulls in zip(key_columns, null_flags, strict=True)
        if not has_nulls
    ]


def _to_column(expression: Expression) -> Column:
    return expr(expression) if isinstance(expression, str) else expression


def _target_column(name: str) -> Column:
    return col(f"target.`{name}`")


def _source(name: str) -> Column:
    return col(f"source.`{name}`")
