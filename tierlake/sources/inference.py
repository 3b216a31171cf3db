"""Field profiling and size-limited schema inference for landing data."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    get,
    inline,
    isnull,
    lit,
    map_entries,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from tierlake.functions.json_text import (
    json_items,
    json_kind,
    json_members,
    json_number,
    json_shape,
)
from tierlake.schema import RAW_LINE
from tierlake.sources.landing import top_level_fields

# Field names starting at the root; None represents an array element.
Path = tuple[str | None, ...]

MIXED = "mixed"
_TYPES = {"number": "double", "object": "struct"}


@dataclass(frozen=True)
class ColumnLimits:
    """Limits on how many fields become typed columns. The rest are preserved as JSON text.

    These prevent unbounded schema growth when a producer uses data, such as IDs, as field names.
    Only the `fields` most frequent fields get columns, including nested ones. An object with more
    than `nested_fields` keys, or an object or array at `depth`, is stored as a variant.
    """

    fields: int = 500
    nested_fields: int = 100
    depth: int = 4


def profile_fields(lines: DataFrame, depth: int) -> DataFrame:
    """Return the `type`, occurrence count (`present`) and `null` count for each field `path`.

    The type is bigint, double, boolean, string, struct or array; `void` if all values are null,
    and `mixed` if types conflict. Lines are grouped by JSON structure first, so each distinct
    structure is parsed and flattened only once.
    """
    path, value = col("path"), col("value")
    shape_counts = lines.groupBy(json_shape(RAW_LINE).alias(RAW_LINE)).count()
    nodes = top_level_fields(shape_counts).select(
        "count", array("field_name").alias("path"), value
    )
    for level in range(1, depth):
        should_expand = (size(path) == level) & json_kind(value).isin("object", "array")
        current_node = array(struct(path, value))
        expanded = when(should_expand, concat(current_node, _child_nodes())).otherwise(
            current_node
        )
        nodes = nodes.select("count", inline(expanded))
    is_integer = json_number(value).try_cast("long").isNotNull()
    value_type = when(is_integer, "bigint").otherwise(json_kind(value))
    observed_types = collect_set("kind")
    return (
        nodes.groupBy(path, value_type.alias("kind"))
        .agg(F.sum("count").alias("count"))
        .replace(_TYPES, subset="kind")
        .groupBy(path)
        .agg(
            when(sort_array(observed_types) == lit(["bigint", "double"]), "double")
            .when(size(observed_types) > 1, MIXED)
            .otherwise(coalesce(get(observed_types, 0), lit("void")))
            .alias("type"),
            F.sum("count").alias("present"),
            F.sum(when(isnull("kind"), col("count")).otherwise(0)).alias("null"),
        )
    )


def infer_schema_from_profile(
    profile: DataFrame,
    limits: ColumnLimits,
    existing_schema: StructType,
    mixed: DataType,
) -> StructType:
    """Infer a schema from a field profile, counting existing fields toward `limits`."""
    top_fields = profile.orderBy(desc("present"), size("path"), "path").take(
        limits.fields
    )
    types = {tuple(row.path): row.type for row in top_fields}
    selected_paths = set(_iter_field_paths(existing_schema, ()))
    child_counts = Counter(path[:-1] for path in selected_paths | types.keys())
    oversized_paths = {
        path
        for path, count in child_counts.items()
        if path and count > limits.nested_fields
    }
    for path in sorted(types, key=len):
        has_parent = len(path) == 1 or path[:-1] in selected_paths - oversized_paths
        if has_parent and len(selected_paths) < limits.fields:
            selected_paths.add(path)

    def build_struct(parent: Path) -> StructType:
        names = {
            path[-1] for path in selected_paths & types.keys() if path[:-1] == parent
        } - {None}
        return StructType(
            [StructField(name, resolve_type((*parent, name))) for name in sorted(names)]
        )

    def resolve_type(path: Path) -> DataType:
        type_name = types[path] if path in selected_paths and path in types else "void"
        if type_name in ("struct", "array") and (
            path in oversized_paths or len(path) == limits.depth
        ):
            return VariantType()
        if type_name == "struct":
            return build_struct(path)
        if type_name == "array":
            return ArrayType(resolve_type((*path, None)))
        return mixed if type_name == MIXED else DataType.fromDDL(type_name)

    return build_struct(())


def _child_nodes() -> Column:
    def build_child(name: Column, value: Column) -> Column:
        return struct(array_append("path", name).alias("path"), value.alias("value"))

    members = map_entries(json_members(col("value")))
    items = json_items(col("value"))
    return coalesce(
        transform(members, lambda entry: build_child(entry["key"], entry["value"])),
        transform(items, lambda item: build_child(lit(None).cast("string"), item)),
    )


def _iter_field_paths(kind: DataType, path: Path) -> Iterator[Path]:
    if path:
        yield path
    if isinstance(kind, ArrayType):
        yield from _iter_field_paths(kind.elementType, (*path, None))
    elif isinstance(kind, StructType):
        for field in kind:
            yield from _iter_field_paths(field.dataType, (*path, field.name))
