"""Schema evolution helpers for reading data written with an older, narrower schema."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, to_variant_object
from pyspark.sql.types import ArrayType, MapType, StructType

_NESTED_TYPES = (StructType, ArrayType, MapType)


def quote_column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`{}`".format(name.replace("`", "``")))


def conform_to_schema(
    source_schema: StructType, target_schema: StructType, parent: Column | None = None
) -> list[Column]:
    """Return column expressions that convert rows from `source_schema` to `target_schema`.

    New fields are null, as are strings stored before their field was typed that cannot be cast.
    If `parent` is given, fields are read from that struct instead of the top-level row.
    """
    columns = []
    for field in target_schema:
        if field.name not in source_schema.names:
            value = lit(None)
        else:
            value = quote_column(field.name) if parent is None else parent[field.name]
            if (source_type := source_schema[field.name].dataType) != field.dataType:
                # Casting via variant matches nested fields by name; a plain cast uses position.
                is_nested = isinstance(source_type, _NESTED_TYPES)
                value = to_variant_object(value) if is_nested else value.cast("variant")
        columns.append(value.try_cast(field.dataType).alias(field.name))
    return columns
