"""Type widening and column mapping for JSON Lines schemas.

An inferred schema preserves the source field names. Its types are bigint, double, boolean, string,
struct and array, plus `void` for all-null fields and `variant` for mixed-type fields.
"""

from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)


def widen_type(existing: DataType, incoming: DataType) -> DataType:
    """Return the narrowest common type, appending new struct fields after existing ones."""
    if isinstance(incoming, StructType) and isinstance(
        existing, (StructType, NullType)
    ):
        fields = (
            {}
            if isinstance(existing, NullType)
            else {f.name: f.dataType for f in existing}
        )
        # Sort lowercase names first so `disambiguate_field_names` leaves them unchanged.
        for field in sorted(incoming, key=lambda field: field.name.swapcase()):
            fields[field.name] = widen_type(
                fields.get(field.name, NullType()), field.dataType
            )
        return StructType(
            [StructField(name, data_type) for name, data_type in fields.items()]
        )
    if existing == incoming or isinstance(incoming, NullType):
        return existing
    if isinstance(existing, NullType):
        return incoming
    if isinstance(existing, ArrayType) and isinstance(incoming, ArrayType):
        return ArrayType(widen_type(existing.elementType, incoming.elementType))
    if isinstance(existing, NumericType) and isinstance(incoming, NumericType):
        return DoubleType()
    return VariantType()


def to_parquet_compatible_type(data_type: DataType) -> DataType:
    """Replace types Parquet cannot store: `void` with string and empty structs with variant."""
    if isinstance(data_type, NullType):
        return StringType()
    if isinstance(data_type, ArrayType):
        return ArrayType(to_parquet_compatible_type(data_type.elementType))
    if isinstance(data_type, StructType):
        fields = [
            StructField(field.name, to_parquet_compatible_type(field.dataType))
            for field in data_type
        ]
        return StructType(fields) if fields else VariantType()
    return data_type


def disambiguate_field_names(
    data_type: DataType, reserved: Iterable[str] = ()
) -> DataType:
    """Rename fields that would collide in Spark, which, unlike JSON, is case-insensitive.

    Empty, `reserved` and duplicate names get a numeric suffix, e.g. `Channel_2`.
    """
    if isinstance(data_type, ArrayType):
        return ArrayType(disambiguate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    used_names = {"", *(name.lower() for name in reserved)}
    fields = []
    for field in data_type:
        candidates = chain(
            [field.name], (f"{field.name}_{suffix}" for suffix in count(2))
        )
        name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(name.lower())
        fields.append(StructField(name, disambiguate_field_names(field.dataType)))
    return StructType(fields)
