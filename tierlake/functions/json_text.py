"""Strict, lossless parsing of single-line JSON using built-in Spark functions.

Spark's parser reformats numbers and cannot distinguish `true` from `"true"`. So every string and
number is first converted to a tagged string: `"a"` to `":a"`, and `1.50` to `"1.50:"`. A *value* in
this module is the text that parsing then returns: `:a`, `1.50:`, `true`, or the tagged JSON of an
object or array. Its first character identifies its JSON type, and a JSON null becomes a SQL null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    from_json,
    get,
    lit,
    ltrim,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    size,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_MEMBERS_SCHEMA = MapType(StringType(), StringType())
_JSON_TYPE_BY_PREFIX = {
    ":": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}

_STRING_BODY = r'(?s:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_STRING_OR_NUMBER = rf'"({_STRING_BODY})(?:"|\\?\z)|({_NUMBER})(?=\s*+[,}}\]])'
_TAGGED = rf'"([^":]++):"|("):({_STRING_BODY}")'
# Matches the start of any parsed text in which the parser may have reformatted a number.
_MAYBE_REFORMATTED = r'\A(?:[\[{"]|0\z|-?[0-9]++\.)'
_VALID_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
# Digit sequences that affect parsing: they may overflow 64 bits or have an invalid leading zero.
_OVERSIZED_OR_ZERO_PADDED_DIGITS = r"9[0-9]{18,}+|[0-9]{20,}+|(?<!\.)0[0-9]++"
_STRUCTURE = (
    rf'(?:[^"0-9]++|"{_STRING_BODY}"(?=\s*+:)|{_OVERSIZED_OR_ZERO_PADDED_DIGITS})*+'
)
_NEXT_CONTENT = rf'\G({_STRUCTURE})(?:("){_VALID_BODY}"|[0-9]++)'


def with_json_texts(
    df: DataFrame, output_col: str, line_col: str, fields: Sequence[str]
) -> DataFrame:
    """Add a struct with each field's `json_text`; null unless `line_col` is exactly one object.

    Cheaper than `with_json_values`: a line is tagged only if one of `fields` may contain a
    reformatted number.
    """

    def restore_original_text(parsed: Column) -> Column:
        tagged_line = _tag_scalars(ltrim(line_col, lit(" \t\r\n")))
        texts = (
            when(
                parsed[field].rlike(_MAYBE_REFORMATTED),
                json_text(json_member(tagged_line, field)),
            )
            .otherwise(parsed[field])
            .alias(field)
            for field in fields
        )
        return struct(*texts)

    return df.withColumn(
        output_col,
        _parse_single_object(
            line_col, col(line_col), _build_string_schema(fields), restore_original_text
        ),
    )


def with_json_values(
    df: DataFrame, output_col: str, line_col: str, fields: Sequence[str]
) -> DataFrame:
    """Add a struct with the values of `fields`; null unless `line_col` is exactly one object."""
    tagged_schema = _build_string_schema([f":{field}" for field in fields])
    output_schema = _build_string_schema(fields)
    return df.withColumn(
        output_col,
        _parse_single_object(
            line_col,
            _tag_scalars(line_col),
            tagged_schema,
            lambda v: v.cast(output_schema),
        ),
    )


def with_json_members(df: DataFrame, output_col: str, line_col: str) -> DataFrame:
    """Add a map of all fields to their values; null unless `line_col` is exactly one object."""
    return df.withColumn(
        output_col,
        _parse_single_object(
            line_col, _tag_scalars(line_col), _MEMBERS_SCHEMA, _untag_keys
        ),
    )


def json_shape(source: Column | str) -> Column:
    """Replace the contents of strings and numbers with 0, e.g. `{"a": "0", "b": [0, 0.0]}`.

    Field names and types are preserved, and the result is valid JSON if and only if `source` is.
    An integer fits in 64 bits if and only if the original did.
    """
    return regexp_replace(source, _NEXT_CONTENT, r"$1$2\0$2")


def json_value(source: Column) -> Column:
    """Parse JSON text into a tagged value."""
    return get(json_items(_tag_scalars(concat(lit("["), source, lit("]")))), 0)


def json_kind(value: Column) -> Column:
    """Return the JSON type: 'string', 'number', 'boolean', 'object' or 'array'; null for null."""
    type_by_prefix = create_map(
        *(lit(item) for pair in _JSON_TYPE_BY_PREFIX.items() for item in pair)
    )
    return when(
        value.isNotNull(),
        coalesce(type_by_prefix[substring(value, 1, 1)], lit("number")),
    )


def json_member(value: Column, name: str) -> Column:
    """Return the value of an object's field; null for other JSON types."""
    parsed = from_json(
        when(value.startswith("{"), value), _build_string_schema([f":{name}"])
    )
    return parsed[f":{name}"]


def json_members(value: Column) -> Column:
    """Return a map of an object's fields to their values; null for other JSON types."""
    return _evaluate_once(
        from_json(when(value.startswith("{"), value), _MEMBERS_SCHEMA), _untag_keys
    )


def json_items(value: Column) -> Column:
    """Return the values in an array; null for other JSON types."""
    return from_json(when(value.startswith("["), value), ArrayType(StringType()))


def json_number(value: Column) -> Column:
    """Return a number's original text; null for other JSON types."""
    return _evaluate_once(
        value, lambda v: when(_is_number(v), substring_index(v, ":", 1))
    )


def json_text(value: Column) -> Column:
    """Return the unquoted contents of a string, or the JSON text of any other value."""
    return _evaluate_once(
        value,
        lambda v: when(v.startswith(":"), _untag_string(v)).otherwise(
            _restore_json_text(v)
        ),
    )


def json_source(value: Column) -> Column:
    """Serialize a value as compact JSON, preserving the original number formatting."""
    quoted = regexp_replace(to_json(array(_untag_string(value))), r"\A\[|\]\z", "")
    return when(value.startswith(":"), quoted).otherwise(_restore_json_text(value))


def cast_json(value: Column, data_type: DataType) -> Column:
    """Cast a value to a Spark type, or null if incompatible. Casting to string uses `json_text`."""
    if data_type == StringType():
        return json_text(value)
    wrapped = concat(lit('{"value":'), _evaluate_once(value, json_source), lit("}"))
    return from_json(
        wrapped, StructType().add("value", data_type), _STRICT_JSON_OPTIONS
    )["value"]


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format; return null otherwise."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def _build_string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _parse_single_object(
    line_col: str,
    source: Column,
    schema: DataType,
    transform: Callable[[Column], Column],
) -> Column:
    """Parse `source` with `schema` and apply `transform`; null unless it is exactly one object.

    `source` is the raw or tagged text of `line_col`. `from_json` ignores anything after the first
    value, so the line is parsed as the first of two items in a wrapper that ends with the line's
    hash as a sentinel. A line cannot contain its own hash, so the second item and the sentinel are
    intact only if the line is a single complete value.
    """
    sentinel = xxhash64(line_col)
    wrapped = concat(lit('{"line":['), source, lit(',null],"end":'), sentinel, lit("}"))
    wrapper_schema = (
        StructType()
        .add("line", ArrayType(schema))
        .add("end", "long")
        .add("error", "string")
    )

    def unwrap(parsed: Column) -> Column:
        items = parsed["line"]
        is_intact = (
            (array_size(items) == 2)
            & get(items, 1).isNull()
            & (parsed["end"] == sentinel)
        )
        is_object = parsed["error"].isNull() & get(items, 0).isNotNull()
        return when(is_object & is_intact, transform(items[0]))

    # A generator blocks predicate pushdown, so the optimizer does not repeat the parse per filter.
    return explode(
        F.transform(
            array(from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)), unwrap
        )
    )


def _untag_keys(members: Column) -> Column:
    """Untag the map's keys. Duplicate keys keep the last value, as when parsing a struct."""
    keys = map_keys(members)
    entries = map_entries(members)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    has_duplicates = size(array_distinct(keys)) < size(keys)
    deduplicated = when(
        has_duplicates, F.filter(entries, is_last_occurrence)
    ).otherwise(entries)
    untagged = F.transform(
        deduplicated, lambda entry: struct(_untag_string(entry["key"]), entry["value"])
    )
    return map_from_entries(untagged)


def _is_number(value: Column) -> Column:
    return value.endswith(":") & ~value.startswith(":")


def _evaluate_once(value: Column, transform: Callable[[Column], Column]) -> Column:
    return F.transform(array(value), lambda x: transform(x))[0]


def _tag_scalars(source: Column | str) -> Column:
    return regexp_replace(source, _STRING_OR_NUMBER, '"$2:$1"')


def _untag_string(string: Column) -> Column:
    return substr(string, lit(2))


def _restore_json_text(value: Column) -> Column:
    return coalesce(json_number(value), regexp_replace(value, _TAGGED, "$1$2$3"))
