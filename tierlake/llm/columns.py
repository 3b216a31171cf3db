"""Column expressions shared by the text operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    get,
    lit,
    sort_array,
    struct,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def apply_text_udf(
    function: Callable[[bytes], object], result_ddl: str, text: Column | str
) -> Column:
    """Apply `function` to each text's bytes in an Arrow UDF returning the SQL type `result_ddl`."""
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array([function(text.as_py()) for text in texts], arrow_type)

    return arrow_udf(process_batch, result_type)(encode_utf8(text))


def evaluate_once(value: Column, transform: Callable[[Column], Column]) -> Column:
    """Return `transform(value)`, evaluating `value` once per row however often it is referenced."""
    return F.transform(array(value), lambda x: transform(x))[0]


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent `(start, end)` spans in an array."""

    def merge_sorted_bounds(sorted_bounds: Column) -> Column:
        starts = sorted_bounds["starts"]
        ends = sorted_bounds["ends"]
        # With starts and ends sorted separately, a start greater than the previous end marks a gap.
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: struct(a.alias("start"), b.alias("end")),
        )

    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    return evaluate_once(
        struct(starts.alias("starts"), ends.alias("ends")), merge_sorted_bounds
    )
