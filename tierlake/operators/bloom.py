"""A distributed Bloom filter, stored as a table so it need not fit on a single machine.

Each key sets a few bits within one 64-bit word (a blocked Bloom filter; Putze, Sanders and Singler,
2007). Building the filter is a group-by on the word, and a lookup is a single equi-join. There are
no false negatives, and the false positive rate is about 1 in 250.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6


def word_count(key_count: int) -> int:
    """Return the number of 64-bit words needed for `key_count` keys, at two bytes per key."""
    return key_count // _KEYS_PER_WORD + 1


def build_filter(df: DataFrame, key: str, num_words: int) -> DataFrame:
    """Build a filter of the non-null keys as (`word`, `bits`) rows, omitting all-zero words."""
    return (
        df.filter(isnotnull(key))
        .groupBy(_word(key, num_words).alias("word"))
        .agg(bit_or(_mask(key)).alias("bits"))
    )


def probe_filter(
    df: DataFrame, key: str, bloom: DataFrame, num_words: int, output_col: str
) -> DataFrame:
    """Add the boolean `output_col`, which is false if the key is definitely not in the filter."""
    bloom = bloom.select(col("word").alias("_word"), col("bits").alias("_bits"))
    might_contain = col("_bits").bitwiseAND(_mask(key)).eqNullSafe(_mask(key))
    joined = df.join(bloom, _word(key, num_words) == col("_word"), "left")
    return joined.select(*df.columns, might_contain.alias(output_col))


def _word(key: str, num_words: int) -> Column:
    return pmod(xxhash64(lit("word"), key), lit(num_words))


def _mask(key: str) -> Column:
    # Each six-bit slice of the hash selects one of the 64 bits.
    digest = xxhash64(lit("bits"), key)
    one = lit(1).cast("long")
    bits = (
        call_function(
            "shiftleft", one, shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        )
        for i in range(_BITS_PER_KEY)
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
