"""Prefilter stored rows by a batch's keys, so that unaffected rows are not shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# A 2^26-bit bitmap is at most 2^20 rows to broadcast, regardless of batch size.
_SLOTS = 1 << 26


def prefilter_by_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose `keys` occur in `batch` (null-safe), plus some false positives.

    Probes a broadcast bitmap of the batch's keys (a single-hash Bloom filter). For n batch keys, the
    false positive rate is about n in 67 million. A key that passes keeps all of its rows.
    """
    slot = pmod(xxhash64(*keys), lit(_SLOTS))
    word_index = shiftright(slot, 6)
    bit_index = (slot % 64).cast("int")
    bitmap = (
        batch.select(word_index.alias("_word"), bit_index.alias("_bit"))
        .groupBy("_word")
        .agg(bit_or(expr("1L << _bit")).alias("_bits"))
    )
    is_set = (word_index == col("_word")) & (getbit("_bits", bit_index) == 1)
    return df.join(broadcast(bitmap), is_set, "left_semi")
