"""Detect passages that documents share with a benchmark, using winnowing.

In each window of consecutive word n-grams, only the smallest hash is kept as a fingerprint
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). The selection depends only on the words in the
window, so two texts that share a window get the same fingerprint at the same position within it.
Spark joins documents to benchmark items on fingerprint and extends each match word by word. Hashes
only generate candidates, which are verified against the words, so the result is exact.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from tierlake.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    flatten_binary_array,
    to_list_array,
    concat_ranges,
    mix_hash64,
    slice_batches_by_bytes,
    sliding_min,
)
from tierlake.llm.columns import merge_spans, encode_utf8
from tierlake.llm.joins import join_salted, salt_join_inputs
from tierlake.sources.scratch import materialize

# Digits, letters and non-ASCII bytes are word characters. A-Z is lowercased; other bytes map to 0.
_CASE_FOLD_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 0 for b in range(256)
).lower()
# Size of the bitmap filter of item fingerprints: 16 MB regardless of benchmark size.
_BITMAP_FILTER_BITS = 1 << 27
_SLICE_BYTES = 1 << 20
_KEY_COLUMNS = ["doc_id", "version"]
_SEEDS_SCHEMA = (
    "array<struct<fingerprint: long, at: long, lead: long, words: array<binary>>>"
)

# N-grams of one size: (start word positions, hashes, n-gram size).
_Grams = tuple[np.ndarray, np.ndarray, int]


def find_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, ngram_size: int = 6
) -> DataFrame:
    """Find the spans where each document shares `window` consecutive words with a benchmark item.

    `benchmark` has `item_id` and `text`. A shorter item counts as a single window, and an item
    without words never matches. Words are runs of digits, letters and non-ASCII characters, with
    A-Z lowercased. `ngram_size`, the number of words per fingerprint, affects only performance.

    Returns one row per input row: `doc_id`, `n_words`, `spans` (merged `(start, end)` ranges of
    matched words, end exclusive) and `item_ids` (distinct and sorted). Null text has no words. Each
    row is evaluated on its own full text, even if its id is null or duplicated. An item with a null
    id contributes to `spans` but not `item_ids`. Other columns are ignored, and an empty benchmark
    produces no matches.
    """
    scanned_docs, matches = _scan(
        docs, benchmark, _Winnowing(window, min(ngram_size, window))
    )
    overlaps = matches.groupBy(*_KEY_COLUMNS).agg(
        merge_spans(collect_set(struct("start", "end"))).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    keyed_docs = scanned_docs.select(
        "doc_id", "n_words", struct(*_KEY_COLUMNS).alias("key")
    )
    overlaps = overlaps.select(struct(*_KEY_COLUMNS).alias("key"), "spans", "item_ids")
    return keyed_docs.join(overlaps, "key", "left").select(
        "doc_id",
        "n_words",
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, ngram_size: int = 6
) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `find_benchmark_overlap` finds no match."""
    _, matches = _scan(docs, benchmark, _Winnowing(window, min(ngram_size, window)))
    contaminated = materialize(matches.select(*_KEY_COLUMNS).distinct(), "contaminated")
    same_text = xxhash64(docs["text"]) == contaminated["version"]
    return docs.join(
        contaminated,
        docs["doc_id"].eqNullSafe(contaminated["doc_id"]) & same_text,
        "left_anti",
    )


class _TokenizedBatch:
    """The words in a batch of texts and their hashes, indexed consecutively across the batch."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = flatten_binary_array(texts)
        # Insert a separator before each text and after the last so that words cannot span texts.
        delimited = np.insert(data, offsets, 0).tobytes() + bytes(8)
        self.data = np.frombuffer(delimited.translate(_CASE_FOLD_TABLE), np.uint8)
        is_word_byte = self.data != 0
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = word_boundaries[::2]
        self.sizes = word_boundaries[1::2] - word_boundaries[::2]
        self.bounds = np.searchsorted(self.starts, offsets + np.arange(len(offsets)))
        self.counts = np.diff(self.bounds)
        self.hashes = self._word_hashes()

    def _word_hashes(self) -> np.ndarray:
        """Hash each word by its length and its first and last eight bytes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        excess_bits = (8 * np.maximum(8 - self.sizes, 0)).astype(np.uint64)
        prefix = uint64_view[self.starts] << excess_bits
        suffix = uint64_view[self.starts + np.maximum(self.sizes - 8, 0)] << excess_bits
        return mix_hash64(mix_hash64(prefix ^ self.sizes.view(np.uint64)) + suffix)

    def gram_hashes(self, size: int) -> np.ndarray:
        """Hash every n-gram of `size` consecutive words."""
        hashes = np.full(max(len(self.hashes) - size + 1, 0), size, np.uint64)
        for offset in range(size):
            hashes *= HASH_MULTIPLIER
            hashes += self.hashes[offset : offset + len(hashes)]
        return mix_hash64(hashes)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def spelled(self, start_positions: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Return a list of consecutive words for each start position and count."""
        positions = concat_ranges(start_positions, counts)
        word_bytes = self.data[
            concat_ranges(self.starts[positions], self.sizes[positions])
        ]
        return to_list_array(
            to_binary_array(word_bytes, self.sizes[positions]).cast(pa.binary()), counts
        )


@dataclass(frozen=True)
class _Winnowing:
    """Extracts seeds from texts: fingerprints together with their surrounding words."""

    window: int
    gram: int

    def of_items(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extract item seeds: winnowed n-grams for long items, and one n-gram per short item."""
        for batch in slice_batches_by_bytes(batches, "body", _SLICE_BYTES):
            words = _TokenizedBatch(batch["body"])
            ngram_groups = [self._winnowed(words)]
            for size in np.unique(
                words.counts[(words.counts > 0) & (words.counts < self.window)]
            ):
                positions = words.bounds[:-1][words.counts == size]
                ngram_groups.append(
                    (positions, words.gram_hashes(size)[positions], size)
                )
            yield self._with_seeds(batch, words, ngram_groups)

    def of_documents(
        self,
        batches: Iterable[pa.RecordBatch],
        sieve: np.ndarray,
        short_sizes: list[int],
    ) -> Iterator[pa.RecordBatch]:
        """Extract the document seeds that pass the bitmap filter `sieve`.

        Candidates are the winnowed n-grams plus all n-grams with the length of a short item.
        """
        bitmap = np.zeros(_BITMAP_FILTER_BITS // 64, np.uint64)
        bitmap[sieve[0]] = sieve[1].view(np.uint64)

        def apply_bitmap_filter(
            positions: np.ndarray, hashes: np.ndarray, size: int
        ) -> _Grams:
            bit_idx = hashes % np.uint64(_BITMAP_FILTER_BITS)
            is_candidate = (
                bitmap[bit_idx >> np.uint64(6)] >> (bit_idx & np.uint64(63))
            ) & np.uint64(1) > 0
            return positions[is_candidate], hashes[is_candidate], size

        for batch in slice_batches_by_bytes(batches, "body", _SLICE_BYTES):
            words = _TokenizedBatch(batch["body"])
            ngram_groups = [apply_bitmap_filter(*self._winnowed(words))]
            for size in short_sizes:
                hashes = words.gram_hashes(size)
                ngram_groups.append(
                    apply_bitmap_filter(np.arange(len(hashes)), hashes, size)
                )
            yield self._with_seeds(batch, words, ngram_groups)

    def _winnowed(self, words: _TokenizedBatch) -> _Grams:
        """Select the n-gram with the smallest hash in each window that lies within one text."""
        hashes = words.gram_hashes(self.gram)
        width = self.window - self.gram + 1
        min_hashes = sliding_min(hashes, width)
        text_ends = np.repeat(words.bounds[1:], words.counts)[: len(min_hashes)]
        pending_windows = np.arange(len(min_hashes)) + self.window <= text_ends
        selected = np.zeros(len(hashes), bool)
        for offset in reversed(range(width)):
            is_min = pending_windows & (
                hashes[offset : offset + len(min_hashes)] == min_hashes
            )
            selected[offset : offset + len(min_hashes)] |= is_min
            pending_windows &= ~is_min
        positions = np.flatnonzero(selected)
        return positions, hashes[positions], self.gram

    def _with_seeds(
        self, batch: pa.RecordBatch, words: _TokenizedBatch, ngram_groups: list[_Grams]
    ) -> pa.RecordBatch:
        positions, hashes = (
            np.concatenate([group[i] for group in ngram_groups]) for i in (0, 1)
        )
        sizes = np.concatenate(
            [
                np.full(len(group_positions), size)
                for group_positions, _, size in ngram_groups
            ]
        )
        in_bounds_idx = np.flatnonzero(
            positions + sizes <= words.bounds[words.text_of(positions) + 1]
        )
        order = in_bounds_idx[np.argsort(positions[in_bounds_idx])]
        positions = positions[order]
        hashes = hashes[order]
        sizes = sizes[order]
        text_idx = words.text_of(positions)
        context_starts = np.maximum(
            positions + sizes - self.window, words.bounds[text_idx]
        )
        context_ends = np.minimum(positions + self.window, words.bounds[text_idx + 1])
        seeds = {
            "fingerprint": hashes.view(np.int64),
            "at": positions - words.bounds[text_idx],
            "lead": positions - context_starts,
            "words": words.spelled(context_starts, context_ends - context_starts),
        }
        seed_counts = np.bincount(text_idx, minlength=len(batch))
        return (
            batch.drop_columns("body")
            .append_column("n_words", pa.array(words.counts))
            .append_column(
                "seeds",
                to_list_array(pa.record_batch(seeds).to_struct_array(), seed_counts),
            )
        )


def _scan(
    docs: DataFrame, benchmark: DataFrame, winnowing: _Winnowing
) -> tuple[DataFrame, DataFrame]:
    """Return all documents with their word counts, and all passages matching a benchmark item."""
    items = _extract_seeds(
        benchmark.select("item_id", encode_utf8("text").alias("body")),
        winnowing.of_items,
    )
    short_items = items.filter(col("n_words").between(1, winnowing.window - 1)).select(
        "n_words"
    )
    short_sizes = [row.n_words for row in short_items.distinct().collect()]
    min_match_length = least("n_words", lit(winnowing.window)).alias("needed")
    item_seeds = (
        items.select("item_id", min_match_length, inline("seeds")).drop("at").distinct()
    )
    encoded_docs = docs.select(
        "doc_id", xxhash64("text").alias("version"), encode_utf8("text").alias("body")
    )
    scanned_docs = _extract_seeds(
        encoded_docs,
        partial(
            winnowing.of_documents,
            sieve=_build_bitmap_filter(items),
            short_sizes=short_sizes,
        ),
    )
    return scanned_docs, _join_and_extend_seeds(
        scanned_docs.select(*_KEY_COLUMNS, inline("seeds")), item_seeds
    )


def _extract_seeds(df: DataFrame, seed_extractor: Callable) -> DataFrame:
    passthrough_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in df.drop("body").dtypes
    )
    schema = f"{passthrough_ddl}, n_words long, seeds {_SEEDS_SCHEMA}"
    return materialize(df.mapInArrow(seed_extractor, schema), "seeds")


def _build_bitmap_filter(items: DataFrame) -> np.ndarray:
    """Build a sparse bitmap of item fingerprints: the indices and values of its non-zero longs."""
    bit_idx = pmod("fingerprint", lit(_BITMAP_FILTER_BITS))
    table = (
        items.select(explode("seeds.fingerprint").alias("fingerprint"))
        .groupBy(shiftright(bit_idx, 6))
        .agg(bit_or(expr("1L << int(fingerprint & 63)")))
        .toArrow()
    )
    return np.stack([column.to_numpy() for column in table.columns])


def _join_and_extend_seeds(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Join seeds on fingerprint and keep the pairs whose words match over a full window."""

    def forward_words(side: str) -> Column:
        return expr(f"slice({side}.words, int({side}.lead) + 1, size({side}.words))")

    def backward_words(side: str) -> Column:
        return expr(f"reverse(slice({side}.words, 1, int({side}.lead)))")

    def match_length(get_words: Callable[[str], Column]) -> Column:
        word_matches = zip_with(
            get_words("doc"), get_words("item"), lambda a, b: a.eqNullSafe(b)
        )
        return array_position(array_append(word_matches, False), False) - 1

    start = col("at") - match_length(backward_words)
    end = col("at") + match_length(forward_words)
    doc_seeds, item_seeds = salt_join_inputs(
        doc_seeds, item_seeds, "fingerprint", struct(*_KEY_COLUMNS, "at")
    )
    return (
        join_salted(
            doc_seeds.alias("doc"), item_seeds.alias("item"), "fingerprint", "inner"
        )
        .select(
            *_KEY_COLUMNS, "item_id", "needed", start.alias("start"), end.alias("end")
        )
        .filter(col("end") - col("start") >= col("needed"))
    )
