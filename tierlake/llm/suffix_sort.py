"""Executor-side substring deduplication: splitting texts into suffix runs and sorting a bucket.

A run is a sequence of consecutive suffixes of one document. It stores their bytes once, up to the
sort depth of the last suffix. A run with empty content is resolved: it is already known to
duplicate part of an earlier document.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierlake.llm.arrays import (
    to_binary_array,
    changes,
    flatten_binary_array,
    concat_ranges,
    find_run_starts,
    mix_hash64,
    sliding_min,
)

# Bytes hashed per chunk, small enough to fit in the CPU cache.
_STRIDE = 1 << 16

# Run metadata: document id, version, start offset, suffix count, and minimizer hash or bucket id.
FIELD_COUNT = 5
DOC, VERSION, START, LENGTH, ADDRESS = range(FIELD_COUNT)


@dataclass(frozen=True)
class SuffixRuns:
    """Suffix runs, each with a column of `FIELD_COUNT` integers in `places` and bytes in `content`."""

    places: np.ndarray
    content: pa.Array

    @classmethod
    def of_texts(cls, batch: pa.RecordBatch) -> Self:
        """Wrap each full `body` as one input segment for `split_into_runs`."""
        metadata = np.zeros((FIELD_COUNT, len(batch)), np.int64)
        metadata[DOC], metadata[VERSION] = (
            batch["doc_id"].to_numpy(),
            batch["version"].to_numpy(),
        )
        return cls(metadata, batch["body"])

    @classmethod
    def concat(cls, chunks: Sequence[Self]) -> Self:
        metadata = np.concatenate([chunk.places for chunk in chunks], axis=1)
        return cls(metadata, pa.concat_arrays([chunk.content for chunk in chunks]))

    @property
    def docs(self) -> np.ndarray:
        return self.places[DOC]

    @property
    def lengths(self) -> np.ndarray:
        return self.places[LENGTH]

    @property
    def addresses(self) -> np.ndarray:
        return self.places[ADDRESS]

    @property
    def is_open(self) -> np.ndarray:
        """Mask of the unresolved runs, which still have to be sorted."""
        return pc.binary_length(self.content).to_numpy() > 0

    def take(self, indices: np.ndarray) -> Self:
        return SuffixRuns(self.places[:, indices], self.content.take(indices))

    def settled(self) -> Self:
        """Return the runs, with content cleared where an earlier document has an identical run."""
        content_ids = self.content.dictionary_encode().indices.to_numpy()
        min_doc_ids = np.full(len(content_ids), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, content_ids, self.docs)
        empty = pa.scalar(b"", self.content.type)
        return SuffixRuns(
            self.places,
            pc.if_else(self.docs > min_doc_ids[content_ids], empty, self.content),
        )


def split_into_runs(
    segments: SuffixRuns, depth: int, ngram_size: int
) -> Iterator[SuffixRuns]:
    """Group all suffixes of at least `depth` bytes into runs keyed by their shared minimizer.

    A suffix's minimizer is the smallest hash of `ngram_size` consecutive bytes within its first
    `depth` bytes, so suffixes with equal prefixes share a minimizer. With short n-grams, so do most
    adjacent suffixes; longer n-grams give shorter runs, but fewer suffixes per minimizer.
    """
    data, offsets = flatten_binary_array(segments.content)
    for base in range(0, len(data) - depth + 1, _STRIDE):
        chunk = data[base : base + _STRIDE + depth - 1]
        minimizers = sliding_min(
            _gram_hashes(chunk, ngram_size), depth - ngram_size + 1
        )
        is_run_start = changes(minimizers)
        boundaries = np.concatenate([offsets, offsets - depth + 1]) - base
        is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(minimizers))]] = (
            True
        )
        starts = np.flatnonzero(is_run_start)
        lengths = np.diff(starts, append=len(minimizers))
        segment_idx = np.searchsorted(offsets, base + starts, side="right") - 1
        in_bounds = base + starts + depth <= offsets[segment_idx + 1]
        starts = starts[in_bounds]
        lengths = lengths[in_bounds]
        segment_idx = segment_idx[in_bounds]
        metadata = segments.places.take(segment_idx, axis=1)
        sizes = lengths + depth - 1
        metadata[START] += base + starts - offsets[segment_idx]
        metadata[LENGTH], metadata[ADDRESS] = lengths, minimizers[starts]
        yield SuffixRuns(
            metadata, to_binary_array(chunk[concat_ranges(starts, sizes)], sizes)
        )


def find_duplicate_positions(runs: SuffixRuns, depth: int) -> np.ndarray:
    """Return run metadata for all suffixes whose first `depth` bytes occur in an earlier document."""
    is_open = runs.is_open
    data, offsets = flatten_binary_array(runs.content)
    positions, group_ids = _group_equal_prefixes(
        data, concat_ranges(offsets[:-1], runs.lengths * is_open), depth
    )
    doc_ids = np.repeat(runs.docs, np.diff(offsets))[positions]
    starts = find_run_starts(group_ids)
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, starts), np.diff(starts, append=len(positions))
    )
    positions = np.sort(positions[doc_ids > min_doc_ids])
    run_idx = np.searchsorted(offsets, positions, side="right") - 1
    starts = np.flatnonzero(
        changes(positions - np.arange(len(positions))) | changes(run_idx)
    )
    duplicates = runs.places[:, run_idx[starts]]
    duplicates[START] += positions[starts] - offsets[run_idx[starts]]
    duplicates[LENGTH] = np.diff(starts, append=len(positions))
    return np.concatenate([duplicates, runs.places[:, ~is_open]], axis=1)


def _group_equal_prefixes(
    data: np.ndarray, positions: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group the suffixes at `positions` by their first `depth` bytes, using an MSD radix sort.

    Each pass sorts every group of tied suffixes by its next digit: as many bytes as fit into 64
    bits alongside the group id. A group drops out once no later digit can split it, because it is
    a singleton or its suffixes match in all remaining bytes. The latter are exactly the duplicate
    windows. Returns their positions, contiguous by group, and the corresponding group labels.
    """
    words = _to_uint64_words(data)
    group_ids = np.zeros(len(positions), np.uint64)
    sorted_bytes = 0
    matches = [(positions[:0], positions[:0])]
    while len(positions):
        width = min((64 - int(group_ids[-1]).bit_length()) // 8, depth - sorted_bytes)
        keys = words[sorted_bytes:][positions] >> np.uint64(64 - 8 * width)
        keys |= group_ids << np.uint64(8 * width % 64)
        order = np.argsort(keys)
        is_group_start = changes(keys[order])
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        mostly_tied = 4 * len(tied) > 3 * len(positions)
        positions = positions[order[tied]]
        is_group_start = is_group_start[tied]
        sorted_bytes = sorted_bytes + width
        if mostly_tied or sorted_bytes == depth:
            is_match = _group_matches_at_offsets(
                words, positions, is_group_start, range(sorted_bytes, depth)
            )
            matches.append(
                (
                    positions[is_match],
                    positions[is_group_start][np.cumsum(is_group_start) - 1][is_match],
                )
            )
            positions = positions[~is_match]
            is_group_start = is_group_start[~is_match]
        group_ids = np.cumsum(is_group_start, dtype=np.uint64)
    return tuple(map(np.concatenate, zip(*matches, strict=True)))


def _group_matches_at_offsets(
    words: np.ndarray, positions: np.ndarray, is_group_start: np.ndarray, offsets: range
) -> np.ndarray:
    """Return, for each suffix, whether its entire group has identical bytes at `offsets`."""
    differs = np.zeros(len(positions), bool)
    for offset in offsets[::8]:
        differs |= changes(
            words[offset:][positions]
            >> np.uint64(8 * max(0, offset + 8 - offsets.stop))
        )
    return ~np.logical_or.reduceat(
        differs & ~is_group_start, np.flatnonzero(is_group_start)
    )[np.cumsum(is_group_start) - 1]


def _to_uint64_words(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a big-endian uint64, preserving lexicographic order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=1)


def _gram_hashes(data: np.ndarray, ngram_size: int) -> np.ndarray:
    words = _to_uint64_words(data).astype(np.uint64)
    hashes = np.ones(len(data) - ngram_size + 1, np.uint64)
    for offset in range(0, ngram_size, 8):
        excess_bits = np.uint64(8 * max(0, offset + 8 - ngram_size))
        hashes = mix_hash64(
            hashes ^ (words[offset : offset + len(hashes)] >> excess_bits)
        )
    return hashes.view(np.int64)
