"""Serialization of suffix runs into shuffle blocks: one compressed row per destination."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard

from tierlake.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    find_run_starts,
)
from tierlake.llm.suffix_sort import DOC, FIELD_COUNT, LENGTH, SuffixRuns

SHUFFLE_BLOCK_SCHEMA = "destination long, places binary, content binary"

_DICTIONARY_BYTES = 1 << 17


@dataclass(frozen=True)
class RunCodec:
    """Encodes and decodes runs. A shared zstd `dictionary` improves compression of small blocks."""

    depth: int
    dictionary: bytes = b""

    @classmethod
    def suited_to(cls, samples: list[bytes], depth: int) -> Self:
        try:
            trained = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=200, d=8)
        except zstandard.ZstdError:
            # Not enough sample data to train a dictionary.
            return cls(depth)
        return cls(depth, trained.as_bytes())

    def pack(self, runs: SuffixRuns, destinations: np.ndarray) -> pa.RecordBatch:
        """Encode the runs as one `SHUFFLE_BLOCK_SCHEMA` row per destination."""
        order = np.argsort(destinations, kind="stable")
        runs = runs.take(order)
        block_starts = find_run_starts(destinations[order])
        data, offsets = flatten_binary_array(runs.content)
        # Delta-encode ids and split all integers into byte planes to get long sequences of zeros.
        metadata = np.ascontiguousarray(runs.places)
        deltas = np.diff(metadata[DOC], prepend=0)
        deltas[block_starts] = metadata[DOC, block_starts]
        metadata[DOC], metadata[LENGTH] = deltas, np.where(
            runs.is_open, metadata[LENGTH], -metadata[LENGTH]
        )
        planes = (
            metadata.view(np.uint8)
            .reshape(FIELD_COUNT, -1, 8)
            .transpose(0, 2, 1)
            .copy()
        )
        metadata_compressor = zstandard.ZstdCompressor(level=1)
        content_compressor = zstandard.ZstdCompressor(
            dict_data=self._shared(), write_dict_id=False
        )
        block_ranges = list(pairwise([*block_starts, len(order)]))
        places = [
            metadata_compressor.compress(planes[:, :, a:b].tobytes())
            for a, b in block_ranges
        ]
        content = [
            content_compressor.compress(data[offsets[a] : offsets[b]])
            for a, b in block_ranges
        ]
        columns = {
            "destination": destinations[order[block_starts]],
            "places": places,
            "content": content,
        }
        return pa.record_batch(columns)

    def unpack(self, blocks: pa.RecordBatch) -> SuffixRuns:
        """Decode the runs from a non-empty batch of shuffle blocks."""
        decompress = zstandard.ZstdDecompressor(dict_data=self._shared()).decompress
        planes = [
            np.frombuffer(decompress(places), np.uint8).reshape(FIELD_COUNT, 8, -1)
            for places in blocks["places"].to_pylist()
        ]
        metadata = (
            np.concatenate(planes, axis=2)
            .transpose(0, 2, 1)
            .copy()
            .view(np.int64)[:, :, 0]
        )
        counts = [plane.shape[2] for plane in planes]
        prefix_sums = lengths_to_offsets(metadata[DOC])
        metadata[DOC] = prefix_sums[1:] - np.repeat(
            prefix_sums[lengths_to_offsets(counts)[:-1]], counts
        )
        sizes = np.where(metadata[LENGTH] > 0, metadata[LENGTH] + self.depth - 1, 0)
        metadata[LENGTH] = np.abs(metadata[LENGTH])
        data = np.frombuffer(
            b"".join(map(decompress, blocks["content"].to_pylist())), np.uint8
        )
        return SuffixRuns(metadata, to_binary_array(data, sizes))

    def _shared(self) -> zstandard.ZstdCompressionDict | None:
        return (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )
