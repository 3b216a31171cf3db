"""Exact substring deduplication across documents, using a depth-limited suffix sort.

Finding repeated windows of `depth` bytes does not require a full suffix array: it is enough to sort
the suffixes by their first `depth` bytes. Spark partitions them into size-bounded buckets that
co-locate equal prefixes, and each task radix-sorts a few buckets sequentially. Only bytes are
compared, so results are exact; hashes are only used for bucket assignment.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    isnotnull,
    isnull,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from tierlake.llm.arrays import slice_batches_by_bytes
from tierlake.llm.columns import merge_spans, encode_utf8
from tierlake.llm.suffix_parcels import SHUFFLE_BLOCK_SCHEMA, RunCodec
from tierlake.llm.suffix_sort import (
    ADDRESS,
    SuffixRuns,
    split_into_runs,
    find_duplicate_positions,
)
from tierlake.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]

# Fewer than half of the buckets can be oversized, so their ids take under 128 MB for any corpus.
_MAX_BUCKETS = 1 << 26
# How much a task deduplicates and compresses at a time, in bytes of runs or in buckets.
_LOAD_BYTES = 12 << 20
_BUCKETS_PER_LOAD = 2
_SLICE_BYTES = 1 << 22
_KEY_COLUMNS = ["doc_id", "version"]


def remove_duplicate_substrings(
    docs: DataFrame,
    depth: int = 50,
    bucket_suffixes: int = 1 << 20,
    fan_out: int = 2048,
    held_buckets: int = 32,
) -> DataFrame:
    """Remove every window of `depth` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: `doc_id`, `n_bytes`, `removed` (the maximal `(start, end)` spans
    of UTF-8 bytes, end exclusive) and `kept` (the remaining bytes; a span may split a character).
    A task usually sorts `bucket_suffixes` suffixes at once and buffers up to `held_buckets`
    compressed buckets, and each shuffle splits its input at most `fan_out` ways. Their product is
    the corpus size in bytes that a single shuffle can handle; none of them affects the result.

    Null text is treated as empty. Duplicates within a document are kept. Rows that share an id are
    not deduplicated against each other, and rows with a null id are excluded from matching. Texts
    are never truncated. Other columns are ignored, and empty input produces empty output.
    """
    if min(depth, bucket_suffixes, held_buckets) < 1 or fan_out < 2:
        raise ValueError("depth and sizes must be at least 1, and fan_out at least 2")
    bodies = _with_content_version(docs)
    bodies_with_id = bodies.filter(col("doc_id").isNotNull())
    packing = _train_codec(bodies_with_id, depth)
    plan = _plan_buckets(bodies_with_id, depth, bucket_suffixes)
    buckets_per_group = min(held_buckets, -(-plan.count // fan_out))
    spans = (
        _build_shuffle_blocks(bodies_with_id, plan, packing, fan_out, buckets_per_group)
        .groupBy("destination")
        .applyInArrow(
            _make_bucket_sorter(packing, buckets_per_group),
            "doc_id long, version long, start long, end long",
        )
        .groupBy(*_KEY_COLUMNS)
        .agg(merge_spans(collect_list(struct("start", "end"))).alias("removed"))
    )
    # Compress texts before the shuffle, which gives a better ratio than Spark's shuffle codec.
    compressed_bodies = bodies.mapInArrow(
        _compress_bodies, "doc_id long, version long, n_bytes long, packed binary"
    )
    removed = coalesce("removed", array())
    kept = arrow_udf(_remove_spans, "binary")(
        "packed", removed["start"], removed["end"]
    )
    return compressed_bodies.join(
        spans.hint("shuffle_hash"), _KEY_COLUMNS, "left"
    ).select("doc_id", "n_bytes", removed.alias("removed"), kept.alias("kept"))


@dataclass(frozen=True)
class _BucketPlan:
    """Assigns suffixes to buckets by minimizer, using longer n-grams to split oversized buckets.

    `oversized` holds the oversized bucket ids for each n-gram length that proved too short. The
    last length is the full depth, at which only suffixes with equal prefixes must be co-located.
    """

    depth: int
    count: int
    oversized: tuple[np.ndarray, ...] = ()

    @property
    def grams(self) -> tuple[int, ...]:
        return (self.depth + 4) // 5, (self.depth + 1) // 2, self.depth

    def measure(self, batches: Batches) -> Batches:
        """Count the suffixes that these texts would send to each bucket."""
        for runs in self._dealt(map(SuffixRuns.of_texts, batches)):
            bucket_ids, inverse = np.unique(runs.addresses, return_inverse=True)
            sizes = np.bincount(inverse, runs.lengths * runs.is_open).astype(np.int64)
            yield pa.record_batch({"bucket": bucket_ids, "suffixes": sizes})

    def deal(self, batches: Batches, packing: RunCodec, stride: int) -> Batches:
        """Partition the texts' runs into shuffle blocks, each covering `stride` consecutive buckets."""
        for runs in _coalesce_runs(self._dealt(map(SuffixRuns.of_texts, batches))):
            yield packing.pack(runs, runs.addresses // stride)

    def _dealt(
        self, segments: Iterable[SuffixRuns], level: int = 0
    ) -> Iterator[SuffixRuns]:
        ngram_size = self.grams[level]
        chunks = (
            chunk
            for runs in segments
            for chunk in split_into_runs(runs, self.depth, ngram_size)
        )
        for runs in map(self._addressed, _coalesce_runs(chunks)):
            if level == len(self.oversized):
                yield runs
                continue
            needs_split = np.isin(runs.addresses, self.oversized[level]) & runs.is_open
            yield runs.take(np.flatnonzero(~needs_split))
            yield from self._dealt([runs.take(np.flatnonzero(needs_split))], level + 1)

    def _addressed(self, runs: SuffixRuns) -> SuffixRuns:
        """Resolve duplicate runs before the shuffle and replace each run's hash with its bucket id.

        Resolved runs no longer need to be co-located, so they are salted by document id.
        """
        runs = runs.settled()
        hashes = np.where(runs.is_open, runs.addresses, runs.addresses + runs.docs)
        runs.places[ADDRESS] = hashes % self.count
        return runs


def _coalesce_runs(chunks: Iterable[SuffixRuns]) -> Iterator[SuffixRuns]:
    """Concatenate consecutive chunks, flushing whenever the buffer reaches `_LOAD_BYTES`."""
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += chunk.places.nbytes + chunk.content.nbytes
        if size >= _LOAD_BYTES:
            combined = SuffixRuns.concat(buffer)
            buffer = []
            size = 0
            yield combined
    if size:
        yield SuffixRuns.concat(buffer)


def _with_content_version(docs: DataFrame) -> DataFrame:
    """Return each row's id and bytes, with a `version` that distinguishes texts sharing an id."""
    bodies = docs.select(col("doc_id").cast("long"), encode_utf8("text").alias("body"))
    duplicate_ids = materialize(
        bodies.groupBy("doc_id").count().filter("count > 1"), "shared-ids"
    )
    is_unique = isnull("count") & isnotnull("doc_id")
    version = when(is_unique, 0).otherwise(xxhash64("body"))
    return bodies.join(duplicate_ids, "doc_id", "left").select(
        "doc_id", version.alias("version"), "body"
    )


def _train_codec(bodies: DataFrame, depth: int) -> RunCodec:
    """Train a compression dictionary on up to 2 MB of text. The sample only affects shuffle size."""
    samples = bodies.select(substring("body", 1, 2000)).take(1000)
    return RunCodec.suited_to([bytes(text) for [text] in samples], depth)


def _plan_buckets(bodies: DataFrame, depth: int, bucket_suffixes: int) -> _BucketPlan:
    total_bytes = bodies.agg(F.sum(F.length("body"))).first()[0] or 0
    plan = _BucketPlan(depth, min(total_bytes // bucket_suffixes + 1, _MAX_BUCKETS))
    for _ in plan.grams[:-1]:
        oversized = (
            bodies.mapInArrow(plan.measure, "bucket long, suffixes long")
            .groupBy("bucket")
            .agg(F.sum("suffixes").alias("suffixes"))
            .filter(
                col("suffixes") > 2 * max(bucket_suffixes, total_bytes // plan.count)
            )
            .select(col("bucket").cast("int"))
            .toArrow()["bucket"]
        )
        if not len(oversized):
            break
        plan = replace(plan, oversized=(*plan.oversized, oversized.to_numpy()))
    return plan


def _build_shuffle_blocks(
    bodies: DataFrame,
    plan: _BucketPlan,
    packing: RunCodec,
    fan_out: int,
    buckets_per_group: int,
) -> DataFrame:
    """Pack all runs into blocks by bucket group, capping each shuffle's fan-out to avoid tiny blocks."""
    strides = [buckets_per_group]
    while strides[0] * fan_out < plan.count:
        strides.insert(0, strides[0] * fan_out)
    blocks = bodies.mapInArrow(
        partial(plan.deal, packing=packing, stride=strides[0]), SHUFFLE_BLOCK_SCHEMA
    )
    # Salt by input partition id, which is stable across task retries.
    blocks = blocks.withColumn("salt", spark_partition_id())
    for coarse, fine in pairwise(strides):
        salted = blocks.withColumn(
            "salt", col("salt") % max(1, coarse // _BUCKETS_PER_LOAD)
        )
        grouped = salted.groupBy("destination", "salt")
        blocks = grouped.applyInArrow(
            _make_repartitioner(packing, fine), f"{SHUFFLE_BLOCK_SCHEMA}, salt int"
        )
    return blocks


def _make_repartitioner(packing: RunCodec, stride: int) -> Callable[[Batches], Batches]:
    def repartition(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(blocks, "content", _SLICE_BYTES):
            runs = packing.unpack(batch).settled()
            repacked = packing.pack(runs, runs.addresses // stride)
            yield repacked.append_column(
                "salt", pa.repeat(batch["salt"][0], len(repacked))
            )

    return repartition


def _make_bucket_sorter(
    packing: RunCodec, buckets_per_group: int
) -> Callable[[Batches], Batches]:
    def sort_bucket(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = packing.unpack(next(blocks))
        for incoming in map(packing.unpack, blocks):
            # Deduplicate incrementally so that copies of a very frequent passage do not accumulate.
            runs = SuffixRuns.concat([pending, incoming]).settled()
            yield _positions_to_spans(runs.places[:, ~runs.is_open], packing.depth)
            pending = runs.take(np.flatnonzero(runs.is_open))
        yield _positions_to_spans(
            find_duplicate_positions(pending, packing.depth), packing.depth
        )

    def sort_buckets_sequentially(
        blocks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        by_bucket = pa.concat_batches(list(_make_repartitioner(packing, 1)(blocks)))
        bucket_ids = by_bucket["destination"].to_numpy()
        for bucket_id in np.unique(bucket_ids):
            yield from sort_bucket(iter([by_bucket.filter(bucket_ids == bucket_id)]))

    return sort_bucket if buckets_per_group == 1 else sort_buckets_sequentially


def _positions_to_spans(positions: np.ndarray, depth: int) -> pa.RecordBatch:
    doc_id, version, start, length, _ = np.ascontiguousarray(positions)
    end = start + length + depth - 1
    return pa.record_batch(
        {"doc_id": doc_id, "version": version, "start": start, "end": end}
    )


def _compress_bodies(batches: Iterable[pa.RecordBatch]) -> Batches:
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in slice_batches_by_bytes(batches, "body", _SLICE_BYTES):
        bodies = batch["body"].to_pylist()
        sizes = pa.array(map(len, bodies), "int64")
        packed = pa.array(map(compress, bodies), "binary")
        yield batch.select(_KEY_COLUMNS).append_column("n_bytes", sizes).append_column(
            "packed", packed
        )


def _remove_spans(packed: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress

    def remove_from_body(
        packed: pa.Scalar, span_starts: list[int], span_ends: list[int]
    ) -> bytes:
        body = decompress(packed.as_buffer())
        return b"".join(
            body[a:b]
            for a, b in zip([0, *span_ends], [*span_starts, None], strict=True)
        )

    return pa.array(
        map(remove_from_body, packed, starts.to_pylist(), ends.to_pylist()), "binary"
    )
