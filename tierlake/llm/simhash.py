"""Near-duplicate detection using SimHash fingerprints and a Gray-order index.

The 64 bits are split into `distance + matching_blocks` blocks, so two fingerprints within Hamming
distance `distance` match on at least `matching_blocks` blocks. For each such combination, Spark
moves those blocks to the front, sorts the distinct fingerprints by Gray rank and splits them into
pages. Each page is indexed and searched by one task. When fingerprints with the same prefix span
several pages, the index root nodes determine which pages must be compared. A task processes at most
two pages at a time and never emits more edges than it has fingerprints.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    expr,
    inline,
    lit,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tierlake.llm.arrays import changes
from tierlake.llm.columns import apply_text_udf
from tierlake.llm.components import find_component_roots
from tierlake.llm.gray_index import GrayIndex, build_spanning_edges
from tierlake.llm.joins import salted_lookup
from tierlake.sources.scratch import materialize

_SEED = 42
_PAGE_SCHEMA = (
    "low array<long>, high array<long>, edges array<struct<layout: int, lead: long, first: long,"
    " mask: long, pattern: long, members: array<long>>>"
)


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a signed long, by bitwise majority of its XXH64 shingle hashes.

    A-Z are lowercased and words are split on ASCII whitespace. Text shorter than `shingle_words`
    words forms a single shingle. Null text, or text without words, has fingerprint 0.
    """
    return apply_text_udf(partial(_simhash, shingle_words=shingle_words), "long", text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    distance: int = 4,
    matching_blocks: int = 2,
    page_size: int = 8192,
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `fingerprint` and `component_id` for each row.

    Fingerprints within Hamming distance `distance` are linked, and `component_id` is the smallest
    id in the connected component. `matching_blocks` and `page_size` affect only performance.

    Null and empty texts have fingerprint 0 and are linked as usual. Duplicate rows are preserved.
    Rows with a null id are also linked but cannot supply a `component_id`, which is null if every
    id in the component is null. Other columns are ignored. Empty input gives an empty result.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return hamming_groups(
        materialize(fingerprints, "fingerprints"), distance, matching_blocks, page_size
    )


def hamming_groups(
    fingerprints: DataFrame,
    distance: int = 4,
    matching_blocks: int = 2,
    page_size: int = 8192,
) -> DataFrame:
    """Cluster materialized (`doc_id`, non-null `fingerprint`) rows; see `near_duplicate_groups`."""
    if distance < 0 or matching_blocks < 1 or distance + matching_blocks > 64:
        raise ValueError("64 bits cannot be cut into distance + matching_blocks blocks")
    min_ids = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    distinct = materialize(min_ids, "distinct-fingerprints")
    edges = _links(distinct, distance, matching_blocks, page_size)
    roots = find_component_roots(edges).toDF("fingerprint", "root")
    members = roots.union(roots.select("root", "root").distinct())
    linked = materialize(members.join(distinct, "fingerprint"), "linked")
    component_ids = linked.groupBy("root").agg(F.min("first_id").alias("name"))
    labelled = salted_lookup(linked, component_ids, "root", "fingerprint").select(
        "fingerprint", "name"
    )
    groups = distinct.join(labelled, "fingerprint", "left").select(
        "fingerprint", coalesce("name", "first_id").alias("component_id")
    )
    grouped = salted_lookup(
        fingerprints.select("doc_id", "fingerprint"), groups, "fingerprint", "doc_id"
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    The remaining rows are deduplicated by id and text. Rows with a null id cannot represent a
    group and are dropped.
    """
    groups = near_duplicate_groups(docs, shingle_words, distance)
    canonical_ids = groups.filter(col("doc_id") == col("component_id")).select("doc_id")
    rows = docs.select(
        "doc_id", xxhash64("text").alias("version"), struct("*").alias("row")
    )
    row_hash = xxhash64(col("row").cast("string"))
    dedup_window = Window.partitionBy("doc_id", "version").orderBy(row_hash)
    return (
        rows.join(materialize(canonical_ids, "kept-ids"), "doc_id", "left_semi")
        .withColumn("copy", row_number().over(dedup_window))
        .filter("copy = 1")
        .select("row.*")
    )


def _links(
    distinct: DataFrame, distance: int, matching_blocks: int, page_size: int
) -> DataFrame:
    """Return `(low, high)` edges that form the same components as all pairs within `distance`."""
    ordered = (
        _rank_fingerprints(distinct, distance + matching_blocks, matching_blocks)
        .repartitionByRange("layout", "rank")
        .sortWithinPartitions("layout", "rank")
    )
    search = partial(_search_pages, distance=distance, page_size=page_size)
    pages = materialize(ordered.mapInArrow(search, _PAGE_SCHEMA), "gray-pages")
    intra_page_edges = pages.select(inline(arrays_zip("low", "high")))
    boundary_pairs = _pair_boundary_groups(pages.select(inline("edges")), distance)
    cross_page_edges = boundary_pairs.mapInArrow(
        partial(_search_boundary_pairs, distance=distance), intra_page_edges.schema
    )
    return intra_page_edges.unionByName(cross_page_edges)


def _rank_fingerprints(
    distinct: DataFrame, count: int, matching_blocks: int
) -> DataFrame:
    """Return one row per fingerprint and block layout, with its prefix bits and Gray rank."""
    blocks = list(pairwise(64 * i // count for i in range(count + 1)))
    layouts = [
        struct(
            lit(layout_id).alias("layout"),
            _extract_bit_blocks(prefix).alias("lead"),
            _extract_bit_blocks(
                [*prefix, *(b for b in blocks if b not in prefix)]
            ).alias("rank"),
        )
        for layout_id, prefix in enumerate(combinations(blocks, matching_blocks))
    ]
    ranked = distinct.select("fingerprint", inline(array(*layouts)))
    # Decode the Gray code: bit i of the rank is the parity of the code's bits from i upwards.
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn("rank", expr(f"rank ^ (rank >>> {shift})"))
    return ranked


def _search_pages(
    batches: Iterable[pa.RecordBatch], distance: int, page_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), page_size):
            yield _search_page(batch.slice(offset, page_size), distance)


def _search_page(page: pa.RecordBatch, distance: int) -> pa.RecordBatch:
    """Return a page's spanning edges and its first and last groups, which may cross pages."""
    fingerprints, layout, prefix, rank = (column.to_numpy() for column in page.columns)
    starts = np.flatnonzero(changes(layout) | changes(prefix))
    sizes = np.diff(starts, append=len(page))
    index = GrayIndex(fingerprints, sizes)
    pairs = index.close_leaves(index.roots, index.roots, distance)
    low, high = build_spanning_edges(fingerprints, pairs)
    boundary_idx = np.unique([0, len(starts) - 1])
    boundary_groups = {
        "layout": layout[starts[boundary_idx]],
        "lead": prefix[starts[boundary_idx]],
        "first": rank[starts[boundary_idx]],
        "mask": index.mask[index.roots[boundary_idx]].view(np.int64),
        "pattern": index.pattern[index.roots[boundary_idx]].view(np.int64),
        "members": [
            fingerprints[starts[group] :][: sizes[group]] for group in boundary_idx
        ],
    }
    boundary_array = pa.ListArray.from_arrays(
        [0, len(boundary_idx)], pa.record_batch(boundary_groups).to_struct_array()
    )
    return pa.record_batch({"low": [low], "high": [high], "edges": boundary_array})


def _pair_boundary_groups(boundary_groups: DataFrame, distance: int) -> DataFrame:
    """Pair boundary groups by layout and prefix, unless their root nodes rule out a match."""
    join_keys = ["layout", "lead"]
    left_roots = boundary_groups.select(*join_keys, "first", "mask", "pattern")
    right_roots = left_roots.toDF(*join_keys, "second", "other_mask", "other_pattern")
    min_distance = expr("bit_count((pattern ^ other_pattern) & mask & other_mask)")
    members = boundary_groups.select("layout", "first", "members")
    return (
        left_roots.join(right_roots, join_keys)
        .filter((col("first") < col("second")) & (min_distance <= distance))
        .join(members, ["layout", "first"])
        .join(members.toDF("layout", "second", "others"), ["layout", "second"])
        .repartition("layout", "first", "second")
        .select("members", "others")
    )


def _search_boundary_pairs(
    batches: Iterable[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(*batch.columns, strict=True):
            fingerprints = np.concatenate([left.values, right.values])
            index = GrayIndex(fingerprints, np.array([len(left), len(right)]))
            pairs = index.close_leaves(index.roots[:1], index.roots[1:], distance)
            yield pa.record_batch(
                list(build_spanning_edges(fingerprints, pairs)), ["low", "high"]
            )


def _extract_bit_blocks(blocks: Iterable[tuple[int, int]]) -> Column:
    """Concatenate the given bit ranges of the fingerprint, with the first as most significant."""

    def append_block(acc: str, block: tuple[int, int]) -> str:
        start, end = block
        bits = f"((fingerprint << {64 - end}) >>> {64 - end + start})"
        return f"(({acc} << {end - start}) | {bits})"

    return expr(reduce(append_block, blocks, "0L"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(
        *(words[i:] for i in range(min(shingle_words, len(words)))), strict=False
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    votes = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(votes > len(hashes) // 2).view(np.int64)[0])
