"""Embedding utilities for Spark and NumPy, and exact top-k search by inner product."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    desc,
    exists,
    forall,
    inline,
    isnotnull,
    lit,
)

from tierlake.llm.arrays import to_list_array

# Spark and Arrow schemas for a query's top-k candidates within a subset of the vectors.
TOP_K_DDL = "query_id long, best array<struct<vec_id: long, score: double>>"
TOP_K_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "best": pa.list_(pa.struct({"vec_id": "int64", "score": "double"})),
    }
)

# Limit on the number of scores held in memory at a time.
_MAX_SCORES_PER_BATCH = 1 << 20


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for rows with a non-null id and a finite, non-zero vector."""
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    vectors = df.select(col("vec_id").cast("long"), "embedding").filter(
        isnotnull("vec_id")
    )
    return vectors.filter(is_finite & exists("embedding", lambda x: x != 0))


def ids_and_matrix(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Convert a non-empty batch of equal-length vectors to an id array and a float64 matrix."""
    embeddings = pa.table(batch)["embedding"].combine_chunks()
    matrix = embeddings.flatten().to_numpy().astype(float).reshape(len(batch), -1)
    return batch["vec_id"].to_numpy(), matrix


def find_top_k_matches(
    queries: pa.RecordBatch | pa.Table, candidates: pa.RecordBatch | pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` candidates, excluding itself and breaking ties by smaller id.

    An optional `floor` column sets each query's minimum score. Queries without matches are omitted.
    """
    if not len(queries) or not len(candidates):
        return
    query_ids, query_matrix = ids_and_matrix(queries)
    ids, matrix = ids_and_matrix(candidates)
    has_floor = "floor" in queries.column_names
    min_scores = (
        queries["floor"].to_numpy() if has_floor else np.full(len(queries), -np.inf)
    )
    block_size = max(1, _MAX_SCORES_PER_BATCH // len(ids))
    max_norm = np.linalg.norm(matrix, axis=1).max()
    for start in range(0, len(query_ids), block_size):
        block_ids = query_ids[start : start + block_size]
        block = query_matrix[start : start + block_size]
        not_self = block_ids[:, None] != ids
        approx_scores = np.where(not_self, block @ matrix.T, -np.inf)
        cutoff = np.partition(approx_scores, max(len(ids) - k, 0), axis=1)[
            :, max(len(ids) - k, 0)
        ]
        cutoff = np.maximum(cutoff, min_scores[start : start + block_size])
        tolerance = 1e-12 * max_norm * np.linalg.norm(block, axis=1)
        query_idx, match_idx = np.nonzero(
            not_self & (approx_scores >= (cutoff - tolerance)[:, None])
        )
        # Matmul rounding varies by position. Sum in a fixed order so equal vectors get equal scores.
        scores = np.zeros(len(query_idx))
        for query_col, candidate_col in zip(block.T, matrix.T, strict=True):
            scores += query_col[query_idx] * candidate_col[match_idx]
        order = np.lexsort((ids[match_idx], -scores, query_idx))
        top_idx = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        top_k = pa.record_batch(
            {"vec_id": ids[match_idx[top_idx]], "score": scores[top_idx]}
        ).to_struct_array()
        matched_queries, counts = np.unique(query_idx[top_idx], return_counts=True)
        yield pa.record_batch(
            {
                "query_id": block_ids[matched_queries],
                "best": to_list_array(top_k, counts),
            }
        )


def merge_top_k(partial_results: DataFrame, k: int) -> DataFrame:
    """Merge `TOP_K_DDL` rows into each query's top `k`, as `query_id`, `rank`, `vec_id`, `score`."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    # Spark also applies the rank limit before the shuffle. Duplicate rows share the same rank.
    return (
        partial_results.select("query_id", inline("best"))
        .select(
            "query_id", dense_rank().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
        .distinct()
    )


def exact_neighbours(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact top `k` neighbours for a small set of `queries` in one scan of `vectors`."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from find_top_k_matches(queries, batch, k)

    return merge_top_k(vectors.mapInArrow(scan, TOP_K_DDL), k)
