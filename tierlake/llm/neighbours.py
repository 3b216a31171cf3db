"""Approximate nearest neighbour search by inner product, using balanced posting lists.

Each vector is assigned to the posting list of its nearest centroid, and boundary vectors are
replicated to a few more. A query searches a centroid graph and probes the lists whose centroid
distance is within a given ratio of the nearest one (Chen et al., "SPANN", 2021). Indexed vectors
are augmented with one dimension to equalize their norms, which reduces maximum inner product
search to Euclidean nearest neighbour search.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sqrt,
    struct,
    xxhash64,
    zeroifnull,
)

from tierlake.llm.arrays import to_list_array
from tierlake.llm.centroids import (
    BLOCK_SIZE,
    CentroidGraph,
    fit_balanced_centroids,
    assign_posting_lists,
    squared_distances,
    l2_normalize,
)
from tierlake.llm.vectors import (
    TOP_K_DDL,
    TOP_K_ARROW_SCHEMA,
    find_top_k_matches,
    exact_neighbours,
    ids_and_matrix,
    merge_top_k,
    filter_valid_vectors,
)
from tierlake.sources.literals import create_literal_df
from tierlake.sources.scratch import materialize

# Added to the nearest centroid's squared distance, so a query on a centroid can probe other lists.
_MIN_DISTANCE = 0.01
# Number of lists probed in the first pass, which sets the score threshold for the remaining lists.
_INITIAL_LIST_COUNT = 8


class PruningConfig(NamedTuple):
    """Limits a query to those of its `beam` nearest lists within `ratio` of the nearest one."""

    ratio: float
    beam: int


@dataclass(frozen=True)
class _ListAssigner:
    """Assigns vectors to posting lists. `length` is the maximum norm, used for augmentation."""

    centroids: np.ndarray
    length: float
    replicas: int
    ratio: float

    def of(self, matrix: np.ndarray) -> np.ndarray:
        return assign_posting_lists(
            _augment_vectors(matrix, self.length),
            self.centroids,
            self.replicas,
            self.ratio,
        )


@dataclass(frozen=True)
class _QueryRouter:
    """Selects the posting lists to probe per query. Graph node i maps to list id `numbers[i]`."""

    graph: CentroidGraph
    numbers: np.ndarray
    own_rows: np.ndarray
    pruning: PruningConfig
    least_rows: int

    def of(self, matrix: np.ndarray) -> np.ndarray:
        beam = max(self.pruning.beam, self.least_rows)
        nodes, distances = self.graph.search(_augment_queries(matrix), beam)
        within_ratio = distances <= self.pruning.ratio * (
            distances[:, :1] + _MIN_DISTANCE
        )
        below_min_rows = (
            self.own_rows[nodes].cumsum(axis=1) - self.own_rows[nodes] < self.least_rows
        )
        return np.where(within_ratio | below_min_rows, self.numbers[nodes], -1)


@dataclass(frozen=True)
class VectorIndex:
    """Valid vectors with their posting `lists`, and list sizes excluding and including replicas."""

    stored: DataFrame
    lists: _ListAssigner
    own_rows: np.ndarray
    all_rows: np.ndarray

    def tune(
        self, queries: DataFrame, k: int, recall: float, sample_queries: int = 256
    ) -> PruningConfig:
        """Find the tightest pruning that meets `recall` against exact search on sampled queries."""
        sample = _sample_vectors(self._fitting(queries), sample_queries)
        if not len(sample):
            return PruningConfig(1.0, 1)
        ground_truth = exact_neighbours(self.stored.drop("lists"), sample, k).select(
            "query_id", "vec_id"
        )
        neighbour_lists = (
            self.stored.join(broadcast(ground_truth), "vec_id")
            .select("query_id", "lists")
            .collect()
        )
        ids, matrix = ids_and_matrix(sample)
        distances = squared_distances(_augment_queries(matrix), self.lists.centroids)
        distances[:, self.own_rows == 0] = np.inf
        ratios = distances / (distances.min(axis=1, keepdims=True) + _MIN_DISTANCE)
        ratios_by_query = dict(zip(ids, ratios, strict=True))
        required_ratios = [
            ratios_by_query[query_id][lists].min()
            for query_id, lists in neighbour_lists
        ]
        ratio = (
            max(
                float(np.quantile(required_ratios or [1.0], recall, method="higher")),
                1.0,
            )
            + 1e-9
        )
        return PruningConfig(ratio, int((ratios <= ratio).sum(axis=1).max()))

    def search(
        self, queries: DataFrame, k: int, pruning: PruningConfig, block: int = 4096
    ) -> DataFrame:
        """Return `query_id`, `rank`, `vec_id` and `score` for each query's approximate top `k`.

        The first pass probes a query's nearest lists. Its k-th best score is then the threshold
        for matches from the remaining lists. A list with more than `block` vectors or queries is
        split into blocks, and every query block is compared with every vector block.
        """
        list_ids = np.flatnonzero(self.own_rows)
        graph = CentroidGraph.over(self.lists.centroids[list_ids])
        router = _QueryRouter(graph, list_ids, self.own_rows[list_ids], pruning, k + 1)
        # Set explicitly, because AQE would size partitions by bytes rather than compute cost.
        num_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        valid_queries = self._fitting(queries.repartition(num_partitions, "vec_id"))
        routed = _assign_lists(valid_queries, router, "routed-queries")
        _, queries_per_list = _count_rows_per_list(routed, len(self.own_rows))
        vector_blocks = -(-self.all_rows // block)
        query_blocks = -(-queries_per_list // block)
        # Among duplicate vectors, only the k + 1 with the smallest ids can appear in a result.
        duplicate_rank = row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        candidates = self.stored.withColumn("copy", duplicate_rank).filter(
            col("copy") <= k + 1
        )

        def rank_block(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                find_top_k_matches(query_table, candidate_table, k), TOP_K_ARROW_SCHEMA
            )

        def probe_lists(
            query_df: DataFrame, lists: Column, min_score: Column
        ) -> DataFrame:
            query_df = query_df.withColumns({"lists": lists, "floor": min_score})
            query_groups = _group_by_block_pair(
                query_df, own=("turn", query_blocks), every=("part", vector_blocks)
            )
            candidate_groups = _group_by_block_pair(
                candidates.drop("copy"),
                own=("part", vector_blocks),
                every=("turn", query_blocks),
            )
            return query_groups.cogroup(candidate_groups).applyInArrow(
                rank_block, TOP_K_DDL
            )

        no_threshold = lit(-np.inf)
        first_pass = merge_top_k(
            probe_lists(routed, F.slice("lists", 1, _INITIAL_LIST_COUNT), no_threshold),
            k,
        )
        first_pass = materialize(first_pass, "first-matches")
        kth_scores = first_pass.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score"
        )
        second_pass_matches = probe_lists(
            routed.join(kth_scores, "vec_id", "left"),
            F.slice("lists", _INITIAL_LIST_COUNT + 1, size("lists")),
            coalesce("score", no_threshold),
        )
        first_pass_matches = first_pass.select(
            "query_id", array(struct("vec_id", "score"))
        )
        return merge_top_k(second_pass_matches.union(first_pass_matches), k)

    def recall(
        self, results: DataFrame, queries: DataFrame, k: int, sample_queries: int = 256
    ) -> float:
        """Estimate recall@k of `results`, sampling queries with a different seed than `tune`."""
        sample = _sample_vectors(self._fitting(queries), sample_queries, seed=1)
        ground_truth = exact_neighbours(self.stored.drop("lists"), sample, k)
        hits = results.select("query_id", "vec_id", lit(1.0).alias("hit"))
        joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
        return joined.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]

    def _fitting(self, queries: DataFrame) -> DataFrame:
        return _filter_by_dimension(
            filter_valid_vectors(queries), self.lists.centroids.shape[1] - 1
        )


def build_index(
    embeddings: DataFrame,
    list_rows: int = 128,
    replicas: int = 4,
    boundary_ratio: float = 1.15,
    sample_rows: int = 65_536,
) -> VectorIndex | None:
    """Index the valid (`vec_id`, `embedding`) rows, or return None if there are none.

    Centroids are fitted on at most `sample_rows` vectors. There is one per `list_rows` vectors,
    capped at one per 16 sampled vectors to bound the data sent to tasks. Each vector is assigned to
    up to `replicas` lists within `boundary_ratio` of its nearest centroid's squared distance.
    """
    vectors = filter_valid_vectors(embeddings)
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    modal_stats = (
        vectors.groupBy(size("embedding").alias("dimension"))
        .agg(F.count("*").alias("rows"), sqrt(F.max(squared_norm)).alias("length"))
        .orderBy(desc("rows"), "dimension")
        .first()
    )
    if modal_stats is None:
        return None
    vectors = _filter_by_dimension(vectors, modal_stats.dimension)
    # Prefilter by hash so that each task does not send a full-sized sample.
    prefilter = pmod(xxhash64("vec_id"), lit(modal_stats.rows)) < 2 * sample_rows
    _, sample = ids_and_matrix(
        _sample_vectors(vectors.filter(prefilter), sample_rows)
        or _sample_vectors(vectors, 1)
    )
    num_centroids = max(1, min(modal_stats.rows // list_rows, len(sample) // 16))
    centroids = fit_balanced_centroids(
        _augment_vectors(sample, modal_stats.length), num_centroids
    )
    assigner = _ListAssigner(centroids, modal_stats.length, replicas, boundary_ratio)
    indexed = _assign_lists(vectors, assigner, "posting-lists")
    return VectorIndex(
        indexed, assigner, *_count_rows_per_list(indexed, len(centroids))
    )


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97
) -> DataFrame:
    """Index `embeddings`, tune pruning for the target `recall`, and search for all `queries`.

    Both inputs need `vec_id` and `embedding`. Returns `query_id`, `rank` (1-based), `vec_id` and
    `score`, the exact inner product. A query never matches its own id, and returns all candidates
    if there are fewer than `k`. Ties are broken by the smaller id.

    Rows are skipped if the id or vector is null, or if the vector is zero, contains a null or
    non-finite value, or does not have the most common dimension. Duplicate ids keep the
    lexicographically largest vector. Other columns are ignored. Empty input gives an empty result.
    """
    index = build_index(embeddings)
    if index is None:
        return merge_top_k(create_literal_df(embeddings.sparkSession, [], TOP_K_DDL), k)
    return index.search(queries, k, index.tune(queries, k, recall))


def _filter_by_dimension(vectors: DataFrame, dimension: int) -> DataFrame:
    filtered = vectors.filter(size("embedding") == dimension)
    return filtered.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _sample_vectors(vectors: DataFrame, num_rows: int, seed: int = 0) -> pa.Table:
    return (
        vectors.orderBy(xxhash64("vec_id", lit(seed)), "vec_id")
        .limit(num_rows)
        .toArrow()
    )


def _augment_vectors(matrix: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = matrix / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _augment_queries(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([l2_normalize(matrix), np.zeros(len(matrix))])


def _assign_lists(
    vectors: DataFrame, assigner: _ListAssigner | _QueryRouter, scratch_name: str
) -> DataFrame:
    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (
                batch.slice(offset, BLOCK_SIZE)
                for offset in range(0, len(batch), BLOCK_SIZE)
            ):
                list_ids = assigner.of(ids_and_matrix(block)[1]).astype(np.int32)
                assigned = list_ids >= 0
                yield block.append_column(
                    "lists", to_list_array(list_ids[assigned], assigned.sum(axis=1))
                )

    schema = (
        f"vec_id long, embedding {dict(vectors.dtypes)['embedding']}, lists array<int>"
    )
    return materialize(vectors.mapInArrow(assign_batches, schema), scratch_name)


def _count_rows_per_list(vectors: DataFrame, count: int) -> np.ndarray:
    """Count the primary and total row assignments for each posting list."""
    sizes = np.zeros((2, count), np.int64)
    entries = vectors.select(posexplode("lists").alias("place", "list"))
    counts = entries.groupBy("list").agg(count_if(col("place") == 0), F.count("*"))
    for list_id, *row_counts in counts.collect():
        sizes[:, list_id] = row_counts
    return sizes


def _group_by_block_pair(
    vectors: DataFrame, own: tuple[str, np.ndarray], every: tuple[str, np.ndarray]
) -> GroupedData:
    """Group rows by posting list, vector block and query block.

    Within each of its lists, a row is hashed to one of this side's blocks (`own`) and replicated
    across the other side's blocks (`every`). Both are (column name, block count per list) pairs.
    """
    own_block_count, other_block_count = (
        lit(counts)[col("list")] for _, counts in (own, every)
    )
    return (
        vectors.withColumn("list", explode("lists"))
        .drop("lists")
        .filter(other_block_count > 0)
        .withColumn(own[0], pmod(xxhash64("vec_id"), own_block_count))
        .withColumn(every[0], explode(sequence(lit(0), other_block_count - 1)))
        .groupBy("list", "part", "turn")
    )
