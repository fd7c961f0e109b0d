"""Approximate nearest neighbour search by inner product, using an LSH forest.

Implements the LSH forest of Bawa, Condie and Ganesan (2005). Each tree hashes every vector to a
long string of random hyperplane bits and is stored as a sorted array of those hashes. A query
descends to its longest prefix match, then ascends all trees synchronously, one bit at a time,
until it has enough candidates. The candidates are then scored exactly.

Vectors are hash-partitioned by id into shards of bounded size, each with its own forest, so that
duplicate vectors do not cause task skew. Queries are run against every shard in blocks, and the
per-shard results are merged into a global top k.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicferry.llm.tasks import ship_package
from topicferry.paths import checkpointed

_HASH_BITS = 48
_MAX_TREES = 2 ** (63 - _HASH_BITS)
_BIT_VALUES = 2.0 ** np.arange(_HASH_BITS)
_QUERIES_PER_BATCH = 1024
_HITS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "effort": pa.int64(),
    }
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    recall: float = 0.95,
    trees: int = 96,
    probes: int = 128,
    shard_size: int = 32_768,
    block_size: int = 65_536,
    exclude_self: bool = True,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id``, ``score``.

    The score is the double-precision inner product of the input vectors, with ties broken by the
    smaller id. If there are fewer than ``k`` vectors, all are returned. ``exclude_self`` skips the
    vector with the same id as the query.

    Every vector is indexed. The search effort is calibrated rather than fixed: up to ``probes``
    queries are first run by brute force to find the minimum effort that achieves ``recall``.
    Clustered vectors therefore need few candidates, while unstructured vectors need many.

    Ids are integers. Rows with a null id are dropped, as are vectors that are null, empty, all zero
    or contain a null or non-finite component. Duplicate ids keep only their maximum vector. Queries
    are compared only with vectors of the same dimension. If either input is empty, so is the result.
    """
    if k < 1 or probes < 1 or not 0 < recall <= 1 or not 0 < trees < _MAX_TREES:
        raise ValueError(
            "k, probes and trees must be positive, and recall between 0 and 1."
        )
    index_df, query_df = (
        checkpointed(_filter_valid_vectors(df, id_col, vector_col))
        for df in (vectors, queries)
    )

    def get_top_k(forest, ids, query_id, query, rows) -> tuple:
        rows = rows[ids[rows] != query_id] if exclude_self else rows
        return forest.nearest_among(rows, query, k)

    def search_exact(ids, matrix, query_ids, query_matrix) -> Iterator[tuple]:
        forest = PrefixForest(matrix, trees, seed)
        for query_id, query in zip(query_ids, query_matrix):
            rows, scores = get_top_k(forest, ids, query_id, query, np.arange(len(ids)))
            yield query_id, ids[rows], scores, forest.efforts_to_find(query, rows)

    sample_df = query_df.orderBy(F.xxhash64(F.lit(seed), "id")).limit(probes)
    exact_df = _search_shards(
        index_df, sample_df, search_exact, k, shard_size, blocks=1
    )
    effort_df = exact_df.agg(
        F.expr(f"percentile_disc({recall}) WITHIN GROUP (ORDER BY effort)")
    )
    effort = int(effort_df.first()[0] or 1)

    def search_approximate(ids, matrix, query_ids, query_matrix) -> Iterator[tuple]:
        forest = PrefixForest(matrix, trees, seed)
        candidates = forest.candidates(query_matrix, effort, k + exclude_self)
        for query_id, query, candidate_rows in zip(query_ids, query_matrix, candidates):
            rows, scores = get_top_k(forest, ids, query_id, query, candidate_rows)
            yield query_id, ids[rows], scores, effort

    # Each block replicates every shard, so use only enough to bound memory or occupy idle cores.
    n_queries = query_df.count()
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    parallel_blocks = min(
        n_cores * shard_size // (index_df.count() + 1), n_queries // _QUERIES_PER_BATCH
    )
    blocks = max(n_queries // block_size, parallel_blocks) + 1
    return _search_shards(
        index_df, query_df, search_approximate, k, shard_size, blocks
    ).drop("effort")


def _search_shards(
    index_df: DataFrame,
    query_df: DataFrame,
    search_fn: Callable,
    k: int,
    shard_size: int,
    blocks: int,
) -> DataFrame:
    """Apply ``search_fn`` to every shard and query block pair, keeping the top ``k`` per query."""
    ship_package(index_df.sparkSession)
    shards = index_df.count() // shard_size + 1

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ):
        return (
            df.withColumn(
                partition_col, F.pmod(F.xxhash64("id"), F.lit(n_partitions)).cast("int")
            )
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )
            .withColumn("width", F.size("vector"))
            .groupBy("shard", "block", "width")
        )

    def search_cogroup(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return _HITS_SCHEMA.empty_table()
        results = search_fn(*_to_sorted_arrays(shard), *_to_sorted_arrays(block))
        columns = zip(*(np.broadcast_arrays(*hits) for hits in results))
        return pa.table([*map(np.concatenate, columns)], schema=_HITS_SCHEMA)

    hits_df = (
        partition_and_replicate(index_df, "shard", shards, "block", blocks)
        .cogroup(partition_and_replicate(query_df, "block", blocks, "shard", shards))
        .applyInArrow(
            search_cogroup, "query_id long, vec_id long, score double, effort long"
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = hits_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "effort"
    )
    return ranked_df.filter(F.col("rank") <= k)


class PrefixForest:
    """LSH forest for one shard, stored as a sorted array of packed (tree index, hash) keys."""

    def __init__(self, matrix: np.ndarray, trees: int, seed: int):
        self._matrix = matrix
        shape = (trees, matrix.shape[1] + 1, _HASH_BITS)
        self._planes = np.random.default_rng(seed).standard_normal(
            shape, dtype=np.float32
        )
        # Append a component that gives all vectors the same norm, so that a smaller angle to a
        # query means a larger inner product (Neyshabur and Srebro, 2015).
        scaled = matrix / np.abs(matrix).max()
        sq_norms = np.einsum("ij,ij->i", scaled, scaled)
        self._row_keys = self._keys(
            np.column_stack([scaled, np.sqrt(sq_norms.max() - sq_norms)])
        )
        order = np.argsort(self._row_keys.T, axis=1)
        self._sorted_keys = np.take_along_axis(self._row_keys.T, order, axis=1).ravel()
        self._sorted_rows = order.ravel()
        self._rough = (scaled / np.sqrt(sq_norms.max())).astype(np.float32)

    def candidates(
        self, queries: np.ndarray, effort: int, min_rows: int = 1
    ) -> Iterator[np.ndarray]:
        """Yield the sorted row indices under each query's longest prefixes with ``effort`` entries.

        A row can count as an entry once per tree. If there are fewer than ``min_rows`` distinct
        rows, the search is widened to shorter prefixes.
        """
        for offset in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = queries[offset : offset + _QUERIES_PER_BATCH]
            keys = self._query_keys(batch)
            starts, ends = self._ranges(
                keys, self._ascend(keys, self._descend(keys), effort)
            )
            for query, tree_starts, tree_ends in zip(
                batch, starts.tolist(), ends.tolist()
            ):
                entries = np.concatenate(
                    [self._sorted_rows[a:b] for a, b in zip(tree_starts, tree_ends)]
                )
                is_candidate = np.zeros(len(self._matrix), bool)
                is_candidate[entries] = True
                rows = np.flatnonzero(is_candidate)
                if len(rows) < min(min_rows, len(is_candidate)):
                    rows = next(
                        self.candidates(
                            query[None], 2 * len(entries) + min_rows, min_rows
                        )
                    )
                yield rows

    def nearest_among(self, rows: np.ndarray, query: np.ndarray, k: int) -> tuple:
        """Return the top ``k`` rows by inner product and their scores, keeping input order on ties.

        A single-precision pass first prunes rows that miss the top ``k`` by more than the rounding
        error bound.
        """
        if len(rows) > k:
            scaled = query / np.abs(query).max()
            approx_scores = self._rough.take(rows, axis=0) @ scaled.astype(np.float32)
            tolerance = (
                2 * (len(query) + 2) * np.finfo(np.float32).eps * np.linalg.norm(scaled)
            )
            rows = rows[
                approx_scores >= np.partition(approx_scores, -k)[-k] - tolerance
            ]
        # Unlike a BLAS product, einsum rounds every row the same way, so identical vectors tie.
        scores = np.einsum("ij,j->i", self._matrix[rows], query)
        top_k = np.argsort(-scores, kind="stable")[:k]
        return rows[top_k], scores[top_k]

    def efforts_to_find(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the minimum effort at which each row becomes a candidate for the query."""
        keys = self._query_keys(query[None])
        heights = _bit_length(self._row_keys[rows] ^ keys).min(axis=1)
        starts, ends = self._ranges(keys, np.maximum(heights - 1, 0))
        return np.where(heights > 0, (ends - starts).sum(axis=1), 0) + 1

    def _descend(self, keys: np.ndarray) -> np.ndarray:
        """Return the height (trailing bits ignored) of each query's longest prefix match."""
        positions = self._places(keys)
        return self._next_height(keys, positions, positions)

    def _ascend(
        self, keys: np.ndarray, heights: np.ndarray, effort: float
    ) -> np.ndarray:
        heights = heights.copy()
        active = np.arange(len(keys))
        while len(active):
            starts, ends = self._ranges(keys[active], heights[active])
            needs_more = ((ends - starts).sum(axis=1) < effort) & (
                heights[active] < _HASH_BITS
            )
            active = active[needs_more]
            heights[active] = self._next_height(
                keys[active], starts[needs_more], ends[needs_more]
            )
        return heights

    def _next_height(
        self, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the lowest height at which each query's range grows in any tree."""
        adjacent = np.stack([starts - 1, ends])
        heights = _bit_length(self._sorted_keys.take(adjacent, mode="clip") ^ keys)
        in_bounds = (adjacent >= 0) & (adjacent < len(self._sorted_keys))
        return heights.min(axis=(0, 2), where=in_bounds, initial=_HASH_BITS)

    def _ranges(
        self, keys: np.ndarray, heights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        width = (np.int64(1) << heights)[:, None]
        return self._places(keys & -width), self._places((keys & -width) + width)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        """Find insertion points by binary search, one tree at a time for CPU cache locality."""
        return np.searchsorted(self._sorted_keys, keys.T.copy()).T

    def _query_keys(self, queries: np.ndarray) -> np.ndarray:
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        return self._keys(np.column_stack([scaled, np.zeros(len(queries))]))

    def _keys(self, points: np.ndarray) -> np.ndarray:
        points = points.astype(np.float32)
        keys = np.empty((len(self._planes), len(points)), np.int64)
        for tree, planes in enumerate(self._planes):
            keys[tree] = ((points @ planes > 0) @ _BIT_VALUES).astype(
                np.int64
            ) | tree << _HASH_BITS
        return keys.T


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    def is_finite(component):
        return F.abs(component.cast("double")) < float("inf")

    return (
        df.select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
        )
        .filter(F.col("id").isNotNull())
        .filter(
            F.forall("vector", is_finite)
            & F.exists("vector", lambda component: component != 0)
        )
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def _to_sorted_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("id")
    components = table["vector"].combine_chunks().flatten().to_numpy()
    return table["id"].to_numpy(), components.astype(np.float64).reshape(
        table.num_rows, -1
    )


def _bit_length(differences: np.ndarray) -> np.ndarray:
    """Return the highest set bit's position. Keys from different trees differ above the hash bits."""
    return np.frexp(differences.astype(np.float64))[1].astype(np.int64)
