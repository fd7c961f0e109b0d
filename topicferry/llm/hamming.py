"""Find all pairs of 64-bit fingerprints within a Hamming distance using vantage-point trees.

Each tree node partitions fingerprints by their distance from a vantage point. By the triangle
inequality, two fingerprints within distance r have vantage distances within r, so a query searches
both branches only near the boundary. A routing tree, built from a sample, assigns each fingerprint
to one primary shard and replicates it to shards whose boundary is within the search radius.
Within a shard, a second tree answers the queries. The sample affects load balance, not the result.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicferry.llm.tasks import rechunk_arrays, ship_package

_LEAF_SIZE = 128
_VANTAGE_TRIALS = 6
_SAMPLE_PER_SHARD = 32
_MAX_SAMPLE = 2**20
_ROWS_PER_BATCH = 2**17
_COMPARISONS_PER_BATCH = 2**20


class _Node(NamedTuple):
    vantage: np.uint64
    radius: int
    inner: int
    outer: int


class VantageTree:
    """Vantage-point tree of distinct fingerprints. ``nodes`` holds internal nodes and leaf arrays."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        rng = np.random.default_rng(0)
        self.nodes: list[_Node | np.ndarray] = [np.unique(points)]
        for node_id, members in enumerate(self.nodes):
            if len(members) > leaf_size:
                candidates = members[rng.integers(len(members), size=_VANTAGE_TRIALS)]
                distances = np.bitwise_count(candidates[:, None] ^ members)
                # Higher distance variance leaves fewer fingerprints near the boundary.
                best = distances.var(axis=1).argmax()
                cumulative_counts = np.bincount(distances[best]).cumsum()
                radius = int(np.abs(cumulative_counts - len(members) / 2).argmin())
                inner_id = len(self.nodes)
                self.nodes[node_id] = _Node(
                    candidates[best], radius, inner_id, inner_id + 1
                )
                self.nodes += (
                    members[distances[best] <= radius],
                    members[distances[best] > radius],
                )

    def visits(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield leaf ids with the indexes of queries that may match there within ``max_distance``.

        When ``max_distance`` is 0, every query visits exactly one leaf.
        """
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node_id, query_indexes = stack.pop()
            node = self.nodes[node_id]
            if not len(query_indexes):
                continue
            if isinstance(node, _Node):
                distance = np.bitwise_count(queries[query_indexes] ^ node.vantage)
                stack.append(
                    (node.inner, query_indexes[distance <= node.radius + max_distance])
                )
                stack.append(
                    (node.outer, query_indexes[distance > node.radius - max_distance])
                )
            else:
                yield node_id, query_indexes

    def matches(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield aligned arrays of queries and points within ``max_distance``, in bounded batches."""
        for leaf_id, query_indexes in self.visits(queries, max_distance):
            points = self.nodes[leaf_id]
            batch_size = _COMPARISONS_PER_BATCH // max(len(points), 1) + 1
            for start in range(0, len(query_indexes), batch_size):
                batch = queries[query_indexes[start : start + batch_size]]
                hits = np.flatnonzero(
                    np.bitwise_count(batch[:, None] ^ points) <= max_distance
                )
                if len(hits):
                    yield batch[hits // len(points)], points[hits % len(points)]


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, shard_size: int = 32_768
) -> DataFrame:
    """Return each pair ``low`` < ``high`` differing in at most ``max_distance`` bits, exactly once.

    ``fingerprints`` must have one column of distinct longs and is evaluated three times. Shards
    hold up to about ``shard_size`` fingerprints, until the sample reaches its cap of a million.
    """
    spark = fingerprints.sparkSession
    ship_package(spark)
    points = fingerprints.toDF("point")
    fraction = min(_SAMPLE_PER_SHARD / shard_size, _MAX_SAMPLE / max(points.count(), 1))
    sample = points.filter(
        F.pmod(F.xxhash64("point"), F.lit(2**32)) < fraction * 2**32
    ).toArrow()
    router = spark.sparkContext.broadcast(
        VantageTree(_to_uint64(sample[0]), _SAMPLE_PER_SHARD)
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_arrays(
            (_to_uint64(batch[0]) for batch in batches), _ROWS_PER_BATCH
        ):
            yield _route_to_shards(router.value, chunk, max_distance)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (shard.as_py(), is_replica.as_py(), _to_uint64(shard_points.values))
            for batch in batches
            for shard, is_replica, shard_points in zip(*batch.columns)
        )
        for _, shard_rows in groupby(rows, itemgetter(0)):
            for pairs in rechunk_arrays(
                _find_pairs_in_shard(shard_rows, max_distance), _ROWS_PER_BATCH
            ):
                signed = pairs.view(np.int64)
                yield pa.record_batch(
                    [signed.min(axis=1), signed.max(axis=1)], ["low", "high"]
                )

    return (
        points.mapInArrow(
            assign_shards, "shard long, guest boolean, points array<long>"
        )
        .repartition("shard")
        .sortWithinPartitions("shard", "guest")
        .mapInArrow(search_shards, "low long, high long")
    )


def _route_to_shards(
    router: VantageTree, points: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Group points by shard, replicating only to lower shard ids so each pair is found once."""
    primary_shards = np.empty(len(points), np.int64)
    rows = []
    for shard, primary_indexes in router.visits(points, 0):
        primary_shards[primary_indexes] = shard
        rows.append((shard, False, points[primary_indexes].view(np.int64)))
    for shard, indexes in router.visits(points, max_distance):
        if len(replica_indexes := indexes[primary_shards[indexes] > shard]):
            rows.append((shard, True, points[replica_indexes].view(np.int64)))
    return pa.record_batch([*map(pa.array, zip(*rows))], ["shard", "guest", "points"])


def _find_pairs_in_shard(
    rows: Iterable[tuple], max_distance: int
) -> Iterator[np.ndarray]:
    """Yield a shard's pairs. Primary points come first and stay in memory; replicas are streamed."""
    tree = VantageTree(np.empty(0, np.uint64), _LEAF_SIZE)
    for is_replica, group in groupby(rows, itemgetter(1)):
        chunks = rechunk_arrays(map(itemgetter(2), group), _ROWS_PER_BATCH)
        if not is_replica:
            chunks = list(chunks)
            tree = VantageTree(np.concatenate(chunks), _LEAF_SIZE)
        for queries, neighbors in chain.from_iterable(
            tree.matches(chunk, max_distance) for chunk in chunks
        ):
            pairs = np.column_stack([queries, neighbors])
            yield pairs if is_replica else pairs[queries < neighbors]


def _to_uint64(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy().view(np.uint64)
