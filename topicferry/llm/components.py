"""Distributed connected components for graphs of any size and topology."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicferry.llm.tasks import rechunk_arrays, ship_package
from topicferry.operators.lookup import lookup_join
from topicferry.paths import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots have no row.

    ``edges`` has two long columns. In each iteration, tasks merge bounded chunks of edges into star
    graphs, then path compression points each node at its grandparent. Both steps preserve the
    components and shorten paths, until every component is a single star. Edges are partitioned by
    their larger endpoint and parents are looked up with a salted join, so the many edges to the
    root of a huge component never end up in one task. Each iteration is checkpointed to the shared
    directory.
    """
    ship_package(edges.sparkSession)
    src_col, dst_col = edges.columns
    edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    while True:
        partitioned = edges.repartition("node").sortWithinPartitions("node")
        stars = checkpointed(
            partitioned.mapInArrow(_merge_into_stars, "node long, root long")
        )
        if _has_converged(stars):
            return stars.distinct()
        edges = _compress_paths(stars)


def _compress_paths(stars: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's smallest parent, if it has one."""
    parents = stars.groupBy("node").agg(F.min("root")).toDF("root", "parent")
    joined = lookup_join(stars, parents, ["root"], "left", spread_by="node")
    return joined.select("node", F.coalesce("parent", "root").alias("root"))


def _has_converged(stars: DataFrame) -> bool:
    """Check that every node has exactly one root, treating each root as assigned to itself."""
    assignments = stars.union(stars.select("root", "root"))
    conflict_flags = assignments.groupBy("node").agg(
        (F.min("root") < F.max("root")).alias("disputed")
    )
    return conflict_flags.filter("disputed").count() == 0


def _merge_into_stars(
    batches: Iterator[pa.RecordBatch], portion: int = 2**19
) -> Iterator[pa.RecordBatch]:
    arrays = (
        np.column_stack([batch[0].to_numpy(), batch[1].to_numpy()]) for batch in batches
    )
    last_edge = np.empty(0, np.int64)
    for edges in rechunk_arrays(arrays, portion):
        # Overlap chunks by one edge; otherwise two edges of the same node might never be merged.
        nodes, endpoint_indices = np.unique(
            np.append(last_edge, edges), return_inverse=True
        )
        last_edge = edges[-1]
        roots = nodes[
            _find_component_roots(len(nodes), endpoint_indices.reshape(-1, 2))
        ]
        yield pa.record_batch(
            [nodes[nodes != roots], roots[nodes != roots]], ["node", "root"]
        )


def _find_component_roots(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    parent = np.arange(num_nodes)
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
    return parent
