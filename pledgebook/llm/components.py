"""Connected components of a graph of any size, by randomised contraction."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from pledgebook.llm.arrays import mix64
from pledgebook.llm.cluster import ship_package, store

EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` in the edge list (`one`, `other`) to the `root` of its component.

    Edges are partitioned evenly, regardless of node degree. Nodes are ranked randomly, and each
    is mapped to the lowest-ranked node it is connected to within any partition. This shrinks the
    graph by a constant fraction, and the process repeats on the contracted graph. Every iteration
    is materialized to keep the lineage short.
    """
    ship_package(edges_df.sparkSession)
    mappings = []
    while n_edges := (edges_df := store(edges_df, "links")).count():
        partitioned_df = edges_df.repartition(-(-n_edges // edges_per_task))
        local_roots_df = partitioned_df.mapInArrow(
            partial(_find_local_roots, len(mappings)), "node long, root long, rank long"
        )
        mapping_df = store(
            local_roots_df.groupBy("node").agg(min_by("root", "rank").alias("root")),
            "moves",
        )
        mappings.append(mapping_df)
        relabelled_df = _relabel_nodes(
            _relabel_nodes(edges_df, "one", mapping_df), "other", mapping_df
        )
        endpoints = least("one", "other").alias("one"), greatest("one", "other").alias(
            "other"
        )
        edges_df = (
            relabelled_df.filter(col("one") != col("other"))
            .select(*endpoints)
            .distinct()
        )
    roots_df = mappings.pop() if mappings else edges_df.toDF("node", "root")
    for mapping_df in reversed(mappings):
        roots_df = store(_relabel_nodes(mapping_df, "root", roots_df), "roots")
    return roots_df


def _relabel_nodes(df: DataFrame, node_col: str, mapping_df: DataFrame) -> DataFrame:
    targets_df = mapping_df.select(
        col("node").alias(node_col), col("root").alias("target")
    )
    joined_df = df.join(targets_df, node_col, "left")
    return joined_df.withColumn(node_col, coalesce("target", node_col)).select(
        df.columns
    )


def _find_local_roots(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.stack([batch["one"], batch["other"]]) for batch in batches]
    if not edge_arrays:
        return
    endpoints = np.concatenate(edge_arrays, axis=1).ravel()
    hashes = mix64(mix64(endpoints.view(np.uint64)) + seed).view(np.int64)
    ranks, first_indices, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = np.arange(len(ranks))
    edges = node_indices.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    yield pa.record_batch({"node": nodes, "root": nodes[roots], "rank": ranks[roots]})
