"""Connected components and PageRank over edge lists with the columns ``src`` and ``dst``."""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.numeric import hash_bucket
from chartloom.operators.combine import with_group_aggregates
from chartloom.runtime import (
    delete_materialized,
    materialize,
    materialize_as_table,
    register_module_by_value,
)

register_module_by_value(__name__)

EDGES_PER_CHUNK = 500_000
EDGES_PER_SHARD = 100_000
ITERATIONS_PER_CHECKPOINT = 5


def label_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each zero-indexed node with the lowest node index in its connected component."""
    root = np.arange(n_nodes)
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    return root


def _find_chunk_representatives(edges: pd.DataFrame) -> pd.DataFrame:
    endpoints = pd.concat([edges["src"], edges["dst"]], ignore_index=True)
    priorities = np.concatenate([edges["src_priority"], edges["dst_priority"]])
    nodes = pd.DataFrame({"priority": priorities, "node": endpoints}).drop_duplicates(
        "node"
    )
    nodes = nodes.sort_values(["priority", "node"])
    src, dst = np.split(pd.Index(nodes["node"]).get_indexer(endpoints), 2)
    representatives = nodes.iloc[label_components(src, dst, len(nodes))]
    return representatives.rename(columns={"node": "leader"}).assign(
        node=nodes["node"].to_numpy()
    )


def _find_candidate_representatives(
    chunk_edges: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Map each node to its lowest-priority connected node within each bounded chunk of edges."""
    chunk: list[pd.DataFrame] = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= chunk_edges:
            yield _find_chunk_representatives(pd.concat(chunk))
            chunk = []
    if chunk:
        yield _find_chunk_representatives(pd.concat(chunk))


def _select_representatives(edges: DataFrame, seed: int, chunk_edges: int) -> DataFrame:
    edges_with_priority = edges.withColumns(
        {
            f"{endpoint}_priority": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in ("src", "dst")
        }
    )
    node_type = edges.schema["src"].dataType.simpleString()
    candidates = edges_with_priority.mapInPandas(
        partial(_find_candidate_representatives, chunk_edges),
        f"node {node_type}, leader {node_type}, priority bigint",
    )
    representative = F.min(F.struct("priority", "leader"))["leader"]
    return candidates.groupBy("node").agg(representative.alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        joined = edges.join(
            representatives.withColumnRenamed("node", endpoint), endpoint
        )
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return _normalize_edges(edges)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = (
        F.least("src", "dst").alias("src"),
        F.greatest("src", "dst").alias("dst"),
    )
    return edges.where(F.col("src") != F.col("dst")).select(*endpoints).distinct()


def _propagate_representatives(
    nodes: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Replace each node's ``leader`` with its next-level representative, if there is one."""
    next_level = representatives.toDF("leader", "higher")
    return nodes.join(next_level, "leader", "left").select(
        "node", F.coalesce("higher", "leader").alias("leader")
    )


def connected_components(
    nodes: DataFrame, edges: DataFrame, chunk_edges: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each distinct ``node`` with its component's minimum node (``component``) and ``size``.

    The graph is contracted until no edges remain. In each iteration, every node merges into the
    connected node with the lowest random priority found by any task. The graph shrinks by a
    constant factor on average regardless of topology, so even a long path takes few iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    levels = []
    edges = materialize_as_table(_normalize_edges(edges))
    for seed in count():
        if edges.isEmpty():
            break
        levels.append(
            materialize_as_table(_select_representatives(edges, seed, chunk_edges))
        )
        prev_edges = edges
        edges = materialize_as_table(_contract_edges(edges, levels[-1]))
        delete_materialized(prev_edges)

    # Resolve the most contracted level first, so each join is bounded by the size of its level.
    resolved = None
    for level in reversed(
        [nodes.select("node", F.col("node").alias("leader")), *levels]
    ):
        resolved = (
            level if resolved is None else _propagate_representatives(level, resolved)
        )
    resolved = materialize(resolved)
    delete_materialized(edges, *levels)
    aggregates = (F.min("node").alias("component"), F.count("*").alias("size"))
    return with_group_aggregates(resolved, ["leader"], *aggregates).drop("leader")


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    shard_edges: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute ``degree`` and ``rank`` per ``node``. Edges must be listed in both directions.

    To avoid join skew, the edges of a high-degree node are split into shards and the node's rank
    is replicated to each shard.
    """
    degrees = edges.groupBy(F.col("src").alias("node")).agg(
        F.count("*").alias("degree")
    )
    degrees = materialize(degrees)
    n_nodes = max(degrees.count(), 1)
    n_shards = F.ceil(F.col("degree") / shard_edges).cast("int")
    links = materialize(
        edges.withColumnRenamed("src", "node")
        .join(degrees, "node")
        .select("node", hash_bucket(n_shards, "dst").alias("shard"), "dst")
    )
    shard_ids = F.explode(F.sequence(F.lit(0), n_shards - 1)).alias("shard")
    contribution = (F.col("rank") / F.col("degree")).alias("share")
    new_rank = (F.sum("share") * damping + (1 - damping) / n_nodes).alias("rank")
    # Edges are symmetric, so the number of contributions a node receives equals its degree.
    dst_node = F.col("dst").alias("node")
    degree = F.count("*").alias("degree")

    ranks = degrees.withColumn("rank", F.lit(1 / n_nodes))
    for iteration in range(1, iterations + 1):
        contributions = ranks.select("node", shard_ids, contribution)
        ranks = (
            links.join(contributions, ["node", "shard"])
            .groupBy(dst_node)
            .agg(degree, new_rank)
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            ranks = materialize(ranks)
    return ranks
