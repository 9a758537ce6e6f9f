"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration maps every node to a leader, the locally connected node with the lowest random
priority, and contracts the graph to those leaders. A constant fraction of the nodes is removed
per iteration, so long chains take a logarithmic number of iterations. "Locally connected" means
connected within one partition's edges, so a graph that fits in one partition finishes at once.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.execution import Stored, rows_per_task, register_pickle_by_value, store
from shoplens.operators.combining import lookup

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``leader``, given bigint ``src``, ``dst`` edges."""
    leader_mappings: list[Stored] = []
    while True:
        distinct_edges = store(
            edges.filter("src != dst")
            .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
            .distinct()
        )
        n_partitions = max(
            1, math.ceil(distinct_edges.rows / rows_per_task(edges.sparkSession))
        )
        leaders = store(
            _choose_leaders(distinct_edges.df, n_partitions, seed=len(leader_mappings))
        )
        leader_mappings.append(leaders)
        if n_partitions == 1:
            break
        edges = _replace_with_leaders(
            _replace_with_leaders(distinct_edges.df, "src", leaders), "dst", leaders
        )

    components = leader_mappings.pop()
    while leader_mappings:
        components = store(
            _replace_with_leaders(leader_mappings.pop().df, "leader", components)
        )
    return components.df


def _replace_with_leaders(df: DataFrame, name: str, leaders: Stored) -> DataFrame:
    """Replace each node in column ``name`` with its leader, if it has one."""
    joined = lookup(df, leaders.select(f"node AS {name}", "leader AS _next"), [name])
    return joined.withColumn(name, F.coalesce("_next", name)).drop("_next")


def _find_partition_leaders(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition's edges to the connected node with the lowest priority."""
    batches = list(batches)
    if not batches:
        return
    src, dst, *priorities = (
        array.to_numpy() for array in pa.Table.from_batches(batches)
    )
    # The bigint hash is one-to-one, so indexing the unique priorities also indexes the nodes.
    _, first_indices, endpoints = np.unique(
        np.concatenate(priorities), return_index=True, return_inverse=True
    )
    nodes = np.concatenate([src, dst])[first_indices]
    leaders = min_reachable_nodes(len(nodes), endpoints.reshape(2, -1))
    yield pa.record_batch({"node": nodes, "leader": nodes[leaders]})


def min_reachable_nodes(n_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node. ``endpoints`` has shape (2, n_edges)."""
    leaders = np.arange(n_nodes)
    while (leaders[endpoints[0]] != leaders[endpoints[1]]).any():
        np.minimum.at(
            leaders, leaders[endpoints].max(axis=0), leaders[endpoints].min(axis=0)
        )
        while (leaders != leaders[leaders]).any():
            leaders = leaders[leaders]
    return leaders


def _choose_leaders(edges: DataFrame, n_partitions: int, seed: int) -> DataFrame:
    def priority(node: str) -> Column:
        return F.xxhash64(F.lit(seed), node)

    partitioned = (
        edges.coalesce(1)
        if n_partitions == 1
        else edges.repartition(n_partitions, "src", "dst")
    )
    return (
        partitioned.withColumns(
            {"src_priority": priority("src"), "dst_priority": priority("dst")}
        )
        .mapInArrow(_find_partition_leaders, "node bigint, leader bigint")
        .groupBy("node")
        .agg(F.min_by("leader", priority("leader")).alias("leader"))
    )


def group_by_shared_keys(memberships: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group the values of ``node`` that share ``keys``, directly or transitively.

    Returns ``node``, ``group_id`` (the smallest node) and ``group_size`` for nodes that share a
    key. Each node is linked only to the smallest node with the same key, so the number of edges
    per key is linear rather than quadratic.
    """
    memberships = store(memberships.select("node", *keys).distinct()).df
    shared_keys = (
        memberships.groupBy(*keys)
        .agg(F.min("node").alias("dst"), F.count("*").alias("holders"))
        .filter("holders > 1")
        .drop("holders")
    )
    edges = lookup(memberships, shared_keys, keys, "inner").selectExpr(
        "node AS src", "dst"
    )
    components = connected_components(edges)
    groups = components.groupBy("leader").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup(components, groups, ["leader"]).drop("leader")
