"""Distributed connected components, computed without collecting the graph to the driver."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.operators.hot_groups import HotGroups
from tallymart.operators.lookups import lookup_join
from tallymart.sources.scratch import materialize, materialize_and_count, release


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``id`` in a two-column edge list with its smallest reachable id, ``component``.

    Every node takes its smallest neighbour as parent. Each iteration then reattaches it to its
    grandparent and moves its other edges to the parents of their endpoints, until only star graphs
    remain. Path lengths halve in each iteration. High-degree nodes are only aggregated or salted,
    and every iteration is materialized to shared storage. Self-loops and edges with a null
    endpoint are ignored.
    """
    edges = _canonicalise_edges(
        edge_list, *(edge_list[name] for name in edge_list.columns)
    )
    while True:
        nodes, unconverged_count = materialize_and_count(
            _assign_parents(edges), F.col("is_unsettled")
        )
        if not unconverged_count:
            return nodes.select("id", F.col("parent").alias("component"))
        edges_with_parents = edges
        hot_groups = HotGroups(edges, ["high"], ["low"])
        for endpoint in ("high", "low"):
            parents = nodes.select(
                F.col("id").alias(endpoint), F.col("parent").alias(f"{endpoint}_parent")
            )
            edges_with_parents = lookup_join(
                edges_with_parents, parents, endpoint, "inner", hot_groups
            )
        is_parent_edge = F.col("low") == F.col("high_parent")
        new_src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("high_parent"))
        edges = _canonicalise_edges(edges_with_parents, new_src, F.col("low_parent"))
        release(hot_groups.rows)
        release(nodes)


def merge_within_batches(edges: DataFrame) -> DataFrame:
    """Collapse each batch's components into star graphs. Ids must be non-null 64-bit integers.

    This preserves the components and saves many iterations when neighbours share a batch.
    """

    def merge_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, endpoints = np.unique(
                np.concatenate(batch.columns), return_inverse=True
            )
            endpoints = endpoints.reshape(2, -1)
            roots = np.arange(len(ids))
            while (endpoints[0] != endpoints[1]).any():
                np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
                while (roots != roots[roots]).any():
                    roots = roots[roots]
                endpoints = roots[endpoints]
            yield pa.record_batch([ids, ids[roots]], names=["one", "other"])

    return edges.mapInArrow(merge_components, "one long, other long")


def _canonicalise_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return materialize(df.where(src != dst).select(*endpoints).distinct())


def _assign_parents(edges: DataFrame) -> DataFrame:
    """Assign parents. A node has converged if it is its neighbourhood's minimum or has degree 1."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("id"), "low")
    is_unconverged = (F.min("low") < F.col("id")) & (F.count("*") > 1)
    return endpoints.groupBy("id").agg(
        F.min("low").alias("parent"), is_unconverged.alias("is_unsettled")
    )
