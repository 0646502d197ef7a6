"""Tiled pairwise comparison within hash buckets, avoiding pair enumeration and task skew."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.operators.lookups import lookup_join
from tallymart.sources.scratch import materialize

TILE_COLUMNS = ("left_part", "right_part")


def split_into_tiles(
    members: DataFrame, bucket_keys: Sequence[str], part_load: int
) -> DataFrame:
    """Hash-partition each bucket into parts of about ``part_load`` and pair the parts into tiles.

    ``members`` should be materialized and have the ``bucket_keys`` columns, an ``id``, a positive
    ``load`` and a ``clique``. Members with the same non-null clique need not be compared. The
    parts of a bucket's largest clique are never paired with each other, so the cost of a large
    near-duplicate cluster is proportional to its size times the number of other bucket members.

    The result has one row per member and tile, with ``TILE_COLUMNS``, ``is_left`` and
    ``is_right``. Every pair that needs comparing occurs in exactly one tile of the bucket. A
    part that is paired with itself is on both sides.
    """
    with_layout = lookup_join(
        members,
        materialize(_plan_bucket_layouts(members, bucket_keys, part_load)),
        bucket_keys,
        "inner",
    )
    in_largest_clique = F.coalesce(F.col("clique") == F.col("crowd"), F.lit(False))
    remainder_parts = F.col("loose_parts")
    clique_parts = F.col("crowd_parts")
    id_hash = F.xxhash64("id")
    own_part = F.when(
        in_largest_clique, remainder_parts + F.pmod(id_hash, clique_parts)
    ).otherwise(F.pmod(id_hash, remainder_parts))
    first = F.when(~in_largest_clique & (F.col("loose_members") == 1), 1).otherwise(0)
    last = remainder_parts + F.when(in_largest_clique, 0).otherwise(clique_parts) - 1
    paired = with_layout.select(
        *members.columns,
        own_part.alias("own"),
        F.explode(F.sequence(first, last)).alias("other"),
    )
    return paired.select(
        *members.columns,
        F.least("own", "other").alias("left_part"),
        F.greatest("own", "other").alias("right_part"),
        (F.col("own") <= F.col("other")).alias("is_left"),
        (F.col("own") >= F.col("other")).alias("is_right"),
    )


def _plan_bucket_layouts(
    members: DataFrame, bucket_keys: Sequence[str], part_load: int
) -> DataFrame:
    """Return the largest clique and the part counts of each bucket that has pairs to compare."""
    cliques = members.groupBy(*bucket_keys, "clique").agg(
        F.sum("load").alias("load"), F.count("*").alias("members")
    )
    largest = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("load", "members", "clique"))
    )
    largest_clique_load = F.coalesce(largest["load"], F.lit(0))
    largest_clique_size = F.coalesce(largest["members"], F.lit(0))
    layouts = cliques.groupBy(*bucket_keys).agg(
        largest["clique"].alias("crowd"),
        F.ceil(largest_clique_load / part_load).alias("crowd_parts"),
        F.ceil((F.sum("load") - largest_clique_load) / part_load).alias("loose_parts"),
        (F.sum("members") - largest_clique_size).alias("loose_members"),
    )
    return layouts.where(
        F.col("loose_members") > F.when(F.col("crowd").isNull(), 1).otherwise(0)
    )


def find_spanning_forest(
    node_count: int,
    left_nodes: Iterable[int],
    find_neighbours: Callable[[int, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Find a spanning forest of a tile: fewer than ``node_count`` edges with the same connectivity.

    ``find_neighbours(node, in_other_component)`` returns the indices of the nodes adjacent to
    ``node``, among those not yet in its component. Returns the edges' source and target indices.
    """
    components = np.arange(node_count)
    edges = []
    for node in left_nodes:
        neighbours = find_neighbours(node, components != components[node])
        if len(neighbours):
            to_merge, first_idx = np.unique(components[neighbours], return_index=True)
            components[np.isin(components, to_merge)] = components[node]
            edges += [(node, neighbour) for neighbour in neighbours[first_idx].tolist()]
    sources, targets = np.array(edges, dtype=np.intp).reshape(-1, 2).T
    return sources, targets
