"""Exact co-occurrence counts of frequent item pairs, for baskets of any size.

Enumerating a basket's pairs is quadratic in its size. For small baskets the work per row is
bounded. For large ones, three optimizations limit the cost while keeping the result exact:

1. Support pruning: items below the minimum support cannot be in a frequent pair and are dropped
   first.
2. Prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006): two items that share *m* baskets
   still share one after each excludes its *m* - 1 largest. Excluded large baskets generate no
   candidate pairs; they are only used to verify candidates from other baskets, so a very large
   basket takes linear work.
3. Tiling: the rest of a large basket is split into bounded tiles, distributed across the cluster.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.operators.joins import join_on_keys
from tallymart.sizing import parallelism
from tallymart.sources.scratch import materialize, materialize_and_count

_PAIR_COLUMNS = ["item_a", "item_b"]


def find_frequent_pairs(
    df: DataFrame, min_support: int, tile_size: int = 64
) -> DataFrame:
    """Return the ``item`` pairs, lower value first, that share at least ``min_support`` baskets.

    ``df`` has the non-null columns ``basket`` and ``item``; duplicates count once. The result has
    ``item_a``, ``item_b``, ``baskets_both``, ``baskets_a``, ``baskets_b`` and ``lift``, the ratio
    of observed co-occurrence to that expected by chance. A basket with more than ``tile_size``
    rows is considered large. ``df`` is scanned twice, so it should be a materialized table.
    """
    basket_sizes, basket_count = materialize_and_count(
        df.groupBy("basket").agg(F.count("*").alias("size"))
    )
    tiles = materialize(
        _split_into_tiles(df, basket_sizes.where(F.col("size") > tile_size), tile_size)
    )
    basket_items = tiles.select(
        "basket", "size", "tile", F.explode("items").alias("item")
    )
    large_basket_items = basket_items.where(F.col("tile").isNotNull())
    frequent_items = materialize(
        _find_frequent_items(basket_items, large_basket_items, min_support)
    )

    prefix_items = join_on_keys(
        large_basket_items, frequent_items, ["item"], "inner"
    ).where(~F.array_contains("set_aside", F.col("basket")))
    pairs = _explode_pairs(tiles.where(F.col("tile").isNull()), "items", "items").union(
        _explode_large_basket_pairs(prefix_items.select("basket", "item"), tile_size)
    )
    # Spark cannot estimate the number of pairs; left joins prevent it from broadcasting them.
    candidates = (
        pairs.groupBy(*_PAIR_COLUMNS)
        .count()
        .join(frequent_items.toDF("item_a", "baskets_a", "aside_a"), "item_a", "left")
        .join(frequent_items.toDF("item_b", "baskets_b", "aside_b"), "item_b", "left")
        .withColumn("unchecked", F.array_union("aside_a", "aside_b"))
        .where(F.col("count") + F.size("unchecked") >= min_support)
    )
    lift = (
        F.col("baskets_both") / F.col("baskets_a") * basket_count / F.col("baskets_b")
    )
    return _verify_candidate_pairs(candidates, large_basket_items, min_support).select(
        *_PAIR_COLUMNS, "baskets_both", "baskets_a", "baskets_b", lift.alias("lift")
    )


def _split_into_tiles(
    df: DataFrame, basket_sizes: DataFrame, tile_size: int
) -> DataFrame:
    """Collect each basket's distinct ``items``, in numbered tiles if it is in ``basket_sizes``."""
    tile = F.pmod(F.xxhash64("item"), F.ceil(F.col("size") / tile_size)).alias("tile")
    return (
        join_on_keys(df, basket_sizes, ["basket"], "left")
        .groupBy("basket", "size", tile)
        .agg(F.collect_set("item").alias("items"))
    )


def _find_frequent_items(
    basket_items: DataFrame, large_basket_items: DataFrame, min_support: int
) -> DataFrame:
    """Return each frequent item, its support, and the large baskets excluded from its prefix."""
    frequent_items = (
        basket_items.groupBy("item").count().where(F.col("count") >= min_support)
    )
    # Duplicate rows can inflate a basket's size, so count its distinct items here.
    basket_sizes = large_basket_items.groupBy("basket").agg(
        F.count("*").alias("item_count")
    )
    largest_first = Window.partitionBy("item").orderBy(F.desc("item_count"), "basket")
    excluded_baskets = (
        join_on_keys(large_basket_items, basket_sizes, ["basket"], "inner")
        .withColumn("place", F.row_number().over(largest_first))
        .where(F.col("place") < min_support)
        .groupBy("item")
        .agg(F.collect_list("basket").alias("set_aside"))
    )
    return frequent_items.join(excluded_baskets, "item", "left").select(
        "item", "count", F.coalesce("set_aside", F.array()).alias("set_aside")
    )


def _explode_large_basket_pairs(df: DataFrame, tile_size: int) -> DataFrame:
    """Generate one row per basket and item pair, distributing tile pairs across all tasks."""
    df = materialize(df)
    tiles = _split_into_tiles(
        df, df.groupBy("basket").agg(F.count("*").alias("size")), tile_size
    )
    tile_ids = F.sequence(F.lit(0), F.ceil(F.col("size") / tile_size) - 1)
    num_partitions = parallelism(df.sparkSession)
    tile_pairs = (
        tiles.repartition(num_partitions, "tile", "basket")
        .withColumn("other_tile", F.explode(tile_ids))
        .repartition(num_partitions, "basket", "other_tile")
        .join(
            tiles.select("basket", "tile", "items").toDF(
                "basket", "other_tile", "other_items"
            ),
            ["basket", "other_tile"],
        )
    )
    return _explode_pairs(tile_pairs, "items", "other_items")


def _explode_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Explode two array columns into all pairs where ``item_a < item_b``."""
    return (
        df.select(right_col, F.explode(left_col).alias("item_a"))
        .select("item_a", F.explode(right_col).alias("item_b"))
        .where(F.col("item_a") < F.col("item_b"))
    )


def _verify_candidate_pairs(
    candidates: DataFrame, large_basket_items: DataFrame, min_support: int
) -> DataFrame:
    """Add co-occurrences from unchecked baskets and keep the pairs that meet ``min_support``."""
    pair_baskets = candidates.select(
        *_PAIR_COLUMNS,
        "baskets_a",
        "baskets_b",
        "count",
        F.explode_outer("unchecked").alias("basket"),
    )
    for item_col in _PAIR_COLUMNS:
        membership = large_basket_items.select(
            "basket",
            F.col("item").alias(item_col),
            F.lit(True).alias(f"has_{item_col}"),
        )
        pair_baskets = pair_baskets.join(
            membership, ["basket", item_col], "left"
        ).where(F.col(f"has_{item_col}") | (F.col("count") >= min_support))
    pair_support = F.col("count") + F.count_if(
        F.col("has_item_a") & F.col("has_item_b")
    )
    return (
        pair_baskets.groupBy(*_PAIR_COLUMNS, "baskets_a", "baskets_b", "count")
        .agg(pair_support.alias("baskets_both"))
        .where(F.col("baskets_both") >= min_support)
    )
