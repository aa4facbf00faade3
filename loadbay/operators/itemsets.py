"""Exact frequent itemset mining for baskets of any size.

The input ``basket_items`` must be unique on (``basket``, ``item``). Infrequent items should be pruned
before generating pairs. Pruning is lossless: an itemset's support never exceeds that of its rarest item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_size,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from loadbay.operators.joins import join_lookup
from loadbay.operators.ordering import top_n_per_group
from loadbay.operators.snapshots import Snapshot, materialize, create_snapshot
from loadbay.runtime import get_shuffle_partitions

# Baskets with more items than this are never collected into a single row.
BLOCK_ITEMS = 500

_MAX_DEFERRED_PER_ITEM = 16


def frequent_pairs(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Return ``item_a`` < ``item_b`` and ``n_baskets`` for pairs in at least ``min_count`` baskets.

    A very large basket generates a quadratic number of pairs, nearly all infrequent. The largest
    baskets are therefore deferred, provided no item appears in ``min_count`` of them. Every frequent
    pair then also occurs in a non-deferred basket, and the deferred baskets only add to its count.
    Other large baskets are split into blocks that are paired in separate tasks. Counts are
    partially aggregated before the shuffle.
    """
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = create_snapshot(basket_sizes.where(col("size") > BLOCK_ITEMS))
    if not large_baskets.n_rows:
        return _count_pairs(basket_items.withColumn("size", lit(1))).where(
            col("n_baskets") >= min_count
        )

    max_deferred = min(min_count - 1, _MAX_DEFERRED_PER_ITEM)
    items_with_size = join_lookup(basket_items, large_baskets, ["basket"], "left")
    size_order = [col("size").desc(), "basket"]
    largest = top_n_per_group(
        items_with_size.where("size IS NOT NULL"),
        ["item"],
        size_order,
        max_deferred,
        "place",
    )
    deferred_baskets = create_snapshot(
        largest.groupBy("basket", "size").count().where("count = size")
    )
    deferred_by_item = create_snapshot(
        join_lookup(basket_items, deferred_baskets, ["basket"], "semi")
        .groupBy("item")
        .agg(collect_list("basket").alias("aside"))
    )

    pairs = _count_pairs(
        join_lookup(items_with_size, deferred_baskets, ["basket"], "anti").fillna(
            {"size": 1}
        )
    )
    pairs = pairs.where(col("n_baskets") >= min_count - max_deferred)
    pairs = _join_on_both_items(pairs, deferred_by_item, "left")
    deferred_count = coalesce(array_size(array_intersect("aside_a", "aside_b")), lit(0))
    return pairs.select(
        "item_a", "item_b", (col("n_baskets") + deferred_count).alias("n_baskets")
    ).where(col("n_baskets") >= min_count)


def frequent_items(basket_items: DataFrame, min_count: int) -> Snapshot:
    """Return each ``item`` that appears in at least ``min_count`` baskets, with its support count ``n``."""
    item_counts = basket_items.groupBy("item").agg(count("*").alias("n"))
    return create_snapshot(item_counts.where(col("n") >= min_count))


def pairs_with_supports(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Prune infrequent items and return ``frequent_pairs`` with the item support counts ``n_a`` and ``n_b``."""
    items = frequent_items(basket_items, min_count)
    return _join_on_both_items(
        frequent_pairs(join_lookup(basket_items, items, ["item"], "semi"), min_count),
        items,
    )


def frequent_itemsets(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Return the sorted ``items`` and ``n_baskets`` of every frequent itemset with two or more items.

    Itemsets grow by one item per iteration. Each basket is projected into a ``prefix`` it contains and
    a ``tail`` of later items that are frequent extensions of that prefix, so only itemsets with frequent
    subsets are counted. Each iteration merges duplicate projections into one weighted row.
    """
    pairs = frequent_pairs(basket_items, min_count)
    level = _build_prefix_lookup(
        pairs.select(
            array("item_a").alias("prefix"), col("item_b").alias("item"), "n_baskets"
        )
    )
    levels = [level]
    projections = None
    while level.figures["can_grow"]:
        pruned = (
            _build_initial_projections(basket_items, level)
            if projections is None
            else _extend_projections(projections, level)
        )
        projections = materialize(
            pruned.groupBy("prefix", "tail")
            .agg(F.sum("weight").alias("weight"))
            .where(size("tail") > 1)
        )
        level = _build_prefix_lookup(
            _advance(projections)
            .select("prefix", explode("tail").alias("item"), "weight")
            .groupBy("prefix", "item")
            .agg(F.sum("weight").alias("n_baskets"))
            .where(col("n_baskets") >= min_count)
        )
        levels.append(level)

    itemsets = levels[0].rows
    for level in levels[1:]:
        itemsets = itemsets.union(level.rows)
    return itemsets.select("prefix", inline("extensions")).select(
        array_append("prefix", col("item")).alias("items"), "n_baskets"
    )


def _join_on_both_items(
    pairs: DataFrame, lookup: Snapshot, how: str = "inner"
) -> DataFrame:
    """Join a lookup keyed by ``item`` to both items of each pair, suffixing its columns with ``_a`` and ``_b``."""
    for suffix in ("a", "b"):
        suffixed_lookup = lookup.renamed(
            **{name: f"{name}_{suffix}" for name in lookup.rows.columns}
        )
        pairs = join_lookup(
            pairs, suffixed_lookup, [f"item_{suffix}"], how, costly_rows=True
        )
    return pairs


def _count_pairs(items_with_size: DataFrame) -> DataFrame:
    """Count item pairs in tiles. A tile pairs one block of a basket with itself or with another of its blocks."""
    n_blocks = ceil(col("size") / BLOCK_ITEMS)
    tile_items = items_with_size.select(
        "basket",
        "item",
        pmod(xxhash64("item"), n_blocks).alias("block"),
        explode(sequence(lit(0), n_blocks - 1)).alias("other"),
    ).withColumns({"low": least("block", "other"), "high": greatest("block", "other")})
    in_low_block = col("block") == col("low")
    # Tiles are small in bytes but expensive to process, so their partitions must not be coalesced.
    tiles = (
        tile_items.repartition(
            get_shuffle_partitions(items_with_size.sparkSession),
            "basket",
            "low",
            "high",
        )
        .groupBy("basket", "low", "high")
        .agg(
            collect_list(when(in_low_block, col("item"))).alias("lows"),
            collect_list(when(~in_low_block, col("item"))).alias("highs"),
        )
    )
    remaining_low_items = F.slice("lows", col("position") + 2, size("lows"))
    paired_items = when(col("low") == col("high"), remaining_low_items).otherwise(
        col("highs")
    )
    return (
        tiles.select("*", posexplode("lows").alias("position", "item"))
        .select("item", explode(paired_items).alias("partner"))
        .groupBy(
            least("item", "partner").alias("item_a"),
            greatest("item", "partner").alias("item_b"),
        )
        .agg(count("*").alias("n_baskets"))
    )


def _build_initial_projections(basket_items: DataFrame, pairs: Snapshot) -> DataFrame:
    """Project each basket into single-item prefixes and the later items that form frequent pairs with them.

    Large baskets stay as one row per item. Each row looks up its item's frequent extensions and keeps those in
    the same basket, so work is distributed by item and no single task enumerates the basket's suffixes.
    """
    paired_items = pairs.rows.select(
        explode(concat("prefix", "extensions.item")).alias("item")
    )
    basket_items = materialize(
        join_lookup(basket_items, paired_items.distinct(), ["item"], "semi")
    )
    large_baskets = create_snapshot(
        basket_items.groupBy("basket").count().where(col("count") > BLOCK_ITEMS)
    )
    tail = sort_array(collect_list("item")).alias("tail")
    weight = lit(1).alias("weight")
    small_baskets = (
        join_lookup(basket_items, large_baskets, ["basket"], "anti")
        .groupBy("basket")
        .agg(tail)
        .where(size("tail") > 2)
    )
    small_projections = _extend_projections(
        small_baskets.select(F.slice("tail", 1, 0).alias("prefix"), "tail", weight),
        pairs,
    )
    if not large_baskets.n_rows:
        return small_projections

    large_basket_items = join_lookup(basket_items, large_baskets, ["basket"], "semi")
    prefix_items = large_basket_items.repartition(
        get_shuffle_partitions(basket_items.sparkSession), "basket", "item"
    )
    candidates = join_lookup(
        prefix_items.select("basket", array("item").alias("prefix")), pairs, ["prefix"]
    )
    matched = candidates.select(
        "basket", "prefix", explode("extensions.item").alias("item")
    ).join(large_basket_items, ["basket", "item"], "semi")
    return small_projections.union(
        matched.groupBy("basket", "prefix").agg(tail).select("prefix", "tail", weight)
    )


def _extend_projections(projections: DataFrame, level: Snapshot) -> DataFrame:
    """Extend each prefix by one item and prune its tail to the frequent extensions of the new prefix."""
    return join_lookup(_advance(projections), level, ["prefix"]).select(
        "prefix", array_intersect("tail", "extensions.item").alias("tail"), "weight"
    )


def _advance(projections: DataFrame) -> DataFrame:
    """Append each tail item but the last to the prefix in a separate row, with the items after it as the new tail."""
    exploded = projections.select("*", posexplode("tail").alias("position", "item"))
    return exploded.where(col("position") + 1 < size("tail")).select(
        array_append("prefix", col("item")).alias("prefix"),
        F.slice("tail", col("position") + 2, size("tail")).alias("tail"),
        "weight",
    )


def _build_prefix_lookup(itemsets: DataFrame) -> Snapshot:
    """Build a lookup from each prefix to the items that extend it into a frequent itemset."""
    extensions = collect_list(struct("item", "n_baskets")).alias("extensions")
    return create_snapshot(
        itemsets.groupBy("prefix").agg(extensions),
        can_grow=bool_or(size("extensions") > 1),
    )
