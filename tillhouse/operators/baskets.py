"""Exact counts of frequent item pairs, for baskets of any size.

Two techniques limit the quadratic pair explosion of very large baskets:

* A pair that shares ``n`` baskets still co-occurs in one of them after each of its items defers its
  ``n - 1`` largest. Candidates are therefore generated without the deferred baskets, which are then checked
  per candidate. This is the prefix filter of Chaudhuri, Ganti and Kaushik, "A Primitive Operator
  for Similarity Joins in Data Cleaning" (2006); it has no false negatives.
* The remaining items of a large basket are split into tiles of bounded size, distributed across the cluster.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    lit,
    pmod,
    row_number,
    sequence,
)

from tillhouse.operators.joins import flag_existing, lookup
from tillhouse.operators.skew import get_shuffle_partitions
from tillhouse.operators.tables import count_by
from tillhouse.scratch import materialize

LARGE_BASKET_THRESHOLD = 500


def find_frequent_pairs(
    basket_items: DataFrame,
    min_baskets: int,
    size_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return the item pairs that co-occur in at least ``min_baskets`` baskets.

    :param basket_items: non-null ``basket`` and ``item`` ids; duplicates count once.
    :param size_threshold: the size above which a basket is deferred or tiled. Affects performance only.
    :return: ``item_a``, ``item_b`` (the greater id), ``shared``, ``baskets_a``, ``baskets_b`` and ``all_baskets``.
    """
    basket_items = materialize(
        basket_items.select("basket", "item").distinct(), "members"
    )
    basket_sizes = count_by(basket_items, "basket", name="size")
    basket_count, large_count = basket_sizes.agg(
        count("*"), count_if(col("size") > size_threshold)
    ).first()
    items = count_by(basket_items, "item", name="baskets").filter(
        col("baskets") >= min_baskets
    )
    if large_count:
        large_baskets = materialize(
            basket_sizes.filter(col("size") > size_threshold), "large-baskets"
        )
        pairs = _find_pairs_with_large_baskets(
            basket_items, items, large_baskets, min_baskets, size_threshold
        )
    else:
        items = materialize(items, "items")
        filtered = lookup(
            basket_items, items, "item", "inner", spread_by="basket", unique=True
        )
        pair_counts = _count_pairs_by_tile(
            filtered.withColumn("unchecked", lit(0)), chunks=lit(1)
        )
        pairs = _join_item_columns(
            pair_counts.filter(col("shared") >= min_baskets), items, basket_items
        )
    pairs = pairs.select("item_a", "item_b", "shared", "baskets_a", "baskets_b")
    return pairs.withColumn("all_baskets", lit(basket_count))


def _count_pairs_by_tile(basket_items: DataFrame, chunks: Column) -> DataFrame:
    """Count co-occurrences per item pair. A tile holds two chunks of one basket, or all of a small basket."""
    tiled = basket_items.withColumn("chunk", pmod(F.hash("item"), chunks))
    tiled = tiled.withColumn(
        "partner", explode(sequence(lit(0), chunks - 1))
    ).selectExpr(
        "basket",
        "least(chunk, partner) as low",
        "greatest(chunk, partner) as high",
        "struct(item, chunk, unchecked) as member",
    )
    # Use a fixed partition count, because a tile takes far more compute than its size in bytes suggests.
    cooccurrences = (
        tiled.repartition(
            get_shuffle_partitions(basket_items.sparkSession), "basket", "low", "high"
        )
        .groupBy("basket", "low", "high")
        .agg(collect_list("member").alias("members"))
        .withColumn("a", explode("members"))
        .withColumn("b", explode("members"))
        .filter("a.item < b.item and (low = high or a.chunk != b.chunk)")
        .selectExpr(
            "a.item as item_a",
            "b.item as item_b",
            "a.unchecked + b.unchecked as unchecked",
        )
    )
    return count_by(cooccurrences, "item_a", "item_b", "unchecked", name="shared")


def _join_item_columns(
    pairs: DataFrame, items: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Add the columns of ``items`` for both items of a pair, suffixed ``_a`` and ``_b``."""
    for side, other in (("a", "b"), ("b", "a")):
        renames = {column: f"{column}_{side}" for column in items.columns}
        side_items = items.withColumnsRenamed(renames)
        key_source = basket_items.withColumnsRenamed(renames)
        pairs = lookup(
            pairs,
            side_items,
            f"item_{side}",
            spread_by=f"item_{other}",
            unique=True,
            keys_like=key_source,
        )
    return pairs


def _find_pairs_with_large_baskets(
    basket_items: DataFrame,
    items: DataFrame,
    large_baskets: DataFrame,
    min_baskets: int,
    chunk_size: int,
) -> DataFrame:
    large_basket_items = materialize(
        lookup(
            basket_items,
            large_baskets,
            "basket",
            "inner",
            spread_by="item",
            unique=True,
        ),
        "in-large",
    )
    largest_first = Window.partitionBy("item").orderBy(desc("size"), "basket")
    deferred_baskets = (
        large_basket_items.withColumn("place", row_number().over(largest_first))
        .filter(col("place") < min_baskets)
        .groupBy("item")
        .agg(collect_list("basket").alias("set_aside"))
    )
    items = items.join(deferred_baskets, "item", "left").withColumn(
        "set_aside", coalesce("set_aside", array())
    )
    items = materialize(items, "items")

    remaining_sizes = count_by(
        _exclude_deferred_baskets(large_basket_items, items), "basket", name="remaining"
    )
    remaining_sizes = materialize(remaining_sizes, "remaining")
    filtered = _exclude_deferred_baskets(basket_items, items)
    filtered = lookup(
        filtered,
        remaining_sizes,
        "basket",
        spread_by="item",
        unique=True,
        keys_like=basket_items,
    )
    chunks = coalesce(ceil(col("remaining") / chunk_size).cast("int"), lit(1))
    candidates = _count_pairs_by_tile(filtered, chunks).filter(
        col("shared") + col("unchecked") >= min_baskets
    )
    return _add_deferred_counts(
        _join_item_columns(candidates, items, basket_items), large_basket_items
    ).filter(col("shared") >= min_baskets)


def _exclude_deferred_baskets(basket_items: DataFrame, items: DataFrame) -> DataFrame:
    joined = lookup(
        basket_items,
        items.drop("baskets"),
        "item",
        "inner",
        spread_by="basket",
        unique=True,
    )
    remaining = joined.filter("not array_contains(set_aside, basket)")
    return remaining.selectExpr("basket", "item", "size(set_aside) as unchecked")


def _add_deferred_counts(
    candidates: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Add to ``shared`` the number of baskets deferred by either item of a pair that contain both items."""
    pair_columns = ["item_a", "item_b", "baskets_a", "baskets_b"]
    probes = candidates.withColumn(
        "basket", explode_outer(array_union("set_aside_a", "set_aside_b"))
    ).selectExpr(
        *pair_columns,
        "shared",
        "hash(item_a, item_b) as pair_hash",
        "basket || ':' || if(array_contains(set_aside_a, basket), item_b, item_a) as membership",
    )
    probes = materialize(probes, "probes")
    memberships = large_basket_items.selectExpr("basket || ':' || item")
    probes = flag_existing(
        probes,
        memberships,
        "membership",
        "holds_both",
        spread_by="pair_hash",
        unique=True,
    )
    return probes.groupBy(*pair_columns).agg(
        (F.max("shared") + count_if("holds_both")).alias("shared")
    )
