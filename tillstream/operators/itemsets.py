"""Level-wise mining of frequent itemsets of any size.

Implements tree projection (Agarwal, Aggarwal and Prasad, 2001) with joins and aggregations. For each frequent
itemset in a basket, it tracks a suffix (``tail``): the basket's items that could still extend the itemset.
Counting suffix items gives the next level of frequent itemsets, which in turn prune the suffixes. Unlike
FP-growth, no task ever has to hold all baskets containing a popular item.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    inline,
    posexplode,
    size,
    sort_array,
    struct,
)

from tillstream.operators.aggregates import count_by
from tillstream.operators.cooccurrence import frequent_pairs
from tillstream.sources.folders import materialize, replace_materialized


def frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return sorted sets of two or more ``items`` whose support count, ``baskets``, is at least ``min_baskets``.

    ``basket_items`` must contain distinct, non-null ``(basket, item)`` rows. A suffix holds only items that
    frequently co-occur with its prefix, so its length does not depend on basket size.
    """
    pairs = materialize(frequent_pairs(basket_items, min_baskets), "pairs")
    pair_itemsets = pairs.select(array("item_a"), "item_b", "shared").toDF(
        "prefix", "item", "baskets"
    )
    levels = [_materialize_by_prefix(pair_itemsets)]
    suffixes = _initial_suffixes(basket_items, pairs)
    # A larger itemset requires two frequent itemsets that differ only in their last item.
    while not (extendable := levels[-1].where(size("extensions") > 1)).isEmpty():
        pruned_suffix = array_intersect("tail", col("extensions.item"))
        suffixes = replace_materialized(
            suffixes,
            _extend_prefixes(
                suffixes.join(extendable, "prefix").select(
                    "prefix", pruned_suffix.alias("tail")
                )
            ),
            "tails",
        )
        support_counts = count_by(
            suffixes.select("prefix", explode("tail").alias("item")),
            ["prefix", "item"],
            "baskets",
        )
        levels.append(
            _materialize_by_prefix(support_counts.where(col("baskets") >= min_baskets))
        )

    itemsets = reduce(DataFrame.unionByName, levels).select(
        "prefix", inline("extensions")
    )
    return itemsets.select(
        array_append("prefix", col("item")).alias("items"), "baskets"
    )


def _initial_suffixes(basket_items: DataFrame, pairs: DataFrame) -> DataFrame:
    """List the later items that form a frequent pair with each basket item, without collecting whole baskets."""
    candidates = basket_items.toDF("basket", "item_a").join(
        pairs.select("item_a", "item_b"), "item_a"
    )
    basket_pairs = candidates.join(
        basket_items.toDF("basket", "item_b"), ["basket", "item_b"], "left_semi"
    )
    suffixes = basket_pairs.groupBy("basket", "item_a").agg(
        sort_array(collect_list("item_b")).alias("tail")
    )
    return suffixes.where(size("tail") > 1).select(
        array("item_a").alias("prefix"), "tail"
    )


def _materialize_by_prefix(itemsets: DataFrame) -> DataFrame:
    grouped = itemsets.groupBy("prefix").agg(
        collect_list(struct("item", "baskets")).alias("extensions")
    )
    return materialize(grouped, "itemsets")


def _extend_prefixes(suffixes: DataFrame) -> DataFrame:
    """Extend the prefix with each item of its sorted suffix but the last; the later items form the new suffix."""
    items = suffixes.select(
        "prefix", "tail", posexplode("tail").alias("position", "item")
    )
    return items.where(col("position") + 1 < size("tail")).select(
        array_append("prefix", col("item")).alias("prefix"),
        F.slice("tail", col("position") + 2, size("tail")).alias("tail"),
    )
