"""Tests for frequent itemsets and connected components against reference results computed in Python."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest

from tests.comparing import assert_rows_equal
from tests.making import make_df
from tillstream.operators.components import connected_components
from tillstream.operators.itemsets import frequent_itemsets


def random_baskets(num_baskets, items, largest):
    rng = Random(num_baskets)
    return [
        sorted(rng.sample(range(items), rng.randint(1, largest)))
        for _ in range(num_baskets)
    ]


def members(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return make_df(spark, rows, "basket int, item int")


def test_frequent_itemsets_finds_itemsets_of_all_sizes(spark):
    baskets = random_baskets(40, items=9, largest=7)
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, 8)
        for itemset in combinations(basket, size)
    )
    expected = [
        (list(itemset), count)
        for itemset, count in support_counts.items()
        if count >= 4
    ]
    assert max(len(itemset) for itemset, _ in expected) >= 5
    assert_rows_equal(
        frequent_itemsets(members(spark, baskets), min_baskets=4), expected
    )


def test_connected_components_handles_chain_star_and_cycle_graphs(spark):
    chain_edges = list(pairwise(Random(0).sample(range(100), 100)))
    star_edges = [(299, leaf) for leaf in range(200, 299)]
    cycle_edges = [(301, 302), (302, 300), (300, 301), (301, 300)]
    edges_df = make_df(
        spark,
        [*chain_edges, *star_edges, *cycle_edges, (400, 400), (401, None)],
        "one int, other int",
    )
    nodes = [*range(100), *range(200, 303)]
    assert_rows_equal(
        connected_components(edges_df), [(node, node // 100 * 100) for node in nodes]
    )
