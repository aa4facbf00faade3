"""Test frequent pair and itemset mining against brute-force counts."""

import random
from collections import Counter
from itertools import combinations

import pytest

from loadbay.operators import itemsets
from tests.building import create_df
from tests.comparing import assert_same_rows


@pytest.fixture
def baskets():
    """Return small baskets, duplicate baskets, and a few that contain nearly every item."""
    rng = random.Random(3)
    sizes = [rng.randrange(1, 5) for _ in range(60)] + [12, 12, 11, 9, 8, 7]
    return [sorted(rng.sample(range(12), size)) for size in sizes] + [
        [0, 1, 2, 3, 4]
    ] * 4


def create_basket_items_df(spark, baskets):
    return create_df(
        spark,
        "basket int, item int",
        [(i, item) for i, items in enumerate(baskets) for item in items],
    )


def count_frequent_itemsets(baskets, sizes, min_count):
    counts = Counter(
        items
        for basket in baskets
        for size in sizes
        for items in combinations(basket, size)
    )
    return {items: n for items, n in counts.items() if n >= min_count}


@pytest.mark.parametrize(
    ("block_items", "min_count"), [(500, 5), (3, 1), (3, 3), (4, 8)]
)
def test_frequent_pairs_match_brute_force(
    spark, monkeypatch, baskets, block_items, min_count
):
    monkeypatch.setattr(itemsets, "BLOCK_ITEMS", block_items)
    expected = [
        (*pair, n)
        for pair, n in count_frequent_itemsets(baskets, [2], min_count).items()
    ]
    assert_same_rows(
        itemsets.frequent_pairs(create_basket_items_df(spark, baskets), min_count),
        expected,
    )


def test_pairs_with_supports_when_broadcast_is_disabled(
    spark, monkeypatch, baskets, nothing_is_broadcast
):
    monkeypatch.setattr(itemsets, "BLOCK_ITEMS", 3)
    support = count_frequent_itemsets(baskets, [1], 1)
    expected = [
        (a, b, n, support[a,], support[b,])
        for (a, b), n in count_frequent_itemsets(baskets, [2], 7).items()
    ]
    assert_same_rows(
        itemsets.pairs_with_supports(create_basket_items_df(spark, baskets), 7),
        expected,
    )


@pytest.mark.parametrize("block_items", [500, 4])
def test_finds_frequent_itemsets_of_any_size(spark, monkeypatch, baskets, block_items):
    monkeypatch.setattr(itemsets, "BLOCK_ITEMS", block_items)
    expected = count_frequent_itemsets(baskets, range(2, 13), 6)
    assert max(map(len, expected)) >= 5
    assert_same_rows(
        itemsets.frequent_itemsets(create_basket_items_df(spark, baskets), 6),
        expected.items(),
    )


def test_oversized_basket_is_not_collected_into_one_row(spark, monkeypatch):
    baskets = [list(range(start, start + 4)) for start in range(0, 200, 4)] * 2 + [
        list(range(200))
    ]
    max_tail_sizes = []
    original_advance = itemsets._advance

    def advance_spy(projections_df):
        max_tail_sizes.append(
            projections_df.selectExpr("max(size(tail))").first()[0] or 0
        )
        return original_advance(projections_df)

    monkeypatch.setattr(itemsets, "BLOCK_ITEMS", 20)
    monkeypatch.setattr(itemsets, "_advance", advance_spy)
    expected = {
        items: n + 1
        for items, n in count_frequent_itemsets(baskets[:-1], range(2, 5), 2).items()
    }
    assert_same_rows(
        itemsets.frequent_itemsets(create_basket_items_df(spark, baskets), 3),
        expected.items(),
    )
    assert max(max_tail_sizes) == 4
