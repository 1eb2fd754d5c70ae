import random
from collections import Counter
from itertools import combinations

import pytest

from tests.support import collect_row_counts, stored
from tillhouse.operators.baskets import find_frequent_pairs


def flatten_baskets(baskets: list) -> list[tuple]:
    return [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]


@pytest.mark.parametrize(
    ("min_baskets", "large_basket"), [(3, 500), (3, 4), (2, 10), (1, 3)]
)
def test_pairs_match_brute_force_for_any_large_basket_threshold(
    spark, min_baskets, large_basket
):
    rng = random.Random(min_baskets)
    baskets = [
        rng.choices(range(-5, 55), k=rng.choice([1, 2, 3, 3, 5, 8, 40]))
        for _ in range(45)
    ]
    item_counts = Counter(item for items in baskets for item in set(items))
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(set(items)), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b], len(baskets))
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]
    pairs_df = find_frequent_pairs(
        stored(spark, "basket item", flatten_baskets(baskets)),
        min_baskets,
        large_basket,
    )
    assert collect_row_counts(pairs_df) == Counter(expected)


def test_large_baskets_are_counted_without_pair_explosion(spread_spark):
    # Exploding the two large baskets would produce ten billion pairs.
    num_items = 100_000
    baskets = [
        range(num_items),
        range(num_items),
        *((item, item + 1) for item in range(0, num_items, 2)),
    ]
    pairs_df = find_frequent_pairs(
        stored(spread_spark, "basket item", flatten_baskets(baskets)), 3
    )
    assert collect_row_counts(pairs_df, "item_a", "item_b", "shared") == Counter(
        (*pair, 3) for pair in baskets[2:]
    )
