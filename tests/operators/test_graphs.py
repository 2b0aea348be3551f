import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql.functions import col

from shiplens.operators.cooccurrence import ItemCooccurrence
from shiplens.operators.graphs import connected_components
from shiplens.operators.set_overlap import (
    generate_candidate_pairs,
    count_shared_baskets,
)
from tests.support.compare import assert_rows_equal, rows


def generate_baskets():
    rng = random.Random(8)
    small_baskets = [rng.sample(range(90), size) for size in [1, 2, 3, 5] * 25]
    large_baskets = [
        range(40),
        range(40),
        range(10, 50),
        range(0, 60, 2),
        *[range(70, 80)] * 3,
    ]
    return small_baskets + large_baskets + [[100, 101]] * 3


def create_basket_items_df(spark, baskets):
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return spark.createDataFrame(basket_items, "basket int, item int")


def expected_pair_counts(baskets, min_shared):
    counts = Counter(pair for basket in baskets for pair in permutations(basket, 2))
    return {pair: count for pair, count in counts.items() if count >= min_shared}


def expected_components(edges):
    components = set()
    for edge in edges:
        overlapping = {component for component in components if component & set(edge)}
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = random.Random(7).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1099, leaf) for leaf in range(1000, 1099)),
        (2001, 2000),
    ]
    actual = connected_components(spark.createDataFrame(edges, "left int, right int"))
    assert_rows_equal(
        actual,
        [(node, min(nodes)) for nodes in expected_components(edges) for node in nodes],
    )


def test_candidates_include_all_frequent_pairs_when_baskets_are_tiled(spark):
    baskets = generate_baskets()
    basket_items_df = create_basket_items_df(spark, baskets)
    pair_counts_df = count_shared_baskets(
        generate_candidate_pairs(basket_items_df, 3, tile_size=8), basket_items_df
    )
    expected = [
        (*pair, count) for pair, count in expected_pair_counts(baskets, 3).items()
    ]
    assert_rows_equal(
        pair_counts_df.filter("shared >= 3"),
        [row for row in expected if row[0] < row[1]],
    )


@pytest.mark.parametrize(("min_shared", "max_ordinary"), [(2, 4), (3, 8), (2, 64)])
def test_cooccurrence_matches_brute_force_pair_counts(spark, min_shared, max_ordinary):
    baskets = generate_baskets()
    pair_counts = expected_pair_counts(baskets, min_shared)
    ranked = defaultdict(list)
    for left, right in sorted(pair_counts, key=lambda pair: (-pair_counts[pair], pair)):
        ranked[left].append(
            (left, right, pair_counts[left, right], len(ranked[left]) + 1)
        )

    cooccurrence = ItemCooccurrence(
        create_basket_items_df(spark, baskets), min_shared, max_ordinary
    )
    assert_rows_equal(
        cooccurrence.best(3), [row for pairs in ranked.values() for row in pairs[:3]]
    )
    assert_rows_equal(
        cooccurrence.counts(), [(item, len(pairs)) for item, pairs in ranked.items()]
    )
    assert expected_components(
        rows(cooccurrence.spanning_pairs())
    ) == expected_components(pair_counts)


def test_counts_billions_of_pairs_without_materializing_them(spark):
    num_items = 100_000
    basket_items_df = spark.range(3 * num_items).selectExpr(
        "id % 3 AS basket", "id div 3 AS item"
    )
    cooccurrence = ItemCooccurrence(basket_items_df, min_shared=2)
    assert_rows_equal(
        cooccurrence.counts().groupBy("partners").count(), [(num_items - 1, num_items)]
    )
    assert_rows_equal(
        cooccurrence.best(2).filter(col("left") == 1), [(1, 0, 3, 1), (1, 2, 3, 2)]
    )
