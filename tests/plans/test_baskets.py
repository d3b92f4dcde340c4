import random
from collections import Counter
from itertools import combinations

from tests.rows import make_df, line, collect_sorted
from tillhouse.plans.baskets import frequent_bundles


def collect_frequent_itemsets(
    spark, baskets: list[list[str]], min_baskets: int
) -> dict[tuple, int]:
    lines = [
        line(str(basket_id), code)
        for basket_id, basket in enumerate(baskets)
        for code in basket
    ]
    itemsets_df = frequent_bundles(
        make_df(spark, lines), min_support=0, min_baskets=min_baskets
    )
    return {
        tuple(codes): count
        for codes, count in collect_sorted(itemsets_df, "stock_codes", "baskets")
    }


def test_frequent_itemsets_match_brute_force(
    spark, configure, many_partitions, at_either_size
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    rng = random.Random(7)
    baskets = [
        sorted(rng.sample("ABCDEFaéｚ😀", rng.randint(1, 7))) for _ in range(120)
    ]
    itemset_counts = Counter(
        codes
        for basket in baskets
        for size in range(2, 8)
        for codes in combinations(basket, size)
    )

    assert collect_frequent_itemsets(spark, baskets, 6) == {
        codes: count for codes, count in itemset_counts.items() if count >= 6
    }


def test_handles_basket_containing_entire_catalogue(spark):
    """Each item forms a frequent pair only with its neighbour, and needs the one large basket to reach minimum support."""
    catalogue = [f"{i:04d}" for i in range(2000)]
    pairs = [catalogue[start : start + 2] for start in range(0, len(catalogue), 2)]

    assert collect_frequent_itemsets(spark, [*pairs, *pairs, catalogue], 3) == {
        tuple(pair): 3 for pair in pairs
    }
