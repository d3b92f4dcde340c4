import random
from itertools import pairwise

from tests.rows import make_df, collect_sorted
from tillhouse.operators.components import connected_components


def collect_components(spark, edges: list[tuple]) -> list[tuple]:
    return collect_sorted(
        connected_components(make_df(spark, edges, "a string, b string"))
    )


def test_resolves_long_chain_and_star_graph_across_partitions(spark, many_partitions):
    chain = [f"c{i:03d}" for i in random.Random(2).sample(range(60), 60)]
    spokes = [f"h{i:03d}" for i in range(100)]
    edges = [*pairwise(chain), *(("hub", spoke) for spoke in spokes), ("x", "x")]

    expected = [(node, "c000") for node in chain] + [
        (node, "h000") for node in [*spokes, "hub"]
    ]
    assert collect_components(spark, edges) == sorted(
        row for row in expected if row[0] != row[1]
    )


def test_handles_cycles_and_duplicate_edges_using_code_point_order(spark):
    edges = [("😀", "ｚ"), ("ｚ", "😀"), ("a", "B"), ("B", "é"), ("é", "a")]

    assert collect_components(spark, edges) == [("a", "B"), ("é", "B"), ("😀", "ｚ")]


def test_no_edges_yield_no_components(spark):
    assert collect_components(spark, []) == []
