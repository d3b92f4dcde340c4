import pytest

from tests.rows import make_df, collect_sorted
from tillhouse.operators import placement
from tillhouse.operators.census import collect_shuffle_stats
from tillhouse.sources.scratch import materialize

ROWS = [
    (None, "x"),
    (None, None),
    ("a", "x"),
    ("a", "x"),
    ("apart", "y"),
    ("", None),
    ("apart", "z"),
]


def make_materialized_df(spark, rows):
    return materialize(make_df(spark, rows, "key string, other string").coalesce(1))


@pytest.mark.parametrize("with_groups", [False, True])
@pytest.mark.parametrize("values", [ROWS, []])
def test_combined_shuffle_stats_match_individual_partition_sizes(
    spark, values, with_groups
):
    df = make_materialized_df(spark, values)

    stats = collect_shuffle_stats(df, "key", [["other"]], with_groups)

    assert stats.sizes == {
        (name,): placement._partition_sizes(df, [name]) for name in df.columns
    }


def test_groups_are_adjacent_only_when_contiguous_in_one_partition(spark):
    df = make_materialized_df(spark, [*ROWS, ("cut", "x")]).union(
        materialize(make_df(spark, [("cut", "x")], "k string, o string"))
    )

    group_stats = collect_shuffle_stats(df, "key", [["other"]], with_groups=True).groups

    expected = [
        (None, 2, True),
        ("", 1, True),
        ("a", 2, True),
        ("apart", 2, False),
        ("cut", 2, False),
    ]
    assert collect_sorted(group_stats.measures) == expected
