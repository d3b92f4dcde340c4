from tests.compare import physical_plan
from tests.rows import make_df, collect_sorted
from tillhouse.operators import joins
from tillhouse.operators.adjacent import gather_adjacent
from tillhouse.sources.scratch import materialize

KEYS = [None, None, "a", "a", "a", "a", "a", "apart", "b", "apart", "c", "c"]


def make_materialized_df(spark, keys):
    return materialize(
        make_df(spark, enumerate(keys), "value int, key string").coalesce(1)
    )


def test_groups_adjacent_rows_across_batches_without_shuffle(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")

    grouped_df, non_adjacent_df, group_count = gather_adjacent(
        make_materialized_df(spark, KEYS), "key"
    )

    assert collect_sorted(grouped_df, "key", "value") == [
        (None, [0, 1]),
        ("a", [2, 3, 4, 5, 6]),
        ("b", [8]),
        ("c", [10, 11]),
    ]
    assert (
        collect_sorted(non_adjacent_df) == [(7, "apart"), (9, "apart")]
        and group_count == 5
    )
    assert "hashpartitioning" not in physical_plan(grouped_df)


def test_returns_none_when_non_adjacent_groups_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1)

    assert gather_adjacent(make_materialized_df(spark, KEYS), "key") is None
