import pytest
from pyspark.sql.functions import count, spark_partition_id

from tests.compare import physical_plan
from tests.rows import make_df, collect_sorted
from tillhouse.operators import joins


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half of the rows share one key and a few have a null key."""
    keys = ["hot"] * 400 + [None] * 4 + [f"k{i // 4}" for i in range(396)]
    return make_df(spark, enumerate(keys), "id int, key string")


def sizes(df):
    return df.groupBy("key").agg(count("*").alias("size"), count("*").alias("weight"))


def assert_joined_sizes_match(joined_df):
    actual = joined_df.collect()
    assert sorted(row.id for row in actual) == list(range(800))
    assert all(row.size == (400 if row.key == "hot" else 4) for row in actual)


def test_small_aggregate_is_broadcast(rows):
    joined_df = joins.join_back(rows, sizes(rows), ["key"])

    assert_joined_sizes_match(joined_df)
    assert "Exchange hashpartitioning" not in physical_plan(joined_df)


def test_hot_key_is_spread_across_partitions_when_aggregate_is_large(rows, as_if_huge):
    joined_df = joins.join_back(rows, sizes(rows), ["key"])

    assert_joined_sizes_match(joined_df)
    assert "SortMergeJoin" in physical_plan(joined_df)
    partition_ids = [
        row.task for row in joined_df.withColumn("task", spark_partition_id()).collect()
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < 200


def test_large_aggregate_without_hot_keys_is_not_broadcast(rows, as_if_huge):
    balanced_df = rows.filter("id >= 400")

    joined_df = joins.join_back(balanced_df, sizes(balanced_df), ["key"])

    assert {row.size for row in joined_df.collect()} == {4}
    assert "Broadcast" not in physical_plan(joined_df)


@pytest.mark.usefixtures("at_either_size")
def test_lookup_join_is_null_safe_and_keeps_unmatched_rows(spark, rows):
    labels = {"hot": "busy", None: "blank"} | {f"k{i}": "plain" for i in range(50, 150)}

    joined_df = joins.join_lookup(
        rows, make_df(spark, labels.items(), "key string, label string"), ["key"]
    )

    assert collect_sorted(joined_df) == [
        (row_id, key, labels.get(key)) for row_id, key in collect_sorted(rows)
    ]


@pytest.mark.usefixtures("at_either_size")
def test_semi_join_returns_each_matching_row_once(rows):
    keys_df = rows.filter("id between 398 and 599")

    assert collect_sorted(
        joins.skew_safe_semi_join(rows, keys_df, ["key"])
    ) == collect_sorted(rows.filter("id < 600"))


def test_large_lookup_is_broadcast_when_few_keys_match(spark, rows, as_if_huge):
    keys_df = make_df(spark, [(f"k{i}",) for i in range(97, 500)], "key string")

    matched_df = joins.skew_safe_semi_join(rows, keys_df, ["key"])

    assert collect_sorted(matched_df) == collect_sorted(
        rows.filter("key in ('k97', 'k98')")
    )
    assert "Exchange hashpartitioning" not in physical_plan(matched_df)


def test_prefilter_drops_rows_only_when_keys_fit_broadcast_limit(rows, as_if_huge):
    assert (
        joins.prefilter_by_keys(
            rows, rows.filter("id between 400 and 404"), ["key"]
        ).count()
        == 8
    )
    assert (
        joins.prefilter_by_keys(rows, rows.filter("id >= 400"), ["key"]).count() == 800
    )
