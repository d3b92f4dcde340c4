from collections import defaultdict

import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lit,
    sort_array,
    spark_partition_id,
    when,
)

from tests.compare import physical_plan
from tests.rows import collect_sorted
from tillhouse.operators import placement

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.fixture
def even(spark):
    return spark.range(3000).select("id", floor(col("id") / 3).alias("key"))


@pytest.fixture
def skewed(even):
    """Return a skewed DataFrame in which a third of the rows have a null key."""
    return even.withColumn("key", when(col("id") >= 1002, col("key")))


def test_aggregations_after_repartition_share_one_shuffle(even):
    counts_df = (
        placement.repartition_if_balanced(even, "key").distinct().groupBy("key").count()
    )

    assert physical_plan(counts_df).count("Exchange") == 1


def test_oversized_partitions_are_split(even, monkeypatch):
    monkeypatch.setattr(placement, "MAX_TASK_ROWS", 300)

    repartitioned_df = placement.repartition_if_balanced(even, "key")

    assert repartitioned_df.select(
        spark_partition_id()
    ).distinct().count() == 2 * placement.shuffle_partitions(even)


def test_aqe_does_not_coalesce_partitions_with_many_narrow_rows(even, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "true")

    repartitioned_df = placement.repartition_if_balanced(even, "key")

    assert repartitioned_df.rdd.getNumPartitions() == placement.shuffle_partitions(even)


def test_repartition_is_skipped_for_hot_key(skewed):
    assert placement.repartition_if_balanced(skewed, "key") is skewed


def test_partitions_hold_one_group_slice_and_deduplicate_without_extra_shuffle(even):
    """The null group holds a tenth of the rows and group 1 holds the rest."""
    df = even.withColumn("group", when(col("id") >= 300, 1))

    deduplicated_df = placement.repartition_by_group_size(
        df.union(df), col("group"), "key", "slice"
    ).distinct()

    assert physical_plan(deduplicated_df).count("Exchange") == 1
    rows_by_partition = defaultdict(list)
    for row in deduplicated_df.withColumn("task", spark_partition_id()).collect():
        rows_by_partition[row.task].append(row)
    assert sorted(
        row.id for rows in rows_by_partition.values() for row in rows
    ) == list(range(3000))
    assert all(
        len({row.group for row in rows}) == 1 and len(rows) < 500
        for rows in rows_by_partition.values()
    )


def test_repartition_by_group_size_returns_none_for_hot_key(skewed):
    assert placement.repartition_by_group_size(skewed, lit(1), "key", "slice") is None


def test_group_size_uses_window_for_balanced_groups(even):
    result_df = placement.with_group_size(even, ["key"], "size")

    assert collect_sorted(result_df, "id", "size") == [
        (row_id, 3) for row_id in range(3000)
    ]
    assert "Join" not in physical_plan(result_df)


def test_group_size_avoids_window_for_skewed_groups(skewed):
    result_df = placement.with_group_size(skewed, ["key"], "size")

    assert collect_sorted(result_df, "id", "size") == [
        (row_id, 1002 if row_id < 1002 else 3) for row_id in range(3000)
    ]
    assert "Window" not in physical_plan(result_df)


def test_group_for_collect_skips_partial_aggregation(even):
    grouped_df = placement.group_for_collect(even, "key").agg(
        sort_array(collect_list("id"))
    )

    assert collect_sorted(grouped_df)[:2] == [(0, [0, 1, 2]), (1, [3, 4, 5])]
    assert "partial_collect_list" not in physical_plan(grouped_df)
