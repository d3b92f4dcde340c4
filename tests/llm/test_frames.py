import numpy as np
from pyspark import TaskContext
from pyspark.sql.functions import desc, expr

from tests.compare import physical_plan
from tests.rows import make_df, collect_sorted
from tillhouse.llm.frames import skew_join, sum_vectors, with_prefix_sums
from tillhouse.sources.scratch import shared_folder, store


def test_store_writes_to_shared_folder(spark):
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in store(spark.range(5)).inputFiles()
    )


def test_skew_join_matches_null_keys(spark):
    df = make_df(spark, [(None, 1), ("a", 2), ("b", 3)], "key string, join_key int")
    lookup_df = make_df(spark, [(None, "x"), ("a", "y")], "key string, value string")

    assert collect_sorted(
        skew_join(df, lookup_df, ["key"], "left"), "join_key", "value"
    ) == [(1, "x"), (2, "y"), (3, None)]


def test_skew_join_splits_hot_key_when_joining_own_aggregate(spark, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = spark.range(0, 20_000, numPartitions=4).withColumn(
        "key", expr("IF(id % 10 = 0, id, 0)")
    )

    joined_df = skew_join(df, df.groupBy("key").count(), ["key"])

    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in physical_plan(joined_df)


def test_sums_are_correct_after_task_retries(spark, many_partitions):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    df = spark.range(0, 100, numPartitions=3).mapInArrow(fail_first_attempt, "id long")

    prefix_sums_df, total = with_prefix_sums(df, [desc("id")], "id")

    assert total == 4950
    assert collect_sorted(prefix_sums_df) == [
        (n, 99 - n, sum(range(n + 1, 100))) for n in range(100)
    ]
    assert sum_vectors(df, lambda batch: [np.array([len(batch), 0])], 2).tolist() == [
        100,
        0,
    ]
