from pyspark.sql.functions import col, sha2, spark_partition_id

from tests.compare import physical_plan
from tests.rows import make_df, collect_sorted
from tillhouse.operators.expand import explode_range, with_pushdown_barrier


def test_explode_range_distributes_large_range_across_partitions(spark):
    df = make_df(
        spark,
        [("many", 95), ("one", 1), ("none", 0), ("unknown", None)],
        "name string, last int",
    )

    exploded_df = explode_range(df, col("last"), "number", page_rows=10).withColumn(
        "task", spark_partition_id()
    )

    actual = collect_sorted(exploded_df, "name", "number", "task")
    assert [row[:2] for row in actual] == [
        *(("many", number) for number in range(1, 96)),
        ("one", 1),
    ]
    assert len({partition_id for name, _, partition_id in actual if name == "many"}) > 1


def test_pushdown_barrier_prevents_filter_from_recomputing_column(spark):
    df = with_pushdown_barrier(
        spark.range(9), "digest", sha2(col("id").cast("string"), 256)
    )

    assert physical_plan(df.filter("digest > '3' and digest < 'c'")).count("sha2") == 1
