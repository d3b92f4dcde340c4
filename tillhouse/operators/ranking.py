"""Distributed global ranks, running totals and ntiles.

A window with no partition key runs in a single task. These operators range-partition and sort the
rows instead, then compute each partition's offset from the preceding partitions. Computing an offset
collects only one number per shuffle partition to the driver.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftright,
    split,
    struct,
)

from tillhouse.operators.joins import join_back
from tillhouse.sources.scratch import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row index in the lower 33 bits and the partition ID above them.
_INDEX_BITS = 33
_ORDER_VALUE = "decimal(38,2)"


def with_row_number(df: DataFrame, order: Order, name: str) -> DataFrame:
    """Add a 1-based global row number. `order` must define a total ordering."""
    sorted_df = _sorted_slices(df, order)
    (counts,) = _aggregate_per_partition(sorted_df, count("*"))
    return sorted_df.withColumn(name, _global_row_number(counts)).drop("_id")


def with_row_number_in_group(
    df: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    """Add each row's 1-based `position` in its group and the `group_size`. A group may span many partitions."""
    ranked = with_row_number(df, [*keys, *order], "position")
    groups = ranked.groupBy(*keys).agg(
        F.min("position").alias("_first"),
        count("*").alias("group_size"),
        count("*").alias("weight"),
    )
    return (
        join_back(ranked, groups, keys)
        .withColumn("position", col("position") - col("_first") + 1)
        .drop("_first")
    )


def with_running_total(
    df: DataFrame, order: Order, value: str, row_number_col: str, total_col: str
) -> DataFrame:
    """Add a global row number and the running total of `value`, a non-null monetary column."""
    sorted_df = _sorted_slices(df, order)
    counts, sums = _aggregate_per_partition(sorted_df, count("*"), F.sum(value))
    window = (
        Window.partitionBy(_partition_id())
        .orderBy("_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    data_type = df.schema[value].dataType.simpleString()
    running_total = (
        _partition_offset(sums, data_type) + F.sum(value).over(window)
    ).cast(data_type)
    return sorted_df.withColumns(
        {row_number_col: _global_row_number(counts), total_col: running_total}
    ).drop("_id")


def with_ntiles(
    df: DataFrame, key: str, measures: Mapping[str, Column], num_buckets: int
) -> DataFrame:
    """Add an `ntile(num_buckets)` column for each named numeric measure, ordered by (measure, key) ascending.

    Nulls sort first; negate a measure for descending order. Measures must have at most two decimal places.
    All measures share one sort of a narrow projection, used only to find the upper boundary of each
    bucket. Rows are then bucketed by comparison with those boundaries, which avoids a join.
    `df` is scanned three times, so it should be file-backed or checkpointed.
    """
    values = [measure.cast(_ORDER_VALUE) for measure in measures.values()]
    unpivoted = df.select(posexplode(array(*values)).alias("_measure", "_value"), key)
    sorted_df = _sorted_slices(unpivoted, ["_measure", "_value", key])
    (counts,) = _aggregate_per_partition(sorted_df, count("*"))

    row_count = sum(counts) // len(measures)
    bucket_size, remainder = divmod(row_count, num_buckets)
    bucket_ends = [
        bucket * bucket_size + min(bucket, remainder)
        for bucket in range(1, num_buckets)
    ]
    boundary_positions = [
        index * row_count + end for index in range(len(measures)) for end in bucket_ends
    ]
    boundary_rows = sorted_df.filter(
        _global_row_number(counts).isin(boundary_positions)
    ).collect()

    def make_sort_key(value: Column, tiebreaker: Column) -> Column:
        return struct(
            value.cast(_ORDER_VALUE).alias("v"),
            tiebreaker.cast(df.schema[key].dataType).alias("k"),
        )

    def assign_bucket(index: int) -> Column:
        sort_key = make_sort_key(values[index], col(key))
        bounds = [
            make_sort_key(lit(r["_value"]), lit(r[key]))
            for r in boundary_rows
            if r["_measure"] == index
        ]
        return reduce(add, ((sort_key > bound).cast("int") for bound in bounds), lit(1))

    return df.withColumns(
        {name: assign_bucket(index) for index, name in enumerate(measures)}
    )


def top_ranked(
    df: DataFrame, order: Order, limit: int, name: str = "rank"
) -> DataFrame:
    """Return the top `limit` rows with their rank. Each task emits only its local top rows."""
    top_rows = df.orderBy(*order).limit(limit)
    return top_rows.select(row_number().over(Window.orderBy(*order)).alias(name), "*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int, name: str = "rank"
) -> DataFrame:
    """Return the top `limit` rows of each group with their rank.

    Spark also applies the limit before the shuffle, so each task shuffles at most `limit` rows
    per group, however large the group is.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, rank).filter(col(name) <= limit)


def _sorted_slices(df: DataFrame, order: Order) -> DataFrame:
    # Range boundaries are sampled. Checkpointing pins them so that the partition sizes stay
    # consistent with the data when tasks are rerun.
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(sorted_df.withColumn("_id", monotonically_increasing_id()))


def _partition_id() -> Column:
    return shiftright("_id", _INDEX_BITS).cast("int")


def _aggregate_per_partition(rows: DataFrame, *aggregates: Column) -> list[list]:
    """Return one list per aggregate, indexed by partition ID, with 0 for empty partitions."""
    results = {
        row[0]: row[1:]
        for row in rows.groupBy(_partition_id()).agg(*aggregates).collect()
    }
    partition_ids = range(max(results, default=0) + 1)
    return [
        [results[p][index] if p in results else 0 for p in partition_ids]
        for index in range(len(aggregates))
    ]


def _partition_offset(partition_totals: list, kind: str) -> Column:
    # A single string literal, constant-folded into an array, stays cheap with thousands of partitions.
    offsets = ",".join(
        str(offset) for offset in accumulate(partition_totals, initial=0)
    )
    return get(split(lit(offsets), ",").cast(f"array<{kind}>"), _partition_id())


def _global_row_number(counts: list[int]) -> Column:
    return (
        _partition_offset(counts, "bigint")
        + col("_id").bitwiseAND(2**_INDEX_BITS - 1)
        + 1
    )
