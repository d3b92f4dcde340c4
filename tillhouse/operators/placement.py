"""Skew-aware repartitioning based on measured partition sizes."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, count, get, lit, pmod

from tillhouse.operators import joins
from tillhouse.operators.census import ShuffleStats
from tillhouse.operators.transit import shuffle_as_text
from tillhouse.session import get_shuffle_partitions

# Maximum ratio of the largest partition size to the mean for a shuffle to count as balanced.
MAX_IMBALANCE = 1.5
# Smaller partitions don't justify their own task and file; larger ones would spill during hashing.
MIN_TASK_ROWS = 250_000
MAX_TASK_ROWS = 2_000_000


def is_shuffle_balanced(
    rows: DataFrame, keys: Sequence[str], census: ShuffleStats | None = None
) -> bool:
    """Return whether shuffling by `keys` would produce balanced partitions."""
    sizes = _partition_sizes(rows, keys, census)
    return is_balanced(max(sizes), sum(sizes) / len(sizes))


def repartition_if_balanced(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a materialized DataFrame by `key` unless the result would be skewed.

    Downstream aggregations that include the key, such as deduplication or distinct counts, then
    need no further shuffle. If there is a hot key, the input is returned unchanged, and each
    aggregation does a map-side combine before shuffling by its own, more granular key.
    """
    return place(rows, key)[0]


def place(rows: DataFrame, key: str) -> tuple[DataFrame, bool]:
    """Return the result of `repartition_if_balanced` and whether the shuffle by `key` is balanced."""
    sizes = _partition_sizes(rows, [key])
    if not is_balanced(max(sizes), sum(sizes) / len(sizes)):
        return rows, False
    splits = math.ceil(max(sizes) / MAX_TASK_ROWS)
    # AQE coalesces partitions by compressed size, which would put millions of narrow rows in one task.
    is_large = splits > 1 or max(sizes) > MIN_TASK_ROWS
    return (
        rows.repartition(splits * len(sizes), key)
        if is_large
        else rows.repartition(key)
    ), True


def repartition_by_group_size(
    rows: DataFrame, group: Column, key: str, name: str, source: DataFrame | None = None
) -> DataFrame | None:
    """Repartition a materialized DataFrame so that a few large groups, such as months, get their own partitions.

    A group's partition count scales with its size, and its rows with the same `key` are co-located.
    The partition ID is added as column `name`; aggregations that group by it need no further shuffle.
    If `rows` only adds columns to a materialized `source`, pass `source` to measure sizes on it instead.
    Returns None if a hot key would cause skew, or if the input is empty.
    """
    group_hash = F.hash(group)
    num_partitions = shuffle_partitions(rows)
    bucket_sizes = (
        (source or rows)
        .groupBy(group_hash.alias("label"), pmod(F.hash(key), lit(num_partitions)))
        .count()
    )
    group_stats = (
        bucket_sizes.groupBy("label")
        .agg(F.sum("count").alias("size"), F.max("count").alias("fullest"))
        .collect()
    )
    target_size = max(
        MIN_TASK_ROWS, sum(row.size for row in group_stats) / num_partitions
    )
    if not group_stats or any(
        row.fullest > MAX_IMBALANCE * target_size for row in group_stats
    ):
        return None

    splits = [
        math.ceil(row.size / min(target_size, MAX_TASK_ROWS)) for row in group_stats
    ]
    index = (
        array_position(lit([row.label for row in group_stats]), group_hash).cast("int")
        - 1
    )
    offset = get(lit(list(accumulate(splits, initial=0))), index)
    partition_id = offset + pmod(F.hash(key), get(lit(splits), index))
    return rows.withColumn(name, partition_id).repartitionById(sum(splits), name)


def salt_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    salt_key: str,
    name: str,
    census: ShuffleStats | None = None,
) -> tuple[DataFrame, bool]:
    """Repartition a materialized DataFrame by `keys`, salting oversized partitions with a uniform `salt_key`.

    The partition ID is added as column `name`; aggregations that group by it need no further shuffle.
    Rows are shuffled as text, which compresses best if the columns that vary least within a key come first.
    Also returns whether any partition was salted. If none was, all rows for a key are in one partition.
    """
    sizes = _partition_sizes(rows, keys, census)
    max_rows = min(
        MAX_TASK_ROWS, max(MIN_TASK_ROWS, MAX_IMBALANCE * sum(sizes) / len(sizes))
    )
    splits = [max(1, math.ceil(size / max_rows)) for size in sizes]
    index = pmod(F.hash(*keys), lit(len(sizes)))
    offset = get(lit(list(accumulate(splits, initial=0))), index)
    salted = rows.withColumn(
        name, offset + pmod(F.hash(salt_key), get(lit(splits), index))
    )
    shuffled = shuffle_as_text(
        salted, rows.columns, lambda df: df.repartitionById(sum(splits), name)
    )
    return shuffled, max(splits) > 1


def with_group_size(
    rows: DataFrame, keys: Sequence[str], name: str, known_even: bool = False
) -> DataFrame:
    """Add each group's row count as column `name`, using a window, or a join if the keys are skewed.

    `rows` is scanned several times unless `known_even` is set to skip the skew check.
    """
    if known_even or is_shuffle_balanced(rows, keys):
        return rows.withColumn(name, count("*").over(Window.partitionBy(*keys)))
    sizes = rows.groupBy(*keys).agg(count("*").alias(name), count("*").alias("weight"))
    return joins.join_back(rows, sizes, keys)


def group_for_collect(rows: DataFrame, *keys: str) -> GroupedData:
    """Group rows for an aggregation such as `collect_list`. Each group must fit in one task.

    Partial aggregation would not shrink the lists, so the rows are shuffled unaggregated and
    sorted by group. This lets a task finish one list before it starts the next.
    """
    return rows.repartition(*keys).sortWithinPartitions(*keys).groupBy(*keys)


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count so that AQE does not coalesce small but compute-heavy partitions."""
    return rows.repartition(task_count(rows), *keys)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file-backed table across all cores before expensive per-row work.

    A table with fewer files than cores may be read by a single task. Other tables are returned unchanged.
    """
    return df.repartition(cores(df)) if len(df.inputFiles()) < cores(df) else df


def task_count(df: DataFrame) -> int:
    return max(cores(df), shuffle_partitions(df))


def cores(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def shuffle_partitions(df: DataFrame) -> int:
    return get_shuffle_partitions(df.sparkSession)


def _partition_sizes(
    rows: DataFrame, keys: Sequence[str], census: ShuffleStats | None = None
) -> list[int]:
    """Return the exact row count of each partition for a shuffle by `keys`.

    Uses the precomputed sizes in `census` if available; otherwise scans only the key columns.
    """
    if census and tuple(keys) in census.sizes:
        return census.sizes[tuple(keys)]
    num_partitions = shuffle_partitions(rows)
    sizes = dict(
        rows.groupBy(pmod(F.hash(*keys), lit(num_partitions))).count().collect()
    )
    return [sizes.get(partition, 0) for partition in range(num_partitions)]


def is_balanced(max_size: int, mean_size: float) -> bool:
    """Return whether the largest partition's row count is within the skew threshold."""
    return max_size <= max(joins.HOT_KEY_ROWS, MAX_IMBALANCE * mean_size)
