"""Partition and group statistics, computed in one scan of materialized data and shared by downstream steps."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    when,
)

from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize


class GroupStats(NamedTuple):
    """`measures` has one row per `key` value: its row count (`weight`) and `is_adjacent` if contiguous in one partition."""

    key: str
    measures: DataFrame


class ShuffleStats(NamedTuple):
    """`sizes` maps each set of shuffle keys to the exact row count of every resulting partition."""

    sizes: dict[tuple[str, ...], list[int]]
    groups: GroupStats | None


def collect_shuffle_stats(
    df: DataFrame,
    key: str,
    other_keys: Sequence[Sequence[str]] = (),
    with_groups: bool = False,
) -> ShuffleStats:
    """Compute partition sizes for shuffles by `key` and each set of `other_keys`, plus optional group stats for `key`.

    Only key columns are read. Group stats are checkpointed; the driver collects just one count per partition.
    """
    key_sets = [(key,), *map(tuple, other_keys)]
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partition_ids = array(
        *[pmod(F.hash(*keys), lit(num_partitions)) for keys in key_sets]
    )
    indexed = df.select(
        key,
        monotonically_increasing_id().alias("_place"),
        partition_ids.alias("_targets"),
    )
    assignments = indexed.select(
        key, "_place", posexplode("_targets").alias("_shuffle", "_partition")
    )
    row_count, group_stats = F.count("*"), None
    if with_groups:
        is_key_shuffle = col("_shuffle") == 0
        span = F.max("_place") - F.min("_place") + 1
        grouped = assignments.groupBy(
            "_shuffle", "_partition", when(is_key_shuffle, col(key)).alias(key)
        )
        assignments = materialize(
            grouped.agg(
                row_count.alias("weight"), (span == row_count).alias("is_adjacent")
            )
        )
        row_count = F.sum("weight")
        group_stats = GroupStats(
            key, assignments.filter(is_key_shuffle).select(key, "weight", "is_adjacent")
        )

    sizes = [[0] * num_partitions for _ in key_sets]
    for shuffle, partition, count in (
        assignments.groupBy("_shuffle", "_partition").agg(row_count).collect()
    ):
        sizes[shuffle][partition] = count
    return ShuffleStats(dict(zip(key_sets, sizes)), group_stats)
