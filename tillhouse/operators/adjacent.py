"""Shuffle-free grouping for keys whose rows are already stored contiguously."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count
from pyspark.sql.types import ArrayType, StructField, StructType

from tillhouse.operators import joins
from tillhouse.operators.census import GroupStats, collect_shuffle_stats
from tillhouse.sources.scratch import materialize_with_metrics

Batches = Iterator[pa.RecordBatch]


class CollectedGroups(NamedTuple):
    """One row per collected group, the rows of the remaining groups, and the total group count across both."""

    lists: DataFrame
    rest: DataFrame
    group_count: int


def gather_adjacent(rows: DataFrame, by: str | GroupStats) -> CollectedGroups | None:
    """Collect each group that is contiguous within one partition into its key and an array per other column.

    Contiguity is detected in a separate scan of the keys, so `rows` must be materialized. If Spark splits
    the files differently on a later read, a group may be emitted in parts; use `group_count` to detect this.
    Hot keys stay in `rest`. Returns None if the keys of `rest` exceed the broadcast limit.
    `by` is the key column, or its `GroupStats` if they have already been computed.
    """
    key, group_stats = (
        by
        if isinstance(by, GroupStats)
        else collect_shuffle_stats(rows, by, with_groups=True).groups
    )
    needs_shuffle = ~col("is_adjacent") | (col("weight") > joins.HOT_KEY_ROWS)
    observation = Observation()
    excluded_keys = (
        group_stats.observe(observation, count("*").alias("groups"))
        .filter(needs_shuffle)
        .select(key)
    )
    excluded_keys, metrics = materialize_with_metrics(
        excluded_keys, bytes=F.sum(joins.estimate_row_bytes(excluded_keys))
    )
    if (metrics["bytes"] or 0) > joins.BROADCAST_BYTES:
        return None
    contiguous, remaining = (
        joins.null_safe_join(rows, broadcast(excluded_keys), [key], how)
        for how in ("left_anti", "left_semi")
    )
    schema = StructType(
        [
            f if f.name == key else StructField(f.name, ArrayType(f.dataType))
            for f in rows.schema
        ]
    )
    return CollectedGroups(
        contiguous.mapInArrow(_make_group_collector(key), schema),
        remaining,
        observation.get["groups"],
    )


def _make_group_collector(key: str) -> Callable[[Batches], Batches]:
    def build_list_batch(batch: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        list_columns = {
            name: pa.ListArray.from_arrays(offsets, batch[name])
            for name in batch.column_names
        }
        return pa.record_batch(list_columns | {key: batch[key].take(offsets[:-1])})

    def collect_groups(batches: Batches) -> Batches:
        """Emit one row per run of equal keys, buffering each batch's last run as it may continue in the next."""
        pending = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            starts = np.r_[0, pc.run_end_encode(batch[key]).run_ends.to_numpy()[:-1]]
            pending = [batch.slice(starts[-1])]
            if len(starts) > 1:
                yield build_list_batch(batch, starts)
        for batch in pending:
            yield build_list_batch(batch, np.array([0, len(batch)]))

    return collect_groups
