"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    lit,
    spark_partition_id,
    split,
    struct,
)
from pyspark.sql.types import LongType, StructField, StructType

from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.texts import text_bytes, text_digest
from tillhouse.operators.joins import BROADCAST_BYTES, estimate_row_bytes
from tillhouse.sources.scratch import store


def materialize_and_count(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and count the rows matching `condition` in the same pass."""
    observation = Observation()
    materialized_df = store(df.observe(observation, count_if(condition).alias("rows")))
    return materialized_df, observation.get["rows"]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def long_array(values: Iterable[int]) -> Column:
    """Build an `array<long>` literal that keeps query planning cheap even with thousands of values."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")


def skew_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe sort-merge join on shared key columns, allowing Spark to split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle. Packing the join
    keys into one struct ensures this even if `table` was just grouped by them.
    """
    return _join_on_struct_key(rows, table, keys, how, "merge")


def lookup_join(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `skew_join`, but broadcast the materialized table to avoid a shuffle if its measured size allows."""
    n_bytes = stored.agg(F.sum(estimate_row_bytes(stored))).first()[0] or 0
    return _join_on_struct_key(
        rows, stored, keys, how, "broadcast" if n_bytes <= BROADCAST_BYTES else "merge"
    )


def _join_on_struct_key(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, strategy: str
) -> DataFrame:
    join_key = unique_column_name(rows, "join_key")
    table = table.withColumn(join_key, struct(*keys)).drop(*keys)
    joined_df = (
        rows.withColumn(join_key, struct(*keys))
        .drop(*keys)
        .join(table.hint(strategy), join_key, how)
    )
    return joined_df.withColumns({key: col(join_key)[key] for key in keys}).drop(
        join_key
    )


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Return one (digest, text) row per distinct text. Each partition is deduplicated before the shuffle."""
    return docs.select(
        text_digest().alias("digest"), text_bytes().alias("text")
    ).dropDuplicates(["digest"])


def sum_vectors(
    df: DataFrame,
    extract_vectors: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    length: int,
) -> np.ndarray:
    """Return the element-wise sum of the vectors that `extract_vectors` yields across all batches.

    Each task computes a partial sum, and a shuffle aggregates these by element index, so exactly one
    vector is collected to the driver regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(length)
        for batch in batches:
            for vector in extract_vectors(batch):
                partial_sum += vector
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": partial_sum[nonzero_indices]}
        )

    sums_df = (
        df.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    collected = sums_df.toArrow()
    total = np.zeros(length)
    total[collected["cell"].to_numpy()] = collected["value"].to_numpy()
    return total


def with_prefix_sums(
    df: DataFrame, order: Sequence[Column | str], weight: str
) -> tuple[DataFrame, int]:
    """Add exclusive prefix sums `rows_before` and `weight_before` in global order, and also return the total weight.

    Each range partition is summed by its own task and materialized, which pins the sampled partition
    boundaries. Only one pair of totals per partition is collected to the driver.
    """

    def add_local_prefix_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_offset = weight_offset = 0
        for batch in batches:
            prefix_sums = weight_offset + lengths_to_offsets(batch[weight].to_numpy())
            indexed_batch = batch.append_column(
                "rows_before", pa.array(np.arange(row_offset, row_offset + len(batch)))
            )
            yield indexed_batch.append_column(
                "weight_before", pa.array(prefix_sums[:-1])
            )
            row_offset = row_offset + len(batch)
            weight_offset = prefix_sums[-1]

    sorted_df = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("range", spark_partition_id())
    )
    sum_fields = [
        StructField(name, LongType()) for name in ("rows_before", "weight_before")
    ]
    local_sums_df = store(
        sorted_df.mapInArrow(
            add_local_prefix_sums, StructType(sorted_df.schema.fields + sum_fields)
        )
    )
    totals = {
        row[0]: row[1:]
        for row in local_sums_df.groupBy("range")
        .agg(count("*"), F.sum(weight))
        .collect()
    }
    counts, weights = zip(
        *(
            totals.get(partition_id, (0, 0))
            for partition_id in range(max(totals, default=0) + 1)
        )
    )

    def add_partition_offset(name: str, partition_totals: Sequence[int]) -> Column:
        return col(name) + get(
            long_array(accumulate(partition_totals, initial=0)), col("range")
        )

    global_sums = {
        field.name: add_partition_offset(field.name, sums)
        for field, sums in zip(sum_fields, (counts, weights))
    }
    return local_sums_df.withColumns(global_sums).drop("range"), sum(weights)
