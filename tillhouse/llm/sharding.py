"""Hilbert curve sharding, which enables file skipping for filters on any of several metadata columns.

Each dimension is quantised into cells with roughly equal row counts. Rows are sorted by their cell's
Hilbert index, which preserves locality in every dimension, and split into contiguous ranges.
"""

from collections.abc import Callable, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    floor,
    get,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tillhouse.llm.frames import unique_column_name, long_array, with_prefix_sums
from tillhouse.llm.texts import text_bytes
from tillhouse.operators.placement import task_count
from tillhouse.sources.scratch import store

# Storage overhead per record in bytes, in addition to its text.
RECORD_OVERHEAD = 16

_SORT_KEY_DTYPE = np.dtype(
    [("curve_index", np.int64), ("tie", np.int64), ("copy", np.int64)]
)


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    num_shards: int,
    balance: Literal["bytes", "rows"] = "bytes",
    bits: int = 8,
    name: str = "placement",
) -> DataFrame:
    """Add a struct column `name` with each row's byte `size`, `curve_index`, `shard` and 0-based `slot` in the shard.

    Each dimension has 2**bits cells. Numeric dimensions sort numerically and all others as strings.
    Balancing by `bytes` keeps each shard's deviation from the mean size below the size of the largest
    row, and may leave a shard empty. Balancing by `rows` gives row counts that differ by at most one.

    Nulls fall in a dimension's lowest cell, and a null text counts only the record overhead. Rows in a
    cell are ordered by a hash of doc_id and text, so hot values are split like any other. Duplicate rows
    get distinct slots, and heavily duplicated rows are spread across tasks. Empty input gives empty output.
    """
    if num_shards < 1 or balance not in ("bytes", "rows"):
        raise ValueError("ask for one shard at least, balanced by 'bytes' or 'rows'")
    if not 1 <= bits <= 16 or not 0 < bits * len(dimensions) <= 62:
        raise ValueError("give dimensions of 1 to 16 bits each, and 62 bits in all")
    dimension_cols = [_normalize_dimension(docs, dimension) for dimension in dimensions]
    size = length(text_bytes()).cast("long") + RECORD_OVERHEAD
    key_col, partition_col, offset_col = (
        unique_column_name(docs, column)
        for column in ("curve_key", "piece", "piece_start")
    )
    keyed_df = docs.withColumn(
        key_col,
        struct(
            _curve_index(
                dimension_cols,
                _compute_cell_boundaries(docs, dimension_cols, 2**bits),
                bits,
            ).alias("curve_index"),
            xxhash64("doc_id", text_bytes()).alias("tie"),
            lit(0).cast("long").alias("copy"),
            size.alias("size"),
            (size if balance == "bytes" else lit(1)).cast("long").alias("weight"),
        ),
    )

    # Sort only the keys first to get range partitions of equal byte size, one per task, and the
    # start offset of each partition and shard. The full documents are then shuffled only once.
    sorted_keys_df, total_weight, lower_bounds = _sort_keys_with_prefix_sums(
        keyed_df, key_col, balance
    )
    if len(set(lower_bounds)) < len(lower_bounds):
        # Duplicates of one row fill entire partitions. Give them unique IDs and materialize to keep the IDs stable.
        keyed_df = store(
            keyed_df.withColumn(
                key_col, col(key_col).withField("copy", monotonically_increasing_id())
            )
        )
        sorted_keys_df, total_weight, lower_bounds = _sort_keys_with_prefix_sums(
            keyed_df, key_col, balance
        )
    num_partitions = max(len(lower_bounds), 1)
    get_partition_id = _make_range_partitioner(lower_bounds)
    start_offset = F.min(struct("rows_before", "weight_before")).alias(offset_col)
    offsets_df = (
        sorted_keys_df.withColumn(partition_col, get_partition_id("key"))
        .groupBy(partition_col)
        .agg(start_offset)
    )

    def get_shard_id(weight_before: Column, weight: Column) -> Column:
        """Return the shard that contains the midpoint of the row's cumulative weight range."""
        scaled_midpoint = (2 * weight_before + weight).cast(
            "decimal(24,0)"
        ) * num_shards
        return call_function(
            "div", scaled_midpoint, lit(max(2 * total_weight, 1))
        ).cast("int")

    shard_offsets = dict(
        sorted_keys_df.groupBy(get_shard_id(col("weight_before"), col("weight")))
        .min("rows_before")
        .collect()
    )
    running_window = (
        Window.partitionBy(partition_col)
        .orderBy(key_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    weight = col(key_col)["weight"]
    shard = get_shard_id(
        col(offset_col)["weight_before"] + F.sum(weight).over(running_window) - weight,
        weight,
    )
    shard_offset = get(
        long_array(shard_offsets.get(shard_id, 0) for shard_id in range(num_shards)),
        shard,
    )
    slot = (
        col(offset_col)["rows_before"]
        + row_number().over(running_window)
        - 1
        - shard_offset
    )
    placement = struct(
        f"{key_col}.size",
        f"{key_col}.curve_index",
        shard.alias("shard"),
        slot.alias("slot"),
    )
    partitioned_df = keyed_df.withColumn(
        partition_col, get_partition_id(key_col)
    ).repartitionById(num_partitions, partition_col)
    return (
        partitioned_df.join(broadcast(offsets_df), partition_col, "left")
        .withColumn(name, placement)
        .drop(key_col, partition_col, offset_col)
    )


def write_shards(
    sharded_df: DataFrame,
    path: str,
    shard_col: str = "placement.shard",
    slot_col: str = "placement.slot",
) -> None:
    """Write one Parquet file per shard, sorted by slot, under `shard=N` in a new directory.

    Readers can skip files using Parquet's min/max column statistics.
    """
    partitioned_df = sharded_df.withColumn("shard", col(shard_col)).repartitionById(
        task_count(sharded_df), "shard"
    )
    partitioned_df.sortWithinPartitions("shard", slot_col).write.partitionBy(
        "shard"
    ).parquet(path)


def build_shard_manifest(sharded_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return per-shard statistics for file pruning: `rows`, `bytes`, and each column's `least` and `greatest` value."""
    return sharded_df.groupBy(col("placement.shard").alias("shard")).agg(
        F.count("*").alias("rows"),
        F.sum("placement.size").alias("bytes"),
        struct(*[F.min(name).alias(name) for name in columns]).alias("least"),
        struct(*[F.max(name).alias(name) for name in columns]).alias("greatest"),
    )


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of cell coordinates (Skilling, "Programming the Hilbert curve", 2004)."""
    axes = cells.astype(np.int64)
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= swap_mask | is_set * low_mask
            axis ^= swap_mask
    gray = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            gray = gray << 1 | axis >> level & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray


def _sort_keys_with_prefix_sums(
    keyed_df: DataFrame, key_col: str, balance: str
) -> tuple[DataFrame, int, list[tuple]]:
    """Return the keys with prefix sums, their total weight, and the lower bound of each byte-balanced partition."""
    keys_df = store(
        keyed_df.select(
            col(key_col).alias("key"), f"{key_col}.size", f"{key_col}.weight"
        )
    )
    sorted_keys_df, total_weight = with_prefix_sums(keys_df, ["key"], "weight")
    byte_sums_df, total_bytes = (
        (sorted_keys_df, total_weight)
        if balance == "bytes"
        else with_prefix_sums(keys_df, ["key"], "size")
    )
    by_partition = byte_sums_df.groupBy(
        floor(col("weight_before") / max(total_bytes, 1) * task_count(keyed_df))
    )
    return (
        sorted_keys_df,
        total_weight,
        sorted(
            min_key[: len(_SORT_KEY_DTYPE)]
            for _, min_key in by_partition.agg(F.min("key")).collect()
        ),
    )


def _make_range_partitioner(lower_bounds: list[tuple]) -> Callable[[str], Column]:
    bounds = np.array(lower_bounds[1:], _SORT_KEY_DTYPE)

    @arrow_udf("int")
    def get_partition_id(keys: pa.Array) -> pa.Array:
        sort_keys = np.rec.fromarrays(
            [keys.field(name).to_numpy() for name in _SORT_KEY_DTYPE.names],
            dtype=_SORT_KEY_DTYPE,
        )
        return pa.array(bounds.searchsorted(sort_keys, "right"), pa.int32())

    return get_partition_id


def _normalize_dimension(docs: DataFrame, dimension: Column | str) -> Column:
    """Convert a dimension to a struct of `number` and `label`, so that all dimensions share one type."""
    value = col(dimension) if isinstance(dimension, str) else dimension
    is_numeric = isinstance(docs.select(value).schema[0].dataType, NumericType)
    number, label = (value, lit(None)) if is_numeric else (lit(None), value)
    return struct(
        coalesce(number.cast("double"), lit(-np.inf)).alias("number"),
        coalesce(label.cast("string"), lit("")).alias("label"),
    )


def _compute_cell_boundaries(
    docs: DataFrame, dimension_cols: list[Column], num_cells: int
) -> list[list[tuple]]:
    """Return the exact upper bounds of `num_cells` equal-frequency cells for each dimension."""
    counts_df = (
        docs.select(posexplode(array(*dimension_cols)).alias("axis", "value"))
        .groupBy("axis", "value")
        .count()
    )
    cumulative_df, total_count = with_prefix_sums(counts_df, ["axis", "value"], "count")
    num_rows = max(total_count // len(dimension_cols), 1)
    boundaries_crossed = expr(
        f"(weight_before + count) * {num_cells} DIV {num_rows} - weight_before * {num_cells} DIV {num_rows}"
    )
    boundaries = [[] for _ in dimension_cols]
    boundaries_df = cumulative_df.select(
        "rows_before", "axis", "value", boundaries_crossed.alias("cells")
    ).filter("cells > 0")
    for _, axis, value, count in sorted(boundaries_df.collect()):
        boundaries[axis] += [tuple(value)] * count
    return boundaries


def _curve_index(
    dimension_cols: list[Column], boundaries: list[list[tuple]], bits: int
) -> Column:
    def assign_cells(column: pa.StructArray, upper_bounds: list[tuple]) -> np.ndarray:
        """Map each value to its cell, using the middle cell for a value that spans several."""
        field_index = int(any(label for _, label in upper_bounds))
        values = column.field(field_index).to_numpy(zero_copy_only=False)
        sorted_bounds = np.array(
            [bound[field_index] for bound in upper_bounds], values.dtype
        )
        return (
            sorted_bounds.searchsorted(values)
            + sorted_bounds.searchsorted(values, "right")
        ) // 2

    @arrow_udf("long")
    def compute_curve_index(*columns: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(
                np.stack([assign_cells(*axis) for axis in zip(columns, boundaries)]),
                bits,
            )
        )

    return compute_curve_index(*dimension_cols)
