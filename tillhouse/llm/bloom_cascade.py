"""Exact membership testing without a join, using a Bloom filter cascade (Larisch et al., "CRLite", 2017).

The first filter contains the lookup keys. The second contains the first filter's false positives
among all other corpus keys, the third contains the lookup keys that pass the second, and so on
until a level has no false positives. For any corpus key, the first level that rejects it determines
its membership. The cascade uses a few bits per lookup key, regardless of key length.
"""

from collections.abc import Iterator
from math import ceil, log, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    bit_or,
    bool_or,
    col,
    concat,
    count_if,
    explode,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

from tillhouse.llm import arrays
from tillhouse.llm.frames import unique_column_name, materialize_and_count
from tillhouse.sources.scratch import store

# Approximate number of lookup keys per cascade, at no more than 64 bits each. Larger key sets are
# hash-partitioned into several cascades, which are applied sequentially.
KEYS_PER_CASCADE = 8_000_000

# A Bloom filter's bit array as 64-bit words, and the number of probes per key.
BloomLevel = tuple[np.ndarray, int]


def with_matched_keys(
    rows: DataFrame, keys_col: str, lookup_df: DataFrame, name: str
) -> DataFrame:
    """Add column `name` with the strings in array column `keys_col` that appear in the single-column `lookup_df`.

    Only the 128-bit hashes of distinct keys are shuffled, to build the cascade. The input rows are
    not shuffled, so any number of them may share a key. Null keys never match.
    """
    corpus_keys_df = rows.select(
        explode(keys_col).alias("key"), lit(True).alias("is_used")
    )
    all_keys_df = corpus_keys_df.union(
        lookup_df.toDF("key").withColumn("is_used", lit(False))
    ).dropna()
    universe_df = all_keys_df.groupBy(_hash_key(col("key")).alias("hash")).agg(
        bool_or("is_used").alias("is_used"), bool_or(~col("is_used")).alias("is_listed")
    )
    universe_df, n_matched = materialize_and_count(
        universe_df.filter("is_used").drop("is_used"), col("is_listed")
    )

    n_parts = max(ceil(n_matched / KEYS_PER_CASCADE), 1)
    matches_col = unique_column_name(rows, "found")
    rows = rows.withColumn(matches_col, array().cast("array<string>"))
    for part in range(n_parts):
        levels = build_cascade(
            universe_df.filter(pmod("hash.low", lit(n_parts)) == part)
        )
        cascade = rows.sparkSession.sparkContext.broadcast(levels)
        matched_keys = _filter_member_keys(
            cascade, array_compact(keys_col), part, n_parts
        )
        rows = (store(rows) if part else rows).withColumn(
            matches_col, concat(matches_col, matched_keys)
        )
    return (
        rows.drop(name).withColumnRenamed(matches_col, name)
        if name != matches_col
        else rows
    )


def build_cascade(universe_df: DataFrame) -> list[BloomLevel]:
    """Build the filter levels that encode `is_listed` for every distinct `hash` in the materialized `universe_df`."""
    levels: list[BloomLevel] = []
    remaining_df = universe_df
    while True:
        is_included = col("is_listed") == (len(levels) % 2 == 0)
        n_keys, n_excluded = remaining_df.agg(
            count_if(is_included), count_if(~is_included)
        ).first()
        if not n_keys:
            return levels
        # The first level's false positive rate minimizes total size. Later levels trade a few bits for fewer passes.
        fpr = (
            min(n_keys / (sqrt(2) * max(n_excluded, 1)), 2**-4) if not levels else 2**-6
        )
        level = _build_bloom_filter(
            remaining_df.filter(is_included),
            n_keys,
            ceil(-log2(max(fpr, 2**-32))),
            len(levels),
        )
        remaining_df = _apply_bloom_filter(remaining_df, level, len(levels))
        levels.append(level)


def is_member(levels: list[BloomLevel], hashes: pa.StructArray) -> np.ndarray:
    """Return a membership mask for the hashes. A key is a member if it passes an odd number of levels."""
    candidates = np.arange(len(hashes))
    is_listed = np.zeros(len(hashes), bool)
    for depth, level in enumerate(levels):
        candidates = candidates[_might_contain(level, hashes.take(candidates), depth)]
        is_listed[candidates] = depth % 2 == 0
    return is_listed


def _hash_key(key: Column) -> Column:
    return struct(
        xxhash64(lit(0), key).alias("low"), xxhash64(lit(1), key).alias("high")
    )


def _probe_positions(
    hashes: pa.StructArray, words: int, n_probes: int, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every key's word index and bit mask for each probe. Probes are seeded by depth so that levels differ."""
    low, high = (field.to_numpy().view(np.uint64) for field in hashes.flatten())
    state = arrays.mix(low + np.uint64(depth)) ^ high
    for _ in range(n_probes):
        state = arrays.mix(state)
        yield (state >> np.uint64(6)) % np.uint64(words), np.uint64(1) << (
            state & np.uint64(63)
        )


def _might_contain(level: BloomLevel, hashes: pa.StructArray, depth: int) -> np.ndarray:
    words, n_probes = level
    return np.all(
        [
            words[idx] & mask
            for idx, mask in _probe_positions(hashes, len(words), n_probes, depth)
        ],
        axis=0,
    )


def _build_bloom_filter(
    keys_df: DataFrame, count: int, n_probes: int, depth: int
) -> BloomLevel:
    """Build a partial Bloom filter per partition, then merge them with a bitwise OR grouped by word index."""
    n_words = ceil(count * n_probes / log(2) / 64)

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_words = np.zeros(n_words, np.uint64)
        for batch in batches:
            for idx, mask in _probe_positions(batch["hash"], n_words, n_probes, depth):
                np.bitwise_or.at(local_words, idx, mask)
        nonzero_indices = np.flatnonzero(local_words)
        yield pa.record_batch(
            {
                "word": nonzero_indices,
                "bits": local_words[nonzero_indices].view(np.int64),
            }
        )

    partial_df = keys_df.select("hash").mapInArrow(set_bits, "word long, bits long")
    merged = partial_df.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(n_words, np.uint64)
    words[merged["word"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
    return words, n_probes


def _apply_bloom_filter(keys_df: DataFrame, level: BloomLevel, depth: int) -> DataFrame:
    """Materialize the keys that pass this level's filter, including false positives."""
    broadcast_level = keys_df.sparkSession.sparkContext.broadcast(level)

    @arrow_udf("boolean")
    def passes_filter(hashes: pa.Array) -> pa.Array:
        return pa.array(_might_contain(broadcast_level.value, hashes, depth))

    return store(keys_df.filter(passes_filter("hash")))


def _filter_member_keys(
    cascade: Broadcast, keys: Column, part: int, n_parts: int
) -> Column:
    """Filter each array to the keys that fall in hash partition `part` and are members of its cascade."""

    @arrow_udf("array<string>")
    def filter_members(key_lists: pa.Array, hash_lists: pa.Array) -> pa.Array:
        hashes = hash_lists.flatten()
        is_listed = is_member(cascade.value, hashes) & (
            hashes.field("low").to_numpy() % n_parts == part
        )
        counts = np.bincount(
            arrays.lengths_to_run_ids(arrays.list_lengths(key_lists))[is_listed],
            minlength=len(key_lists),
        )
        return arrays.lists(counts, key_lists.flatten().filter(is_listed))

    return filter_members(keys, transform(keys, _hash_key))
