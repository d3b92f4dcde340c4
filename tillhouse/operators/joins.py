"""Lookup joins that broadcast when the measured size allows it and mitigate key skew otherwise."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    octet_length,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tillhouse.sources.scratch import materialize_with_metrics

# Maximum broadcast size, measured from the actual rows.
BROADCAST_BYTES = 128 * 2**20
# A single task can comfortably process a key with up to this many rows.
HOT_KEY_ROWS = 50_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named key columns using null-safe equality. Output keys come from `left`."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_back(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    weight: str = "weight",
    stored: bool = False,
) -> DataFrame:
    """Left-join the value columns of a per-key `summary` back onto `rows`.

    This replaces a window partitioned by the key, which would send all of a key's rows to one task.
    `summary` has one row per key, and its `weight` column holds that key's row count in `rows`.
    It may omit keys that are not hot.

    A summary that fits in `BROADCAST_BYTES` is broadcast. Otherwise only the hottest keys are, as many
    as are guaranteed to fit. Their rows are then already matched, so they are salted with a row hash in
    the shuffle join for the remaining keys. If `rows` is `stored`, and therefore cheap to scan
    twice, rows with the hottest keys bypass that shuffle entirely.
    """
    row_bytes = estimate_row_bytes(summary)
    summary, metrics = materialize_with_metrics(
        summary,
        bytes=F.sum(row_bytes),
        widest=F.max(row_bytes),
        rows=F.sum(weight),
        heaviest=F.max(weight),
    )
    lookup = summary.drop(weight)
    if (metrics["bytes"] or 0) <= BROADCAST_BYTES:
        return null_safe_join(rows, broadcast(lookup), keys, "left")

    # Fewer than n keys can each hold more than 1/n of all rows.
    max_broadcast_keys = max(1, BROADCAST_BYTES // metrics["widest"])
    hot_threshold = max(HOT_KEY_ROWS, metrics["rows"] // max_broadcast_keys)
    if stored:
        weight_threshold = _hot_key_threshold(summary, weight)
        if weight_threshold <= hot_threshold and weight_threshold < metrics["heaviest"]:
            return _broadcast_join_hot_keys(
                rows, summary, keys, weight, weight_threshold
            )
    if metrics["heaviest"] <= hot_threshold:
        return null_safe_join(rows, lookup.hint("merge"), keys, "left")
    return _skew_join_lookup(
        rows, lookup, summary.filter(col(weight) > hot_threshold), keys
    )


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join like `join_back`, for a lookup table without per-key row counts.

    If the table is too large to broadcast, the rows are counted per key first. This identifies the hot
    keys and prunes the table to the referenced entries, which are often small enough to broadcast.
    A stream cannot be counted up front, so it falls back to a plain shuffle join.
    """
    lookup, can_broadcast = _fits_broadcast(lookup)
    if can_broadcast:
        return null_safe_join(rows, broadcast(lookup), keys, "left")
    if rows.isStreaming:
        return null_safe_join(rows, lookup.hint("merge"), keys, "left")
    key_counts = rows.groupBy(*keys).agg(count("*").alias("_weight"))
    weighted_lookup = null_safe_join(
        key_counts, lookup.withColumn("_listed", lit(True)).hint("merge"), keys, "left"
    )
    matched_or_hot = weighted_lookup.filter(
        col("_listed") | (col("_weight") > HOT_KEY_ROWS)
    )
    return join_back(rows, matched_or_hot.drop("_listed"), keys, "_weight")


def skew_safe_semi_join(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key occurs in `keys_df`, using a semi join that tolerates hot keys."""
    key_flags = keys_df.select(*keys).distinct().withColumn("_wanted", lit(True))
    return join_lookup(rows, key_flags, keys).filter("_wanted").drop("_wanted")


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose key is not in `keys_df` if its keys can be broadcast; otherwise return all rows.

    This is a best-effort way to reduce a later shuffle's input, so correctness must not depend on it.
    """
    keys_df, can_broadcast = _fits_broadcast(keys_df.select(*keys).distinct())
    return (
        null_safe_join(rows, broadcast(keys_df), keys, "left_semi")
        if can_broadcast
        else rows
    )


def _fits_broadcast(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether it is within the broadcast limit."""
    df, metrics = materialize_with_metrics(df, bytes=F.sum(estimate_row_bytes(df)))
    return df, (metrics["bytes"] or 0) <= BROADCAST_BYTES


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's memory footprint in a hash table, in bytes."""
    varlen_cols = [
        col(f.name)
        for f in df.schema
        if isinstance(f.dataType, StringType | BinaryType)
    ]
    nested_cols = [
        to_json(f.name) for f in df.schema if not isinstance(f.dataType, AtomicType)
    ]
    lengths = (
        coalesce(octet_length(column), lit(0)) for column in varlen_cols + nested_cols
    )
    return reduce(add, lengths, lit(16 * len(df.columns)).cast("long"))


def _hot_key_threshold(summary: DataFrame, weight: str) -> int:
    """Return a weight above which keys use at most half the broadcast limit. Collects only eight buckets per power of two."""
    histogram = (
        summary.groupBy(floor(8 * log2(weight)))
        .agg(F.max(weight), F.sum(estimate_row_bytes(summary)))
        .collect()
    )
    weights, sizes = zip(*sorted((bucket[1:] for bucket in histogram), reverse=True))
    return next(
        max_weight
        for max_weight, total_bytes in zip(weights, accumulate(sizes))
        if total_bytes > BROADCAST_BYTES / 2
    )


def _broadcast_join_hot_keys(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    weight: str,
    weight_threshold: int,
) -> DataFrame:
    """Broadcast the hot keys twice: to join their rows, and to select the remaining rows for a sort-merge join."""
    is_hot = col(weight) > weight_threshold
    hot_lookup = broadcast(summary.filter(is_hot).drop(weight))
    cold_lookup = summary.filter(~is_hot).drop(weight)
    cold_rows = null_safe_join(rows, hot_lookup, keys, "left_anti")
    return null_safe_join(rows, hot_lookup, keys).unionByName(
        null_safe_join(cold_rows, cold_lookup.hint("merge"), keys, "left")
    )


def _skew_join_lookup(
    rows: DataFrame, lookup: DataFrame, hot: DataFrame, keys: Sequence[str]
) -> DataFrame:
    value_cols = [name for name in lookup.columns if name not in keys]
    hot_lookup = hot.select(*keys, struct(*value_cols).alias("_hot"))
    shuffle_lookup = lookup.select(
        *keys, xxhash64(*keys).alias("_route"), struct(*value_cols).alias("_other")
    )
    salt = when(col("_hot").isNull(), xxhash64(*keys)).otherwise(
        xxhash64(*rows.columns)
    )
    salted = null_safe_join(rows, broadcast(hot_lookup), keys, "left").withColumn(
        "_route", salt
    )
    joined = null_safe_join(
        salted, shuffle_lookup.hint("merge"), [*keys, "_route"], "left"
    )
    matched_values = coalesce("_hot", "_other")
    return joined.select(
        *rows.columns, *[matched_values[name].alias(name) for name in value_cols]
    )
