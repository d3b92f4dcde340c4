"""Key range predicates that enable data skipping when scanning sorted files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, left, lit, sequence

from tillhouse.operators.ranking import top_per_group

MAX_RANGES = 64
_MAX_PREFIX_LENGTH = 16


def key_range_predicate(keys_df: DataFrame, key: str) -> Column:
    """Build a Parquet pushdown predicate that matches every string key in `keys_df`, with few false positives.

    The keys are grouped by the longest prefix that yields at most `MAX_RANGES` groups. A dense run of
    new keys thus becomes a few ranges, while an isolated old key gets its own range.
    """
    distinct_keys = keys_df.select(key).dropna().distinct()
    prefixes = distinct_keys.withColumn(
        "length", explode(sequence(lit(0), lit(_MAX_PREFIX_LENGTH)))
    )
    prefix_ranges = prefixes.groupBy("length", left(key, "length")).agg(
        F.min(key).alias("low"), F.max(key).alias("high")
    )
    ranges_by_length: dict[int, list[tuple[str, str]]] = {}
    for row in top_per_group(
        prefix_ranges, ["length"], ["low"], MAX_RANGES + 1
    ).collect():
        ranges_by_length.setdefault(row.length, []).append((row.low, row.high))
    valid_lengths = [
        length
        for length, ranges in ranges_by_length.items()
        if len(ranges) <= MAX_RANGES
    ]
    return (
        _in_ranges(key, sorted(ranges_by_length[max(valid_lengths)]))
        if valid_lengths
        else lit(False)
    )


def _in_ranges(key: str, ranges: list[tuple[str, str]]) -> Column:
    """Build a binary search over sorted ranges as nested comparisons."""
    in_bounds = col(key).between(ranges[0][0], ranges[-1][1])
    mid = len(ranges) // 2
    return (
        in_bounds & (_in_ranges(key, ranges[:mid]) | _in_ranges(key, ranges[mid:]))
        if mid
        else in_bounds
    )
