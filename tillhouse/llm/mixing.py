"""Mix sources to target weights by sampling whole documents that fill each source's token budget exactly.

Documents of equal length are interchangeable within a budget, so allocation needs only a histogram
of document lengths per source. Its size is bounded by the longest document, however large the source.
A bounded knapsack decides how many documents of each length to sample, and a seeded hash order decides
which ones. Cutoffs in that order are computed on a narrow projection of sampling keys, so each document
only compares its own hash (`draw`) with the cutoff for its source and length.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    shiftright,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tillhouse.llm.frames import (
    unique_column_name,
    lookup_join,
    skew_join,
    materialize_and_count,
    with_prefix_sums,
)
from tillhouse.llm.texts import text_bytes, word_count
from tillhouse.sources.scratch import store

# Tokens of each budget that the knapsack solver fills. The rest is sampled proportionally from all lengths.
KNAPSACK_TOKENS = 2**16
# Leading hash bits that determine a document's bucket (`lot`). Only one bucket per source and length is ranked.
_BUCKET_BITS = 12
_LENGTH_KEYS = ("source", "size")


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add a `mix` struct: the document's `size` in words, its `source_size` and `target`, and the `copies` to emit.

    `weights` is either a mapping from source to weight, where unlisted sources get 0, or a list that
    is cycled over the sources in code-point order. The total budget is `budget_share` of all words.
    Each target is capped at `max_epochs` times the source's size, and the excess is redistributed by
    weight. Each source is repeated for as many full epochs as fit. Sampled documents then fill the
    remainder exactly, or as closely as their lengths allow.

    Null is treated as a regular source and sorts last. Null and empty texts have size 0 and are only
    included in full epochs. Duplicate rows count as separate documents. The result is deterministic
    for the same seed and rows regardless of partitioning; rows with the same source, id and text are
    interchangeable. Texts are never truncated, and empty input produces empty output.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_epochs < 1
    ):
        raise ValueError(
            "give weights and a budget that are not negative, and allow one epoch at least"
        )
    length_col, hash_col, quota_col = (
        unique_column_name(docs, name) for name in ("length", "draw", "quota")
    )
    hashed_docs = docs.withColumns(
        {
            length_col: struct(
                col("source").cast("string").alias("source"), word_count().alias("size")
            ),
            hash_col: xxhash64(lit(seed), "doc_id", text_bytes()),
        }
    )

    def select_sampling_keys(df: DataFrame) -> DataFrame:
        return df.select(f"{length_col}.*", col(hash_col).alias("draw"))

    def with_mix(
        df: DataFrame, sampling_keys: DataFrame, allocations: DataFrame
    ) -> DataFrame:
        cutoffs, n_split_ties = materialize_and_count(
            _compute_sampling_cutoffs(sampling_keys, allocations), expr("chosen < tied")
        )
        quotas = cutoffs.select(
            struct(*_LENGTH_KEYS).alias(length_col),
            struct(*cutoffs.drop(*_LENGTH_KEYS).columns).alias(quota_col),
        )
        df = lookup_join(df, quotas, [length_col], "left")
        quota = col(quota_col)
        copies = (
            quota["epochs"]
            + (col(hash_col) <= quota["cut"]).eqNullSafe(True).cast("int")
        ).cast("int")
        mix = struct(
            f"{length_col}.size",
            f"{quota_col}.source_size",
            f"{quota_col}.target",
            copies.alias("copies"),
        )
        if not n_split_ties:
            return df.withColumn("mix", mix)
        # When a cutoff falls among duplicate rows, break the tie by rehashing each row with a unique id.
        needs_tiebreak = (
            (col(hash_col) == quota["cut"]) & (quota["chosen"] < quota["tied"])
        ).eqNullSafe(True)
        tied_rows = store(
            df.filter(needs_tiebreak)
            .drop(quota_col)
            .withColumn(hash_col, xxhash64(monotonically_increasing_id()))
        )
        resampled = with_mix(
            tied_rows,
            select_sampling_keys(tied_rows),
            cutoffs.filter("chosen < tied").drop("cut", "tied"),
        )
        return df.filter(~needs_tiebreak).withColumn("mix", mix).union(resampled)

    sampling_keys = store(select_sampling_keys(hashed_docs))
    length_counts = store(sampling_keys.groupBy(*_LENGTH_KEYS).count())
    source_targets = _targets(length_counts, weights, budget_share, max_epochs)
    allocations = store(
        _allocate_budgets(skew_join(length_counts, source_targets, ["source"]), seed)
    )
    return with_mix(hashed_docs, sampling_keys, allocations).drop(
        length_col, hash_col, quota_col
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row unchanged, repeated by the number of copies that `plan_mix` assigns to it."""
    backup_col = unique_column_name(docs, "own_mix")
    planned = plan_mix(
        docs.withColumnRenamed("mix", backup_col),
        weights,
        budget_share,
        max_epochs,
        seed,
    )
    repeated = planned.withColumn(
        "mix", explode(array_repeat(lit(0), col("mix.copies")))
    )
    return repeated.drop("mix").toDF(*docs.columns)


def fill_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents of each size to select so that their sizes sum to the budget.

    `sizes` must be positive and ascending. All but `KNAPSACK_TOKENS` of the budget is filled by
    sampling the same fraction of every length, which preserves the source's length distribution.
    Budgets up to that size are filled by the knapsack solver alone.
    """
    fraction = max(budget - KNAPSACK_TOKENS, 0) / max(int(sizes @ counts), 1)
    selected = np.zeros(len(sizes), np.int64)
    carry = 0.0
    for size_index in reversed(range(len(sizes))):
        carry += fraction * sizes[size_index] * counts[size_index]
        selected[size_index] = min(counts[size_index], carry // sizes[size_index])
        carry -= selected[size_index] * sizes[size_index]
    return selected + _bounded_knapsack(
        sizes, counts - selected, budget - int(sizes @ selected), seed
    )


def _bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the counts per size whose total size is closest to the budget, preferring the smaller total on ties."""
    capacity = budget + min(budget, int(sizes.max(initial=0)))
    # Binary splitting: bundles of 1, 2, 4, ... documents can represent any count of a given size.
    bundles = []
    for size_index, available in enumerate(
        np.minimum(counts, capacity // sizes).tolist()
    ):
        for power in range(available.bit_length()):
            bundles.append((size_index, min(2**power, available - 2**power + 1)))
    np.random.default_rng(seed % 2**64).shuffle(bundles)

    is_reachable = np.zeros(capacity + 1, bool)
    last_bundle = np.zeros(capacity + 1, np.int32)
    is_reachable[0] = True
    for bundle_index, (size_index, count) in enumerate(bundles):
        if is_reachable[budget]:
            break
        weight = sizes[size_index] * count
        new_totals = (
            np.flatnonzero(is_reachable[:-weight] & ~is_reachable[weight:]) + weight
        )
        is_reachable[new_totals], last_bundle[new_totals] = True, bundle_index

    reachable_totals = np.flatnonzero(is_reachable)
    total = reachable_totals[np.argmin(np.abs(reachable_totals - budget))]
    selected = np.zeros(len(sizes), np.int64)
    while total:
        size_index, count = bundles[last_bundle[total]]
        selected[size_index] += count
        total -= sizes[size_index] * count
    return selected


def _targets(
    length_counts: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget_share: float,
    max_epochs: int,
) -> DataFrame:
    """Return (source, source_size, target), allocating the budget by water-filling.

    The number of words per unit of weight is increased until no additional source reaches its cap.
    """
    source_sizes = length_counts.groupBy("source").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    sources, total_words = with_prefix_sums(
        source_sizes, [col("source").asc_nulls_last()], "source_size"
    )
    weight = _weight(weights)
    cap = col("source_size") * max_epochs
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight > cap
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.select(
                "source",
                "source_size",
                least(weight * words_per_weight, cap).alias("target"),
            )
        words_per_weight = max(
            words_per_weight,
            (budget_share * total_words - capped_words) / uncapped_weight,
        )
        prev_n_capped = n_capped


def _weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return get(
            lit([float(weight) for weight in weights]),
            (col("rows_before") % len(weights)).cast("int"),
        )
    source_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    lookup = map_from_arrays(
        lit(list(source_weights)), lit(list(source_weights.values()))
    ).cast("map<string,double>")
    fallback_weight = when(
        col("source").isNull(), float(weights.get(None, 0))
    ).otherwise(0.0)
    return coalesce(try_element_at(lookup, col("source")), fallback_weight)


def _allocate_budgets(length_counts: DataFrame, seed: int) -> DataFrame:
    """For each source and length, compute the full `epochs` and the number of documents `chosen` for an extra copy."""

    def allocate_source(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        sizes = histogram["size"].to_numpy()
        counts = histogram["count"].to_numpy()
        epochs, remainder = divmod(
            round(histogram["target"][0].as_py()),
            max(histogram["source_size"][0].as_py(), 1),
        )
        selected = np.zeros(len(sizes), np.int64)
        selected[sizes > 0] = fill_budget(
            sizes[sizes > 0], counts[sizes > 0], remainder, seed
        )
        passthrough_cols = {
            name: histogram[name]
            for name in ("source", "size", "source_size", "target")
        }
        return pa.table(
            passthrough_cols
            | {"epochs": np.full(len(sizes), epochs), "chosen": selected}
        )

    schema = "source string, size long, source_size long, target double, epochs long, chosen long"
    return length_counts.groupBy("source").applyInArrow(allocate_source, schema)


def _compute_sampling_cutoffs(
    sampling_keys: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Add the largest selected hash for each source and length as `cut`.

    `tied` is the number of documents with that hash, and `chosen` is how many of them to select.
    """

    def find_cutoff_rows(counts: DataFrame, order_col: str) -> DataFrame:
        preceding_count = F.sum("count").over(
            Window.partitionBy(*_LENGTH_KEYS).orderBy(order_col)
        ) - col("count")
        return counts.withColumn("chosen", col("chosen") - preceding_count).filter(
            "chosen BETWEEN 1 AND count"
        )

    sampling_keys = sampling_keys.withColumn(
        "lot", shiftright("draw", 64 - _BUCKET_BITS)
    )
    bucket_counts = skew_join(
        sampling_keys.groupBy(*_LENGTH_KEYS, "lot").count(),
        allocations.select(*_LENGTH_KEYS, "chosen"),
        _LENGTH_KEYS,
    )
    cutoff_buckets = store(find_cutoff_rows(bucket_counts, "lot").drop("count"))
    hash_counts = (
        lookup_join(sampling_keys, cutoff_buckets, [*_LENGTH_KEYS, "lot"])
        .groupBy(*_LENGTH_KEYS, "chosen", "draw")
        .count()
    )
    cutoffs = find_cutoff_rows(hash_counts, "draw").withColumnsRenamed(
        {"draw": "cut", "count": "tied"}
    )
    return skew_join(allocations.drop("chosen"), cutoffs, _LENGTH_KEYS, "left")
