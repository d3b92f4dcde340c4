"""Substring deduplication using distributed prefix doubling over a sparse suffix array.

Ranking a suffix at every byte would shuffle many times the corpus size in each pass. Instead, suffixes
are sampled by their leading bytes (closed syncmers, Edgar 2021), so identical passages get the same
samples regardless of position, and the gap between samples is bounded. Each window of `min_length`
bytes is assigned to the first sampled suffix in it.

1. Spark sorts and ranks the suffixes by their leading bytes, then by pairs of ranks at offsets of
   1, 2, 4, ... samples (Manber and Myers 1993). A suffix is finished once it is unique, or once its
   rank covers its core: the prefix through the last sample that all its windows contain.
2. Suffixes that are still tied have the same core. Comparing their flanks, the few bytes on either
   side of the core, determines exactly which of their windows repeat.

Identical texts are deduplicated first, as are suffixes of one text that have identical windows, such
as in a line repeated a million times. Sampling causes no false negatives. Leading bytes and flanks are
compared by 64-bit hashes, so a false positive requires two windows that differ only where hashes collide.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    first,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm import arrays
from tillhouse.llm.frames import (
    distinct_texts,
    unique_column_name,
    skew_join,
    materialize_and_count,
)
from tillhouse.llm.texts import Texts, map_texts, text_bytes, text_digest
from tillhouse.operators.expand import with_pushdown_barrier
from tillhouse.sources.scratch import store, materialize_and_clean_up
from tillhouse.sources.tables import union_all

# Larger groups of tied suffixes are split into parts of about this size, then compared within and across parts.
PART_SIZE = 2048

_GRAM = 8
# Maximum samples per core. Only periodic text has more in a window; the remaining bytes go in the flanks.
_CORE_SAMPLES = 16
_SPANS = "array<struct<start:long,stop:long>>"
_SAMPLE = f"struct<suffixes:array<struct<start:int,samples:int,seed:long,is_echo:boolean>>,echoes:{_SPANS}>"
_FLANKS = (
    "array<struct<core:long,ties:long,start:int,lead:int,windows:int,flank:binary>>"
)
_MATCHES = "text_id long, start long, stop long, core long, window long"
_REPEATS = f"struct<spans:{_SPANS},kept:binary>"


@dataclass(frozen=True)
class _SamplingParams:
    """Suffix sampling parameters derived from the minimum repeat length."""

    min_length: int

    @property
    def stride(self) -> int:
        """The number of consecutive positions guaranteed to contain a sampled suffix."""
        return self.min_length // 4

    @property
    def seed(self) -> int:
        """The length in bytes of the prefix that determines whether a suffix is sampled, and its initial rank."""
        return self.stride + _GRAM

    def suffixes(
        self, texts: Texts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each sampled suffix's start, first window start, text index, and index of its last core sample."""
        gram_hashes = (
            (texts.octets() * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
        ).astype(np.uint32)
        rolling_min, width = gram_hashes, 1
        while width <= self.stride:
            step = min(width, self.stride + 1 - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        starts = np.flatnonzero(
            (rolling_min == gram_hashes[: len(rolling_min)])
            | (rolling_min == gram_hashes[self.stride :])
        )
        text_indices = arrays.lengths_to_run_ids(texts.count_per_text(starts))
        has_full_seed = starts + self.seed <= texts.offsets[text_indices + 1]
        starts = starts[has_full_seed]
        text_indices = text_indices[has_full_seed]
        core_limits = np.minimum(
            starts + self.min_length - self.stride + 1, texts.offsets[text_indices + 1]
        )
        core_stops = np.searchsorted(starts, core_limits - self.seed, "right")
        window_starts = np.where(
            arrays.run_start_mask(text_indices),
            texts.offsets[text_indices],
            np.roll(starts, 1) + 1,
        )
        return (
            starts,
            window_starts,
            text_indices,
            np.minimum(core_stops, np.arange(len(starts)) + _CORE_SAMPLES) - 1,
        )


def remove_repeats(docs: DataFrame, min_length: int = 400) -> DataFrame:
    """Add a `repeats` struct with each text's repeated byte `spans` and the bytes `kept` after removing them.

    A byte is removed if it lies in a substring of `min_length` bytes that also occurs elsewhere in the
    input, in the same text or another. All occurrences are removed, including overlapping ones. Spans are
    maximal, half-open and sorted. They use UTF-8 byte offsets and may split a character, so `kept` is binary.

    Nothing is removed from null, empty or shorter texts. Duplicate rows count as repeats of each other.
    Texts are never truncated or split, and empty input gives empty output.
    """
    if min_length < 4 * _GRAM:
        raise ValueError(f"min_length must be at least {4 * _GRAM}")
    digest_col = unique_column_name(docs, "digest")
    spans_col = unique_column_name(docs, "found")
    spans_df = materialize_and_clean_up(
        _find_repeated_spans, docs, _SamplingParams(min_length)
    ).toDF(digest_col, spans_col)
    joined_df = skew_join(
        docs.withColumn(digest_col, text_digest()), spans_df, [digest_col], "left"
    )
    return with_pushdown_barrier(
        joined_df, "repeats", map_texts(_remove_spans, _REPEATS, col(spans_col))
    ).drop(digest_col, spans_col)


def _find_repeated_spans(docs: DataFrame, sampling: _SamplingParams) -> DataFrame:
    """Return the `digest` of each text with repeats and the possibly overlapping `spans` that cover them."""
    eligible_df = docs.select(text_bytes().alias("text")).filter(
        length("text") >= sampling.min_length
    )
    suffixes = _build_sampled_suffixes(eligible_df, sampling)
    texts_df = suffixes.filter("ordinal = 0").select(
        col("position").alias("text_id"), "digest", "known"
    )

    tied_df = (
        _find_tied_suffixes(suffixes)
        .groupBy("text_id")
        .agg(collect_list("suffix").alias("tied"))
    )
    tied_texts_df = tied_df.join(texts_df.hint("merge"), "text_id").join(
        distinct_texts(eligible_df).hint("merge"), "digest"
    )
    flanks_df = tied_texts_df.select(
        "text_id",
        inline(map_texts(partial(_extract_flanks, sampling), _FLANKS, col("tied"))),
    )
    spans_df = _find_repeated_windows(flanks_df, sampling.min_length).unionByName(
        texts_df.select("text_id", inline("known"))
    )
    text_spans_df = spans_df.groupBy("text_id").agg(
        collect_list(struct("start", "stop")).alias("spans")
    )
    return text_spans_df.join(texts_df.hint("merge"), "text_id").select(
        "digest", "spans"
    )


def _build_sampled_suffixes(docs: DataFrame, sampling: _SamplingParams) -> DataFrame:
    """Return one row per sampled suffix of each distinct text, with consecutive `position` values.

    Duplicate suffixes (`is_echo`) have a null `ordinal`. On each text's first row, `known` holds the
    repeated spans already identified while deduplicating texts and suffixes.
    """
    sample = map_texts(partial(_sample_suffixes, sampling), _SAMPLE).alias("sample")
    sampled_df = docs.select(
        text_digest().alias("digest"), length("text").alias("length"), sample
    )
    distinct_df = sampled_df.groupBy("digest", "length").agg(
        count("*").alias("copies"), first("sample").alias("sample")
    )
    full_span = array(struct(lit(0), "length")).cast(_SPANS)
    known_spans = when(col("copies") > 1, full_span).otherwise(col("sample.echoes"))
    texts_df = distinct_df.select(
        "digest", known_spans.alias("known"), "sample.suffixes"
    )
    return store(
        texts_df.select(
            "digest", "known", posexplode("suffixes").alias("number", "suffix")
        ).select(
            monotonically_increasing_id().alias("position"),
            when(~col("suffix.is_echo"), col("number")).alias("ordinal"),
            "suffix.*",
            "digest",
            when(col("number") == 0, col("known")).alias("known"),
        )
    )


def _sample_suffixes(sampling: _SamplingParams, texts: Texts) -> pa.Array:
    """Return the sampled suffixes and the spans of those whose windows all match another suffix's in the same text.

    The first occurrence represents its duplicates, which are kept only if needed to complete a core.
    """
    starts, window_starts, text_indices, core_ends = sampling.suffixes(texts)
    seed_hashes = texts.hashes(starts, starts + sampling.seed)
    stops = starts + sampling.min_length
    candidates = np.flatnonzero(
        pd.Index(seed_hashes).duplicated(keep=False)
        & (stops <= texts.offsets[text_indices + 1])
    )
    context_hashes = pd.Index(
        texts.hashes(window_starts[candidates], stops[candidates])
        ^ arrays.mix(text_indices[candidates])
    )
    repeated = candidates[context_hashes.duplicated(keep=False)]
    is_duplicate = np.zeros(len(starts), bool)
    is_duplicate[candidates[context_hashes.duplicated()]] = True
    sample_counts = (
        np.maximum.accumulate(np.where(is_duplicate, 0, core_ends))
        - np.arange(len(starts))
        + 1
    )
    suffixes = arrays.make_struct_array(
        start=starts - texts.offsets[text_indices],
        samples=sample_counts,
        seed=seed_hashes.view(np.int64),
        is_echo=is_duplicate,
    )
    base_offsets = texts.offsets[text_indices[repeated]]
    return arrays.make_struct_array(
        suffixes=arrays.lists(
            texts.count_per_text(starts[sample_counts > 0]),
            suffixes.filter(sample_counts > 0),
        ),
        echoes=_merge_spans_by_text(
            texts,
            text_indices[repeated],
            window_starts[repeated] - base_offsets,
            stops[repeated] - base_offsets,
        ),
    )


def _find_tied_suffixes(suffixes: DataFrame) -> DataFrame:
    """Use prefix doubling to find suffixes that share their entire core, and assign each core an ID."""
    passthrough_cols = ["position", "ordinal", "start", "samples"]
    keyed_df = suffixes.select(*passthrough_cols, "seed")
    key = ["seed"]
    finished_dfs = []
    for level in range(32):
        offset = 2**level
        ranked_df, num_unfinished = materialize_and_count(
            _rerank(keyed_df, key), col("samples") > offset
        )
        suffix = struct(
            "start", (col("rank") * 32 + level).alias("core"), "ties"
        ).alias("suffix")
        text_id = (col("position") - col("ordinal")).alias("text_id")
        finished_dfs.append(
            ranked_df.filter(col("samples") <= offset).select(text_id, suffix).dropna()
        )
        if not num_unfinished:
            break
        # The last step overlaps the ranked prefix so that it ends exactly at the end of the core. If a
        # suffix's partner was dropped as unique, the suffix is also unique and the inner join drops it.
        partner_position = col("position") + least(lit(offset), col("samples") - offset)
        partners_df = ranked_df.selectExpr(
            "position AS partner", "rank AS next_rank", "start AS next_start"
        )
        unfinished_df = ranked_df.filter(col("samples") > offset).withColumn(
            "partner", partner_position
        )
        distance = (col("next_start") - col("start")).alias("distance")
        keyed_df = unfinished_df.join(partners_df.hint("merge"), "partner").select(
            *passthrough_cols, "rank", "next_rank", distance
        )
        key = ["rank", "distance", "next_rank"]
    return union_all(finished_dfs)


def _rerank(suffixes: DataFrame, key: list[str]) -> DataFrame:
    """Replace the key with its `rank` in sorted order and its number of `ties`, and drop unique suffixes.

    Keys are aggregated before the sort, so even a hot key shared by a third of all texts sorts as one row.
    """
    duplicate_keys_df = (
        suffixes.groupBy(*key).agg(count("*").alias("ties")).filter("ties > 1")
    )
    ranks_df = duplicate_keys_df.orderBy(*key).withColumn(
        "new_rank", monotonically_increasing_id()
    )
    return (
        suffixes.join(ranks_df.hint("merge"), key)
        .drop(*key)
        .withColumnRenamed("new_rank", "rank")
    )


def _extract_flanks(
    sampling: _SamplingParams, texts: Texts, tied: pa.ListArray
) -> pa.Array:
    """Extract each tied suffix's window bytes outside the core: `lead` bytes before it, followed by those after it.

    Window i starts at `start + i` in the text. With its core removed, it starts at offset i in `flank`.
    """
    starts, window_starts, text_indices, core_ends = sampling.suffixes(texts)
    relative_starts, core_ids, tie_counts = (
        field.to_numpy() for field in tied.flatten().flatten()
    )
    suffix_indices = np.searchsorted(
        starts,
        relative_starts + np.repeat(texts.offsets[:-1], arrays.list_lengths(tied)),
    )
    first_start = window_starts[suffix_indices]
    last_start = np.minimum(
        starts[suffix_indices],
        texts.offsets[text_indices[suffix_indices] + 1] - sampling.min_length,
    )
    has_window = first_start <= last_start
    suffix_indices = suffix_indices[has_window]
    first_start = first_start[has_window]
    last_start = last_start[has_window]
    flank_bounds = np.stack(
        [
            first_start,
            starts[suffix_indices],
            starts[core_ends[suffix_indices]] + sampling.seed,
            last_start + sampling.min_length,
        ],
        axis=1,
    )
    flanks = arrays.make_struct_array(
        core=core_ids[has_window],
        ties=tie_counts[has_window],
        start=first_start - texts.offsets[text_indices[suffix_indices]],
        lead=starts[suffix_indices] - first_start,
        windows=last_start - first_start + 1,
        flank=pa.array(
            [texts.data[a:b] + texts.data[c:d] for a, b, c, d in flank_bounds.tolist()],
            pa.binary(),
        ),
    )
    return arrays.lists(
        np.bincount(text_indices[suffix_indices], minlength=len(texts)), flanks
    )


def _find_repeated_windows(flanks_df: DataFrame, min_length: int) -> DataFrame:
    """Return (text_id, start, stop) spans that together cover all windows occurring more than once."""
    num_parts = ceil(col("ties") / PART_SIZE)
    salted_key = xxhash64("core", pmod(xxhash64("text_id", "start"), num_parts))
    partitioned_df = (
        flanks_df.withColumns({"part": salted_key, "is_split": num_parts > 1})
        .drop("ties")
        .repartition("part")
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_key(batches, "part", 2048):
            yield from _compare_flanks(batch, min_length)

    matches_df = store(
        partitioned_df.sortWithinPartitions("part").mapInArrow(
            compare_partition, _MATCHES
        )
    )
    candidates_df = matches_df.filter(col("window").isNotNull())
    duplicate_keys_df = (
        candidates_df.groupBy("core", "window").count().filter("count > 1")
    )
    cross_part_df = skew_join(
        candidates_df, duplicate_keys_df, ["core", "window"], "left_semi"
    )
    return (
        matches_df.filter(col("window").isNull())
        .unionByName(cross_part_df)
        .select("text_id", "start", "stop")
    )


def _compare_flanks(batch: pa.RecordBatch, min_length: int) -> Iterator[pa.RecordBatch]:
    """Yield the spans that repeat within the batch, then the distinct windows of cores split across parts."""
    text_ids, core_ids, starts, lead_lengths, window_counts = (
        batch[name].to_numpy().astype(np.int64)
        for name in ("text_id", "core", "start", "lead", "windows")
    )
    flanks = Texts.of(batch["flank"].to_pylist())
    # Each byte is hashed with its distance from the core, so a window's hash is a plain sum.
    byte_hashes = arrays.mix(
        arrays.concat_ranges(-lead_lengths, flanks.lengths) * 256
        + np.frombuffer(flanks.data, np.uint8)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(byte_hashes)])
    row_indices = arrays.lengths_to_run_ids(window_counts)
    window_offsets = arrays.concat_ranges(0, window_counts)
    hashes = (
        prefix_sums[
            (flanks.offsets[1:] - window_counts + 1)[row_indices] + window_offsets
        ]
        - prefix_sums[flanks.offsets[row_indices] + window_offsets]
    )
    hashes += arrays.mix(arrays.mix(core_ids))[row_indices]

    order = np.argsort(hashes)
    is_first = arrays.run_start_mask(hashes[order]) | arrays.run_start_mask(
        core_ids[row_indices[order]]
    )
    repeated = np.sort(order[~(is_first & np.roll(is_first, -1))])
    # All windows of a suffix overlap, so its first and last repeated windows define a single span.
    is_span_start = arrays.run_start_mask(row_indices[repeated])
    distinct_windows = order[is_first]
    distinct_windows = distinct_windows[
        batch["is_split"].to_numpy(zero_copy_only=False)[row_indices[distinct_windows]]
    ]

    def build_span_batch(
        first_windows: np.ndarray, last_windows: np.ndarray, is_confirmed: bool
    ) -> pa.RecordBatch:
        span_rows = row_indices[first_windows]
        null_mask = np.full(len(first_windows), is_confirmed)
        return pa.record_batch(
            {
                "text_id": text_ids[span_rows],
                "start": starts[span_rows] + window_offsets[first_windows],
                "stop": starts[span_rows] + window_offsets[last_windows] + min_length,
                "core": pa.array(core_ids[span_rows], mask=null_mask),
                "window": pa.array(
                    hashes[first_windows].view(np.int64), mask=null_mask
                ),
            }
        )

    yield build_span_batch(
        repeated[is_span_start], repeated[np.roll(is_span_start, -1)], is_confirmed=True
    )
    yield build_span_batch(distinct_windows, distinct_windows, is_confirmed=False)


def _merge_spans_by_text(
    texts: Texts, text_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.ListArray:
    """Merge spans into maximal spans per text. Offsets are relative to the texts given by `text_indices`."""
    # Pad by one position between texts so that spans from adjacent texts are not merged.
    padded_offsets = texts.offsets + np.arange(len(texts) + 1)
    starts, stops = arrays.merge_spans(
        starts + padded_offsets[text_indices], stops + padded_offsets[text_indices]
    )
    counts = np.diff(np.searchsorted(starts, padded_offsets))
    base_offsets = np.repeat(padded_offsets[:-1], counts)
    return arrays.lists(
        counts,
        arrays.make_struct_array(
            start=starts - base_offsets, stop=stops - base_offsets
        ),
    )


def _remove_spans(texts: Texts, found: pa.ListArray) -> pa.Array:
    """Merge each text's spans and remove the bytes they cover."""

    def flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, ...]:
        return arrays.lengths_to_run_ids(arrays.list_lengths(spans)), *(
            field.to_numpy() for field in spans.flatten().flatten()
        )

    merged_spans = _merge_spans_by_text(texts, *flatten_spans(found))
    text_indices, starts, stops = flatten_spans(merged_spans)
    keep_mask = np.ones(len(texts.data), bool)
    keep_mask[
        arrays.concat_ranges(starts + texts.offsets[text_indices], stops - starts)
    ] = False
    removed_lengths = np.bincount(text_indices, stops - starts, len(texts)).astype(
        np.int64
    )
    deduped_texts = Texts(
        np.frombuffer(texts.data, np.uint8)[keep_mask].tobytes(),
        arrays.lengths_to_offsets(texts.lengths - removed_lengths),
    )
    return arrays.make_struct_array(
        spans=merged_spans, kept=pa.array(list(deduped_texts), pa.binary())
    )
