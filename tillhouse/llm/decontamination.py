"""Benchmark decontamination of training text, using one FM-index per shard.

Each task splits its documents into shards, indexes each shard's words, and runs a backward search
for all benchmark phrases. The corpus is never shuffled, and words are compared by value, not by hash.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    col,
    floor,
    length,
    lit,
    size,
    struct,
    substring,
    when,
    zip_with,
)

from tillhouse.llm import arrays
from tillhouse.llm.fm_index import FmIndex
from tillhouse.llm.frames import with_prefix_sums
from tillhouse.llm.texts import ALPHANUMERIC, Texts, WordSpans, map_texts, text_bytes
from tillhouse.operators.expand import with_pushdown_barrier
from tillhouse.sources.scratch import store

# Bytes of text per FM-index.
SHARD_BYTES = 4 * 2**20
# The benchmark is broadcast in blocks of at most this size plus one item, with one corpus pass per block.
BLOCK_BYTES = 16 * 2**20

# Symbol 0 terminates a shard. Symbol 1 separates documents so that matches cannot cross document boundaries.
_SEPARATOR, _FIRST_WORD = 1, 2
_NOT_IN_WORDS = bytes(value for value in range(256) if not ALPHANUMERIC[value])
_OVERLAP = "struct<n_words:long,spans:array<struct<first_word:long,n_words:long,start:long,stop:long>>,items:array<{}>>"


@dataclass(frozen=True)
class _Spelled:
    """Tokenized texts, dictionary-encoded as indices into their own vocabulary."""

    words: WordSpans
    numbers: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: Texts) -> "_Spelled":
        words = texts.words(ALPHANUMERIC)
        word_bytes = texts.data.lower().translate(None, _NOT_IN_WORDS)
        buffers = [
            None,
            pa.py_buffer(arrays.lengths_to_offsets(words.stops - words.starts)),
            pa.py_buffer(word_bytes),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(words.starts), buffers
        ).dictionary_encode()
        return cls(words, encoded.indices.to_numpy(), encoded.dictionary)


def mark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Add an `overlap` struct with each text's `n_words`, matching `spans`, and matched benchmark `items`.

    `benchmark` must have `item_id` and `text` columns. Words are runs of ASCII letters, digits and
    any non-ASCII characters, with A to Z lowercased. Every n-gram of `window` words in an item is a
    search phrase, and a shorter item is a single phrase. Overlapping or adjacent matches are merged
    into one span, reported in words (`first_word`, `n_words`) and UTF-8 bytes (`start`, `stop`).
    Item IDs are deduplicated and sorted in ascending order.

    Null and empty texts have no words in either input. An item with a null ID produces spans but is
    omitted from `items`. Duplicate rows get identical results, and duplicate items count once. Long
    texts are never truncated. An empty benchmark produces no matches, and empty `docs` returns no rows.
    """
    if window < 1:
        raise ValueError("a window needs a word")
    schema = _OVERLAP.format(benchmark.schema["item_id"].dataType.simpleString())
    items_df = benchmark.select("item_id", text_bytes().alias("text")).distinct()
    items_df, n_bytes = with_prefix_sums(
        items_df.withColumn("size", length("text") + 64), ["item_id", "text"], "size"
    )
    previous_overlap = lit(None).cast(schema)
    for block in range(max(ceil(n_bytes / BLOCK_BYTES), 1)):
        if block:
            docs = store(docs)
            previous_overlap = col("overlap")
        block_df = items_df.filter(floor(col("weight_before") / BLOCK_BYTES) == block)
        phrases = docs.sparkSession.sparkContext.broadcast(
            _extract_benchmark_phrases(block_df.toArrow(), window)
        )
        overlap = map_texts(
            partial(_search_shard, phrases), schema, previous_overlap, limit=SHARD_BYTES
        )
        docs = with_pushdown_barrier(docs, "overlap", overlap)
    return docs


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows in which `mark_overlap` finds a match, and return the rest unchanged."""
    return (
        _compute_overlap(docs, benchmark, window)
        .filter(size("overlap.spans") == 0)
        .select("row.*")
    )


def cut_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Remove the spans found by `mark_overlap` from `text`, keeping all rows. Unmatched texts are unchanged."""
    text, spans = text_bytes(), col("overlap.spans")
    starts = array_prepend(spans["stop"], lit(0).cast("long"))
    stops = array_append(spans["start"], length(text).cast("long"))
    segments = zip_with(
        starts,
        stops,
        lambda start, stop: substring(text, start + 1, stop - start).cast("string"),
    )
    cleaned_text = when(size(spans) > 0, array_join(segments, "")).otherwise(
        col("text")
    )
    overlap_df = _compute_overlap(docs, benchmark, window)
    return overlap_df.withColumn(
        "row", col("row").withField("text", cleaned_text)
    ).select("row.*")


def _compute_overlap(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Compute `overlap`, nesting the input in a `row` struct to preserve any existing `overlap` column."""
    return mark_overlap(
        docs.select(struct("*").alias("row"), "text"), benchmark, window
    )


def _extract_benchmark_phrases(items: pa.Table, window: int) -> dict:
    """Extract a benchmark block's phrases as slices of its word ID sequence."""
    encoded = _Spelled.of(Texts.of(items["text"].to_pylist()))
    word_counts = encoded.words.counts
    phrase_counts = np.where(
        word_counts > 0, np.maximum(word_counts - window + 1, 1), 0
    )
    return {
        "vocabulary": encoded.vocabulary,
        "numbers": encoded.numbers,
        "starts": arrays.concat_ranges(
            arrays.lengths_to_offsets(word_counts)[:-1], phrase_counts
        ).astype(np.int32),
        "lengths": np.repeat(np.minimum(word_counts, window), phrase_counts).astype(
            np.int32
        ),
        "items": arrays.lengths_to_run_ids(phrase_counts).astype(np.int32),
        "item_ids": items["item_id"].combine_chunks(),
    }


def _search_shard(block: Broadcast, texts: Texts, earlier: pa.StructArray) -> pa.Array:
    """Index one shard, search it for a block's phrases, and merge the matches with those of previous blocks."""
    phrases, shard = block.value, _Spelled.of(texts)
    doc_offsets = arrays.lengths_to_offsets(shard.words.counts + 1)
    symbols = np.full(doc_offsets[-1], _SEPARATOR, np.int32)
    symbols[arrays.concat_ranges(doc_offsets[:-1], shard.words.counts)] = (
        shard.numbers + _FIRST_WORD
    )
    symbols[-1] = 0
    index = FmIndex(symbols)

    symbol_map = (
        pc.add(pc.index_in(phrases["vocabulary"], shard.vocabulary), _FIRST_WORD)
        .fill_null(-1)
        .to_numpy()
    )
    lo, hi = index.search(
        symbol_map[phrases["numbers"]], phrases["starts"], phrases["lengths"]
    )
    matched = np.flatnonzero(lo < hi)
    # Deduplicate hits so that a phrase shared by several items is located only once.
    hits = np.stack([lo[matched], hi[matched], phrases["lengths"][matched]])
    (lo, hi, lengths), inverse = np.unique(hits, axis=1, return_inverse=True)
    starts = index.locate(arrays.concat_ranges(lo, hi - lo))
    hit_ids = arrays.lengths_to_run_ids(hi - lo)

    def distinct(**columns: np.ndarray | pa.Array) -> pa.Table:
        return (
            pa.table(columns).group_by(list(columns), use_threads=False).aggregate([])
        )

    _, previous_spans, previous_items = earlier.flatten()
    doc_items = distinct(
        hit=hit_ids, doc=np.searchsorted(doc_offsets, starts, "right") - 1
    ).join(
        distinct(
            hit=inverse.ravel(),
            item=phrases["item_ids"].take(phrases["items"][matched]),
        ),
        "hit",
        use_threads=False,
    )
    doc_items = distinct(
        doc=np.concatenate(
            [
                doc_items["doc"].to_numpy(),
                arrays.lengths_to_run_ids(arrays.list_lengths(previous_items)),
            ]
        ),
        item=pa.concat_arrays([*doc_items["item"].chunks, previous_items.flatten()]),
    )
    doc_items = doc_items.drop_null().sort_by(
        [("doc", "ascending"), ("item", "ascending")]
    )
    return arrays.make_struct_array(
        n_words=shard.words.counts,
        spans=_merge_match_spans(
            texts, shard.words, doc_offsets, starts, lengths[hit_ids], previous_spans
        ),
        items=arrays.lists(
            np.bincount(doc_items["doc"].to_numpy(), minlength=len(texts)),
            doc_items["item"].combine_chunks(),
        ),
    )


def _merge_match_spans(
    texts: Texts,
    words: WordSpans,
    doc_offsets: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    earlier: pa.ListArray,
) -> pa.Array:
    """Merge a shard's matches with the `earlier` spans, per document. Document i starts at symbol `doc_offsets[i]`."""
    previous = earlier.flatten()
    previous_starts = previous.field("first_word").to_numpy() + np.repeat(
        doc_offsets[:-1], arrays.list_lengths(earlier)
    )
    starts = np.append(starts, previous_starts)
    lengths = np.append(lengths, previous.field("n_words").to_numpy())
    starts, stops = arrays.merge_spans(starts, starts + lengths)
    span_counts = np.diff(np.searchsorted(starts, doc_offsets))
    doc_indices = arrays.lengths_to_run_ids(span_counts)
    spans = arrays.make_struct_array(
        first_word=starts - doc_offsets[doc_indices],
        n_words=stops - starts,
        start=words.starts[starts - doc_indices] - texts.offsets[doc_indices],
        stop=words.stops[stops - doc_indices - 1] - texts.offsets[doc_indices],
    )
    return arrays.lists(span_counts, spans)
