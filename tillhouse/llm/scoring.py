"""Score documents with count-based language models of any size.

A model splits a text into tokens, each with a 64-bit key, and the text's log-probability is the sum
over its tokens. The most frequent keys are broadcast, up to a fixed limit, so almost all tokens are
scored map-side. The remaining tokens are rare by construction and are scored with a shuffle join.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    struct,
)

from tillhouse.llm import arrays
from tillhouse.llm.frames import skew_join
from tillhouse.llm.texts import Texts, map_texts, slices, text_bytes
from tillhouse.sources.scratch import store

# Maximum number of keys to broadcast per model, at 16 bytes each.
BROADCAST_KEYS = 2**20

_KEYS_IN_MEMORY = 2**20
_END_OF_TEXT = 0
_PARTIAL_SCORE = (
    "struct<units:long,known:long,log10:double,rest:array<struct<key:long,count:long>>>"
)

# Maps texts to a flat array of token keys and the token count of each text.
Tokenizer = Callable[[Texts], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class CountModel:
    """A count-based language model. `seen` holds the `count` and `log10` probability of each training `key`.

    `price_unseen` adds a `log10` column to a DataFrame of distinct keys not seen in training.
    """

    cut: Tokenizer
    seen: DataFrame
    price_unseen: Callable[[DataFrame], DataFrame]

    def training_units(self) -> int:
        return self.seen.agg(F.sum("count")).first()[0] or 0


def count_tokens(docs: DataFrame, cut: Tokenizer) -> DataFrame:
    """Return exact (key, count) rows for all tokens, using memory-bounded map-side aggregation."""

    def merge_counts(
        partial_counts: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*partial_counts))
        order = np.argsort(keys, kind="stable")
        run_starts = np.flatnonzero(arrays.run_start_mask(keys[order]))
        return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for texts in (texts for batch in batches for texts in slices(batch[0])):
            partial_counts.append(np.unique(cut(texts)[0], return_counts=True))
            if sum(len(keys) for keys, _ in partial_counts) > 2 * _KEYS_IN_MEMORY:
                partial_counts = [merge_counts(partial_counts)]
                if len(partial_counts[0][0]) > _KEYS_IN_MEMORY:
                    yield pa.record_batch(
                        list(partial_counts.pop()), names=["key", "count"]
                    )
        if partial_counts:
            yield pa.record_batch(
                list(merge_counts(partial_counts)), names=["key", "count"]
            )

    partition_counts = docs.select(text_bytes()).mapInArrow(
        count_partition, "key long, count long"
    )
    return store(partition_counts.groupBy("key").agg(F.sum("count").alias("count")))


def fit_unigrams(docs: DataFrame, smoothing: float = 0.5) -> CountModel:
    """Fit a unigram baseline on ASCII-lowercased words, with an end-of-text token after each text.

    `smoothing` is added to the count of every observed token and of a single out-of-vocabulary token.
    """

    def tokenize(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        words = texts.words()
        keys = texts.lower().hashes(words.starts, words.stops).view(np.int64)
        return np.insert(keys, np.cumsum(words.counts), _END_OF_TEXT), words.counts + 1

    counts = count_tokens(docs, tokenize)
    n_tokens, vocab_size = counts.agg(F.sum("count"), count("*")).first()
    smoothed_total = (n_tokens or 0) + smoothing * (vocab_size + 1)
    vocab = counts.withColumn(
        "log10", log10((col("count") + smoothing) / smoothed_total)
    )
    return CountModel(
        tokenize,
        vocab,
        lambda keys: keys.withColumn("log10", log10(lit(smoothing / smoothed_total))),
    )


def score_documents(docs: DataFrame, **models: CountModel) -> DataFrame:
    """Return each `doc_id` with a struct per named model: token count (`units`), `known` count and `log10` probability.

    All models share one pass over the texts. A null or empty text has only the end-of-text token. Rows
    with null or duplicate ids are preserved, and identical texts get the same score. Long texts are never
    truncated, other columns are ignored, and empty input gives an empty result.
    """
    scorers = [
        partial(_score_frequent, model.cut, _broadcast_frequent_keys(model))
        for model in models.values()
    ]
    partial_cols = [
        map_texts(scorer, _PARTIAL_SCORE).alias(f"partial_{i}")
        for i, scorer in enumerate(scorers)
    ]
    partial_scores = result = store(
        docs.select("doc_id", *partial_cols).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    score_cols = []
    for i, (name, model) in enumerate(models.items()):
        frequent, rare = col(f"partial_{i}"), col(f"rare_{i}")
        rare_scores = _score_rare(
            partial_scores.select("row", inline(frequent["rest"])), model
        ).toDF("row", f"rare_{i}")
        result = result.join(rare_scores.hint("merge"), "row", "left")
        totals = [
            (frequent[field] + coalesce(rare[field], lit(0))).alias(field)
            for field in ("known", "log10")
        ]
        score_cols.append(struct(frequent["units"].alias("units"), *totals).alias(name))
    return result.select("doc_id", *score_cols)


def _broadcast_frequent_keys(model: CountModel) -> Broadcast:
    """Broadcast the most frequent keys and their log-probabilities, using a count cutoff that fits `BROADCAST_KEYS`."""
    count_bucket = floor(4 * log2("count"))
    capacity, min_bucket = BROADCAST_KEYS, np.inf
    for bucket, n_keys in sorted(
        model.seen.groupBy(count_bucket).count().collect(), reverse=True
    ):
        if n_keys > capacity:
            break
        capacity, min_bucket = capacity - n_keys, bucket
    table = (
        model.seen.filter(count_bucket >= min_bucket).select("key", "log10").toArrow()
    )
    # Missing keys get index -1, which selects the appended zero and adds nothing to the score.
    lookup = pd.Index(table["key"].to_numpy()), np.append(table["log10"], 0)
    return model.seen.sparkSession.sparkContext.broadcast(lookup)


def _score_frequent(cut: Tokenizer, lookup: Broadcast, texts: Texts) -> pa.Array:
    """Sum the log-probabilities of tokens in the broadcast lookup, and count the others by key in `rest`."""
    index, log_probs = lookup.value
    keys, token_counts = cut(texts)
    positions = index.get_indexer(keys)
    doc_indices = arrays.lengths_to_run_ids(token_counts)
    rare = np.flatnonzero(positions < 0)
    rare = rare[np.lexsort((keys[rare], doc_indices[rare]))]
    run_starts = np.flatnonzero(
        arrays.run_start_mask(keys[rare]) | arrays.run_start_mask(doc_indices[rare])
    )
    rare_counts = arrays.make_struct_array(
        key=keys[rare[run_starts]], count=np.diff(run_starts, append=len(rare))
    )
    return arrays.make_struct_array(
        units=token_counts,
        known=token_counts - np.bincount(doc_indices[rare], minlength=len(texts)),
        log10=np.bincount(doc_indices, log_probs[positions], len(texts)),
        rest=arrays.lists(
            np.bincount(doc_indices[rare[run_starts]], minlength=len(texts)),
            rare_counts,
        ),
    )


def _score_rare(units: DataFrame, model: CountModel) -> DataFrame:
    """Aggregate each row's rare (key, count) pairs into a known token count and a log10 probability."""
    keys = store(
        units.select("key")
        .distinct()
        .join(model.seen.select("key", "log10").hint("merge"), "key", "left")
    )
    unseen = model.price_unseen(keys.filter(col("log10").isNull()).select("key"))
    log_probs = (
        keys.dropna()
        .withColumn("is_known", lit(1))
        .unionByName(unseen.withColumn("is_known", lit(0)))
    )
    # Sum as decimals so that the result does not depend on row order.
    total_log_prob = (
        F.sum((col("count") * col("log10")).cast("decimal(28,12)"))
        .cast("double")
        .alias("log10")
    )
    n_known = F.sum(col("count") * col("is_known")).alias("known")
    return store(
        skew_join(units, log_probs, ["key"])
        .groupBy("row")
        .agg(struct(n_known, total_log_prob).alias("sums"))
    )
