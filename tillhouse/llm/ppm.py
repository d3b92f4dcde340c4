"""Byte-level prediction by partial matching (PPM), with escape method C and exclusion (Moffat 1990).

A byte is encoded in the longest context in which it has been observed. Each longer existing context
first emits an escape, whose count is its number of distinct successors, and excludes those successors
from the next shorter context. The empty context backs off to a uniform distribution over non-excluded bytes.

A pretrained trie is a DataFrame with one row per edge, so it need not fit on one machine. An edge's
`gram` packs its `depth` context bytes, oldest in the lowest bits, with the next byte above them. An
adaptive trie is built per document and updated as the document is encoded.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    log10,
    max_by,
    shiftright,
    when,
)

from tillhouse.llm import arrays
from tillhouse.llm.frames import skew_join
from tillhouse.llm.scoring import CountModel, count_tokens
from tillhouse.llm.texts import Texts, map_texts
from tillhouse.sources.scratch import store

ALPHABET_SIZE = 256
# This byte never occurs in UTF-8. It pads the initial context and is encoded once as the end-of-text marker.
BOUNDARY_BYTE = b"\xff"


def fit_ppm(docs: DataFrame, order: int = 5) -> CountModel:
    """Fit a PPM model on the ASCII-lowercased document bytes, for use with `scoring.score_documents`.

    Multiply a score by -log2(10) to get the code length in bits. Null texts are treated as empty, and
    duplicate rows are counted each time. Empty input gives a uniform distribution over bytes.
    """
    tokenize = partial(_extract_ngrams, _validate_order(order))
    counts = (
        _explode_by_depth(count_tokens(docs, tokenize), order)
        .groupBy("depth", "gram")
        .agg(F.sum("count").alias("count"))
    )
    # A context's mass is the sum of its successor counts plus one escape per distinct successor.
    context_window = Window.partitionBy("depth", "context")
    edges = store(
        counts.withColumn("context", _context()).withColumn(
            "mass", F.sum(col("count") + 1).over(context_window)
        )
    )
    edges = edges.withColumn("log10", log10(col("count") / col("mass")))
    leaves = edges.filter(col("depth") == order).select(
        col("gram").alias("key"), "count", "log10"
    )
    return CountModel(
        tokenize,
        leaves,
        partial(_score_with_backoff, edges, _compute_escape_log_probs(edges), order),
    )


def adaptive_code_length(order: int = 5) -> Column:
    """Return the code length of `text` in bits, using an initially empty trie updated after each byte.

    Requires no training or shuffle. Repetitive text has a low code length. A null or empty text costs
    8 bits for the end-of-text marker.
    """
    return map_texts(
        partial(_adaptive_bits, _validate_order(order)), "double", limit=2**18
    )


class _GrowingLevel:
    """State of one level of the per-document adaptive tries just before each byte is encoded.

    Stable sorts by edge and by context place each position after its prior occurrences. This gives the
    byte's prior count in its context (`seen`) and the context's `total` and `distinct` successor counts.
    """

    def __init__(self, ngrams: np.ndarray, doc_indices: np.ndarray, depth: int):
        self.size = len(ngrams)
        by_edge, self.edge, self.seen = self._histories(doc_indices << 48 | ngrams)
        self.timeline = self.edge[by_edge] * self.size + by_edge
        by_context, context_starts, self.total = self._histories(
            doc_indices << 48 | ngrams & ALPHABET_SIZE**depth - 1
        )
        is_new = self.seen[by_context] == 0
        self.introductions = by_context[is_new]
        offsets = arrays.lengths_to_offsets(is_new)
        self.first, self.distinct = (
            offsets[context_starts],
            offsets[context_starts + self.total] - offsets[context_starts],
        )

    def _histories(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sort order and, per position, its key's start offset in that order and prior occurrence count."""
        order = np.argsort(keys, kind="stable")
        ranks = np.empty(self.size, np.int64)
        ranks[order] = np.arange(self.size)
        starts = np.maximum.accumulate(
            arrays.run_start_mask(keys[order]) * np.arange(self.size)
        )[ranks]
        return order, starts, ranks - starts

    def excluded_by(
        self, child_level: "_GrowingLevel", positions: np.ndarray
    ) -> np.ndarray:
        """For each position, sum this level's counts of the successors excluded by the longer context."""
        edges = self.edge[
            child_level.introductions[
                arrays.concat_ranges(
                    child_level.first[positions], child_level.distinct[positions]
                )
            ]
        ]
        query_ids = arrays.lengths_to_run_ids(child_level.distinct[positions])
        return np.bincount(
            query_ids,
            np.searchsorted(self.timeline, edges * self.size + positions[query_ids])
            - edges,
            len(positions),
        )

    def bits(self, positions: np.ndarray, excluded: np.ndarray | int) -> np.ndarray:
        """Return the code length of the byte or escape at each position. Unseen contexts cost zero bits."""
        symbol_counts = np.where(
            self.seen[positions] > 0, self.seen[positions], self.distinct[positions]
        )
        return np.log2(
            np.maximum(self.total[positions] - excluded + self.distinct[positions], 1)
            / np.maximum(symbol_counts, 1)
        )


def _adaptive_bits(order: int, texts: Texts) -> pa.Array:
    ngrams, counts = _extract_ngrams(order, texts)
    doc_indices = arrays.lengths_to_run_ids(counts)
    pending = np.arange(len(ngrams))
    level = _GrowingLevel(ngrams, doc_indices, order)
    bits = level.bits(pending, 0)
    for depth in reversed(range(order)):
        pending = pending[level.seen[pending] == 0]
        child_level = level
        level = _GrowingLevel(ngrams >> 8 * (order - depth), doc_indices, depth)
        bits[pending] += level.bits(pending, level.excluded_by(child_level, pending))
    bits += np.where(
        level.seen == 0, np.log2(np.maximum(ALPHABET_SIZE - level.distinct, 1)), 0
    )
    return pa.array(np.bincount(doc_indices, bits))


def _validate_order(order: int) -> int:
    if not 0 <= order <= 5:
        raise ValueError("contexts hold 0 to 5 bytes")
    return order


def _extract_ngrams(order: int, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte and end-of-text marker packed with its `order` context bytes, and the n-gram count per text."""
    padded = Texts.of(
        [BOUNDARY_BYTE * order + text + BOUNDARY_BYTE for text in texts.lower()]
    )
    ngrams = padded.octets() & np.uint64(ALPHABET_SIZE ** (order + 1) - 1)
    return (
        ngrams[arrays.concat_ranges(padded.offsets[:-1], texts.lengths + 1)].view(
            np.int64
        ),
        texts.lengths + 1,
    )


def _explode_by_depth(keys: DataFrame, order: int) -> DataFrame:
    """Explode each full-length key into one row per depth, with the n-gram truncated to that depth."""
    exploded = keys.withColumn("depth", explode(lit(list(range(order + 1)))))
    return exploded.withColumn("gram", expr(f"shiftright(key, 8 * ({order} - depth))"))


def _context() -> Column:
    return expr("gram & (shiftleft(1L, 8 * depth) - 1)")


def _compute_escape_log_probs(edges: DataFrame) -> DataFrame:
    """Compute each context's log10 escape probability, adjusted for excluding its successors from the parent.

    A context's successors are a subset of its parent's, so an escape always removes the same counts
    from the parent's mass. The renormalisation can therefore be precomputed as part of the escape.
    """
    parents = edges.selectExpr(
        "depth + 1 AS depth",
        "gram AS parent",
        "count AS excluded",
        "mass AS parent_mass",
    )
    children = edges.withColumn("parent", shiftright("gram", 8))
    joined = children.join(parents.hint("merge"), ["depth", "parent"], "left")
    by_context = joined.fillna({"excluded": 1, "parent_mass": ALPHABET_SIZE}).groupBy(
        "depth", "context", "mass", "parent_mass"
    )
    remaining_mass = greatest(col("parent_mass") - F.sum("excluded"), lit(1))
    escape_log_prob = log10(
        count("*") / col("mass") * col("parent_mass") / remaining_mass
    )
    return store(
        by_context.agg(escape_log_prob.alias("escape")).select(
            "depth", "context", "escape"
        )
    )


def _score_with_backoff(
    edges: DataFrame, escapes: DataFrame, order: int, keys: DataFrame
) -> DataFrame:
    """Score bytes unseen in their longest context by backing off to shorter contexts."""
    lookups = skew_join(
        _explode_by_depth(keys, order),
        edges.select("depth", "gram", "log10"),
        ["depth", "gram"],
        "left",
    )
    unmatched = lookups.filter(col("log10").isNull()).withColumn("context", _context())
    escape_steps = skew_join(unmatched, escapes, ["depth", "context"], "left")
    backoff_steps = lookups.dropna().unionByName(escape_steps, allowMissingColumns=True)
    match_log_prob = max_by("log10", when(col("log10").isNotNull(), col("depth")))
    log_prob = coalesce(match_log_prob, lit(-np.log10(ALPHABET_SIZE))) + coalesce(
        F.sum("escape"), lit(0.0)
    )
    return backoff_steps.groupBy("key").agg(log_prob.alias("log10"))
