"""Document fingerprinting with content-defined chunking.

A rolling gear hash is computed over the bytes, and a chunk ends where the hash's top bits are zero.
Boundaries depend only on nearby bytes, so an edit or shift changes the chunks it overlaps and few
others. As in FastCDC (Xia et al. 2016), chunk sizes are normalized: a boundary requires more zero
bits before the target size than after it.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tillhouse.llm import arrays
from tillhouse.llm.texts import Texts, map_texts

# A fingerprint stores a text's distinct chunks in this layout, sorted by ascending digest.
CHUNK_DTYPE = np.dtype([("digest", "<u8"), ("length", "<u4")])
# Each byte value's contribution to the rolling hash.
GEAR_TABLE = arrays.mix(np.arange(256)).astype(np.uint32)


def fingerprint(column: str = "text", normal_size: int = 64) -> Column:
    """Compute a text column's binary fingerprint, using chunks of 0.25 to 4 times `normal_size` bytes.

    Identical texts have identical fingerprints. Null or empty text has an empty fingerprint. Long
    texts are never truncated.
    """
    if normal_size.bit_count() != 1 or not 8 <= normal_size <= 2**24:
        raise ValueError("normal_size must be a power of two from 8 to 2**24")

    def compute_fingerprints(texts: Texts) -> pa.Array:
        boundaries = np.fromiter(find_chunk_boundaries(texts, normal_size), np.int64)
        starts, stops = boundaries[:-1], boundaries[1:]
        digests = texts.hashes(starts, stops)
        doc_indices = arrays.lengths_to_run_ids(texts.count_per_text(starts))
        order = np.lexsort((digests, doc_indices))
        order = order[
            arrays.run_start_mask(digests[order])
            | arrays.run_start_mask(doc_indices[order])
        ]
        chunks = np.rec.fromarrays(
            [digests[order], (stops - starts)[order]], dtype=CHUNK_DTYPE
        )
        byte_sizes = (
            np.bincount(doc_indices[order], minlength=len(texts)) * CHUNK_DTYPE.itemsize
        )
        return pa.array(
            list(Texts(chunks.tobytes(), arrays.lengths_to_offsets(byte_sizes))),
            pa.binary(),
        )

    return map_texts(compute_fingerprints, "binary", column=column)


def with_fingerprints(docs: DataFrame, normal_size: int = 64) -> DataFrame:
    """Add a per-row `fingerprint` column. Duplicate rows get the same value, and empty input returns no rows."""
    return docs.withColumn("fingerprint", fingerprint("text", normal_size))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Return the length-weighted fraction of the `query` fingerprint's distinct chunks found in `reference`.

    The score is 1 if both fingerprints are null or empty, and 0 if only one is.
    """

    def score_pair(query_fp: bytes, reference_fp: bytes) -> float:
        if not query_fp or not reference_fp:
            return float(not query_fp and not reference_fp)
        chunks = np.frombuffer(query_fp, CHUNK_DTYPE)
        digests = np.frombuffer(reference_fp, CHUNK_DTYPE)["digest"]
        is_shared = (
            digests.take(digests.searchsorted(chunks["digest"]), mode="clip")
            == chunks["digest"]
        )
        return chunks["length"][is_shared].sum() / chunks["length"].sum()

    @arrow_udf("double")
    def score_batch(queries: pa.Array, references: pa.Array) -> pa.Array:
        return pa.array(
            map(score_pair, queries.to_pylist(), references.to_pylist()), pa.float64()
        )

    return score_batch(query, reference)


def find_chunk_boundaries(texts: Texts, normal_size: int) -> Iterator[int]:
    """Yield 0, followed by the end offset of every chunk in every text."""
    min_size = normal_size // 4
    max_size = normal_size * 4
    bits = normal_size.bit_length() - 1
    # The hash window fits within the minimum chunk size, so a boundary never depends on bytes before its chunk.
    window_size = min(min_size, 32)
    hashes = GEAR_TABLE.take(np.frombuffer(texts.data, np.uint8))
    width = 1
    while width < window_size:
        hashes[width:] += hashes[:-width] << np.uint32(width * 32 // window_size)
        width *= 2
    strict_candidates, loose_candidates = (
        (hashes < 2 ** (32 - n_zeros)).tobytes() for n_zeros in (bits + 1, bits - 2)
    )

    yield 0
    for start, end in pairwise(texts.offsets.tolist()):
        while start < end:
            stop = (
                strict_candidates.find(1, start + min_size - 1, start + normal_size) + 1
                or loose_candidates.find(1, start + normal_size, start + max_size) + 1
                or start + max_size
            )
            start = min(stop, end)
            yield start
