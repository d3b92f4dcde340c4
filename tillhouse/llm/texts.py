"""Text columns as flat byte arrays, so that a task can process thousands of documents per NumPy call."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, sha2, substring, unhex

from tillhouse.llm.arrays import mix, lengths_to_offsets

# Texts are processed this many bytes at a time, which keeps the arrays in cache and task memory bounded.
SLICE_BYTES = 2**20
# Maximum rows per slice, so that a row index fits in 16 bits.
SLICE_ROWS = 2**16

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_RANGE = 32


def make_byte_class_table(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes in a regex character class to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NON_SPACE = make_byte_class_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = make_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class WordSpans:
    """The start and stop offsets of each word in `Texts.data`, and the word count per text."""

    starts: np.ndarray
    stops: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts: text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "Texts":
        return cls(b"".join(texts), lengths_to_offsets([len(text) for text in texts]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def lower(self) -> "Texts":
        """Lowercase ASCII letters only, which preserves byte offsets."""
        return Texts(self.data.lower(), self.offsets)

    def count_per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count the positions that fall in each text. `positions` must be in ascending order."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def octets(self) -> np.ndarray:
        """Return the eight bytes starting at each position as a little-endian uint64."""
        return np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))

    def words(self, byte_table: bytes = NON_SPACE) -> WordSpans:
        """Find the maximal runs of bytes in each text that match a table from `make_byte_class_table`."""
        in_word = np.frombuffer(b"\0" + self.data.translate(byte_table) + b"\0", bool)
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        return WordSpans(
            starts,
            np.flatnonzero(is_boundary & prev_in_word),
            self.count_per_text(starts),
        )

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range."""
        octets, lengths = self.octets(), stops - starts
        hashes = mix(lengths)
        active_ranges = np.flatnonzero(lengths <= _SHORT_RANGE)
        for offset in range(0, _SHORT_RANGE, 8):
            active_ranges = active_ranges[lengths[active_ranges] > offset]
            block = (
                octets[starts[active_ranges] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[active_ranges] - offset, 8)]
            )
            hashes[active_ranges] = mix(hashes[active_ranges] ^ block)
        long_ranges = np.flatnonzero(lengths > _SHORT_RANGE)
        substrings = (
            self.data[start:stop]
            for start, stop in zip(
                starts[long_ranges].tolist(), stops[long_ranges].tolist()
            )
        )
        hashes[long_ranges] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, substrings), np.uint64, len(long_ranges)
        )
        return hashes


def text_bytes(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def text_digest(column: str = "text") -> Column:
    """Return a 128-bit digest to shuffle in place of the full text."""
    return unhex(substring(sha2(text_bytes(column), 256), 1, 32))


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Split a `text_bytes` batch by row into slices of at most `limit` bytes. A longer text gets its own slice."""
    column = column.cast(pa.large_binary())
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    start = 0
    while start < len(column):
        max_stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        stop = min(max(max_stop, start + 1), start + SLICE_ROWS)
        yield Texts(
            data[offsets[start] : offsets[stop]].to_pybytes(),
            offsets[start : stop + 1] - offsets[start],
        )
        start = stop


def map_texts(
    kernel: Callable[..., pa.Array],
    schema: str,
    *extra_cols: Column,
    column: str = "text",
    limit: int = SLICE_BYTES
) -> Column:
    """Apply `kernel(texts, *extra_cols)` to each slice and return a column with one value per text."""

    @arrow_udf(schema)
    def apply_kernel(batch: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        results, row_offset = [], 0
        for texts in slices(batch, limit):
            results.append(
                kernel(
                    texts,
                    *(values.slice(row_offset, len(texts)) for values in extra_arrays)
                )
            )
            row_offset += len(texts)
        return pa.concat_arrays(results)

    return apply_kernel(text_bytes(column), *extra_cols)


def word_count() -> Column:
    """Count the words in `text`, splitting on ASCII whitespace."""
    return map_texts(lambda texts: pa.array(texts.words().counts), "long")
