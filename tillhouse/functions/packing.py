"""Delta and varint encoding (seven bits per byte) for ascending lists of non-negative integers.

The encoder and decoder are closures, so they are serialized by value and executors do not need this package.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType


def packed(column: Column | str) -> Column:
    """Encode each list as varint deltas. The high bit of each byte is the continuation bit."""

    def pack(lists: pa.Array) -> pa.Array:
        values = lists.flatten().to_numpy().astype(np.int64)
        lengths = lists.value_lengths().to_numpy()
        list_offsets = np.r_[0, np.cumsum(lengths)]
        deltas = np.diff(values, prepend=0)
        first_indices = list_offsets[:-1][lengths > 0]
        deltas[first_indices] = values[first_indices]
        byte_widths = np.searchsorted(128 ** np.arange(1, 9), deltas, "right") + 1
        varint_offsets = np.r_[0, np.cumsum(byte_widths)]
        byte_index = np.arange(varint_offsets[-1]) - np.repeat(
            varint_offsets[:-1], byte_widths
        )
        data = (np.repeat(deltas, byte_widths) >> 7 * byte_index).astype(np.uint8) | 128
        data[varint_offsets[1:] - 1] &= 127
        offsets = varint_offsets[list_offsets].astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(lists), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        )

    return arrow_udf(pack, BinaryType())(column)


def make_unpacker() -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Return a function that decodes `packed` lists into their flattened values and the length of each list."""

    def unpack(encoded_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        blobs = encoded_lists.to_pylist()
        data = np.frombuffer(b"".join(blobs), np.uint8)
        varint_offsets = np.r_[0, np.flatnonzero(data < 128) + 1]
        byte_widths = np.diff(varint_offsets)
        deltas = np.zeros(len(varint_offsets) - 1, np.int64)
        for byte_index in range(byte_widths.max(initial=0)):
            indices = np.flatnonzero(byte_widths > byte_index)
            deltas[indices] |= (
                data[varint_offsets[indices] + byte_index] & 127
            ).astype(np.int64) << 7 * byte_index
        list_offsets = np.searchsorted(varint_offsets, np.cumsum([0, *map(len, blobs)]))
        prefix_sums = np.r_[0, np.cumsum(deltas)]
        return prefix_sums[1:] - np.repeat(
            prefix_sums[list_offsets[:-1]], np.diff(list_offsets)
        ), np.diff(list_offsets)

    return unpack
