"""Serialization and compression to reduce shuffle size.

Spark uses at least eight bytes per value and only lightly compresses shuffle data. Strings, integers,
decimals and booleans are much smaller as delimited text and round-trip losslessly. Rows that would
not round-trip, such as those containing nulls, are shuffled in their original form.
"""

import zlib
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    arrays_zip,
    arrow_udf,
    coalesce,
    concat_ws,
    explode,
    is_valid_utf8,
    left,
    lit,
    nvl,
    octet_length,
    replace,
    split,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tillhouse.sources.scratch import materialize

ShuffleFn = Callable[[DataFrame], DataFrame]

_SEPARATOR = "\x1f"
# Longer arrays are not serialized, to avoid holding a second copy in memory.
MAX_PACKED_RECORDS = 50_000
# DEFLATE's window size, which limits the useful size of a preset dictionary.
_PRIMER_BYTES = 32 * 2**10


class CompressedRows(NamedTuple):
    """A DataFrame with compressed struct arrays, and the zlib preset dictionary for each compressed column."""

    rows: DataFrame
    primers: dict[str, bytes]


def shuffle_as_text(
    rows: DataFrame, columns: Sequence[str], shuffle_fn: ShuffleFn
) -> DataFrame:
    """Apply `shuffle_fn` with `columns` serialized into one string; it may reference any other column.

    Each partition is sorted by that string first, so rows with the same leading columns compress well.
    """
    text = concat_ws(
        _SEPARATOR,
        *[nvl(F.col(name).cast("string"), lit(_SEPARATOR)) for name in columns],
    )
    serialized = (
        rows.withColumn("_text", text)
        .withColumn("_text", _null_if_malformed(F.col("_text"), lit(len(columns))))
        .withColumn("_plain", when(F.col("_text").isNull(), struct(*columns)))
    )
    shuffled = shuffle_fn(serialized.drop(*columns).sortWithinPartitions("_text"))
    # With a plain projection instead of explode, Spark would eliminate the sort above if the caller sorts again.
    shuffled = shuffled.withColumn(
        "_values", explode(array(split("_text", _SEPARATOR)))
    )
    deserialized = {
        name: coalesce(
            F.col("_values")[index].cast(rows.schema[name].dataType),
            F.col("_plain")[name],
        )
        for index, name in enumerate(columns)
    }
    return shuffled.withColumns(deserialized).select(*rows.columns)


def shuffle_with_compressed_arrays(
    rows: DataFrame, shuffle_fn: ShuffleFn, compressed: CompressedRows | None = None
) -> DataFrame:
    """Apply `shuffle_fn` to materialized rows with their struct arrays compressed; it may reference any other column.

    Preserves its partitioning and sort order. Multiple shuffles can share one `compress_and_checkpoint` result.
    """
    df, zdicts = compressed or _compress_arrays(rows)
    shuffled = shuffle_fn(df)
    for name, zdict in zdicts.items():
        shuffled = shuffled.withColumn(
            "_values", split(_decompress(F.col(f"_packed_{name}"), zdict), _SEPARATOR)
        )
        shuffled = shuffled.withColumn(
            name,
            coalesce(name, _deserialize_array(F.col("_values"), rows.schema[name])),
        )
    return shuffled.select(*rows.columns)


def compress_and_checkpoint(rows: DataFrame) -> CompressedRows:
    """Compress the struct arrays of materialized rows and checkpoint them, using about as much disk as one shuffle.

    This avoids recompressing for every shuffle (twice for range partitioning, as Spark samples whole rows first).
    DataFrames with no compressible array columns are not checkpointed.
    """
    df, zdicts = _compress_arrays(rows)
    return CompressedRows(materialize(df) if zdicts else df, zdicts)


def _compress_arrays(rows: DataFrame) -> CompressedRows:
    """Compress struct arrays using a sampled preset dictionary, as a single array is too short to compress well."""
    df, zdicts = rows, {}
    for field in filter(_is_serializable_struct_array, rows.schema):
        text = _serialize_array(field)
        blob_col = f"_packed_{field.name}"
        sample = rows.limit(200).select(left(text, lit(1000))).collect()
        zdicts[field.name] = "".join(row[0] or "" for row in sample).encode()[
            :_PRIMER_BYTES
        ]
        valid_text = _null_if_malformed(
            F.col("_text"),
            array_size(field.name).cast("long") * len(field.dataType.elementType),
        )
        df = df.withColumn("_text", text).withColumn(
            blob_col, _compress(valid_text, zdicts[field.name])
        )
        df = df.withColumn(
            field.name, when(F.col(blob_col).isNull(), F.col(field.name))
        ).drop("_text")
    return CompressedRows(df, zdicts)


def _null_if_malformed(text: Column, expected_count: Column) -> Column:
    """Return `text` if it is valid UTF-8 and splits into exactly `expected_count` values, otherwise null."""
    separator_count = octet_length(text) - octet_length(replace(text, lit(_SEPARATOR)))
    return when((separator_count == expected_count - 1) & is_valid_utf8(text), text)


def _is_serializable_struct_array(field: StructField) -> bool:
    element_type = (
        field.dataType.elementType if isinstance(field.dataType, ArrayType) else None
    )
    lossless_types = StringType | IntegralType | DecimalType | BooleanType
    return isinstance(element_type, StructType) and all(
        isinstance(f.dataType, lossless_types) for f in element_type
    )


def _serialize_array(field: StructField) -> Column:
    """Serialize a struct array to delimited text in column-major order."""
    records = F.col(field.name)
    names = field.dataType.elementType.names
    serialized_fields = [
        array_join(records[name].cast("array<string>"), _SEPARATOR, _SEPARATOR)
        for name in names
    ]
    return when(
        array_size(records) <= MAX_PACKED_RECORDS,
        concat_ws(_SEPARATOR, *serialized_fields),
    )


def _deserialize_array(values: Column, field: StructField) -> Column:
    schema = field.dataType.elementType
    size = (array_size(values) / len(schema)).cast("int")
    columns = [F.slice(values, index * size + 1, size) for index in range(len(schema))]
    return arrays_zip(
        *[
            col.cast(ArrayType(f.dataType)).alias(f.name)
            for col, f in zip(columns, schema)
        ]
    )


def _compress(text: Column, zdict: bytes) -> Column:
    def compress_batch(texts: pa.Array) -> pa.Array:
        base_compressor = zlib.compressobj(
            level=4, wbits=-zlib.MAX_WBITS, memLevel=6, zdict=zdict
        )

        def compress(data: bytes) -> bytes:
            compressor = base_compressor.copy()
            return compressor.compress(data) + compressor.flush()

        return pa.array(
            [None if data is None else compress(data) for data in texts.to_pylist()],
            pa.binary(),
        )

    return arrow_udf(compress_batch, BinaryType())(text.cast("binary"))


def _decompress(blob: Column, zdict: bytes) -> Column:
    def decompress_batch(blobs: pa.Array) -> pa.Array:
        def decompress(data: bytes) -> bytes:
            return zlib.decompressobj(-zlib.MAX_WBITS, zdict).decompress(data)

        return pa.array(
            [None if data is None else decompress(data) for data in blobs.to_pylist()],
            pa.binary(),
        )

    return arrow_udf(decompress_batch, BinaryType())(blob).cast("string")
