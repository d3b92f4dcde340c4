"""Streaming deduplication that tolerates skew from heavily duplicated rows."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, sha2, struct, to_json, unhex

from tillhouse.schemas import BOOLEAN


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a fixed-size, 32-byte SHA-256 hash of the given columns."""
    json_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    return unhex(sha2(to_json(struct(*columns), json_options), 256))


def drop_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by `key`, keeping the first row.

    In a streaming query, Spark shuffles all duplicates to one task without partial aggregation. Each
    Arrow batch is therefore deduplicated before the shuffle; only the `key` column is sent to Python.
    """

    def is_first_occurrence(values: pa.Array) -> pa.Array:
        return pa.array(
            pc.index_in(values, values).to_numpy() == np.arange(len(values))
        )

    prefiltered = df.filter(
        arrow_udf(is_first_occurrence, BOOLEAN).asNondeterministic()(key)
    )
    return prefiltered.dropDuplicates([key])
