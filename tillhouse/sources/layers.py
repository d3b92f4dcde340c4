"""Read and write layers: Parquet datasets partitioned by year and month, with undated rows in the null partition."""

import secrets
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from tillhouse.errors import verify_equal
from tillhouse.schemas import INT, MONTH_KEY, conform_to_schema
from tillhouse.sources import files
from tillhouse.sources.tables import empty_table

# Streaming sinks write no _SUCCESS marker; Spark logs committed files in this directory instead.
_STREAM_METADATA_DIR = "_spark_metadata"


class WriteResult(NamedTuple):
    """A dataset as read back after writing, with its verified row count."""

    rows: DataFrame
    row_count: int


def write_and_count(df: DataFrame, write_fn: Callable[[DataFrameWriter], None]) -> int:
    """Write a DataFrame and return the number of rows written, without a second pass.

    The count is observed in the write stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    write_fn(df.observe(observation, count("*").alias("rows")).write)
    return observation.get["rows"]


def rebalance_by_month(df: DataFrame) -> DataFrame:
    """Rebalance rows by month before writing. Spark splits large partitions and coalesces small ones."""
    return df.hint("rebalance", *MONTH_KEY)


def overwrite_layer(
    df: DataFrame,
    path: str,
    schema: StructType,
    pre_partitioned: bool = False,
    order: Sequence[str] = (),
) -> WriteResult:
    """Overwrite the entire layer, then read it back and validate its schema and row count.

    Set `pre_partitioned` to skip rebalancing if `df` is already partitioned by month. Each file is sorted by `order`.
    """
    conformed_df = conform_to_schema(df, schema)
    files.require_replaceable(df.sparkSession, path)
    written_count = write_and_count(
        _sort_within_partitions(
            conformed_df if pre_partitioned else rebalance_by_month(conformed_df), order
        ),
        lambda writer: writer.option("partitionOverwriteMode", "static").parquet(
            path, "overwrite", MONTH_KEY
        ),
    )
    stored_df = read_layer(df.sparkSession, path, schema)
    verify_equal(f"rows in {path}", written_count, stored_df.count())
    return WriteResult(stored_df, written_count)


def overwrite_month_partitions(df: DataFrame, path: str) -> int:
    """Overwrite only the month partitions present in `df`."""
    files.make_folder(df.sparkSession, path)
    return write_and_count(
        rebalance_by_month(df),
        lambda writer: writer.option("partitionOverwriteMode", "dynamic").parquet(
            path, "overwrite", MONTH_KEY
        ),
    )


def append_rows(
    df: DataFrame, path: str, order: Sequence[str] = (), by: Sequence[str] = MONTH_KEY
) -> int:
    """Append `df` to its partitions without modifying existing files."""
    # Hadoop's committer publishes all completed task output staged under its attempt ID, including output
    # from a previously killed job. A fresh ID keeps those orphaned files out of this append.
    attempt_options = {
        "mapreduce.job.application.attempt.id": str(secrets.randbelow(2**31 - 1) + 1)
    }
    output_df = _sort_within_partitions(df.hint("rebalance", *by), order, by)
    return write_and_count(
        output_df,
        lambda writer: writer.options(**attempt_options).parquet(
            path, "append", list(by)
        ),
    )


def read_layer(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a committed layer. Raise if it is missing, incomplete or does not match `schema`."""
    names = files.list_names(spark, path)
    if _STREAM_METADATA_DIR not in names:
        files.require_complete(spark, path)
    if not any(name.startswith("year=") for name in names):
        return empty_table(spark, schema)
    # Spark cannot infer the partition column types when only the null partition exists.
    return conform_to_schema(
        spark.read.parquet(path).withColumns(
            {name: col(name).cast(INT) for name in MONTH_KEY}
        ),
        schema,
    )


def read_month_partitions(
    spark: SparkSession, path: str, schema: StructType, *partition_paths: str
) -> DataFrame:
    """Read the given month partitions without listing the others, or the entire layer if none are given."""
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*(partition_paths or [path])).select(*schema.fieldNames())


def month_partition_path(path: str, year: int | None, month: int | None) -> str:
    """Return the path of a month partition; (None, None) refers to the null partition."""
    year_value, month_value = (
        "__HIVE_DEFAULT_PARTITION__" if value is None else value
        for value in (year, month)
    )
    return f"{path}/year={year_value}/month={month_value}"


def _sort_within_partitions(
    df: DataFrame, order: Sequence[str], by: Sequence[str] = MONTH_KEY
) -> DataFrame:
    return df.sortWithinPartitions(*by, *order) if order else df
