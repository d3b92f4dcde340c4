"""Replay archived input into a landing directory for backfills and test runs. Rows are not modified."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    lit,
    percentile_approx,
    when,
    width_bucket,
)

from tillhouse.operators.joins import join_back
from tillhouse.operators.placement import ensure_parallelism
from tillhouse.schemas import FEED, conform_to_schema

# Exports with more lines than this are split into part files, so that multiple tasks can write them.
LINES_PER_PART = 1_000_000


def restore_exports(
    archive_df: DataFrame, landing: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Restore archived (line_id, file_name, csv_line) rows to files, preserving line order.

    Each export is written to a `file_name=NAME` partition, so special characters in the name are safe.
    """
    file_stats_df = archive_df.groupBy("file_name").agg(
        F.min("line_id").alias("first"),
        F.max("line_id").alias("last"),
        ceil(count("*") / lines_per_part).alias("parts"),
        count("*").alias("weight"),
    )
    part_number = width_bucket("line_id", "first", col("last") + 1.0, "parts")
    (
        join_back(archive_df, file_stats_df, ["file_name"])
        .repartition("file_name", when(col("parts") > 1, part_number))
        .sortWithinPartitions("file_name", "line_id")
        .select("file_name", "csv_line")
        .write.partitionBy("file_name")
        .mode("append")
        .text(landing, lineSep="\r\n")
    )


def replay_exports(
    archive_df: DataFrame, landing: str, num_batches: int
) -> Iterator[int]:
    """Replay all exports as whole files in `num_batches` batches, yielding the batch number after each."""
    file_bucket = width_bucket(
        F.hash("file_name"), lit(-(2**31)), lit(2**31), num_batches
    )
    for batch_number in range(1, num_batches + 1):
        restore_exports(archive_df.filter(file_bucket == batch_number), landing)
        yield batch_number


def replay_feed(feed_df: DataFrame, landing: str, num_batches: int) -> Iterator[int]:
    """Replay the entire feed in batches ordered by arrival time."""
    return replay_rows(
        conform_to_schema(feed_df, FEED), "received_at", landing, num_batches
    )


def replay_rows(
    df: DataFrame, order_col: str, landing: str, num_batches: int
) -> Iterator[int]:
    """Replay all rows in batches split at approximate quantiles of the non-null `order_col`, yielding after each."""
    quantiles = percentile_approx(
        order_col, [i / num_batches for i in range(1, num_batches + 1)]
    )
    upper_bounds = df.agg(quantiles.cast("array<string>")).first()[0] or []
    data_type = df.schema[order_col].dataType
    # The last batch has no upper bound, so approximation error cannot drop rows.
    cutoff_conditions = [
        *(col(order_col) <= lit(bound).cast(data_type) for bound in upper_bounds[:-1]),
        lit(True),
    ]
    already_written = lit(False)
    for batch_number, within_cutoff in enumerate(cutoff_conditions, start=1):
        ensure_parallelism(df.filter(within_cutoff & ~already_written)).write.parquet(
            landing, "append"
        )
        already_written = within_cutoff
        yield batch_number
