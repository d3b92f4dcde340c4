"""Quarantine records rejected during ingestion and cleaning, partitioned by reason for later review.

Each job requires a new output folder, so previously quarantined records are never overwritten.
"""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if

from tillhouse.errors import verify_equal
from tillhouse.plans import bronze, silver
from tillhouse.sources.scratch import materialize

logger = logging.getLogger(__name__)


def quarantine_malformed_lines(export_lines: DataFrame, folder: str) -> DataFrame:
    """Write the CSV lines that fail to parse, verbatim, and return the written rows."""
    return _write_partitioned_by_reason(
        bronze.find_malformed_lines(export_lines), folder
    )


def quarantine_rejected_rows(
    lines: DataFrame, folder: str, max_quantity: int = silver.MAX_QUANTITY
) -> DataFrame:
    """Write the rows rejected by cleaning, and verify that the rejected and clean counts sum to the input count."""
    observation = Observation()
    validated_df = silver.deduplicate_and_validate(lines, max_quantity).observe(
        observation, count_if(col("verdict") == silver.CLEAN).alias("rows")
    )
    quarantined_df = _write_partitioned_by_reason(
        silver.rejected_rows(
            lines, materialize(validated_df.filter(silver.has_rejected_copies()))
        ),
        folder,
    )
    rejected_count = quarantined_df.count()
    clean_count = observation.get["rows"]
    logger.info("%d rows rejected, %d kept", rejected_count, clean_count)
    verify_equal(
        "rejected and clean rows together", lines.count(), rejected_count + clean_count
    )
    return quarantined_df


def _write_partitioned_by_reason(df: DataFrame, folder: str) -> DataFrame:
    df.write.partitionBy("reason").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
