"""The Silver table: the source of truth for cleaned invoice lines, with a sequentially numbered merge log.

Downstream datasets use the log to detect staleness and refresh incrementally from the merged lines.
Silver also records the quantity limit it was built with and applies it to all later lines.
Existing lines are never revalidated.
"""

import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, lit, when

from tillhouse.errors import IncompleteDatasetError
from tillhouse.operators.key_ranges import key_range_predicate
from tillhouse.plans import silver
from tillhouse.plans.deliveries import affected_lines_after_merge, find_new_lines
from tillhouse.schemas import (
    LINE_COLUMNS,
    MERGED_SILVER,
    MONTH_KEY,
    SILVER,
    TIME,
    conform_to_schema,
)
from tillhouse.sources import files
from tillhouse.sources.layers import (
    append_rows,
    month_partition_path,
    read_month_partitions,
)
from tillhouse.sources.scratch import materialize, materialize_with_metrics
from tillhouse.sources.tables import empty_table


class SilverVersion(NamedTuple):
    """A version of Silver, identified by a full build and the number of merges since."""

    build: str
    merges: int
    max_quantity: int


def read_silver_version(spark: SparkSession, path: str) -> SilverVersion | None:
    """Return the Silver version recorded in a dataset's metadata, if any."""
    metadata = files.read_latest_metadata(spark, path)
    return SilverVersion(*metadata["silver"]) if metadata.get("silver") else None


@dataclass(frozen=True)
class SilverTable:
    """The Silver layer stored at `path`. Concurrent writers are not supported."""

    spark: SparkSession
    path: str

    def begin(self, max_quantity: int) -> None:
        """Record the table's current contents as a new full build."""
        files.write_metadata(
            self.spark,
            self.path,
            silver=SilverVersion(uuid.uuid4().hex, 0, max_quantity),
        )

    def version(self) -> SilverVersion:
        """Return the current version. A merge counts as committed once it is logged."""
        recorded = read_silver_version(self.spark, self.path)
        if not recorded:
            raise IncompleteDatasetError(
                f"{self.path} is missing, or the job that writes it did not finish"
            )
        return recorded._replace(
            merges=recorded.merges
            + files.is_complete(self.spark, self._log(recorded.merges + 1))
        )

    def settle(self) -> SilverVersion:
        """Recover a merge that was logged but failed before all its lines were appended."""
        version = self.version()
        if version != read_silver_version(self.spark, self.path):
            self._append(
                self._lacking(self._logged(version.merges - 1, version.merges)), version
            )
        return version

    def merge(self, feed_df: DataFrame) -> int:
        """Append valid feed lines that are not already in Silver, and return the number appended."""
        version = self.settle()
        valid_df = materialize(
            conform_to_schema(
                silver.valid_deliveries(feed_df, version.max_quantity), MERGED_SILVER
            )
        )
        new_df, metrics = materialize_with_metrics(
            self._lacking(valid_df), rows=count("*")
        )
        if metrics["rows"]:
            new_df.write.parquet(self._log(version.merges + 1), "overwrite")
            self._append(new_df, version._replace(merges=version.merges + 1))
        return metrics["rows"]

    def touched_between(
        self, previous: SilverVersion, current: SilverVersion
    ) -> DataFrame:
        """Return the `affected_invoice_lines` for the merges since a previous version of this build.

        Silver's files are sorted by invoice, so the scan can skip data between the merged invoices.
        """
        new_df = self._logged(previous.merges, current.merges)
        observation = Observation()
        received_at = col("first_received_at")
        # Cast to string to avoid time zone conversion. The result is null if any line has no arrival time.
        earliest_arrival = when(
            bool_and(received_at.isNotNull()), F.min(received_at)
        ).cast("string")
        in_key_range = key_range_predicate(
            new_df.observe(observation, earliest_arrival.alias("earliest")), "invoice"
        )
        candidates_df = read_month_partitions(
            self.spark, self.path, MERGED_SILVER
        ).filter(in_key_range)
        return affected_lines_after_merge(
            candidates_df,
            new_df,
            self._belongs_to(previous, observation.get["earliest"]),
        )

    def _belongs_to(
        self, version: SilverVersion, next_arrival: str | None
    ) -> Column | None:
        """Return a predicate matching only the lines in `version`, given the earliest arrival in later merges.

        Return None unless all its merged lines arrived before `next_arrival`. Full-build lines have no arrival time.
        """
        if next_arrival is None:
            return None
        is_later = col("first_received_at") >= lit(next_arrival).cast(TIME)
        if (
            version.merges
            and not self._logged(0, version.merges).filter(is_later).isEmpty()
        ):
            return None
        return ~is_later.eqNullSafe(True)

    def _lacking(self, lines_df: DataFrame) -> DataFrame:
        """Return lines not yet in Silver. Duplicates share a month and invoice, so the scan is pruned on both."""
        partition_paths = (
            month_partition_path(self.path, *month)
            for month in lines_df.select(*MONTH_KEY).distinct().collect()
        )
        existing_paths = [
            path for path in partition_paths if files.exists(self.spark, path)
        ]
        candidates_df = empty_table(self.spark, SILVER)
        if existing_paths:
            candidates_df = read_month_partitions(
                self.spark, self.path, SILVER, *existing_paths
            ).filter(key_range_predicate(lines_df, "invoice"))
        return conform_to_schema(
            silver.with_silver_columns(find_new_lines(candidates_df, lines_df)),
            MERGED_SILVER,
        )

    def _append(self, lines_df: DataFrame, version: SilverVersion) -> None:
        append_rows(lines_df, self.path, order=["invoice"])
        files.write_metadata(self.spark, self.path, silver=version)

    def _logged(self, after_merge: int, last_merge: int) -> DataFrame:
        return self.spark.read.schema(MERGED_SILVER).parquet(
            *map(self._log, range(after_merge + 1, last_merge + 1))
        )

    def _log(self, merge_number: int) -> str:
        return f"{self.path}/_merges/{merge_number}"
