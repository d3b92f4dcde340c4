"""Monthly batch load: each calendar month moves through its own Bronze, Silver and Gold partition into an
incremental collection of invoice summaries.

Each step overwrites a single month's partition, so reloading a month is idempotent. Each attempt
is logged after it ends, and the log serves as the load's state between runs.
Lines without a date are excluded.
"""

import hashlib
import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, isnull, lit, pmod, xxhash64

from tillhouse import schemas
from tillhouse.errors import verify_equal
from tillhouse.functions.money import sum_or_zero, total
from tillhouse.jobs.concurrency import run_in_parallel
from tillhouse.operators.placement import (
    is_balanced,
    shuffle_partitions,
    is_shuffle_balanced,
)
from tillhouse.operators.ranking import top_per_group
from tillhouse.plans import gold, invoices, silver
from tillhouse.schemas import BATCH_ATTEMPTS, BATCH_COUNTS, BATCH_TIMES, INT, MONTH_KEY
from tillhouse.sources import files
from tillhouse.sources.layers import (
    month_partition_path,
    read_month_partitions,
    overwrite_month_partitions,
    write_and_count,
)
from tillhouse.sources.mongodb import MongoStore
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import empty_table

logger = logging.getLogger(__name__)

COUNT_COLUMNS = BATCH_COUNTS.fieldNames()
TIME_COLUMNS = BATCH_TIMES.fieldNames()

COLLECTION = "fact_invoices_incremental"

_LOG_SCHEMA = schemas.record(BATCH_ATTEMPTS, input_digest=schemas.TEXT)


class Batch(NamedTuple):
    """A month to load. The digest changes when any of its rows or the load settings change."""

    number: int
    year: int
    month: int
    rows: int
    digest: str
    invoices_are_even: bool


class BatchAttempt(NamedTuple):
    """One attempt to load a batch. On failure, `figures` omits the counts and timings from the failed step onward."""

    batch: Batch
    started_at: datetime
    figures: dict[str, float]
    error: Exception | None = None


@dataclass(frozen=True)
class MonthlyLoad:
    """Loads up to `months_at_once` months concurrently, starting and logging them oldest first.

    If `store` is set, loading a month also replaces that month's summaries in MongoDB.
    """

    spark: SparkSession
    root: str
    months_at_once: int = 8
    max_quantity: int = silver.MAX_QUANTITY
    store: MongoStore | None = None

    def run(self, bronze: DataFrame, max_batches: int | None = None) -> list[Batch]:
        """Load the pending months and reconcile the collection with the log.

        Each month is extracted separately, so `bronze` should be partitioned by month.
        The first failed month is logged before its error is raised, which ends the run.
        """
        latest_attempts = self._latest_by_month()
        batches = self._not_done(bronze, latest_attempts)[:max_batches]
        run_id = (
            max((attempt.run_id for attempt in latest_attempts.values()), default=0) + 1
        )
        # Closing waits for in-flight months so that they cannot overlap the next run.
        with closing(self.load(bronze, batches)) as attempts:
            for attempt in attempts:
                self._record(run_id, attempt)
                if attempt.error:
                    raise attempt.error
        if batches:
            self._verify()
        return batches

    def pending(self, bronze: DataFrame) -> list[Batch]:
        """Return the months that are not yet loaded or have changed since loading, oldest first."""
        return self._not_done(bronze, self._latest_by_month())

    def load(
        self, bronze: DataFrame, batches: Sequence[Batch]
    ) -> Iterator[BatchAttempt]:
        """Load the given months, even if already completed, without logging the attempts."""
        bronze = schemas.conform_to_schema(bronze, schemas.BRONZE)
        return run_in_parallel(
            self.spark,
            lambda batch: self._attempt(bronze, batch),
            batches,
            self.months_at_once,
        )

    def collection(self) -> DataFrame:
        if not files.exists(self.spark, self._path(COLLECTION)):
            return empty_table(self.spark, schemas.MONTHLY_INVOICES)
        return read_month_partitions(
            self.spark, self._path(COLLECTION), schemas.MONTHLY_INVOICES
        )

    def attempts(self) -> DataFrame:
        """Read the full CSV log, including failures, in the format `load_history` expects. Timestamps are UTC."""
        if not files.exists(self.spark, self._path("log")):
            return empty_table(self.spark, _LOG_SCHEMA)
        return self.spark.read.csv(self._path("log"), _LOG_SCHEMA, header=True)

    def log(self) -> DataFrame:
        """Return the run ID, row counts and timings in seconds for each completed month."""
        return (
            self._latest_attempts()
            .filter(col("outcome") == "ok")
            .select(
                col("run_id").cast(INT).alias("completed_in_run"),
                "batch_number",
                col("batch_year").alias("year"),
                col("batch_month").alias("month"),
                *COUNT_COLUMNS,
                *TIME_COLUMNS,
            )
        )

    def progress(self) -> DataFrame:
        """Return the run ID and the currently stored summary count and revenue for each completed month."""
        monthly_totals = (
            self.collection()
            .groupBy(*MONTH_KEY)
            .agg(
                F.count("*").alias("documents"),
                total("total_revenue").alias("total_revenue"),
            )
        )
        completed_months = self.log().select(*MONTH_KEY, "completed_in_run")
        return completed_months.join(monthly_totals, MONTH_KEY, "left").fillna(
            0, ["documents", "total_revenue"]
        )

    def summary(self) -> DataFrame:
        """Aggregate all completed months into one row: batch count, row counts and timings in seconds."""
        return self.log().agg(
            F.count("*").alias("batches_processed"),
            *[sum_or_zero(name).alias(name) for name in COUNT_COLUMNS],
            F.sum("total_time").alias("total_seconds"),
            avg("total_time").alias("average_seconds"),
        )

    def _attempt(self, bronze: DataFrame, batch: Batch) -> BatchAttempt:
        """Run all steps for one month, recording the wall-clock time of each.

        The month is repartitioned by invoice once, and the cleaned lines are cached so that later steps reuse
        that partitioning. If the invoice key is skewed, each step pre-aggregates before its own shuffle instead.
        """
        started_at = datetime.now(UTC).replace(tzinfo=None)
        metrics = {}

        @contextmanager
        def timed(metric_name: str) -> Iterator[None]:
            start_time = time.perf_counter()
            yield
            metrics[metric_name] = time.perf_counter() - start_time

        try:
            with timed("total_time"), ExitStack() as cleanup:
                with timed("extract_time"):
                    extracted_df = silver.orders(self._extract(bronze, batch))
                metrics["records_extracted"] = batch.rows
                with timed("clean_time"):
                    partitioned_df = (
                        extracted_df.repartition("invoice")
                        if batch.invoices_are_even
                        else extracted_df
                    )
                    lines = silver.clean(partitioned_df, self.max_quantity).persist()
                    cleanup.callback(lines.unpersist)
                    metrics["records_cleaned"] = self._write(lines, "silver", batch)
                metrics["records_removed"] = batch.rows - metrics["records_cleaned"]
                with timed("feature_time"):
                    features = gold.build_monthly_gold(
                        lines, known_even=batch.invoices_are_even
                    )
                    self._write(features, "gold", batch)
                with timed("load_time"):
                    metrics["records_loaded"] = self._load(
                        invoices.monthly_summaries(features), batch
                    )
        except Exception as error:
            return BatchAttempt(batch, started_at, metrics, error)
        return BatchAttempt(batch, started_at, metrics)

    def _extract(self, bronze: DataFrame, batch: Batch) -> DataFrame:
        month_df = bronze.filter(f"year = {batch.year} AND month = {batch.month}")
        verify_equal(
            "extracted rows", batch.rows, self._write(month_df, "bronze", batch)
        )
        return read_month_partitions(
            self.spark,
            self._path("bronze"),
            schemas.BRONZE,
            self._folder("bronze", batch),
        )

    def _load(self, summaries: DataFrame, batch: Batch) -> int:
        written_count = self._write(summaries, COLLECTION, batch)
        if self.store:
            folder = self._folder(COLLECTION, batch)
            month_filter = {"year": batch.year, "month": batch.month}
            written_df = read_month_partitions(
                self.spark, self._path(COLLECTION), schemas.MONTHLY_INVOICES, folder
            )
            self.store.replace_matching(
                COLLECTION, written_df, ["invoice", *MONTH_KEY], month_filter
            )
        return written_count

    def _write(self, df: DataFrame, name: str, batch: Batch) -> int:
        return write_and_count(
            df.drop(*MONTH_KEY),
            lambda writer: writer.parquet(self._folder(name, batch), "overwrite"),
        )

    def _not_done(
        self, bronze: DataFrame, latest_attempts: dict[tuple[int, int], Row]
    ) -> list[Batch]:
        """Find pending batches. One scan gives each month's row count, order-independent checksum and largest partition size."""
        num_partitions = shuffle_partitions(bronze)
        partition_stats = (
            bronze.dropna(subset=MONTH_KEY)
            .groupBy(*MONTH_KEY, pmod(F.hash("invoice"), lit(num_partitions)))
            .agg(
                F.count("*").alias("rows"),
                F.count("invoice").alias("keyed"),
                F.sum(_line_hash()).alias("checksum"),
            )
        )
        month_stats = (
            partition_stats.groupBy(*MONTH_KEY)
            .agg(F.sum("rows"), F.sum("checksum"), F.max("keyed"))
            .collect()
        )
        loaded_digests = {
            month: attempt.input_digest
            for month, attempt in latest_attempts.items()
            if attempt.outcome == "ok"
        }
        batches = []
        for number, (year, month, row_count, checksum, max_partition_rows) in enumerate(
            sorted(month_stats), start=1
        ):
            inputs = (
                row_count,
                int(checksum),
                self.max_quantity,
                self.store and self.store.database,
            )
            digest = hashlib.sha256(repr(inputs).encode()).hexdigest()[:32]
            if loaded_digests.get((year, month)) != digest:
                batches.append(
                    Batch(
                        number,
                        year,
                        month,
                        row_count,
                        digest,
                        is_balanced(max_partition_rows, row_count / num_partitions),
                    )
                )
        return batches

    def _record(self, run_id: int, attempt: BatchAttempt) -> None:
        batch = attempt.batch
        columns = _LOG_SCHEMA.fieldNames()
        entry = {
            "run_id": run_id,
            "batch_number": batch.number,
            "batch_year": batch.year,
            "batch_month": batch.month,
            "started_at": attempt.started_at.isoformat(timespec="milliseconds"),
            "input_digest": batch.digest,
            "outcome": "failed" if attempt.error else "ok",
            **{name: round(value, 3) for name, value in attempt.figures.items()},
        }
        header = ",".join(columns)
        values = ",".join(str(entry.get(name, "")) for name in columns)
        name = f"{batch.year:04d}-{batch.month:02d}-run-{run_id}.csv"
        files.create_text(self.spark, self._path("log"), name, f"{header}\n{values}\n")
        logger.info("monthly load: %s", entry)

    def _latest_attempts(self) -> DataFrame:
        return top_per_group(
            self.attempts(), ["batch_year", "batch_month"], [desc("run_id")], 1
        )

    def _latest_by_month(self) -> dict[tuple[int, int], Row]:
        return {
            (row.batch_year, row.batch_month): row
            for row in self._latest_attempts().collect()
        }

    def _verify(self) -> None:
        """Check stored row counts against the log. Incomplete months are skipped; their next run overwrites them."""
        stored_counts = _count_rows_by_month(self.collection())
        for month, attempt in self._latest_by_month().items():
            if attempt.outcome == "ok":
                verify_equal(
                    f"summaries of month {month}",
                    attempt.records_loaded,
                    stored_counts.get(month, 0),
                )

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _folder(self, name: str, batch: Batch) -> str:
        return month_partition_path(self._path(name), batch.year, batch.month)


def write_monthly_features(
    bronze: DataFrame, folder: str, max_quantity: int = silver.MAX_QUANTITY
) -> DataFrame:
    """Overwrite the Gold partitions for the months in `bronze` in one pass, and return all stored months."""
    lines = silver.orders(gold.filter_dated(bronze))
    if is_shuffle_balanced(lines, ["invoice"]):
        features = gold.build_monthly_gold(
            silver.clean(lines.repartition("invoice"), max_quantity), known_even=True
        )
    else:
        features = gold.build_monthly_gold(
            materialize(silver.clean(lines, max_quantity))
        )
    overwrite_month_partitions(features, folder)
    return read_month_partitions(bronze.sparkSession, folder, schemas.MONTHLY_GOLD)


def _count_rows_by_month(df: DataFrame) -> dict[tuple[int, int], int]:
    counts = df.dropna(subset=MONTH_KEY).groupBy(*MONTH_KEY).count()
    return {(year, month): count for year, month, count in counts.collect()}


def _line_hash() -> Column:
    """Hash the line columns together with their null flags, because Spark's hash skips nulls."""
    return xxhash64(*schemas.LINE_COLUMNS, *map(isnull, schemas.LINE_COLUMNS)).cast(
        "decimal(28,0)"
    )
