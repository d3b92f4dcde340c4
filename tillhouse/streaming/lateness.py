"""Track arrival delays and quarantine lines that arrive too late for the daily aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, floor, lit, to_date
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillhouse.functions.dates import microseconds_between
from tillhouse.schemas import DATE, FEED, LONG, record
from tillhouse.streaming.base import Stream

ALLOWED_DELAY_HOURS = 24

_ALLOWED_MICROSECONDS = ALLOWED_DELAY_HOURS * 3600 * 10**6
_COUNT_COLUMNS = [
    "total_lines",
    "undated_lines",
    "early_lines",
    "on_time_lines",
    "late_lines",
]
_DAILY_COUNTS_SCHEMA = record(
    received_day=DATE, **dict.fromkeys(_COUNT_COLUMNS, LONG), max_delay_seconds=LONG
)


def is_on_time() -> Column:
    return _arrival_delay_microseconds().between(0, _ALLOWED_MICROSECONDS)


def is_late() -> Column:
    return _arrival_delay_microseconds() > _ALLOWED_MICROSECONDS


class LateLinesStream(Stream):
    """Count incoming rows by arrival day and delay category, and quarantine late rows for a later merge.

    Each batch overwrites its own partitions of counts and late rows, so replays are idempotent.
    """

    def writer(self) -> DataStreamWriter:
        return self.deliveries().writeStream.foreachBatch(self.store)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        conditions = [
            lit(True),
            _arrival_delay_microseconds().isNull(),
            _arrival_delay_microseconds() < 0,
            is_on_time(),
            is_late(),
        ]
        counts_df = batch_df.groupBy(to_date("received_at").alias("received_day")).agg(
            *[
                count_if(condition).alias(name)
                for name, condition in zip(_COUNT_COLUMNS, conditions)
            ],
            floor(F.max(_arrival_delay_microseconds()).cast("decimal(20,0)") / 10**6)
            .cast(LONG)
            .alias("max_delay_seconds"),
        )
        batch_df.filter(is_late()).write.parquet(
            f"{self.home}/late/batch={batch_id}", "overwrite"
        )
        counts_df.write.parquet(f"{self.home}/counts/batch={batch_id}", "overwrite")

    def read(self) -> DataFrame:
        return (
            self._all_batches("counts", _DAILY_COUNTS_SCHEMA)
            .groupBy("received_day")
            .agg(
                *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
                F.max("max_delay_seconds").alias("max_delay_seconds"),
            )
        )

    def late_rows(self) -> DataFrame:
        """Return the quarantined late rows exactly as received."""
        return self._all_batches("late", FEED)

    def _all_batches(self, subdir: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.home}/{subdir}", recursiveFileLookup=True
        )


def _arrival_delay_microseconds() -> Column:
    return microseconds_between("invoice_date", "received_at")
