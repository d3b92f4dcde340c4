"""Streaming ingestion of CSV exports into Bronze and feed records into Silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.jobs.history import SilverTable
from tillhouse.plans.bronze import parse_exports
from tillhouse.schemas import BRONZE, MERGED_SILVER, MONTH_KEY, TEXT, record
from tillhouse.sources import files
from tillhouse.sources.csv_files import read_export_lines_stream
from tillhouse.sources.layers import read_month_partitions
from tillhouse.streaming.base import Stream


class BronzeStream(Stream):
    """Append each incoming CSV export to Bronze exactly once, recording its `file_name` on every row."""

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        home: str,
        layer: str | None = None,
        files_per_batch: int = 1000,
    ):
        super().__init__(spark, landing, home)
        self.layer = layer or f"{home}/bronze"
        self.files_per_batch = files_per_batch

    def writer(self) -> DataStreamWriter:
        # Readers of a file sink's output see only the files listed in its metadata log.
        if files.is_complete(self.spark, self.layer):
            raise FileExistsError(
                f"a batch job wrote {self.layer}; streaming into it would hide those rows"
            )
        bronze_df = parse_exports(
            read_export_lines_stream(self.spark, self.landing, self.files_per_batch)
        )
        return (
            bronze_df.writeStream.format("parquet")
            .partitionBy(*MONTH_KEY)
            .option("path", self.layer)
        )

    def read(self) -> DataFrame:
        return read_month_partitions(
            self.spark, self.layer, record(BRONZE, file_name=TEXT)
        )


class SilverStream(Stream):
    """Clean incoming lines and append those not already in Silver, regardless of how late they arrive.

    Lines are deduplicated against Silver itself, so the stream is stateless and also detects lines
    written by batch jobs. An existing layer retains its own quantity limit.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        home: str,
        layer: str | None = None,
        **options: int | None,
    ):
        super().__init__(spark, landing, home, **options)
        self.layer = layer or f"{home}/silver"

    def writer(self) -> DataStreamWriter:
        if not files.exists(self.spark, self.layer):
            SilverTable(self.spark, self.layer).begin(self.max_quantity)
        return self.deliveries().writeStream.foreachBatch(self.store)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        SilverTable(batch_df.sparkSession, self.layer).merge(batch_df)

    def read(self) -> DataFrame:
        return read_month_partitions(self.spark, self.layer, MERGED_SILVER)
