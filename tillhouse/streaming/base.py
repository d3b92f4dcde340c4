"""Base class and shared configuration for checkpointed, file-based streams."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.plans.silver import MAX_QUANTITY
from tillhouse.schemas import FEED
from tillhouse.session import apply_default_settings, is_local_master
from tillhouse.sources import files

BATCH_BYTES = 8 * 2**30

# RocksDB keeps state on disk rather than on the heap, and changelog checkpointing uploads only the changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_MIN_STATE_PARTITIONS = 512
# On local disk both checkpoint file managers commit by atomic rename, but the default forks a process each time.
_LOCAL_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class Stream(ABC):
    """Base class for streams that read files from `landing` and write checkpoints and output under `home`.

    Restarting with the same `home` resumes from the checkpoint. Spark may then replay the last
    micro-batch, so every sink is idempotent.
    A backlog is processed in micro-batches of about `batch_bytes`, or in a single batch if it is None.
    """

    # Schema of the incoming Parquet files.
    source = FEED

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        home: str,
        batch_bytes: int | None = BATCH_BYTES,
        max_quantity: int = MAX_QUANTITY,
    ):
        self.spark = spark
        self.landing = landing
        self.home = home
        self.batch_bytes = batch_bytes
        self.max_quantity = max_quantity

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the streaming pipeline from source to sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every `interval`. If omitted, process all available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.writer()
            .option("checkpointLocation", f"{self.home}/progress")
            .trigger(**trigger)
        )
        with _apply_state_defaults(self.spark, self.home):
            return writer.start()

    def catch_up(self) -> None:
        self.start().awaitTermination()

    def deliveries(self) -> DataFrame:
        return read_feed_stream(self.spark, self.landing, self.source, self.batch_bytes)


def read_feed_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType = FEED,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Read the Parquet files in a landing directory as a streaming DataFrame."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
    ).parquet(landing)


@contextmanager
def _apply_state_defaults(spark: SparkSession, home: str) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them when it starts.

    The state partition count is fixed at the first run and AQE does not adjust it, so the cluster default
    leaves headroom regardless of the current executor count. Local mode uses one partition per core.
    """
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        num_cores
        if is_local_master(spark)
        else max(_MIN_STATE_PARTITIONS, 2 * num_cores)
    )
    defaults = {**_STATE_DEFAULTS, "spark.sql.shuffle.partitions": str(num_partitions)}
    if files.is_local(spark, home):
        defaults |= _LOCAL_DEFAULTS
    applied_keys = apply_default_settings(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
