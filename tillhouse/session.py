"""SparkSession creation, default configuration and partition tuning."""

import math

from pyspark.sql import SparkSession

# These take effect only when the session is created.
STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Performance settings; these do not affect results.
TUNING = {
    # Invoice lines compress well, so a few megabytes of input justify a separate task.
    "spark.sql.files.openCostInBytes": "512k",
    # Most grouping keys here are nearly unique, so lookups in the small first-level hash map mostly miss.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when runtime statistics show every partition is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Use sort aggregation when the input is already sorted by the grouping key.
    "spark.sql.execution.replaceHashWithSortAgg": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Each task writes only a few month partitions, so use concurrent writers to avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}
# Layers and marts are mostly text, which zstd compresses much better than Spark's default codec.
STORAGE = {"spark.sql.parquet.compression.codec": "zstd"}

# Target compressed input size per task. Lines take about 20x as much space in a hash table.
TASK_BYTES = 8 * 2**20
_SCAN_TASKS = "spark.sql.files.minPartitionNum"
_SHUFFLE_TASKS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MERGE_LESS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m"}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_default_settings(spark, TUNING | STORAGE)
    return spark


def is_local_master(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_default_settings(spark: SparkSession, defaults: dict[str, str]) -> list[str]:
    """Apply `defaults` for config keys that are not already set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def tune_partitions_for_input(spark: SparkSession, input_bytes: int) -> None:
    """Scale scan and shuffle partition counts with the input size to keep task size bounded.

    Partition counts are never reduced. AQE coalesces small shuffle partitions at runtime.
    """
    num_partitions = math.ceil(input_bytes / TASK_BYTES)
    if num_partitions > int(
        spark.conf.get(_SCAN_TASKS, None) or spark.sparkContext.defaultParallelism
    ):
        spark.conf.set(_SCAN_TASKS, num_partitions)
        apply_default_settings(spark, _MERGE_LESS)
    if num_partitions > get_shuffle_partitions(spark):
        spark.conf.set(_SHUFFLE_TASKS, num_partitions)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    aqe_keys = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    coalesce_enabled = all(spark.conf.get(key).lower() == "true" for key in aqe_keys)
    return int(
        coalesce_enabled
        and spark.conf.get(_SHUFFLE_TASKS, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
