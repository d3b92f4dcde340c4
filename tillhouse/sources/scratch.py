"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.session import apply_default_settings, is_local_master
from tillhouse.sources import files

# Upstream shuffle files are no longer needed once a result is written.
_WHILE_STORING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# Paths written by `store` within the innermost `materialize_and_clean_up` call.
_intermediate_paths: ContextVar[list[str]] = ContextVar("steps")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_master(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillhouse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once into a reliable checkpoint, keeping its rows, partitioning and order stable."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_cols)), observation.get


def store(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch path as Parquet and read it back.

    Like a checkpoint, the result is stable and survives executor loss, but Parquet takes a fraction of
    the space and supports column pruning downstream.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    applied_keys = apply_default_settings(spark, _WHILE_STORING)
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
    _intermediate_paths.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_clean_up(
    transform: Callable[..., DataFrame], *args: Any
) -> DataFrame:
    """Store the result of `transform`, then delete only the intermediate tables written during this call."""
    intermediate_paths: list[str] = []
    token = _intermediate_paths.set(intermediate_paths)
    try:
        df = transform(*args)
    finally:
        _intermediate_paths.reset(token)
    result_df = store(df)
    for path in intermediate_paths:
        file_system, hadoop_path = files.resolve(df.sparkSession, path)
        file_system.delete(hadoop_path, True)
    return result_df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of the context. Lost blocks are recomputed from lineage.

    The cache is populated eagerly, since concurrent jobs would otherwise each compute the DataFrame.
    """
    df.persist()
    try:
        df.count()
        yield df
    finally:
        df.unpersist()
