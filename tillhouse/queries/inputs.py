"""Shared inputs for the queries."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import stages
from tillhouse.jobs.lake import Lake
from tillhouse.jobs.marts import MARTS
from tillhouse.operators.placement import repartition_if_balanced
from tillhouse.plans import bronze, gold, silver
from tillhouse.session import (
    STORAGE,
    TUNING,
    apply_default_settings,
    tune_partitions_for_input,
)
from tillhouse.sources.documents import FolderStore
from tillhouse.sources.files import get_size_bytes
from tillhouse.sources.replay import restore_exports
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import read_table, table_path


def table(
    spark: SparkSession, data_dir: str, name: str, check: bool = False
) -> DataFrame:
    """Read an input table. Every query starts here, so this also applies session defaults and partition tuning."""
    apply_default_settings(spark, TUNING | STORAGE)
    tune_partitions_for_input(spark, get_size_bytes(spark, table_path(data_dir, name)))
    return read_table(spark, data_dir, name, check)


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "invoice_lines")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "invoice_feed")


def bronze_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze.with_month(raw_lines(spark, data_dir))


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid lines without deduplicating, for queries that are unaffected by duplicates."""
    return silver.valid_rows(raw_lines(spark, data_dir))


def gold_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_and_enrich(raw_lines(spark, data_dir))


def gold_lines_by_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gold lines partitioned by invoice, unless skewed, so cleaning and per-invoice steps share a shuffle."""
    return clean_and_enrich(
        repartition_if_balanced(silver.orders(raw_lines(spark, data_dir)), "invoice")
    )


def clean_and_enrich(lines: DataFrame) -> DataFrame:
    """Return clean lines with month, revenue and return flag, the only Gold features that marts and reports use."""
    return gold.with_amounts(silver.clean(lines))


def new_lake(spark: SparkSession) -> Lake:
    return Lake(spark, new_scratch_path(spark, "lake"))


def new_store(spark: SparkSession) -> FolderStore:
    return FolderStore(spark, new_scratch_path(spark, "documents"), compression="gzip")


def lake_with_marts(
    spark: SparkSession, data_dir: str, mart_names: Collection[str] = MARTS
) -> Lake:
    """Create a lake, write the clean lines to Silver and build the given marts from them."""
    lake = new_lake(spark)
    stages.write_marts(
        lake,
        gold.with_amounts(stages.replace_silver(lake, raw_lines(spark, data_dir)).rows),
        mart_names,
    )
    return lake


def write_export_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived exports as CSV files and return the output directory."""
    export_dir = new_scratch_path(spark, "exports")
    restore_exports(table(spark, data_dir, "csv_exports"), export_dir)
    return export_dir
