"""The four pipeline stages from raw CSV to marts.

Each stage reads only the previous stage's persisted output and overwrites its own, so it can
run independently and can safely be rerun after a failure.
"""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillhouse.errors import verify_equal
from tillhouse.functions.dates import month_index
from tillhouse.functions.money import total
from tillhouse.jobs.concurrency import run_in_parallel
from tillhouse.jobs.history import read_silver_version
from tillhouse.jobs.lake import LAYER_SCHEMAS, Lake
from tillhouse.jobs.marts import MARTS, collect_line_stats
from tillhouse.jobs.publication import Publication
from tillhouse.operators.placement import repartition_by_group_size, is_shuffle_balanced
from tillhouse.plans import bronze, gold, markets, silver
from tillhouse.schemas import BRONZE, TOTAL, conform_to_schema
from tillhouse.sources import files
from tillhouse.sources.csv_files import read_export_lines, write_report
from tillhouse.sources.documents import DocumentStore
from tillhouse.sources.layers import WriteResult
from tillhouse.sources.tables import union_all

logger = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "gold", "marts")


def run_stages(
    spark: SparkSession,
    base: str,
    csv_path: str | None = None,
    stage: str = "all",
    max_quantity: int = silver.MAX_QUANTITY,
    date_formats: Sequence[str] = (),
    store: DocumentStore | None = None,
) -> Lake:
    """Run one named stage, or all of them in order, on the lake under `base`.

    If `store` is given, the marts stage ends by publishing the marts to it.
    """
    if stage not in (*STAGES, "all"):
        raise ValueError(
            f"unknown stage {stage!r}; choose one of {', '.join(STAGES)} or all"
        )
    selected_stages = STAGES if stage == "all" else (stage,)
    if "bronze" in selected_stages and not csv_path:
        raise ValueError("the bronze stage needs the path of the CSV exports")

    lake = Lake(spark, base)
    if "bronze" in selected_stages:
        ingest_bronze(lake, csv_path, date_formats)
    if "silver" in selected_stages:
        write_silver(lake, lake.read("bronze"), max_quantity)
    if "gold" in selected_stages:
        write_gold(lake)
    if "marts" in selected_stages:
        write_marts(lake, lake.current("gold"))
        if store:
            Publication(lake, store).run()
    return lake


def ingest_bronze(
    lake: Lake, csv_path: str, date_formats: Sequence[str] = ()
) -> WriteResult:
    """Overwrite Bronze with the parsed CSV exports and log ingestion stats."""
    result = lake.replace(
        "bronze",
        bronze.parse_exports(read_export_lines(lake.spark, csv_path), date_formats),
    )
    null_date_count = result.rows.filter(col("year").isNull()).count()
    country_counts = dict(
        markets.country_line_shares(result.rows)
        .select("country", "transactions")
        .collect()
    )
    logger.info(
        "bronze: %d rows, %d null dates, largest countries %s",
        result.row_count,
        null_date_count,
        country_counts,
    )
    return result


def write_silver(
    lake: Lake, bronze_df: DataFrame, max_quantity: int = silver.MAX_QUANTITY
) -> WriteResult:
    """Overwrite Silver with the cleaned lines and write a data quality report on the removed rows."""
    bronze_df = conform_to_schema(bronze_df, BRONZE)
    result = replace_silver(lake, bronze_df, max_quantity)
    write_quality_report(
        lake, silver.quality_report(bronze_df, max_quantity, result.row_count)
    )
    logger.info("silver: %d rows", result.row_count)
    return result


def replace_silver(
    lake: Lake, lines: DataFrame, max_quantity: int = silver.MAX_QUANTITY
) -> WriteResult:
    """Write the cleaned lines. Unless the invoice key is skewed, one shuffle serves both deduplication and file layout."""
    partitioned_df = repartition_by_group_size(
        silver.orders(lines), month_index("invoice_date"), "invoice", "slice"
    )
    if partitioned_df is None:
        result = lake.replace("silver", silver.clean(lines, max_quantity))
    else:
        result = lake.replace(
            "silver",
            silver.clean(partitioned_df, max_quantity, keep=["slice"]),
            gathered=True,
        )
    lake.history().begin(max_quantity)
    return result


def write_quality_report(lake: Lake, report: DataFrame) -> DataFrame:
    return write_report(
        report, lake.path("reports", "data_quality_report"), ["position"]
    )


def write_gold(lake: Lake) -> WriteResult:
    """Rebuild Gold from persisted Silver and verify that the joins neither dropped nor duplicated lines."""
    version = lake.history().settle()
    silver_df = lake.read("silver")
    silver_count = silver_df.count()
    result = lake.replace("gold", gold.build_gold(silver_df), gathered=True)
    logger.info("gold: %d rows from %d silver rows", result.row_count, silver_count)
    verify_equal("gold rows", silver_count, result.row_count)
    files.write_metadata(lake.spark, lake.path("gold"), silver=version)
    return result


def write_marts(
    lake: Lake, lines: DataFrame, names: Collection[str] = MARTS
) -> dict[str, WriteResult]:
    """Rebuild the marts in parallel from persisted lines, which must reflect the lake's Silver layer if it has one."""
    version = read_silver_version(lake.spark, lake.path("silver"))
    stats = collect_line_stats(lines, names)
    is_balanced = is_shuffle_balanced(lines, ["invoice"], stats)

    def build_mart(name: str) -> WriteResult:
        return lake.mart(name).rebuild_from_stored(lines, version, is_balanced, stats)

    return dict(zip(names, run_in_parallel(lake.spark, build_mart, names)))


def get_dataset_totals(lake: Lake) -> DataFrame:
    """Return the row count and revenue of each persisted layer and mart, for reconciliation."""
    datasets = {layer: lake.read(layer) for layer in LAYER_SCHEMAS} | {
        name: lake.mart(name).read() for name in MARTS
    }
    return union_all(
        df.agg(lit(name).alias("dataset"), *_count_and_revenue_aggs(df))
        for name, df in datasets.items()
    )


def get_monthly_layer_totals(lake: Lake) -> DataFrame:
    """Return the row count and revenue per month for each persisted layer."""
    layers = {layer: lake.read(layer) for layer in LAYER_SCHEMAS}
    return union_all(
        df.groupBy(lit(layer).alias("layer"), "year", "month").agg(
            *_count_and_revenue_aggs(df)
        )
        for layer, df in layers.items()
    )


def _count_and_revenue_aggs(rows: DataFrame) -> list:
    """Build aggregate expressions for row count and total revenue (null if there is no revenue column)."""
    revenue_columns = [
        name for name in ("revenue", "total_revenue") if name in rows.columns
    ]
    revenue = total(revenue_columns[0]) if revenue_columns else lit(None).cast(TOTAL)
    return [count("*").alias("row_count"), revenue.alias("total_revenue")]
